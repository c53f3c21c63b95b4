"""Entity resolution for author names in a catalog.

Spellings with the same words, ignoring case, accents and order, share a normalized `form`. Two
forms are a candidate pair if they are within a small edit distance, or share a word and a title.
Match weights are measured in bits, as in Fellegi-Sunter record linkage, and learned from the
catalog: the rarer a shared word or title, the higher its weight.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwork.functions.columns import aliased_exprs
from shelfwork.functions.names import normalize_words
from shelfwork.operators.author_names import count_author_spellings
from shelfwork.operators.components import connected_components
from shelfwork.operators.joins import skew_join
from shelfwork.operators.near_text import find_near_duplicate_pairs
from shelfwork.operators.outcomes import union_all
from shelfwork.scratch import materialize, run_concurrently

# Match penalties in bits: per edit, and per pair of conflicting words.
_EDIT_PENALTY = 2
_CONFLICT_PENALTY = 16
# Bits by which a match weight must exceed the random-match baseline, log2(number of forms).
_MARGIN = 2
# A well-formed name has single spaces, no all-caps words, and no punctuation other than hyphens
# and apostrophes.
_IS_WELL_FORMED_SQL = (
    r"author_name RLIKE '^\\p{Lu}\\p{L}*([ \\x27-]\\p{L}+)*\\z'"
    r" AND NOT author_name RLIKE '\\p{Lu}{2}'"
)
# Particles, initials and short honorifics do not count toward a name's completeness.
_FULL_WORDS_SQL = (
    r"array_distinct(regexp_extract_all(author_name, '\\p{Lu}\\p{L}{2,}', 0))"
)


def resolve_author_identities(catalog: DataFrame) -> DataFrame:
    """Map each `author_name` to `person`, the author's most complete well-formed spelling.

    `row_count` is the number of rows with that `author_name`, and `spellings` is the number of
    distinct spellings resolved to the person.
    """
    names = materialize(
        count_author_spellings(catalog).withColumn("form", _form("author_name"))
    )
    forms = names.groupBy("form").agg(*aliased_exprs(uses="sum(row_count)"))
    form_count = max(forms.count(), 1)
    candidates = run_concurrently(
        lambda: _find_typo_pairs(names),
        lambda: _find_shared_title_pairs(catalog, forms, form_count),
    )
    pairs = materialize(
        union_all(candidates)
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b", "distance", "title_bits")
        .filter("a != b")
        .groupBy("a", "b")
        .agg(
            *aliased_exprs(
                distance="min(distance)", title_bits="coalesce(max(title_bits), 0)"
            )
        )
    )
    matches = _score_pairs(pairs, forms, form_count).filter(
        f"bits >= {math.log2(form_count) + _MARGIN}"
    )
    components = connected_components(forms.selectExpr("form AS node"), matches)
    clustered_names = materialize(
        skew_join(names, components.selectExpr("node AS form", "leader"), "form")
    )
    return skew_join(
        clustered_names, _select_canonical_names(clustered_names), "leader"
    ).selectExpr("author_name", "person", "row_count", "spellings")


def _select_canonical_names(clustered_names: DataFrame) -> DataFrame:
    """Select one spelling per cluster, preferring well-formed names, then total word support.

    A word's support is the number of rows using it, so typos and abbreviations rank lower.
    """
    words = clustered_names.selectExpr("*", f"explode_outer({_FULL_WORDS_SQL}) AS word")
    word_support = words.groupBy("leader", "word").agg(
        *aliased_exprs(support="sum(row_count)")
    )
    ranking_key = f"struct({_IS_WELL_FORMED_SQL}, support, row_count, author_name)"
    return (
        skew_join(words, word_support, ["leader", "word"], "left")
        .groupBy("leader", "author_name", "row_count")
        .agg(*aliased_exprs(support="sum(support)"))
        .groupBy("leader")
        .agg(
            *aliased_exprs(
                person=f"max_by(author_name, {ranking_key})", spellings="count(*)"
            )
        )
    )


def apply_identities(catalog: DataFrame, identities: DataFrame) -> DataFrame:
    """Replace each resolved `author_name` in the catalog with its canonical name."""
    resolved = skew_join(
        catalog, identities.select("author_name", "person"), "author_name", "left"
    )
    return resolved.withColumn(
        "author_name", F.coalesce("person", "author_name")
    ).select(*catalog.columns)


def _plain(text_col: str) -> Column:
    return F.array_join(normalize_words(text_col), " ")


def _form(name_col: str) -> Column:
    """Return a name's normalized words in sorted order, or the name itself if it has no words."""
    return F.coalesce(
        F.nullif(F.array_join(F.sort_array(normalize_words(name_col)), " "), F.lit("")),
        name_col,
    )


def _find_typo_pairs(names: DataFrame) -> DataFrame:
    """Find pairs of forms within two edits of each other, compared in original word order."""
    normalized_names = names.select(_plain("author_name").alias("plain"))
    return find_near_duplicate_pairs(
        normalized_names.filter("plain != ''").distinct()
    ).select(_form("first").alias("a"), _form("second").alias("b"), "distance")


def _find_shared_title_pairs(
    catalog: DataFrame, forms: DataFrame, form_count: int
) -> DataFrame:
    """Block on title and name word, and pair each form with the most frequent form in its block.

    The title's match weight, `title_bits`, is discounted to the extent that both forms are credited
    on the same ISBNs, which suggests they are co-authors.
    """
    credits = materialize(
        catalog.dropna(subset=["author_name", "book_name"])
        .select(
            _form("author_name").alias("form"),
            _plain("book_name").alias("title"),
            "isbn",
        )
        .distinct()
    )
    title_weights = credits.groupBy("title").agg(
        *aliased_exprs(bits=f"log2({form_count} / count(DISTINCT form))")
    )
    words = skew_join(credits, forms, "form").selectExpr(
        "*", "explode(split(form, ' ')) AS word"
    )
    representatives = (
        words.groupBy("title", "word")
        .agg(
            *aliased_exprs(
                b="max_by(form, struct(uses, form))", is_shared="min(form) < max(form)"
            )
        )
        .filter("is_shared")
    )
    pairs = skew_join(
        words, skew_join(representatives, title_weights, "title"), ["title", "word"]
    )
    pairs = pairs.filter("form != b").selectExpr("form AS a", "b", "isbn", "bits")
    credited_isbns = credits.selectExpr(
        "form AS b", "isbn", "true AS together"
    ).distinct()
    return (
        skew_join(pairs, credited_isbns, ["b", "isbn"], "left")
        .groupBy("a", "b")
        .agg(*aliased_exprs(title_bits="max(bits) * (1 - count(together) / count(*))"))
    )


def _score_pairs(pairs: DataFrame, forms: DataFrame, form_count: int) -> DataFrame:
    """Score each pair in `bits`: title and word agreement weights minus mismatch penalties."""

    def unmatched_count_sql(words_col: str, other_col: str) -> str:
        # An initial matches any word starting with it; two-letter particles are optional.
        matches_initial = (
            "startswith(x, y) AND length(y) = 1 OR startswith(y, x) AND length(x) = 1"
        )
        is_unmatched = (
            f"length(x) != 2 AND NOT exists({other_col}, y -> {matches_initial})"
        )
        return f"size(filter({words_col}, x -> {is_unmatched}))"

    comparisons = pairs.selectExpr(
        "*",
        "array_intersect(split(a, ' '), split(b, ' ')) AS shared",
        "array_except(split(a, ' '), split(b, ' ')) AS only_a",
        "array_except(split(b, ' '), split(a, ' ')) AS only_b",
    ).selectExpr(
        "*",
        # Edits that change most of a short word indicate a different word, not a typo.
        "length(array_join(only_a, '')) >= 3 * distance AS is_typo",
        f"least({unmatched_count_sql('only_a', 'only_b')}, {unmatched_count_sql('only_b', 'only_a')}) AS conflicts",
    )
    penalty = (
        f"if(is_typo, {_EDIT_PENALTY} * distance, {_CONFLICT_PENALTY} * conflicts)"
    )
    pair_scores = comparisons.selectExpr("a", "b", f"title_bits - {penalty} AS bits")
    # Exclude the name itself from a word's frequency: only other names can match it by chance.
    word_weights = (
        forms.selectExpr("explode(split(form, ' ')) AS word")
        .groupBy("word")
        .agg(*aliased_exprs(bits=f"log2({form_count} / greatest(count(*) - 1, 1))"))
    )
    words = comparisons.selectExpr(
        "a",
        "b",
        "shared",
        "explode(if(is_typo, concat(shared, only_a, only_b), shared)) AS word",
    )
    # A misspelled word gets the weight of its more frequent spelling.
    word_scores = (
        skew_join(words, word_weights, "word")
        .groupBy(
            "a",
            "b",
            *aliased_exprs(slot="if(array_contains(shared, word), word, NULL)"),
        )
        .agg(*aliased_exprs(bits="min(bits)"))
    )
    return (
        union_all([pair_scores, word_scores])
        .groupBy("a", "b")
        .agg(*aliased_exprs(bits="round(sum(bits), 6)"))
    )
