"""Detect and redact credentials using only built-in Spark functions.

Each rule's pattern is compiled to a trigram index query, and the regex runs only on the documents
that satisfy it. A rule with no required trigrams runs on every document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwork.llm import trigrams
from shelfwork.llm.frames import (
    let,
    materialize_lookup,
    private_name,
    with_computed_columns,
)

_FINDINGS_SCHEMA = (
    "array<struct<start: int, rule: int, kind: string, end: int, match_start: int>>"
)


@dataclass(frozen=True)
class Rule:
    """A detection rule for one `kind` of secret: a Java regex that never matches the empty string.

    Capture group `group` holds the secret and must end the match; 0 is the full match. Matches are
    leftmost-first and non-overlapping. Secrets shorter than `shortest` are ignored.
    """

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 1


# Assignments to sensitive variable names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        shortest=6,
    ),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
)
# A complete key matches through its END line, including any headers or escaped line breaks. A
# truncated key matches for as long as the text looks like key material.
_PEM_MARKER_PATTERN = "[A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
_COMPLETE_KEY_PATTERN = f"[^-]*+(?:-(?!----)[^-]*+)*+-----END {_PEM_MARKER_PATTERN}"
_TRUNCATED_KEY_PATTERN = (
    r"(?:(?:\s|\\[rn])++[A-Za-z-]++: [^\r\n\\]*+)*+[A-Za-z0-9+/=\r\n\\]{32,}"
)
# Credentials in documented formats with a recognizable prefix.
FORMAT_RULES = (
    Rule(
        "private_key",
        f"-----BEGIN {_PEM_MARKER_PATTERN}(?:{_COMPLETE_KEY_PATTERN}|{_TRUNCATED_KEY_PATTERN})?",
    ),
    Rule("github", "gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", "[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("google", "AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
)
RULES = BASE_RULES + FORMAT_RULES


def scan_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Scan each row's full text and add a `findings` column, replacing any existing one.

    A finding has its rule's `kind` and index (`rule`), and the secret's `start` and exclusive `end`
    as zero-based code point offsets. For an assignment, this covers the value but not the variable
    name. The full match, including the name, runs from `match_start` to the same end.
    Findings are ordered by start, then rule; those of different rules may overlap. `index` is an
    optional precomputed `trigrams.build_index` result for these documents.

    Null and empty texts have no findings. Rows with a null id bypass the prefilter, and rows that
    share an id are each scanned on their own text. Empty input returns no rows.
    """
    annotated, may_match, temp_columns = _add_index_prefilter(docs, rules, index)
    no_findings = F.array().cast(_FINDINGS_SCHEMA)
    rule_findings = []
    for rule_idx, rule in enumerate(rules):
        has_match = may_match[rule_idx] & F.col("text").rlike(rule.pattern)
        rule_findings.append(
            F.when(has_match, _find_matches(rule, rule_idx)).otherwise(no_findings)
        )
    return with_computed_columns(
        annotated, findings=F.sort_array(F.concat(no_findings, *rule_findings))
    ).drop(*temp_columns)


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    index: DataFrame | None = None,
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Replace each span of text covered by findings with `mask`, keeping all rows.

    Texts without findings, including nulls, are unchanged. See `scan_secrets` for details.
    """
    backup_column = private_name("findings")
    scanned = scan_secrets(
        docs.withColumnRenamed("findings", backup_column), rules, index
    )
    masked = F.array_join(
        _split_around_findings(F.col("text"), F.col("findings")), mask
    )
    text = F.when(F.size("findings") > 0, masked).otherwise(F.col("text"))
    return (
        scanned.withColumn("text", text)
        .drop("findings")
        .withColumnRenamed(backup_column, "findings")
    )


def _add_index_prefilter(
    docs: DataFrame, rules: Sequence[Rule], index: DataFrame | None
) -> tuple[DataFrame, list[Column], list[str]]:
    """Return `docs` joined to index hits, a prefilter per rule, and the added column names."""
    queries = [trigrams.build_trigram_query(rule.pattern) for rule in rules]
    if index is None:
        index = trigrams.build_index(
            docs, set().union(*(query.trigrams() for query in queries))
        )
    join_key = private_name("key")
    hits_column = private_name("satisfied")
    candidates = materialize_lookup(
        trigrams.search(index, queries).toDF(join_key, hits_column)
    )
    may_match = [
        F.lit(query == trigrams.MATCH_ALL)
        | F.col("doc_id").isNull()
        | F.array_contains(hits_column, rule_idx).eqNullSafe(True)
        for rule_idx, query in enumerate(queries)
    ]
    return (
        docs.join(candidates, F.col("doc_id") == F.col(join_key), "left"),
        may_match,
        [join_key, hits_column],
    )


def _find_matches(rule: Rule, rule_idx: int) -> Column:
    """Return a rule's findings, deriving offsets from match and gap lengths as Spark gives none."""

    def string_lengths(strings: Column) -> Column:
        return F.transform(strings, lambda string: F.length(string))

    def build_findings(lengths: Column, ends: Column) -> Column:
        findings = F.transform(
            lengths["secret"],
            lambda length, i: F.when(
                length >= rule.shortest,
                F.struct(
                    ends[i] - length,
                    F.lit(rule_idx),
                    F.lit(rule.kind),
                    ends[i],
                    ends[i] - lengths["match"][i],
                ),
            ),
        )
        return F.array_compact(findings).cast(_FINDINGS_SCHEMA)

    segment_lengths = F.struct(
        string_lengths(F.split("text", rule.pattern)).alias("gap"),
        string_lengths(F.regexp_extract_all("text", F.lit(rule.pattern), 0)).alias(
            "match"
        ),
        string_lengths(
            F.regexp_extract_all("text", F.lit(rule.pattern), rule.group)
        ).alias("secret"),
    )
    return let(
        segment_lengths,
        lambda lengths: let(
            _prefix_scan(F.zip_with(lengths["gap"], lengths["match"], _add), _add),
            lambda ends: build_findings(lengths, ends),
        ),
    )


def _split_around_findings(text: Column, findings: Column) -> Column:
    """Return the text segments before, between and after the spans covered by findings."""

    def extract_segments(characters: Column, max_ends: Column) -> Column:
        gaps = F.zip_with(
            F.array_prepend(max_ends, 0),
            F.array_append(findings["start"], F.size(characters)),
            lambda start, end: F.struct(
                start.alias("start"), (end - start).alias("size")
            ),
        )
        valid_gaps = F.filter(
            gaps, lambda gap, i: (gap["size"] > 0) | (i == 0) | (i == F.size(findings))
        )
        return F.transform(
            valid_gaps,
            lambda gap: F.array_join(
                F.slice(characters, gap["start"] + 1, gap["size"]), ""
            ),
        )

    # Split into characters once; substring() would rescan the text from the start for each segment.
    return let(
        F.split(text, ""),
        lambda characters: extract_segments(
            characters, _prefix_scan(findings["end"], F.greatest)
        ),
    )


def _prefix_scan(values: Column, combine) -> Column:
    """Compute an inclusive prefix scan with `combine`, in log n passes rather than n appends."""
    passes = F.sequence(
        F.lit(0), F.log2(F.greatest(F.size(values), F.lit(1))).cast("int")
    )
    strides = F.transform(passes, lambda power: F.pow(2, power).cast("int"))
    return F.aggregate(
        strides,
        values.cast("array<int>"),
        lambda acc, stride: F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(x, acc[i - stride])).otherwise(x),
        ),
    )


def _add(left: Column, right: Column) -> Column:
    return left + right
