"""A trigram inverted index, and Boolean queries on it derived from regular expressions.

A text can match `token|secret` only if it contains `tok`, `oke` and `ken`, or `sec`, `ecr`, `cre`
and `ret` (Cox, "Regular expression matching with a trigram index", 2012). The index and queries
are lowercased, so one index serves patterns of any case. All text processing uses built-in Spark
functions.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Sequence
from functools import reduce
from re import _parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwork.llm.frames import select_id_and_text, let

# Shard posting lists into ranges of 2^12 ids to bound their size, even for common trigrams.
_SHARD_BITS = 12
_MAX_EXACT_STRINGS = 16
_MAX_CHAR_CLASS_SIZE = 6
# Python and Java interpret nested classes, class intersections and free-spacing mode differently.
_INCOMPATIBLE_SYNTAX = re.compile(r"&&|\[\^?\]?(?:\\.|[^\]\\])*\[|\(\?[a-zA-Z-]*x")


class Query(NamedTuple):
    """A Boolean AND (`needs_all`) or OR of terms, each a trigram or a nested query."""

    needs_all: bool
    terms: frozenset[Query | str]

    def trigrams(self) -> set[str]:
        """Return all trigrams in this query and its subqueries."""
        return set().union(
            *({t} if isinstance(t, str) else t.trigrams() for t in self.terms)
        )


MATCH_ALL = Query(True, frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Build a query satisfied by every text that matches `pattern`.

    Returns `MATCH_ALL` if no required trigrams can be derived.
    """
    if _INCOMPATIBLE_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _as_query(_analyze_sequence(_parser.parse(pattern)))
    except re.error:
        return MATCH_ALL


def build_index(docs: DataFrame, only: Collection[str] | None = None) -> DataFrame:
    """Build document-level posting lists, with one row of `doc_ids` per `trigram` and `shard`.

    A full index is worth storing when patterns will change. For a fixed set of patterns, pass
    their trigrams as `only` to skip posting lists that would never be read.
    """
    lower_text = F.lower("text")
    if only is None:
        doc_trigrams = F.array_distinct(
            F.regexp_extract_all(lower_text, F.lit("(?=([ -~]{3}))"), 1)
        )
    else:
        allowlist = F.lit(sorted(only)).cast("array<string>")
        doc_trigrams = let(
            lower_text,
            lambda text: F.filter(allowlist, lambda trigram: text.contains(trigram)),
        )
    return (
        select_id_and_text(docs)
        .dropna()
        .select("doc_id", F.explode(doc_trigrams).alias("trigram"))
        .groupBy("trigram", F.shiftright("doc_id", _SHARD_BITS).alias("shard"))
        .agg(F.collect_set("doc_id").alias("doc_ids"))
    )


def search(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return each matching `doc_id` with the indices of the queries it matches in `satisfied`.

    `MATCH_ALL` cannot be looked up in the index and must be handled by the caller.
    """
    query_trigrams = sorted(set().union(*(query.trigrams() for query in queries)))
    shards = (
        index.filter(F.col("trigram").isin(query_trigrams))
        .groupBy("shard")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("trigram", "doc_ids"))).alias(
                "postings"
            )
        )
    )
    query_matches = F.array(*map(_evaluate_term, queries)).cast("array<array<bigint>>")
    return (
        shards.select(F.posexplode(query_matches).alias("query", "doc_ids"))
        .select("query", F.explode("doc_ids").alias("doc_id"))
        .groupBy("doc_id")
        .agg(F.collect_set("query").alias("satisfied"))
    )


def _evaluate_term(term: Query | str) -> Column:
    """Return an array column of the document ids in a shard that satisfy `term`."""
    empty_ids = F.array().cast("array<bigint>")
    if isinstance(term, str):
        return F.coalesce(F.try_element_at("postings", F.lit(term)), empty_ids)
    posting_lists = [_evaluate_term(subterm) for subterm in term.terms] or [empty_ids]
    return reduce(F.array_intersect if term.needs_all else F.array_union, posting_lists)


# Result of analyzing a subpattern: the small set of exact strings it can match, or else a query.
_MatchInfo = set[str] | Query


def _analyze_sequence(nodes: Iterable[tuple]) -> _MatchInfo:
    required: list[Query] = []
    exact_strings = {""}
    for node in nodes:
        match_info = _analyze_node(*node)
        if isinstance(match_info, Query):
            required += [_as_query(exact_strings), match_info]
            exact_strings = {""}
        elif len(exact_strings) * len(match_info) > _MAX_EXACT_STRINGS:
            required.append(_as_query(exact_strings))
            exact_strings = match_info
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in match_info
            }
    return _all_of([*required, _as_query(exact_strings)]) if required else exact_strings


def _analyze_node(opcode, value) -> _MatchInfo:
    if opcode is _parser.LITERAL and 32 <= value < 127:
        return {chr(value).lower()}
    if opcode is _parser.IN and len(value) <= _MAX_CHAR_CLASS_SIZE:
        return _merge_alternatives([_analyze_node(*member) for member in value])
    if opcode is _parser.BRANCH:
        return _merge_alternatives([_analyze_sequence(branch) for branch in value[1]])
    if opcode is _parser.SUBPATTERN:
        return _analyze_sequence(value[-1])
    if opcode in (_parser.MAX_REPEAT, _parser.MIN_REPEAT, _parser.POSSESSIVE_REPEAT):
        min_repeats, max_repeats, body = value
        body_info = _analyze_sequence(body)
        if max_repeats == 1:
            return body_info if min_repeats else _merge_alternatives([{""}, body_info])
        return _as_query(body_info) if min_repeats else MATCH_ALL
    return MATCH_ALL


def _merge_alternatives(alternatives: list[_MatchInfo]) -> _MatchInfo:
    if any(isinstance(alternative, Query) for alternative in alternatives):
        return _any_of(map(_as_query, alternatives))
    return set().union(*alternatives)


def _as_query(known: _MatchInfo) -> Query:
    if isinstance(known, Query):
        return known
    trigram_sets = {
        frozenset(string[i : i + 3] for i in range(len(string) - 2)) for string in known
    }
    return _any_of(
        Query(True, terms)
        for terms in trigram_sets
        if not any(other < terms for other in trigram_sets)
    )


def _all_of(queries: Iterable[Query]) -> Query:
    terms = set(queries) - {MATCH_ALL}
    return terms.pop() if len(terms) == 1 else Query(True, frozenset(terms))


def _any_of(queries: Iterable[Query]) -> Query:
    terms = set(queries)
    if MATCH_ALL in terms:
        return MATCH_ALL
    return terms.pop() if len(terms) == 1 else Query(False, frozenset(terms))
