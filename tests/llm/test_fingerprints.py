"""Fingerprints behave as additive multiset hashes of a document's paragraphs."""

from __future__ import annotations

import hashlib
import struct

import pytest
from pyspark.sql import functions as F

from shelfwork.llm.fingerprints import (
    aggregate_fingerprints,
    fingerprint,
    fingerprint_documents,
    fingerprint_similarity,
    update_fingerprint,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents


def make_paragraphs(numbers) -> str:
    return "\n".join(f"paragraph {n}" for n in numbers)


def test_fingerprint_depends_on_paragraph_content_and_count_but_not_order(spark):
    long_text = make_paragraphs(range(100_000))
    groups = [["a\nb", "b\na", "\nb\r\n\na\n"], [None, "", "\n"], [long_text]]
    groups += [["hello"], ["hello" + "\nagain" * 65_536]]
    groups += [
        [long_text + "!"],
        ["a\nb\nb"],
        ["a b"],
        ["A\nb"],
        *([text] for text in EDGE_CASE_TEXTS[2:]),
    ]
    docs = make_documents(
        spark, [(n, text) for n, texts in enumerate(groups) for text in texts]
    )
    actual = {
        (row.doc_id, bytes(row.fingerprint))
        for row in fingerprint_documents(docs).collect()
    }
    assert len(actual) == len({value for _, value in actual}) == len(groups)
    assert dict(actual)[1] == bytes(1024)


def reference_lanes(text: str | None) -> list[int]:
    lanes = [0] * 256
    for paragraph in filter(None, (text or "").encode().splitlines()):
        digest = struct.unpack("256b", hashlib.shake_128(paragraph).digest(256))
        lanes = [total + max(value, -127) for total, value in zip(lanes, digest)]
    return lanes


def test_fingerprints_and_similarity_match_reference(spark):
    base = "again\n" * 3000
    texts = [
        *EDGE_CASE_TEXTS,
        make_paragraphs(range(5000)),
        base + make_paragraphs(range(9)),
        "again\r" * 1000,
    ]
    similarity_col = fingerprint_similarity(
        fingerprint("text"), fingerprint(F.lit(base))
    )
    result_df = make_documents(spark, enumerate(texts)).select(
        "text", fingerprint("text"), similarity_col
    )
    base_lanes = reference_lanes(base)
    for text, packed, similarity in result_df.collect():
        lanes = reference_lanes(text)
        dice = (
            2
            * sum(a * b for a, b in zip(lanes, base_lanes))
            / sum(a * a for a in lanes + base_lanes)
        )
        assert (packed, similarity) == (
            struct.pack("<256i", *lanes),
            pytest.approx(max(dice, 0)),
        )


def test_incremental_update_matches_full_recompute(spark):
    edits = [
        ("a\nb\nb", "c\nd", "b", "d\nc\nb\na"),
        (None, "a", None, "a"),
        ("a", None, "a", ""),
    ]
    df = spark.createDataFrame(
        edits, "before string, added string, gone string, after string"
    )
    updated = update_fingerprint(fingerprint("before"), "added", "gone")
    assert df.filter(updated == fingerprint("after")).count() == len(edits)


def test_similarity_estimates_paragraph_overlap(spark):
    rows = [
        (shift, make_paragraphs(range(shift, shift + 100)))
        for shift in (0, 1, 20, 50, 100)
    ]
    similarity_col = fingerprint_similarity(
        fingerprint("text"), fingerprint(F.lit(make_paragraphs(range(100))))
    )
    actual = dict(
        make_documents(spark, [*rows, (None, None)])
        .select("doc_id", similarity_col)
        .collect()
    )
    assert actual.pop(None) == 0 and actual[0] == 1 > actual[1]
    assert actual == pytest.approx(
        {shift: 1 - shift / 100 for shift in actual}, abs=0.13
    )


def test_aggregate_matches_fingerprint_of_concatenated_paragraphs(spark):
    docs = make_documents(
        spark, [(1, "a\nb"), (1, "c"), (1, "c"), (None, "c\nb\nc\na"), (None, None)]
    )
    aggregated = aggregate_fingerprints(docs, ["doc_id"]).collect()
    ((expected,),) = spark.range(1).select(fingerprint(F.lit("a\nb\nc\nc"))).collect()
    assert dict(aggregated) == {1: expected, None: expected}
    assert aggregate_fingerprints(docs.limit(0)).collect() == [(bytes(1024),)]
    assert fingerprint_documents(docs.limit(0)).collect() == []
