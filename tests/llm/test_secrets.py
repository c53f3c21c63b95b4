"""Tests that trigram-indexed secret scanning gives the same results as a full scan.

All credentials in this file are fake.
"""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest

from shelfwork.llm import queries, secrets, stages
from shelfwork.llm.trigrams import (
    MATCH_ALL,
    Query,
    build_index,
    search,
    build_trigram_query,
)
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents
from tests.support import assert_rows, plan_of, collect_row_counts

FRAGMENTS = [
    "token",
    "PassWd",
    "API_key",
    "apikey",
    "secret",
    "toKen",
    "=",
    ": ",
    " ",
    '"',
    "'",
]
FRAGMENTS += [
    "AKIA",
    "akia",
    "X" * 8,
    "0123456789ab",
    "abc",
    "\n",
    "é",
    "\U0001f4da",
    "token=",
]


def satisfies(text: str, term: Query | str) -> bool:
    if isinstance(term, str):
        return term in text.lower()
    return (all if term.needs_all else any)(
        satisfies(text, subterm) for subterm in term.terms
    )


def spans_by_text(scanned_df) -> dict:
    return {
        text: [(finding.kind, finding.start, finding.end) for finding in findings]
        for text, findings in scanned_df.select("text", "findings").collect()
    }


def test_query_requires_all_trigrams_of_one_alternative():
    query = build_trigram_query("(?i)(Token|api_?key) *=")
    assert query.trigrams() == set("tok oke ken api pi_ i_k _ke pik ike key".split())
    assert satisfies("APIKEY", query) and not satisfies("api tok key", query)


@pytest.mark.parametrize(
    "pattern",
    ["[0-9a-f]{24,}", "abc|d", "(abc)?", "(abc)*", r"\p{L}abc", "[a[bc]]de", "[^a]bc"],
)
def test_pattern_without_required_trigrams_falls_back_to_full_scan(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


def test_trigram_query_has_no_false_negatives():
    rng = random.Random(0)

    def random_pattern(depth: int) -> str:
        if not depth:
            return rng.choice(
                ["a", "b", "ab", "Bab", "abc", "[ab]", "[^a]", ".", "c+", "(?=ab)"]
            )
        template = rng.choice(
            ["{}{}", "{}{}", "({}|{})", "({})?{}", "{}({}){{1,2}}", "(?i:{}){}"]
        )
        return template.format(random_pattern(depth - 1), random_pattern(depth - 1))

    texts = ["".join(rng.choices("aabbcB", k=14)) for _ in range(300)]
    for regex in (random_pattern(rng.randint(1, 3)) for _ in range(500)):
        query = build_trigram_query(regex)
        assert all(
            satisfies(text, query) for text in texts if re.search(regex, text)
        ), regex


def test_search_intersects_and_unions_posting_lists(spark):
    docs = make_documents(
        spark, [(-1, "a TOKEN"), (2, "tok ken"), (2**40, "secret token"), (4, None)]
    )
    queries = [
        build_trigram_query("token"),
        MATCH_ALL,
        build_trigram_query("secret|k k"),
    ]
    index = build_index(docs)
    matches_df = search(index, queries)
    assert {row.doc_id: set(row.satisfied) for row in matches_df.collect()} == {
        -1: {0},
        2: {2},
        2**40: {0, 2},
    }
    partial_index = build_index(docs, only=["tok", "zzz"])
    posting_exprs = ("trigram", "explode(doc_ids)")
    assert collect_row_counts(
        partial_index.selectExpr(*posting_exprs)
    ) == collect_row_counts(index.where("trigram = 'tok'").selectExpr(*posting_exprs))
    assert not re.search(
        "Python|Arrow|Pandas", plan_of(matches_df) + plan_of(partial_index)
    )


@pytest.mark.parametrize("with_full_index", [False, True])
def test_findings_match_reference_scan(spark, large, with_full_index):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 60))) for _ in range(1500)]
    texts += [*EDGE_CASE_TEXTS, "token=token =abcdefg", "é token=abcdef " * 5000]
    docs = make_documents(
        spark, [(n % 900 or None, text) for n, text in enumerate(texts)]
    )
    scanned_df = secrets.scan_secrets(
        docs, index=build_index(docs) if with_full_index else None
    )
    assert not re.search("Python|Arrow|Pandas", plan_of(scanned_df))
    assert scanned_df.count() == len(texts)
    assert spans_by_text(scanned_df) == {
        text: plain.secret_spans(text) for text in texts
    }


def test_detects_known_credential_formats(spark):
    fake_secrets = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\n" + "Q" * 64,
        "github": "ghp_" + "x" * 36,
        "slack": "xoxb-" + "x" * 12,
        "stripe": "sk_live_" + "x" * 16,
        "google": "AIza" + "x" * 35,
        "jwt": "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx",
    }
    docs = make_documents(
        spark, enumerate(f"see {secret}!" for secret in fake_secrets.values())
    )
    assert spans_by_text(secrets.scan_secrets(docs)) == {
        f"see {secret}!": [(kind, 4, 4 + len(secret))]
        for kind, secret in fake_secrets.items()
    }


def test_redaction_stage_merges_overlapping_findings_and_preserves_other_text(spark):
    expected_by_text = {
        f"\U0001f4da token = '{'ab' * 12}xyz' é {'0' * 24}": (
            "\U0001f4da token = '[REDACTED]' é [REDACTED]"
        ),
        f"{'f' * 24}AKIA{'Z' * 16}.": "[REDACTED].",
        **{text: text for text in ["token=short", *EDGE_CASE_TEXTS]},
    }
    docs = make_documents(
        spark,
        [(1, text, len(text or "")) for text in expected_by_text],
        ", n_chars long",
    )
    redacted_df = stages.redact_secrets(spark, docs, "unused")
    assert redacted_df.dtypes == docs.dtypes
    assert_rows(
        redacted_df.select("text", "n_chars", "findings"),
        [(text, len(text or ""), "mine") for text in expected_by_text.values()],
    )
    assert not any(map(plain.secret_spans, expected_by_text.values()))


def test_redacts_entire_private_key_regardless_of_headers_and_line_breaks(spark):
    lines = [
        "-----BEGIN RSA PRIVATE KEY-----",
        "Proc-Type: 4,ENCRYPTED",
        "DEK-Info: X-1,0",
        "",
    ]
    lines += ["Q" * 64] * 5000
    with_footer = [*lines, "-----END RSA PRIVATE KEY-----"]
    keys = [
        sep.join(key)
        for sep in ("\n", "\r\n", r"\n", r"\r\n")
        for key in (lines, with_footer)
    ]
    keys += ["\n    ".join(with_footer), " ".join(with_footer)]
    docs = make_documents(
        spark, [(n, f"before '{key}' after") for n, key in enumerate(keys)]
    )
    redacted_df = secrets.redact_secrets(docs).select("text")
    assert_rows(redacted_df, [("before '[REDACTED]' after",)] * len(keys))
    assert build_trigram_query(secrets.FORMAT_RULES[0].pattern) != MATCH_ALL


def test_report_lists_full_match_spans_sorted_by_start_offset(spark, tmp_path):
    cases = [
        ("\U0001f4da Token = 'abcdef'", (1, 0, 0), "assign:2:17"),
        (
            f"secret={'0' * 24} AKIA{'Z' * 16}",
            (1, 1, 1),
            "assign:0:31,hex:7:31,access:32:52",
        ),
        (f"{'f' * 23}api_key:abcdef", (1, 0, 1), "hex:0:24,assign:23:37"),
        ("token=short passwd:abcdef", (1, 0, 0), "assign:12:25"),
        (None, (0, 0, 0), ""),
    ]
    docs = make_documents(spark, enumerate(text for text, _, _ in cases))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows(
        queries.document_secrets(spark, str(tmp_path)),
        [
            (doc_id, *counts, sha256(spans.encode()).hexdigest(), spans)
            for doc_id, (_, counts, spans) in enumerate(cases)
        ],
    )
