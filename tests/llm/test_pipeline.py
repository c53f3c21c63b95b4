"""Each pipeline stage processes the output of the previous stage."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from shelfwork import files, scratch
from shelfwork.llm import stages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    words,
)

EXTRA_COLUMNS_DDL = ", lang string, source string, n_chars long"


def test_pipeline_applies_all_stages(spark, tmp_path):
    rng = random.Random(0)
    texts = [words(rng, 100) for _ in range(40)]
    # The password is a dummy test value.
    texts += [
        texts[0],
        replace_random_words(rng, texts[1], 1),
        [*words(rng, 99), "password=made-up-value"],
    ]
    rows = [
        (n, " ".join(t), "aa", "rare" if n % 40 < 3 else "web", 0)
        for n, t in enumerate(texts)
    ]
    rows += [rows[2], (50, None, "aa", "rare", None), (51, "1 2 3", None, None, 5)]
    make_documents(spark, rows, EXTRA_COLUMNS_DDL).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    checkpoint_glob = f"{scratch.get_checkpoint_dir(spark)}/step-*"
    initial_count = len(files.glob_paths(spark, checkpoint_glob))
    tokens = corpus_pipeline.run(spark, str(tmp_path))
    assert len(files.glob_paths(spark, checkpoint_glob)) == initial_count + 1

    decoded = stages.load_default_tokenizer(spark).decode("token_ids", readable=True)
    actual = tokens.select("doc_id", decoded).collect()
    copy_counts = Counter(doc_id for doc_id, _ in actual)
    assert set(copy_counts) == {*range(40), 42}
    assert [copy_counts[n] for n in (0, 1, 2, 42)] == [
        2
    ] * 4 and copy_counts.total() in (61, 62)
    assert tokens.filter("source = 'rare'").count() == 8
    assert dict(actual)[5].split() == texts[5]
    assert dict(actual)[42].split() == [
        *texts[42][:-1],
        "password",
        "=[",
        "redacted",
        "]",
    ]


def test_empty_input_returns_no_tokens(spark, tmp_path):
    make_documents(spark, [], EXTRA_COLUMNS_DDL).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    ("stage", "counts"),
    [
        (stages.drop_near_duplicates, {len(EDGE_CASE_TEXTS) + 2}),
        (stages.mix_sources, range(1, 2 * (len(EDGE_CASE_TEXTS) + 3) + 1)),
        (stages.encode_tokens, {len(EDGE_CASE_TEXTS) + 3}),
    ],
)
def test_downstream_stages_handle_null_empty_long_and_duplicate_texts(
    spark, stage, counts
):
    long_text = " ".join(words(random.Random(0), 100_000))
    rows = [
        (n, text, None, None, None)
        for n, text in enumerate([long_text, *EDGE_CASE_TEXTS])
    ]
    docs = make_documents(
        spark, [*rows, rows[-1], (None, "x", "aa", "web", 1)], EXTRA_COLUMNS_DDL
    )
    result_df = stage(spark, docs, "unused")
    ids = [row.doc_id for row in result_df.collect()]
    assert len(ids) in counts and 0 in ids
    assert set(docs.columns) - set(result_df.columns) <= {"text"}
