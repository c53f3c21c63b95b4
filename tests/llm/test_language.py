"""Language identification uses known words first and backs off to n-grams for unseen words."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pytest

from shelfwork.llm import queries, stages
from shelfwork.llm.language import identify_languages, train_language_model
from tests.llm.corpus import make_documents, sample
from tests.support import assert_rows, sample_dir

# Two synthetic languages. The second includes one loanword that resembles the first.
TRAINING_ROWS = [
    (1, "kala kalama makala lamaka " * 5, "aa"),
    (2, "Tüsö sötü, tüsötü SÖSÖ kalaka " * 5, "bb"),
    (3, "kala sötü", None),
    (4, None, "cc"),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(make_documents(spark, TRAINING_ROWS, ", lang string"))


def test_held_out_documents_are_identified(spark):
    labels = dict(sample(spark, "documents", "doc_id", "lang", scale="sf0.01"))
    predictions = queries.document_languages(spark, sample_dir("sf0.01")).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) > 0.98 * len(is_correct)


def test_prefers_known_words_and_backs_off_to_ngrams(spark, model):
    expected = {
        "KALAKA!": "bb",
        "kalakala": "aa",
        "sötüsö": "bb",
        "xüx": "bb",
        "mmm": "aa",
        "kala " * 2000 + "sötü " * 400_000: "bb",
        "漢字": "aa",
        **dict.fromkeys([None, "", " \n", "12 + 3 \U0001f4da", "́"], "und"),
    }
    docs = make_documents(spark, [(None, text) for text in expected] * 2)
    result_df = identify_languages(docs, model)
    assert_rows(result_df.select("text", "lang_pred"), [*expected.items()] * 2)
    scores = dict(result_df.select("text", "score").collect())
    assert scores["漢字"] == 1 / 3 and scores[None] == scores["́"] == 0
    assert 0.5 < scores["mmm"] <= max(scores.values()) == 1


def reference_language_identification(
    training: list[tuple], texts: list[str]
) -> Iterator[tuple[str, float]]:
    """Yield (language, score) for each text using dictionary-based, per-word n-gram backoff."""

    def extract_features(word: str, length: int) -> list[str]:
        padded = f" {word} " if length > 1 else word
        starts = range(len(padded) - length + 1)
        return (
            [padded[start : start + length] for start in starts] if length else [word]
        )

    def tokenize(text: str) -> list[str]:
        return re.findall(r"[^\W\d_]+", text.lower())

    languages = sorted({lang for _, lang in training})
    weights = {}
    for length in (0, 5, 4, 3, 2, 1):
        counts = {lang: Counter() for lang in languages}
        for text, lang in training:
            counts[lang].update(
                f for word in tokenize(text) for f in extract_features(word, length)
            )
        totals = [counts[lang].total() for lang in languages]
        vocab = set().union(*counts.values())
        probs = {
            f: np.array([counts[lang][f] for lang in languages]) / totals for f in vocab
        }
        unseen_prob = min(p[p > 0].min() for p in probs.values()) / math.e
        weights[length] = {
            f: np.log(p.clip(unseen_prob) / unseen_prob) for f, p in probs.items()
        }

    def score_word(word: str) -> np.ndarray:
        for length, table in weights.items():
            if matched := [
                table[f] for f in extract_features(word, length) if f in table
            ]:
                return np.mean(matched, axis=0)
        return np.zeros(len(languages))

    for words in map(tokenize, texts):
        odds = np.exp(sum(map(score_word, words)) / math.sqrt(len(words)))
        yield languages[odds.argmax()], odds.max() / (odds.sum() + 1)


def test_scores_match_full_vocabulary_backoff_reference(spark):
    rows = sample(spark, "documents", "text", "lang")
    training = rows[:60]
    texts = [
        " ".join(["x", *text.split()[: 1 + n % 4]]) for n, (text, _) in enumerate(rows)
    ]
    model = train_language_model(
        spark.createDataFrame(training, "text string, lang string")
    )
    result_df = identify_languages(
        make_documents(spark, enumerate(texts)), model
    ).orderBy("doc_id")
    for row, (language, score) in zip(
        result_df.collect(), reference_language_identification(training, texts)
    ):
        assert (row.lang_pred, row.score) == (language, pytest.approx(score, abs=1e-4))


def test_training_sample_is_bounded_and_covers_all_languages(spark):
    docs = spark.read.parquet(f"{sample_dir('sf0.001')}/documents.parquet").select(
        "text", "lang"
    )
    rare_lang_df = spark.createDataFrame(
        [("漢字 " * 50_000, "one long text")], docs.schema
    )
    model = train_language_model(docs.union(rare_lang_df), sample_bytes=40_000)
    assert len(model.languages) == 5
    assert len(model.keys) < len(train_language_model(docs).keys) / 2
    assert (
        identify_languages(docs, model).filter("lang_pred != lang").count()
        < 0.03 * docs.count()
    )


@pytest.mark.parametrize(
    ("training", "kept"), [(TRAINING_ROWS[:2], [1, 2, 5]), ([], [5, 6])]
)
def test_stage_drops_documents_in_unknown_languages(spark, training, kept):
    rows = [
        *training,
        (5, "lama kala", None),
        (6, "漢字", None),
        (7, "42", None),
        (8, None, None),
    ]
    docs = make_documents(spark, rows, ", lang string")
    result_df = stages.keep_known_languages(spark, docs, "unused")
    assert result_df.columns == docs.columns
    assert sorted(row.doc_id for row in result_df.collect()) == kept
