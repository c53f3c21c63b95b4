"""Word-based language identification with n-gram backoff (Jauhiainen et al., "HeLI", 2016).

A word seen in any language is scored by its log frequency in each language. Out-of-vocabulary words
back off to character n-grams, using the largest n for which the model has a match. A language that
lacks a known word or n-gram receives a fixed penalty for it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.functions.columns import aliased_exprs
from shelfwork.llm.arrays import (
    hash_strings,
    extract_letter_words,
    concat_ranges,
    splitmix64,
)
from shelfwork.llm.frames import map_batches, private_name, store, vectorized
from shelfwork.llm.routing import allocate_budget
from shelfwork.scratch import discarding_steps

UNDETERMINED = "und"

_WHOLE_WORD = 0
# An unseen word or n-gram scores this far below the rarest known one, in natural log units.
_UNSEEN_PENALTY = 1.0
_MAX_LANGUAGES = 2000


class LanguageModel(NamedTuple):
    """Word and n-gram features, with one entry per (feature, language), sorted by hash in `keys`.

    `speakers` holds each entry's index into `languages`. `gains` holds its log frequency in that
    language, relative to the score of an unseen feature.
    """

    languages: list[str]
    longest_gram: int
    keys: np.ndarray
    speakers: np.ndarray
    gains: np.ndarray


def train_language_model(
    docs: DataFrame, longest_gram: int = 5, sample_bytes: int = 32_000_000
) -> LanguageModel:
    """Train a language identification model on rows with non-null `text` and `lang`.

    The model is broadcast, so it is trained on a deterministic sample of whole texts: about
    `sample_bytes` in total, split evenly across languages, with at least one text per language.
    Every word and n-gram in the sample is retained. Duplicate rows are counted each time, and
    empty input produces a model with no languages.
    """
    if longest_gram < 1 or sample_bytes < 1:
        raise ValueError(
            "the longest n-gram and the size of the sample must be at least 1"
        )
    labelled = docs.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    ).dropna()
    sample = _sample(labelled.filter(F.col("text").rlike(r"\p{L}")), sample_bytes)
    with discarding_steps():
        word_counts = map_batches(
            sample, _count_words, "lang string, word string, uses long"
        )
        word_counts = store(
            word_counts.groupBy("lang", "word").agg(F.sum("uses").alias("uses"))
        )
        languages = [
            row.lang
            for row in word_counts.select("lang").distinct().orderBy("lang").collect()
        ]
        feature_counts = map_batches(
            word_counts,
            partial(_count_features, longest_gram),
            "lang string, length long, key long, uses long",
        )
        feature_counts = store(
            feature_counts.groupBy("lang", "length", "key").agg(
                F.sum("uses").alias("uses")
            )
        )
        entries = (
            _compute_log_frequencies(feature_counts, languages).toArrow().sort_by("key")
        )

    lengths = entries["length"].to_numpy()
    log_frequencies = entries["log_frequency"].to_numpy()
    min_log_frequencies = np.zeros(longest_gram + 1, np.float32)
    np.minimum.at(min_log_frequencies, lengths, log_frequencies)
    gains = log_frequencies - min_log_frequencies[lengths] + _UNSEEN_PENALTY
    keys = entries["key"].to_numpy()
    language_ids = entries["speaker"].to_numpy()
    return LanguageModel(languages, longest_gram, keys, language_ids, gains)


def predict_language(text: Column | str, model: LanguageModel) -> Column:
    """Return a struct of the most likely language, `lang_pred`, and a confidence `score` in [0, 1].

    Returns `und` with score 0 if the text is null or has no letters, or if the model has no
    languages. Ties are broken alphabetically. A text with no known features scores at most 0.5.
    Long texts are not truncated.
    """
    broadcast_model = SparkSession.active().sparkContext.broadcast(tuple(model))
    predict_udf = vectorized(
        lambda texts: _predict_batch(
            texts.cast(pa.large_string()), LanguageModel(*broadcast_model.value)
        ),
        "lang_pred string, score double",
    )
    return predict_udf(text)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace the `lang_pred` and `score` columns using `predict_language`.

    Rows are scored independently, so duplicates are preserved. Empty input gives an empty result.
    """
    prediction_col = private_name("language")
    fields = {field: F.col(prediction_col)[field] for field in ("lang_pred", "score")}
    return (
        docs.withColumn(prediction_col, predict_language("text", model))
        .withColumns(fields)
        .drop(prediction_col)
    )


def _sample(labelled: DataFrame, sample_bytes: int) -> DataFrame:
    """Sample the lowest-hash texts per language, reallocating small languages' unused budget."""
    hashed = labelled.selectExpr(
        "*", f"pmod(xxhash64(text), {2**52}) / {2**52} AS draw"
    )
    stats_df = hashed.groupBy("lang").agg(
        *aliased_exprs(size="sum(octet_length(text))", least="min(draw)")
    )
    stats = sorted(stats_df.take(_MAX_LANGUAGES + 1))
    if len(stats) > _MAX_LANGUAGES:
        raise ValueError(f"`lang` has more than {_MAX_LANGUAGES} values")
    quotas = allocate_budget(
        sample_bytes, [1] * len(stats), [row.size for row in stats]
    )
    cutoffs = [max(quota / row.size, row.least) for row, quota in zip(stats, quotas)]
    languages = F.lit([row.lang for row in stats]).cast("array<string>")
    cutoff_by_language = F.map_from_arrays(
        languages, F.lit(cutoffs).cast("array<double>")
    )
    return hashed.filter(F.col("draw") <= cutoff_by_language[F.col("lang")]).drop(
        "draw"
    )


def _compute_log_frequencies(
    feature_counts: DataFrame, languages: list[str]
) -> DataFrame:
    totals = feature_counts.groupBy("lang", "length").agg(F.sum("uses").alias("total"))
    # Safe to broadcast: there is one row per language and n-gram length, and both are bounded.
    with_totals = feature_counts.join(F.broadcast(totals), ["lang", "length"])
    language_id = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
    )
    return with_totals.withColumn("speaker", language_id).selectExpr(
        "key",
        "smallint(length)",
        "smallint(speaker)",
        "float(ln(uses / total)) AS log_frequency",
    )


def _group_by_language(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    for language in batch["lang"].unique():
        yield language, batch.filter(pc.equal(batch["lang"], language))


def _count_words(docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for language, group in _group_by_language(docs):
        words = extract_letter_words(group["text"])
        counts = np.bincount(words.codes, minlength=len(words.vocabulary))
        vocabulary = words.vocabulary.cast(language.type)
        columns = {
            "lang": pa.repeat(language, len(counts)),
            "word": vocabulary,
            "uses": counts,
        }
        yield pa.record_batch(columns).filter(counts > 0)


def _count_features(
    longest_gram: int, words: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    for language, group in _group_by_language(words):
        for length in range(longest_gram + 1):
            keys, word_indices = _extract_features(group["word"], length)
            keys, codes = np.unique(keys, return_inverse=True)
            counts = np.bincount(codes, group["uses"].to_numpy()[word_indices]).astype(
                np.int64
            )
            columns = [
                pa.repeat(language, len(keys)),
                np.full(len(keys), length),
                keys,
                counts,
            ]
            yield pa.record_batch(columns, ["lang", "length", "key", "uses"])


def _extract_features(words: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the words or their character n-grams, and the word index of each hash.

    For n > 1, words are padded with spaces to distinguish prefixes and suffixes from inner n-grams.
    """
    if length == _WHOLE_WORD:
        return hash_strings(words).view(np.int64), np.arange(len(words))
    padding = " " if length > 1 else ""
    joined = (
        padding + (2 * padding).join(words.to_numpy(zero_copy_only=False)) + padding
    )
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    padded_lengths = pc.utf8_length(words).to_numpy().astype(np.int64) + 2 * len(
        padding
    )
    ngram_counts = np.maximum(padded_lengths - length + 1, 0)
    starts = concat_ranges(np.cumsum(padded_lengths) - padded_lengths, ngram_counts)
    keys = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        keys = splitmix64(keys + code_points[starts + offset])
    return keys.view(np.int64), np.repeat(np.arange(len(words)), ngram_counts)


def _compute_word_gains(words: pa.Array, model: LanguageModel) -> np.ndarray:
    """Compute the mean gain of each word's longest known features, per language."""
    gains = np.zeros((len(model.languages), len(words)), np.float32)
    unscored = np.arange(len(words))
    for length in [_WHOLE_WORD, *range(model.longest_gram, 0, -1)]:
        keys, word_indices = _extract_features(words.take(unscored), length)
        # Sort the keys to improve CPU cache locality during the binary search.
        order = np.argsort(keys)
        keys = keys[order]
        word_indices = word_indices[order]
        match_starts = np.searchsorted(model.keys, keys)
        match_counts = np.searchsorted(model.keys, keys, side="right") - match_starts
        known_counts = np.bincount(
            word_indices[match_counts > 0], minlength=len(unscored)
        ).astype(np.float32)
        entries = concat_ranges(match_starts, match_counts)
        word_indices = np.repeat(word_indices, match_counts)
        flat_indices = (
            model.speakers[entries].astype(np.int64) * len(words)
            + unscored[word_indices]
        )
        np.add.at(
            gains.ravel(),
            flat_indices,
            model.gains[entries] / known_counts[word_indices],
        )
        unscored = unscored[known_counts == 0]
    return gains


def _predict_batch(texts: pa.Array, model: LanguageModel) -> pa.Array:
    predictions = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    if model.languages:
        words = extract_letter_words(texts)
        gains = _compute_word_gains(words.vocabulary, model)
        totals = [
            np.bincount(words.owners, lang_gains[words.codes], len(texts))
            for lang_gains in gains
        ]
        # Words are not independent, so scale the totals by the square root of the word count.
        logits = totals / np.sqrt(
            np.bincount(words.owners, minlength=len(texts)).clip(1)
        )
        # The softmax includes an extra class for an unknown language that matches no features.
        max_logits = logits.max(axis=0)
        confidence = 1 / (np.exp(logits - max_logits).sum(axis=0) + np.exp(-max_logits))
        has_letter = np.asarray(
            pc.match_substring_regex(texts, r"\pL").fill_null(False)
        )
        predictions[has_letter] = np.array(model.languages, object)[
            logits.argmax(axis=0)[has_letter]
        ]
        scores[has_letter] = confidence[has_letter]
    fields = [pa.array(predictions, pa.string()), scores]
    return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])
