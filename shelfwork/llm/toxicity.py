"""A toxicity classifier trained on confirmed toxic texts and unlabelled texts (PU learning).

Unlabelled text is a mixture with a known fraction of toxic text, the class prior. The risk on clean
text is therefore the risk on the mixture minus the prior times the risk on the toxic examples.
Overfitting drives this estimate below zero, in which case training takes a gradient ascent step on
it (Kiryo et al., "Positive-unlabeled learning with non-negative risk estimator", 2017).

The model is linear in binary word and stem features, so an insult is not diluted by a long
surrounding text. A few common insults call for strong regularization and many rare ones for weak
regularization, so the strength is selected by the risk on a holdout set.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwork.functions.columns import aliased_exprs
from shelfwork.llm.arrays import (
    EncodedWords,
    hash_strings,
    extract_letter_words,
    find_run_starts,
)
from shelfwork.llm.frames import map_batches, store, vectorized
from shelfwork.scratch import discarding_steps

_STEM_LENGTHS = range(4, 10)
_LEARNING_RATE = 0.1
_HOLDOUT_ONE_IN = 4
# Most weights stay at zero, so their gradients are only recomputed at this step interval.
_EARLY_STOPPING_STEPS = 40
_ENTRY_BATCH_SIZE = 1 << 18


class Regularization(NamedTuple):
    """A feature's minimum log-likelihood ratio for toxicity (`evidence`) and the L1 penalty (`sparsity`)."""

    evidence: float
    sparsity: float


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training.

    The toxic and unlabelled sets are each reduced to a seeded sample of whole texts whose expected
    size is within both `sample_texts` and `sample_bytes`. Any sampled word or stem may become a
    feature. The settings in `fits` are tried from strongest to weakest regularization.
    """

    sample_texts: int = 20_000
    sample_bytes: int = 100_000_000
    steps: int = 600
    fits: tuple[Regularization, ...] = (
        Regularization(6, 5e-5),
        Regularization(6, 1e-6),
        Regularization(3, 1e-8),
    )
    seed: int = 0


class TrainingExamples(NamedTuple):
    """A sparse binary feature matrix with per-row labels and counts.

    `rows` and `features` are the matrix coordinates (COO format). `is_positive` holds each row's
    label and `copies` its number of occurrences.
    """

    rows: np.ndarray
    features: np.ndarray
    is_positive: np.ndarray
    copies: np.ndarray

    def only(self, entry_mask: np.ndarray) -> TrainingExamples:
        """Return the same rows with only the selected matrix entries."""
        return self._replace(
            rows=self.rows[entry_mask], features=self.features[entry_mask]
        )

    def shares(self, prior: float) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's sample weight in the positive (toxic) and negative (clean) risk terms."""
        counts = self.copies
        is_positive = self.is_positive
        pos_weights = prior * counts * is_positive / counts[is_positive].sum()
        return (
            pos_weights,
            counts * ~is_positive / counts[~is_positive].sum() - pos_weights,
        )


class ToxicityModel(NamedTuple):
    """A linear model: the sorted hashes of its word and stem features (`cues`), weights and bias."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float


def sample_confirmed_texts(
    docs: DataFrame, confirmed_ids: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Sample training documents whose `doc_id` is among the distinct `confirmed_ids`.

    Sampling the ids first bounds their size, so they can be broadcast without shuffling the corpus.
    """
    sort_key = F.xxhash64(F.lit(config.seed), "doc_id")
    sampled_ids = store(
        confirmed_ids.select("doc_id").orderBy(sort_key).limit(config.sample_texts)
    )
    return docs.join(F.broadcast(sampled_ids), "doc_id", "left_semi")


def train_toxicity_model(
    toxic: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train on rows of `doc_id` and `text`, where `prior` is the toxic fraction of `unlabelled`.

    Null texts are treated as empty, and duplicate rows each count. If either set has no examples or
    the prior is 0 or 1, the result is a constant model that scores every text as the prior.
    """
    if not 0 <= prior <= 1:
        raise ValueError(f"the class prior must lie between 0 and 1, not {prior}")
    toxic = _sample(toxic, config).withColumn("is_toxic", F.lit(True))
    unlabelled = _sample(unlabelled, config).withColumn("is_toxic", F.lit(False))
    with discarding_steps():
        sample = store(toxic.union(unlabelled))
        class_counts = dict(sample.groupBy("is_toxic").count().collect())
        if len(class_counts) < 2 or prior in (0, 1):
            return ToxicityModel(np.empty(0, np.int64), np.empty(0), _log_odds(prior))
        min_llr = min(candidate.evidence for candidate in config.fits)
        feature_hashes = _select_candidate_features(
            sample, class_counts[True], class_counts[False], min_llr
        )
        features_col = vectorized(
            partial(_build_feature_lists, feature_hashes), "array<int>"
        )("text").alias("cues")
        is_holdout = F.expr(f"pmod(hash(text), {_HOLDOUT_ONE_IN}) = 0 AS is_held_back")
        featurized = sample.select("is_toxic", is_holdout, features_col)
        featurized = (
            featurized.groupBy(*featurized.columns)
            .count()
            .orderBy(*featurized.columns)
            .toArrow()
        )
    examples = TrainingExamples(
        np.arange(len(featurized), dtype=np.int32).repeat(
            pc.list_value_length(featurized["cues"])
        ),
        pc.list_flatten(featurized["cues"]).to_numpy(),
        featurized["is_toxic"].to_numpy(),
        featurized["count"].to_numpy(),
    )
    regularization = _select_regularization(
        examples, featurized["is_held_back"].to_numpy(), prior, config
    )
    weights, bias = _fit_weights(examples, prior, regularization, config.steps)
    nonzero_indices = np.flatnonzero(weights)
    return ToxicityModel(
        feature_hashes[nonzero_indices], weights[nonzero_indices], bias
    )


def predict_toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Return a toxicity score from 0 to 1 for the full text. Null or empty text has no features."""

    def score_batch(texts: pa.Array) -> pa.Array:
        doc_indices, feature_indices = _match_features(
            model.cues, texts.cast(pa.large_string())
        )
        return pa.array(
            _sigmoid(
                model.bias
                + np.bincount(doc_indices, model.weights[feature_indices], len(texts))
            )
        )

    return vectorized(score_batch, "double")(text)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity `score` column, replacing any existing column of that name.

    Each text is scored independently and without truncation. Duplicate rows are preserved, and
    empty input produces empty output.
    """
    return docs.withColumn("score", predict_toxicity("text", model))


def risk_and_gradient(
    examples: TrainingExamples,
    sample_weights: tuple[np.ndarray, np.ndarray],
    parameters: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Compute the non-negative PU risk under the sigmoid loss, and its gradient.

    `parameters` holds the weights followed by the bias. If the risk on clean text is below zero,
    the returned gradient is the one that corrects this instead.
    """
    (rows, features, _, counts), (pos_weights, neg_weights) = examples, sample_weights
    probs = _sigmoid(
        parameters[-1] + _scatter_add(rows, parameters, features, len(counts))
    )
    clean_risk = (neg_weights * probs).sum()
    logit_grads = (
        (-neg_weights if clean_risk < 0 else neg_weights - pos_weights)
        * probs
        * (1 - probs)
    )
    gradient = np.append(
        _scatter_add(features, logit_grads, rows, len(parameters) - 1),
        logit_grads.sum(),
    )
    return (pos_weights * (1 - probs)).sum() + max(clean_risk, 0), gradient


def fit_non_negative_risk(
    examples: TrainingExamples, prior: float, sparsity: float, steps: int
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias with Adam, minimizing risk plus an L1 penalty of `sparsity`."""
    num_features = examples.features.max(initial=-1) + 1
    sample_weights = examples.shares(prior)
    parameters = np.append(np.zeros(num_features), _log_odds(prior))
    first_moment = np.zeros(num_features + 1)
    second_moment = np.zeros(num_features + 1)
    active_set = examples
    for step in range(1, steps + 1):
        is_full_pass = step % _EARLY_STOPPING_STEPS == 1
        _, gradient = risk_and_gradient(
            examples if is_full_pass else active_set, sample_weights, parameters
        )
        gradient[:-1] += sparsity
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        scale = np.sqrt(second_moment / (1 - 0.999**step)) + 1e-12
        parameters -= _LEARNING_RATE * first_moment / (1 - 0.9**step) / scale
        np.maximum(parameters[:-1], 0, out=parameters[:-1])
        if is_full_pass:
            active_set = examples.only((parameters > 0)[examples.features])
    return parameters[:-1], float(parameters[-1])


def _fit_weights(
    examples: TrainingExamples, prior: float, regularization: Regularization, steps: int
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias. Features below the log-likelihood ratio threshold get zero weight."""
    rows, features, is_positive, counts = examples
    counts_by_class = counts * is_positive, counts * ~is_positive
    doc_freqs = [
        _scatter_add(features, row_counts, rows, features.max(initial=-1) + 1)
        for row_counts in counts_by_class
    ]
    is_selected = (
        _log_likelihood_ratio(*doc_freqs, *map(np.sum, counts_by_class))
        >= regularization.evidence
    )
    selected = examples.only(is_selected[features])
    weights = np.zeros(len(is_selected))
    selected = selected._replace(
        features=(np.cumsum(is_selected, dtype=np.int32) - 1)[selected.features]
    )
    weights[is_selected], bias = fit_non_negative_risk(
        selected, prior, regularization.sparsity, steps
    )
    return weights, bias


def _select_regularization(
    examples: TrainingExamples,
    is_holdout: np.ndarray,
    prior: float,
    config: TrainingConfig,
) -> Regularization:
    """Select the strongest regularization with holdout risk within one standard error of the minimum."""
    train = examples._replace(copies=examples.copies * ~is_holdout)
    holdout = examples._replace(copies=examples.copies * is_holdout)
    class_counts = [
        np.bincount(split.is_positive, split.copies) for split in (train, holdout)
    ]
    if not np.all(class_counts):
        return config.fits[0]
    std_error = prior / np.sqrt(class_counts[1][1])
    risks = {}
    for candidate in config.fits:
        parameters = np.append(*_fit_weights(train, prior, candidate, config.steps))
        risks[candidate], _ = risk_and_gradient(
            holdout, holdout.shares(prior), parameters
        )
        # Risk is non-negative, so no later candidate could be selected over this one.
        if risks[candidate] <= std_error:
            break
    return next(
        candidate
        for candidate, risk in risks.items()
        if risk <= min(risks.values()) + std_error
    )


def _sample(docs: DataFrame, config: TrainingConfig) -> DataFrame:
    texts = docs.select(
        "doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    )
    num_texts, total_bytes = texts.agg(
        F.count("*"), F.sum(F.octet_length("text"))
    ).first()
    fraction = min(
        config.sample_texts / (num_texts or 1), config.sample_bytes / (total_bytes or 1)
    )
    uniform_hash = (
        F.pmod(F.xxhash64(F.lit(config.seed), "doc_id", "text"), F.lit(2**52)) / 2**52
    )
    return texts.filter(uniform_hash < fraction).select("text")


def _select_candidate_features(
    sample: DataFrame, num_toxic: int, num_unlabelled: int, min_llr: float
) -> np.ndarray:
    """Return the sorted hashes of words and stems with a toxicity log-likelihood ratio >= `min_llr`."""

    def compute_llr(toxic_freqs: pa.Array, unlabelled_freqs: pa.Array) -> pa.Array:
        return pa.array(
            _log_likelihood_ratio(
                toxic_freqs.to_numpy(),
                unlabelled_freqs.to_numpy(),
                num_toxic,
                num_unlabelled,
            )
        )

    candidates = (
        map_batches(
            sample, _count_document_frequencies, "cue long, texts long, toxic long"
        )
        .groupBy("cue")
        .agg(*aliased_exprs(toxic="sum(toxic)", others="sum(texts - toxic)"))
        .filter("toxic > 0")
        .filter(vectorized(compute_llr, "double")("toxic", "others") >= min_llr)
    )
    return np.sort(candidates.select("cue").toArrow()["cue"].to_numpy())


def _log_likelihood_ratio(
    toxic_freqs: np.ndarray,
    unlabelled_freqs: np.ndarray,
    num_toxic: int,
    num_unlabelled: int,
) -> np.ndarray:
    """Return each feature's log-likelihood ratio, or 0 if it is not overrepresented in toxic texts."""

    def log_likelihood(doc_freqs: np.ndarray, texts: int) -> np.ndarray:
        return sum(
            n * np.log(np.maximum(n, 1) / texts) for n in (doc_freqs, texts - doc_freqs)
        )

    per_class_ll = log_likelihood(toxic_freqs, num_toxic) + log_likelihood(
        unlabelled_freqs, num_unlabelled
    )
    llr = per_class_ll - log_likelihood(
        toxic_freqs + unlabelled_freqs, num_toxic + num_unlabelled
    )
    return np.where(toxic_freqs / num_toxic > unlabelled_freqs / num_unlabelled, llr, 0)


def _hash_words_and_stems(
    vocabulary: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word indices and feature hashes, first for whole words and then for each stem length."""
    yield np.arange(len(vocabulary)), hash_strings(vocabulary).view(np.int64)
    lengths = pc.utf8_length(vocabulary).to_numpy()
    for length in _STEM_LENGTHS:
        word_indices = np.flatnonzero(lengths >= length)
        stems = pc.utf8_slice_codeunits(
            vocabulary.take(word_indices), 0, length
        ).dictionary_encode()
        yield word_indices, ~hash_strings(stems.dictionary).view(np.int64)[
            stems.indices.to_numpy()
        ]


def _pack_doc_feature_pairs(
    words: EncodedWords, word_indices: np.ndarray, feature_indices: np.ndarray
) -> np.ndarray:
    """Return distinct (document index, feature index) pairs, each packed into a 64-bit integer."""
    word_to_feature = np.full(len(words.vocabulary), -1)
    word_to_feature[word_indices] = feature_indices
    matches = np.flatnonzero((word_to_feature >= 0)[words.codes])
    pairs = np.sort(words.owners[matches] << 32 | word_to_feature[words.codes[matches]])
    return pairs[find_run_starts(pairs)]


def _match_features(cues: np.ndarray, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (document index, feature index) matches for the hashes in `cues`."""
    words, pairs = extract_letter_words(texts), []
    for word_indices, hashes in _hash_words_and_stems(words.vocabulary):
        feature_indices = pc.index_in(hashes, pa.array(cues)).fill_null(-1).to_numpy()
        pairs.append(_pack_doc_feature_pairs(words, word_indices, feature_indices))
    return np.divmod(np.sort(np.concatenate(pairs)), 1 << 32)


def _count_document_frequencies(sample: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    words = extract_letter_words(sample["text"])
    is_toxic = np.asarray(sample["is_toxic"])
    for word_indices, hashes in _hash_words_and_stems(words.vocabulary):
        feature_hashes, codes = np.unique(hashes, return_inverse=True)
        doc_indices, feature_indices = np.divmod(
            _pack_doc_feature_pairs(words, word_indices, codes), 1 << 32
        )
        doc_freqs = np.bincount(feature_indices, minlength=len(feature_hashes))
        toxic_freqs = np.bincount(
            feature_indices[is_toxic[doc_indices]], minlength=len(feature_hashes)
        )
        yield pa.record_batch(
            {"cue": feature_hashes, "texts": doc_freqs, "toxic": toxic_freqs}
        )


def _build_feature_lists(cues: np.ndarray, texts: pa.Array) -> pa.Array:
    doc_indices, feature_indices = _match_features(cues, texts)
    offsets = np.searchsorted(doc_indices, np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), feature_indices.astype(np.int32)
    )


def _scatter_add(
    targets: np.ndarray, values: np.ndarray, sources: np.ndarray, size: int
) -> np.ndarray:
    """Sum `values[sources]` by target index."""
    totals = np.zeros(size)
    for start in range(0, len(targets), _ENTRY_BATCH_SIZE):
        batch = slice(start, start + _ENTRY_BATCH_SIZE)
        totals += np.bincount(targets[batch], values.take(sources[batch]), size)
    return totals


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _log_odds(probability: float) -> float:
    return float(np.log(max(probability, 1e-12) / max(1 - probability, 1e-12)))
