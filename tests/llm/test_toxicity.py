"""Tests for the positive-unlabelled (PU) toxicity classifier. The insults here are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest

from shelfwork.llm import queries
from shelfwork.llm.toxicity import (
    TrainingExamples,
    TrainingConfig,
    fit_non_negative_risk,
    risk_and_gradient,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, sample, words
from tests.support import collect_row_counts, sample_dir


def test_classifies_held_out_documents(spark):
    labels = dict(sample(spark, "labels", "doc_id", "toxic", scale="sf0.1"))
    predictions = queries.document_toxicity(spark, sample_dir("sf0.1")).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in predictions
    )
    false_positive_rate, recall = (
        np.mean(
            [
                row.predicted
                for row in predictions
                if row.held_out and labels.get(row.doc_id) == label
            ]
        )
        for label in (0, 1)
    )
    assert false_positive_rate < 0.02 and recall > 0.85


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    data_dir = sample_dir("sf0.01")
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    spark.read.parquet(f"{data_dir}/labels.parquet").selectExpr(
        "doc_id", "if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic) AS toxic"
    ).write.parquet(str(tmp_path / "labels.parquet"))
    flipped_results = collect_row_counts(
        queries.document_toxicity(spark, str(tmp_path))
    )
    assert flipped_results == collect_row_counts(
        queries.document_toxicity(spark, data_dir)
    )


def test_detects_toxic_texts_in_unlabelled_data(spark):
    rng = random.Random(0)
    vocabulary = words(rng, 300)

    def make_text(is_toxic: bool) -> str:
        return " ".join(
            rng.choices(vocabulary, k=30) + [f"Zorblax{rng.choice('aeo')}!"] * is_toxic
        )

    unlabelled = [(n, make_text(n % 5 == 0)) for n in range(1500)]
    positives_df = make_documents(
        spark, [(None, make_text(True)) for _ in range(100)] + [(1, None)]
    )
    model = train_toxicity_model(
        positives_df,
        make_documents(spark, unlabelled),
        0.2,
        TrainingConfig(sample_texts=1000),
    )
    long_text = " ".join(words(rng, 200_000, "hjw"))
    rows = [
        *unlabelled,
        (5, f"{long_text} zorblaxu"),
        (1, long_text),
        *((1, text) for text in EDGE_CASE_TEXTS),
    ]
    scored_rows = (
        score_toxicity(make_documents(spark, rows), model)
        .select("doc_id", "score")
        .collect()
    )
    assert [score >= 0.5 for _, score in scored_rows] == [
        doc_id % 5 == 0 for doc_id, _ in rows
    ]


@pytest.mark.parametrize("variety", [100, 600])
def test_learns_many_rare_insults(spark, variety):
    rng = random.Random(variety)
    vocabulary = words(rng, 3000)
    insults = words(rng, variety, "chjqvwxyz")

    def make_dataset(count: int, toxic_interval: int):
        labels = [int(n % toxic_interval == 0) for n in range(count)]
        texts = (
            rng.choices(vocabulary, k=30) + rng.choices(insults, k=label)
            for label in labels
        )
        return make_documents(spark, zip(labels, map(" ".join, texts)))

    model = train_toxicity_model(
        make_dataset(5000, 1), make_dataset(10_000, 20), prior=0.05
    )
    predictions_df = score_toxicity(make_dataset(4000, 2), model).selectExpr(
        "doc_id", "int(score >= 0.5) AS hit"
    )
    positive_rates = dict(predictions_df.groupBy("doc_id").avg("hit").collect())
    assert positive_rates[1] >= 0.9 and positive_rates[0] < 0.02, positive_rates


@pytest.mark.parametrize(("lean", "is_overfitted"), [(0, False), (9, True)])
def test_risk_and_gradient_match_dense_reference(lean, is_overfitted):
    rng, prior = np.random.default_rng(0), 0.4
    is_positive = np.arange(60) < 20
    sample_weights = rng.integers(1, 4, 60)
    features = np.column_stack([is_positive, rng.random((60, 7)) < 0.3])
    parameters = np.array([lean, *rng.random(7), -3])

    def risk_terms(parameters) -> np.ndarray:
        probabilities = 1 / (1 + np.exp(-(features @ parameters[:-1]) - parameters[-1]))
        positive_mean = np.average(probabilities, weights=sample_weights * is_positive)
        unlabelled_mean = np.average(
            probabilities, weights=sample_weights * ~is_positive
        )
        return np.array(
            [prior * (1 - positive_mean), unlabelled_mean - prior * positive_mean]
        )

    examples = TrainingExamples(*np.nonzero(features), is_positive, sample_weights)
    risk, gradient = risk_and_gradient(examples, examples.shares(prior), parameters)
    jacobian = [
        (risk_terms(parameters + d) - risk_terms(parameters - d)) / 2e-6
        for d in 1e-6 * np.eye(9)
    ]
    assert (risk_terms(parameters)[1] < 0) == is_overfitted
    assert risk == pytest.approx(risk_terms(parameters).clip(0).sum())
    assert gradient == pytest.approx(
        np.dot(jacobian, [0, -1] if is_overfitted else [1, 1]), abs=1e-8
    )


def test_risk_stays_non_negative_when_overfitting_positives():
    num_positives = 50
    num_unlabelled = 200
    prior = 0.3
    is_positive = np.arange(num_positives + num_unlabelled) < num_positives
    positive_indices = np.arange(num_positives)
    examples = TrainingExamples(
        positive_indices, positive_indices, is_positive, np.ones(len(is_positive))
    )
    weights, bias = fit_non_negative_risk(examples, prior, sparsity=5e-5, steps=600)
    negative_class_risk = 1 / (1 + np.exp(-bias)) - prior * np.mean(
        1 / (1 + np.exp(-bias - weights))
    )
    # Without the non-negative correction, this risk would approach -prior.
    assert negative_class_risk > -0.03


@pytest.mark.parametrize(
    ("toxic", "prior"), [([], 0.1), ([(1, "a")], 0), ([(1, "a")], 1)]
)
def test_scores_equal_prior_for_degenerate_training_input(spark, toxic, prior):
    docs = make_documents(spark, [(1, "a"), (2, None)])
    model = train_toxicity_model(make_documents(spark, toxic), docs, prior)
    scores = [row.score for row in score_toxicity(docs, model).collect()]
    assert scores == pytest.approx([prior] * 2, abs=1e-9)
