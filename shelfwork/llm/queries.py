"""Queries that run each corpus operator on a full input table and return a row-level report.

Outputs that would be as large as the text itself are reported as digests.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.llm import chats, language, mixing, repeats, secrets, stages, toxicity
from shelfwork.llm.arrays import sha256_digests
from shelfwork.llm.decontamination import find_contamination
from shelfwork.llm.embedding_duplicates import embedding_duplicate_groups
from shelfwork.llm.filter_audit import DuplicateFilter, audit_filters, evaluate_filters
from shelfwork.llm.frames import store, vectorized
from shelfwork.llm.near_duplicates import (
    NearDuplicateConfig,
    find_near_duplicate_groups,
)
from shelfwork.operators.joins import skew_join


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share 80% of their two-word shingles and report which one to keep."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs, NearDuplicateConfig(shingle_words=2))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group same-label vectors at a cosine threshold of 0.93 and report which one to keep."""
    return embedding_duplicate_groups(read_table(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, training on the 75% that are not `held_out`."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    model = language.train_language_model(docs.filter("NOT held_out"))
    predictions = language.identify_languages(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    tokenizer = stages.load_default_tokenizer(spark, tokenizer_dir)
    digest_udf = vectorized(
        _digest_round_trips, "n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
    # Spark runs chained UDFs in one Python worker, so only the digests are sent back to the JVM.
    digests = digest_udf(tokenizer.round_trip("text")).alias("digests")
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", digests).select("doc_id", "digests.*")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's matches as `kind:start:end`, with counts and a digest for base rules.

    Spans cover the full match, so an assignment's span starts at the variable name.
    """

    def findings_for_rules(*rules: secrets.Rule) -> Column:
        return F.filter(
            "findings", lambda finding: finding["kind"].isin([r.kind for r in rules])
        )

    def format_spans(findings: Column) -> Column:
        matches = F.transform(
            findings,
            lambda f: F.struct(
                *(f[n].alias(n) for n in ("match_start", "rule", "kind", "end"))
            ),
        )
        spans = F.transform(
            F.sort_array(matches),
            lambda m: F.concat_ws(":", m["kind"], m["match_start"], m["end"]),
        )
        return F.array_join(spans, ",")

    return secrets.scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(findings_for_rules(r)).cast("bigint").alias(f"n_{r.kind}")
            for r in secrets.BASE_RULES
        ),
        F.sha2(format_spans(findings_for_rules(*secrets.BASE_RULES)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("findings")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is in repeats of 100+ bytes, with a digest of the rest."""
    return repeats.remove_repeats(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def rendered_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as ChatML with `start:end` spans, dropping prefixes of longer ones."""
    rendered = chats.format_chats(read_table(spark, data_dir, "conversations"))
    spans = F.transform(
        "trained_spans", lambda span: F.concat_ws(":", span["start"], span["end"])
    )
    return rendered.withColumn("trained_spans", F.array_join(spans, ","))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word count in the production mix, alongside its source's target."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.plan_mix(
        docs, stages.assign_source_weights(docs), stages.MIX_BUDGET
    ).selectExpr(
        "doc_id",
        "size",
        "quotas[0].size AS source_size",
        "quotas[0].target AS target",
        "size * size(uses) AS taken",
        "source",
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the toxicity of every document, training on the 80% that are not `held_out`.

    Labels only supply the positive examples and the class prior. No negative examples are used.
    """
    held_out = _in_fold(0, of=5)
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    labels = read_table(spark, data_dir, "labels").filter(
        ~held_out & F.col("toxic").isin(0, 1)
    )
    doc_labels = store(labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    prior = doc_labels.agg(F.avg("toxic")).first()[0] or 0.0
    unlabelled = docs.filter("NOT held_out")
    positives = toxicity.sample_confirmed_texts(
        unlabelled, doc_labels.filter("toxic = 1")
    )
    model = toxicity.train_toxicity_model(positives, unlabelled, prior)
    scored = toxicity.score_toxicity(docs, model)
    return scored.selectExpr(
        "doc_id", "held_out", "score", "int(score >= 0.5) AS predicted"
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit what five quality filters remove per language, at each step of all 120 orderings.

    A drops texts of under 100 words, B those with under 80% distinct words, C those with over 10%
    capitals, D those with markup symbols, and E exact duplicates. Labels are used to count the good
    and toxic documents removed.
    """
    docs = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        "coalesce(string(lang), '') AS part",
        "coalesce(string(text), '') AS text",
    )
    docs = docs.withColumn(
        "words", F.regexp_extract_all("text", F.lit(r"[^ \t-\r]+"), 0)
    )
    num_words = F.size("words").cast("bigint")
    num_chars = F.length("text").cast("bigint")
    filters = {
        "A": num_words < 100,
        "B": 100 * F.size(F.array_distinct("words")).cast("bigint") < 80 * num_words,
        "C": 100 * F.regexp_count("text", F.lit("[A-Z]")).cast("bigint")
        > 10 * num_chars,
        "D": F.col("text").rlike("[#$%&*|]"),
        "E": DuplicateFilter(F.col("text")),
    }
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id")
    labels = labels.agg(
        F.expr("any(quality = 1) AS good"), F.expr("any(toxic = 1) AS toxic")
    )
    filter_results = skew_join(
        evaluate_filters(docs, filters, part=docs.part), labels, "doc_id", "left"
    )
    losses = {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")}
    audit = audit_filters(filter_results, list(filters), "part", losses)
    return audit.withColumn("filter_order", F.array_join("filter_order", "")).drop(
        "filter"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark 10-grams, and the matching items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the id string's CRC-32 modulo `of` equals `fold`. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _digest_round_trips(round_trips: pa.Array) -> pa.Array:
    id_lists, decoded = round_trips.flatten()
    counts = id_lists.value_lengths().cast(pa.int64())
    ids = np.split(id_lists.flatten().to_numpy().astype("<u4"), np.cumsum(counts))[:-1]
    digests = map(sha256_digests, (ids, decoded.cast(pa.large_binary()).to_pylist()))
    names = ["n_tokens", "ids_sha256", "decoded_sha256"]
    return pa.StructArray.from_arrays([counts, *digests], names)
