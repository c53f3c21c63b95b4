"""Five-stage pipeline from raw documents to training tokens. Each stage feeds the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwork.llm import stages
from shelfwork.llm.frames import store
from shelfwork.llm.queries import read_table
from shelfwork.scratch import release_materialized, discarding_steps

STAGES = [
    ("language_id", stages.keep_known_languages),
    ("near_dedup", stages.drop_near_duplicates),
    ("secret_scan", stages.redact_secrets),
    ("source_mix", stages.mix_sources),
    ("bpe_encode", stages.encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in `sf_dir`.

    Each stage's output is checkpointed as Parquet under `spark.checkpoint.dir` and read back by the
    next stage, so losing an executor recomputes at most part of one stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with discarding_steps() as keep:
            previous_docs, docs = docs, keep(store(stage(spark, docs, sf_dir)))
        release_materialized(previous_docs)
    return docs
