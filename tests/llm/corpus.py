"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import sample_dir

# Names that operators use for output and intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = "score size key kept findings count uses token_ids fingerprint start block a.b".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "123 456 !?",
    "\0",
    "é́ \U0001f4da 漢字 Σ İ",
]


def words(
    rng: random.Random, count: int, alphabet: str = "bdfgklmnprstaeiou"
) -> list[str]:
    """Generate `count` random words of three to seven letters."""
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(count)]


def replace_random_words(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    """Return a copy of `original` with `num_edits` words replaced at random."""
    edited = list(original)
    for index in rng.sample(range(len(edited)), num_edits):
        (edited[index],) = words(rng, 1)
    return edited


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame with `doc_id`, `text`, any extra columns and `CONFLICTING_COLUMNS`."""
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), f"doc_id long, text string{extra_schema}")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names, which operators must ignore without failing."""
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def sample(
    spark: SparkSession, table: str, *columns: str, scale: str = "sf0.001"
) -> list[tuple]:
    """Collect the given columns of a sample table as tuples."""
    df = spark.read.parquet(f"{sample_dir(scale)}/{table}.parquet").select(*columns)
    return list(map(tuple, df.collect()))
