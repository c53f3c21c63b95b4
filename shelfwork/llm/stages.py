"""Pipeline stages that turn raw documents into training tokens, with their production settings.

Each stage takes the session, the previous stage's output, and the input table directory. All stages
process texts without truncation, pass extra columns through, and return no rows for empty input.
"""

from __future__ import annotations

import os
from itertools import cycle

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.llm import language, mixing, near_duplicates, secrets, tokenization
from shelfwork.llm.arrays import sha256_digests
from shelfwork.llm.frames import vectorized

MIN_LANGUAGE_SCORE = 0.5
# Weights assigned to sources round-robin, and the size of the mix relative to the corpus.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_SOURCES = 100_000
TOKENIZER_FILE = "word_bpe_49k.json"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Train a classifier on the `lang` labels and drop documents in none of those languages.

    A document is dropped if its text is null or has no letters, or if its top language is no more
    likely than all others combined. If no row has a label, only the first check applies. Duplicate
    rows are kept or dropped together.
    """
    model = language.train_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return docs.filter(
        language.predict_language("text", model)["score"] > MIN_LANGUAGE_SCORE
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the smallest id in each group of documents sharing 80% of their five-word shingles.

    Rows with a null id, null text or no words are never grouped and are kept. Rows with the same
    id and text are deduplicated.
    """
    return near_duplicates.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask credentials and update `n_chars` if present. All rows are kept, including null texts."""
    redacted = secrets.redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("bigint"), "n_chars")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample each document zero, one or two times so that the mix matches the source weights.

    Null is treated as its own source, null or empty texts have zero words, and duplicate rows count
    as separate documents.
    """
    return mixing.mix_sources(docs, assign_source_weights(docs), MIX_BUDGET)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode each row as `token_ids`, with a digest of the decoded text for downstream validation.

    The token columns replace `text`; `source` and all other columns are preserved. A null or empty
    text has no tokens, and each copy of a document is encoded.
    """
    round_trip = load_default_tokenizer(spark).round_trip("text")
    digest_udf = vectorized(
        _digest_decoded, "token_ids array<int>, decoded_sha256 string"
    )
    tokens = F.col("text")
    fields = {"n_tokens": F.size(tokens["token_ids"]).cast("bigint")}
    fields |= {field: tokens[field] for field in ("token_ids", "decoded_sha256")}
    return (
        docs.withColumn("text", digest_udf(round_trip)).withColumns(fields).drop("text")
    )


def assign_source_weights(docs: DataFrame) -> dict[str | None, int]:
    """Assign `SOURCE_WEIGHTS` round-robin to the sources in code point order, nulls last."""
    sources = docs.select(F.col("source").cast("string")).distinct()
    rows = sources.orderBy(F.asc_nulls_last("source")).take(MAX_SOURCES + 1)
    if len(rows) > MAX_SOURCES:
        raise ValueError(f"there are more than {MAX_SOURCES} sources; group them first")
    return dict(zip((row.source for row in rows), cycle(SOURCE_WEIGHTS)))


def load_default_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> tokenization.Tokenizer:
    """Load `TOKENIZER_FILE` from `tokenizer_dir`, defaulting to the local path `$TOKENIZER_DIR`."""
    if tokenizer_dir is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
            )
        tokenizer_dir = f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    return tokenization.Tokenizer(spark, f"{tokenizer_dir}/{TOKENIZER_FILE}")


def _digest_decoded(round_trips: pa.Array) -> pa.Array:
    ids, decoded = round_trips.flatten()
    digests = sha256_digests(decoded.cast(pa.large_binary()).to_pylist())
    return pa.StructArray.from_arrays([ids, digests], ["token_ids", "decoded_sha256"])
