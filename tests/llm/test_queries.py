"""Full-table report queries match their SQL specs and handle empty tables."""

from __future__ import annotations

import duckdb
import pytest

from shelfwork.llm import queries
from shelfwork.specs import load_spec_sql
from tests.support import sample_dir

TABLES = ["documents", "embeddings", "labels", "conversations", "benchmark"]


@pytest.fixture(scope="module")
def empty_corpus(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty_corpus")
    for table in TABLES:
        empty_query = f"FROM '{sample_dir('sf0.001')}/{table}.parquet' LIMIT 0"
        duckdb.connect().sql(f"COPY ({empty_query}) TO '{data_dir}/{table}.parquet'")
    return str(data_dir)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_duplicate_documents, "near_duplicate_documents"),
        (queries.near_duplicate_embeddings, "near_duplicate_embeddings"),
        (queries.document_secrets, "base_secrets"),
        (queries.source_mix, "source_targets"),
        (queries.filter_interactions, "filter_interactions"),
        (queries.benchmark_contamination, "benchmark_contamination"),
    ],
)
def test_query_matches_sql_spec_on_shared_columns(spark, query, statement):
    data_dir = sample_dir("sf0.01")
    connection = duckdb.connect()
    for table in TABLES:
        connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    expected = connection.sql(load_spec_sql(statement))
    actual = query(spark, data_dir).select(expected.columns).collect()
    assert sorted(map(tuple, actual)) == list(
        map(pytest.approx, sorted(expected.fetchall()))
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_documents,
        queries.near_duplicate_embeddings,
        queries.document_languages,
        queries.token_round_trips,
        queries.document_secrets,
        queries.repeated_passages,
        queries.rendered_chats,
        queries.source_mix,
        queries.document_toxicity,
        queries.filter_interactions,
        queries.benchmark_contamination,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
