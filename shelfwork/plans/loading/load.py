"""Populate a store from delivery files or synthetic data, and validate its constraints."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.functions.money import cast_decimals_to_double
from shelfwork.functions.spelling import CATALOG_RULES, SpellingRules
from shelfwork.models.identities import apply_identities, resolve_author_identities
from shelfwork.operators import cleaning, constraints, normalize
from shelfwork.operators.outcomes import (
    filter_accepted,
    if_rejected_sql,
    filter_rejected,
    union_all,
)
from shelfwork.operators.reports import refresh_expenses
from shelfwork.schemas import RAW_COLUMNS
from shelfwork.scratch import discarding_steps, materialize, run_concurrently
from shelfwork.sources import generator
from shelfwork.sources.store import (
    EXPORT_NAMES,
    Store,
    create_empty_table,
    payment_methods,
)
from shelfwork.sources.tsv import read_staging_tsv
from shelfwork.sources.warehouse import Transaction, Warehouse

_REJECTED_TABLE = "rejected_rows"
_REPORT_TABLE = "constraint_report"
_AMOUNT_COLUMNS = {"editions": "price", "sales": "price", "users": "expenses"}


def load_bookstore(
    spark: SparkSession,
    delivery_dir: str,
    out_dir: str,
    rules: SpellingRules = CATALOG_RULES,
    learn_authors: bool = False,
) -> DataFrame:
    """Load a delivery into the store's eight tables and return their row counts and total amounts.

    `delivery_dir` contains `books_raw.tsv`, `prices_raw.tsv`, `users_raw.tsv` and `sales_raw.tsv`,
    each a file or a directory. The tables are committed atomically with `rejected_rows` and
    `constraint_report`. They may overwrite an earlier load, but the job fails if other jobs have
    added tables, because a full load reassigns book ids. Merge into such a store instead.

    If `learn_authors` is set, author name variants that `rules` misses are also found and merged.
    """
    warehouse = Warehouse(spark, out_dir)
    if unexpected_tables := set(warehouse.tables()) - {
        *constraints.LOADED_RULES,
        _REJECTED_TABLE,
        _REPORT_TABLE,
    }:
        raise ValueError(
            f"{out_dir} is in use: it also holds {sorted(unexpected_tables)}"
        )
    staged = {
        table: read_staging_tsv(spark, f"{delivery_dir}/{table}.tsv", columns)
        for table, columns in RAW_COLUMNS.items()
    }
    prices = cleaning.clean_prices(filter_accepted(staged["prices_raw"]))
    catalog = cleaning.clean_catalog(
        filter_accepted(staged["books_raw"]).drop("line"), rules
    )
    if learn_authors:
        catalog = apply_identities(catalog, resolve_author_identities(catalog))

    with discarding_steps(), warehouse.transaction() as transaction:
        transaction.replace("payment_methods", payment_methods(spark))
        transaction.replace("discounts", create_empty_table(spark, "discounts"))
        run_concurrently(
            lambda: _load_catalog(transaction, catalog, prices),
            lambda: _load_sales_and_users(transaction, staged, prices),
        )
        tables = {table: transaction.read(table) for table in constraints.LOADED_RULES}
        report = constraints.check_constraints(tables, constraints.LOADED_RULES)
        transaction.replace(_REPORT_TABLE, report)

    return union_all(
        warehouse.read(table).selectExpr(
            f"'{table}' AS table_name",
            "count(*) AS row_count",
            f"CAST(sum({_AMOUNT_COLUMNS.get(table, 'NULL')}) AS double) AS amount",
        )
        for table in constraints.LOADED_RULES
    )


def _load_catalog(
    transaction: Transaction, catalog: DataFrame, prices: DataFrame
) -> None:
    """Write the books, authors, editions and relations."""
    catalog = materialize(catalog)
    books, authors = run_concurrently(
        lambda: normalize.build_books(catalog), lambda: normalize.build_authors(catalog)
    )
    transaction.replace("books", books)
    transaction.replace("authors", authors)
    editions = normalize.build_editions(catalog, books, prices)
    transaction.replace("editions", _add_missing_columns("editions", editions))
    transaction.replace("relations", normalize.build_relations(catalog, books, authors))


def _load_sales_and_users(
    transaction: Transaction, staged: dict[str, DataFrame], prices: DataFrame
) -> None:
    """Write the sales and users, and the rejected lines from all four files."""
    users = cleaning.clean_users(filter_accepted(staged["users_raw"]))
    # The sales file is by far the largest, so it is read and parsed only once.
    sales = cleaning.clean_sales(
        staged["sales_raw"].withColumnRenamed("reason", "unstaged")
    )
    sales = sales.withColumn("reason", F.coalesce("unstaged", "reason")).drop(
        "unstaged", "raw"
    )
    sales = materialize(sales.selectExpr("* EXCEPT (line)", if_rejected_sql("line")))
    validated_tables = [*(staged | {"sales_raw": sales}).items(), ("users_raw", users)]
    rejected_rows = union_all(
        filter_rejected(df).selectExpr(f"'{table}' AS table_name", "line", "reason")
        for table, df in validated_tables
    )
    transaction.replace(_REJECTED_TABLE, rejected_rows)
    transaction.replace("sales", normalize.build_sales(sales, prices))
    users = _add_missing_columns("users", filter_accepted(normalize.build_users(users)))
    transaction.replace(
        "users", refresh_expenses(users, transaction.read("sales")).drop("copies")
    )


def _add_missing_columns(table: str, rows: DataFrame) -> DataFrame:
    """Add null columns for the fields in the table's schema that a delivery does not provide."""
    return union_all([create_empty_table(rows.sparkSession, table), rows])


def generate_store(
    spark: SparkSession, out_dir: str, size: int, seed: int, today: date
) -> DataFrame:
    """Write a synthetic store of nine tables and return its sales. One unit of `size` is 50 sales.

    Nothing is committed unless every key is unique and every foreign key resolves.
    """
    warehouse = Warehouse(spark, out_dir)
    with warehouse.transaction() as transaction:
        for table, df in generator.generate_tables(spark, size, seed, today).items():
            transaction.replace(table, df)
        tables = {table: transaction.read(table) for table in constraints.COPY_RULES}
        report = constraints.check_constraints(tables, constraints.COPY_RULES)
        if violations := report.filter("violations > 0").collect():
            raise RuntimeError(
                f"the generated store breaks its constraints: {violations}"
            )
    return cast_decimals_to_double(warehouse.read("sales").drop("invoiceid", "isbn"))


def generate_bookstore(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = 0,
    today: date = date(2017, 10, 31),
) -> DataFrame:
    """Generate a synthetic store scaled to a real store's user count, using none of its data."""
    store = Store(spark, data_dir)
    size = max(1, math.ceil(store.users.count() / generator.ROWS_PER_UNIT["users"]))
    return generate_store(spark, out_dir or store.warehouse.root, size, seed, today)


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of every key, foreign key, not-null and length constraint."""
    store = Store(spark, data_dir)
    tables = {table: store.table(table) for table in constraints.STORE_RULES}
    report = constraints.check_constraints(tables, constraints.STORE_RULES)
    export_names = {
        table: name
        for table, name in EXPORT_NAMES.items()
        if not store.is_committed(table)
    }
    return report.replace(export_names, subset=["table_name"])
