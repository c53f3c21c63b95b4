"""Parquet enforces no constraints, so they are declared as data and checked or enforced by jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork import sizing
from shelfwork.operators.joins import HotKeys, skew_join
from shelfwork.operators.outcomes import first_match_sql, union_all
from shelfwork.schemas import PAYMENT_METHODS
from shelfwork.scratch import materialize_if_needed


@dataclass(frozen=True)
class TableRules:
    """Constraints for one table. `foreign_keys` maps each column to the table it references."""

    primary_key: str = "id"
    not_null: Sequence[str] = ()
    foreign_keys: Mapping[str, str] = field(default_factory=dict)
    allowed_ids: Mapping[str, Sequence[int]] = field(default_factory=dict)
    max_length: Mapping[str, int] = field(default_factory=dict)


Rules = Mapping[str, TableRules]

# Violation predicates for a key (`number` or `text`); `n0` is its count in the primary key column.
_PRIMARY_KEY_VIOLATION = "(n0 > 1 OR (number IS NULL AND text IS NULL))"
_FOREIGN_KEY_VIOLATION = "n0 = 0 AND (number IS NOT NULL OR text IS NOT NULL)"
# Sample fraction that is sufficient to detect hot primary key values.
_KEY_SAMPLE_FRACTION = 0.01

# The live store, which credits authors by name and has fixed payment methods.
STORE_RULES: Rules = {
    "books": TableRules(not_null=["title"], max_length={"title": 512}),
    "book_authors": TableRules(
        not_null=["book_id", "author_name"],
        foreign_keys={"book_id": "books"},
        max_length={"author_name": 256},
    ),
    "editions": TableRules(
        primary_key="isbn",
        foreign_keys={"book_id": "books"},
        max_length={
            "isbn": 13,
            "editorial_name": 256,
            "editor_name": 256,
            "language": 20,
            "info": 1024,
        },
    ),
    "discounts": TableRules(
        not_null=["discount"],
        foreign_keys={"isbn": "editions"},
        max_length={"isbn": 13},
    ),
    "users": TableRules(max_length={"name": 128, "nick": 128, "card": 19}),
    "sales": TableRules(
        foreign_keys={
            "isbn": "editions",
            "user_id": "users",
            "discount_id": "discounts",
        },
        allowed_ids={"payment_method": range(len(PAYMENT_METHODS))},
        max_length={"isbn": 13},
    ),
}

# A freshly loaded store, with separate tables for authors and payment methods.
LOADED_RULES: Rules = {
    **{
        table: STORE_RULES[table]
        for table in ("books", "editions", "discounts", "users")
    },
    "authors": TableRules(max_length={"name": 256}),
    "relations": TableRules(
        not_null=["book_id", "author_id"],
        foreign_keys={"book_id": "books", "author_id": "authors"},
    ),
    "payment_methods": TableRules(max_length={"description": 128}),
    "sales": replace(
        STORE_RULES["sales"],
        foreign_keys={
            **STORE_RULES["sales"].foreign_keys,
            "payment_method": "payment_methods",
        },
        allowed_ids={},
    ),
}

# A store that also tracks physical copies and requires non-null prices.
COPY_RULES: Rules = {
    **LOADED_RULES,
    "editions": replace(LOADED_RULES["editions"], not_null=["price"]),
    "product": TableRules(
        foreign_keys={"edition_id": "editions"}, max_length={"edition_id": 13}
    ),
    "sales": replace(
        LOADED_RULES["sales"],
        not_null=["price", "sale_date"],
        foreign_keys={**LOADED_RULES["sales"].foreign_keys, "product_id": "product"},
    ),
}


def check_constraints(tables: Mapping[str, DataFrame], rules: Rules) -> DataFrame:
    """Return one row per check, pass or fail: `table_name`, `column_name`, `rule`, `violations`."""
    reports = [_check_keys(tables, rules)]
    for table, rule in rules.items():
        checks = [
            (table, c, "not_null", f"count_if({c} IS NULL)") for c in rule.not_null
        ]
        checks += [
            (table, column, "length", f"count_if(length({column}) > {limit})")
            for column, limit in rule.max_length.items()
        ]
        for column, ids in rule.allowed_ids.items():
            allowed = ", ".join(map(str, ids))
            checks.append(
                (table, column, "foreign_key", f"count_if({column} NOT IN ({allowed}))")
            )
        if checks:
            reports.append(_evaluate_checks(tables[table], checks))
    return union_all(reports)


def sort_tables_topologically(rules: Rules) -> list[str]:
    """Return table names in dependency order, with referenced tables first."""
    dependencies = {table: rule.foreign_keys.values() for table, rule in rules.items()}
    return list(TopologicalSorter(dependencies).static_order())


def find_broken_references(
    references: DataFrame, valid_keys: DataFrame, rejected_keys: DataFrame
) -> DataFrame:
    """Return each distinct referenced `value` missing from `valid_keys`, with a `dangles` flag.

    `dangles` is true unless the value is in `rejected_keys`. Each input must have a single column.
    """
    rejected_lookup = (
        rejected_keys.toDF("value").distinct().withColumn("was_there", F.lit(True))
    )
    return (
        references.toDF("value")
        .dropna()
        .distinct()
        .join(valid_keys.toDF("value"), "value", "left_anti")
        .join(rejected_lookup, "value", "left")
        .selectExpr("value", "was_there IS NULL AS dangles")
    )


def validate_rows(
    df: DataFrame, rule: TableRules, broken_refs: Mapping[str, DataFrame]
) -> DataFrame:
    """Add each row's first violation as `reason`: `missing`, `too_long`, `dangling` or `dependent`.

    `broken_refs` maps each foreign key to its `find_broken_references` result. Joining these instead
    of the full referenced tables avoids shuffling `df`, as long as few values are broken.
    """
    flagged_df = df
    for column, broken_keys in broken_refs.items():
        broken_keys = materialize_if_needed(
            broken_keys.toDF(column, f"_{column}_dangles")
        )
        flagged_df = skew_join(
            flagged_df, broken_keys, column, "left", HotKeys(df, column)
        )
    invalid_id_checks = [
        f"{c} NOT IN ({', '.join(map(str, ids))})"
        for c, ids in rule.allowed_ids.items()
    ]
    checks_by_reason = {
        "missing": [
            f"{column} IS NULL" for column in (rule.primary_key, *rule.not_null)
        ],
        "too_long": [
            f"length({column}) > {limit}" for column, limit in rule.max_length.items()
        ],
        "dangling": [
            *(f"_{column}_dangles" for column in broken_refs),
            *invalid_id_checks,
        ],
        "dependent": [f"NOT _{column}_dangles" for column in broken_refs],
    }
    reason = first_match_sql(
        **{r: " OR ".join(checks) for r, checks in checks_by_reason.items() if checks}
    )
    return flagged_df.selectExpr(*df.columns, f"{reason} AS reason")


def _check_keys(tables: Mapping[str, DataFrame], rules: Rules) -> DataFrame:
    """Check all primary and foreign keys by counting each value's occurrences, without a join.

    Hot keys are pre-aggregated before the shuffle. The partition count scales with table size, so
    the number of values per task stays roughly constant.
    """
    # The columns that hold each table's keys: its primary key, then the referencing foreign keys.
    key_columns = {
        target: [(target, rule.primary_key)] for target, rule in rules.items()
    }
    for table, rule in rules.items():
        for column, target in rule.foreign_keys.items():
            key_columns[target].append((table, column))

    key_counts, checks = [], []
    for target, columns in enumerate(key_columns.values()):
        for i, (table, column) in enumerate(columns):
            values = tables[table].selectExpr(f"{column} AS value")
            is_text = dict(values.dtypes)["value"] == "string"
            number, text = ("NULL", "value") if is_text else ("value", "NULL")
            key_counts.append(
                _count_key_occurrences(values, is_primary=not i).selectExpr(
                    f"{target} AS target",
                    f"{i} AS source",
                    f"bigint({number}) AS number",
                    f"string({text}) AS text",
                    "count",
                )
            )
            rule_name, violation_sql = (
                ("foreign_key", _FOREIGN_KEY_VIOLATION)
                if i
                else ("primary_key", _PRIMARY_KEY_VIOLATION)
            )
            checks.append(
                (
                    table,
                    column,
                    rule_name,
                    f"sum(if(target = {target} AND {violation_sql}, n{i}, 0))",
                )
            )
    group_keys = ("target", "number", "text")
    sources = range(max(map(len, key_columns.values())))
    count_exprs = [F.expr(f"sum(if(source = {i}, count, 0)) AS n{i}") for i in sources]
    partitioned = sizing.repartition_if_large(union_all(key_counts), *group_keys)
    return _evaluate_checks(partitioned.groupBy(*group_keys).agg(*count_exprs), checks)


def _count_key_occurrences(values: DataFrame, is_primary: bool) -> DataFrame:
    """Return partial counts: one or more rows per `value`, whose `count` sums to its frequency.

    Primary keys are mostly distinct. Pre-aggregating them would fill task memory without reducing
    the shuffle, so only the hot ones are aggregated.
    """
    unit_counts = values.selectExpr("value", "1L AS count")
    if sizing.is_small(values):
        return unit_counts
    if not is_primary:
        return values.groupBy("value").count()
    hot_keys = HotKeys(values, "value", values.sample(_KEY_SAMPLE_FRACTION, seed=0))
    is_hot = F.xxhash64("value").isin(list(hot_keys.tiles))
    return unit_counts.filter(~is_hot).union(
        values.filter(is_hot).groupBy("value").count()
    )


def _evaluate_checks(
    df: DataFrame, checks: Sequence[tuple[str, str, str, str]]
) -> DataFrame:
    """Evaluate all check aggregates in a single pass and unpivot them to one row per check."""
    totals = df.selectExpr(*(f"{check[3]} AS v{i}" for i, check in enumerate(checks)))
    stack_args = ", ".join(
        f"'{table}', '{column}', '{rule}', coalesce(v{i}, 0L)"
        for i, (table, column, rule, _) in enumerate(checks)
    )
    return totals.selectExpr(
        f"stack({len(checks)}, {stack_args}) AS (table_name, column_name, rule, violations)"
    )
