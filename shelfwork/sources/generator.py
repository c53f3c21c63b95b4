"""Generate a synthetic store of any size with referential integrity, for trials and load tests.

Each value is a hash of the seed, table, column and row ID. The same seed therefore produces the
same rows under any partitioning, and task retries are deterministic.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfwork.functions.columns import aliased_exprs
from shelfwork.schemas import LIST_PRICE_TYPE, SALE_PRICE_TYPE, TOTAL_TYPE

# Row count of each table per unit of `size`.
ROWS_PER_UNIT = {
    "authors": 10,
    "books": 20,
    "editions": 20,
    "product": 40,
    "relations": 20,
    "users": 15,
    "discounts": 4,
    "sales": 50,
}
# The language codes and payment methods of a generated store.
LANGUAGES = ("ES", "EN", "FR", "OS", "AM", "KK")
PAYMENT_METHODS = ("Card", "Cash", "Paypal", "Bitcoin")

_ROWS_PER_TASK = 500_000


class _UniformSampler:
    """Builds SQL expressions for independent uniform samples, one per row ID and label."""

    def __init__(self, seed: int, today: date):
        self._seed = int(seed)
        self._today = today

    def below(self, label: str, upper_bound: int) -> str:
        return f"pmod(xxhash64({self._seed}L, '{label}', id), {upper_bound}L)"

    def between(self, label: str, low: int, high: int) -> str:
        return f"CAST({low} + {self.below(label, high - low + 1)} AS int)"

    def maybe(self, label: str, upper_bound: int, nulls: int, out_of: int) -> str:
        is_not_null = f"{self.below(f'{label} is null', out_of)} >= {nulls}"
        return f"CASE WHEN {is_not_null} THEN {self.below(label, upper_bound)} END"

    def cents(self, label: str, low: int, high: int, data_type: str) -> str:
        return f"CAST({self.between(label, low, high)} * 0.01BD AS {data_type})"

    def day(self, label: str, min_offset: int, max_offset: int) -> str:
        return f"date_add(DATE '{self._today}', {self.between(label, min_offset, max_offset)})"

    def code(self, label: str) -> str:
        return f"lpad(conv({self.below(label, 36**12)}, 10, 36), 12, '0')"


def generate_tables(
    spark: SparkSession, size: int, seed: int, today: date
) -> dict[str, DataFrame]:
    """Generate the nine store tables. Each sale references both a physical copy and its ISBN."""
    if size < 1:
        raise ValueError(f"size must be at least 1, not {size}")
    row_counts = {table: per_unit * size for table, per_unit in ROWS_PER_UNIT.items()}
    row_counts["payment_methods"] = len(PAYMENT_METHODS)
    sampler = _UniformSampler(seed, today)
    product_id_expr = sampler.below("copy sold", row_counts["product"])
    columns_by_table = {
        "authors": aliased_exprs(
            id="id", name="concat('Author', id)", surname="concat('Surname', id)"
        ),
        "books": aliased_exprs(
            id="id",
            title="concat('Book', id)",
            publication_date=sampler.day("published", -10_000, -1_000),
        ),
        "editions": aliased_exprs(
            isbn=_isbn_expr("id"),
            book_id="id",
            editorial_name=f"concat('Publisher', {sampler.below('publisher', 2 * size)})",
            editor_name=sampler.code("editor"),
            language=_choice_expr(LANGUAGES, sampler.below("language", len(LANGUAGES))),
            price=sampler.cents("list price", 850, 5430, LIST_PRICE_TYPE),
            info=sampler.code("info"),
            name="concat('Edition of book ', id)",
            edition_date=sampler.day("edited", -1_000, 0),
        ),
        "product": aliased_exprs(id="id", edition_id=_isbn_expr("id DIV 2")),
        "relations": aliased_exprs(
            id="id",
            book_id="id",
            author_id=sampler.below("author", row_counts["authors"]),
        ),
        "payment_methods": aliased_exprs(
            id="CAST(id AS int)", description=_choice_expr(PAYMENT_METHODS, "id")
        ),
        "users": aliased_exprs(
            id="id",
            name=f"concat({sampler.code('name')}, {sampler.code('surname')})",
            nick="concat('user', id)",
            card=sampler.code("card"),
            expenses=sampler.cents("expenses", 4570, 141_520, TOTAL_TYPE),
        ),
        "discounts": aliased_exprs(
            id="id",
            isbn=_isbn_expr(
                sampler.below("discounted edition", row_counts["editions"])
            ),
            discount=sampler.between("percent", 5, 38),
            start_date=sampler.day("start", -30, -10),
            end_date=sampler.day("end", -9, 12),
        ),
        "sales": aliased_exprs(
            id="id",
            invoiceid="id",
            # A third of the users never buy anything.
            user_id=sampler.maybe(
                "buyer", row_counts["users"] * 2 // 3, nulls=3, out_of=13
            ),
            product_id=product_id_expr,
            isbn=_isbn_expr(f"{product_id_expr} DIV 2"),
            price=sampler.cents("price paid", 850, 5430, SALE_PRICE_TYPE),
            discount_id=sampler.maybe(
                "discount used", row_counts["discounts"], nulls=1, out_of=3
            ),
            payment_method=sampler.between("payment", 0, len(PAYMENT_METHODS) - 1),
            sale_date=sampler.day("sold", 0, 10_000),
        ),
    }
    return {
        table: spark.range(count, numPartitions=1 + count // _ROWS_PER_TASK).select(
            *columns_by_table[table]
        )
        for table, count in row_counts.items()
    }


def _isbn_expr(edition_number: str) -> str:
    return f"lpad(CAST({edition_number} AS string), 13, '0')"


def _choice_expr(choices: tuple[str, ...], index: str) -> str:
    return f"elt(CAST({index} AS int) + 1, {', '.join(map(repr, choices))})"
