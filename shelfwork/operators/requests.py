"""Batch processing of purchase, cancellation and discount campaign requests.

Each operator takes one row per request and returns the outcomes. The caller is responsible for
persisting them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork import schemas
from shelfwork.functions.columns import aliased_exprs
from shelfwork.functions.parsing import parse_date
from shelfwork.operators.joins import HotKeys, skew_join
from shelfwork.operators.key_sets import filter_by_keys
from shelfwork.operators.numbering import Serial, assign_ids, with_serial_columns
from shelfwork.operators.outcomes import (
    filter_accepted,
    first_match_sql,
    if_accepted,
    union_all,
)

# The arguments that each command takes.
COMMAND_ARGUMENTS = {
    schemas.BUY_COMMAND: ("nick", "isbns"),
    schemas.CANCEL_COMMAND: ("invoiceid",),
    schemas.CAMPAIGN_COMMAND: ("isbns", "discount", "start_date", "end_date"),
    schemas.SCORE_COMMAND: ("title", "score"),
}


def filter_by_command(requests: DataFrame, command: str) -> DataFrame:
    """Return the `seq` and arguments of each request for `command`, deduplicating retries."""
    matching = requests.filter(f"command = '{command}'")
    return matching.selectExpr("seq", *COMMAND_ARGUMENTS[command]).distinct()


def explode_isbns(requests: DataFrame) -> DataFrame:
    """Explode `isbns` into rows with a 1-based `pos`. An empty list gives one row at `pos` 0."""
    return requests.selectExpr(
        "*", "posexplode_outer(isbns) AS (_index, _isbn)"
    ).selectExpr(
        "* EXCEPT (isbns, _index, _isbn)",
        "coalesce(_index + 1, 0) AS pos",
        "rtrim(_isbn) AS isbn",
    )


def add_discounts(campaigns: DataFrame, editions: DataFrame, last_id: int) -> DataFrame:
    """Create one discount per campaign ISBN, with IDs after `last_id`, or a rejection `reason`."""
    parsed = campaigns.select(
        "seq",
        "isbns",
        "discount",
        parse_date("start_date").alias("start_date"),
        parse_date("end_date").alias("end_date"),
        F.expr(
            "discount IS NULL OR start_date IS NULL OR end_date IS NULL AS lacks_argument"
        ),
    )
    reason_sql = first_match_sql(
        incomplete="pos = 0 OR lacks_argument",
        bad_date="start_date IS NULL OR end_date IS NULL",
        unknown_isbn="is_edition IS NULL",
    )
    known_isbns = editions.selectExpr("isbn", "true AS is_edition")
    discount_columns = ("isbn", "discount", "start_date", "end_date")
    lines = skew_join(explode_isbns(parsed), known_isbns, "isbn", "left").selectExpr(
        "seq", "pos", *discount_columns, f"{reason_sql} AS reason"
    )
    numbered = assign_ids(lines, ["seq", "pos"], last_id + 1, where="reason IS NULL")
    return numbered.selectExpr("seq", "pos", "id", *discount_columns, "reason")


def add_purchases(
    baskets: DataFrame,
    users: DataFrame,
    editions: DataFrame,
    last_id: int,
    last_invoice_id: int,
) -> DataFrame:
    """Create one sale at list price per basket ISBN, or a rejection `reason`.

    A nick resolves to its lowest user ID. Sale IDs follow `last_id`, and baskets with an accepted
    line get invoice IDs after `last_invoice_id`. Both are assigned in request order in one sort.
    """
    buyers = users.groupBy("nick").agg(*aliased_exprs(user_id="min(id)"))
    prices = editions.selectExpr("isbn", "price", "true AS is_edition")
    reason_sql = first_match_sql(
        incomplete="pos = 0",
        unknown_user="user_id IS NULL",
        unknown_isbn="is_edition IS NULL",
    )
    requested_lines = explode_isbns(baskets)
    lines = explode_isbns(skew_join(baskets, buyers, "nick", "left"))
    lines = (
        skew_join(lines, prices, "isbn", "left", HotKeys(requested_lines, "isbn"))
        .selectExpr("*", f"{reason_sql} AS reason")
        .selectExpr("seq", "pos", "user_id", "isbn", if_accepted("price"), "reason")
    )
    serials = [
        Serial("id", last_id + 1),
        Serial("invoiceid", last_invoice_id + 1, per=["seq"]),
    ]
    numbered = with_serial_columns(
        lines, ["seq", "pos"], serials, "reason IS NULL", like=requested_lines
    )
    return numbered.select(
        "seq", "pos", "id", "invoiceid", "user_id", "isbn", "price", "reason"
    )


def to_sales_rows(outcomes: DataFrame) -> DataFrame:
    """Cast accepted feed or basket lines to the sales schema.

    Missing columns are null, except `payment_method`, which defaults to card.
    """
    source_exprs = {"payment_method": schemas.CARD_PAYMENT_ID} | {
        name: name for name in outcomes.columns
    }
    return filter_accepted(outcomes).selectExpr(
        *(
            f"CAST({source_exprs.get(name, 'NULL')} AS {data_type}) AS {name}"
            for name, data_type in schemas.TABLES["sales"].items()
        )
    )


def delete_invoices(sales: DataFrame, cancelled: DataFrame) -> DataFrame:
    """Filter out all sales that belong to the invoices in `cancelled`."""
    invoice_ids = cancelled.select("invoiceid").distinct()
    return skew_join(sales, invoice_ids, "invoiceid", "left_anti").selectExpr(
        *sales.columns
    )


def cancelled_lines(sales: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Return the sales that would be removed, each with the `seq` of its earliest cancellation."""
    first_cancellations = cancellations.groupBy("invoiceid").agg(
        *aliased_exprs(seq="min(seq)")
    )
    lines = filter_by_keys(sales, "invoiceid", first_cancellations.select("invoiceid"))
    return skew_join(lines, first_cancellations, "invoiceid").select(
        "seq", *sales.columns
    )


def replay(
    purchases: DataFrame, cancellations: DataFrame, sales: DataFrame
) -> DataFrame:
    """Return each request's outcome when purchases and cancellations are applied in `seq` order.

    `purchases` is the result of `add_purchases`. Invoice IDs are never reused, so a purchase does
    not depend on any cancellation, and only the first cancellation after an invoice is created
    takes effect. No sequential processing is needed.
    """
    baskets = purchases.groupBy("seq").agg(
        *aliased_exprs(
            invoiceid="max(invoiceid)", copies="count(id)", amount="sum(price)"
        )
    )
    existing_invoices = (
        filter_by_keys(sales, "invoiceid", cancellations.select("invoiceid"))
        .groupBy("invoiceid")
        .agg(*aliased_exprs(copies="count(*)", amount="sum(price)"))
    )
    invoices = union_all(
        [existing_invoices, baskets.withColumnRenamed("seq", "made_at")]
    )
    effective_cancellations = (
        skew_join(cancellations, invoices, "invoiceid")
        .filter("made_at IS NULL OR made_at < seq")
        .groupBy("invoiceid")
        .agg(*aliased_exprs(seq="min(seq)", copies="max(copies)", amount="max(amount)"))
    )
    purchase_outcomes = baskets.selectExpr(
        "seq",
        "invoiceid",
        "if(copies > 0, 'added', 'rejected') AS status",
        "copies",
        "amount",
    )
    cancellation_outcomes = cancellations.join(
        effective_cancellations.drop("invoiceid"), "seq", "left"
    ).selectExpr(
        "seq",
        "invoiceid",
        "if(copies > 0, 'deleted', 'no_invoice') AS status",
        "coalesce(copies, 0) AS copies",
        "amount",
    )
    return purchase_outcomes.unionByName(cancellation_outcomes)
