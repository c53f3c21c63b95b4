"""Co-purchase analysis: books bought on the same invoice or by the same buyers.

Both results are exact. Neither generates all book pairs for a very large invoice or buyer; such
groups only contribute to the counts of candidate pairs found by cheaper methods.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork import sizing
from shelfwork.functions.columns import aliased_exprs, set_fingerprint_sql
from shelfwork.operators.joins import HotKeys, fan_out_join, skew_join
from shelfwork.operators.numbering import top_k
from shelfwork.operators.outcomes import union_all
from shelfwork.operators.overlaps import find_top_overlaps
from shelfwork.scratch import materialize, materialize_if_needed

# An invoice with more distinct books than this is a bulk order.
BULK_ORDER_THRESHOLD = 256
# Minimum support for a pair; a single co-occurrence is treated as noise.
_MIN_SHARED_INVOICES = 2
# Maximum number of bulk orders collected into an array for one book.
_MAX_LIST_LENGTH = 2048
# A buyer of more distinct books than this is a heavy buyer.
HEAVY_BUYER_THRESHOLD = 256


def get_purchased_books(
    sales: DataFrame, editions: DataFrame, key_column: str
) -> DataFrame:
    """Return the distinct non-null (`key_column`, `book_id`) pairs in the sales."""
    purchases = sales.select(key_column, "isbn").filter(f"{key_column} IS NOT NULL")
    book_ids = editions.select("isbn", "book_id").filter("book_id IS NOT NULL")
    return (
        skew_join(purchases, book_ids, "isbn").select(key_column, "book_id").distinct()
    )


def bought_together(
    sales: DataFrame,
    editions: DataFrame,
    top: int = 5,
    bulk_order: int = BULK_ORDER_THRESHOLD,
) -> DataFrame:
    """Return each book's `top` co-purchased books, ranked by shared `invoices` (at least two).

    `confidence` is the fraction of the book's invoices that also contain the other book. The
    `bulk_order` threshold affects only the counting strategy, never the result.
    """
    purchases = materialize(get_purchased_books(sales, editions, "invoiceid"))
    invoice_sizes = purchases.groupBy("invoiceid").agg(*aliased_exprs(size="count(*)"))
    bulk_orders = materialize_if_needed(
        invoice_sizes.filter(f"size > {int(bulk_order)}")
    )
    if bulk_orders.isEmpty():
        pairs = _count_regular_invoice_pairs(purchases)
    else:
        with_size = materialize(skew_join(purchases, bulk_orders, "invoiceid", "left"))
        pairs = materialize(
            _count_regular_invoice_pairs(with_size.filter("size IS NULL"))
        )
        pairs = _add_bulk_order_counts(pairs, with_size.filter("size IS NOT NULL"), top)
    frequent_pairs = pairs.filter(f"invoices >= {_MIN_SHARED_INVOICES}")
    totals = purchases.groupBy("book_id").agg(*aliased_exprs(total="count(*)"))
    return (
        top_k(frequent_pairs, ["book_id"], [F.desc("invoices"), "other_id"], top)
        .join(totals, "book_id")
        .selectExpr(
            "book_id", "pos", "other_id", "invoices", "invoices / total AS confidence"
        )
    )


def _count_regular_invoice_pairs(purchases: DataFrame) -> DataFrame:
    """Count shared `invoices` per (`book_id`, `other_id`). The input must exclude bulk orders."""
    baskets = purchases.groupBy("invoiceid").agg(
        *aliased_exprs(books="collect_list(book_id)")
    )
    return (
        sizing.repartition_if_small(baskets.select("books").filter("size(books) > 1"))
        .selectExpr("books", "explode(books) AS lower")
        .selectExpr("lower", "explode(books) AS higher")
        .filter("lower < higher")
        .groupBy("lower", "higher")
        .agg(*aliased_exprs(invoices="count(*)"))
        .selectExpr(
            "stack(2, lower, higher, higher, lower) AS (book_id, other_id)", "invoices"
        )
    )


def _add_bulk_order_counts(
    pairs: DataFrame, bulk_items: DataFrame, top: int
) -> DataFrame:
    """Add bulk order co-occurrences to the pair counts from regular invoices.

    Books with identical sets of bulk orders form a group (`kind`), and shared orders are counted
    per pair of groups. Group members that share no regular invoice with a given book all tie, so
    only those with the lowest ids can be new entries in that book's top list.
    """
    books = bulk_items.groupBy("book_id").agg(
        *aliased_exprs(
            fingerprint=set_fingerprint_sql("invoiceid"),
            largest="max(struct(size, invoiceid))",
        )
    )
    group_ids = books.groupBy("fingerprint").agg(*aliased_exprs(kind="min(book_id)"))
    books = materialize(skew_join(books, group_ids, "fingerprint").drop("fingerprint"))
    groups = books.select("book_id", "kind")
    other_groups = groups.toDF("other_id", "other_kind")

    with_groups = skew_join(pairs, groups, "book_id", "left")
    with_groups = skew_join(
        with_groups, other_groups, "other_id", "left", HotKeys(pairs, "other_id")
    )
    with_groups = materialize(with_groups)
    requested_pairs = with_groups.select("kind", "other_kind").dropna().distinct()
    bulk_counts = materialize(
        _count_shared_bulk_orders(bulk_items, books, requested_pairs, top + 1)
    )
    updated_pairs = skew_join(
        with_groups, bulk_counts, ["kind", "other_kind"], "left"
    ).selectExpr("book_id", "other_id", "invoices + coalesce(orders, 0) AS invoices")

    # Take `top` + 1 because a book may be paired with itself.
    top_members = top_k(other_groups, ["other_kind"], ["other_id"], top + 1).drop("pos")
    candidates = skew_join(
        bulk_counts.filter(f"orders >= {_MIN_SHARED_INVOICES}"),
        top_members,
        "other_kind",
    )
    candidates = top_k(candidates, ["kind"], [F.desc("orders"), "other_id"], top + 1)
    bulk_pairs = skew_join(groups, candidates, "kind").filter("book_id != other_id")
    return (
        union_all(
            [
                updated_pairs,
                bulk_pairs.selectExpr("book_id", "other_id", "orders AS invoices"),
            ]
        )
        .groupBy("book_id", "other_id")
        .agg(*aliased_exprs(invoices="max(invoices)"))
    )


def _count_shared_bulk_orders(
    bulk_items: DataFrame, books: DataFrame, requested_pairs: DataFrame, top: int
) -> DataFrame:
    """Count shared bulk `orders` for the requested group pairs and each group's `top` pairs.

    At most one of two shared orders can be a group's largest, so candidate generation skips that
    order. Most groups are compared using arrays of their orders, with each task emitting only its
    top pairs. For a frequent group, whose order count exceeds its average order size or the array
    length limit, a join and count is cheaper.
    """
    largest_orders = books.filter("book_id = kind").select("kind", "largest")
    orders = bulk_items.selectExpr("book_id AS kind", "invoiceid", "size")
    orders = materialize(skew_join(orders, largest_orders, "kind"))
    frequent_groups = orders.groupBy("kind").agg(
        *aliased_exprs(is_common=f"count(*) > least(avg(size), {_MAX_LIST_LENGTH})")
    )
    frequent_groups = materialize(frequent_groups.filter("is_common"))
    flagged_orders = materialize(skew_join(orders, frequent_groups, "kind", "left"))
    order_lists = flagged_orders.filter("is_common IS NULL").groupBy("kind")
    order_lists = materialize(
        order_lists.agg(*aliased_exprs(members="collect_list(invoiceid)"))
    )
    smaller_orders = flagged_orders.filter("invoiceid != largest.invoiceid")

    postings = smaller_orders.join(order_lists, "kind").selectExpr(
        "invoiceid AS place", "size", "kind AS id", "members"
    )
    top_pairs = find_top_overlaps(postings, top, _MIN_SHARED_INVOICES).toDF(
        "kind", "other_kind", "orders"
    )

    requested_pairs = skew_join(requested_pairs, order_lists, "kind", "left")
    requested_pairs = skew_join(
        requested_pairs, order_lists.toDF("other_kind", "others"), "other_kind", "left"
    )
    overlap_sql = "bigint(array_size(array_intersect(members, others))) AS orders"
    requested_pairs = materialize(
        requested_pairs.selectExpr("kind", "other_kind", overlap_sql)
    )
    results = [top_pairs, requested_pairs.dropna()]
    if not frequent_groups.isEmpty():
        unresolved_pairs = requested_pairs.filter("orders IS NULL").drop("orders")
        results.append(
            _count_frequent_group_orders(
                orders, smaller_orders, largest_orders, unresolved_pairs
            )
        )
    return union_all(results).distinct()


def _count_frequent_group_orders(
    orders: DataFrame,
    smaller_orders: DataFrame,
    largest_orders: DataFrame,
    requested_pairs: DataFrame,
) -> DataFrame:
    """Count shared `orders` for requested pairs and frequent-group pairs sharing at least two.

    Counting only `smaller_orders` misses at most one order per pair: the smaller of the two
    groups' largest orders. That order is checked with a separate lookup.
    """
    other_orders = smaller_orders.selectExpr(
        "invoiceid", "kind AS other_kind", "is_common AS mutual"
    )
    matches = fan_out_join(
        smaller_orders.filter("is_common").select("invoiceid", "kind"),
        other_orders,
        "invoiceid",
    )
    matches = matches.selectExpr(
        "invoiceid",
        "stack(2, kind, other_kind, if(mutual, NULL, other_kind), kind) AS (kind, other_kind)",
    ).dropna()
    pairs = materialize(
        union_all([matches, requested_pairs])
        .groupBy("kind", "other_kind")
        .agg(*aliased_exprs(counted="count(invoiceid)"))
    )
    probes = skew_join(
        skew_join(pairs, largest_orders, "kind"),
        largest_orders.toDF("other_kind", "other_largest"),
        "other_kind",
        hot=HotKeys(pairs, "other_kind"),
    ).selectExpr(
        "kind",
        "other_kind",
        "counted",
        "least(largest, other_largest).invoiceid AS invoiceid",
        "if(largest <= other_largest, other_kind, kind) AS holder",
    )
    order_lookup = orders.selectExpr("kind AS holder", "invoiceid", "1 AS found")
    return skew_join(probes, order_lookup, ["holder", "invoiceid"], "left").selectExpr(
        "kind", "other_kind", "counted + coalesce(found, 0) AS orders"
    )


def similar_books_by_buyers(
    sales: DataFrame,
    editions: DataFrame,
    min_similarity: float = 0.25,
    min_buyers: int = 5,
    collector: int = HEAVY_BUYER_THRESHOLD,
) -> DataFrame:
    """Return all book pairs whose buyer sets have a Jaccard `similarity` >= `min_similarity`.

    A similar pair shares at least that fraction of either book's buyers, so it still shares a
    buyer after each book defers a smaller fraction, its most active buyers (prefix filtering:
    Bayardo, Ma and Srikant, "Scaling up all pairs similarity search", 2007). Candidates come from
    the remaining buyers, and deferred buyers are looked up only for pairs that can still qualify.

    A heavy buyer (more than `collector` distinct books) generates a candidate only if the pair
    could qualify using just the buyers who are at least as active. The `collector` threshold
    affects only the search strategy, never the result.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError(
            f"min_similarity must be above 0 and at most 1, not {min_similarity}"
        )
    num, denom = (
        Fraction(str(min_similarity)).limit_denominator(10**6).as_integer_ratio()
    )

    def meets_threshold_sql(overlap_sql: str) -> str:
        return f"({overlap_sql}) * {num + denom} >= (buyers + other_buyers) * {num}"

    purchases = materialize(get_purchased_books(sales, editions, "user_id"))
    activity = purchases.groupBy("user_id").agg(*aliased_exprs(activity="count(*)"))
    purchases = materialize_if_needed(skew_join(purchases, activity, "user_id"))
    # Rank buyers by activity, which has low cardinality even for a bestseller.
    ranks = (
        purchases.groupBy("book_id", "activity")
        .agg(*aliased_exprs(n="count(*)"))
        .selectExpr(
            "*",
            "sum(n) OVER (PARTITION BY book_id ORDER BY activity DESC) AS as_active",
            "sum(n) OVER (PARTITION BY book_id) AS buyers",
        )
        .filter(f"buyers >= {int(min_buyers)}")
        .selectExpr("*", f"as_active * {denom} >= buyers * {num} AS in_prefix")
        .selectExpr("*", f"in_prefix AND activity <= {int(collector)} AS is_counted")
        .selectExpr(
            "* EXCEPT (n)",
            "min(if(is_counted, NULL, activity)) OVER (PARTITION BY book_id) AS cutoff",
            "sum(if(is_counted, 0, n)) OVER (PARTITION BY book_id) AS set_aside",
        )
        .fillna({"cutoff": 2**62})
    )
    purchases = materialize(skew_join(purchases, ranks, ["book_id", "activity"]))

    def generate_pairs(
        left: DataFrame, right: DataFrame, bound_column: str
    ) -> DataFrame:
        columns = ["book_id", "buyers", "cutoff", "set_aside", "as_active"]
        right_exprs = [
            "book_id AS other_id",
            *(f"{name} AS other_{name}" for name in columns[1:]),
        ]
        right = right.selectExpr("user_id", *right_exprs)
        pairs = fan_out_join(left.select("user_id", *columns), right, "user_id")
        return pairs.filter(
            meets_threshold_sql(f"least({bound_column}, other_{bound_column})")
        )

    # Put the book with the lower cutoff first in each pair. The `met` column then counts all
    # shared buyers below that cutoff, leaving only that book's deferred buyers to check.
    pair_columns = ("book_id", "other_id", "buyers", "other_buyers")
    is_first = "cutoff < other_cutoff OR (cutoff = other_cutoff AND book_id < other_id)"
    regular_prefix = purchases.filter("is_counted")
    regular_matches = generate_pairs(regular_prefix, regular_prefix, "buyers").filter(
        is_first
    )

    # Matching a book with at least as many buyers needs more overlap, so a shorter prefix suffices.
    heavy_prefix = purchases.filter("in_prefix AND NOT is_counted")
    short_prefix = heavy_prefix.filter(
        f"as_active * {num + denom} >= 2 * buyers * {num}"
    )
    heavy_candidates = (
        generate_pairs(short_prefix, heavy_prefix, "as_active")
        .filter(
            "buyers < other_buyers OR (buyers = other_buyers AND book_id < other_id)"
        )
        .selectExpr(
            f"stack(2, {', '.join(pair_columns)}, set_aside, {is_first},"
            f" other_id, book_id, other_buyers, buyers, other_set_aside, NOT ({is_first}))"
            f" AS ({', '.join(pair_columns)}, set_aside, is_first)"
        )
        .filter("is_first")
    )
    candidates = materialize(
        union_all(
            [
                regular_matches.selectExpr(*pair_columns, "set_aside", "user_id"),
                heavy_candidates,
            ]
        )
        .groupBy(*pair_columns, "set_aside")
        .agg(*aliased_exprs(met="count(user_id)"))
        .filter(meets_threshold_sql("met + set_aside"))
        .drop("set_aside")
    )
    deferred_buyers = purchases.filter("NOT is_counted").select("book_id", "user_id")
    deferred_matches = skew_join(
        fan_out_join(candidates.drop("met"), deferred_buyers, "book_id"),
        purchases.selectExpr("book_id AS other_id", "user_id"),
        ["other_id", "user_id"],
        "left_semi",
    )
    return (
        union_all([candidates, deferred_matches.selectExpr(*pair_columns, "1L AS met")])
        .groupBy(*pair_columns)
        .agg(*aliased_exprs(shared_buyers="sum(met)"))
        .filter(meets_threshold_sql("shared_buyers"))
        .selectExpr(
            "least(book_id, other_id) AS first_id",
            "greatest(book_id, other_id) AS second_id",
            "shared_buyers",
            "shared_buyers / (buyers + other_buyers - shared_buyers) AS similarity",
        )
    )
