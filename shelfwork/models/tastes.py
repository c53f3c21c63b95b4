"""Book recommendations based on communities of users with similar purchases.

Users and books are co-clustered by label propagation. Each user's initial label is their book with
the highest TF-IDF weight. Each book then joins the community that buys it most, and each user the
dominant community among their books. All purchases are used, and each iteration is linear in their
number: books are never compared pairwise, and no user is scored against the whole catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.functions.columns import aliased_exprs
from shelfwork.operators.joins import HotKeys, skew_join
from shelfwork.operators.numbering import (
    assign_ids,
    join_top_ranked,
    rank_within,
    top_k,
)
from shelfwork.operators.outcomes import union_all
from shelfwork.scratch import materialize

# Upper bound on a user's total vote weight, in copies, so that bulk buyers cannot dominate.
_READER_ACTIVITY_CAP = 200
# Smoothing prior: each community gets this many pseudo-members with store-wide purchase rates.
_AVG_COMMUNITY_SIZE = 5


def recommend_from_purchases(
    sales: DataFrame, editions: DataFrame, k: int = 10, iterations: int = 2
) -> DataFrame:
    """Recommend each buyer's top `k` unpurchased books, ranked in `pos` by community popularity."""
    user_sales = sales.select("user_id", "isbn").filter("user_id IS NOT NULL")
    purchases = materialize(
        skew_join(user_sales, editions.select("isbn", "book_id").dropna(), "isbn")
        .groupBy("user_id", "book_id")
        .agg(*aliased_exprs(copies="count(*)"))
    )
    user_stats = purchases.groupBy("user_id").agg(
        *aliased_exprs(owned="count(*)", total="sum(copies)")
    )
    user_count = user_stats.count()
    book_stats = purchases.groupBy("book_id").agg(*aliased_exprs(buyers="count(*)"))
    book_stats = assign_ids(book_stats, [F.desc("buyers"), "book_id"], name="rank")

    # Integer weights make sums order-independent, which keeps the communities deterministic.
    edges = skew_join(purchases, book_stats, "book_id")
    edges = skew_join(
        edges, user_stats, "user_id", hot=HotKeys(purchases, "user_id")
    ).selectExpr(
        "user_id",
        "book_id",
        "buyers",
        f"ceil(1000 * copies * ln({user_count + 1} / buyers)) AS pull",
        f"ceil(1000 * copies / (1 + total / {_READER_ACTIVITY_CAP})) AS vote",
    )
    edges = materialize(edges)
    members = materialize(
        _detect_communities(edges, iterations)
        .join(user_stats, "user_id")
        .selectExpr("user_id", "circle", f"owned + {int(k)} AS depth")
    )

    community_scores = (
        skew_join(edges, members, "user_id")
        .groupBy("circle", "book_id")
        .agg(
            *aliased_exprs(
                appeal=f"count(*) + {_AVG_COMMUNITY_SIZE} * max(buyers) / {user_count}"
            )
        )
    )
    order = [F.desc("appeal"), "book_id"]
    global_scores = book_stats.selectExpr(
        "*", f"{_AVG_COMMUNITY_SIZE} * buyers / {user_count} AS appeal"
    )
    # The top `owned + k` entries of a ranking are enough to leave `k` after excluding owned books.
    candidate_sources = [
        join_top_ranked(
            members,
            rank_within(community_scores, ["circle"], order, "rank"),
            ["circle"],
        ),
        join_top_ranked(members, global_scores, []),
        purchases.selectExpr("user_id", "book_id", "true AS is_owned"),
    ]
    candidates = (
        union_all(candidate_sources)
        .groupBy("user_id", "book_id")
        .agg(*aliased_exprs(appeal="max(appeal)", owned="count(is_owned)"))
        .filter("owned = 0")
    )
    return top_k(candidates, ["user_id"], order, k).selectExpr(
        "user_id", "pos", "book_id"
    )


def _detect_communities(edges: DataFrame, iterations: int) -> DataFrame:
    """Assign each `user_id` a community label, `circle`, by label propagation."""
    hot_keys = {key: HotKeys(edges, key) for key in ("user_id", "book_id")}

    def propagate_labels(
        labels: DataFrame, source_col: str, target_col: str, weight_col: str
    ) -> DataFrame:
        return (
            skew_join(edges, labels, source_col, hot=hot_keys[source_col])
            .groupBy(target_col, "circle")
            .agg(*aliased_exprs(support=f"sum({weight_col})"))
            .groupBy(target_col)
            .agg(*aliased_exprs(circle="max_by(circle, struct(support, circle))"))
        )

    user_labels = edges.groupBy("user_id").agg(
        *aliased_exprs(circle="max_by(book_id, struct(pull, book_id))")
    )
    for _ in range(iterations):
        book_labels = propagate_labels(user_labels, "user_id", "book_id", "vote")
        user_labels = propagate_labels(book_labels, "book_id", "user_id", "pull")
    return user_labels
