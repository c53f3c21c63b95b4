"""Jobs that record reader scores and query them by score, title and book."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwork.functions.columns import aliased_exprs
from shelfwork.functions.money import cast_decimals_to_double
from shelfwork.operators import lookups, scores
from shelfwork.operators.outcomes import filter_accepted, union_all
from shelfwork.operators.requests import filter_by_command
from shelfwork.plans.ledger import claim_requests
from shelfwork.schemas import SCORE_COMMAND, MAX_SCORE
from shelfwork.scratch import discarding_steps, materialize
from shelfwork.sources.layout import TableLayout
from shelfwork.sources.store import StoreTransaction, Store

SCORE_LOG = "score_log"
BY_SCORE = TableLayout("score")
BY_TITLE = TableLayout("title", buckets=16)
TITLE = "Tres inviernos en Ulvania"

# Narrow projections of the score table, kept up to date by every job that records scores.
_LOOKUP_LAYOUTS = {"records_by_title": BY_TITLE, "records_by_score": BY_SCORE}
_SCORE_POSTINGS_KEY = "postings.scores"


def add_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append valid scores to the score table; return each request's record or rejection reason."""
    store = Store(spark, data_dir, out_dir)
    with discarding_steps(), store.change() as change:
        record_scores(change, store.requests)
    return store.table(SCORE_LOG)


def add_scores_clustered(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append scores to a table partitioned by score and return per-partition statistics.

    Later appends by any job preserve this partitioning.
    """
    store = Store(spark, data_dir, out_dir)
    with discarding_steps(), store.change() as change:
        change.adopt("scores", BY_SCORE)
        record_scores(change, store.requests)
    added = filter_accepted(store.table(SCORE_LOG)).selectExpr(
        "score", "true AS is_added"
    )
    return (
        union_all([store.scores, added])
        .groupBy("score")
        .agg(
            *aliased_exprs(
                records="count(seq)",
                added="count(is_added)",
                books="count(DISTINCT book_id)",
                first_seq="min(seq)",
                last_seq="max(seq)",
            )
        )
    )


def validate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score requests, with a rejection reason for missing or out-of-range scores."""
    return scores.validate_scores(
        filter_by_command(Store(spark, data_dir).requests, SCORE_COMMAND)
    )


def resolve_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each score request's title to a book and edition, or to a rejection reason."""
    store = Store(spark, data_dir)
    titles = filter_by_command(store.requests, SCORE_COMMAND).drop("score")
    return scores.resolve_titles(titles, store.books, store.editions)


def books_with_score(
    spark: SparkSession, data_dir: str, score: int = MAX_SCORE
) -> DataFrame:
    """Return the book for each record with exactly the given score."""
    return scores.books_with_score(Store(spark, data_dir).scores, score)


def score_match(
    spark: SparkSession,
    data_dir: str,
    title: str = TITLE,
    indexed: bool = False,
) -> DataFrame:
    """For each score that `title` received, return every title with the same score.

    With `indexed`, the title's scores are looked up in the inverted indexes written by
    `build_postings`. If the score table is partitioned by score, only matching partitions are read.
    """
    store = Store(spark, data_dir)
    if not indexed:
        return scores.score_match(store.scores, title)
    if store.mark(_SCORE_POSTINGS_KEY) != store.revision("scores"):
        raise ValueError(
            "the postings are missing or older than the scores; run build_postings"
        )
    row_ids = lookups.lookup_row_ids(store.table("scores_by_title"), "title", [title])
    seeds = materialize(
        lookups.lookup_keys_by_row_id(store.table("scores_by_score"), "score", row_ids)
    )
    records = store.scores
    if (seed_scores := _try_collect_distinct_scores(seeds)) is not None:
        records = lookups.lookup(records, "score", seed_scores, ["seq", "title"])
    return scores.join_on_score(
        records, seeds.selectExpr("row_id AS seed_seq", "score")
    )


def score_and_match(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, title: str = TITLE
) -> DataFrame:
    """Record new scores, then return the title's score matches using `match_stored_scores`.

    The first run creates lookup tables keyed by title and by score. After that, every job that
    records scores appends to both tables, and existing records are never rewritten.
    """
    store = Store(spark, data_dir, out_dir)
    with discarding_steps(), store.change() as change:
        for table, layout in _LOOKUP_LAYOUTS.items():
            if not store.is_committed(table):
                change.replace(table, _read_score_records(store), layout)
        record_scores(change, store.requests)
    return match_stored_scores(spark, store.warehouse.root, title)


def match_stored_scores(
    spark: SparkSession, data_dir: str, title: str = TITLE
) -> DataFrame:
    """Return a title's score matches from the lookup tables `score_and_match` wrote to `data_dir`.

    Only the title's bucket and the partitions for its scores are read. The `added` column indicates
    whether the matching record came from a request.
    """
    store = Store(spark, data_dir)
    seeds = store.lookup("records_by_title", [title]).selectExpr(
        "seq AS seed_seq", "score"
    )
    if (seed_scores := _try_collect_distinct_scores(seeds)) is None:
        return scores.join_on_score(store.table("records_by_score"), seeds, "added")
    return scores.join_on_score(
        store.lookup("records_by_score", seed_scores), seeds, "added"
    )


def earlier_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each score request with the count, mean and latest of its title's prior scores.

    This helps moderators spot outliers. The first run creates the title lookup table, which every
    job that records scores keeps up to date. Only the requested titles are read.
    """
    store = Store(spark, data_dir, out_dir)
    if not store.is_committed("records_by_title"):
        with discarding_steps(), store.change() as change:
            change.replace("records_by_title", _read_score_records(store), BY_TITLE)
    requests = filter_by_command(store.requests, SCORE_COMMAND)
    return scores.with_prior_score_stats(
        requests, store.lookup("records_by_title", requests.select("title"))
    )


def score_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the score matches for each title without enumerating them."""
    return scores.score_match_counts(Store(spark, data_dir).scores)


def book_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scored book's mean, median and latest score, copies sold and revenue."""
    store = Store(spark, data_dir)
    return cast_decimals_to_double(
        scores.book_score_summary(store.scores, store.editions, store.sales)
    )


def build_postings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    block_size: int = 100_000,
) -> DataFrame:
    """Write the inverted indexes `scores_by_score` and `scores_by_title`; return both as text."""
    store = Store(spark, data_dir, out_dir)
    keys = ("score", "title")
    with discarding_steps(), store.change() as change:
        for key in keys:
            postings = lookups.build_postings(store.scores, key, "seq", block_size)
            change.replace(
                f"scores_by_{key}", postings.sortWithinPartitions(key, "block")
            )
        change.set_mark(_SCORE_POSTINGS_KEY, store.revision("scores"))
    return union_all(
        store.table(f"scores_by_{key}").selectExpr(
            f"'{key}' AS key_name",
            f"CAST({key} AS string) AS key_value",
            "block",
            "n",
            "array_join(CAST(row_ids AS array<string>), ',') AS row_ids",
        )
        for key in keys
    )


def record_scores(change: StoreTransaction, log: DataFrame) -> None:
    """Validate new score requests in `log`, append the accepted ones and quarantine the rest."""
    store = change.store
    change.adopt("scores")
    requests = claim_requests(change, log, SCORE_COMMAND)
    validated = scores.add_scores(requests, store.books, store.editions, store.scores)
    outcomes = change.append(SCORE_LOG, validated).result()
    change.append("scores", filter_accepted(outcomes))
    change.quarantine("scores", outcomes.drop("isbn", "book_id"))
    added = filter_accepted(outcomes).selectExpr(
        "seq", "title", "score", "true AS added"
    )
    for table in _LOOKUP_LAYOUTS:
        if change.has(table):
            change.append(table, added)


def _read_score_records(store: Store) -> DataFrame:
    """Read the existing score records, flagging those that came from a request as `added`."""
    records = store.scores.select("seq", "title", "score")
    if not store.is_committed(SCORE_LOG):
        return records.selectExpr("*", "false AS added")
    logged = filter_accepted(store.table(SCORE_LOG)).selectExpr("seq", "true AS added")
    return records.join(logged, "seq", "left").fillna(False, ["added"])


def _try_collect_distinct_scores(seeds: DataFrame) -> list[int] | None:
    """Collect the distinct seed scores, or return None if there are more than `MAX_SCORE`."""
    values = [row.score for row in seeds.select("score").distinct().take(MAX_SCORE + 1)]
    return values if len(values) <= MAX_SCORE else None
