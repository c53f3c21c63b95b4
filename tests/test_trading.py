"""Tests for the output, atomicity and idempotency of the trading and scoring jobs."""

from __future__ import annotations

import os
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from shelfwork import files, scratch
from shelfwork.operators.joins import HotKeys
from shelfwork.operators.lookups import lookup, lookup_row_ids
from shelfwork.operators.ranges import sample_size
from shelfwork.plans.loading.load import load_bookstore
from shelfwork.plans.reports.questions import business_questions_by_copy
from shelfwork.plans.reports.sales import sales_with_editions
from shelfwork.plans.scoring import scores, suggestions
from shelfwork.plans.trading import closing, feed, requests
from shelfwork.sources.feed import profile_feed, parse_feed, read_feed
from shelfwork.sources.store import Store
from shelfwork.sources.warehouse import Warehouse
from tests.support import (
    assert_rows,
    connect_duckdb,
    failing_commits,
    count_files_read,
    plan_of,
    collect_row_counts,
    settings,
    work_done,
    write_table,
)

STORE_TABLES = {
    "books": [(1, "Alpha")],
    "editions": [
        {"isbn": "A", "book_id": 1, "price": 10},
        {"isbn": "B", "price": "4.39"},
    ],
    "discounts": [(1, "A", 10, "2017-01-01", "2017-01-31")],
    "users": [(1, "Ana", "ana", None, 99), (2, "Bo", "bo", None, 7)],
    "sales": [(10, 100, 1, "A", 10), (11, 101, 1, "B", 4), (12, None, None, "B", 4)],
    "scores": [(1, "A", "Alpha", 50, 1)],
    "sales_raw": [("500", "1", "A", "2018-01-01"), ("501", "9", "A", "2018-01-01")],
}


def make_buy_request(seq, nick, *isbns):
    return {"seq": seq, "command": "buy add", "nick": nick, "isbns": list(isbns)}


def make_cancel_request(seq, invoice_id):
    return {"seq": seq, "command": "buy del", "invoiceid": invoice_id}


def score(seq, title, value):
    return {"seq": seq, "command": "score", "title": title, "score": value}


def make_campaign_request(seq, *isbns):
    terms = {"discount": 20, "start_date": "2018-1-1", "end_date": "2018-1-9"}
    return {"seq": seq, "command": "sale", "isbns": list(isbns), **terms}


REQUESTS = [
    make_buy_request(20, "ana", "A", "Z"),
    make_buy_request(20, "ana", "A", "Z"),
    make_cancel_request(21, 101),
    make_campaign_request(22, "B", "Z"),
    score(23, "Alpha", 70),
    score(24, "Alpha", 0),
]


def read_store_contents(spark, out_dir):
    warehouse = Warehouse(spark, out_dir)
    return {
        table: collect_row_counts(warehouse.read(table)) for table in warehouse.tables()
    }


@pytest.mark.parametrize(
    ("job", "table", "rows", "quarantined"),
    [
        (requests.add_purchases, "sales", 4, 1),
        (requests.add_discounts, "discounts", 2, 1),
        (requests.delete_invoices, "sales", 2, 0),
        (requests.replay_buy_requests, "sales", 3, 1),
        (closing.close_trading_period, "sales", 4, 2),
        (closing.refresh_expenses, "users", 2, 0),
        (scores.add_scores, "scores", 2, 1),
        (scores.add_scores_clustered, "scores", 2, 1),
        (sales_with_editions, "sales_with_editions", 3, 0),
    ],
)
def test_job_is_atomic_and_idempotent(
    spark, export, out_dir, job, table, rows, quarantined
):
    data_dir = export(**STORE_TABLES, requests=REQUESTS)
    with failing_commits(), pytest.raises(OSError, match="stopped"):
        job(spark, data_dir, out_dir)
    assert Warehouse(spark, out_dir).tables() == []

    result = collect_row_counts(job(spark, data_dir, out_dir))
    snapshot = read_store_contents(spark, out_dir)
    assert snapshot[table].total() == rows
    rejected_counts = [
        counts for name, counts in snapshot.items() if name.startswith("rejected")
    ]
    assert sum(counts.total() for counts in rejected_counts) == quarantined
    assert collect_row_counts(job(spark, data_dir, out_dir)) == result
    assert read_store_contents(spark, out_dir) == snapshot


def test_replay_applies_only_new_requests(spark, export, out_dir):
    requests.add_purchases(
        spark,
        export(**STORE_TABLES, requests=[make_buy_request(20, "ana", "A")]),
        out_dir,
    )
    extended_log_dir = export(
        **STORE_TABLES,
        requests=[
            make_buy_request(5, "bo", "B", "B"),
            make_buy_request(20, "ana", "A"),
        ],
    )
    requests.replay_buy_requests(spark, extended_log_dir, out_dir)
    assert_rows(
        Store(spark, out_dir).sales.filter("id > 12"),
        [
            (13, 102, 1, "A", 10, None, 0, None),
            (14, 103, 2, "B", Decimal("4.39"), None, 0, None),
            (15, 103, 2, "B", Decimal("4.39"), None, 0, None),
        ],
    )


def test_cancellation_reverts_purchase_without_reusing_ids(spark, export, out_dir):
    request_log = [
        make_cancel_request(1, 102),
        make_buy_request(2, "ana", "A", "B"),
        make_cancel_request(3, 102),
        make_cancel_request(4, 102),
    ]
    data_dir = export(**STORE_TABLES, requests=request_log)
    assert_rows(
        requests.replay_buy_requests(spark, data_dir, out_dir),
        [
            (1, 102, "no_invoice", 0, None),
            (2, 102, "added", 2, 14.39),
            (3, 102, "deleted", 2, 14.39),
            (4, 102, "no_invoice", 0, None),
        ],
    )
    assert collect_row_counts(Store(spark, out_dir).sales) == collect_row_counts(
        Store(spark, data_dir).sales
    )
    purchases_df = requests.add_purchases(
        spark,
        export(**STORE_TABLES, requests=[make_buy_request(9, "bo", "A")]),
        out_dir,
    )
    assert_rows(purchases_df.filter("seq = 9").select("id", "invoiceid"), [(15, 103)])


def test_cancelling_recent_invoice_does_not_rewrite_older_files(spark, export, out_dir):
    requests.add_purchases(
        spark,
        export(**STORE_TABLES, requests=[make_buy_request(1, "ana", "A")]),
        out_dir,
    )
    requests.add_purchases(
        spark,
        export(**STORE_TABLES, requests=[make_buy_request(2, "bo", "A")]),
        out_dir,
    )
    parts_before = Warehouse(spark, out_dir).parts("sales")
    remaining_df = requests.delete_invoices(
        spark, export(**STORE_TABLES, requests=[make_cancel_request(3, 103)]), out_dir
    )
    assert_rows(remaining_df.select("id"), [(10,), (11,), (12,), (13,)])
    assert set(parts_before) - set(Warehouse(spark, out_dir).parts("sales")) == {
        parts_before[-1]
    }
    purchases_df = requests.add_purchases(
        spark,
        export(**STORE_TABLES, requests=[make_buy_request(4, "bo", "A")]),
        out_dir,
    )
    assert_rows(purchases_df.filter("seq = 4").select("id", "invoiceid"), [(15, 104)])


@pytest.fixture(scope="module")
def delivery_dir(tmp_path_factory):
    """Create a directory of raw TSV files with 4,000 sales, one per invoice."""
    raw_dir = tmp_path_factory.mktemp("delivery")
    lines_by_table = {
        "books_raw": ["Ana\tAlpha\tEspiral\t9\tCasa\t2001-01-01\tEN\tA"],
        "prices_raw": ["A\t10"],
        "users_raw": ["1\tana\tAna\t\t\t"],
        "sales_raw": [f"{invoice_id}\t1\tA\t2017-01-01" for invoice_id in range(4000)],
    }
    for table, lines in lines_by_table.items():
        (raw_dir / f"{table}.tsv").write_text("\n".join(lines))
    return str(raw_dir)


def test_cancelling_old_invoice_rewrites_one_file(spark, export, delivery_dir, out_dir):
    load_bookstore(spark, delivery_dir, out_dir)
    jobs = [
        requests.delete_invoices,
        requests.replay_buy_requests,
        closing.close_trading_period,
    ]
    for seq, job in enumerate(jobs):
        with work_done(spark) as metrics:
            job(spark, export(requests=[make_cancel_request(seq, 1000 * seq)]), out_dir)
        assert metrics["wrote"] < 700
    remaining_df = Store(spark, out_dir).sales.select("invoiceid")
    assert_rows(
        remaining_df,
        [
            (invoice_id,)
            for invoice_id in range(4000)
            if invoice_id not in (0, 1000, 2000)
        ],
    )
    assert len(remaining_df.inputFiles()) - count_files_read(remaining_df) == len(jobs)


def test_load_and_feed_write_sales_twice_and_clean_up_checkpoints(
    spark, large, delivery_dir, out_dir
):
    def list_checkpoints() -> set[str]:
        return set(
            files.glob_paths(spark, f"{scratch.get_checkpoint_dir(spark)}/step-*")
        )

    checkpoints_before = list_checkpoints()
    with work_done(spark) as load_metrics:
        load_bookstore(spark, delivery_dir, out_dir)
    with work_done(spark) as feed_metrics:
        feed.append_sales_feed(spark, out_dir, f"{delivery_dir}/sales_raw.tsv", out_dir)
    assert Store(spark, out_dir).sales.select("id").distinct().count() == 8000
    assert load_metrics["wrote"] < 8200 and feed_metrics["wrote"] < 8200
    assert list_checkpoints() == checkpoints_before


def test_cancellation_prunes_files_by_min_max_bounds(spark, export, out_dir):
    sales = [(n, n * 7919 % 8000, 1, "A", 10) for n in range(16_000)]
    requests.delete_invoices(spark, export(sales=sales), out_dir)
    data_dir = export(
        requests=[
            make_cancel_request(1, 7999),
            make_cancel_request(2, 7999),
            make_cancel_request(3, 10**17),
        ]
    )
    with work_done(spark) as metrics:
        remaining_df = requests.delete_invoices(spark, data_dir, out_dir)
    # One file in eight is read twice: to find the invoice, then to rewrite the remaining rows.
    assert metrics["read"] < 5000 and remaining_df.count() == 15_998
    purchases_df = requests.add_purchases(
        spark,
        export(**STORE_TABLES, requests=[make_buy_request(9, "bo", "A")]),
        out_dir,
    )
    assert_rows(purchases_df.select("id", "invoiceid"), [(16_000, 8000)])


def test_ids_deleted_before_high_water_mark_is_recorded_are_not_reused(
    spark, export, delivery_dir, out_dir
):
    load_bookstore(spark, delivery_dir, out_dir)
    for seq, invoice_id in enumerate([3999, 5]):
        requests.delete_invoices(
            spark, export(requests=[make_cancel_request(seq, invoice_id)]), out_dir
        )
    purchases_df = requests.add_purchases(
        spark, export(requests=[make_buy_request(9, "ana", "A")]), out_dir
    )
    assert_rows(purchases_df.select("id", "invoiceid"), [(4001, 4000)])


def test_cancellation_preview_matches_deleted_rows(spark, awkward_dir, out_dir):
    previewed_ids = collect_row_counts(
        requests.preview_cancellations(spark, awkward_dir), "id"
    )
    remaining_ids = collect_row_counts(
        requests.delete_invoices(spark, awkward_dir, out_dir), "id"
    )
    assert previewed_ids and previewed_ids + remaining_ids == collect_row_counts(
        Store(spark, awkward_dir).sales, "id"
    )
    assert requests.preview_cancellations(spark, out_dir).isEmpty()


def test_purchases_are_shuffled_once_and_written_twice(spark, export, out_dir):
    buy_requests = [make_buy_request(seq, "ana", *"ABZ" * 10) for seq in range(100)] + [
        make_buy_request(500, "bo", *"A" * 3000)
    ]
    with work_done(spark) as metrics:
        purchases_df = requests.add_purchases(
            spark, export(**STORE_TABLES, requests=buy_requests), out_dir
        )
    assert_rows(
        purchases_df.selectExpr("max(id)", "max(invoiceid)"), [(12 + 5000, 101 + 101)]
    )
    assert (
        metrics["wrote"] < 2 * 6000 + 200
        and metrics["shuffled"] < 6000 + sample_size(spark) + 500
    )


def test_new_feed_files_are_scanned_twice_and_ingested_files_once(
    spark, large, export, tmp_path, out_dir
):
    data_dir = export(**STORE_TABLES)
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    # Pad the feed to be much larger than all tables, so bytes read reflects its scan count.
    text = "".join(
        f"{n if n % 3 else 7} 1 A 2018-1-1{' ' * 500}\n" for n in range(20_000)
    )
    for name, expected_scans in [("monday", 2), ("tuesday", 3)]:
        (feed_dir / name).write_text(text)
        with work_done(spark) as metrics:
            outcome_count = feed.append_sales_feed(
                spark, data_dir, str(feed_dir), out_dir
            ).count()
        assert round(metrics["bytes_read"] / len(text)) == expected_scans
    assert (
        outcome_count
        == Store(spark, out_dir).sales.filter("id > 12").distinct().count()
        == 40_000
    )


def test_feed_profile_finds_digests_and_hot_keys_in_one_scan(spark, large, tmp_path):
    lines = [f"{n} {n % 997} {n if n % 3 else 'HOT'} 2018-1-1\n" for n in range(30_000)]
    (tmp_path / "in order").write_text("".join(lines))
    (tmp_path / "reversed").write_text("".join(reversed(lines)))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "100k"}), work_done(
        spark
    ) as metrics:
        profile = profile_feed(read_feed(spark, str(tmp_path)))
        parsed_df = parse_feed(profile.lines)
        sample_df = parse_feed(profile.sample)
        hot_key_counts = [
            len(HotKeys(parsed_df, key, sample_df).tiles) for key in ("isbn", "user_id")
        ]
        ((line_count, _),) = collect_row_counts(profile.files, "lines", "digest")
    assert (hot_key_counts, line_count) == ([1, 0], 30_000) and metrics["read"] < 61_000


def test_feed_files_are_listed_with_their_status(spark, export, tmp_path, out_dir):
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    for name in "ab":
        (feed_dir / name).write_text("7 1 A 2018-1-1\n")
    feed.append_sales_feed(spark, export(**STORE_TABLES), str(feed_dir), out_dir)
    for name in "bc":
        (feed_dir / name).write_text("8 1 A 2018-1-1\n" * 2)
    files_df = feed.list_feed_files(spark, out_dir, str(feed_dir))
    assert_rows(
        files_df.selectExpr("right(file, 1)", "lines", "status"),
        [("a", 1, "read"), ("b", 2, "changed"), ("c", 2, "new")],
    )


def test_period_close_assigns_purchase_ids_after_feed_ids(spark, export, out_dir):
    closing.close_trading_period(
        spark, export(**STORE_TABLES, requests=REQUESTS), out_dir
    )
    warehouse = Warehouse(spark, out_dir)
    assert warehouse.version == 1
    assert_rows(
        warehouse.read("sales").select("id", "invoiceid", "price"),
        [(10, 100, 10), (12, None, 4), (13, 500, 9), (14, 501, 10)],
    )
    assert_rows(warehouse.read("users").select("id", "expenses"), [(1, 29), (2, 7)])


def test_each_feed_file_is_appended_once(spark, export, tmp_path, out_dir):
    data_dir = export(**STORE_TABLES)
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    (feed_dir / "monday").write_text(
        "7 1 A 2018-1-1\n7 1 A 2018-1-1\n7 1 Z 2018-1-1\nnonsense\n"
    )
    assert feed.append_sales_feed(spark, data_dir, str(feed_dir), out_dir).count() == 4
    assert feed.append_sales_feed(spark, data_dir, str(feed_dir), out_dir).count() == 4
    (feed_dir / "later").mkdir()
    (feed_dir / "later" / "tuesday").write_text("8 2 B 2018-1-2\n")
    feed.append_sales_feed(spark, data_dir, str(feed_dir), out_dir)

    store = Store(spark, out_dir)
    assert_rows(
        store.sales.filter("id > 11"),
        [
            (12, None, None, "B", 4, None, None, None),
            (13, 7, 1, "A", 9, 1, 0, date(2018, 1, 1)),
            (14, 7, 1, "A", 9, 1, 0, date(2018, 1, 1)),
            (15, 8, 2, "B", Decimal("4.39"), None, 0, date(2018, 1, 2)),
        ],
    )
    assert_rows(
        store.table("rejected_feed_lines"),
        [("7 1 Z 2018-1-1", "unknown_isbn"), ("nonsense", "malformed")],
    )


@pytest.mark.parametrize("job", [feed.append_sales_feed, closing.close_trading_period])
def test_skips_redelivered_feed_files_and_rejects_modified_files(
    spark, export, tmp_path, out_dir, job
):
    data_dir = export(**STORE_TABLES)
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()

    def run_job():
        return collect_row_counts(
            job(spark, data_dir, feed_path=str(feed_dir), out_dir=out_dir)
        )

    for name in ("one", "its twin"):
        (feed_dir / name).write_text("7 1 A 2018-1-1\n8 2 B 2018-1-2\n")
    first_result = run_job()
    os.utime(feed_dir / "one", (1, 1))
    (feed_dir / "its twin").write_text("8 2 B 2018-1-2\n7 1 A 2018-1-1\n")
    assert run_job() == first_result
    (feed_dir / "one").write_text("7 1 A 2018-1-1\n9 2 B 2018-1-2\n")
    with pytest.raises(ValueError, match="one has changed"):
        run_job()
    assert Store(spark, out_dir).sales.count() == len(STORE_TABLES["sales"]) + 4


def test_supports_exports_with_fractional_discounts(spark, export, out_dir):
    data_dir = export(**STORE_TABLES, requests=REQUESTS)
    connect_duckdb(data_dir).sql(f"""
        CREATE TABLE halves AS SELECT * REPLACE (12.5::REAL AS discount) FROM discounts;
        COPY halves TO '{data_dir}/discounts.parquet'
    """)
    requests.add_discounts(spark, data_dir, out_dir)
    assert_rows(Store(spark, out_dir).discounts.select("discount"), [(12.5,), (20,)])
    assert_rows(feed.price_sales_feed(spark, out_dir).select("price"), [(8.75,)] * 2)


def test_supports_exports_with_sales_referencing_copies(spark, export):
    data_dir = export(**STORE_TABLES, book_authors=[(1, 1, "Ana")])
    write_table(
        Path(data_dir) / "product.parquet", "product", [(10, "A"), (11, "A"), (12, "B")]
    )
    connect_duckdb(data_dir).sql(f"""
        CREATE TABLE by_copy AS
            SELECT * EXCLUDE (isbn, invoiceid), id AS product_id FROM sold_copies;
        COPY by_copy TO '{data_dir}/sold_copies.parquet'
    """)
    answers_df = business_questions_by_copy(spark, data_dir, author="Ana")
    assert answers_df.filter("question = '2'").first().number == 2


def test_feed_pricing_with_and_without_discount_date_ranges(spark, export):
    data_dir = export(
        editions=[*STORE_TABLES["editions"], {"isbn": "C"}],
        discounts=[
            *STORE_TABLES["discounts"],
            (2, "A", 50, "2017-02-01", "2017-02-28"),
            (3, None, 5, "2017-02-01", None),
        ],
        sales_raw=[("1", "1", isbn, "2017-02-10") for isbn in "ABC"],
    )
    columns = ("isbn", "price", "discount_id")
    assert_rows(
        feed.price_sales_feed(spark, data_dir).select(*columns),
        [("A", 9.0, 1), ("B", 4.39, None), ("C", None, None)],
    )
    assert_rows(
        feed.price_sales_by_date(spark, data_dir).select(*columns),
        [("A", 5.0, 2), ("B", 4.1705, 3), ("C", None, 3)],
    )


def test_plain_append_preserves_score_table_clustering(spark, export, out_dir):
    scores.add_scores_clustered(
        spark, export(**STORE_TABLES, requests=REQUESTS), out_dir
    )
    old_files = set(Store(spark, out_dir).scores.inputFiles())
    scores.add_scores(
        spark, export(**STORE_TABLES, requests=[score(30, "Alpha", 70)]), out_dir
    )
    assert old_files < set(Store(spark, out_dir).scores.inputFiles())
    matched_df = Warehouse(spark, out_dir).lookup("scores", [70])
    assert_rows(matched_df, [(23, "A", "Alpha", 70, 1), (30, "A", "Alpha", 70, 1)])
    assert count_files_read(matched_df) == 2


@pytest.mark.parametrize("value", [0, 101, "50"])
def test_suggestions_reject_invalid_scores(spark, empty_dir, out_dir, value):
    with pytest.raises(ValueError, match="1 to 100"):
        suggestions.suggest(spark, empty_dir, value)
    with pytest.raises(ValueError, match="1 to 100"):
        suggestions.suggest_clustered(spark, empty_dir, out_dir, [50, value])
    assert not Path(out_dir).exists()


def test_postings_lookup_matches_filtered_scan(spark, awkward_dir, out_dir):
    scores.build_postings(spark, awkward_dir, out_dir, block_size=10)
    store = Store(spark, awkward_dir, out_dir)
    filtered_df = lookup(store.scores, "score", [100, 31], ["seq"])
    assert "PushedFilters: [In(score" in plan_of(filtered_df)
    indexed_df = lookup_row_ids(store.table("scores_by_score"), "score", [100, 31])
    assert collect_row_counts(indexed_df.drop("block")) == collect_row_counts(
        filtered_df
    )


def test_score_match_uses_postings_and_rejects_stale_index(spark, export, out_dir):
    records = [
        (seq, "A", f"Tomo {seq % 7}", 1 + seq % 30, 1) for seq in range(100, 190)
    ]
    data_dir = export(**STORE_TABLES | {"scores": records}, requests=REQUESTS)
    scores.add_scores_clustered(spark, data_dir, out_dir)
    scores.build_postings(spark, out_dir, out_dir, block_size=10)
    expected = collect_row_counts(scores.score_match(spark, out_dir, "Tomo 3"))
    indexed_df = scores.score_match(spark, out_dir, "Tomo 3", indexed=True)
    assert expected and collect_row_counts(indexed_df) == expected
    assert "PartitionFilters: [score" in plan_of(indexed_df)
    scores.add_scores(
        spark, export(**STORE_TABLES, requests=[score(30, "Alpha", 70)]), out_dir
    )
    with pytest.raises(ValueError, match="build_postings"):
        scores.score_match(spark, out_dir, "Tomo 3", indexed=True)
