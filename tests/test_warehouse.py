"""Tests for atomic multi-table commits, schema enforcement and file pruning on lookup."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from shelfwork import scratch
from shelfwork.sources import tables, warehouse
from shelfwork.sources.layout import TableLayout
from shelfwork.sources.warehouse import SchemaMismatchError, Warehouse
from tests.support import assert_rows, count_files_read, plan_of, collect_row_counts


def commit_appends(spark, root, **dfs_by_table):
    with Warehouse(spark, root).transaction() as transaction:
        for table, df in dfs_by_table.items():
            transaction.append(table, df)


def test_failed_write_leaves_all_tables_unchanged(spark, out_dir):
    commit_appends(spark, out_dir, a=spark.range(1), b=spark.range(1))
    failing_df = spark.range(5).selectExpr(
        "if(id = 3, raise_error('disk full'), id) AS id"
    )
    with pytest.raises(Exception, match="disk full"):
        commit_appends(spark, out_dir, a=spark.range(5), b=failing_df)
    wh = Warehouse(spark, out_dir)
    assert (wh.version, wh.read("a").count(), wh.read("b").count()) == (1, 1, 1)


def test_failed_transaction_cancels_pending_writes(spark, out_dir):
    slow_df = spark.range(2 * 10**10, numPartitions=1).filter("xxhash64(id) = 0")
    with pytest.raises(KeyError), Warehouse(
        spark, out_dir
    ).transaction() as transaction:
        write_future = transaction.append("a", slow_df)
        raise KeyError
    assert write_future.cancelled() or "cancel" in str(write_future.exception())


def test_uncommitted_writes_are_invisible_and_old_versions_stay_readable(
    spark, out_dir
):
    commit_appends(spark, out_dir, a=spark.range(1))
    with Warehouse(spark, out_dir).transaction() as transaction:
        assert transaction.replace("a", spark.range(5, 7)).result().count() == 2
        assert_rows(Warehouse(spark, out_dir).read("a"), [(0,)])
    assert_rows(Warehouse(spark, out_dir).read("a"), [(5,), (6,)])
    first_snapshot = Warehouse(spark, out_dir, version=1)
    assert_rows(first_snapshot.read("a"), [(0,)])
    (unused_dir,) = Warehouse(spark, out_dir).unused_folders()
    assert unused_dir.endswith(first_snapshot.folder("a", *first_snapshot.parts("a")))


def test_stale_writer_fails_with_commit_conflict(spark, out_dir):
    stale_writer = Warehouse(spark, out_dir)
    commit_appends(spark, out_dir, a=spark.range(1))
    with pytest.raises(FileExistsError), stale_writer.transaction() as transaction:
        transaction.append("a", spark.range(9))
    assert_rows(Warehouse(spark, out_dir).read("a"), [(0,)])


def test_resolves_latest_version_for_any_history_length(spark, out_dir):
    for version in range(1, 12):
        with Warehouse(spark, out_dir).transaction() as transaction:
            transaction.set_mark("n", version)
        assert (
            Warehouse(spark, out_dir).mark("n")
            == Warehouse(spark, out_dir).version
            == version
        )


def test_upserts_keep_latest_row_per_key_and_are_compacted(spark, out_dir, monkeypatch):
    monkeypatch.setattr(warehouse, "_UPSERTS_BEFORE_FOLDING", 3)
    wh, expected = Warehouse(spark, out_dir), {}
    for step in range(5):
        updates = {None: step, step % 3: None if step == 4 else step}
        with wh.transaction() as transaction:
            updates_df = spark.createDataFrame(
                list(updates.items()), "key int, value int"
            )
            transaction.upsert("totals", updates_df, ["key"])
        expected |= updates
        assert_rows(wh.read("totals"), expected.items())
    assert len(wh.parts("totals")) == 2


def test_compaction_merges_only_small_parts(spark, out_dir, monkeypatch):
    monkeypatch.setattr(warehouse, "_SMALL_PART_BYTES", 20_000)
    for df in (spark.range(3, 20_000), spark.range(2), spark.range(2, 3)):
        commit_appends(spark, out_dir, a=df)
    wh = Warehouse(spark, out_dir)
    large_part = wh.parts("a")[0]
    with wh.transaction() as transaction:
        transaction.compact("a")
    assert len(wh.parts("a")) == 2 and large_part in wh.parts("a")
    assert collect_row_counts(wh.read("a")) == collect_row_counts(spark.range(20_000))


def test_compaction_rewrites_part_without_its_replaced_files(
    spark, out_dir, monkeypatch
):
    monkeypatch.setattr(warehouse, "_SMALL_PART_BYTES", 20_000)
    commit_appends(spark, out_dir, a=spark.range(30_000, numPartitions=3))
    wh = Warehouse(spark, out_dir)
    file_names = sorted(Path(path).name for path in wh.read("a").inputFiles())
    with wh.transaction() as transaction:
        transaction.replace_files(
            "a", {wh.parts("a")[0]: file_names[1:]}, spark.range(-1, 0)
        )
    with wh.transaction() as transaction:
        transaction.compact("a")
    assert len(wh.parts("a")) == 1 and "file_name" not in plan_of(wh.read("a"))
    assert collect_row_counts(wh.read("a")) == collect_row_counts(
        spark.range(-1, 10_000)
    )


def test_table_persists_and_enforces_schema(spark, out_dir):
    schema = "text string, small int, big bigint, real double"
    values = [(" Ñ\t", 1, 2**62, 2.3), ("", None, -1, 4.5)]
    df = spark.createDataFrame(values, schema)
    tables.append_table(df, out_dir)
    tables.append_table(df.select(*reversed(df.columns)), out_dir)
    paths_before = set(Path(out_dir).rglob("*"))
    for mismatched_df in (df.withColumn("small", F.lit("1")), df.drop("real")):
        with pytest.raises(SchemaMismatchError):
            tables.append_table(mismatched_df, out_dir)
    assert set(Path(out_dir).rglob("*")) == paths_before
    assert_rows(tables.scan_table(spark, out_dir), values * 2)
    assert tables.scan_table(spark, out_dir, [4, "text"]).columns == ["real", "text"]
    with pytest.raises(ValueError, match=r"\[0\]"):
        tables.scan_table(spark, out_dir, [0])


@pytest.mark.parametrize(
    ("layout", "values"),
    [(TableLayout("score"), [3, 99]), (TableLayout("title", 16), ["t3", "T3"])],
)
def test_lookup_prunes_files_and_append_preserves_existing_files(
    spark, out_dir, layout, values
):
    df = spark.range(2000).selectExpr(
        "id", "CAST(id % 19 AS int) AS score", "concat('t', id % 301) AS title"
    )
    tables.append_clustered(df.filter("id < 1000"), out_dir, layout)
    original_files = {
        path: path.read_bytes() for path in Path(out_dir).rglob("*.parquet")
    }
    tables.append_clustered(df.filter("id >= 1000"), out_dir, layout)
    assert all(path.read_bytes() == content for path, content in original_files.items())

    matched_df = tables.lookup_table(spark, out_dir, values)
    assert collect_row_counts(matched_df) == collect_row_counts(
        df.filter(F.col(layout.key).isin(values))
    )
    assert (
        0
        < count_files_read(matched_df)
        < len(list(Path(out_dir).rglob("*.parquet"))) / 4
    )
    with pytest.raises(ValueError, match="laid out"):
        tables.append_clustered(df, out_dir, TableLayout("id", 4))


def test_checkpoints_use_shared_dir_and_cleanup_is_scoped_to_context(spark):
    def get_parent_dir(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path).parent

    retained_dir = get_parent_dir(scratch.materialize(spark.range(3)))
    with scratch.discarding_steps():
        discarded_dir = get_parent_dir(scratch.materialize(spark.range(3)))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert retained_dir.parent == Path(urlparse(checkpoint_dir).path)
    assert retained_dir.exists() and not discarded_dir.exists()
