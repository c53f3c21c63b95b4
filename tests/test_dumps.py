"""Tests that SQL dumps round-trip and that incomplete or malformed dumps are rejected."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from itertools import product

import pytest

from shelfwork.plans.loading.dumps import DUMP_TABLES, dump_store, restore_store
from shelfwork.sources.dump import InvalidDumpError, read_dump, write_dump
from shelfwork.sources.store import Store
from shelfwork.sources.warehouse import Warehouse
from tests.support import assert_rows, collect_row_counts, settings

# Synthetic dump in the style of pg_dump output.
EXTERNAL_DUMP = r"""--
-- A dump; it's got a quote in a comment. CREATE TABLE ghost (x integer);
--
\connect shop
SET client_encoding = 'UTF8';
/*
COPY ghost (x) FROM stdin;
\.
*/
CREATE FUNCTION noop() RETURNS void AS $body$
CREATE TABLE ghost (x integer);
COPY ghost (x) FROM stdin;
$body$ LANGUAGE sql;

CREATE TABLE public.Shelves (
    id serial PRIMARY KEY, -- counted; from one
    "Label" character varying(5) DEFAULT 'a, (b'::character varying NOT NULL,
    width numeric(5, 1) CHECK (width > 0),
    load double precision,
    lit boolean,
    dusted timestamp(6) without time zone,
    note text,
    CONSTRAINT once UNIQUE (id, "Label")
);
create table if not exists sayings (said text);
ALTER TABLE public.shelves OWNER TO keeper;

COPY public.shelves ("Label", id, width, load, lit, dusted) FROM stdin;
a\tb\q→1→12.50→1e-3→t→2018-01-02 03:04:05.5
→-2→\N→\N→\N→\N
\.

COPY sayings FROM stdin;
-- no comment

COPY shelves (id) FROM stdin;
\.
GRANT ALL ON SCHEMA public TO PUBLIC;
""".replace("→", "\t")

CREATE_TABLE_SQL = (
    "CREATE TABLE t (n integer NOT NULL, s varchar(3), p numeric(4,2), d date);\n"
)
UNTERMINATED_DUMP = (
    f"{CREATE_TABLE_SQL}COPY t (n, s, p, d) FROM stdin;\n1\ta\t0.50\t2018-01-01\n"
)


def concat_part_files(dump_dir) -> bytes:
    return b"".join(part.read_bytes() for part in sorted(dump_dir.glob("[!.]*")))


def test_part_files_concatenated_in_name_order_form_the_dump(spark, tmp_path):
    rows = [(1, 'a "b"\t\\ ', Decimal("0.5"), date(987, 6, 5)), (-2, None, None, None)]
    df = spark.createDataFrame(rows, "id bigint, s string, p decimal(12,2), d date")
    write_dump({"first": df, "empty": spark.range(0)}, str(tmp_path / "dump"))
    assert concat_part_files(tmp_path / "dump").decode() == (
        "CREATE TABLE first (\n    id bigint,\n    s text,\n    p numeric(12,2),\n    d date\n);\n"
        "\nCREATE TABLE empty (\n    id bigint\n);\n\n"
        "COPY first (id, s, p, d) FROM stdin;\n"
        '1\ta "b"\\t\\\\ \t0.50\t0987-06-05\n-2\t\\N\t\\N\t\\N\n\\.\n\n'
        "COPY empty (id) FROM stdin;\n\\.\n"
    )
    with pytest.raises(FileExistsError):
        write_dump({"first": df}, str(tmp_path / "dump"))


def test_special_characters_round_trip(spark, tmp_path):
    escape_cases = ["".join(chars) for chars in product("\\Nnt.\t\n\r0", repeat=3)]
    texts = [
        "\ufeffa",
        None,
        "",
        "\\N",
        "\\.",
        "\b\v\f\0",
        " é\U0001f4da\u2028 ",
        *escape_cases,
    ]
    df = spark.createDataFrame([(text,) for text in texts], "said string")
    write_dump({"sayings": df}, str(tmp_path / "dump"))
    assert collect_row_counts(
        read_dump(spark, str(tmp_path / "dump"))["sayings"]
    ) == collect_row_counts(df)


def test_restores_store_from_single_file_with_many_splits(
    spark, awkward_dir, tmp_path, out_dir
):
    counts = collect_row_counts(dump_store(spark, awkward_dir, str(tmp_path / "dump")))
    (tmp_path / "store.sql").write_bytes(concat_part_files(tmp_path / "dump"))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3k"}):
        assert (
            collect_row_counts(
                restore_store(spark, str(tmp_path / "store.sql"), out_dir)
            )
            == counts
        )
    for table in DUMP_TABLES:
        original, restored = (
            Store(spark, path).table(table) for path in (awkward_dir, out_dir)
        )
        assert (restored.dtypes, collect_row_counts(restored)) == (
            original.dtypes,
            collect_row_counts(original),
        )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_skips_comments_and_unrelated_statements(spark, tmp_path, line_end):
    (tmp_path / "dump.sql").write_text(EXTERNAL_DUMP, newline=line_end)
    tables = read_dump(spark, str(tmp_path / "dump.sql"))
    assert list(tables) == ["shelves", "sayings"]
    assert tables["shelves"].schema.simpleString() == (
        "struct<id:int,Label:string,width:decimal(5,1),load:double,lit:boolean,"
        "dusted:timestamp_ntz,note:string>"
    )
    timestamp = datetime(2018, 1, 2, 3, 4, 5, 500_000)
    assert_rows(
        tables["shelves"],
        [(1, "a\tbq", 12.5, 0.001, True, timestamp, None), (-2, "", *[None] * 5)],
    )
    assert_rows(
        tables["sayings"],
        [("-- no comment",), ("",), ("COPY shelves (id) FROM stdin;",)],
    )


# These dumps are deliberately malformed.
@pytest.mark.parametrize(
    ("dump", "complaint"),
    [
        ("-- nothing\n", "no table"),
        (UNTERMINATED_DUMP, "t is unfinished"),
        (CREATE_TABLE_SQL, "t is unfinished"),
        (f"{UNTERMINATED_DUMP}\\.\nCREATE TABLE u (", "unfinished"),
        (f"{UNTERMINATED_DUMP}\\.\nSET a = 'b", "unfinished"),
        (f"{UNTERMINATED_DUMP}\\.\n2\tb\t\\N\t\\N\n\\.\nSET a = 1;", "lost its COPY"),
        (f"{CREATE_TABLE_SQL}{UNTERMINATED_DUMP}\\.", "twice"),
        ("COPY t (n) FROM stdin;\n\\.", "no CREATE TABLE"),
        (f"{CREATE_TABLE_SQL}COPY t (n, other) FROM stdin;\n\\.", "lists"),
        ("CREATE TABLE t (n integer[]);", "type"),
        ('CREATE TABLE "_versions" (n integer);', "called"),
    ],
)
def test_rejects_malformed_dump(spark, tmp_path, dump, complaint):
    (tmp_path / "dump.sql").write_text(dump)
    with pytest.raises(InvalidDumpError, match=complaint):
        read_dump(spark, str(tmp_path / "dump.sql"))


def test_schema_violation_leaves_existing_tables_unchanged(spark, tmp_path, out_dir):
    def restore(case_id: int, *fields: str) -> None:
        (tmp_path / f"{case_id}.sql").write_text(
            UNTERMINATED_DUMP + "\t".join(fields) + "\n\\.\n"
        )
        restore_store(spark, str(tmp_path / f"{case_id}.sql"), out_dir)

    valid_row = ["2", "b", "1", "2018-02-28"]
    restore(0, *valid_row)
    bad_values = [
        ["\\N", "2147483648", " 2"],
        ["long", "b\\"],
        ["0.505", "100"],
        ["2018-02-30", "2018"],
    ]
    bad_rows = [
        [*valid_row[:n], value, *valid_row[n + 1 :]]
        for n, values in enumerate(bad_values)
        for value in values
    ]
    for case_id, fields in enumerate(
        [valid_row[:3], [*valid_row, ""], *bad_rows], start=1
    ):
        with pytest.raises(InvalidDumpError, match="does not fit the columns of t"):
            restore(case_id, *fields)
    assert Warehouse(spark, out_dir).version == 1


def test_rejects_restore_into_store_in_use(spark, tmp_path, out_dir):
    with Warehouse(spark, out_dir).transaction() as transaction:
        transaction.append("sales", spark.range(1))
    (tmp_path / "dump.sql").write_text(f"{UNTERMINATED_DUMP}\\.")
    with pytest.raises(ValueError, match="in use"):
        restore_store(spark, str(tmp_path / "dump.sql"), out_dir)
