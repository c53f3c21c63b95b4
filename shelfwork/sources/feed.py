"""Read and parse the sales feed: space- or tab-delimited lines of invoice, buyer, ISBN and date."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork import sizing
from shelfwork.functions.columns import aliased_exprs
from shelfwork.functions.parsing import ID_PATTERN, YEAR_FIRST_DATE_PATTERN
from shelfwork.operators.joins import HotKeys
from shelfwork.operators.key_sets import build_key_set
from shelfwork.operators.ranges import sample_size
from shelfwork.schemas import RAW_COLUMNS
from shelfwork.scratch import materialize

FIELDS = RAW_COLUMNS["sales_raw"]

_RECORD_PATTERN = rf"\A[ \t]*{ID_PATTERN}[ \t]+{ID_PATTERN}[ \t]+[^ \t]+[ \t]+{YEAR_FIRST_DATE_PATTERN}[ \t]*\z"
_FILE_PATH_EXPR = "_metadata.file_path AS file"
_LINE_BYTES = 40
# Sample at least a few lines per megabyte, so new files are well represented among many old ones.
_MIN_SAMPLE_FRACTION = 1e-4


class Feed(NamedTuple):
    """A feed's `lines`, per-file statistics in `files`, and a uniform `sample` of the lines.

    Each `file` has a line count (`lines`) and an order-independent `digest` of its lines. The
    sample is used to detect hot keys and to choose balanced range partition boundaries.
    """

    lines: DataFrame
    files: DataFrame
    sample: DataFrame

    def only(self, files_df: DataFrame) -> Feed:
        """Filter the feed to the given files. For a small selection, other files are not read."""
        file_keys = build_key_set(files_df, "file", files_df.select("file"))
        sample_df = file_keys.select(self.sample, "file")
        lines_df = file_keys.select(
            self.lines, "file", HotKeys(self.lines, "file", sample_df)
        )
        return Feed(lines_df, files_df, sample_df)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read each `line` of the UTF-8 feed files under `path`, along with its source `file`."""
    return select_lines_with_file_path(spark.read.text(path, recursiveFileLookup=True))


def select_lines_with_file_path(text_df: DataFrame) -> DataFrame:
    """Select `line` and `file` columns from a batch or streaming text source."""
    return text_df.selectExpr("value AS line", _FILE_PATH_EXPR)


def feed_lines(sales_raw_df: DataFrame, with_file: bool = False) -> DataFrame:
    """Format each raw sales row as a feed `line` by joining its non-null fields with tabs."""
    line_expr = rf"replace(replace(concat_ws('\t', {', '.join(FIELDS)}), '\r', ' '), '\n', ' ') AS line"
    return (
        sales_raw_df.selectExpr(line_expr, _FILE_PATH_EXPR)
        if with_file
        else sales_raw_df.selectExpr(line_expr)
    )


def profile_feed(lines_df: DataFrame) -> Feed:
    """Compute the line counts, digests and sample needed to ingest the feed, in a single scan.

    Each task aggregates and samples its own file splits, so files can be of any size.
    """
    target_sample_bytes = sample_size(lines_df.sparkSession) * _LINE_BYTES
    sample_fraction = max(
        target_sample_bytes / max(sizing.estimate_input_bytes(lines_df), 1),
        _MIN_SAMPLE_FRACTION,
    )
    hash_sum_exprs = {
        f"sum{seed}": f"sum(CAST(xxhash64({seed}, line) AS decimal(20)))"
        for seed in (0, 1)
    }
    partial_stats_df = materialize(
        lines_df.selectExpr(
            "*",
            "spark_partition_id() AS task",
            f"rand(0) < {sample_fraction} AS is_drawn",
        )
        .groupBy("file", "task")
        .agg(
            *aliased_exprs(
                lines="count(*)",
                drawn="collect_list(if(is_drawn, line, NULL))",
                **hash_sum_exprs,
            )
        )
    )
    file_aggs = aliased_exprs(
        lines="sum(lines)", digest="concat_ws(':', sum(lines), sum(sum0), sum(sum1))"
    )
    sample_df = partial_stats_df.selectExpr("explode(drawn) AS line", "file")
    return Feed(lines_df, partial_stats_df.groupBy("file").agg(*file_aggs), sample_df)


def extract_raw_keys(lines_df: DataFrame) -> DataFrame:
    """Extract each line's user ID and ISBN without validation, for hot key detection."""
    token_expr = r"regexp_extract(line, '^\\s*\\S+\\s+(\\S+)\\s+(\\S+)', {})".format
    return lines_df.selectExpr(
        f"try_cast({token_expr(1)} AS bigint) AS user_id", f"{token_expr(2)} AS isbn"
    )


def parse_feed(lines_df: DataFrame) -> DataFrame:
    """Add four typed columns parsed from `line`. All four are null if the line is malformed."""
    split_expr = r"array_remove(split(replace(line, '\t', ' '), ' '), '')"
    tokens = F.when(F.col("line").rlike(_RECORD_PATTERN), F.expr(split_expr))
    record_expr = """
        inline_outer(CASE WHEN _day IS NOT NULL THEN array(struct(
            CAST(_tokens[0] AS bigint) AS invoiceid,
            CAST(_tokens[1] AS bigint) AS user_id,
            _tokens[2] AS isbn,
            _day AS sale_date
        )) END)
    """
    return (
        lines_df.withColumn("_tokens", tokens)
        .selectExpr("*", "try_cast(_tokens[3] AS date) AS _day")
        .selectExpr(*lines_df.columns, record_expr)
    )


def parse_valid_records(lines_df: DataFrame) -> DataFrame:
    """Parse feed lines into typed records, dropping malformed lines."""
    return parse_feed(lines_df).filter("sale_date IS NOT NULL").selectExpr(*FIELDS)
