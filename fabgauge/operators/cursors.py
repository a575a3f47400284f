"""Incremental processing: resume from an earlier run by timestamp, row number or file version."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, lit, when

from fabgauge.functions.columns import ColumnOrName
from fabgauge.functions.times import timestamp_ntz_literal
from fabgauge.operators.records import filter_since
from fabgauge.operators.reduce import join_group_summary


def filter_since_time_cursor(
    df: DataFrame,
    cursors: DataFrame,
    time_cols: Sequence[ColumnOrName],
    default: datetime,
    files: DataFrame | None = None,
    keep_unreadable: bool = False,
) -> DataFrame:
    """Keep rows whose `time_cols` are all at or after their file's cursor, added as `cursor_used`.

    `cursors` has a file key as its first column and a `time_cursor`; files without a cursor start
    at `default`. The bound is inclusive because a later save may add a row in the same second.
    Passing `files` restricts the rows to those files in the same join.
    """
    join_key = cursors.columns[0]
    if files is not None:
        cursors = files.select(join_key).join(cursors, join_key, "left")
    joined = join_group_summary(
        df, cursors, [join_key], "left" if files is None else "inner"
    )
    joined = joined.withColumn(
        "cursor_used", coalesce("time_cursor", timestamp_ntz_literal(default))
    )
    return filter_since(
        joined.drop("time_cursor"), time_cols, col("cursor_used"), keep_unreadable
    )


def compute_next_row_cursors(df: DataFrame, key: str = "file_id") -> DataFrame:
    """Return each file's next `row_cursor`: its highest row number plus one."""
    return df.groupBy(key).agg((F.max("row_no") + 1).alias("row_cursor"))


def filter_since_row_cursor(
    df: DataFrame, cursors: DataFrame, overlap: int = 5, header_rows: int = 4
) -> DataFrame:
    """Keep each file's rows from its `row_cursor` on, plus a lookback flagged as `in_overlap`.

    The lookback reprocesses the last few rows, which may have been incomplete when first read.
    """
    cursor = col("row_cursor")
    row_no = col("row_no")
    rows_to_skip = greatest(cursor.cast("bigint") - overlap, lit(header_rows))
    return (
        join_group_summary(df, cursors, ["file_id"], "left")
        .filter(row_no > rows_to_skip)
        .withColumn("in_overlap", coalesce(row_no < cursor, lit(False)))
        .drop("row_cursor")
    )


def file_ledger(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the file versions missing from `ledger`, with a `reason` of `new` or `changed`."""
    seen_versions = ledger.filter("seen_mtime IS NOT NULL").select(
        "file_id", "seen_mtime"
    )
    is_seen = bool_or(col("seen_mtime") == col("mtime"))
    reason = when(is_seen.isNull(), "new").when(~is_seen, "changed").alias("reason")
    classified = (
        files.join(seen_versions, "file_id", "left").groupBy(*files.columns).agg(reason)
    )
    return classified.filter("reason IS NOT NULL")
