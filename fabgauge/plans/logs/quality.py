"""Data quality checks on logged measurements, and reports on the rows excluded from publishing."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lag, max_by, struct, when

from fabgauge.functions.text import ascii_upper, is_blank, trim
from fabgauge.functions.times import timestamp_ntz_literal
from fabgauge.operators.enrich import lookup_lots, filter_unmatched_lots
from fabgauge.operators.records import is_accepted
from fabgauge.operators.reduce import count_by_drop_stage, get_distinct_keys
from fabgauge.operators.reshape import explode_variants
from fabgauge.plans.logs.rows import (
    ROW_KEY,
    TEXT_FIELDS,
    validate_measurements,
    current_rows,
    read_current_rows,
    with_typed_columns,
)
from fabgauge.session import resolve_job_folder
from fabgauge.settings import AS_OF, PLACEHOLDER_PART
from fabgauge.sinks.outbox import write_validated_records
from fabgauge.sinks.tables import VersionedTable
from fabgauge.sources.lots import LotDatabase, scan_lots
from fabgauge.sources.tables import read_table, read_tables, get_table_path


def measurement_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the current rows to a typed table or quarantine and return their validation results.

    Rejected rows keep their raw text and list every rejection reason, so they can be fixed in a
    single pass.
    """
    validated_df = validate_measurements(
        current_rows(read_table(spark, data_dir, "measurement_rows"))
    )
    raw_if_rejected = {
        name: when(~is_accepted(), col(name)) for name in ("start_text", "result_text")
    }
    table = VersionedTable(
        spark, resolve_job_folder(spark, out_dir, "measurement_validation")
    )
    write_validated_records(
        table, validated_df.withColumns(raw_if_rejected), snapshot=True
    )
    return table.read().select(
        *ROW_KEY,
        "start_time",
        "result_value",
        is_accepted().alias("is_valid"),
        "reasons",
    )


def stage_counts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, days: int = 30
) -> DataFrame:
    """Count the rows read from each log sheet and the rows each filter stage would drop.

    Each row is counted once, under the first filter that drops it, so the counts sum to
    `rows_read`.
    """
    rows_df, lots_df = read_tables(spark, data_dir, "measurement_rows", "lots")
    current_df = rows_df.groupBy(*ROW_KEY).agg(
        count("*").alias("reads"),
        *(max_by(name, "saved_at").alias(name) for name in ("start_text", "serial_no")),
    )
    drop_conditions = {
        "bad_time": isnull("start_time"),
        "too_old": col("start_time")
        < timestamp_ntz_literal(as_of - timedelta(days=days)),
        "no_serial": isnull("serial_no"),
        "no_part": isnull("part_number"),
        "placeholder": col("part_number") == PLACEHOLDER_PART,
    }
    return count_by_drop_stage(
        with_typed_columns(current_df, "start_time").join(lots_df, "serial_no", "left"),
        ["file_id"],
        drop_conditions,
        F.sum("reads").alias("rows_read"),
        F.sum(col("reads") - 1).alias("superseded"),
    )


def lot_lookup(
    spark: SparkSession, data_dir: str, lots: str | LotDatabase | None = None
) -> DataFrame:
    """Look up every distinct logged serial in a lot table or database with a single join.

    `lookup_state` distinguishes unknown serials from placeholder, incomplete and complete lots.
    """
    serials_df = get_distinct_keys(
        read_table(spark, data_dir, "measurement_rows"), ["serial_no"]
    )
    return lookup_lots(
        serials_df, scan_lots(spark, lots or get_table_path(data_dir, "lots"))
    )


def unmatched_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return serials with no matching lot, with affected row and file counts and a likely match.

    `likely_serial` is set when the trimmed, upper-cased serial matches a lot.
    """
    lots_df = read_table(spark, data_dir, "lots")
    file_stats_df = (
        read_current_rows(spark, data_dir, "serial_no", "start_time")
        .filter(~is_blank("serial_no"))
        .groupBy("serial_no", "file_id")
        .agg(
            count("*").alias("rows"),
            F.min("start_time").alias("first_time"),
            F.max("start_time").alias("last_time"),
        )
    )
    serial_stats_df = file_stats_df.groupBy("serial_no").agg(
        F.sum("rows").alias("row_count"),
        count("*").alias("file_count"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    )
    join_condition = ascii_upper(trim("serial_no")) == col("likely_serial")
    return filter_unmatched_lots(serial_stats_df, lots_df).join(
        lots_df.selectExpr("serial_no AS likely_serial"), join_condition, "left"
    )


def sheet_revision_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new text of each field changed between consecutive versions of a row.

    A measurement edited after ingestion may already appear on a chart.
    """
    versions_df = (
        read_table(spark, data_dir, "measurement_rows")
        .select(*ROW_KEY, "saved_at", *TEXT_FIELDS)
        .distinct()
    )
    version_window = Window.partitionBy(*ROW_KEY).orderBy("saved_at")
    changed_df = versions_df.select(
        "*",
        lag("saved_at").over(version_window).alias("previous_saved_at"),
        lag(struct(*TEXT_FIELDS)).over(version_window).alias("before"),
    ).filter(col("before") != struct(*TEXT_FIELDS))
    fields = {
        name: {"old_text": f"before.{name}", "new_text": name} for name in TEXT_FIELDS
    }
    return (
        explode_variants(changed_df, "field_name", fields)
        .filter("old_text IS DISTINCT FROM new_text")
        .select(
            *ROW_KEY,
            "saved_at",
            "field_name",
            "previous_saved_at",
            "old_text",
            "new_text",
        )
    )
