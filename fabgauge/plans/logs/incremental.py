"""Incremental jobs that resume from stored state."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from fabgauge.execution import materialize
from fabgauge.functions.times import timestamp_ntz_literal
from fabgauge.operators.cursors import (
    compute_next_row_cursors,
    filter_since_row_cursor,
    filter_since_time_cursor,
)
from fabgauge.plans.logs.rows import (
    ROW_KEY,
    TEXT_FIELDS,
    current_rows,
    with_typed_columns,
)
from fabgauge.session import resolve_job_folder
from fabgauge.settings import AS_OF
from fabgauge.sinks.cursors import RowCursors, TimeCursors
from fabgauge.sinks.tables import KeyedTable, VersionedTable
from fabgauge.sources.tables import read_table, read_tables

CONTENT_COLUMNS = ("operation_name", *TEXT_FIELDS)


def publish_since_cursors(
    rows: DataFrame,
    initial_cursors: DataFrame,
    folder: str,
    since: datetime,
    run_no: int,
) -> DataFrame:
    """Append the rows that are new since each file's cursor, then advance the cursors.

    Files without a cursor start at `since`. Retrying after a failure between the two writes
    appends no duplicates. Returns all rows published so far.
    """
    spark = rows.sparkSession
    output = VersionedTable(spark, f"{folder}/rows")
    cursors = TimeCursors(spark, folder)
    typed_rows = with_typed_columns(current_rows(rows), "start_time").withColumn(
        "run_no", lit(run_no)
    )
    new_rows = materialize(
        filter_since_time_cursor(
            typed_rows, cursors.read(initial_cursors), ["start_time"], since
        ).select(*ROW_KEY, "run_no", "start_time", "serial_no", "cursor_used")
    )
    published = output.read()
    output.append(
        new_rows
        if published is None
        else new_rows.join(published, list(ROW_KEY), "left_anti")
    )
    cursors.advance(new_rows, "start_time")
    return output.read().drop("version")


def time_cursor_resume(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    days: int = 30,
    pause_days: int = 7,
) -> DataFrame:
    """Publish the rows saved up to `pause_days` ago, then catch up from the stored cursors.

    A log sheet without a cursor starts `days` before the first of these two runs.
    """
    first_run_time = as_of - timedelta(days=pause_days)
    rows, initial_cursors = read_tables(
        spark, data_dir, "measurement_rows", "job_cursors"
    )
    folder = resolve_job_folder(spark, out_dir, "time_cursor")
    since = first_run_time - timedelta(days=days)
    first_run_rows = rows.filter(
        col("saved_at") <= timestamp_ntz_literal(first_run_time)
    )
    publish_since_cursors(first_run_rows, initial_cursors, folder, since, run_no=1)
    return publish_since_cursors(rows, initial_cursors, folder, since, run_no=2)


def row_cursor_resume(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, overlap: int = 5
) -> DataFrame:
    """Resume each sheet from `overlap` rows before its row cursor, and store the new cursor.

    Rows are upserted, so those in the overlap replace their previous versions in the stored table.
    """
    rows, initial_cursors = read_tables(
        spark, data_dir, "measurement_rows", "job_cursors"
    )
    folder = resolve_job_folder(spark, out_dir, "row_cursor")
    cursors = RowCursors(spark, folder)
    output = KeyedTable(spark, f"{folder}/rows", ROW_KEY)
    next_cursors = compute_next_row_cursors(rows).withColumnRenamed(
        "row_cursor", "next_cursor"
    )
    positions = next_cursors.join(cursors.read(initial_cursors), "file_id", "left")
    resumed_rows = materialize(
        with_typed_columns(
            filter_since_row_cursor(current_rows(rows), positions, overlap)
        ).select(
            *ROW_KEY,
            "serial_no",
            "start_time",
            "result_value",
            "in_overlap",
            "next_cursor",
        )
    )
    output.upsert(resumed_rows)
    cursors.store(compute_next_row_cursors(resumed_rows))
    return resumed_rows


def _merge_saves(rows: DataFrame) -> DataFrame:
    """Return each row's latest save. An updated row keeps its initial-load content in `original`."""
    initial_content = when(
        col("was_loaded"), coalesce("original", struct(*CONTENT_COLUMNS))
    )
    return (
        rows.groupBy(*ROW_KEY)
        .agg(
            F.max("saved_at").alias("saved_at"),
            max_by(struct(*CONTENT_COLUMNS), "saved_at").alias("latest"),
            any_value(initial_content, True).alias("loaded"),
        )
        .selectExpr(
            *ROW_KEY,
            "saved_at",
            "latest.*",
            "loaded IS NOT NULL AS was_loaded",
            "if(loaded <> latest, loaded, NULL) AS original",
        )
    )


class MeasurementTable:
    """Stored table of current measurements. Merging saves is idempotent and order-independent."""

    def __init__(self, spark: SparkSession, location: str):
        self.table = KeyedTable(spark, location, ROW_KEY, _merge_saves)

    @staticmethod
    def _as_changes(saves: DataFrame, was_loaded: bool) -> DataFrame:
        null_content = when(lit(False), struct(*CONTENT_COLUMNS))
        return saves.withColumns(
            {"was_loaded": lit(was_loaded), "original": null_content}
        )

    def load(self, saves: DataFrame) -> None:
        """Run the initial load. Subsequent calls are no-ops."""
        self.table.merge(self._as_changes(current_rows(saves), True), tag="first load")

    def merge(self, saves: DataFrame) -> None:
        """Upsert saves into the loaded table without rewriting it, keeping each row's latest save."""
        self.table.upsert(self._as_changes(saves, False))

    def read(self) -> DataFrame:
        """Return the current rows, each with its `merge_action` relative to the initial load."""
        action = (
            when(~col("was_loaded"), "inserted")
            .when(isnotnull("original"), "updated")
            .otherwise("unchanged")
        )
        return (
            self.table.read()
            .withColumn("merge_action", action)
            .drop("was_loaded", "original")
        )


def measurement_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    days: int = 7,
) -> DataFrame:
    """Upsert the saves of the last `days` into a stored table initialized from the older saves."""
    rows = read_table(spark, data_dir, "measurement_rows")
    table = MeasurementTable(
        spark, resolve_job_folder(spark, out_dir, "current_measurements")
    )
    is_recent = col("saved_at") > timestamp_ntz_literal(as_of - timedelta(days=days))
    table.load(rows.filter(~is_recent))
    table.merge(rows.filter(is_recent))
    return with_typed_columns(table.read()).select(
        *ROW_KEY,
        "saved_at",
        "operation_name",
        "serial_no",
        "start_time",
        "result_value",
        "verdict",
        "merge_action",
    )
