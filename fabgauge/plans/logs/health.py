"""Health checks for log sheets whose measurements could stop arriving without any job failing."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, isnotnull, when

from fabgauge.functions.text import is_blank
from fabgauge.functions.times import parse_time, timestamp_ntz_literal
from fabgauge.operators.reduce import join_group_summary, with_latest_time
from fabgauge.plans.logs.rows import read_current_rows
from fabgauge.settings import AS_OF
from fabgauge.sources.tables import read_table


def cursor_audit(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Validate each log sheet's stored cursors and count the rows they would skip.

    A cursor is `ahead` if it is later than `as_of` or past the end of the sheet, so rows entered
    later will be skipped. `hidden_rows` counts rows that the row cursor marks as unread but that
    are dated before the time cursor: a job that resumes by time never publishes them.
    """
    cursors = read_table(spark, data_dir, "job_cursors").select(
        "file_id",
        "row_cursor",
        parse_time("time_cursor").alias("time_cursor"),
        (~is_blank("time_cursor")).alias("has_text"),
    )
    rows = read_current_rows(spark, data_dir, "start_time")
    sheet_stats = (
        join_group_summary(rows, cursors, ["file_id"], "left")
        .groupBy(*cursors.columns)
        .agg(
            F.max("row_no").alias("last_row"),
            expr("count_if(row_cursor IS NULL OR row_no >= row_cursor) AS unread_rows"),
            expr(
                "count_if(row_no >= row_cursor AND start_time < time_cursor) AS hidden_rows"
            ),
        )
    )
    time_state = (
        when(col("time_cursor") > timestamp_ntz_literal(as_of), "ahead")
        .when(isnotnull("time_cursor"), "ok")
        .when(col("has_text"), "unreadable")
        .otherwise("missing")
    )
    row_state = (
        when(col("row_cursor") - 1 > col("last_row"), "ahead")
        .when(isnotnull("row_cursor"), "ok")
        .otherwise("missing")
    )
    return sheet_stats.withColumns(
        {"time_state": time_state, "row_state": row_state}
    ).drop("has_text")


def stale_log_sheets(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Return log sheets last saved at least `days` before the latest sheet of their operation.

    A stale sheet belongs to an idle tool, or its users have switched to a copy that no job reads.
    """
    sheets = (
        read_table(spark, data_dir, "measurement_rows")
        .groupBy("operation_name", "file_id")
        .agg(F.max("saved_at").alias("last_saved_at"))
    )
    return (
        with_latest_time(
            sheets, ["operation_name"], "last_saved_at", "operation_saved_at"
        )
        .withColumn("days_behind", datediff("operation_saved_at", "last_saved_at"))
        .filter(col("days_behind") >= days)
    )
