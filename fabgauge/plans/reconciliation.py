"""Reconcile the records delivered to the loader against the current log sheets.

Deliveries carry no sheet row ID, and several rows can share all delivered values. Both sides are
therefore compared as counts per record key: operation, serial, start time, result and part number.
Aggregating shrinks skewed lots before the shuffle and avoids a many-to-many join on duplicates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    greatest,
    least,
    lit,
    regexp_replace,
    struct,
    when,
    zeroifnull,
)

from fabgauge.execution import prevent_broadcast
from fabgauge.functions.text import empty_to_null
from fabgauge.functions.xml import INVALID_XML_CHARS
from fabgauge.operators.records import drop_null_rows
from fabgauge.operators.reduce import join_group_summary
from fabgauge.plans.inbox import FOLDER
from fabgauge.plans.logs.publish import get_publishable_records
from fabgauge.plans.logs.rows import ROW_KEY, with_typed_columns
from fabgauge.session import resolve_job_folder
from fabgauge.sinks.tables import TableVersion, VersionedTable
from fabgauge.sources.tables import read_tables

ORIGINS = ("csv", "document")
DISCREPANCY_COLUMNS = (
    "missing_count",
    "outdated_count",
    "repeated_count",
    "unknown_count",
)
RESULT_ITEM = "Result"

_READING_KEY = ["operation_name", "serial_no", "start_time", "result_value"]
_RECORD_KEY = [*_READING_KEY, "part_number"]


def _normalize_as_delivered(df: DataFrame, origin: str) -> DataFrame:
    """Normalize string keys: convert empty strings to null and, for XML, drop invalid characters."""
    string_cols = {
        name: F.col(name)
        for name, dtype in df.dtypes
        if name in _RECORD_KEY and dtype == "string"
    }
    if origin == "document":
        string_cols = {
            name: regexp_replace(col, INVALID_XML_CHARS, "")
            for name, col in string_cols.items()
        }
    return df.withColumns(
        {name: empty_to_null(col) for name, col in string_cols.items()}
    )


def _summarize_saved_readings(row_history: DataFrame) -> DataFrame:
    """Count the sheet rows that held each reading in any saved version, and return the first row."""
    readings = drop_null_rows(
        with_typed_columns(row_history), ["start_time", "result_value"]
    )
    return (
        readings.select(*_READING_KEY, struct(*ROW_KEY).alias("row"))
        .distinct()
        .groupBy(_READING_KEY)
        .agg(F.count("*").alias("saved_count"), F.min("row").alias("row"))
    )


def reconcile_deliveries(
    items: DataFrame, row_history: DataFrame, lots: DataFrame, origin: str = "csv"
) -> DataFrame:
    """Return the record keys whose count in the imported `items` of `origin` is not as expected.

    Each key has an `expected_count` (publishable current rows), a `held_count` (delivered records)
    and the first sheet row that ever held its reading. The difference is split into
    `DISCREPANCY_COLUMNS`:

    - missing: rows that were not delivered to the loader;
    - outdated: records whose row has since been corrected, or whose lot has been edited;
    - repeated: duplicates in excess of the number of rows that ever held the reading;
    - unknown: records whose reading is in no saved version, e.g. an unparseable time or result.

    A corrected row therefore appears twice, as outdated and as missing. Deliveries for operations
    without a log sheet are ignored. The result is empty if both sides match.
    """
    if origin not in ORIGINS:
        raise ValueError(f"origin must be {' or '.join(ORIGINS)}, not {origin!r}")
    normalized_history = _normalize_as_delivered(row_history, origin)
    results = items.filter(
        (F.col("origin") == origin) & (F.col("item_name") == RESULT_ITEM)
    )
    delivered = results.withColumnRenamed("num_value", "result_value").selectExpr(
        *_RECORD_KEY, "true AS held"
    )
    expected = _normalize_as_delivered(
        get_publishable_records(row_history, lots), origin
    ).selectExpr(*_RECORD_KEY, "false")
    differences = (
        delivered.union(expected)
        .groupBy(_RECORD_KEY)
        .agg(
            expr("count_if(NOT held) AS expected_count"),
            expr("count_if(held) AS held_count"),
        )
        .filter("expected_count != held_count")
    )
    operations = normalized_history.select("operation_name").distinct()
    logged_differences = join_group_summary(
        differences, operations, ["operation_name"], "left_semi"
    )

    expected_count = F.col("expected_count")
    delivered_count = F.col("held_count")
    saved_count = F.col("saved_count")
    discrepancy_counts = (
        expected_count - delivered_count,
        least(delivered_count, zeroifnull(saved_count)) - expected_count,
        delivered_count - saved_count,
        when(saved_count.isNull(), delivered_count),
    )
    return join_group_summary(
        logged_differences,
        prevent_broadcast(_summarize_saved_readings(normalized_history)),
        _READING_KEY,
        "left",
    ).select(
        *_RECORD_KEY,
        "row.*",
        expected_count,
        delivered_count,
        *(
            greatest(count, lit(0)).alias(name)
            for name, count in zip(DISCREPANCY_COLUMNS, discrepancy_counts)
        ),
    )


def reconcile_inbox(
    spark: SparkSession, data_dir: str, out_dir: str, origin: str = "csv"
) -> TableVersion:
    """Reconcile the items last imported into `out_dir` and write the `differences` table there.

    The write metrics contain the total of each column in `DISCREPANCY_COLUMNS`.
    """
    folder = resolve_job_folder(spark, out_dir, FOLDER)
    items = VersionedTable(spark, f"{folder}/items").read()
    if items is None:
        raise FileNotFoundError(f"no inbox has been imported into {out_dir}")
    row_history, lots = read_tables(spark, data_dir, "measurement_rows", "lots")
    totals = {name: zeroifnull(F.sum(name)) for name in DISCREPANCY_COLUMNS}
    return VersionedTable(spark, f"{folder}/differences").append(
        reconcile_deliveries(items, row_history, lots, origin),
        origin,
        snapshot=True,
        metrics=totals,
    )
