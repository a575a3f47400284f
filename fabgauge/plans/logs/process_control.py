"""Lot history, yield and statistical process control reports over the logged measurements."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    regr_intercept,
    regr_slope,
    stddev_samp,
    to_date,
    unix_date,
    when,
    xxhash64,
)

from fabgauge.execution import materialize
from fabgauge.functions.text import is_blank
from fabgauge.functions.times import to_epoch_seconds, timestamp_ntz_literal
from fabgauge.operators.enrich import LotPolicy, enrich_lots
from fabgauge.operators.ordered import forward_fill
from fabgauge.operators.records import exclude_values, drop_null_rows, filter_recent
from fabgauge.operators.reduce import join_group_summary
from fabgauge.operators.statistics import with_run_length, compute_trimmed_limits
from fabgauge.plans.logs.rows import ROW_KEY, read_current_rows, with_typed_columns
from fabgauge.settings import AS_OF, PASS_VERDICT, PLACEHOLDER_PART, UNKNOWN_PART
from fabgauge.sources.tables import read_table


def lot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lot's operation visits in order, with wait times, failures and repeats.

    A visit groups a lot's rows with the same start time and operation. Monitor lots have very many
    visits, so the ordering is partitioned by day to limit skew.
    """
    rows = read_current_rows(
        spark,
        data_dir,
        "serial_no",
        "operation_name",
        "start_time",
        "result_value",
        "verdict",
    )
    visits = (
        drop_null_rows(rows, ["serial_no", "start_time"])
        .groupBy("serial_no", "start_time", "operation_name")
        .agg(
            count("*").alias("row_count"),
            count_if(~col("verdict").eqNullSafe(PASS_VERDICT)).alias("failed_count"),
            avg("result_value").alias("mean_result"),
        )
    )
    visits = materialize(
        visits.join(read_table(spark, data_dir, "lots").drop("lot9"), "serial_no")
    )
    ordered_visits = forward_fill(
        visits,
        ["serial_no"],
        ["start_time", "operation_name"],
        to_date("start_time"),
        {"previous_time": "start_time"},
        include_current=False,
        number_as="visit_no",
    )
    group_keys = ["serial_no", "operation_name"]
    first_visits = visits.groupBy(*group_keys).agg(
        F.min("start_time").alias("first_visit")
    )
    return join_group_summary(ordered_visits, first_visits, group_keys).select(
        "serial_no",
        col("visit_no").cast("int"),
        "part_number",
        "operation_name",
        "start_time",
        "row_count",
        "failed_count",
        "mean_result",
        (to_epoch_seconds("start_time") - to_epoch_seconds("previous_time")).alias(
            "wait_seconds"
        ),
        (col("start_time") > col("first_visit")).alias("is_repeat"),
    )


def daily_yield(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, days: int = 30
) -> DataFrame:
    """Compute the pass rate and the number of failing lots per operation, part and recent day.

    Any verdict other than an exact pass counts as a failure. Rows of unknown lots are grouped
    under the unknown part, and rows of the placeholder part are excluded.
    """
    rows = read_current_rows(
        spark, data_dir, "operation_name", "serial_no", "start_time", "verdict"
    )
    passed_count = count_if(col("verdict") == PASS_VERDICT)
    per_serial = (
        filter_recent(rows, ["start_time"], as_of, days)
        .groupBy(
            "operation_name", to_date("start_time").alias("start_day"), "serial_no"
        )
        .agg(count("*").alias("rows"), passed_count.alias("passed"))
        .join(read_table(spark, data_dir, "lots"), "serial_no", "left")
    )
    part_number = when(is_blank("part_number"), UNKNOWN_PART).otherwise(
        col("part_number")
    )
    return (
        exclude_values(per_serial, "part_number", [PLACEHOLDER_PART])
        .groupBy("operation_name", part_number.alias("part_number"), "start_day")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("passed").alias("passed_count"),
            (F.sum("passed") / F.sum("rows")).alias("pass_rate"),
            count("serial_no").alias("serial_count"),
            expr("count_if(serial_no IS NOT NULL AND passed < rows) AS failed_serials"),
        )
    )


def _read_timed_results(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = read_current_rows(
        spark, data_dir, "operation_name", "start_time", "result_value"
    )
    return drop_null_rows(rows)


def control_chart_signals(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    days: int = 14,
    sigmas: float = 3.0,
    min_run: int = 9,
) -> DataFrame:
    """Return recent points outside their operation's limits or in a long run on one side of its mean.

    The chart starts `days` before `as_of`. The centre line and standard deviation are computed
    from earlier results.
    """
    results = materialize(_read_timed_results(spark, data_dir))
    in_baseline = col("start_time") < timestamp_ntz_literal(
        as_of - timedelta(days=days)
    )
    baseline_stats = (
        results.filter(in_baseline)
        .groupBy("operation_name")
        .agg(
            avg("result_value").alias("centre_line"),
            stddev_samp("result_value").alias("sigma"),
        )
        .filter("sigma IS NOT NULL")
    )
    chart_points = join_group_summary(
        results.filter(~in_baseline), baseline_stats, ["operation_name"]
    ).withColumn("offset", col("result_value") - col("centre_line"))
    return (
        with_run_length(
            chart_points, ["operation_name"], ["start_time", *ROW_KEY], "offset"
        )
        .withColumn("beyond_limits", F.abs("offset") > sigmas * col("sigma"))
        .filter(col("beyond_limits") | (col("run_length") >= min_run))
        .select(*results.columns, "centre_line", "sigma", "beyond_limits", "run_length")
    )


def trimmed_control_limits(
    spark: SparkSession, data_dir: str, sigmas: float = 3.0
) -> DataFrame:
    """Compute control limits per operation and part, excluding outliers.

    Results more than `sigmas` standard deviations from the mean are removed iteratively until none
    remain. `trim_rounds` counts the iterations that removed at least one result.
    """
    rows = read_current_rows(
        spark, data_dir, "operation_name", "serial_no", "result_value"
    )
    results = enrich_lots(
        rows, read_table(spark, data_dir, "lots"), LotPolicy.REAL_PART
    )
    group_keys = ["operation_name", "part_number"]
    centre = col("centre_line")
    margin = sigmas * col("sigma")
    return (
        compute_trimmed_limits(results, group_keys, "result_value", sigmas)
        .filter("row_count >= 2")
        .select(
            *group_keys,
            "row_count",
            "kept_count",
            "trim_rounds",
            "centre_line",
            "sigma"
        )
        .withColumns({"lower_limit": centre - margin, "upper_limit": centre + margin})
    )


def measurement_drift_fit(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Fit a least-squares trend line to each log sheet's results up to `as_of`.

    Each sheet belongs to one tool, so a steep `slope_per_day` indicates tool drift.
    """
    offset_days = (col("start_time") - timestamp_ntz_literal(as_of)).cast(
        "bigint"
    ) / 86400
    return (
        _read_timed_results(spark, data_dir)
        .withColumn("days", offset_days)
        .filter("days <= 0")
        .groupBy("file_id", "operation_name")
        .agg(
            count("*").alias("row_count"),
            regr_slope("result_value", "days").alias("slope_per_day"),
            regr_intercept("result_value", "days").alias("value_at_as_of"),
            (F.min("days") < F.max("days")).alias("spans_time"),
        )
        .filter("spans_time")
        .drop("spans_time")
    )


def approx_distinct_serials(
    spark: SparkSession, data_dir: str, days: int = 30
) -> DataFrame:
    """Estimate the distinct serials each operation looks up, per day and over the trailing `days`.

    Rows are aggregated into one HyperLogLog sketch per operation and day, accurate to about 1%,
    and the window merges sketches rather than rows.
    """
    rows = with_typed_columns(
        read_table(spark, data_dir, "measurement_rows"), "start_time"
    )
    # Hash first because sketches ignore empty strings, which count as a serial here.
    sketch = hll_sketch_agg(xxhash64("serial_no"), 14)
    daily_sketches = (
        drop_null_rows(rows, ["start_time", "serial_no"])
        .groupBy("operation_name", to_date("start_time").alias("start_day"))
        .agg(count("*").alias("row_count"), sketch.alias("sketch"))
    )
    trailing_window = (
        Window.partitionBy("operation_name")
        .orderBy(unix_date("start_day"))
        .rangeBetween(1 - days, 0)
    )
    return daily_sketches.select(
        "operation_name",
        "start_day",
        "row_count",
        hll_sketch_estimate("sketch").alias("day_serials"),
        hll_sketch_estimate(hll_union_agg("sketch").over(trailing_window)).alias(
            "window_serials"
        ),
    )
