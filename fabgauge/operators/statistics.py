"""Exact per-group statistics that never collect an unbounded group into a single task."""

from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    expr,
    greatest,
    isnan,
    isnotnull,
    least,
    lit,
    stddev_samp,
    when,
    zeroifnull,
)

from fabgauge.execution import broadcast_if_small, materialize
from fabgauge.operators.ordered import forward_fill, with_row_number, position_block
from fabgauge.operators.reduce import join_group_summary, union_batches

MAX_TASK_VALUES = 100_000
LIMITS_SCHEMA = "kept_count bigint, trim_rounds int, centre_line double, sigma double"
LIMITS_ARROW_TYPE = pa.struct(
    {
        "kept_count": pa.int64(),
        "trim_rounds": pa.int32(),
        "centre_line": pa.float64(),
        "sigma": pa.float64(),
    }
)


def with_median_values(
    df: DataFrame, keys: Sequence[str], value_col: str, tiebreakers: Sequence[str] = ()
) -> DataFrame:
    """Add `middle`, set to `value_col` on each group's one or two middle rows and null elsewhere.

    Averaging `middle` per group gives the median. This avoids Spark's built-in `median`, which
    holds all of a group's distinct values in one buffer. `tiebreakers` reduce skew by
    distributing a very frequent value across several tasks.
    """
    numbered_df = with_row_number(
        df.filter(isnotnull(value_col)), keys, [value_col, *tiebreakers]
    )
    is_middle_row = expr("2 * position - group_size BETWEEN 0 AND 2")
    return numbered_df.withColumn("middle", when(is_middle_row, col(value_col))).drop(
        "position", "group_size"
    )


def with_run_length(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], sign_col: str
) -> DataFrame:
    """Add `run_length`, the number of consecutive rows up to this one with the same sign.

    A row where `sign_col` is zero has a run length of zero and ends the preceding run.
    """
    position = col("position")
    sign = col(sign_col)
    break_cols = {
        "_not_above": when(sign <= 0, position),
        "_not_below": when(sign >= 0, position),
    }
    filled_df = forward_fill(
        with_row_number(df, keys, order_by),
        keys,
        ["position"],
        position_block("position"),
        break_cols,
    )
    last_break = when(sign > 0, col("_not_above")).otherwise(col("_not_below"))
    return filled_df.withColumn(
        "run_length", position - coalesce(last_break, lit(0))
    ).drop("position", "group_size", *break_cols)


def _trim_outliers(
    values: np.ndarray, num_sigmas: float
) -> tuple[int, int, float, float]:
    values, iterations = np.sort(values), 0
    while values[0] < values[-1]:
        mean, sigma = values.mean(), values.std(ddof=1)
        is_outlier = np.abs(values - mean) > num_sigmas * sigma
        if not is_outlier.any():
            return len(values), iterations, float(mean), float(sigma)
        values = values[~is_outlier]
        iterations = iterations + 1
    return len(values), iterations, float(values[0]), 0.0


def _trim_groups_locally(
    values_df: DataFrame, keys: Sequence[str], num_sigmas: float
) -> DataFrame:
    """Compute each group's trimmed limits in a single task. The caller must bound group size."""

    def trim_batch(groups: pa.Array) -> pa.Array:
        return pa.array(
            [_trim_outliers(group.values.to_numpy(), num_sigmas) for group in groups],
            LIMITS_ARROW_TYPE,
        )

    grouped_df = values_df.groupBy(*keys).agg(collect_list("_value").alias("_values"))
    limits = arrow_udf(trim_batch, LIMITS_SCHEMA)("_values").alias("limits")
    row_count = array_size("_values").cast("bigint").alias("row_count")
    return grouped_df.select(*keys, row_count, limits).select(
        *keys, "row_count", "limits.*"
    )


def _trim_groups_distributed(
    values_df: DataFrame, groups_df: DataFrame, keys: Sequence[str], num_sigmas: float
) -> Iterator[DataFrame]:
    """Yield trimmed limits for groups of any size, with one distributed aggregation per iteration.

    Outliers are always a group's lowest and highest values, so the only state needed between
    iterations is the interval of retained values.
    """
    value = col("_value")
    mean = col("centre_line")
    min_value = col("_lowest")
    max_value = col("_highest")
    margin = num_sigmas * col("sigma")
    has_outliers = (min_value < max_value) & (
        (min_value < mean - margin) | (max_value > mean + margin)
    )
    intervals_df = groups_df.select(*keys, "row_count", "_lowest", "_highest")
    for iteration in count():
        if intervals_df.isEmpty():
            return
        if not iteration:
            values_df = join_group_summary(
                values_df, broadcast_if_small(groups_df), keys, "left_semi"
            )
            values_df = materialize(values_df)
        limits_df = materialize(
            join_group_summary(values_df, broadcast_if_small(intervals_df), keys)
            .filter(value.between(min_value, max_value))
            .groupBy(*keys, "row_count")
            .agg(
                F.count("*").alias("kept_count"),
                avg(value).alias("centre_line"),
                zeroifnull(stddev_samp(value)).alias("sigma"),
                F.min(value).alias("_lowest"),
                F.max(value).alias("_highest"),
            )
            .withColumn("_trims", has_outliers & ~isnan(mean - margin))
        )
        yield limits_df.filter("NOT _trims").withColumn("trim_rounds", lit(iteration))
        intervals_df = limits_df.filter("_trims").select(
            *keys,
            "row_count",
            greatest(min_value, mean - margin).alias("_lowest"),
            least(max_value, mean + margin).alias("_highest"),
        )


def compute_trimmed_limits(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    num_sigmas: float = 3.0,
    max_task_values: int = MAX_TASK_VALUES,
) -> DataFrame:
    """Compute each group's mean and standard deviation after iterative sigma clipping.

    Values more than `num_sigmas` sample standard deviations from the mean of the remaining
    values are removed until no outliers are left. Groups of up to `max_task_values` values are
    processed in a single task; larger groups use distributed aggregations with the same result.
    """
    if num_sigmas < 1:
        raise ValueError("limits narrower than one deviation could remove every value")
    values_df = materialize(
        df.filter(isnotnull(value_col)).select(*keys, col(value_col).alias("_value"))
    )
    large_groups_df = materialize(
        values_df.groupBy(*keys)
        .agg(
            F.count("*").alias("row_count"),
            F.min("_value").alias("_lowest"),
            F.max("_value").alias("_highest"),
        )
        .filter(col("row_count") > max_task_values)
    )
    small_group_values_df = join_group_summary(
        values_df, broadcast_if_small(large_groups_df), keys, "left_anti"
    )
    limit_dfs = [
        _trim_groups_locally(small_group_values_df, keys, num_sigmas),
        *_trim_groups_distributed(values_df, large_groups_df, keys, num_sigmas),
    ]
    return union_batches(limit_dfs).select(limit_dfs[0].columns)
