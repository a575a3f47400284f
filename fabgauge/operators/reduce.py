"""Per-group deduplication and aggregation. Each group is reduced before the shuffle."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    count_if,
    desc,
    desc_nulls_last,
    expr,
    isnotnull,
    isnull,
    min_by,
    row_number,
    sort_array,
    struct,
    when,
)

from fabgauge.execution import with_columns_no_pushdown
from fabgauge.functions.columns import ColumnOrName, first_match
from fabgauge.functions.text import is_blank
from fabgauge.functions.times import parse_time, time_bucket
from fabgauge.operators.records import drop_null_rows

LINEAGE_COLUMNS = ("file_id", "row_no")


def join_group_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join each row to its group's single row in `summary`.

    This replaces a window over the whole group, which would send a skewed group to one task.
    Join keys are compared null-safely, as in `groupBy`. That also gives the summary its own
    shuffle, without which adaptive query execution could not split a hot key across tasks.
    """
    key_aliases = {key: f"_group_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return df.join(summary.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def keep_first_per_group(
    df: DataFrame, keys: Sequence[ColumnOrName], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row by `order_by`, which should have no ties.

    Spark plans this as a partial window group limit: each task shuffles one row per group,
    regardless of group size.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def _keep_first_per_bucket(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    hours: float,
    order_by: Sequence[ColumnOrName],
) -> DataFrame:
    bucketed_df = drop_null_rows(df, [*keys, time_col]).withColumn(
        "bucket_start", time_bucket(time_col, hours)
    )
    return keep_first_per_group(bucketed_df, [*keys, "bucket_start"], order_by)


def get_peak_per_bucket(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    hours: float,
    by: str | None,
    lineage_cols: Sequence[str] = LINEAGE_COLUMNS,
) -> DataFrame:
    """Return the row with the highest `by` per key and time bucket, or the earliest on ties.

    If `by` is None, return the latest row. Rows with a null key or timestamp are dropped.
    """
    order_by = [desc(time_col)] if by is None else [desc_nulls_last(by), time_col]
    return _keep_first_per_bucket(df, keys, time_col, hours, [*order_by, *lineage_cols])


def get_earliest_per_bucket(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    hours: float,
    lineage_cols: Sequence[str] = LINEAGE_COLUMNS,
) -> DataFrame:
    """Return the earliest row per key and time bucket; with no keys, group by bucket only."""
    return _keep_first_per_bucket(df, keys, time_col, hours, [time_col, *lineage_cols])


def with_latest_time(
    df: DataFrame, keys: Sequence[str], time_col: str, output_col: str = "latest_time"
) -> DataFrame:
    """Add the group's latest timestamp to every row."""
    return join_group_summary(
        df, df.groupBy(*keys).agg(F.max(time_col).alias(output_col)), keys
    )


def nest_readings(
    df: DataFrame, keys: Sequence[str], item_cols: Sequence[str], time_col: str
) -> DataFrame:
    """Return one row per key with its latest timestamp and `readings` sorted by `item_cols`.

    The array is written to a single document, so `keys` must bound its size, as a workbook's
    cell range does.
    """
    readings = sort_array(collect_list(struct(*item_cols)))
    return df.groupBy(*keys).agg(
        F.max(time_col).alias(time_col), readings.alias("readings")
    )


def summarize_batches(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    time_col: str,
    order_by: Sequence[str],
    first_values: Mapping[str, ColumnOrName],
    *extra_aggs: Column,
) -> DataFrame:
    """Aggregate each batch to its `record_count`, `first_time` and `last_time`.

    `first_values` are taken from the batch's first record by `order_by`.
    """
    sort_key = struct(*order_by)
    return df.groupBy(*keys).agg(
        count("*").alias("record_count"),
        F.min(time_col).alias("first_time"),
        F.max(time_col).alias("last_time"),
        *(min_by(value, sort_key).alias(name) for name, value in first_values.items()),
        *extra_aggs,
    )


def count_by_drop_stage(
    df: DataFrame,
    keys: Sequence[str],
    drop_conditions: Mapping[str, Column],
    *extra_aggs: Column,
) -> DataFrame:
    """Count rows per group under the first of `drop_conditions` they match, or as `kept`.

    `extra_aggs` are computed in the same pass.
    """
    stage = first_match(
        ((condition, name) for name, condition in drop_conditions.items()), "kept"
    )
    counts = [
        count_if(F.col("_stage") == name).alias(name)
        for name in (*drop_conditions, "kept")
    ]
    return df.withColumn("_stage", stage).groupBy(*keys).agg(*extra_aggs, *counts)


def profile_time_parsing(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Count parsed, blank and invalid timestamps per group, with the most common invalid value."""
    unparsed_text = when(isnull("_time") & ~is_blank(col), F.col(col)).alias("text")
    stats_by_text = (
        with_columns_no_pushdown(df, _time=parse_time(col))
        .groupBy(*keys, unparsed_text)
        .agg(
            count("*").alias("rows"),
            count("_time").alias("parsed"),
            F.min("_time").alias("first_time"),
            F.max("_time").alias("last_time"),
        )
    )
    row_count = F.col("rows")
    is_unparsed = isnotnull("text")
    return stats_by_text.groupBy(*keys).agg(
        F.sum("parsed").alias("parsed_count"),
        F.sum(when(is_unparsed, 0).otherwise(row_count - F.col("parsed"))).alias(
            "blank_count"
        ),
        F.sum(when(is_unparsed, row_count).otherwise(0)).alias("unparsed_count"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        min_by("text", when(is_unparsed, struct(-row_count, "text"))).alias(
            "top_unparsed"
        ),
    )


def get_distinct_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return the distinct non-null lookup keys."""
    return drop_null_rows(df.select(*cols)).distinct()


def sort_and_limit(
    df: DataFrame, order_by: Sequence[ColumnOrName], limit: int | None = None
) -> DataFrame:
    """Sort the rows; with a `limit`, return the top N without a full sort."""
    sorted_df = df.orderBy(*order_by)
    return sorted_df if limit is None else sorted_df.limit(limit)


def union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), batches
    )
