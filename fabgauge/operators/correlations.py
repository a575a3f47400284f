"""Medians, ranks and pairwise correlations for groups that may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    covar_pop,
    explode,
    expr,
    map_from_entries,
    monotonically_increasing_id,
    row_number,
    signum,
    sort_array,
    spark_partition_id,
    stddev_pop,
    struct,
    try_divide,
    when,
    xxhash64,
)

from fabgauge.execution import broadcast_if_small, materialize, prevent_broadcast
from fabgauge.operators.ordered import BLOCK_ROWS, with_row_number
from fabgauge.operators.reduce import join_group_summary

# Correlations smaller than this in magnitude are treated as rounding error and set to zero.
EPSILON = 1e-9


def compute_lower_medians(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's median `value_col`, using the lower middle value for even counts.

    Groups of up to `BLOCK_ROWS` rows are numbered with a window, and larger ones across tasks.
    Group sizes are counted by key hash; a collision only sends a small group down the slower path.
    """
    hashed = df.select(*keys, value_col, xxhash64(struct(*keys)).alias("_hash"))
    hot_keys = hashed.groupBy("_hash").count().filter(col("count") > BLOCK_ROWS)
    hot_keys = broadcast_if_small(materialize(hot_keys))
    ordered_window = Window.partitionBy("_hash", *keys).orderBy(value_col)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    small_groups = hashed.join(hot_keys, "_hash", "left_anti").withColumns(
        {
            "position": row_number().over(ordered_window),
            "group_size": count("*").over(full_window),
        }
    )
    large_groups = with_row_number(
        hashed.join(hot_keys, "_hash", "left_semi"), keys, [value_col]
    )
    return (
        small_groups.unionByName(large_groups)
        .filter("position = (group_size + 1) div 2")
        .select(*keys, value_col)
    )


def _compute_average_ranks(entries: DataFrame) -> DataFrame:
    """For each measure `a` and value `x`, compute `ranks`, a map from paired measure to rank.

    Each rank is taken over the subjects that have both measures. Tied values are counted first
    and share their average rank. The counts are then accumulated over range partitions, so no
    task needs all the values of a pair.
    """
    pairs = entries.select("a", "x", explode("partners").alias("b")).filter("a != b")
    tie_counts = pairs.groupBy("a", "x", "b").agg(count("*").alias("ties"))
    partitioned = tie_counts.repartitionByRange("a", "x").withColumn(
        "block", spark_partition_id()
    )
    partitioned = materialize(partitioned)
    block_keys = ["a", "b", "block"]
    ties = col("ties")
    block_offset = (
        F.sum(ties).over(Window.partitionBy("a", "b").orderBy("block")) - ties
    )
    block_totals = partitioned.groupBy(block_keys).agg(F.sum(ties).alias("ties"))
    max_rank = col("earlier") + F.sum(ties).over(
        Window.partitionBy(block_keys).orderBy("x")
    )
    return (
        prevent_broadcast(partitioned)
        .join(
            block_totals.select(*block_keys, block_offset.alias("earlier")), block_keys
        )
        .withColumn("rank", max_rank - (ties - 1) / 2)
        .groupBy("x", "a")
        .agg(map_from_entries(collect_list(struct("b", "rank"))).alias("ranks"))
    )


def _build_ranked_pairs(encoded: DataFrame) -> DataFrame:
    """Return each subject's measure pairs (`a`, `b`) with their values and per-pair ranks.

    Each value is shuffled with an array of its ranks; pairs are exploded after the final shuffle.
    """

    def collect_by_subject(df: DataFrame, *fields: str) -> DataFrame:
        measurements = sort_array(collect_list(struct(*fields)))
        return df.groupBy("subject").agg(measurements.alias("own"))

    subjects = materialize(
        collect_by_subject(encoded, "a", "x").filter("size(own) > 1")
    )
    entries = subjects.selectExpr("subject", "own.a AS partners", "inline(own)")
    ranked = join_group_summary(
        prevent_broadcast(entries), _compute_average_ranks(entries), ["x", "a"]
    )
    ranked = ranked.withColumn("ranks", expr("transform(partners, b -> ranks[b])"))
    return (
        collect_by_subject(ranked, "a", "x", "ranks")
        .selectExpr("own", "posexplode(own) AS (i, one)")
        .selectExpr("i", "one", "posexplode(own) AS (j, other)")
        .filter("i < j")
        .selectExpr(
            "one.a", "one.x", "one.ranks[j]", "other.a", "other.x", "other.ranks[i]"
        )
        .toDF("a", "x", "rank_x", "b", "y", "rank_y")
    )


def _safe_correlation(x: str, y: str) -> Column:
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    correlation = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    clamped = when(F.abs(correlation) < EPSILON, 0.0).when(
        F.abs(correlation) > 1, signum(correlation)
    )
    return when(has_variance, clamped.otherwise(correlation))


def compute_pairwise_correlations(
    df: DataFrame, subject_col: str, min_subjects: int
) -> DataFrame:
    """Correlate each pair of measures that has at least `min_subjects` subjects in common.

    `df` must be materialized and have one `value` per `subject_col` and `measure`. The result has
    `measure_a` < `measure_b`, the `subjects` count, and `pearson` and `spearman`, which are null
    if either measure is constant. The number of measures bounds the number of pairs per subject.
    """
    measures = df.select("measure").distinct().orderBy("measure")
    measures = materialize(measures.withColumn("code", monotonically_increasing_id()))
    encoded = df.join(broadcast_if_small(measures), "measure").select(
        subject_col, "code", "value"
    )
    pairs = _build_ranked_pairs(encoded.toDF("subject", "a", "x"))
    correlations = pairs.groupBy("a", "b").agg(
        count("*").alias("subjects"),
        _safe_correlation("x", "y").alias("pearson"),
        _safe_correlation("rank_x", "rank_y").alias("spearman"),
    )
    return (
        correlations.filter(col("subjects") >= min_subjects)
        .join(measures.toDF("measure_a", "a"), "a")
        .join(measures.toDF("measure_b", "b"), "b")
        .select("measure_a", "measure_b", "subjects", "pearson", "spearman")
    )
