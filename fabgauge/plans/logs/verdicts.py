"""Predict measurement failures with a model trained on inspector verdicts."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when

from fabgauge.execution import materialize
from fabgauge.functions.times import timestamp_ntz_literal
from fabgauge.operators.learning import (
    fit_failure_probability,
    robust_scale,
    robust_z_score,
)
from fabgauge.operators.records import drop_null_rows
from fabgauge.operators.reduce import join_group_summary
from fabgauge.plans.logs.rows import ROW_KEY, read_current_rows
from fabgauge.settings import AS_OF, FAIL_VERDICT, PASS_VERDICT


def score_results(results_df: DataFrame, train_until: datetime) -> DataFrame:
    """Return the results at or after `train_until` with `actual_fail` and `fail_probability` added.

    Units differ between operations, so each result is first normalized to a robust z-score within
    its operation. A single model across all operations then learns how failure risk rises in each
    direction. Operations with no labeled training rows fall back to the overall failure rate.
    """
    verdict = col("verdict")
    label = when(verdict.isin(PASS_VERDICT, FAIL_VERDICT), verdict == FAIL_VERDICT)
    results_df = materialize(
        results_df.withColumn("actual_fail", label).drop("verdict")
    )
    is_before_cutoff = col("start_time") < timestamp_ntz_literal(train_until)
    labeled_df = results_df.filter(is_before_cutoff & isnotnull("actual_fail"))
    scale_stats_df = materialize(
        labeled_df.groupBy("operation_name").agg(
            robust_scale("result_value").alias("usual")
        )
    )
    training_df, scoring_df = (
        join_group_summary(df, scale_stats_df, ["operation_name"], "left")
        for df in (labeled_df, results_df.filter(~is_before_cutoff))
    )
    z_score = robust_z_score("result_value", col("usual"))
    features = [z_score, F.abs(z_score)]
    probability = fit_failure_probability(training_df, features, "actual_fail")
    return scoring_df.withColumn("fail_probability", probability).drop("usual")


def verdict_model(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, days: int = 7
) -> DataFrame:
    """Train on earlier verdicts and score the measurements of the last `days`, labeled or not."""
    train_until = as_of - timedelta(days=days)
    rows_df = read_current_rows(
        spark, data_dir, "operation_name", "start_time", "result_value", "verdict"
    )
    scored_df = score_results(
        drop_null_rows(rows_df, ["start_time", "result_value"]), train_until
    )
    return scored_df.select(
        *ROW_KEY, "operation_name", "result_value", "actual_fail", "fail_probability"
    )
