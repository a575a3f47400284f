"""Needle usage and defect prediction reports based on scribe checks."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    log,
)

from fabgauge.execution import materialize
from fabgauge.functions.codes import machine_number
from fabgauge.functions.times import timestamp_ntz_literal
from fabgauge.operators.learning import (
    fit_failure_probability,
    robust_scale,
    robust_z_score,
)
from fabgauge.operators.records import drop_null_rows
from fabgauge.operators.reduce import join_group_summary
from fabgauge.plans.drops.scribe import (
    deduplicate_checks,
    scan_checks,
    cast_numeric_checks,
)
from fabgauge.settings import AS_OF
from fabgauge.sources.tables import read_table


def needle_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each scribing needle's service life, mean force, defects and machine count.

    Files in the same folder overlap, so checks are deduplicated before aggregation.
    """
    checks_df = deduplicate_checks(
        scan_checks(read_table(spark, data_dir, "file_drops"))
    )
    valid_df = cast_numeric_checks(
        checks_df, "needle_no", "scribe_force", "unseparate", "peeling"
    )
    return (
        drop_null_rows(valid_df, ["needle_maker"])
        .groupBy("needle_maker", "needle_no")
        .agg(
            count("*").alias("check_count"),
            F.min("check_time").alias("first_time"),
            F.max("check_time").alias("last_time"),
            avg("scribe_force").alias("mean_force"),
            F.sum(col("unseparate") + col("peeling")).alias("defect_total"),
            count_distinct(machine_number("scriber")).alias("scriber_count"),
        )
    )


def score_checks(
    checks_df: DataFrame, train_until: datetime, prior_weight: int = 20
) -> DataFrame:
    """Train on checks before `train_until` and return the rest with `defect_probability`.

    Force and length include quadratic terms, since both high and low values can cause defects.
    The needle maker is target-encoded as its defect rate, smoothed toward the overall rate with
    `prior_weight` pseudo-observations so that rare and unseen makers are treated as average.
    """
    checks_df = materialize(checks_df)
    is_training = col("check_time") < timestamp_ntz_literal(train_until)
    history_df = checks_df.filter(is_training)
    defect_count = count_if("has_defect")
    numeric_cols = ("scribe_force", "scribe_length")
    overall_rate, *scales = history_df.agg(
        (defect_count + 1) / (count("*") + 2), *map(robust_scale, numeric_cols)
    ).first()
    maker_rate = (defect_count + prior_weight * overall_rate) / (
        count("*") + prior_weight
    )
    maker_rates_df = history_df.groupBy("needle_maker").agg(
        maker_rate.alias("maker_rate")
    )
    training_df, scoring_df = (
        join_group_summary(df, maker_rates_df, ["needle_maker"], "left")
        for df in (history_df, checks_df.filter(~is_training))
    )
    force_z, length_z = (
        robust_z_score(name, lit(scale).cast("array<double>"))
        for name, scale in zip(numeric_cols, scales)
    )
    log_maker_rate = log(coalesce("maker_rate", lit(overall_rate)))
    features = [
        force_z,
        force_z * force_z,
        length_z,
        length_z * length_z,
        log_maker_rate,
    ]
    probability = fit_failure_probability(training_df, features, "has_defect")
    return scoring_df.withColumn("defect_probability", probability).drop("maker_rate")


def scribe_defect_model(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, days: int = 7
) -> DataFrame:
    """Predict unseparated chips for checks in the last `days` from settings and needle maker."""
    checks_df = scan_checks(read_table(spark, data_dir, "file_drops"))
    labelled_df = cast_numeric_checks(
        checks_df, "scribe_length", "scribe_force", "unseparate"
    ).selectExpr(
        "drop_id",
        "row_no",
        "check_time",
        "unseparate > 0 AS has_defect",
        "scribe_length",
        "scribe_force",
        "needle_maker",
    )
    scored_df = score_checks(labelled_df, as_of - timedelta(days=days))
    return scored_df.select(
        "drop_id", "row_no", "check_time", "has_defect", "defect_probability"
    )
