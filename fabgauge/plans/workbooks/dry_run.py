"""Dry run that reports what the workbook jobs would publish and reject."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, get, lit, min_by, struct

from fabgauge.operators.reduce import union_batches
from fabgauge.plans.workbooks import (
    afm,
    bar_thickness,
    cvd,
    photoluminescence,
    probe,
    step_height,
)
from fabgauge.session import resolve_job_folder
from fabgauge.settings import AS_OF
from fabgauge.sinks.outbox import RecordLedger


def rejection_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Count the records each workbook job's next run would publish or reject, by reason.

    Each job uses its own retention period, cursors and stored state in `out_dir`, which is not
    modified. A record is counted once, under its first rejection reason or as `accepted`.
    `worst_file_id` is the workbook with the most records in the group, and so the first to fix.
    """
    source_args = (spark, data_dir)
    output_root = resolve_job_folder(spark, out_dir, "")
    jobs = {
        "afm_step_height_job": (
            afm,
            afm.read_afm_records(*source_args, f"{output_root}/{afm.FOLDER}", as_of),
        ),
        "bar_thickness_job": (
            bar_thickness,
            bar_thickness.read_bar_thickness_records(
                *source_args, f"{output_root}/{bar_thickness.FOLDER}", as_of
            ),
        ),
        "cvd_thickness_job": (cvd, cvd.read_cvd_records(*source_args, as_of)),
        "iv_probe_job": (probe, probe.read_iv_probe_records(*source_args, as_of)),
        "photoluminescence_job": (
            photoluminescence,
            photoluminescence.read_photoluminescence_records(*source_args, as_of),
        ),
        "step_height_job": (
            step_height,
            step_height.read_step_height_records(*source_args, as_of),
        ),
    }
    reason = coalesce(get("reasons", 0), lit("accepted")).alias("reason")
    per_file_counts = []
    for job_name, (job, records) in jobs.items():
        records_with_id = records.withColumn(
            "record_id", job.IDENTITY.record_id(records)
        )
        new_records = RecordLedger(spark, f"{output_root}/{job.FOLDER}").unseen(
            records_with_id, job.IDENTITY.time
        )
        per_file_counts.append(
            new_records.groupBy(
                lit(job_name).alias("job_name"), reason, "file_id"
            ).count()
        )
    return (
        union_batches(per_file_counts)
        .groupBy("job_name", "reason")
        .agg(
            F.sum("count").alias("record_count"),
            count("*").alias("file_count"),
            min_by("file_id", struct(-col("count"), "file_id")).alias("worst_file_id"),
        )
    )
