"""Daily orchestration: run every publishing job for one `as_of`, isolating failures per job."""

import logging
from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from fabgauge.execution import create_empty_df, run_concurrently
from fabgauge.operators.reduce import union_batches
from fabgauge.plans.drops.facet import facet_thickness_job
from fabgauge.plans.drops.scribe import scribe_documents_job
from fabgauge.plans.particles.publish import particle_peak_job
from fabgauge.plans.workbooks.afm import afm_step_height_job
from fabgauge.plans.workbooks.bar_thickness import bar_thickness_job
from fabgauge.plans.workbooks.coating import coating_reflectivity_job
from fabgauge.plans.workbooks.configured import configured_measurement_job
from fabgauge.plans.workbooks.cvd import cvd_thickness_job
from fabgauge.plans.workbooks.photoluminescence import photoluminescence_job
from fabgauge.plans.workbooks.probe import iv_probe_job
from fabgauge.plans.workbooks.step_height import step_height_job
from fabgauge.session import resolve_job_folder
from fabgauge.settings import AS_OF
from fabgauge.sinks.outbox import format_run_tag
from fabgauge.sinks.tables import VersionedTable

logger = logging.getLogger(__name__)

Job = Callable[[SparkSession, str, str, datetime], DataFrame]

FINISHED = "finished"
FAILED = "failed"

DAILY_JOBS: dict[str, Job] = {
    job.__name__: job
    for job in (
        bar_thickness_job,
        step_height_job,
        afm_step_height_job,
        iv_probe_job,
        coating_reflectivity_job,
        photoluminescence_job,
        cvd_thickness_job,
        particle_peak_job,
        facet_thickness_job,
        scribe_documents_job,
        configured_measurement_job,
    )
}


def _build_success_log_entry(job_name: str, published_df: DataFrame) -> DataFrame:
    source_id_col = "drop_id" if "drop_id" in published_df.columns else "file_id"
    return published_df.agg(
        lit(job_name).alias("job_name"),
        count("*").alias("rows_published"),
        count_distinct(source_id_col).alias("source_files"),
        F.min("start_time").alias("first_time"),
        F.max("start_time").alias("last_time"),
        lit(FINISHED).alias("state"),
        lit(None).cast("string").alias("error"),
    )


def _build_failure_log_entry(
    spark: SparkSession, job_name: str, error: Exception
) -> DataFrame:
    """Build a failed job's log entry. Counts are null, not zero, because its output is unknown."""
    entry_df = _build_success_log_entry(
        job_name, create_empty_df(spark, "file_id bigint, start_time timestamp_ntz")
    )
    null_counts = dict.fromkeys(
        ["rows_published", "source_files"], lit(None).cast("bigint")
    )
    return entry_df.withColumns(
        {**null_counts, "state": lit(FAILED), "error": lit(str(error))}
    )


def run_jobs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    as_of: datetime,
    jobs: Mapping[str, Job] = DAILY_JOBS,
    max_concurrency: int = 6,
) -> DataFrame:
    """Run the jobs that have not finished for `as_of`, and return each job's latest log entry.

    A failed job is logged with its `error`, does not stop the others, and is retried on the
    next call. Jobs share no output, so up to `max_concurrency` of them run in parallel.
    """
    log_folder = resolve_job_folder(spark, out_dir, f"run_log/{format_run_tag(as_of)}")

    def run_job(job_name: str) -> DataFrame:
        log_table = VersionedTable(spark, f"{log_folder}/{job_name}")
        if not log_table.has(FINISHED):
            try:
                published_df = jobs[job_name](spark, data_dir, out_dir, as_of)
                log_table.append(
                    _build_success_log_entry(job_name, published_df),
                    FINISHED,
                    snapshot=True,
                )
            except Exception as error:
                logger.exception("%s failed for %s", job_name, as_of)
                log_table.append(
                    _build_failure_log_entry(spark, job_name, error),
                    FAILED,
                    snapshot=True,
                )
        return log_table.read().drop("version")

    return union_batches(
        run_concurrently(
            spark,
            *(partial(run_job, job_name) for job_name in jobs),
            at_once=max_concurrency,
        )
    )


def daily_run_all_jobs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    jobs: Mapping[str, Job] = DAILY_JOBS,
) -> DataFrame:
    """Run the daily jobs and return each one's row count, source file count and time range.

    Failed jobs have null counts. Use `run_jobs` to also get each job's state and error.
    """
    out_dir = out_dir or resolve_job_folder(spark, None, "daily_run")
    return run_jobs(spark, data_dir, out_dir, as_of, jobs).drop("state", "error")
