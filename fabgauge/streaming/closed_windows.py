"""Particle peaks for an append-only loader: each peak is published once, when its window closes.

The watermark trails the latest accepted reading by `LATE_HOURS`. Spark keeps open windows in
state, emits each when the watermark reaches its end, and then evicts it. Rejected readings bypass
the aggregation on a separate branch and are quarantined with a rejection reason.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnull,
    struct,
    unix_seconds,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from fabgauge.execution import create_empty_df
from fabgauge.functions.codes import dated_serial
from fabgauge.functions.times import from_epoch_seconds
from fabgauge.operators.records import with_constants
from fabgauge.operators.reduce import LINEAGE_COLUMNS
from fabgauge.plans.particles.publish import DEFAULT_MONITOR, MonitorConfig
from fabgauge.plans.particles.readings import (
    BUCKET_HOURS,
    COUNTER_HEADERS,
    LATE_HOURS,
    saved_candidates,
)
from fabgauge.session import resolve_job_folder
from fabgauge.settings import AS_OF
from fabgauge.sinks.csv import CsvLayout
from fabgauge.sinks.outbox import Outbox
from fabgauge.sinks.outputs import CsvBatchSink, ManifestConfig, get_leading_columns
from fabgauge.sinks.tables import VersionedTable
from fabgauge.sources.tables import read_table
from fabgauge.streaming.particles import WINDOW_PEAKS_SCHEMA, build_readings_replay
from fabgauge.streaming.runner import Pace, start_stream
from fabgauge.streaming.watermarks import Watermark

WINDOW = ("pt_name", "window_start")
PEAK_COLUMNS = ("peak_count", "peak_time", *LINEAGE_COLUMNS)


def _aggregate_window_peaks(counted: DataFrame) -> DataFrame:
    sort_key = struct((-col("peak_count")).alias("rank"), *PEAK_COLUMNS)
    window_start = from_epoch_seconds(unix_seconds("window.start")).alias(
        "window_start"
    )
    return (
        counted.groupBy("pt_name", window("event_time", f"{BUCKET_HOURS} hours"))
        .agg(count("*").alias("reading_count"), F.min(sort_key).alias("best"))
        .select(
            "pt_name",
            window_start,
            "reading_count",
            *(f"best.{name}" for name in PEAK_COLUMNS),
        )
    )


def create_peak_outbox(
    spark: SparkSession, folder: str, monitor: MonitorConfig = DEFAULT_MONITOR
) -> Outbox:
    """Create the outbox that writes a CSV and a manifest for each micro-batch that closes windows."""
    peak_cols = {
        COUNTER_HEADERS["pt_name"]: "pt_name",
        COUNTER_HEADERS["ch1_count"]: "peak_count",
    }
    window_cols = {"Window_Start": "window_start", "Readings": "reading_count"}
    columns = (
        get_leading_columns(monitor.station)
        | {"Start_Date_Time": "peak_time"}
        | peak_cols
        | window_cols
    )
    manifest_config = ManifestConfig(
        monitor.station, "peak_time", "serial_no", part=monitor.part_number
    )
    sink = CsvBatchSink(
        manifest_config, CsvLayout(columns), WINDOW, destination=monitor.destination
    )
    return Outbox(spark, folder, sink)


def start_closed_windows(
    readings: DataFrame,
    folder: str,
    as_of: datetime,
    monitor: MonitorConfig = DEFAULT_MONITOR,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Start a query that publishes windows as they close. `readings` must be in `arrival` order."""
    spark = readings.sparkSession
    watermark = Watermark(folder, timedelta(hours=LATE_HOURS))
    outbox = create_peak_outbox(spark, folder, monitor)
    quarantine_table = VersionedTable(spark, f"{folder}/set_aside")
    reject_reason = when(col("is_late"), "late").when(
        expr("peak_time > mtime"), "after_its_file"
    )
    candidates_df = saved_candidates(readings.withColumnRenamed("arrival", "mtime"))
    forked_df = watermark.fork(
        candidates_df.withColumn("reason", reject_reason),
        _aggregate_window_peaks,
        time=when(isnull("reason"), col("peak_time")),
        expiry=expr(f"bucket_start + INTERVAL {BUCKET_HOURS} HOURS"),
    )

    def publish_batch(batch_df: DataFrame, tag: str) -> None:
        if branches := watermark.split(batch_df, tag):
            closed_df, rejected_df = branches
            if not quarantine_table.has(tag):
                reason_expr = "coalesce(reason, 'window_closed') AS reason"
                quarantine_df = rejected_df.selectExpr(
                    "pt_name",
                    "bucket_start AS window_start",
                    *PEAK_COLUMNS,
                    reason_expr,
                )
                quarantine_table.append(quarantine_df, tag)
            if not outbox.ledger.has(tag):
                serial_no = dated_serial(monitor.serial_prefix, "peak_time", as_of)
                records_df = with_constants(closed_df, monitor.constants())
                outbox.stage(records_df.withColumn("serial_no", serial_no), as_of, tag)
        outbox.deliver()

    return start_stream(forked_df, folder, publish_batch, pace=pace)


def stream_particle_closed_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    pace: Pace = Pace(),
    monitor: MonitorConfig = DEFAULT_MONITOR,
) -> DataFrame:
    """Publish the peak of each newly closed two-hour window and return all published peaks.

    A reading is rejected if it was taken after its file was saved, or more than two days before.
    Windows from the last two days stay open for the next run.
    """
    folder = resolve_job_folder(spark, out_dir, "particle_windows")
    replay = build_readings_replay(
        read_table(spark, data_dir, "share_files"), in_order=True
    )
    stream_input = replay.feed(spark, data_dir, folder, pace)
    stream_input.follow(start_closed_windows, folder, as_of, monitor)
    published_df = create_peak_outbox(
        spark, folder, monitor
    ).published() or create_empty_df(spark, WINDOW_PEAKS_SCHEMA)
    return published_df.select(*WINDOW, "reading_count", *PEAK_COLUMNS)
