"""Streaming aggregation of peak particle counts from incoming counter files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when
from pyspark.sql.streaming import StreamingQuery

from fabgauge.execution import materialize, create_empty_df
from fabgauge.operators.reduce import LINEAGE_COLUMNS
from fabgauge.plans.particles.publish import get_peak_table
from fabgauge.plans.particles.readings import combine_peaks, peak_candidates
from fabgauge.session import resolve_job_folder
from fabgauge.sinks.tables import VersionedTable
from fabgauge.sources.tables import read_table
from fabgauge.streaming.feeds import TableReplay
from fabgauge.streaming.runner import Pace, start_stream

REQUIRED_COLUMNS = [*LINEAGE_COLUMNS, "pt_name", "res_time", "ch1_count"]
WINDOW_PEAKS_SCHEMA = (
    "pt_name string, window_start timestamp_ntz, reading_count bigint, peak_count double,"
    " peak_time timestamp_ntz, file_id bigint, row_no int"
)


def build_readings_replay(files: DataFrame, in_order: bool = False) -> TableReplay:
    """Build a replay of the particle readings, using each file's mtime as the arrival time."""
    arrivals_df = files.selectExpr("file_id", "mtime AS arrival")
    return TableReplay(
        "particle_readings",
        used=lambda readings: readings.select(REQUIRED_COLUMNS),
        with_arrival=lambda readings: readings.join(arrivals_df, "file_id", "left"),
        in_order=in_order,
    )


def late_readings(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the table of late readings, stored ready to be merged into the peak table."""
    return VersionedTable(spark, f"{folder}/late_readings")


def start_particle_peak(
    readings: DataFrame, files: DataFrame, folder: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Upsert on-time readings into the peak table and store late ones for a backfill.

    Lateness is relative to each reading's source file. A watermark would make it depend on
    batch boundaries, and a single mistyped future timestamp would close every open window. The
    stream is therefore stateless: each batch writes partial peaks, which the table merges.
    """
    spark = files.sparkSession
    peak_table = get_peak_table(spark, folder)
    late_table = late_readings(spark, folder)

    def merge_batch(batch_df: DataFrame, batch_tag: str) -> None:
        late_reading_key = when(col("is_late"), struct(*LINEAGE_COLUMNS))
        peaks_df = materialize(
            combine_peaks(peak_candidates(batch_df, files), late_reading_key)
        )
        peak_table.upsert(peaks_df.filter("NOT is_late"), batch_tag)
        if not late_table.has(batch_tag):
            late_table.append(peaks_df.filter("is_late"), batch_tag)

    return start_stream(
        readings.select(REQUIRED_COLUMNS), folder, merge_batch, pace=pace
    )


def stream_particle_peak(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = Pace(),
    backfill: bool = False,
) -> DataFrame:
    """Incrementally update and return the peak count per sampling point and time window.

    With `backfill`, the stored late readings are then merged into the peaks as well.
    """
    folder = resolve_job_folder(spark, out_dir, "particle_stream")
    files = read_table(spark, data_dir, "share_files")
    feed = build_readings_replay(files).feed(spark, data_dir, folder, pace)
    feed.follow(start_particle_peak, files, folder)
    peak_table = get_peak_table(spark, folder)
    if peak_table.storage.latest() is None:
        return create_empty_df(spark, WINDOW_PEAKS_SCHEMA)
    if backfill:
        peak_table.upsert(combine_peaks(late_readings(spark, folder).read()))
    return peak_table.read().selectExpr(
        "pt_name",
        "bucket_start AS window_start",
        "on_time_count AS reading_count",
        "peak_count",
        "peak_time",
        *LINEAGE_COLUMNS,
    )
