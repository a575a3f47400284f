"""Downsample particle readings for the loader and merge late-arriving data into stored peaks."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from fabgauge.execution import materialize
from fabgauge.functions.codes import dated_serial
from fabgauge.functions.numbers import parse_number
from fabgauge.functions.text import clean_text, to_half_width
from fabgauge.functions.times import format_time, parse_time
from fabgauge.operators.catalog import (
    find_files,
    filter_latest_dates,
    filter_scan_by_files,
)
from fabgauge.operators.records import (
    cast_fields,
    validate_fields,
    filter_on_date,
    build_output_layout,
    drop_null_rows,
    with_constants,
)
from fabgauge.operators.reduce import (
    LINEAGE_COLUMNS,
    get_earliest_per_bucket,
    get_peak_per_bucket,
)
from fabgauge.plans.particles.readings import (
    BUCKET_HOURS,
    COUNT_FIELDS,
    COUNTER_FILES,
    COUNTER_HEADERS,
    COUNTS,
    combine_peaks,
    peak_candidates,
    point_name,
    timed,
)
from fabgauge.session import resolve_job_folder
from fabgauge.settings import AS_OF, NOT_AVAILABLE, Destination, Station
from fabgauge.sinks.csv import CsvLayout
from fabgauge.sinks.outbox import RecordIdentity, Outbox
from fabgauge.sinks.outputs import CsvBatchSink, ManifestConfig, get_leading_columns
from fabgauge.sinks.tables import KeyedTable
from fabgauge.sources.tables import read_table, read_tables

READING_COLUMNS = [name for name in COUNTER_HEADERS if name != "res_time"]


@dataclass(frozen=True)
class MonitorConfig:
    """Static metadata that identifies particle readings to the loader, since they have no lot."""

    operation: str = "PARTICLE_MONITOR"
    station: Station = Station("PARTICLE_MONITOR")
    serial_prefix: str = "PM"
    part_number: str = "DUMMY"
    tool: str = "PARTICLE_COUNTER"
    extras: Mapping[str, str] = field(default_factory=lambda: {"Shift": NOT_AVAILABLE})
    destination: Destination = Destination()

    def constants(self) -> dict[str, str]:
        """Return the part number and operation, keyed by column name."""
        return {"part_number": self.part_number, "operation_name": self.operation}


DEFAULT_MONITOR = MonitorConfig()


def _publish(
    sampled_df: DataFrame,
    serial: Column,
    folder: str,
    as_of: datetime,
    monitor: MonitorConfig,
) -> DataFrame:
    """Validate and clean the downsampled readings, in that order, and publish them as one batch."""
    cleaned_names = {
        name: clean_text(to_half_width(name), "letters")
        for name in ("sen_name", "grp_name")
    }
    validated_df = validate_fields(
        sampled_df.select(*LINEAGE_COLUMNS, "start_time", *READING_COLUMNS),
        COUNT_FIELDS,
    )
    cleaned_df = validated_df.withColumns(
        {**cleaned_names, "pt_name": point_name(), "serial_no": serial}
    )
    trailing_constants = {"DeviceSerialNumber": monitor.tool, **monitor.extras}
    columns = {
        **get_leading_columns(monitor.station),
        **build_output_layout(READING_COLUMNS, COUNTER_HEADERS),
        **{header: lit(value) for header, value in trailing_constants.items()},
    }
    manifest_config = ManifestConfig(
        monitor.station, serial="serial_no", part=monitor.part_number
    )
    sort_columns = ["pt_name", "start_time", *LINEAGE_COLUMNS]
    sink = CsvBatchSink(
        manifest_config,
        CsvLayout(columns),
        sort_columns,
        destination=monitor.destination,
    )
    published_df = Outbox(sampled_df.sparkSession, folder, sink).publish(
        with_constants(cleaned_df, monitor.constants()),
        as_of,
        RecordIdentity(LINEAGE_COLUMNS, looked_up=["serial_no", *monitor.constants()]),
    )
    return published_df.select(
        *LINEAGE_COLUMNS, "serial_no", "part_number", "start_time", *READING_COLUMNS
    )


def particle_peak_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    hours: float = BUCKET_HOURS,
    dates: int = 2,
    today_only: bool = False,
    monitor: MonitorConfig = DEFAULT_MONITOR,
) -> DataFrame:
    """Publish the peak reading per point and time bucket from the latest `dates` file dates.

    The counters report far more often than a chart can display, and downsampling to the channel 1
    peak preserves excursions. A peak reading with another channel missing is quarantined rather
    than replaced by the next highest. With `today_only`, only readings taken on the `as_of` date
    are considered.
    """
    readings_df, files_df = read_tables(
        spark, data_dir, "particle_readings", "share_files"
    )
    latest_df = timed(
        filter_scan_by_files(
            readings_df, filter_latest_dates(find_files(files_df, COUNTER_FILES), dates)
        )
    )
    if today_only:
        latest_df = filter_on_date(latest_df, "start_time", as_of)
    candidates_df = latest_df.withColumn("first_count", parse_number("ch1_count"))
    peaks_df = get_peak_per_bucket(
        candidates_df, ["pt_name"], "start_time", hours, by="first_count"
    )
    serial = dated_serial(monitor.serial_prefix, "start_time", as_of)
    return _publish(
        peaks_df,
        serial,
        resolve_job_folder(spark, out_dir, "particle_peak"),
        as_of,
        monitor,
    )


def particle_backfill_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    hours: float = BUCKET_HOURS,
    monitor: MonitorConfig = DEFAULT_MONITOR,
) -> DataFrame:
    """Publish the full history, downsampled to the earliest reading per point and time bucket.

    Use this to backfill the charts of a newly connected cleanroom. All rows share one serial,
    dated `as_of`, which marks them as a single upload. An incomplete earliest reading is
    quarantined rather than replaced by the next one.
    """
    readings_df, files_df = read_tables(
        spark, data_dir, "particle_readings", "share_files"
    )
    history_df = timed(
        filter_scan_by_files(readings_df, find_files(files_df, COUNTER_FILES))
    )
    earliest_df = get_earliest_per_bucket(history_df, ["pt_name"], "start_time", hours)
    serial = dated_serial(monitor.serial_prefix, None, as_of)
    return _publish(
        earliest_df,
        serial,
        resolve_job_folder(spark, out_dir, "particle_backfill"),
        as_of,
        monitor,
    )


def particle_today_readings(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    monitor: MonitorConfig = DEFAULT_MONITOR,
) -> DataFrame:
    """Return complete readings taken on the `as_of` date, from any file, without downsampling."""
    readings_df = read_table(spark, data_dir, "particle_readings")
    today_df = timed(filter_on_date(readings_df, parse_time("res_time"), as_of))
    complete_df = drop_null_rows(cast_fields(today_df, COUNT_FIELDS), COUNTS)
    return with_constants(
        complete_df, {**monitor.constants(), "site": monitor.station.site}
    ).select(
        *LINEAGE_COLUMNS,
        dated_serial(monitor.serial_prefix, None, as_of).alias("serial_no"),
        "part_number",
        format_time("start_time").alias("start_text"),
        "operation_name",
        "site",
        point_name().alias("pt_name"),
        *COUNTS,
    )


def get_peak_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of peak readings, keyed by point and time bucket."""
    return KeyedTable(
        spark, f"{folder}/peaks", ["pt_name", "bucket_start"], combine_peaks
    )


def particle_late_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the peaks of on-time readings, then upsert the peaks of late-arriving readings.

    The readings are scanned once. The merge is idempotent and reads only the stored peaks and the
    late-arriving peaks.
    """
    candidates_df = peak_candidates(
        *read_tables(spark, data_dir, "particle_readings", "share_files")
    )
    table = get_peak_table(
        spark, resolve_job_folder(spark, out_dir, "particle_late_merge")
    )
    peaks_df = materialize(combine_peaks(candidates_df, "is_late"))
    table.merge(peaks_df.filter("NOT is_late"), tag="on time")
    table.merge(peaks_df.filter("is_late"))
    merge_action = (
        when(col("on_time_count") == 0, "inserted")
        .when(col("is_late"), "updated")
        .otherwise("unchanged")
    )
    return table.read().select(
        "pt_name",
        "bucket_start",
        "peak_time",
        "peak_count",
        *LINEAGE_COLUMNS,
        merge_action.alias("merge_action"),
    )
