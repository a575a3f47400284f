"""Streaming jobs over overlapping reads of the measurement log sheets."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, struct, to_json, when
from pyspark.sql.streaming import StreamingQuery

from fabgauge.execution import create_empty_df
from fabgauge.functions.text import is_blank
from fabgauge.operators.enrich import LotPolicy, validate_lots, prune_lots_to_batch
from fabgauge.operators.records import is_accepted
from fabgauge.plans.logs.publish import STATION
from fabgauge.plans.logs.rows import ROW_KEY, validate_measurements, with_typed_columns
from fabgauge.session import resolve_job_folder
from fabgauge.settings import AS_OF, Destination, Station
from fabgauge.sinks.csv import CsvLayout
from fabgauge.sinks.outbox import Outbox
from fabgauge.sinks.outputs import CsvBatchSink, ManifestConfig, get_leading_columns
from fabgauge.sinks.tables import KeyedTable
from fabgauge.sources.tables import read_table
from fabgauge.streaming.feeds import TableReplay
from fabgauge.streaming.runner import Pace, start_stream, start_upserts
from fabgauge.streaming.watermarks import StreamDeduplicator

IDENTITY = (*ROW_KEY, "operation_name", "serial_no", "start_time", "result_value")
# Sheets saved less often than this outlive the dedup state and fall back to a ledger lookup.
DEDUP_HORIZON = timedelta(days=7)
_PUBLISHED_SCHEMA = (
    "file_id bigint, row_no int, operation_name string, serial_no string, start_time timestamp_ntz,"
    " result_value double, part_number string, lot9 string"
)
_PROGRESS_SCHEMA = (
    "file_id bigint, rows_seen bigint, bad_rows bigint, last_saved_at timestamp_ntz, next_row int,"
    " time_cursor timestamp_ntz"
)
MEASUREMENT_REPLAY = TableReplay(
    "measurement_rows",
    used=lambda df: df.drop(
        "operator_code", "location_code", "address_code", "verdict"
    ),
    with_arrival=lambda df: df.withColumn("arrival", col("saved_at")),
)


def create_measurement_outbox(
    spark: SparkSession,
    folder: str,
    station: Station = STATION,
    destination: Destination = Destination(),
) -> Outbox:
    """Create an outbox that writes one CSV and one manifest per micro-batch and operation."""
    layout = CsvLayout(
        get_leading_columns(station) | {"LotNumber_9": "lot9", "Result": "result_value"}
    )
    manifest_config = ManifestConfig(station, "start_time")
    return Outbox(
        spark,
        folder,
        CsvBatchSink(manifest_config, layout, IDENTITY, destination=destination),
    )


def start_measurement_publish(
    reads: DataFrame,
    lots: DataFrame,
    outbox: Outbox,
    as_of: datetime,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Start a stream that publishes each valid measurement once and quarantines invalid ones.

    Rows are deduplicated on parsed values, so a reformatted row is a duplicate but a corrected
    row is not. Only previously unseen rows are joined to `lots`.
    """
    raw_text = when(~is_accepted(), to_json(struct("start_text", "result_text")))
    validated_df = (
        validate_measurements(reads)
        # Normalize -0.0 to 0.0 so that both hash to the same digest.
        .withColumn("result_value", col("result_value") + 0.0)
        .select(*IDENTITY, "reasons", raw_text.alias("raw_text"), "saved_at")
        .withColumnRenamed("saved_at", "arrival")
    )
    deduplicator = StreamDeduplicator(
        reads.sparkSession, outbox.folder, "file_id", DEDUP_HORIZON
    )

    def publish_batch(batch_df: DataFrame, batch_tag: str) -> None:
        new_df = deduplicator.new_rows(batch_df, batch_tag)
        if new_df and not outbox.ledger.has(batch_tag):
            outbox.stage(
                validate_lots(
                    new_df, prune_lots_to_batch(new_df, lots), LotPolicy.REAL_PART
                ),
                as_of,
                batch_tag,
            )
        outbox.deliver()

    return start_stream(
        deduplicator.thinned(validated_df), outbox.folder, publish_batch, pace=pace
    )


def stream_measurement_publish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    pace: Pace = Pace(),
    station: Station = STATION,
    destination: Destination = Destination(),
) -> DataFrame:
    """Incrementally publish new or corrected measurements and return all published rows."""
    folder = resolve_job_folder(spark, out_dir, "measurement_stream")
    outbox = create_measurement_outbox(spark, folder, station, destination)
    lots = read_table(spark, data_dir, "lots")
    MEASUREMENT_REPLAY.feed(spark, data_dir, folder, pace).follow(
        start_measurement_publish, lots, outbox, as_of
    )
    published_df = outbox.published() or create_empty_df(spark, _PUBLISHED_SCHEMA)
    return published_df.select(*IDENTITY, "part_number", "lot9")


def start_log_progress(
    reads: DataFrame, table: KeyedTable, pace: Pace = Pace()
) -> StreamingQuery:
    """Start a stream that upserts each log sheet's row counts and cursors into `table`.

    A start time later than the row's `saved_at` is a typo and does not advance the time cursor.
    """
    start_time = col("start_time")
    is_invalid = start_time.isNull() | isnull("result_value") | is_blank("serial_no")
    progress_df = (
        with_typed_columns(reads)
        .groupBy("file_id")
        .agg(
            count("*").alias("rows_seen"),
            count_if(is_invalid).alias("bad_rows"),
            F.max("saved_at").alias("last_saved_at"),
            (F.max("row_no") + 1).alias("next_row"),
            F.max(when(start_time <= col("saved_at"), start_time)).alias("time_cursor"),
        )
    )
    return start_upserts(progress_df, table, pace)


def stream_log_progress(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Incrementally update and return the row counts and cursors of each log sheet."""
    folder = resolve_job_folder(spark, out_dir, "log_progress")
    table = KeyedTable(spark, f"{folder}/progress", ["file_id"])
    MEASUREMENT_REPLAY.feed(spark, data_dir, folder, pace).follow(
        start_log_progress, table
    )
    return table.read() or create_empty_df(spark, _PROGRESS_SCHEMA)
