"""Streaming ingestion of raw file drops: facet workbooks and scribe checks."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from fabgauge.execution import materialize, create_empty_df, spread
from fabgauge.operators.catalog import FileSearch, find_files
from fabgauge.operators.enrich import prune_lots_to_batch
from fabgauge.operators.records import drop_null_rows
from fabgauge.operators.reduce import union_batches
from fabgauge.plans.drops.facet import (
    FACET_WORKBOOKS,
    STATION,
    build_facet_batches,
    build_facet_records,
    read_facet_rows,
)
from fabgauge.plans.drops.scribe import (
    CHECK_FIELDS,
    CHECK_FILES,
    scan_checks,
    cast_numeric_checks,
)
from fabgauge.session import resolve_job_folder
from fabgauge.settings import AS_OF, Destination, Station
from fabgauge.sinks.outbox import Outbox
from fabgauge.sinks.tables import KeyedTable
from fabgauge.sources.tables import read_table
from fabgauge.streaming.feeds import StreamInput, TableReplay, ShareWatcher
from fabgauge.streaming.runner import Pace, start_stream
from fabgauge.streaming.watermarks import StreamDeduplicator

OUTCOME_SCHEMA = (
    "drop_id bigint, file_state string, rows_read bigint, rows_published bigint,"
    " last_time timestamp_ntz"
)
TOTALS_SCHEMA = (
    "folder string, check_day date, check_count bigint, defective_checks bigint,"
    " unseparate_total double, peeling_total double"
)
LINE_DAY_KEY = ["folder", "check_day"]
# Duplicate checks that arrive later than this are looked up in the ledger, not the state store.
DEDUP_HORIZON = timedelta(days=7)


def _create_file_feed(
    spark: SparkSession,
    data_dir: str,
    share: str | None,
    search: FileSearch,
    folder: str,
    pace: Pace,
) -> StreamInput:
    """Stream the files that arrive under `share`, or replay `file_drops` if no share is given."""
    if share is not None:
        return ShareWatcher([search]).share(spark, share, folder, pace)
    replay = TableReplay(
        "file_drops",
        used=lambda drops: find_files(drops, search),
        with_arrival=lambda drops: drops.withColumn("arrival", col("mtime")),
    )
    return replay.feed(spark, data_dir, folder, pace)


def file_outcomes(
    workbooks_df: DataFrame, rows_df: DataFrame, published_df: DataFrame
) -> DataFrame:
    """Return one ledger entry per workbook, with its status and read and published row counts."""
    events_df = union_batches(
        [
            workbooks_df.select("drop_id"),
            rows_df.selectExpr("drop_id", "problem", "problem IS NULL AS was_read"),
            published_df.select("drop_id", "start_time"),
        ]
    )
    return events_df.groupBy("drop_id").agg(
        coalesce(F.max("problem"), lit("ok")).alias("file_state"),
        count_if("was_read").alias("rows_read"),
        count("start_time").alias("rows_published"),
        F.max("start_time").alias("last_time"),
    )


def start_workbook_ingest(
    drops: DataFrame,
    lots: DataFrame,
    outbox: Outbox,
    outcomes: KeyedTable,
    as_of: datetime,
    days: int = 30,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Decode each incoming workbook once, publish its rows, then upsert its entry in `outcomes`."""

    def ingest_batch(workbooks_df: DataFrame, tag: str) -> None:
        if outcomes.has(tag):
            return
        rows_df = materialize(read_facet_rows(workbooks_df))
        if not outbox.ledger.has(tag):
            outbox.stage(
                build_facet_records(
                    rows_df, prune_lots_to_batch(rows_df, lots), as_of, days
                ),
                as_of,
                tag,
            )
        outbox.deliver()
        outcomes.upsert(
            file_outcomes(workbooks_df, rows_df, outbox.published(tag)), tag
        )

    incoming_df = spread(find_files(drops, FACET_WORKBOOKS))
    return start_stream(incoming_df, outbox.folder, ingest_batch, pace=pace)


def stream_workbook_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    pace: Pace = Pace(),
    share: str | None = None,
    station: Station = STATION,
    destination: Destination = Destination(),
) -> DataFrame:
    """Ingest new workbooks from `file_drops` or `share` and return each file's outcome.

    Every version is decoded and its recent rows are published as in `facet_thickness_job`. A
    corrupt workbook is recorded as unreadable and never fails the stream. A file that changes on
    the share, for example after being read mid-copy, is ingested again and reports its latest outcome.
    """
    folder = resolve_job_folder(spark, out_dir, "workbook_stream")
    stream_input = _create_file_feed(
        spark, data_dir, share, FACET_WORKBOOKS, folder, pace
    )
    outbox = Outbox(spark, folder, build_facet_batches(station, destination))
    outcomes = KeyedTable(spark, f"{folder}/file_outcomes", ["drop_id"])
    lots = read_table(spark, data_dir, "lots")
    stream_input.follow(start_workbook_ingest, lots, outbox, outcomes, as_of)
    return outcomes.read() or create_empty_df(spark, OUTCOME_SCHEMA)


def _sum_by_line_day(totals: DataFrame) -> DataFrame:
    metric_cols = totals.drop(*LINE_DAY_KEY, "version").columns
    return totals.groupBy(LINE_DAY_KEY).agg(
        *(F.sum(name).alias(name) for name in metric_cols)
    )


def open_defect_totals_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the table of running totals per line and day, which each micro-batch increments."""
    return KeyedTable(spark, f"{folder}/totals", LINE_DAY_KEY, _sum_by_line_day)


def start_scribe_checks(
    drops: DataFrame, folder: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Start a query that deduplicates checks and adds them to the defect totals in `folder`."""
    spark = drops.sparkSession
    checks_df = drop_null_rows(scan_checks(drops), ["check_time"])
    deduplicator = StreamDeduplicator(spark, folder, "folder", DEDUP_HORIZON)
    totals = open_defect_totals_table(spark, folder)

    def update_totals(batch_df: DataFrame, tag: str) -> None:
        if new_checks_df := deduplicator.new_rows(batch_df, tag):
            increments_df = cast_numeric_checks(
                new_checks_df, "unseparate", "peeling"
            ).selectExpr(
                "folder",
                "to_date(check_time) AS check_day",
                "1 AS check_count",
                "if(unseparate > 0 OR peeling > 0, 1, 0) AS defective_checks",
                "unseparate AS unseparate_total",
                "peeling AS peeling_total",
            )
            totals.upsert(_sum_by_line_day(increments_df), tag)

    incoming_df = checks_df.selectExpr(
        "folder", "check_time", *CHECK_FIELDS, "mtime AS arrival"
    )
    return start_stream(
        deduplicator.thinned(incoming_df), folder, update_totals, pace=pace
    )


def stream_scribe_checks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = Pace(),
    share: str | None = None,
) -> DataFrame:
    """Add new check files from `file_drops` or `share` to the daily defect totals."""
    folder = resolve_job_folder(spark, out_dir, "scribe_stream")
    stream_input = _create_file_feed(spark, data_dir, share, CHECK_FILES, folder, pace)
    stream_input.follow(start_scribe_checks, folder)
    return open_defect_totals_table(spark, folder).read() or create_empty_df(
        spark, TOTALS_SCHEMA
    )
