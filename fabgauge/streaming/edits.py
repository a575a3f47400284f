"""Streaming version of the config-driven job, for workbooks appended to and edited in place."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    make_dt_interval,
    max_by,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from fabgauge.execution import (
    materialize,
    create_empty_df,
    spread,
    with_columns_no_pushdown,
)
from fabgauge.functions.columns import any_of, fingerprint
from fabgauge.functions.numbers import number_text, parse_number
from fabgauge.functions.times import parse_time, timestamp_ntz_literal
from fabgauge.operators.catalog import FolderRules, filter_by_files
from fabgauge.operators.enrich import UNKNOWN_TOOL, LotPolicy, prune_lots_to_batch
from fabgauge.operators.key_filters import filter_by_keys
from fabgauge.operators.reduce import count_by_drop_stage
from fabgauge.plans.workbooks.configured import (
    IDENTITY,
    STATION,
    build_operation_csv_sink,
    extract_row_texts,
)
from fabgauge.plans.workbooks.specs import (
    Footprint,
    match_files_to_specs,
    extract_spec_rows,
)
from fabgauge.session import resolve_job_folder
from fabgauge.settings import AS_OF, Destination, Station
from fabgauge.sinks.deliveries import OperationRouter
from fabgauge.sinks.outbox import Outbox
from fabgauge.sinks.outputs import ManifestConfig
from fabgauge.sinks.tables import KeyedTable
from fabgauge.sources.tables import read_tables
from fabgauge.sources.workbooks import NO_SHEET, TAB, scan_workbooks
from fabgauge.streaming.feeds import ShareWatcher
from fabgauge.streaming.runner import Pace, start_stream

WORKBOOK_KEY = ["operation_name", "file_id"]
COUNT_COLUMNS = (
    "rows_read",
    "bad_time",
    "too_old",
    "no_part",
    "rows_added",
    "rows_corrected",
    "rows_repeated",
)
_COUNTS_SCHEMA = (
    "operation_name string, file_id bigint, scan_no int, file_state string, "
    + ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
)


def _normalize_numeric_cells(cells_df: DataFrame) -> DataFrame:
    """Normalize number formatting, so re-saving in another program is not detected as an edit."""
    numeric_value = when(col("cell_kind") == "number", parse_number("cell_text") + 0.0)
    normalized_text = coalesce(number_text(numeric_value, decimals=0), "cell_text")
    return cells_df.filter("row_no > 0").withColumn("cell_text", normalized_text)


def _get_file_states(workbooks_df: DataFrame, cells_df: DataFrame) -> DataFrame:
    """Return, per operation and workbook, whether it was decoded and has the operation's sheet."""
    markers_df = cells_df.filter("row_no = 0")
    is_tab = col("cell_kind") == TAB
    sheets_df = markers_df.filter(is_tab).selectExpr(
        "file_id", "sheet_name", "'ok' AS found"
    )
    errors_df = markers_df.filter(~is_tab).selectExpr("file_id", "cell_kind AS problem")
    file_state = coalesce("problem", "found", lit(NO_SHEET)).alias("file_state")
    joined_df = workbooks_df.join(sheets_df, ["file_id", "sheet_name"], "left")
    return joined_df.join(errors_df, "file_id", "left").select(
        *WORKBOOK_KEY, "scan_no", file_state
    )


def _with_last_published(
    rows_df: DataFrame, published_df: DataFrame | None
) -> DataFrame:
    """Add each row's last `published` content hash, reading only the history of these files."""
    if published_df is None:
        return rows_df.withColumn("published", lit(None).cast("string"))
    grouped_history = filter_by_keys(published_df, rows_df, "file_id").groupBy(
        *IDENTITY.key
    )
    latest_df = grouped_history.agg(max_by("content", "version").alias("published"))
    return rows_df.join(latest_df, list(IDENTITY.key), "left")


class EditPublisher:
    """Publishes new and updated rows from micro-batches of workbook versions and records counts."""

    def __init__(
        self, specs: DataFrame, lots: DataFrame, outbox: Outbox, as_of: datetime
    ):
        self.specs = specs
        self.footprint = Footprint.of(specs)
        self.lots = lots.filter(LotPolicy.REAL_PART.is_met())
        self.outbox = outbox
        self.as_of = as_of
        counts_path = f"{outbox.folder}/version_counts"
        self.counts = KeyedTable(
            specs.sparkSession, counts_path, [*WORKBOOK_KEY, "scan_no"]
        )

    def start(self, versions_df: DataFrame, pace: Pace = Pace()) -> StreamingQuery:
        """Start the query. Each micro-batch must contain at most one version of a file."""
        return start_stream(
            spread(versions_df), self.outbox.folder, self._publish, pace=pace
        )

    def _publish(self, versions_df: DataFrame, tag: str) -> None:
        if not self.outbox.ledger.has(tag):
            self._stage(materialize(versions_df), tag)
        self.outbox.deliver()

    def _stage(self, versions_df: DataFrame, tag: str) -> None:
        """Upsert the row counts, then stage new and updated rows in the outbox.

        Counts are written first, so the attempt that publishes overwrites those of earlier attempts.
        """
        listing_df = versions_df.selectExpr(
            "drop_id AS file_id", "scan_no", "file_name"
        )
        workbooks_df = match_files_to_specs(listing_df, self.specs)
        sheets = frozenset([*self.footprint.sheets, *self.footprint.side_sheets])
        cells_df = materialize(scan_workbooks(versions_df, sheets))
        rows_df = self._compared_rows(_normalize_numeric_cells(cells_df), workbooks_df)

        cutoff = timestamp_ntz_literal(self.as_of) - make_dt_interval("keep_days")
        reject_conditions = {
            "bad_time": isnull("start_time"),
            "too_old": col("start_time") < cutoff,
            "no_part": isnull("part_number"),
        }
        published_hash = col("published")
        change_conditions = {
            "rows_added": published_hash.isNull(),
            "rows_corrected": published_hash != col("content"),
        }
        row_counts_df = count_by_drop_stage(
            rows_df,
            WORKBOOK_KEY,
            reject_conditions | change_conditions,
            count("*").alias("rows_read"),
        )
        counts_df = (
            _get_file_states(workbooks_df, cells_df)
            .join(row_counts_df, WORKBOOK_KEY, "left")
            .fillna(0)
        )
        self.counts.upsert(counts_df.withColumnRenamed("kept", "rows_repeated"))

        records_df = rows_df.filter(
            ~any_of(reject_conditions.values()) & any_of(change_conditions.values())
        )
        records_df = records_df.withColumn("tool_name", lit(UNKNOWN_TOOL))
        self.outbox.stage(records_df.drop("keep_days", "published"), self.as_of, tag)

    def _compared_rows(self, cells_df: DataFrame, workbooks_df: DataFrame) -> DataFrame:
        """Return each non-empty row with its lot, `content` hash and last `published` hash."""
        texts_df = extract_row_texts(
            extract_spec_rows(cells_df, workbooks_df, self.footprint, any_cell=True)
        )
        parsed_df = with_columns_no_pushdown(
            texts_df, start_time=parse_time("start_time")
        )
        content_hash = fingerprint("start_time", "serial_no", "field_values")
        rows_df = materialize(parsed_df.withColumn("content", content_hash))
        compared_df = _with_last_published(rows_df, self.outbox.published())
        return materialize(
            compared_df.join(
                prune_lots_to_batch(rows_df, self.lots), "serial_no", "left"
            )
        )


def _filter_files_with_spec(specs: DataFrame, files: DataFrame) -> DataFrame:
    return filter_by_files(files, match_files_to_specs(files, specs))


def stream_edited_workbooks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    pace: Pace = Pace(batches=1),
    share: str | None = None,
    rules: FolderRules = FolderRules(),
    station: Station = STATION,
    destination: Destination = Destination(),
) -> DataFrame:
    """Publish new and updated rows of the workbooks in `job_specs` and return counts per filter.

    Workbooks are polled under `share` or read from `share_scans`, and are decoded whenever their
    modification time or size changes. A row is published if it passes the config-driven job's
    filters and either is new or differs from its last published version in time, serial or any
    field. Published rows are never retracted. The result has one row per operation and file
    version, as recorded by the run that processed it. A corrupt workbook does not fail the stream,
    and an operation whose file delivery fails is retried.
    """
    specs, lots = read_tables(spark, data_dir, "job_specs", "lots")
    folder = resolve_job_folder(spark, out_dir, "edited_workbooks")
    router = OperationRouter(
        spark, folder, build_operation_csv_sink(ManifestConfig(station), destination)
    )
    publisher = EditPublisher(specs, lots, Outbox(spark, folder, router), as_of)
    publisher.outbox.deliver()
    watcher = ShareWatcher(rules=rules, wanted=partial(_filter_files_with_spec, specs))
    if share is None:
        watcher.scans(spark, data_dir, folder, pace).follow(publisher.start)
    else:
        watcher.share(spark, share, folder, pace).follow(publisher.start)
    return publisher.counts.read() or create_empty_df(spark, _COUNTS_SCHEMA)
