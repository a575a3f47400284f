"""Streaming inputs: a polled file share, stored scans of a share, or a replayed table."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length, xxhash64, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from fabgauge.execution import materialize, observe_metrics, get_table_bytes
from fabgauge.filesystem import get_file_version, is_file, bind_folder_to_source
from fabgauge.operators.catalog import (
    FileSearch,
    FolderRules,
    filter_scan_by_files,
    search_catalog,
)
from fabgauge.session import qualify_path
from fabgauge.sinks.tables import KeyedTable
from fabgauge.sources.tables import SCHEMAS, read_table, get_table_path
from fabgauge.sources.walk import ALL_FILES, walk_share
from fabgauge.streaming.arrivals import ArrivalLog
from fabgauge.streaming.runner import Pace, start_stream

logger = logging.getLogger(__name__)

TASK_BYTES = 2**25
FILE_VERSION_SCHEMA = f"{SCHEMAS['file_drops']}, scan_no int"
_VERSION_KEY = ["drop_id", "mtime", "size_bytes"]

DataFrameFilter = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class StreamInput:
    """Input to a streaming query. If backed by an `ArrivalLog`, `look` polls for new rows to log."""

    rows: DataFrame
    pace: Pace
    look: Callable[[], None] | None = None

    def follow(
        self, start_query: Callable[..., StreamingQuery], *args: object
    ) -> StreamingQuery:
        """Run `start_query(rows, *args, pace=...)` until the query catches up or is stopped."""
        if self.look is None:
            query = start_query(self.rows, *args, pace=self.pace)
            query.awaitTermination()
            return query
        self.look()
        # With `availableNow`, Spark would process only a single batch from a custom source.
        is_available_now = "availableNow" in self.pace.trigger
        pace = (
            replace(self.pace, trigger={"processingTime": "0 seconds"})
            if is_available_now
            else self.pace
        )
        query = start_query(self.rows, *args, pace=pace)
        try:
            query.processAllAvailable()
            while not is_available_now and not query.awaitTermination(
                pace.look_seconds
            ):
                self.look()
        finally:
            query.stop()
        return query


def _log_ordered_rows(
    log: ArrivalLog,
    df: DataFrame,
    order_by: Sequence,
    total_bytes: Column,
    pace: Pace,
    tag: str = "",
) -> None:
    """Append rows to the log, sizing the steps from the aggregate expression `total_bytes`.

    An empty DataFrame is logged only if a `tag` is given.
    """
    df, observation = observe_metrics(
        df, rows=count("*"), bytes=zeroifnull(total_bytes)
    )
    df = materialize(df)
    row_count = observation.get["rows"]
    total_bytes = observation.get["bytes"]
    if row_count or tag:
        num_steps = max(ceil(total_bytes / pace.batch_bytes), pace.batches)
        log.add(
            df, order_by, num_steps, total_bytes // num_steps // TASK_BYTES + 1, tag
        )


def _log_file_versions(
    log: ArrivalLog, versions_df: DataFrame, pace: Pace, tag: str = ""
) -> None:
    _log_ordered_rows(
        log, versions_df, ["mtime", "drop_id"], F.sum("size_bytes"), pace, tag
    )


@dataclass(frozen=True)
class ShareWatcher:
    """Streams new and modified files from a share, as rows of `FILE_VERSION_SCHEMA`.

    A file is included if it matches any of the `searches`, is outside the folders excluded by
    `rules`, and passes the `wanted` filter on the listing. It is emitted again whenever its
    modification time or size changes, even if it was replaced by an older copy. A micro-batch never
    contains two versions of the same file.
    """

    searches: Sequence[FileSearch] = ALL_FILES
    rules: FolderRules = FolderRules()
    wanted: DataFrameFilter = lambda files_df: files_df

    def share(
        self, spark: SparkSession, share_path: str, folder: str, pace: Pace
    ) -> StreamInput:
        """Watch a directory tree without modifying it. Each poll that finds changes logs a scan.

        A file's content is read when its micro-batch runs. A file that is partially written or
        deleted by then is passed through as is, and is emitted again once it changes.
        """
        root = qualify_path(spark, share_path)
        log = ArrivalLog(spark, folder)
        bind_folder_to_source(folder, root)
        known_files = KeyedTable(spark, f"{folder}/known_files", ["drop_id"])

        def poll() -> None:
            walk_result = walk_share(spark, root, self.searches, self.rules)
            if walk_result.first_error:
                logger.error(
                    "%s could not be listed in full: %s", root, walk_result.first_error
                )
            files_df = self.wanted(walk_result.files).withColumnRenamed(
                "file_id", "drop_id"
            )
            scans = log.table.versions()
            if scans:
                known_files.upsert(
                    log.table.read(scans[-1:]).select(_VERSION_KEY), f"scan{len(scans)}"
                )
                files_df = files_df.join(known_files.read(), _VERSION_KEY, "left_anti")
            _log_file_versions(
                log, files_df.withColumn("scan_no", lit(len(scans) + 1)), pace
            )

        return StreamInput(log.stream(FILE_VERSION_SCHEMA, root), pace, poll)

    def scans(
        self, spark: SparkSession, data_dir: str, folder: str, pace: Pace
    ) -> StreamInput:
        """Stream changed files from `share_scans` by diffing each scan against the previous one."""
        log = ArrivalLog(spark, folder)

        def poll() -> None:
            scans_df = read_table(spark, data_dir, "share_scans")
            sized_df = scans_df.withColumn("size_bytes", octet_length("file_bytes"))
            listing_df = materialize(sized_df.drop("file_bytes"))
            scan_numbers = sorted(
                number
                for (number,) in listing_df.select("scan_no").distinct().collect()
            )
            included_df = listing_df.filter(
                self.rules.first_skipped(col("folder")) == 0
            )
            matched_df = self.wanted(search_catalog(included_df, self.searches))
            scan_no = col("scan_no")
            for previous_no, current_no in pairwise([None, *scan_numbers]):
                if log.table.has(tag := f"scan{current_no}"):
                    continue
                previous_df = listing_df.filter(scan_no == previous_no)
                join_keys = ["file_id", *_VERSION_KEY[1:]]
                changed_df = matched_df.filter(scan_no == current_no).join(
                    previous_df, join_keys, "left_anti"
                )
                versions_df = filter_scan_by_files(
                    sized_df.filter(scan_no == current_no), changed_df
                )
                _log_file_versions(
                    log, versions_df.withColumnRenamed("file_id", "drop_id"), pace, tag
                )

        return StreamInput(log.stream(FILE_VERSION_SCHEMA), pace, poll)


def _stream_landing_files(
    spark: SparkSession, folder: str, table: str, **options: object
) -> DataFrame:
    """Stream the Parquet files in `folder`, regardless of age, using the schema of `table`."""
    reader = spark.readStream.options(maxFileAge="1000000d", **options)
    return reader.schema(SCHEMAS[table]).parquet(folder)


def _get_added_rows(after: DataFrame, before: DataFrame, source: str) -> DataFrame:
    """Return the rows added to a rewritten file.

    Raises `ValueError` if rows were changed or removed, because a stream cannot retract them.
    """
    if not before.exceptAll(after).isEmpty():
        raise ValueError(
            f"rows of {source} that were streamed have been changed or removed"
        )
    return after.exceptAll(before)


@dataclass(frozen=True)
class TableReplay:
    """Replays a stored table as a stream. `used` selects the data; `with_arrival` adds arrival times.

    With `in_order`, rows and their `arrival` are read step by step from an `ArrivalLog`. Otherwise
    they are read with Spark's built-in Parquet source, which is faster: a directory is read in
    place, and a single file is first split into the log's files. Later runs log only new rows.
    """

    table: str
    used: DataFrameFilter
    with_arrival: DataFrameFilter
    in_order: bool = False

    def feed(
        self, spark: SparkSession, data_dir: str, folder: str, pace: Pace
    ) -> StreamInput:
        """Return the table as a stream input for the job that keeps its state in `folder`."""
        table_df = read_table(spark, data_dir, self.table)
        source = qualify_path(spark, get_table_path(data_dir, self.table))
        bind_folder_to_source(folder, source)

        def create_file_input(
            files_df: DataFrame, path: str, **options: object
        ) -> StreamInput:
            max_bytes = min(
                pace.batch_bytes, get_table_bytes(files_df) // pace.batches + 1
            )
            landing_df = _stream_landing_files(
                spark, path, self.table, maxBytesPerTrigger=max_bytes, **options
            )
            return StreamInput(self.used(landing_df), pace)

        if not self.in_order and not is_file(source):
            return create_file_input(table_df, source)
        log = ArrivalLog(spark, folder)
        selected_df = self.used(table_df)

        def append_to_log(df: DataFrame, tag: str) -> None:
            if not log.table.has(tag):
                var_length_cols = (
                    name for name, dtype in df.dtypes if dtype in ("string", "binary")
                )
                row_bytes = sum(
                    (zeroifnull(octet_length(name)) for name in var_length_cols), lit(8)
                )
                order_by = ["arrival", xxhash64(*df.columns)]
                _log_ordered_rows(
                    log, self.with_arrival(df), order_by, F.sum(row_bytes), pace, tag
                )

        def poll() -> None:
            if not is_file(source):
                landing_df = self.used(_stream_landing_files(spark, source, self.table))
                start_stream(
                    landing_df, log.table.location, append_to_log
                ).awaitTermination()
            elif not log.table.has(version := get_file_version(source)):
                current_df = self.used(read_table(spark, data_dir, self.table))
                logged_df = log.table.read()
                new_df = (
                    _get_added_rows(
                        current_df, logged_df.select(selected_df.columns), source
                    )
                    if logged_df
                    else current_df
                )
                append_to_log(new_df, version)

        if self.in_order:
            return StreamInput(
                log.stream(self.with_arrival(selected_df).schema), pace, poll
            )
        poll()
        return create_file_input(
            log.table.read(), log.table.glob(), recursiveFileLookup=True
        )
