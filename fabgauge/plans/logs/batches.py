"""Incrementally maintain one CSV per operation and day.

A run processes new saves and the lots whose part number has changed since the last run. Two
indexes map those rows and serials to their batches. Only the affected batches are read, compared
and stored again, and only the files whose bytes change are written.

The new batch content is committed before any file is modified. Files, manifests and indexes are
all derived from it, so the next run completes an interrupted run before processing new data.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    sha2,
    struct,
    to_date,
    when,
    xxhash64,
)

from fabgauge.execution import (
    broadcast_if_small,
    materialize,
    create_empty_df,
    observe_metrics,
    run_concurrently,
)
from fabgauge.functions.names import batch_name, to_bucketed_path
from fabgauge.functions.text import trim
from fabgauge.operators.enrich import LotPolicy, prune_lots_to_batch
from fabgauge.operators.reduce import join_group_summary, union_batches
from fabgauge.plans.logs.rows import ROW_KEY, current_rows, with_typed_columns
from fabgauge.settings import Destination, Station
from fabgauge.sinks.audit import INTACT, file_state, add_file_checksums
from fabgauge.sinks.csv import CsvLayout, write_csv_batch
from fabgauge.sinks.files import (
    CREATED,
    REWRITTEN,
    UNTOUCHED,
    FilePartitioning,
    WritePolicy,
    write_documents,
)
from fabgauge.sinks.outputs import ManifestConfig, resolve_batch_folders
from fabgauge.sinks.shards import ShardedTable
from fabgauge.sinks.tables import KeyedTable, TableVersion, VersionedTable

BATCH_KEY = ["operation_name", "batch_day"]
CHANGE_TYPES = ("added", "corrected", "withdrawn")
EMPTIED = "emptied"
ROWS_PER_TASK = 2_000_000

# The loader's CSV headers, in order, mapped to their source columns.
CSV_COLUMNS = {
    "Serial_Number": "serial_no",
    "Part_Number": "part_number",
    "Start_Date_Time": "start_time",
    "Operation": "operation_name",
    "Operator": "operator_code",
    "Result": "result_text",
    "Judgement": "verdict",
}

_SAVE_KEY = ["file_id", "saved_at"]
_ROW_LOCATION_COLUMNS = [*ROW_KEY, "saved_at", *BATCH_KEY]
_ROW_COLUMNS = [
    *_ROW_LOCATION_COLUMNS,
    "serial_no",
    "start_time",
    "operator_code",
    "result_text",
    "verdict",
]
_CHECKSUM_COLUMNS = ["line_count", "byte_count", "sha256"]
_PUBLISHED_SCHEMA = "operation_name string, batch_day date, line_count bigint, byte_count bigint, sha256 string"


def _assign_batches(saves: DataFrame) -> DataFrame:
    """Return each row's latest version, with `batch_day` set if it has a result, serial and time."""
    is_complete = isnotnull("result_value") & isnotnull("serial_no")
    batch_day = when(is_complete, to_date("start_time"))
    typed_rows = with_typed_columns(current_rows(saves))
    return typed_rows.withColumns(
        {"result_text": trim("result_text"), "batch_day": batch_day}
    ).select(_ROW_COLUMNS)


def _with_part_number(rows: DataFrame, parts: DataFrame) -> DataFrame:
    """Add `part_number`, which is non-null only for publishable records."""
    joined = rows.join(parts, "serial_no", "left")
    return joined.withColumn(
        "part_number", expr("if(batch_day IS NULL, NULL, part_number)")
    )


class _BatchStateStore:
    """Stored batch contents, and the indexes that map a change to the batches it affects.

    Each version of `contents` holds all rows of the batches that one run affected, partitioned by
    day, each with its `change`. Rows without a matching lot are kept, since it may arrive later.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.contents = VersionedTable(spark, f"{folder}/contents")
        self.index = KeyedTable(spark, f"{folder}/index", BATCH_KEY)
        self.saves = KeyedTable(spark, f"{folder}/saves", _SAVE_KEY)
        self.parts = VersionedTable(spark, f"{folder}/parts")
        self.places = ShardedTable(
            spark, f"{folder}/places", "file_id", combine=current_rows
        )
        self.serials = ShardedTable(
            spark, f"{folder}/serials", "serial_no", combine=lambda df: df.distinct()
        )

    def parts_in_force(self, lots: DataFrame) -> TableVersion:
        """Return the snapshot version of the real parts, writing one if the checksum has changed."""
        parts = lots.filter(LotPolicy.REAL_PART.is_met()).select(
            "serial_no", "part_number"
        )
        checksum = F.sum(xxhash64(*parts.columns).cast("decimal(28,0)")).cast("string")
        latest = self.parts.latest()
        if latest and latest.metrics["checksum"] == parts.agg(checksum).first()[0]:
            return latest
        return self.parts.append(parts, snapshot=True, metrics={"checksum": checksum})

    def read_parts(self, version_number: int) -> DataFrame:
        snapshot = next(
            version
            for version in self.parts.newest_first()
            if version.number == version_number
        )
        return self.parts.read([snapshot]).drop("version")

    def newer_rows(self, rows: DataFrame) -> DataFrame:
        """Filter materialized `rows` to new or updated ones, with the previous batch key in `left`."""
        stored = current_rows(self.places.about(rows)).withColumnRenamed(
            "saved_at", "was"
        )
        previous = stored.select(*ROW_KEY, "was", struct(*BATCH_KEY).alias("left"))
        return rows.join(previous, list(ROW_KEY), "left").filter(
            "was IS NULL OR saved_at > was"
        )

    def batches_of_edited_lots(self, before: int, after: int) -> DataFrame:
        previous_parts = self.read_parts(before).toDF("serial_no", "was")
        changed_parts = self.read_parts(after).join(previous_parts, "serial_no", "full")
        changed_parts = materialize(changed_parts.filter("NOT part_number <=> was"))
        return self.serials.about(changed_parts).select(BATCH_KEY)

    def rows_of(self, batches: DataFrame) -> DataFrame:
        """Return the stored rows of `batches`, listing and reading only their day partitions."""
        batch_versions = self.index.read().join(batches, BATCH_KEY, "left_semi")
        batch_versions = materialize(
            batch_versions.selectExpr(*BATCH_KEY, "stored_in AS version")
        )
        partitions = (
            batch_versions.selectExpr("version", "string(batch_day)")
            .distinct()
            .collect()
        )
        stored = self.contents.read_partitions("batch_day", partitions)
        if stored is None:
            return create_empty_df(
                batches.sparkSession, self.contents.latest().layout()
            )
        batch_rows = stored.join(
            broadcast_if_small(batch_versions), batch_versions.columns, "left_semi"
        )
        return batch_rows.filter("saved_at IS NOT NULL")


class DailyBatches:
    """Maintains one CSV of current records, and its manifest, per operation and day."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        station: Station,
        destination: Destination,
        append_in_place: bool = False,
    ):
        self.spark = spark
        self.history = _BatchStateStore(spark, folder)
        self.folders = resolve_batch_folders(spark, folder, destination)
        self.manifests = ManifestConfig(
            station, "start_time", "serial_no", "operator_code"
        )
        # Manifests are named by batch day, so a new one overwrites the file's previous manifest.
        self._manifest_date = col("batch_day").cast("timestamp_ntz")
        self._layout = CsvLayout(CSV_COLUMNS)
        file_name = to_bucketed_path(batch_name(*BATCH_KEY), destination.subfolders)
        self._split = FilePartitioning(BATCH_KEY, file_name, ROW_KEY)
        self._write_csv = partial(
            write_csv_batch,
            split=self._split,
            layout=self._layout,
            folder=self.folders.csv_dir,
            policy=WritePolicy(True, append_in_place, self.folders.draft_dir),
        )

    def is_new(self) -> bool:
        """Return True if no run has committed any content yet."""
        return self.history.contents.latest() is None

    def update(self, saves: DataFrame, lots: DataFrame) -> DataFrame:
        """Apply rows of `measurement_rows` and the current lots, and return every batch.

        `saves` may be an increment or the full history. Already processed saves are skipped, an
        older save never overwrites a newer one, and omitting a save deletes nothing.
        Each batch has its summary, its file's write result, and this run's `upkeep_action` and
        count for each of `CHANGE_TYPES`. An empty batch is returned only by the run that empties it.
        """
        recovered_version = self._finish()
        save_stats = count("*").alias("rows"), F.sum(F.hash("row_no")).alias("checksum")
        new_saves = saves.groupBy(_SAVE_KEY).agg(*save_stats)
        if processed_saves := self.history.saves.read():
            new_saves = materialize(
                new_saves.join(processed_saves, new_saves.columns, "left_anti")
            )
            saves = saves.join(broadcast_if_small(new_saves), _SAVE_KEY, "left_semi")
        content = self._stage(
            _assign_batches(saves), self.history.parts_in_force(lots).number
        )
        mark_processed = partial(self.history.saves.upsert, new_saves)
        staged_version, _ = run_concurrently(
            self.spark, partial(self._finish, content), mark_processed
        )

        in_run = col("stored_in").eqNullSafe(staged_version or recovered_version)
        defaults = {"upkeep_action": UNTOUCHED} | {
            f"{change}_count": 0 for change in CHANGE_TYPES
        }
        report_cols = {
            name: when(in_run, col(name)).otherwise(default)
            for name, default in defaults.items()
        }
        batches = self.history.index.read().withColumns(report_cols)
        return batches.filter(
            (col("record_count") > 0) | (col("upkeep_action") == EMPTIED)
        )

    def audit(self, restore: bool = False) -> DataFrame:
        """Return every non-empty batch with its `csv_state` and `manifest_state` before any restore.

        `csv` holds the observed size and checksum. With `restore`, files that are not intact are
        rebuilt from the stored rows, and `restored` indicates whether both then pass verification.
        A failed write does not block the other files. An interrupted update is completed first.
        """
        if self.is_new():
            raise ValueError("nothing has been published that could be audited")
        self._finish()
        audited = self._inspect(self.history.index.read().filter("record_count > 0"))
        is_intact = (col("csv_state") == INTACT) & (col("manifest_state") == INTACT)
        damaged = audited.filter(~is_intact)
        if not restore or damaged.isEmpty():
            return audited.withColumn("restored", lit(False))
        self._restore(damaged)
        restore_results = self._inspect(damaged).select(
            *BATCH_KEY, is_intact.alias("restored")
        )
        return audited.join(restore_results, BATCH_KEY, "left").fillna(
            {"restored": False}
        )

    def _inspect(self, entries: DataFrame) -> DataFrame:
        """Verify the CSV and manifest checksums of each index entry, and add each file's state."""
        rendered = self.manifests.rendered(entries, self.folders, self._manifest_date)
        expected = rendered.withColumn("manifest_sha256", sha2("body", 256)).drop(
            "body"
        )
        csv = (self.folders.csv_dir, "file_name")
        manifest = (self.folders.xml_dir, "name")
        state_cols = {
            "csv_state": file_state("csv", "sha256"),
            "manifest_state": file_state("manifest", "manifest_sha256"),
        }
        return add_file_checksums(expected, csv=csv, manifest=manifest).withColumns(
            state_cols
        )

    def _restore(self, damaged: DataFrame) -> None:
        """Rewrite the damaged CSV files, then the manifest of every damaged batch that has a CSV."""
        csv_damaged = damaged.filter(col("csv_state") != INTACT).select(BATCH_KEY)
        write_results = self._write_csv(
            self.history.rows_of(csv_damaged).filter("part_number IS NOT NULL")
        )
        manifest_entries = damaged.join(
            write_results.select(*BATCH_KEY, "error"), BATCH_KEY, "left"
        )
        materialize(
            self.manifests.written(manifest_entries, self.folders, self._manifest_date)
        )

    def _stage(self, rows: DataFrame, parts_version: int) -> DataFrame | None:
        """Commit and return the new content of the batches affected by `rows` or changed parts."""
        store = self.history
        last_run = self.history.contents.latest()
        if last_run is None:
            change = when(isnotnull("part_number"), "added")
            content = _with_part_number(rows, store.read_parts(parts_version))
            content = content.withColumns({"is_news": lit(True), "change": change})
        else:
            updates = materialize(store.newer_rows(materialize(rows)))
            affected_batches = [updates.select(BATCH_KEY), updates.select("left.*")]
            if parts_version != last_run.metrics["parts"]:
                affected_batches.append(
                    store.batches_of_edited_lots(
                        last_run.metrics["parts"], parts_version
                    )
                )
            elif updates.isEmpty():
                return None
            before = materialize(store.rows_of(union_batches(affected_batches)))
            content = self._revised(before, updates, store.read_parts(parts_version))
        content, observation = observe_metrics(content, rows=count("*"))
        content = materialize(content)
        # Little data can produce many files here, so fix the partition count to prevent coalescing.
        num_partitions = max(
            self.spark.sparkContext.defaultParallelism,
            observation.get["rows"] // ROWS_PER_TASK,
        )
        partitioned = content.repartitionByRange(
            num_partitions, "batch_day", "operation_name", *ROW_KEY
        )
        store.contents.append(
            partitioned, partition_by=["batch_day"], metrics={"parts": parts_version}
        )
        return content

    def _revised(
        self, before: DataFrame, updates: DataFrame, parts: DataFrame
    ) -> DataFrame:
        """Apply `updates` to the batches' rows. A record that left its batch becomes a tombstone."""
        retained = before.join(updates, list(ROW_KEY), "left_anti").selectExpr(
            *_ROW_COLUMNS, "false AS is_news"
        )
        after = materialize(
            retained.union(updates.selectExpr(*_ROW_COLUMNS, "true AS is_news"))
        )
        csv_line = self._layout.line(before)
        join_key = [*BATCH_KEY, *ROW_KEY]
        published = before.filter("part_number IS NOT NULL").select(
            *join_key, csv_line.alias("line")
        )
        is_record = isnotnull("part_number")
        change = (
            when(isnull("line"), when(is_record, "added"))
            .when(~is_record, "withdrawn")
            .when(csv_line != col("line"), "corrected")
        )
        joined = _with_part_number(after, prune_lots_to_batch(after, parts)).join(
            published, join_key, "full"
        )
        return joined.withColumn("change", change).drop("line")

    def _finish(self, content: DataFrame | None = None) -> int | None:
        """Apply pending staged content to files and indexes. Return its version number, or None."""
        store = self.history
        run = self.history.contents.latest()
        if run is None or store.index.has(tag := f"run{run.number}"):
            return None
        content = content or materialize(store.contents.read([run]))
        updates = content.filter("is_news")
        has_batch = isnotnull("batch_day")
        serials = updates.filter(has_batch).select("serial_no", *BATCH_KEY).distinct()
        entries, *_ = run_concurrently(
            self.spark,
            partial(self._publish, content.filter(has_batch)),
            partial(store.places.add, updates.select(_ROW_LOCATION_COLUMNS), tag),
            partial(store.serials.add, serials, tag),
        )
        store.index.upsert(
            entries.withColumn("stored_in", lit(run.number).cast("long")), tag
        )
        return run.number

    def _publish(self, content: DataFrame) -> DataFrame:
        """Write the changed files, then their manifests, and return the batches' index entries."""
        records = content.filter("part_number IS NOT NULL")
        plan = self._plan(content)
        write_results = self._write(records, plan.filter("is_changed AND has_records"))
        written = write_results.select(
            *BATCH_KEY, "action", "error", struct(*_CHECKSUM_COLUMNS).alias("now")
        )
        had_records = isnotnull("sha256")
        action = (
            when(~col("has_records"), when(had_records, EMPTIED))
            .when(~had_records, CREATED)
            .otherwise(coalesce("action", lit(UNTOUCHED)))
        )
        checksum_cols = {
            c: when(col("has_records"), coalesce(f"now.{c}", c))
            for c in _CHECKSUM_COLUMNS
        }
        entries = materialize(
            plan.join(self.manifests.summarize(records, self._split), BATCH_KEY, "left")
            .join(written, BATCH_KEY, "left")
            .withColumns(
                {
                    "upkeep_action": action,
                    "file_name": self._split.name,
                    **checksum_cols,
                }
            )
            .fillna({"record_count": 0})
            .drop("action", "now", "continues", "is_changed", "has_records")
        )
        emptied = entries.filter(col("upkeep_action") == EMPTIED)
        write_documents(
            emptied, "file_name", self._layout.preamble(), self.folders.csv_dir
        )
        manifest_entries = entries.filter(
            ~col("upkeep_action").isin(EMPTIED, UNTOUCHED)
        )
        self.manifests.write(manifest_entries, self.folders, self._manifest_date)
        return entries.drop("error")

    def _plan(self, content: DataFrame) -> DataFrame:
        """Return each batch's change counts, previous checksums and append-only flag (`continues`)."""
        change = col("change")
        row_key = struct(*ROW_KEY)
        is_unchanged = isnotnull("part_number") & change.isNull()
        is_added = change == "added"
        added_at_end = F.min(when(is_added, row_key)) > F.max(
            when(is_unchanged, row_key)
        )
        batch_stats = content.groupBy(BATCH_KEY).agg(
            *(count_if(change == name).alias(f"{name}_count") for name in CHANGE_TYPES),
            (count(change) > 0).alias("is_changed"),
            (count("part_number") > 0).alias("has_records"),
            (added_at_end & bool_and(is_added)).eqNullSafe(True).alias("continues"),
        )
        published = self.history.index.read() or create_empty_df(
            self.spark, _PUBLISHED_SCHEMA
        )
        return materialize(
            batch_stats.join(
                published.select(*BATCH_KEY, *_CHECKSUM_COLUMNS), BATCH_KEY, "left"
            )
        )

    def _write(self, records: DataFrame, changed_batches: DataFrame) -> DataFrame:
        """Write the changed files and return the results. Missing or hand-edited ones are rebuilt."""
        if self.history.index.storage.latest() is None:
            return self._write_csv(records)
        append_flags = broadcast_if_small(
            changed_batches.select(*BATCH_KEY, "continues")
        )
        to_write = join_group_summary(records, append_flags, BATCH_KEY).filter(
            "NOT continues OR change = 'added'"
        )
        previous_files = changed_batches.filter("sha256 IS NOT NULL").withColumn(
            "file_name", self._split.name
        )
        write_results = self._write_csv(to_write, earlier=previous_files)
        failed = write_results.filter("error IS NOT NULL")
        if failed.isEmpty():
            return write_results
        retry_results = self._write_csv(records.join(failed, BATCH_KEY, "left_semi"))
        return write_results.filter("error IS NULL").union(
            retry_results.withColumn("action", lit(REWRITTEN))
        )
