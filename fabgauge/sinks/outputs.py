"""Sinks for the loader's two formats: one XML document per record, or CSV files with manifests."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    lit,
    when,
    xxhash64,
)

from fabgauge.execution import broadcast_if_small, materialize, observe_metrics, run
from fabgauge.functions.columns import ColumnOrName, to_column
from fabgauge.functions.names import (
    MANIFEST_KEYS,
    batch_name,
    fit_name,
    to_bucketed_path,
    stem,
    with_suffix,
)
from fabgauge.functions.text import ascii_upper
from fabgauge.functions.times import timestamp_ntz_literal
from fabgauge.operators.records import LEADING_COLUMNS
from fabgauge.operators.reduce import join_group_summary, summarize_batches
from fabgauge.session import qualify_path
from fabgauge.settings import NOT_AVAILABLE, UNKNOWN_PART, Destination, Station
from fabgauge.sinks.csv import CsvLayout, write_csv_batch
from fabgauge.sinks.files import (
    FilePartitioning,
    WritePolicy,
    write_documents,
    written_documents,
)
from fabgauge.sinks.outbox import PublishBatch
from fabgauge.sinks.xml import Header, manifest_xml

DOCUMENTS_DIR = "documents"
BATCHES_DIR = "batches"
MANIFESTS_DIR = "manifests"
DRAFTS_DIR = "_drafts"

FILES_PER_TASK = 50_000
# Hot-key threshold: up to this many rows sharing a name are only a small fraction of one task.
CROWDED_NAME_ROWS = FILES_PER_TASK // 50


def assign_unique_file_names(
    df: DataFrame,
    suffix: ColumnOrName,
    existing_names_df: DataFrame | None = None,
    most_files: int | None = None,
) -> DataFrame:
    """Add `name_count` and a `file_name` that differs from `base_name` only on a collision.

    `suffix` must be unique per row. Base names in `existing_names_df` also count as collisions.
    Rows are shuffled by name; with `most_files`, the same shuffle partitions them for writing.
    """
    joined_df = join_group_summary(
        df, _find_hot_or_existing_names(df, existing_names_df), ["base_name"], "left"
    )
    # Suffix known collisions before the shuffle, which salts hot keys across all tasks.
    is_known_collision = isnotnull("name_count")
    salted_name = when(is_known_collision, with_suffix("base_name", suffix)).otherwise(
        col("base_name")
    )
    files_df = joined_df.withColumn("file_name", salted_name)
    if most_files is not None:
        files_df = _repartition_by_file_count(files_df, most_files)
    # Names share a common prefix and are slow to sort, so the window sorts by their hash first.
    name_count = count("*").over(
        Window.partitionBy(xxhash64("file_name"), "file_name", is_known_collision)
    )
    is_new_collision = ~is_known_collision & (col("_alike") > 1)
    unique_name = when(is_new_collision, with_suffix("file_name", suffix)).otherwise(
        col("file_name")
    )
    return (
        files_df.withColumn("_alike", name_count)
        .withColumns(
            {"name_count": coalesce("name_count", "_alike"), "file_name": unique_name}
        )
        .drop("_alike")
    )


def _find_hot_or_existing_names(
    df: DataFrame, existing_names_df: DataFrame | None
) -> DataFrame:
    """Return `name_count` for the base names in `df` that are hot keys or already exist."""
    names_df = df.selectExpr("base_name", "1 AS own")
    if existing_names_df is not None:
        names_df = names_df.union(existing_names_df.selectExpr("base_name", "0 AS own"))
    counts_df = names_df.groupBy("base_name").agg(
        count("*").alias("name_count"), F.sum("own").alias("own")
    )
    collisions_df = counts_df.filter(
        f"own > {CROWDED_NAME_ROWS} OR (own > 0 AND own < name_count)"
    )
    return broadcast_if_small(materialize(collisions_df.drop("own")))


def _repartition_by_file_count(files_df: DataFrame, most_files: int) -> DataFrame:
    """Size partitions by file count, since creating files costs far more than row size suggests."""
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    return files_df.repartition(
        max(parallelism, most_files // FILES_PER_TASK), "file_name"
    )


@dataclass(frozen=True)
class XmlDocumentSink:
    """Writes one XML file per record, named from its header.

    Unless the destination sets `xml_dir`, each batch gets its own subfolder of the job folder.
    """

    header: Header
    body: Column
    destination: Destination = Destination()

    def deliver(self, batch: PublishBatch) -> None:
        if not batch.size:
            return
        base_name = self.header.file_name().alias("base_name")
        start_time = to_column(self.header.start)
        existing_df = batch.earlier()
        if existing_df is not None:
            # File names include the record's timestamp, so older history can be pruned from the scan.
            (min_time,) = batch.records.agg(F.min(start_time)).first()
            existing_df = existing_df.filter(
                start_time >= timestamp_ntz_literal(min_time.replace(microsecond=0))
            ).select(base_name)
        files_df = assign_unique_file_names(
            batch.records.select("*", base_name), "record_id", existing_df, batch.size
        )
        folder = (
            self.destination.xml_dir or f"{batch.folder}/{DOCUMENTS_DIR}/{batch.label}"
        )
        subfolders = self.destination.subfolders
        write_documents(files_df, fit_name("file_name"), self.body, folder, subfolders)


def resolve_batch_folders(
    spark: SparkSession, job_folder: str, destination: Destination
) -> Destination:
    """Return the destination with default folders filled in and paths qualified for manifests."""
    return Destination(
        qualify_path(spark, destination.csv_dir or f"{job_folder}/{BATCHES_DIR}"),
        qualify_path(spark, destination.xml_dir or f"{job_folder}/{MANIFESTS_DIR}"),
        destination.subfolders,
        qualify_path(spark, destination.draft_dir or f"{job_folder}/{DRAFTS_DIR}"),
    )


@dataclass(frozen=True)
class ManifestConfig:
    """Configuration for the XML manifest that accompanies each CSV file.

    A manifest covers the range of its records' `time` column, which defaults to the run time.
    `serial` and `operator` name columns read from the file's first record; without `serial`, the
    CSV file's stem is used. `table` is an expression over the file's partition keys.
    """

    station: Station
    time: str = "as_of"
    serial: str | None = None
    operator: str | None = None
    part: str = UNKNOWN_PART
    table: ColumnOrName = "operation_name"
    result: str = "Passed"
    step_status: str = "Passed"

    @property
    def needs_records(self) -> bool:
        """Whether the manifest needs record values beyond the partition keys and the run time."""
        return bool(self.time != "as_of" or self.serial or self.operator)

    def summarize(self, records_df: DataFrame, split: FilePartitioning) -> DataFrame:
        """Aggregate to one row per CSV file with its keys, `file_name` and manifest fields."""
        source_cols = {"serial_no": self.serial, "operator_code": self.operator}
        first_value_cols = {
            name: source for name, source in source_cols.items() if source
        }
        summary_df = summarize_batches(
            records_df, split.keys, self.time, split.order, first_value_cols
        )
        return self._completed(
            summary_df.withColumn("file_name", to_column(split.name))
        )

    def from_receipts(self, receipts_df: DataFrame) -> DataFrame:
        """Build summaries from write receipts, avoiding a rescan when `needs_records` is false."""
        time_range_cols = dict.fromkeys(["first_time", "last_time"], col(self.time))
        return self._completed(receipts_df.withColumns(time_range_cols))

    def _completed(self, summary_df: DataFrame) -> DataFrame:
        operator_col = "operator_code" if self.operator else lit(None)
        return summary_df.withColumns(
            {
                "serial_no": col("serial_no") if self.serial else stem("file_name"),
                "operator_code": coalesce(operator_col, lit(NOT_AVAILABLE)),
                "table_item": concat(lit("tbl_"), ascii_upper(self.table)),
            }
        )

    def body(self, destination: Destination) -> Column:
        """Return an expression that renders the manifest XML for a summary row."""
        header = Header(
            self.station,
            part=lit(self.part),
            lot=lit(""),
            start="first_time",
            end="last_time",
        )
        csv_path = concat(
            lit(f"{destination.csv_dir}/".removeprefix("file:")), "file_name"
        )
        return manifest_xml(
            header, col("table_item"), csv_path, self.result, self.step_status
        )

    def rendered(
        self, summary_df: DataFrame, destination: Destination, date: ColumnOrName
    ) -> DataFrame:
        """Add each manifest's `body`, and a `name` derived from the CSV file name and `date`."""
        header = Header(
            self.station, part=lit(self.part), serial=stem("file_name"), start=date
        )
        return (
            summary_df.withColumn("name", header.file_name(MANIFEST_KEYS))
            .withColumns({"name": fit_name("name"), "body": self.body(destination)})
            .withColumn("name", to_bucketed_path("name", destination.subfolders))
        )

    def written(
        self,
        summary_df: DataFrame,
        destination: Destination,
        date: ColumnOrName = "first_time",
    ) -> DataFrame:
        """Lazily write a manifest for each CSV file that has no `error`.

        Returns `operation_name`, `manifest_path`, and the `error` from either the CSV write or the
        manifest write.
        """
        manifests_df = (
            self.rendered(summary_df, destination, date)
            .select("operation_name", "error", "body", "name")
            .withColumn("manifest_path", concat(lit(f"{destination.xml_dir}/"), "name"))
        )
        policy = WritePolicy(keep_going=True, draft_dir=destination.draft_dir)
        return written_documents(manifests_df, destination.xml_dir, policy)

    def write(
        self,
        summary_df: DataFrame,
        destination: Destination,
        date: ColumnOrName = "first_time",
    ) -> None:
        """Write as many manifests as possible, then raise if any CSV or manifest write failed."""
        results_df, observation = observe_metrics(
            self.written(summary_df, destination, date), error=F.min("error")
        )
        run(results_df)
        if error := observation.get["error"]:
            raise OSError(f"a batch could not be published: {error}")


def get_leading_columns(station: Station) -> dict[str, ColumnOrName]:
    """Return the default mapping for the leading CSV columns required by the loader."""
    record_cols = ["serial_no", "part_number", "start_time", "operation_name"]
    return dict(
        zip(LEADING_COLUMNS, [*record_cols, lit(station.name), lit(station.site)])
    )


@dataclass(frozen=True)
class CsvBatchSink:
    """Writes one CSV file per operation and `per` key, then a manifest for each file.

    A failed write does not block other files.
    `details` lists extra columns that are constant within a file and may be used in its header.
    """

    manifests: ManifestConfig
    layout: CsvLayout
    order: Sequence[str]
    per: Sequence[str] = ()
    destination: Destination = Destination()
    details: Sequence[str] = ()

    def deliver(self, batch: PublishBatch) -> None:
        if batch.size:
            self.manifests.write(*self._write_batches(batch))

    def write(self, batch: PublishBatch) -> DataFrame:
        """Write the files and return one row per CSV file with its `manifest_path` or `error`."""
        return materialize(self.manifests.written(*self._write_batches(batch)))

    def _write_batches(self, batch: PublishBatch) -> tuple[DataFrame, Destination]:
        records_df = batch.records
        keys = ["operation_name", *self.per]
        destination = resolve_batch_folders(
            records_df.sparkSession, batch.folder, self.destination
        )
        file_name = to_bucketed_path(
            batch_name(*keys, lit(batch.label)), destination.subfolders
        )
        partitioning = FilePartitioning(
            [*keys, *self.details, "as_of"], file_name, self.order
        )
        policy = WritePolicy(keep_going=True, draft_dir=destination.draft_dir)
        receipts_df = write_csv_batch(
            records_df, partitioning, self.layout, destination.csv_dir, policy=policy
        )
        if not self.manifests.needs_records:
            return self.manifests.from_receipts(receipts_df), destination
        write_status_df = receipts_df.select("file_name", "error")
        summary_df = self.manifests.summarize(records_df, partitioning).join(
            write_status_df, "file_name"
        )
        if self.per and batch.size > FILES_PER_TASK:
            summary_df = _repartition_by_file_count(summary_df, batch.size)
        return summary_df, destination
