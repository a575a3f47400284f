"""Write files with exact names and contents from the executors to a shared folder.

Spark's built-in writers generate their own file names; these are for consumers that require
specific ones. Content is deterministic and committed by rename, so task retries are idempotent.
"""

import hashlib
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fabgauge.execution import materialize, run
from fabgauge.filesystem import BulkFolder, Folder, staging_folder
from fabgauge.functions.columns import ColumnOrName, to_column
from fabgauge.functions.names import to_bucketed_path
from fabgauge.session import qualify_path, get_shared_folder

COPY_CHUNK_BYTES = 8 * 2**20
SEGMENT_SCHEMA = (
    "start bigint, length bigint, line_count bigint, part bigint, staged string"
)
RECEIPT_SCHEMA = (
    "file_name string, line_count bigint, byte_count bigint, sha256 string, action string,"
    " error string"
)
CREATED = "created"
UNTOUCHED = "untouched"
APPENDED = "appended"
REWRITTEN = "rewritten"

RecordBatches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class FilePartitioning:
    """Partitions rows into files by `keys`, sorted by `order`. `name` is derived from the keys."""

    keys: Sequence[str]
    name: ColumnOrName
    order: Sequence[str]


@dataclass(frozen=True)
class WritePolicy:
    """Options that control how output files are written.

    With `keep_going`, a failed write is recorded in that file's receipt and does not abort other
    files. `append_in_place` avoids copying a file's existing bytes on append, but a reader that
    does not wait for the manifest may see a partial line.
    """

    keep_going: bool = False
    append_in_place: bool = False
    draft_dir: str | None = None


def written_documents(
    files_df: DataFrame, location: str, policy: WritePolicy
) -> DataFrame:
    """Lazily write each row's `body` to the file `name`, skipping rows that have an `error`.

    The result drops `name` and `body`, and reports failed writes in `error`.
    """

    def write_partition(batches: RecordBatches) -> RecordBatches:
        with BulkFolder(location, policy.draft_dir) as target:
            for batch in batches:
                names, bodies, errors = (
                    batch.select(["name", "body", "error"]).to_pydict().values()
                )
                for i in (i for i, error in enumerate(errors) if error is None):
                    try:
                        target.write(names[i], bodies[i])
                    except OSError as exc:
                        if not policy.keep_going:
                            raise
                        errors[i] = str(exc)
                passthrough = batch.drop_columns(["name", "body", "error"])
                yield passthrough.append_column("error", pa.array(errors, pa.string()))

    passthrough_fields = [
        field
        for field in files_df.schema
        if field.name not in ("name", "body", "error")
    ]
    encoded_df = files_df.withColumn("body", col("body").cast("binary"))
    return encoded_df.mapInArrow(
        write_partition, StructType(passthrough_fields).add("error", "string")
    )


def write_documents(
    df: DataFrame,
    name: ColumnOrName,
    body: ColumnOrName,
    folder: str,
    subfolders: int = 1,
) -> None:
    """Write one UTF-8 file per row, bucketed into `subfolders`. Existing files are overwritten."""
    location = qualify_path(df.sparkSession, folder)
    files_df = df.select(to_column(name).alias("name"), to_column(body).alias("body"))
    write_cols = {
        "name": to_bucketed_path("name", subfolders),
        "error": lit(None).cast("string"),
    }
    run(written_documents(files_df.withColumns(write_cols), location, WritePolicy()))


def _stage_segments(
    batches: RecordBatches, keys: list[str], staging: str
) -> RecordBatches:
    """Write a sorted partition to one staging file and yield each output file's byte ranges."""
    partition_id = TaskContext.get().partitionId()
    staged_name = uuid.uuid4().hex
    with Folder(staging).writer(staged_name) as target:
        for batch in batches:
            lengths = pc.binary_length(batch["line"]).cast(pa.int64())
            offsets = pc.subtract(
                pc.cumulative_sum(lengths, start=target.tell()), lengths
            )
            target.write(b"".join(batch["line"].to_numpy(zero_copy_only=False)))
            line_ranges = pa.table(
                {key: batch[key] for key in keys} | {"at": offsets, "size": lengths}
            )
            aggregations = [("at", "min"), ("size", "sum"), ("size", "count")]
            file_ranges = line_ranges.group_by(keys, use_threads=False).aggregate(
                aggregations
            )
            segments = {key: file_ranges[key] for key in keys} | {
                "start": file_ranges["at_min"],
                "length": file_ranges["size_sum"],
                "line_count": file_ranges["size_count"],
                "part": pa.repeat(partition_id, len(file_ranges)),
                "staged": pa.repeat(staged_name, len(file_ranges)),
            }
            yield from pa.table(segments).to_batches()


def _read_range(folder: Folder, name: str, start: int, length: int) -> Iterator[bytes]:
    with folder.open(name) as source:
        for offset in range(0, length, COPY_CHUNK_BYTES):
            yield source.read_at(min(COPY_CHUNK_BYTES, length - offset), start + offset)


def _slice_chunks(chunks: Iterable[bytes], start: int, stop: int) -> Iterator[bytes]:
    offset = 0
    for chunk in chunks:
        yield chunk[max(start - offset, 0) : stop - offset]
        if (offset := offset + len(chunk)) >= stop:
            return


@dataclass(frozen=True)
class _StagedFile:
    """An output file: `preamble` (or existing bytes, when appending), then staged `segments`."""

    name: str
    preamble: bytes
    earlier: dict | None
    segments: list[dict]
    staging: Folder
    target: Folder

    @property
    def continues(self) -> bool:
        return bool(self.earlier and self.earlier["continues"])

    def total(self, segment_field: str, receipt_field: str, preamble_count: int) -> int:
        initial = self.earlier[receipt_field] if self.continues else preamble_count
        return initial + sum(segment[segment_field] for segment in self.segments)

    def published(self) -> Iterator[bytes]:
        return _read_range(self.target, self.name, 0, self.earlier["byte_count"])

    def content(self) -> Iterator[bytes]:
        yield from self.published() if self.continues else [self.preamble]
        for segment in self.segments:
            yield from _read_range(
                self.staging, segment["staged"], segment["start"], segment["length"]
            )

    def starts_as_earlier(self, chunks: Iterable[bytes]) -> bool:
        digest = hashlib.sha256()
        for chunk in _slice_chunks(chunks, 0, self.earlier["byte_count"]):
            digest.update(chunk)
        return digest.hexdigest() == self.earlier["sha256"]

    def action(self, size: int) -> str:
        if self.earlier is None:
            return CREATED
        if not self.continues and not self.starts_as_earlier(self.content()):
            return REWRITTEN
        if size == self.earlier["byte_count"]:
            return UNTOUCHED
        if not self.starts_as_earlier(self.published()):
            raise OSError(f"{self.name} was changed since it was published")
        return APPENDED

    def write(self, in_place: bool) -> dict:
        size = self.total("length", "byte_count", len(self.preamble))
        digest = hashlib.sha256()
        action = self.action(size)
        line_count = self.total("line_count", "line_count", 0)
        receipt = {"line_count": line_count, "byte_count": size, "action": action}
        if action == UNTOUCHED:
            return receipt | {"sha256": self.earlier["sha256"]}

        def read_and_hash() -> Iterator[bytes]:
            for chunk in self.content():
                digest.update(chunk)
                yield chunk

        offset = self.earlier["byte_count"] if in_place and action == APPENDED else None
        if offset is None or not self.target.extend(
            self.name, offset, _slice_chunks(read_and_hash(), offset, size)
        ):
            with self.target.writer(self.name) as output:
                output.writelines(read_and_hash())
        return receipt | {"sha256": digest.hexdigest()}


def _assemble_files(
    staging: str,
    location: str,
    policy: WritePolicy,
    layout: pa.Schema,
    batches: RecordBatches,
) -> RecordBatches:
    folders = (Folder(staging), Folder(location, policy.draft_dir))
    receipts = []
    segments = chain.from_iterable(batch.to_pylist() for batch in batches)
    for name, (head, *rest) in groupby(segments, itemgetter("file_name")):
        staged_file = _StagedFile(
            name, head["preamble"], head.get("earlier"), [head, *rest], *folders
        )
        try:
            receipts.append(head | staged_file.write(policy.append_in_place))
        except OSError as exc:
            if not policy.keep_going:
                raise
            receipts.append(head | {"line_count": None, "error": str(exc)})
    if receipts:
        yield pa.RecordBatch.from_pylist(receipts, layout)


def write_ordered_files(
    df: DataFrame,
    split: FilePartitioning,
    line: Column,
    folder: str,
    preamble: Column | str = "",
    earlier: DataFrame | None = None,
    policy: WritePolicy = WritePolicy(),
) -> DataFrame:
    """Write each row's `line` to its file, after a `preamble` that may depend on the keys.

    Lines are rendered, sorted and staged in parallel across all tasks, regardless of skew between
    files. The only per-file work is concatenating the staged bytes through a bounded buffer.

    Returns each file's keys and the `RECEIPT_SCHEMA` columns. A file with a receipt in `earlier` is
    appended to at the recorded byte count, so retried appends are idempotent. If that receipt has
    `continues` set to false, the rows are the file's full content instead, and a checksum
    comparison decides whether the file is left unchanged, appended to or rewritten.
    """
    spark, keys = df.sparkSession, list(split.keys)
    location = qualify_path(spark, folder)
    lines_df = (
        df.repartitionByRange(*keys, *split.order)
        .sortWithinPartitions(*keys, *split.order)
        .select(*keys, line.cast("binary").alias("line"))
    )
    keys_ddl = "".join(
        f"`{name}` {dtype}, " for name, dtype in lines_df.dtypes if name in keys
    )
    with staging_folder(qualify_path(spark, get_shared_folder(spark))) as staging:
        segments_df = lines_df.mapInArrow(
            lambda batches: _stage_segments(batches, keys, staging),
            keys_ddl + SEGMENT_SCHEMA,
        ).withColumns(
            {
                "file_name": to_column(split.name),
                "preamble": lit(preamble).cast("binary"),
            }
        )
        if earlier is not None:
            continues_expr = (
                "continues" if "continues" in earlier.columns else "true AS continues"
            )
            receipt_expr = (
                f"struct(line_count, byte_count, sha256, {continues_expr}) AS earlier"
            )
            segments_df = segments_df.join(
                earlier.selectExpr("file_name", receipt_expr), "file_name", "left"
            )
        # Segment rows are tiny but trigger heavy I/O, so their partitions must not be coalesced.
        partitioned_df = segments_df.repartition(
            spark.sparkContext.defaultParallelism, "file_name"
        )
        output_schema = StructType.fromDDL(keys_ddl + RECEIPT_SCHEMA)
        assemble = partial(
            _assemble_files, staging, location, policy, to_arrow_schema(output_schema)
        )
        sorted_df = partitioned_df.sortWithinPartitions("file_name", "part", "start")
        return materialize(sorted_df.mapInArrow(assemble, output_schema))
