"""Index WARC files from any crawler so that `fabgauge.llm.warc` can read individual records.

A gzip member's end is only known after decompression, so each file is scanned sequentially by a
single task. The task holds one record in memory at a time and emits only index rows.
"""

import logging
import re
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, zeroifnull
from pyspark.sql.pandas.types import from_arrow_schema

from fabgauge.execution import materialize
from fabgauge.filesystem import Folder
from fabgauge.llm.corpus import deduplicate_by_key
from fabgauge.llm.warc import INDEX_SCHEMA, MAX_REQUEST_BYTES, parse_record, read_index
from fabgauge.operators.reduce import join_group_summary
from fabgauge.session import qualify_path
from fabgauge.sources.files import TASK_BYTES
from fabgauge.sources.walk import list_files

logger = logging.getLogger(__name__)

_SCAN_SCHEMA = INDEX_SCHEMA.append(pa.field("problem", pa.string()))
_DECOMPRESS_CHUNK_BYTES = 2**16
_ROWS_AT_ONCE = 4096
_RECORD_HEADER_PATTERN = re.compile(
    rb"(?is)WARC/.*?\r\ncontent-length: *(\d+).*?\r\n\r\n"
)
_RECORD_TERMINATOR = b"\r\n\r\n"


def _iter_gzip_members(source: pa.NativeFile) -> Iterator[tuple[int, bytes]]:
    """Yield the compressed length and decompressed content of each gzip member."""
    pending = b""
    while pending := pending or source.read(_DECOMPRESS_CHUNK_BYTES):
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        record = bytearray()
        length = 0
        while not decompressor.eof:
            chunk = pending or source.read(_DECOMPRESS_CHUNK_BYTES)
            if not chunk:
                raise ValueError("the file ends within a record")
            record += decompressor.decompress(chunk)
            pending = decompressor.unused_data
            length += len(chunk) - len(pending)
            header = _RECORD_HEADER_PATTERN.match(record)
            if header and len(record) > header.end() + int(header[1]) + len(
                _RECORD_TERMINATOR
            ):
                raise ValueError("the file is not compressed record by record")
        yield length, bytes(record)


def _iter_index_entries(folder: Folder, file_name: str) -> Iterator[dict]:
    """Yield a file's index rows, plus a row with `problem` set for each corrupt byte range."""
    with folder.open(file_name) as file:
        offset, file_size = 0, file.size()
        try:
            for length, record in _iter_gzip_members(
                pa.BufferedInputStream(file, MAX_REQUEST_BYTES)
            ):
                try:
                    entry = parse_record(record)
                except ValueError as error:
                    entry = {"problem": str(error)}
                if entry:
                    entry.pop("payload", None)
                    yield entry | {
                        "file_name": file_name,
                        "offset": offset,
                        "length": length,
                    }
                offset += length
        except (ValueError, zlib.error) as error:
            remaining_range = {
                "file_name": file_name,
                "offset": offset,
                "length": file_size - offset,
            }
            yield remaining_range | {"problem": str(error)}


def _scan_files(
    files_dir: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    folder = Folder(files_dir)
    for file_name in (name for batch in batches for name in batch["name"].to_pylist()):
        entries = _iter_index_entries(folder, file_name)
        while rows := list(islice(entries, _ROWS_AT_ONCE)):
            yield pa.RecordBatch.from_pylist(rows, _SCAN_SCHEMA)


def _resolve_revisit_references(index: DataFrame) -> DataFrame:
    """Fill a revisit's missing `refers_to` with the lowest response `page_id` for its digest."""
    is_unresolved = expr("record_type = 'revisit' AND refers_to IS NULL")
    responses_by_digest = index.where("record_type = 'response'").groupBy(
        "payload_digest"
    )
    first_responses = responses_by_digest.agg(F.min("page_id").alias("refers_to"))
    unresolved = index.where(is_unresolved).drop("refers_to")
    resolved = join_group_summary(
        unresolved, first_responses, ["payload_digest"], "left"
    )
    return index.where(~is_unresolved).unionByName(resolved)


def index_warc_files(spark: SparkSession, files_dir: str, path: str) -> DataFrame:
    """Index every `*.warc.gz` under `files_dir` into a new archive folder and return the index.

    Source files are read in place and never modified. Response and revisit records are indexed;
    those without a `page_id` get a hash of their record ID. Records are deduplicated, and empty
    input produces an empty index. A payload is the body as stored, including any transfer or
    content encoding, and must fit in task memory.

    Corrupt data does not fail the job. A malformed record is skipped, and a corrupt gzip member
    causes the rest of its file to be skipped. The `damage` Parquet table lists the skipped byte
    ranges with their `problem`.
    """
    files = list_files(spark, files_dir).where(col("file_name").endswith(".warc.gz"))
    num_files, total_bytes = files.agg(
        count("*"), zeroifnull(F.sum("size_bytes"))
    ).first()
    num_partitions = max(
        spark.sparkContext.defaultParallelism, min(num_files, total_bytes // TASK_BYTES)
    )
    paths = files.selectExpr("concat_ws('/', nullif(folder, ''), file_name) AS name")
    scan_fn = partial(_scan_files, qualify_path(spark, files_dir))
    scanned = materialize(
        paths.repartition(num_partitions).mapInArrow(
            scan_fn, from_arrow_schema(_SCAN_SCHEMA)
        )
    )
    corrupt_ranges = scanned.where("problem IS NOT NULL").select(
        "file_name", "offset", "length", "problem"
    )
    corrupt_ranges.write.parquet(f"{path}/damage")
    if not corrupt_ranges.isEmpty():
        logger.warning(
            "parts of %s could not be indexed; see %s/damage", files_dir, path
        )
    index = deduplicate_by_key(
        scanned.drop("problem"), "page_id", "file_name", "offset"
    )
    _resolve_revisit_references(index).write.parquet(f"{path}/index")
    return read_index(spark, path)
