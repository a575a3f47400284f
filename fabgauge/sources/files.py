"""Read the contents of listed files on the executors."""

from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, concat_ws, lit, zeroifnull

from fabgauge.execution import spread
from fabgauge.filesystem import resolve_filesystem
from fabgauge.functions.columns import ColumnOrName
from fabgauge.functions.text import empty_to_null
from fabgauge.operators.catalog import FileSearch, search_catalog
from fabgauge.session import qualify_path
from fabgauge.sources.tables import SCHEMAS, read_table
from fabgauge.sources.walk import list_files

TASK_BYTES = 2**26


def build_file_location(root: str) -> Column:
    """Build the full path of a file listed under a fully qualified `root`."""
    return concat_ws("/", lit(root), empty_to_null("folder"), "file_name")


def _read_file(location: str) -> bytes | None:
    file_system, path = resolve_filesystem(location)
    try:
        with file_system.open_input_file(path) as source:
            return source.read()
    except (FileNotFoundError, NotADirectoryError, PermissionError):
        return None


def read_file_content(location: ColumnOrName) -> Column:
    """Return the bytes of a small file, or null if it is missing or permission is denied."""

    @arrow_udf("binary")
    def read_files(locations: pa.Array) -> pa.Array:
        return pa.array(map(_read_file, locations.to_pylist()), pa.binary())

    return read_files(location)


def _get_file_size(location: str | None) -> int | None:
    try:
        file_system, path = resolve_filesystem(location or "")
        info = file_system.get_file_info(path)
    except (OSError, ValueError):
        return None
    return info.size if info.is_file else None


def file_size(location: ColumnOrName) -> Column:
    """Return the file size in bytes, or null if `location` is not an accessible file."""

    @arrow_udf("bigint")
    def get_sizes(locations: pa.Array) -> pa.Array:
        return pa.array(map(_get_file_size, locations.to_pylist()), pa.int64())

    return get_sizes(location)


def with_file_bytes(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add `file_bytes` for each `folder` and `file_name`, holding one file in memory at a time."""
    for batch in batches:
        for row_index, file in enumerate(
            batch.select(["folder", "file_name"]).to_pylist()
        ):
            content = _read_file("/".join(filter(None, [root, *file.values()])))
            yield batch.slice(row_index, 1).append_column(
                "file_bytes", pa.array([content or b""])
            )


def read_listed_files(files: DataFrame, root: str) -> DataFrame:
    """Read the given files, listed under `root`, into the `file_drops` schema.

    A file is read as empty if it was removed after listing or permission is denied.
    """
    spark = files.sparkSession
    (total_bytes,) = files.agg(zeroifnull(F.sum("size_bytes"))).first()
    return (
        files.selectExpr("file_id AS drop_id", "folder", "file_name", "mtime")
        .repartition(
            max(spark.sparkContext.defaultParallelism, total_bytes // TASK_BYTES),
            "drop_id",
        )
        .mapInArrow(
            partial(with_file_bytes, qualify_path(spark, root)), SCHEMAS["file_drops"]
        )
    )


def load_input_files(
    spark: SparkSession,
    data_dir: str,
    share: str | None,
    searches: Sequence[FileSearch],
) -> DataFrame:
    """Load files matching `searches` from `share`, or from the `file_drops` table if it is None."""
    if share is None:
        return spread(
            search_catalog(read_table(spark, data_dir, "file_drops"), searches)
        )
    return read_listed_files(list_files(spark, share, searches), share)
