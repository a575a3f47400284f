"""Verify published files against their expected checksums, reading them on the executors."""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, when
from pyspark.sql.pandas.types import from_arrow_type

from fabgauge.execution import materialize
from fabgauge.filesystem import Folder
from fabgauge.functions.columns import ColumnOrName, to_column
from fabgauge.session import qualify_path
from fabgauge.sinks.files import COPY_CHUNK_BYTES

INTACT = "intact"
MISSING = "missing"
ALTERED = "altered"
UNREADABLE = "unreadable"

_CHECKSUM_TYPE = pa.struct(
    {"byte_count": pa.int64(), "sha256": pa.string(), "error": pa.string()}
)


def _checksum_file(folder: Folder, file_name: str) -> dict:
    digest = hashlib.sha256()
    try:
        with folder.open(file_name) as source:
            size = source.size()
            for offset in range(0, size, COPY_CHUNK_BYTES):
                digest.update(
                    source.read_at(min(COPY_CHUNK_BYTES, size - offset), offset)
                )
    except FileNotFoundError:
        return {}
    except OSError as error:
        return {"error": str(error)}
    return {"byte_count": size, "sha256": digest.hexdigest()}


def _checksum_column(folder_path: str, file_name: ColumnOrName) -> Column:
    @arrow_udf(from_arrow_type(_CHECKSUM_TYPE))
    def compute_checksums(names: pa.Array) -> pa.Array:
        folder = Folder(folder_path)
        return pa.array(
            [_checksum_file(folder, name) for name in names.to_pylist()], _CHECKSUM_TYPE
        )

    return compute_checksums(to_column(file_name))


def add_file_checksums(df: DataFrame, **files: tuple[str, ColumnOrName]) -> DataFrame:
    """Add a checksum struct column for each `column_name=(folder, file_name_column)` argument.

    The struct holds the file's `byte_count` and `sha256`, or an `error` if the read failed. All
    three are null if the file does not exist. Folders are never listed, and each file is read once
    with a bounded buffer. The result is materialized, so later writes do not change it.
    """
    spark = df.sparkSession
    checksum_columns = {
        key: _checksum_column(qualify_path(spark, path), name)
        for key, (path, name) in files.items()
    }
    # The rows are small but each triggers heavy I/O, so their partitions must not be coalesced.
    return materialize(
        df.repartition(spark.sparkContext.defaultParallelism).withColumns(
            checksum_columns
        )
    )


def file_state(checksum: ColumnOrName, expected_sha256: ColumnOrName) -> Column:
    """Classify a file by comparing its `add_file_checksums` column with the expected checksum."""
    checksum = to_column(checksum)
    return (
        when(checksum["error"].isNotNull(), UNREADABLE)
        .when(checksum["sha256"].isNull(), MISSING)
        .when(checksum["sha256"] == to_column(expected_sha256), INTACT)
        .otherwise(ALTERED)
    )
