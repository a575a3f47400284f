"""List a directory tree on the executors, pruning folders that are not needed.

The tree is traversed breadth-first. Spark's built-in listing would omit empty files and names
starting with `_` or `.`, and would descend into every folder before applying a filter.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    regexp_replace,
    substr,
    substring_index,
    timestamp_millis,
    when,
    xxhash64,
)

from fabgauge.execution import materialize, observe_metrics
from fabgauge.filesystem import resolve_filesystem
from fabgauge.functions.columns import any_of
from fabgauge.functions.times import timestamp_ntz_literal
from fabgauge.operators.catalog import ENTERED, FileSearch, FolderRules
from fabgauge.operators.reduce import union_batches
from fabgauge.session import qualify_path

FOLDERS_PER_TASK = 1000
ALL_FILES = (FileSearch("*"),)

_ENTRIES_PER_BATCH = 10_000
_ENTRY_SCHEMA = (
    "path string, kind string, millis bigint, size_bytes bigint, error string"
)
_ARROW_ENTRY_SCHEMA = pa.schema(
    {
        "path": "string",
        "kind": "string",
        "millis": "int64",
        "size": "int64",
        "error": "string",
    }
)


@dataclass(frozen=True)
class WalkResult:
    """The result of a directory traversal.

    `files` has the `share_files` schema. `folders` lists every `folder` found, including pruned
    ones. `failures` lists each folder that could not be fully listed, with its `error`.
    """

    files: DataFrame
    folders: DataFrame
    failures: DataFrame
    first_error: str | None


def _list_entries(
    file_system: fs.FileSystem, root_path: str, folder: str
) -> Iterator[dict]:
    try:
        file_infos = file_system.get_file_info(fs.FileSelector(root_path + folder))
    except OSError as error:
        if not folder:
            raise
        yield {"path": folder, "kind": "failure", "error": str(error)}
        return
    for info in file_infos:
        try:
            path = f"{folder}/{info.base_name}"
        except UnicodeDecodeError as error:
            yield {
                "path": folder,
                "kind": "failure",
                "error": f"{error.object!r} is not UTF-8",
            }
            continue
        if info.is_file:
            millis = (info.mtime_ns or 0) // 10**6
            yield {"path": path, "kind": "file", "millis": millis, "size": info.size}
        elif info.type == fs.FileType.Directory:
            yield {"path": path, "kind": "folder"}


def _list_folders(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root_path = resolve_filesystem(root)
    folders = (path for batch in batches for path in batch["path"].to_pylist())
    entries = (
        entry
        for folder in folders
        for entry in _list_entries(file_system, root_path, folder)
    )
    for chunk in batched(entries, _ENTRIES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(chunk), _ARROW_ENTRY_SCHEMA)


def walk_share(
    spark: SparkSession,
    root: str,
    searches: Sequence[FileSearch] = ALL_FILES,
    rules: FolderRules = FolderRules(),
    saved_after: datetime | None = None,
) -> WalkResult:
    """Find the files under `root` that match any of `searches`, without opening them.

    Folders excluded by `rules`, or that no search can match, are pruned along with their subtrees.
    Files that do not match or are too old are filtered out in the task that lists them. A failure
    to list one folder does not affect the others. `file_id` is a hash of the relative path, so
    cursors can track a file across runs. Timestamps are in the session time zone.
    """
    kind = col("kind")
    path = substr("path", lit(2))
    metadata_cols = {
        "file_id": xxhash64(path),
        "folder": when(
            kind == "file", regexp_replace(path, r"/?[^/]*\z", "")
        ).otherwise(path),
        "file_name": substring_index(path, "/", -1),
        "mtime": timestamp_millis("millis").cast("timestamp_ntz"),
    }
    is_match = any_of(search.condition() for search in searches)
    if saved_after is not None:
        is_match &= col("mtime") > timestamp_ntz_literal(saved_after)
    should_descend = (kind == "folder") & (rules.state(col("file_name")) == ENTERED)
    should_descend &= any_of(search.reaches_folder() for search in searches)

    list_folders = partial(_list_folders, qualify_path(spark, root))
    folders = spark.range(1).selectExpr("'' AS path")
    num_folders = 1
    levels = []
    first_error = None
    while num_folders:
        num_partitions = max(
            min(num_folders, spark.sparkContext.defaultParallelism),
            num_folders // FOLDERS_PER_TASK,
        )
        listing_df = folders.repartition(num_partitions).mapInArrow(
            list_folders, _ENTRY_SCHEMA
        )
        filtered_df = listing_df.withColumns(metadata_cols).filter(
            (kind != "file") | is_match
        )
        filtered_df, observation = observe_metrics(
            filtered_df, folders=count_if(should_descend), error=F.min("error")
        )
        levels.append(materialize(filtered_df))
        folders = levels[-1].filter(should_descend).select("path")
        num_folders = observation.get["folders"]
        first_error = first_error or observation.get["error"]
    entries = union_batches(levels)
    return WalkResult(
        entries.filter(kind == "file").select(*metadata_cols, "size_bytes"),
        entries.filter(kind == "folder").select("folder"),
        entries.filter(kind == "failure").select("folder", "error"),
        first_error,
    )


def list_files(
    spark: SparkSession,
    root: str,
    searches: Sequence[FileSearch] = ALL_FILES,
    rules: FolderRules = FolderRules(),
    saved_after: datetime | None = None,
) -> DataFrame:
    """Return the files found by `walk_share`, raising `OSError` if the listing is incomplete."""
    result = walk_share(spark, root, searches, rules, saved_after)
    if result.first_error:
        raise OSError(f"{root} could not be listed in full: {result.first_error}")
    return result.files
