"""File share inventory jobs that catalog files and identify those pending processing."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    size,
    split,
    substring_index,
    when,
    zeroifnull,
)

from fabgauge.functions.times import timestamp_ntz_literal
from fabgauge.operators.catalog import (
    ENTERED,
    LOCK_FILE_GLOB,
    FileSearch,
    FolderRules,
    get_age_cutoff,
    get_files_nearest_date,
    file_path,
    find_files,
    filter_recent_files,
    search_catalog,
)
from fabgauge.operators.reduce import union_batches
from fabgauge.plans.particles.readings import COUNTER_FILES
from fabgauge.session import resolve_job_folder
from fabgauge.settings import AS_OF
from fabgauge.sinks.cursors import FileLedger
from fabgauge.sinks.tables import VersionedTable
from fabgauge.sources.tables import read_table
from fabgauge.sources.walk import list_files, walk_share

logger = logging.getLogger(__name__)

BACKFILL_SEARCHES = (
    FileSearch("*.xlsx", under="sputter/", skip=[LOCK_FILE_GLOB]),
    FileSearch("*.xlsx", under="probe/", skip=[LOCK_FILE_GLOB]),
    FileSearch("*.xls", under="particle/", skip=[LOCK_FILE_GLOB]),
    FileSearch("*.xls*", skip=[LOCK_FILE_GLOB]),
    FileSearch("*bar_thk*", skip=[LOCK_FILE_GLOB]),
)
WORKBOOK_SEARCH = FileSearch("*.xlsx", skip=["$*", LOCK_FILE_GLOB])
PROBE_WORKBOOK_SEARCH = replace(WORKBOOK_SEARCH, under="probe/")
UNLISTABLE = "unlistable"


def file_catalog(
    spark: SparkSession,
    data_dir: str,
    searches: Sequence[FileSearch] = BACKFILL_SEARCHES,
) -> DataFrame:
    """Return the distinct files matching any of the `searches`, which may overlap."""
    matched_files = search_catalog(read_table(spark, data_dir, "share_files"), searches)
    path = file_path().alias("file_path")
    return matched_files.select("file_id", path, "mtime", "size_bytes", "search_hits")


def closest_dated_file(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    days: int = 1,
    search: FileSearch = COUNTER_FILES,
) -> DataFrame:
    """Return the daily file per folder whose filename date is closest to `days` before `as_of`."""
    files = find_files(read_table(spark, data_dir, "share_files"), search)
    nearest_files = get_files_nearest_date(files, as_of.date() - timedelta(days=days))
    return nearest_files.select(
        "folder", "file_id", "file_name", "file_date", "distance_days"
    )


def file_ledger_update(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    days: int = 10,
    search: FileSearch = PROBE_WORKBOOK_SEARCH,
    skip_folders: Sequence[str] = ("archive",),
    share: str | None = None,
) -> DataFrame:
    """Record recent, previously unseen workbook versions in the ledger and return them.

    A version is identified by file and mtime. Its `reason` is `new` for an unknown file and
    `changed` for any different mtime, even an earlier one, since a restored backup must also be
    reprocessed. If `share` is set, that directory tree is walked, excluding skipped folders and
    old files.
    """
    inherited_cursors = read_table(spark, data_dir, "job_cursors")
    if share is None:
        files = read_table(spark, data_dir, "share_files")
    else:
        exclusions = FolderRules(skip_folders, digit_led=True)
        files = list_files(
            spark, share, [search], exclusions, get_age_cutoff(as_of, days)
        )
    candidates = filter_recent_files(
        find_files(files, search), as_of, days, skip_folders
    )
    ledger = FileLedger(spark, resolve_job_folder(spark, out_dir, "share_walk"))
    new_versions = ledger.record(candidates, inherited_cursors)
    return new_versions.select(
        "file_id", file_path().alias("file_path"), "mtime", "age_days", "reason"
    )


def _roll_up_folder_totals(
    folder_stats: DataFrame, exclusions: FolderRules
) -> DataFrame:
    """Roll up each `folder`'s direct totals into the folder itself and all of its ancestors.

    Paths are truncated at the first excluded folder, and files in or below it are not counted.
    """
    path_segments = split("folder", "/")
    excluded_depth = col("stop")
    depth = col("depth")
    ancestors = (
        folder_stats.filter("folder != ''")
        .withColumn("stop", exclusions.first_skipped(col("folder")))
        .withColumn(
            "last",
            when(excluded_depth > 0, excluded_depth).otherwise(size(path_segments)),
        )
        .withColumn("depth", explode(sequence(lit(1), "last")))
        .withColumn("folder_path", array_join(F.slice(path_segments, 1, depth), "/"))
    )
    walk_state = exclusions.state(substring_index("folder_path", "/", -1))
    listing_failed = bool_or(col("failed") & (col("folder") == col("folder_path")))

    def sum_subtree(col_name: str) -> Column:
        subtree_total = zeroifnull(F.sum(when(excluded_depth == 0, col(col_name))))
        return when(walk_state == ENTERED, subtree_total).alias(col_name)

    return ancestors.groupBy("folder_path").agg(
        when(listing_failed, UNLISTABLE).otherwise(walk_state).alias("walk_state"),
        sum_subtree("file_count"),
        sum_subtree("total_bytes"),
        F.max(when(excluded_depth == 0, col("last_mtime"))).alias("last_mtime"),
        sum_subtree("match_count"),
        sum_subtree("recent_count"),
    )


def share_folder_walk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    days: int = 10,
    search: FileSearch = WORKBOOK_SEARCH,
    rules: FolderRules = FolderRules(("archive",), digit_led=True),
    share: str | None = None,
) -> DataFrame:
    """Report file totals and pending recent workbooks per subtree, or the reason it was skipped.

    Reads the ingested `share_files` listing or, if `share` is set, walks that directory tree
    without listing excluded folders. Matching files at most `days` whole days old are written to
    the `work_list` table. A folder that cannot be listed is reported as `unlistable`, and its error
    is written to the `failures` table.
    """
    job_folder = resolve_job_folder(spark, out_dir, "share_walk")
    walked_folders = []
    if share is None:
        files = read_table(spark, data_dir, "share_files")
    else:
        walk = walk_share(spark, share, rules=rules)
        failures = VersionedTable(spark, f"{job_folder}/failures").replace(
            walk.failures
        )
        files = walk.files
        walked_folders = [walk.folders, failures.selectExpr("folder", "true AS failed")]
        if walk.first_error:
            logger.error("%s could not be listed in full: %s", share, walk.first_error)

    is_match = search.condition()
    is_recent = is_match & (
        col("mtime") > timestamp_ntz_literal(get_age_cutoff(as_of, days))
    )
    pending_files = files.filter(is_recent & (rules.first_skipped(col("folder")) == 0))
    work_list = pending_files.select(
        "file_id", file_path().alias("file_path"), "mtime", "size_bytes"
    )
    VersionedTable(spark, f"{job_folder}/work_list").append(work_list, snapshot=True)

    folder_stats = files.groupBy("folder").agg(
        count("*").alias("file_count"),
        F.sum("size_bytes").alias("total_bytes"),
        F.max("mtime").alias("last_mtime"),
        count_if(is_match).alias("match_count"),
        count_if(is_recent).alias("recent_count"),
        lit(False).alias("failed"),
    )
    return _roll_up_folder_totals(union_batches([folder_stats, *walked_folders]), rules)
