"""Select input files from a listing with `folder`, `file_name` and `mtime` columns."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    concat,
    concat_ws,
    datediff,
    desc,
    floor,
    lit,
    split,
    transform,
)

from fabgauge.execution import broadcast_if_small, saturates_cluster, materialize
from fabgauge.functions.columns import any_of, first_match
from fabgauge.functions.text import empty_to_null, matches_glob
from fabgauge.functions.times import leading_date, timestamp_ntz_literal
from fabgauge.operators.reduce import keep_first_per_group

LOCK_FILE_GLOB = "~$*"
DOLLAR_SIGN_GLOB = "*$*"
BROADCAST_FILE_IDS = 2_000_000
ENTERED = "entered"


@dataclass(frozen=True)
class FileSearch:
    """File filter with an include `glob`, exclude globs (`skip`) and a folder prefix (`under`)."""

    glob: str
    under: str = ""
    skip: Sequence[str] = ()

    def condition(self) -> Column:
        """Return a predicate for the files that match this search."""
        is_match = matches_glob("file_name", self.glob)
        if self.under:
            is_match &= col("folder").startswith(self.under)
        for glob in self.skip:
            is_match &= ~matches_glob("file_name", glob)
        return is_match

    def reaches_folder(self) -> Column:
        """Return a predicate for whether `folder` or its subfolders may contain matching files."""
        is_ancestor = lit(self.under).startswith(concat("folder", lit("/")))
        return is_ancestor | col("folder").startswith(self.under)


@dataclass(frozen=True)
class FolderRules:
    """Folders to skip recursively: by name or, if `digit_led` is set, by a leading digit."""

    excluded: Sequence[str] = ()
    digit_led: bool = False

    def state(self, name: Column) -> Column:
        """Classify a folder name as `entered` (traversed), or `digit_led` or `excluded` (skipped)."""
        starts_with_digit = name.rlike(r"\A[0-9]") & self.digit_led
        cases = [
            (starts_with_digit, "digit_led"),
            (name.isin(list(self.excluded)), "excluded"),
        ]
        return first_match(cases, ENTERED)

    def first_skipped(self, folder: Column) -> Column:
        """Return the 1-based index of the first skipped path segment, or 0 if there is none."""
        skip_flags = transform(
            split(folder, "/"), lambda name: self.state(name) != ENTERED
        )
        return array_position(skip_flags, True).cast("int")


def file_path() -> Column:
    """Return a listed file's path relative to the file share root."""
    return concat_ws("/", empty_to_null("folder"), "file_name")


def find_files(files: DataFrame, search: FileSearch) -> DataFrame:
    """Return the files that match `search`."""
    return files.filter(search.condition())


def filter_by_files(df: DataFrame, files: DataFrame, key: str = "file_id") -> DataFrame:
    """Keep the rows whose `key` appears in `files`."""
    return df.join(files.select(key), key, "left_semi")


def filter_scan_by_files(
    scan: DataFrame, files: DataFrame, key: str = "file_id"
) -> DataFrame:
    """Apply `filter_by_files` to a full input table, avoiding a shuffle where possible.

    Spark cannot estimate a search's selectivity, so for a large table the files are counted to
    decide whether to broadcast them.
    """
    if saturates_cluster(scan):
        files = broadcast_if_small(materialize(files.select(key)), BROADCAST_FILE_IDS)
    return filter_by_files(scan, files, key)


def prune_file_listing(batch: DataFrame, files: DataFrame) -> DataFrame:
    """Prune the file listing for a join on `file_id` with `batch`, such as a micro-batch.

    A large listing is scanned only within the batch's ID range and then filtered to its files, so
    neither side of the join is shuffled unless there are too many files to broadcast.
    """
    if not saturates_cluster(files):
        return files
    file_ids = materialize(batch.select("file_id").distinct())
    in_range = col("file_id").between(
        *file_ids.agg(F.min("file_id"), F.max("file_id")).first()
    )
    return broadcast_if_small(
        materialize(
            filter_by_files(files.filter(in_range), broadcast_if_small(file_ids))
        )
    )


def search_catalog(files: DataFrame, searches: Sequence[FileSearch]) -> DataFrame:
    """Return each file matching any search once, with a `search_hits` count, without a shuffle."""
    conditions = [search.condition() for search in searches]
    hit_count = sum((condition.cast("int") for condition in conditions), lit(0))
    return files.filter(any_of(conditions)).withColumn("search_hits", hit_count)


def get_age_cutoff(as_of: datetime, days: int) -> datetime:
    """Return the exclusive lower bound on `mtime` for files at most `days` whole days old."""
    return as_of - timedelta(days=days + 1)


def filter_recent_files(
    files: DataFrame, as_of: datetime, days: int, skip_folders: Sequence[str] = ()
) -> DataFrame:
    """Keep files at most `days` whole days old and add `age_days`.

    Folders that start with a digit or are listed in `skip_folders` are excluded recursively.
    """
    age_seconds = (timestamp_ntz_literal(as_of) - col("mtime")).cast("decimal(24,6)")
    return (
        files.filter(col("mtime") > timestamp_ntz_literal(get_age_cutoff(as_of, days)))
        .filter(
            FolderRules(skip_folders, digit_led=True).first_skipped(col("folder")) == 0
        )
        .withColumn("age_days", floor(age_seconds / 86400).cast("int"))
    )


def get_latest_files(
    files: DataFrame, keys: Sequence[str] = ("folder",), file_id: str = "file_id"
) -> DataFrame:
    """Return the most recently modified file per group, breaking ties by highest ID."""
    return keep_first_per_group(files, keys, [desc("mtime"), desc(file_id)])


def filter_dated_files(files: DataFrame) -> DataFrame:
    """Keep files whose name starts with a valid `yyyyMMdd` date and add it as `file_date`."""
    return files.withColumn("file_date", leading_date("file_name")).filter(
        "file_date IS NOT NULL"
    )


def filter_latest_dates(files: DataFrame, num_dates: int) -> DataFrame:
    """Keep files whose `file_date` is among the latest `num_dates` distinct dates."""
    dated_files = filter_dated_files(files)
    latest_dates = (
        dated_files.select("file_date")
        .distinct()
        .orderBy(desc("file_date"))
        .limit(num_dates)
    )
    return dated_files.join(broadcast(latest_dates), "file_date", "left_semi")


def get_files_nearest_date(
    files: DataFrame, target_date: date, keys: Sequence[str] = ("folder",)
) -> DataFrame:
    """Return each group's file with the `file_date` nearest `target_date`, adding `distance_days`."""
    distance = F.abs(datediff("file_date", lit(target_date.isoformat())))
    candidates = filter_dated_files(files).withColumn("distance_days", distance)
    return keep_first_per_group(
        candidates, keys, ["distance_days", desc("mtime"), desc("file_id")]
    )
