"""Tests for traversing a synthetic directory tree while pruning excluded folders."""

import os

import pytest

from fabgauge.operators.catalog import FileSearch, FolderRules
from fabgauge.plans.workbooks.share import file_ledger_update, share_folder_walk
from fabgauge.plans.workbooks.sql import FOLDER_TOTALS_SQL, UNSEEN_FILE_VERSIONS_SQL
from fabgauge.session import temporary_settings
from fabgauge.sinks.tables import VersionedTable
from fabgauge.sources.walk import list_files, walk_share
from tests.support import assert_same_rows, at, run_sql, save, table_rows, write_tables


def make_listing_fail(folder):
    """Add an entry with a non-UTF-8 name so that listing the folder fails, even as root."""
    folder.mkdir(parents=True, exist_ok=True)
    os.mkdir(bytes(folder) + b"/\xff")


def test_excluded_folders_are_never_listed(spark, tmp_path):
    for name in ("probe/2024", "probe/a/archive", "probes", "other"):
        make_listing_fail(tmp_path / name)
    for name in ("a/new.xlsx", "_b/.c/_led.xlsx", "archives/x.xlsx", "a/x.png"):
        save(tmp_path / "probe" / name, b"", at("03-30"))
    save(tmp_path / "probe/a/old.xlsx", b"", at("03-01"))
    searches = [FileSearch("*.xlsx", under="probe/")]
    exclusions = FolderRules(["archive"], True)
    files_df = list_files(
        spark, str(tmp_path), searches, exclusions, saved_after=at("03-20")
    )
    assert sorted(row.file_name for row in files_df.collect()) == [
        "_led.xlsx",
        "new.xlsx",
        "x.xlsx",
    ]
    assert walk_share(spark, str(tmp_path)).failures.count() == 4
    with pytest.raises(OSError, match="could not be listed in full"):
        list_files(spark, str(tmp_path), searches)


def test_listing_failure_is_reported_without_blocking_other_folders(spark, tmp_path):
    share = tmp_path / "share"
    save(share / "line/good/a.xlsx", b"abc", at("03-30"))
    (share / "line/bad").mkdir()
    (share / "line/bad/link").symlink_to("x" * 300)
    (share / "empty").mkdir()
    report_df = share_folder_walk(spark, "unused", str(tmp_path), share=str(share))
    assert_same_rows(
        report_df.select("folder_path", "walk_state", "total_bytes", "recent_count"),
        [
            ("line", "entered", 3, 1),
            ("line/good", "entered", 3, 1),
            ("line/bad", "unlistable", 0, 0),
            ("empty", "entered", 0, 0),
        ],
    )
    (failure,) = (
        VersionedTable(spark, f"{tmp_path}/share_walk/failures").read().collect()
    )
    assert failure.folder == "line/bad" and "too long" in failure.error


def test_directory_tree_and_listing_table_produce_same_report_and_work_list(
    spark, small_dir, tmp_path
):
    listing_rows = (
        row
        for row in table_rows(small_dir, "share_files")
        if len(row["file_name"]) < 80
    )
    files = [row | {"size_bytes": index % 7} for index, row in enumerate(listing_rows)]
    for file in files:
        path = tmp_path / "share" / file["folder"] / file["file_name"]
        save(path, bytes(file["size_bytes"]), file["mtime"])
    data_dir = write_tables(tmp_path / "data", share_files=files)
    share = f"{tmp_path}/share"
    with temporary_settings(spark, {"spark.sql.session.timeZone": "UTC"}):
        report_df = share_folder_walk(spark, data_dir, f"{tmp_path}/tree", share=share)
        new_versions_df = file_ledger_update(spark, data_dir, share=share).drop(
            "file_id"
        )
    assert_same_rows(report_df, run_sql(data_dir, FOLDER_TOTALS_SQL)[1])
    assert_same_rows(
        new_versions_df,
        [row[1:] for row in run_sql(data_dir, UNSEEN_FILE_VERSIONS_SQL)[1]],
    )

    share_folder_walk(spark, data_dir, f"{tmp_path}/table")
    tree_work_df, table_work_df = (
        VersionedTable(spark, f"{tmp_path}/{source}/share_walk/work_list")
        .read()
        .drop("file_id")
        for source in ("tree", "table")
    )
    assert_same_rows(tree_work_df, table_work_df)
    top_level_total_df = (
        report_df.filter("NOT contains(folder_path, '/')").groupBy().sum("recent_count")
    )
    assert tree_work_df.count() == top_level_total_df.first()[0] > 0
