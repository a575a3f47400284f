"""Tests for selecting files and sheets and extracting records from cells."""

from datetime import date, timedelta

import pytest

from fabgauge.operators import catalog, sheets
from fabgauge.operators.catalog import LOCK_FILE_GLOB, FileSearch
from fabgauge.operators.ranges import UNBOUNDED, CellRange
from fabgauge.operators.records import Field
from fabgauge.session import temporary_settings
from fabgauge.settings import AS_OF
from tests.support import (
    LARGE_TABLE_CONF,
    assert_same_rows,
    create_df,
    get_join_input_columns,
    materialized_counts,
    sheet,
)


def create_listing_df(spark, *paths, mtimes=()):
    mtimes = mtimes or [AS_OF] * len(paths)
    rows = [
        (n, *path.rsplit("/", 1), mtime)
        for n, (path, mtime) in enumerate(zip(paths, mtimes))
    ]
    return create_df(spark, "share_files", rows)


def ids(files_df):
    return sorted(row.file_id for row in files_df.collect())


def create_cells_df(spark, *cell_lists):
    return create_df(
        spark, "sheet_cells", [cell for cells in cell_lists for cell in cells]
    )


def create_sheets_df(spark, *workbooks):
    """Create a sheet listing from workbooks, each given as a list of sheet names."""
    cell_lists = [
        sheet(file_id, name, {"A1": "x"}, sheet_idx)
        for file_id, sheet_names in enumerate(workbooks)
        for sheet_idx, name in enumerate(sheet_names, start=1)
    ]
    return sheets.list_sheets(create_cells_df(spark, *cell_lists))


def test_overlapping_searches_deduplicate_files(spark):
    files_df = create_listing_df(
        spark, "a/x/1.xls", "a/x/~$1.xls", "ab/2.xls", "a/x/3.XLS"
    )
    searches = [
        FileSearch("*.xls", "a/", [LOCK_FILE_GLOB]),
        FileSearch("*.xls*", skip=[LOCK_FILE_GLOB]),
    ]
    matched_df = catalog.search_catalog(files_df, searches)
    assert_same_rows(matched_df.select("file_id", "search_hits"), [(0, 2), (2, 1)])


def test_file_age_is_floored_to_whole_days(spark):
    ages = [timedelta(days=10, hours=23), timedelta(days=11), timedelta(hours=-1)]
    files_df = create_listing_df(
        spark, "p/a", "p/b", "p/c", mtimes=[AS_OF - age for age in ages]
    )
    recent_df = catalog.filter_recent_files(files_df, AS_OF, 10)
    assert_same_rows(recent_df.select("file_id", "age_days"), [(0, 10), (2, -1)])


def test_skipped_folders_are_excluded_recursively(spark):
    files_df = create_listing_df(
        spark, "p/2024/x/a", "p/old/x/a", "p/older/a", "p/x2/1a"
    )
    assert ids(catalog.filter_recent_files(files_df, AS_OF, 10, ["old"])) == [2, 3]


def test_selects_files_by_mtime_or_file_name_date(spark):
    names = ["20240105a", "20240105b", "20240102", "20240101", "20241399"]
    files_df = create_listing_df(spark, *(f"p/{name}" for name in names))
    assert ids(catalog.get_latest_files(files_df)) == [4]
    assert ids(catalog.filter_latest_dates(files_df, 2)) == [0, 1, 2]
    assert ids(catalog.get_files_nearest_date(files_df, date(2024, 1, 3))) == [2]
    assert ids(catalog.get_files_nearest_date(files_df, date(2024, 1, 4))) == [1]


def test_parses_range_notation():
    assert CellRange.parse("e4") == CellRange(5, 5, 4, 4)
    assert CellRange.parse("B21:AA") == CellRange(2, 27, 21, UNBOUNDED)
    assert CellRange.parse("G20:25") == CellRange(7, UNBOUNDED, 20, 25)
    for notation in ("", "4E", "C:B", "A1:B2:C3"):
        with pytest.raises(ValueError):
            CellRange.parse(notation)


def test_reads_range_by_row_or_by_column(spark):
    cell_texts = {
        "A2": "outside",
        "B1": "outside",
        "B2": "b2",
        "C3": "c3",
        "D4": "outside",
    }
    cells_df = create_cells_df(spark, sheet(1, "S", cell_texts))
    by_row_df = sheets.collect_sheet_rows(cells_df, "B2:C").select(
        "row_no", "cell_values"
    )
    assert_same_rows(by_row_df, [(2, ["b2", None]), (3, [None, "c3"])])
    block_df = sheets.select_cells(cells_df, "S", "B2:C")
    by_column_df = sheets.transpose_block(
        block_df, [Field("upper", 2), Field("lower", 3)], keys=[]
    )
    assert_same_rows(by_column_df, [(2, "b2", None), (3, None, "c3")])


def test_grid_is_cropped_before_compaction(spark):
    bounded = sheet(
        1, "S", {"B2": "a", "CA2": "b", "CB3": "cut", "B64": "c", "CA900": " "}
    )
    unbounded = sheet(1, "T", {"XFD1048576": "d"})
    grid_df = sheets.compact_grid(
        create_cells_df(spark, bounded, unbounded), bound_row=2
    )
    assert_same_rows(
        grid_df.select("cell_text", "new_row", "new_col"),
        [("a", 1, 1), ("b", 1, 2), ("c", 2, 1), (" ", 3, 2), ("d", 1, 1)],
    )


def test_grid_is_reindexed_from_tiles_without_sorting_cells(spark):
    coords = [(2, col) for col in range(1, 200, 2)] + [
        (5, 4),
        (9, 130),
        (70, 66),
        (200, 198),
    ]
    out_of_bounds = [(3, 200), (69, 500)]
    rows = [(1, "S", 1, row, col, "text", "x") for row, col in coords + out_of_bounds]
    with temporary_settings(spark, LARGE_TABLE_CONF), materialized_counts(
        spark
    ) as counts:
        grid_df = sheets.compact_grid(create_cells_df(spark, rows), bound_row=2)
        assert not any(
            "cell_text" in columns
            for columns in get_join_input_columns(grid_df, "Sort")
        )
    assert counts == [len({(row // 64, col // 64) for row, col in coords})]
    used_rows, used_cols = ([None, *sorted(set(indices))] for indices in zip(*coords))
    assert_same_rows(
        grid_df.select("row_no", "col_no", "new_row", "new_col"),
        [(row, col, used_rows.index(row), used_cols.index(col)) for row, col in coords],
    )


def test_unstack_groups_skips_empty_columns_and_incomplete_last_group(spark):
    cell_texts = {"C1": "first", "I1": "second", "M1": "third"}
    cell_texts |= {f"{letter}2": letter for letter in "CDFGJKLM"}
    groups_df = sheets.unstack_groups(
        create_cells_df(spark, sheet(1, "S", cell_texts)), "C:Z", 1, 2, width=4
    )
    expected = [("first", list("CDFG")), ("second", [None, *"JKL"])]
    assert_same_rows(groups_df.select("label", "values"), expected)


def test_fixed_cells_are_joined_to_all_records_of_their_workbook(spark):
    cells_df = create_cells_df(spark, sheet(1, "S", {"E4": "tool", "E5": "other"}))
    records_df = create_df(spark, "file_id bigint", [(1,), (1,), (2,)])
    joined_df = sheets.join_fixed_cells(
        records_df, cells_df, {"tool": "E4", "absent": "A1"}
    )
    assert_same_rows(joined_df, [(1, "tool", None), (1, "tool", None), (2, None, None)])


def test_rejects_sheets_with_too_few_rows_or_columns(spark):
    cells_df = create_cells_df(
        spark, sheet(1, "S", {"C3": "x"}), sheet(2, "S", {"B2": "x"})
    )
    validated_df = sheets.validate_shape(
        sheets.list_sheets(cells_df), needed_row=3, needed_col=3
    )
    expected = [(1, []), (2, ["too_short", "too_narrow"])]
    assert_same_rows(validated_df.select("file_id", "reasons"), expected)


def test_sheet_versions_are_compared_numerically(spark):
    huge_version_name = f"S({'9' * 30})"
    workbooks = [
        ["S (10)", "S(2)", "S", "S old"],
        ["S(02)", " S(2) "],
        ["S(0)", "S"],
        [huge_version_name, "S(5)"],
        ["S()", "s"],
    ]
    latest_df = sheets.get_latest_sheets(create_sheets_df(spark, *workbooks), ["S"])
    expected = enumerate(["S (10)", " S(2) ", "S", huge_version_name])
    assert_same_rows(latest_df.select("file_id", "sheet_name"), expected)


def test_resolve_sheet_falls_back_to_inexact_matches(spark):
    workbooks = [
        ["data", "Data"],
        ["Data2", "D A\u3000TA"],
        ["x", "my data", "Data2"],
        ["z", "y"],
    ]
    resolved_df = sheets.resolve_sheet(create_sheets_df(spark, *workbooks), "Data")
    expected = zip(["Data", "D A\u3000TA", "my data", "z"], sheets.SHEET_MATCH_TYPES)
    assert_same_rows(resolved_df.select("sheet_name", "sheet_match"), expected)


def test_reads_columns_by_detected_header(spark):
    shifted_cells = {
        "A2": "Time",
        "A4": " COUNT",
        "B4": "time",
        "C4": "Count",
        "A5": 7,
        "B5": "t",
        "C5": 8,
    }
    cells_df = create_cells_df(
        spark, sheet(1, "S", shifted_cells), sheet(2, "S", {"A1": "Time", "A2": "u"})
    )
    detected_df = sheets.detect_header(
        sheets.list_sheets(cells_df), cells_df, ["Time", "Count"], min_hits=2
    )
    headers_df = detected_df.select("file_id", "header_row", "header_hits", "detected")
    assert_same_rows(headers_df, [(1, 4, 3, True), (2, 1, 1, False)])
    records_df = sheets.read_by_header(
        cells_df, detected_df, "A:C", {"time": "Time", "count": "Count"}
    )
    assert_same_rows(records_df, [(1, "S", 5, "t", "7"), (2, "S", 2, "u", None)])
