"""Test workbooks edited in place, using a reference implementation and a synthetic file share."""

from collections import Counter
from datetime import timedelta
from fnmatch import fnmatchcase

import pytest
from pyspark.errors import StreamingQueryException

from fabgauge.settings import AS_OF, Destination
from fabgauge.sinks.outbox import Outbox
from fabgauge.streaming.edits import COUNT_COLUMNS, stream_edited_workbooks
from fabgauge.streaming.runner import Pace
from tests import brute_force as slow
from tests.support import (
    assert_same_rows,
    at,
    read_csv_lines,
    save,
    stopping,
    table_rows,
    write_tables,
)
from tests.xlsx import workbook

FIELDS = [
    {"field_name": "Value", "col_no": 3},
    {"field_name": "X", "col_no": 1, "side_row": 1},
]
JOB_SPECS = [
    (name, f"*{name}.xlsx", "Data", 2, 30, 1, 2, "XY", FIELDS)
    for name in ("rate", "width")
]


def expected_row_outcomes(spec, sheets, file_id, lots, published):
    """Yield the outcome of each non-empty row in a workbook version, updating `published`."""

    def get_cell_text(sheet, row_no, col_no):
        cell_type, value = sheets.get(sheet, {}).get((row_no, col_no), (None, None))
        return cell_type and (
            repr(value).removesuffix(".0") if cell_type == "number" else str(value)
        )

    main_sheet = spec["sheet_name"]
    for row_no in {
        row_no for row_no, _ in sheets[main_sheet] if row_no >= spec["first_row"]
    }:
        start = slow.time(get_cell_text(main_sheet, row_no, spec["start_col"]))
        content = [start, get_cell_text(main_sheet, row_no, spec["serial_col"])]
        for field in spec["field_list"]:
            location = (
                (spec["side_sheet"], field["side_row"])
                if field["side_row"]
                else (main_sheet, row_no)
            )
            content.append(get_cell_text(*location, field["col_no"]))
        key = (spec["operation_name"], file_id, row_no)
        if start is None:
            yield "bad_time"
        elif start < AS_OF - timedelta(days=spec["keep_days"]):
            yield "too_old"
        elif content[1] not in lots:
            yield "no_part"
        else:
            existing_row_outcome = (
                "rows_repeated" if published.get(key) == content else "rows_corrected"
            )
            yield existing_row_outcome if key in published else "rows_added"
            published[key] = content


def version_counts(data_dir):
    lots = slow.read_valid_lots(data_dir)
    published = {}
    seen_versions = set()
    for file in sorted(
        table_rows(data_dir, "share_scans"), key=lambda file: file["scan_no"]
    ):
        file_id = file["file_id"]
        scan_no = file["scan_no"]
        file_name = file["file_name"]
        version = (file_id, file["mtime"], len(file["file_bytes"]))
        seen_versions.add((scan_no, version))
        if (scan_no - 1, version) in seen_versions or file_name.startswith("~$"):
            continue
        for spec in table_rows(data_dir, "job_specs"):
            if fnmatchcase(file_name, spec["file_glob"]):
                sheets = slow.workbook_cells(file["file_bytes"])
                state = "unreadable" if sheets is None else "no_sheet"
                counts = Counter()
                if spec["sheet_name"] in (sheets or ()):
                    state, counts = "ok", Counter(
                        expected_row_outcomes(spec, sheets, file_id, lots, published)
                    )
                count_values = (
                    counts.total(),
                    *(counts[column] for column in COUNT_COLUMNS[1:]),
                )
                yield spec["operation_name"], file_id, scan_no, state, *count_values


def test_counts_match_reference_across_batch_sizes_and_restarts(
    spark, large_dir, tmp_path
):
    expected = list(version_counts(large_dir))
    assert len({row[3] for row in expected}) == 3 and all(map(any, zip(*expected)))
    for failure_point in ((Outbox, "stage", 2), (Outbox, "stage", 2, True)):
        with stopping(*failure_point), pytest.raises(
            StreamingQueryException, match="stopped by the test"
        ):
            stream_edited_workbooks(
                spark, large_dir, str(tmp_path), pace=Pace(batches=2)
            )
    assert_same_rows(stream_edited_workbooks(spark, large_dir, str(tmp_path)), expected)
    assert len(read_csv_lines(tmp_path)) == sum(row[-3] + row[-2] for row in expected)


@pytest.fixture
def watch(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", job_specs=JOB_SPECS, lots=[("12345", "P", "L")]
    )
    path_options = {"out_dir": f"{tmp_path}/out", "share": f"{tmp_path}/share"}
    return lambda **options: stream_edited_workbooks(
        spark, data_dir, **path_options, **options
    )


def test_edited_and_reverted_workbook_publishes_corrections(tmp_path, watch):
    original = {
        "A2": at("03-30"),
        "B2": 12345,
        "C2": 1.5,
        "A3": at("01-01"),
        "Z4": "remark",
    }
    resaved = original | {"B2": 12345.0, "A5": "2025/3/30", "B5": "12345"}
    for day, cells, x in (
        (2, original, 7),
        (3, resaved, 7),
        (4, resaved, 8),
        (1, original, 7),
    ):
        workbook_bytes = workbook({"Data": cells, "XY": {"A1": x}})
        save(tmp_path / "share/.bay/_rate.xlsx", workbook_bytes, at(f"03-0{day}"))
        counts_df = watch()
    assert_same_rows(
        counts_df.select("scan_no", *COUNT_COLUMNS),
        [
            (1, 3, 1, 1, 0, 1, 0, 0),
            (2, 4, 1, 1, 0, 1, 0, 1),
            (3, 4, 1, 1, 0, 0, 2, 0),
            (4, 3, 1, 1, 0, 0, 1, 0),
        ],
    )
    prefix = b"12345,P,2025-03-30 00:00:00,rate,Metrology,350,"
    suffixes = [b",7", b",8", b"1.5,7", b"1.5,7", b"1.5,8"]
    assert read_csv_lines(tmp_path / "out") == [prefix + suffix for suffix in suffixes]


def test_invalid_workbooks_and_blocked_operation_do_not_affect_others(tmp_path, watch):
    valid_workbook = workbook({"Data": {"A2": at("03-30"), "B2": "12345"}})
    edge_cases = {
        "empty": b"",
        "blank": workbook({"Data": {}}),
        "renamed": workbook({"data": {}}),
    }
    for name, content in {"": valid_workbook, **edge_cases}.items():
        save(tmp_path / f"share/{name}width.xlsx", content)
    save(tmp_path / "share/rate.xlsx", valid_workbook)
    (tmp_path / "first/rate_batch000000.csv").mkdir(parents=True)
    for attempt in ("first", "second"):
        counts_df = watch(
            destination=Destination(f"{tmp_path}/{attempt}", f"{tmp_path}/{attempt}")
        )
    expected_states = [
        ("ok", 1),
        ("ok", 1),
        ("ok", 0),
        ("unreadable", 0),
        ("no_sheet", 0),
    ]
    assert_same_rows(counts_df.select("file_state", "rows_added"), expected_states)
    for attempt, operation in (("first", "width"), ("second", "rate")):
        files = [path for path in (tmp_path / attempt).iterdir() if path.is_file()]
        assert len(files) == 2 and all(operation in path.name for path in files)
