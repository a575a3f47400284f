"""Test the file drop jobs against row-by-row reference implementations over the same files."""

from datetime import datetime, timedelta
from re import search
from statistics import mean

import pytest

from fabgauge.plans.drops import facet, scribe, scribe_reports
from fabgauge.settings import AS_OF
from fabgauge.streaming.drops import stream_scribe_checks, stream_workbook_ingest
from tests import brute_force as slow
from tests.brute_force import group_by, number
from tests.support import assert_same_rows, table_rows

MEASURES = ("length", "force", "unseparate", "peeling")
WEEK_BEFORE = AS_OF - timedelta(days=7)


@pytest.fixture(scope="module")
def checks(data_dir):
    return slow.scribe_checks(data_dir)


def numbers(check, field_names):
    return [number(check[name]) for name in field_names]


def distinct_complete_checks(checks, *required_fields):
    distinct = {(check["folder"], check["fields"]): check for check in checks}.values()
    return [
        check
        for check in distinct
        if check["at"] and None not in numbers(check, required_fields)
    ]


def parse_machine_number(text):
    match = search(r"\.([0-9]+)", text or "")
    return match and float(match[1])


def test_scribe_csv_scan(spark, data_dir, checks):
    expected = [
        (c["drop_id"], c["row_no"], c["mtime"], c["encoding"], *c["fields"])
        for c in checks
    ]
    assert {check["encoding"] for check in checks} == {"utf-8", "latin-1"}
    assert_same_rows(scribe.scribe_csv_scan(spark, data_dir), expected)


def test_scribe_documents_job(spark, data_dir, checks):
    lots = {
        lot["serial_no"]: list(lot.values()) for lot in table_rows(data_dir, "lots")
    }
    expected = [
        (
            c["drop_id"],
            c["row_no"],
            *lot,
            c["at"],
            c["operator"],
            c["scriber"],
            c["cleaving"],
            c["maker"],
            c["needle"],
            *numbers(c, MEASURES),
            slow.to_excel_day(c["at"]),
        )
        for c in checks
        if "$" not in c["file_name"]
        and c["at"]
        and c["at"] >= AS_OF - timedelta(days=15)
        if None not in numbers(c, MEASURES)
        and all(lot := lots.get((c["lot"] or "")[4:9], [None]))
    ]
    assert_same_rows(scribe.scribe_documents_job(spark, data_dir), expected)


def test_scribe_table_job(spark, data_dir, checks):
    expected = [
        (
            c["drop_id"],
            c["row_no"],
            f"BE_Scriber_Cleaving_{c['mtime']:%Y%m%d%H%M%S}.csv",
            c["at"],
            c["operator"],
            parse_machine_number(c["scriber"]),
            parse_machine_number(c["cleaving"]),
            c["lot"],
            c["maker"],
            *numbers(c, ("needle", *MEASURES)),
        )
        for c in checks
        if all(c["fields"]) and c["at"] and c["at"] >= datetime(2025, 2, 28, 12)
    ]
    assert_same_rows(scribe.scribe_table_job(spark, data_dir), expected)


def test_needle_usage(spark, data_dir, checks):
    valid_checks = distinct_complete_checks(
        checks, "needle", "force", "unseparate", "peeling"
    )
    expected = [
        (
            *needle_key,
            len(group),
            min(c["at"] for c in group),
            max(c["at"] for c in group),
            mean(number(c["force"]) for c in group),
            sum(number(c["unseparate"]) + number(c["peeling"]) for c in group),
            len({parse_machine_number(c["scriber"]) for c in group} - {None}),
        )
        for needle_key, group in group_by(
            valid_checks, lambda c: (c["maker"], number(c["needle"]))
        ).items()
        if needle_key[0]
    ]
    assert_same_rows(scribe_reports.needle_usage(spark, data_dir), expected)


def test_stream_scribe_checks(spark, data_dir, checks):
    valid_checks = distinct_complete_checks(checks, "unseparate", "peeling")
    expected = []
    for key, group in group_by(
        valid_checks, lambda c: (c["folder"], c["at"].date())
    ).items():
        defects = [numbers(check, ("unseparate", "peeling")) for check in group]
        defective_count = sum(max(pair) > 0 for pair in defects)
        expected.append((*key, len(group), defective_count, *map(sum, zip(*defects))))
    assert_same_rows(stream_scribe_checks(spark, data_dir), expected)


def test_scribe_defect_model_ranks_held_out_checks(spark, data_dir, checks):
    predictions = scribe_reports.scribe_defect_model(spark, data_dir).collect()
    expected = [
        (c["drop_id"], c["row_no"], c["at"], number(c["unseparate"]) > 0)
        for c in checks
        if c["at"] and c["at"] >= WEEK_BEFORE and None not in numbers(c, MEASURES[:3])
    ]
    assert_same_rows((row[:4] for row in predictions), expected)
    labels, probabilities = zip(*(row[3:] for row in predictions))
    assert slow.area_under_curve(list(zip(labels, probabilities))) >= 0.75
    assert mean(probabilities) == pytest.approx(mean(labels), abs=0.06)


def test_workbook_cell_scan(spark, data_dir):
    expected = []
    for drop in slow.read_matching_drops(data_dir, "[!~]*.xls[xm]"):
        sheets = slow.workbook_cells(drop["file_bytes"])
        if sheets is None:
            expected.append(
                (drop["drop_id"], 0, 0, 0, None, "unreadable", None, None, None)
            )
        for sheet_idx, (sheet_name, cells) in enumerate(
            (sheets or {}).items(), start=1
        ):
            for position, (cell_type, value) in cells.items():
                values = (
                    value if isinstance(value, t) else None
                    for t in (str, float, datetime)
                )
                expected.append(
                    (
                        drop["drop_id"],
                        sheet_idx,
                        *position,
                        sheet_name,
                        cell_type,
                        *values,
                    )
                )
    assert {row[5] for row in expected} == {
        "text",
        "number",
        "time",
        "bool",
        "error",
        "unreadable",
    }
    assert_same_rows(facet.workbook_cell_scan(spark, data_dir), expected)


def expected_facet_outcome(drop, lots):
    """Return a workbook's expected state, non-empty row count, and rows to publish."""
    sheets = slow.workbook_cells(drop["file_bytes"])
    if sheets is None or "4inchEML" not in sheets:
        return "unreadable" if sheets is None else "no_sheet", 0, []
    cells = sheets["4inchEML"]
    row_numbers = {row for row, col in cells if row >= 21 and 2 <= col <= 8}
    published = []
    for row_no in row_numbers:
        values = [
            cells.get((row_no, col_no), (None, None))[1] for col_no in range(2, 9)
        ]
        start, operator, location, serial, address, result, verdict = values
        start = slow.time(str(start))
        lot = lots.get(serial)
        if start and start >= AS_OF - timedelta(days=30) and lot:
            composite_serial = f"{serial}_{address}" if address else serial
            leading_fields = (
                drop["drop_id"],
                row_no,
                composite_serial,
                lot["part_number"],
                start,
                lot["lot9"],
            )
            published.append(
                (
                    *leading_fields,
                    operator,
                    address,
                    location,
                    number(str(result)),
                    verdict,
                )
            )
    return "ok", len(row_numbers), published


def test_facet_thickness_job(spark, data_dir):
    lots = slow.read_valid_lots(data_dir)
    drops_by_folder = group_by(
        slow.read_matching_drops(data_dir, "[!~]*facet_thk.xlsx"),
        lambda drop: drop["folder"],
    )
    latest_drops = (
        max(files, key=lambda f: (f["mtime"], f["drop_id"]))
        for files in drops_by_folder.values()
    )
    expected = [
        row for drop in latest_drops for row in expected_facet_outcome(drop, lots)[2]
    ]
    assert_same_rows(facet.facet_thickness_job(spark, data_dir), expected)


def test_stream_workbook_ingest(spark, data_dir):
    lots = slow.read_valid_lots(data_dir)
    expected = []
    for drop in slow.read_matching_drops(data_dir, "[!~]*facet_thk.xlsx"):
        state, rows_read, published = expected_facet_outcome(drop, lots)
        last_time = max((row[4] for row in published), default=None)
        expected.append((drop["drop_id"], state, rows_read, len(published), last_time))
    assert_same_rows(stream_workbook_ingest(spark, data_dir), expected)
