"""End-to-end tests from source files to published output, using synthetic plant data."""

import os
from pathlib import Path

import pytest

from fabgauge import cli
from fabgauge.plans.landing import land_share
from fabgauge.sources.tables import read_table
from fabgauge.streaming.drops import stream_scribe_checks, stream_workbook_ingest
from tests.support import assert_same_rows, at
from tests.xlsx import workbook

SETTINGS_DIR = Path(__file__).parent.parent / "examples/settings"
START = at("03-30 08:15")
CHECKS_CSV = "header\n2025/3/30,8:15,José,Scriber No.8,Cleaver No.2,25A1ZZ001,Acme,3,1.5,20,0,1\n"


def row(row_no, first_column, values):
    return {
        f"{chr(ord(first_column) + offset)}{row_no}": value
        for offset, value in enumerate(values)
    }


def bar_row(row_no, serial, reading):
    return row(
        row_no, "B", [START, "O&P", "", serial, *"vwxyz", reading, 2, 3, 4, 5, 3]
    )


def counter_row(row_no, time_of_day, count):
    location_fields = [1, "ＰＣ－１", 2, "Ａ－１２室", 3, "Load"]
    return row(
        row_no,
        "A",
        [row_no, 0, at(f"03-30 {time_of_day}"), *location_fields, *[0, count] * 6],
    )


def put(share_dir, path, content):
    (share_dir / path).parent.mkdir(parents=True, exist_ok=True)
    (share_dir / path).write_bytes(content)


def facet_workbook():
    return workbook(
        {"4inchEML": row(21, "B", [START, "OP1", "CE", "ZZ001", "B3", 98.5, "合格"])}
    )


@pytest.fixture(scope="module", autouse=True)
def one_session(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cli, "build_session", lambda master: spark)
        yield


def test_failed_job_returns_nonzero_exit_code(tmp_path):
    arguments = [
        f"--data={tmp_path}/none",
        f"--out={tmp_path}",
        "--as-of=2025-03-31T12:00",
    ]
    assert cli.main(["daily", *arguments, "--jobs", "cvd_thickness_job"]) == 1


def test_incremental_landing_decodes_only_changed_workbooks(spark, tmp_path):
    def save_workbook(name, text, mtime):
        put(tmp_path, f"share/{name}.xlsx", workbook({"S": {"A1": text}}))
        os.utime(tmp_path / f"share/{name}.xlsx", (mtime, mtime))

    save_workbook("same", "old", 1_700_000_000)
    save_workbook("edited", "old", 1_700_000_000)
    put(tmp_path, "share/mended.xlsx", bytes(len(workbook({"S": {"A1": "fix"}}))))
    os.utime(tmp_path / "share/mended.xlsx", (1_700_000_000, 1_700_000_000))
    land_share(spark, f"{tmp_path}/share", f"{tmp_path}/first")
    # This edit keeps the same mtime and size, so it only appears if the file is decoded again.
    save_workbook("same", "new", 1_700_000_000)
    save_workbook("edited", "now", 1_700_000_060)
    save_workbook("added", "add", 1_600_000_000)
    save_workbook("mended", "fix", 1_700_000_000)
    land_share(spark, f"{tmp_path}/share", f"{tmp_path}/second", f"{tmp_path}/first")
    cells_df = read_table(spark, f"{tmp_path}/second", "sheet_cells")
    assert_same_rows(
        cells_df.select("cell_text"), [("old",), ("now",), ("add",), ("fix",)]
    )
