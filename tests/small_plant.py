"""Synthetic plant dataset with one workbook per job, each with a valid record and invalid ones."""

from pathlib import Path

from fabgauge.operators.ranges import column_number
from tests.support import at, sheet, write_tables

START = "2025-03-30 08:15:00"
END = "2025-03-30 09:00:00"
LOTS = [("ZZ001", "PN-1", "25A1ZZ001"), ("ZZ002", "PN-2", None)]
RULES = [(1, "material", "GaAs", "BAR", "CHIP", "COB"), (2, "tool", "sem2", "SEM #2")]
FILES = {
    1: "wg/wg_step.xlsx",
    2: "afm/afm_shape.xlsx",
    3: "probe/a/session.xlsx",
    4: "probe/a/no_sheet.xlsx",
    5: "coat/coater1_log.xlsm",
    6: " epi <8>/furnace8_log.xlsx",
    7: "cvd/worklog-1.xlsx",
    8: "cvd/worklog-2.xlsx",
    9: "particle/room/20250331.xls",
    10: "etch/a/SEM2_width.xlsx",
    11: "lab/rate.xlsx",
}
FIELDS = [{"field_name": "Spot", "col_no": 3}, {"field_name": "Value", "col_no": 4}]
JOB_SPECS = [
    (name, f"*{name.lower()}.xlsx", "Data", 2, 30, 1, 2, None, FIELDS)
    for name in ("Width", "Rate")
]
CHECKS_CSV = (
    "header\n"
    "2025/3/30,9:00,José,Scriber No.8,Cleaver No.2,25A1ZZ001,Acme,3,1.5,20,0,1\n"
    "2025/3/30,8:15,Kim,Scriber No.8,Cleaver No.2,25A1ZZ999,Acme,n/a,1.5,20,0,1\n"
).encode()


def row(
    file_id: int, sheet_name: str, row_no: int, first_column: str, values: list
) -> list[tuple]:
    """Build consecutive cells in one sheet row. A None value skips that column."""
    cells = enumerate(values, start=column_number(first_column))
    return [
        (file_id, sheet_name, 1, row_no, n, "text", str(v))
        for n, v in cells
        if v is not None
    ]


def column_cells(
    file_id: int, sheet_name: str, column: str, first_row: int, values: list
) -> list[tuple]:
    return sheet(
        file_id,
        sheet_name,
        {f"{column}{n}": v for n, v in enumerate(values, first_row)},
    )


def coating_run_cells(
    row_no: int, start: str, end: str, serials: str, material: str = "n-GaAs"
) -> list:
    cells = {
        "C": start,
        "D": "OP1",
        "G": end,
        "I": "OP2",
        "M": "AR",
        "Q": material,
        "R": serials,
    }
    return sheet(
        5,
        "作業記録",
        {f"{c}{row_no}": text for c, text in (cells | {"AG": 0.5}).items()},
    )


def _build_cells() -> list[tuple]:
    def step_height_cells(column: str, serial: str, first_value: object) -> list[tuple]:
        values = [*"123456789", first_value, 2, 3, 4, 5, 6, "不合格", 7, 8]
        return column_cells(
            1, "段差推移図", column, 2, [f"{START}\n{serial}\nEML", *values]
        )

    def afm_scan_cells(
        row_no: int, serial: str, start: str, first_value: object
    ) -> list[tuple]:
        metadata = [serial, "OP1", start, start, None, None, "AFM-2", "NG"]
        return row(2, "形状測定", row_no, "B", [*metadata, first_value, *range(2, 13)])

    def growth_batch_cells(
        row_no: int, recipe: str, wavelength: object, serials: list
    ) -> list[tuple]:
        metadata = [START, "B&1", recipe, *[None] * 7, "OP1", None, None, None]
        return row(
            6, "Sheet1", row_no, "A", [*metadata, wavelength, -0.5, *serials, 1, 2, 3]
        )

    return [
        *step_height_cells("C", "ZZ002", 1),
        *step_height_cells("D", "ZZ001", "n/a"),
        *afm_scan_cells(101, "ZZ001", START, 1),
        *afm_scan_cells(102, "ZZ001", END, "n/a"),
        *afm_scan_cells(103, "ZZ999", "2025-03-29", 1),
        *sheet(3, "macro", {"E4": "T7-left", "C11": "ZZ001_B2-1", "G11": "ZZ001_A1-1"}),
        *sheet(3, "macro", {"K11": "ZZ001_A1-2", "O11": "ZZ001_C3-1"}),
        *row(
            3,
            "macro",
            214,
            "C",
            [-2, 5, -2, 6, -3, 1, -3, 2, -4, 3, -4, 1, "n/a", 1, 1, 1],
        ),
        *coating_run_cells(1001, START, END, "150-ZZ001 (half)/200-ZZ002"),
        *coating_run_cells(1002, START, "2025-03-31", "150-ZZ003", "glass"),
        *growth_batch_cells(
            7, " R_QJ-12345 ]]>\r\n", 1310, ["ZZ001 (rework)", None, "ZZ999"]
        ),
        *growth_batch_cells(8, " ", 1310, ["ZZ002", None, None]),
        *growth_batch_cells(9, "R_QJ-12345", "n/a", ["ZZ002", None, None]),
        *column_cells(7, "BHメサ", "G", 20, [START, "OLD", "ZZ001", "A1", 9, "OP1"]),
        *column_cells(
            7, "BHメサ (2)", "G", 20, [START, "QJ-70410-1", "ZZ001", "A1", 1.5, "OP1"]
        ),
        *column_cells(
            7, "電流狭窄用", "G", 20, [START, "PN-1", "ZZ001", "A1", 2.5, 1.45, "OP,2"]
        ),
        *column_cells(8, "BHメサ", "G", 20, [START, "PN-1"]),
        *row(10, "Data", 2, "A", [START, "ZZ002", "A1", 1.25]),
        *row(11, "Data", 2, "A", [START, "ZZ001", "B2", 7]),
    ]


def _reading_row(row_no: int, time: str, count: int) -> tuple:
    location = ("1", "ＰＣ－１", "2", "Ａ－１", "3", "Load")
    return (
        9,
        row_no,
        str(row_no),
        "0",
        f"2025-{time}",
        *location,
        *("0", str(count)) * 6,
    )


def write_plant_tables(
    folder: Path, extra_cells: list[tuple] = (), **overrides: list
) -> str:
    """Write the plant dataset to `folder`, with optional extra cells and table overrides."""
    files = [
        (n, *path.rsplit("/", 1), at("03-30 10:00"), 1) for n, path in FILES.items()
    ]
    readings = [("03-30 08:10", 5), ("03-30 09:10", 9), ("03-31 00:00", 4)]
    default_tables = {
        "share_files": files,
        "sheet_cells": [*_build_cells(), *extra_cells],
        "lots": LOTS,
        "match_rules": RULES,
        "job_specs": JOB_SPECS,
        "file_drops": [
            (n, f"l{n}", "dailycheck.csv", at("03-30 10:00"), CHECKS_CSV)
            for n in (1, 2)
        ],
        "particle_readings": [
            _reading_row(n, *reading) for n, reading in enumerate(readings, start=2)
        ],
    }
    return write_tables(folder, **default_tables | overrides)
