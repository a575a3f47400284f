"""Generate a fuzzed copy of the input tables that still conforms to their schemas.

All edge-case values below are synthetic test data.
"""

import json
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from fabgauge.sources.tables import SCHEMAS, get_table_path

BLANK_STRINGS = ["", " ", "\u3000\t", "\u00a0"]
NUMBER_STRINGS = [
    "nan",
    "Infinity",
    "1d",
    "1e999",
    " 12.5\t",
    "-0",
    "+.5e1",
    "7.",
    "１２",
    "1,5",
    "0x1p3",
]
TIMESTAMP_STRINGS = [
    "2025-03-30",
    " 2025/3/30 7:05\u00a0",
    "2025-3-31T9.08.07",
    "2025-02-30",
    "2025-03/30",
    "2025-03-30 24:00",
    "2025-03-30 10:00:60",
    "2025-03-30T10:00",
    "2025-03-30 10:00:00Z",
    "2025-03-09 02:30",
    "1500-01-01 1:00",
    "9000-12-31 23:59:59",
]
SPECIAL_STRINGS = [
    'a,"b"\r\n<&>',
    "\x01",
    "😀",
    "../..",
    "null",
    "ß" * 300,
    "LDアレイ_",
    "合格",
    "a_b-c-d",
    "/ /",
]
EDGE_CASE_STRINGS = [
    *BLANK_STRINGS,
    *NUMBER_STRINGS,
    *TIMESTAMP_STRINGS,
    *SPECIAL_STRINGS,
]

CSV_RECORDS = [
    b"",
    b",,,",
    b'""',
    b'2025/3/30,9:00,"O""Neil,\r\nJr",No.03,.7x,25A1,"",1e1,1,2,0,0,surplus',
    b"2025/3/30,9:00,short",
    b" 2025/3/30,9:00 ,OP1,No,No.,lot, maker ,07, 1 ,nan,1,-1",
]
URL_LIST_LINES = [
    b"",
    b"\r",
    b" see http://a.example/x\ty https://b.example",
    b"HTTP://c",
    b"http:// ",
]
HTML_FRAGMENTS = [
    "<!-- <p>" + "hidden " * 9 + "<meta name=author content=hidden> -->",
    "<script>let a = '<p>" + "hidden " * 9 + "</p>'</script>",
    "<P title='a>b'>" + "x &lt;y&#x3e; &amp <b>z</b><br/> " * 6,
    "<p>\u3000"
    + "😀" * 51
    + "&nbsp;</p><p>"
    + "😀" * 50
    + "</p><pre>not a paragraph</pre>",
    "<META CONTENT=' A &amp; B ' NAME=author><meta property=pubdate content=''>",
]
JSON_BODIES = [
    None,
    "",
    "{}",
    '{"results": null}',
    '{"results": [{"url": "u"}]} trailing',
    json.dumps(
        {"results": [{"url": ""}, {"url": "u", "title": "", "content": "😀\n"}, {}]}
    ),
    json.dumps(
        {"choices": [], "candidates": [{"content": {"parts": [{"text": "```<HTML>"}]}}]}
    ),
    json.dumps({"choices": [{"message": {"content": ""}}]}),
]

# String columns excluded from fuzzing (keys and other special content), and non-nullable columns.
PRESERVED_COLUMNS = {
    "folder",
    "file_name",
    "sheet_name",
    "cell_kind",
    "call_kind",
    "page_url",
}
NON_NULL_COLUMNS = {"cell_text", "operation_name"}

FIELDS = [
    {"field_name": "same", "col_no": 3, "dtype": "int"},
    {"field_name": "same", "col_no": 3, "dtype": "bool"},
    {"field_name": "far", "col_no": 9000, "dtype": "str"},
    {"field_name": "side", "col_no": 2, "side_row": 22, "dtype": "datetime"},
    {"field_name": "untyped", "col_no": 4},
    {"dtype": "decimal"},
    None,
]
EXTRA_SETTINGS = {
    "job_specs": [
        ("a/b,'c", "*mesa*", "Data", -1, 400, 2, 4, "Data", FIELDS),
        ("", "**.xlsm", "レート", 25, 9, 2, 5, None, FIELDS),
        ("No fields", "*etch_rate*", "レート", 1, 0, 2, 5, "Absent", []),
        ("No files", "%_\\[*", "Data", 1, 30, 1, 1, None, FIELDS),
    ],
    "match_rules": [
        (-1, "material", "'%\\", "odd", "", None),
        (98, "material", "", "any", "chip", "cob"),
        (99, "tool", ".XLSM", "", None, None),
    ],
}


def _random_edge_case_value(rng: Random, row: dict, column: str) -> object:
    value = row[column]
    if column == "file_bytes":
        extra_lines = {"csv": CSV_RECORDS, "txt": URL_LIST_LINES}.get(
            row["file_name"][-3:], []
        )
        return b"\n".join([value, *rng.sample(extra_lines, len(extra_lines))])
    if column in ("html", "page_html"):
        return rng.choice(
            [None, *(fragment + (value or "") for fragment in HTML_FRAGMENTS)]
        )
    if column == "body_json":
        return rng.choice(JSON_BODIES) if rng.random() < 0.4 else value
    if not isinstance(value, str) or column in PRESERVED_COLUMNS or rng.random() > 0.04:
        return value
    return rng.choice(
        EDGE_CASE_STRINGS
        if column in NON_NULL_COLUMNS
        else [*EDGE_CASE_STRINGS, *[None] * 10]
    )


def write_fuzzed_tables(source_dir: str, target_dir: Path, seed: int = 1) -> str:
    """Write shuffled copies of the `source_dir` tables with edge cases injected and rows dropped."""
    rng = Random(seed)
    for name in SCHEMAS:
        table = pq.read_table(get_table_path(source_dir, name))
        rows = table.to_pylist()
        if name == "measurement_rows":
            rows = list(
                {(r["file_id"], r["row_no"], r["saved_at"]): r for r in rows}.values()
            )
        if name in EXTRA_SETTINGS:
            rows += [dict(zip(table.column_names, row)) for row in EXTRA_SETTINGS[name]]
        else:
            fuzz_columns, sampled_rows = table.column_names[1:], (
                row for row in rows if rng.random() > 0.02
            )
            rows = [
                row
                | {col: _random_edge_case_value(rng, row, col) for col in fuzz_columns}
                for row in sampled_rows
            ]
        if name == "measurement_rows":
            rows += rng.sample(rows, 20) * (len(rows) // 40)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema),
            get_table_path(str(target_dir), name),
        )
    return str(target_dir)
