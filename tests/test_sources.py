"""Tests for reading workbooks, CSV files, text files and folders. Corrupt inputs are synthetic."""

import sys
from random import Random
from unittest.mock import Mock

import duckdb
import pytest

from fabgauge.operators.ranges import CellRange
from fabgauge.plans.drops.facet import workbook_cell_scan
from fabgauge.plans.drops.scribe import scribe_csv_scan
from fabgauge.sources.csv_files import scan_csv_files
from fabgauge.sources.files import read_listed_files
from fabgauge.sources.lots import LotDatabase
from fabgauge.sources.text import alias_csv_fields, scan_csv, scan_text_lines
from fabgauge.sources.walk import list_files
from fabgauge.sources.workbooks import LEGACY_SIGNATURE, decode_workbook, scan_workbooks
from tests import brute_force as slow
from tests.support import assert_same_rows, create_df, save, write_tables
from tests.xlsx import workbook

ALL_CELL_TYPES_XML = """
<row r="2">
  <c r="A2" t="s"><v>0</v></c><c t="s"><v>1</v></c><c r="D2" s="1"/>
  <c r="AA2" t="inlineStr"><is><t xml:space="preserve"> a_x000D_b </t></is></c>
</row>
<row>
  <c><f>1+1</f><v>2</v></c><c t="str"><f>A1</f><v>cached</v></c><c><f>NOW()</f></c>
  <c t="b"><v>0</v></c><c t="e"><v>#N/A</v></c>
  <c s="1"><v>45747.4999999</v></c><c s="2"><v>45747</v></c><c s="3"><v>1.5E-3</v></c>
</row>
"""
SHARED_STRINGS = [
    "<t>plain</t>",
    "<r><t>合</t></r><r><t>格</t></r><rPh><t>ゴウカク</t></rPh>",
]


def create_drops_df(spark, *contents):
    return create_df(spark, "drop_id bigint, file_bytes binary", enumerate(contents))


def generate_random_files(seed, tokens):
    rng = Random(seed)
    return [b"".join(rng.choices(tokens, k=rng.randrange(30))) for _ in range(1500)]


def test_decodes_all_cell_types(spark):
    cells_df = scan_workbooks(
        create_drops_df(spark, workbook({"表": ALL_CELL_TYPES_XML}, SHARED_STRINGS))
    )
    assert_same_rows(
        cells_df.select("row_no", "col_no", "cell_kind", "cell_text"),
        [
            (2, 1, "text", "plain"),
            (2, 2, "text", "合格"),
            (2, 27, "text", " a\rb "),
            (3, 1, "number", "2"),
            (3, 2, "text", "cached"),
            (3, 4, "bool", "FALSE"),
            (3, 5, "error", "#N/A"),
            (3, 6, "time", "2025-03-31 12:00:00"),
            (3, 7, "time", "2025-03-31 00:00:00"),
            (3, 8, "number", "1.5E-3"),
        ],
    )


def test_respects_1904_date_system(spark):
    content = workbook({"S": '<row><c s="1"><v>1.5</v></c></row>'}, from_1904=True)
    assert (
        scan_workbooks(create_drops_df(spark, content)).first().cell_text
        == "1904-01-02 12:00:00"
    )


def test_corrupt_workbook_yields_one_error_row_without_failing_scan(spark):
    valid = workbook({"Other": {"B2": 1}, "S": {"A1": 2, "B2": 3}})
    malformed = workbook({"S": "<row><c><v>1</v></c></row><row><c>"})
    files = [valid, workbook({"Other": {}}), valid[:200], malformed, b""]
    cells_df = scan_workbooks(create_drops_df(spark, *files), "S", "B2:C")
    unreadable_rows = [
        (file_id, 0, 0, "unreadable") for file_id in range(2, len(files))
    ]
    assert_same_rows(
        cells_df.select("file_id", "sheet_idx", "row_no", "cell_kind"),
        [(0, 2, 2, "number"), (1, 0, 0, "no_sheet"), *unreadable_rows],
    )


def test_missing_decoder_is_not_reported_as_corruption(monkeypatch):
    monkeypatch.setitem(sys.modules, "xlrd", None)
    (cells,) = decode_workbook(1, LEGACY_SIGNATURE, None, CellRange())
    assert cells["cell_kind"].to_pylist() == ["no_decoder"]


def test_reads_legacy_workbooks_with_xlrd_when_installed(monkeypatch):
    xlrd = Mock(XL_CELL_NUMBER=2, XL_CELL_DATE=3, XL_CELL_BOOLEAN=4, XL_CELL_ERROR=5)
    xlrd.error_text_from_code = {42: "#N/A"}
    raw_cells = enumerate(["", "text", 7.0, 45747.5, 1, 42])
    book = xlrd.open_workbook.return_value
    book.datemode = 0
    book.sheet_names.return_value = ["S"]
    book.sheet_by_name("S").get_rows.return_value = [
        [Mock(ctype=t, value=v) for t, v in raw_cells]
    ]
    monkeypatch.setitem(sys.modules, "xlrd", xlrd)
    (cells,) = decode_workbook(1, LEGACY_SIGNATURE, None, CellRange())
    assert [tuple(cell.values())[4:] for cell in cells.to_pylist()] == [
        (2, "text", "text"),
        (3, "number", "7"),
        (4, "time", "2025-03-31 12:00:00"),
        (5, "bool", "TRUE"),
        (6, "error", "#N/A"),
    ]


def test_csv_records_match_standard_library(spark):
    tokens = [b"a", b" ", b",", b",", b'"', b'""', b"\n", b"\r\n", "é".encode()]
    files = generate_random_files(1, tokens) + generate_random_files(
        2, [*tokens, b"\xe9"]
    )
    files.append(b"\xef\xbb\xbf\nheader\n" + b'"' + b'long ""\n' * 10_000 + b'"')
    expected = []
    for drop_id, content in enumerate(files):
        encoding, records = slow.parse_csv_records(content, 3)
        expected += [
            (drop_id, encoding, n, *fields) for n, fields in enumerate(records, start=2)
        ]
    assert_same_rows(
        scan_csv(create_drops_df(spark, *files), ["x", "y", "z"]), expected
    )


@pytest.mark.parametrize("split_bytes", [1, 7, 25])
def test_split_csv_scan_matches_whole_file_scan(spark, tmp_path, split_bytes):
    tokens = [
        b"x",
        b",",
        b",",
        b'"',
        b'"',
        b'""',
        b"\n",
        b"\n",
        b"\r\n",
        b"\r",
        "é".encode(),
    ]
    files = (
        generate_random_files(5, tokens)[:100]
        + generate_random_files(6, [*tokens, b"\xe9"])[:100]
    )
    files += [b"\xef\xbb\xbf" + content for content in files[::2]]
    for drop_id, content in enumerate(files):
        save(tmp_path / str(drop_id), content)
    listing = [(n, f"{tmp_path}/{n}", len(content)) for n, content in enumerate(files)]
    listing = create_df(
        spark, "drop_id long, location string, size_bytes long", listing
    )
    records_df = scan_csv_files(listing, split_bytes).filter("row_no > 1")
    assert_same_rows(
        records_df.select(
            "drop_id", "file_encoding", "row_no", *alias_csv_fields("wxyz")
        ),
        scan_csv(create_drops_df(spark, *files), "wxyz"),
    )


def test_large_file_is_split_across_tasks_with_file_level_encoding_detection(
    spark, tmp_path
):
    lines = (f'{n},"é\n{n}"\r\n'.encode() for n in range(2, 20_000))
    save(tmp_path / "dailycheck.csv", b"".join([b"header\n", *lines, b"20000,\xe9"]))
    records_df = scribe_csv_scan(spark, "unused", str(tmp_path), split_bytes=10_000)
    rows = records_df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert len({row.task for row in rows}) > 1
    assert sorted(
        (row.row_no, int(row.date_text), row.file_encoding) for row in rows
    ) == [(n, n, "latin-1") for n in range(2, 20_001)]


def test_text_lines_match_standard_library(spark):
    tokens = [
        b"a",
        b" ",
        b"\n",
        b"\r",
        b"\r\n",
        b"\x0c",
        *(c.encode() for c in "作\u2028\ufeff"),
    ]
    files = generate_random_files(3, tokens) + generate_random_files(
        4, [*tokens[:5], "作者".encode("gbk")]
    )
    files.append(b"\xff\xfe")
    expected = [(len(files) - 1, 0, "unreadable", None)]
    for drop_id, content in enumerate(files):
        encoding, lines = slow.decode_text_lines(content)
        expected += [
            (drop_id, n, encoding, line) for n, line in enumerate(lines, start=1)
        ]
    assert_same_rows(scan_text_lines(create_drops_df(spark, *files)), expected)


def test_file_ids_match_between_listing_and_read(spark, tmp_path):
    share_dir = tmp_path / "my share"
    (share_dir / "line 1/測定").mkdir(parents=True)
    (share_dir / "line 1/測定/100%.csv").write_bytes(b"abc")
    (share_dir / "top.txt").write_bytes(b"x")
    listing_df = list_files(spark, str(share_dir))
    expected = [("line 1/測定", "100%.csv", 3), ("", "top.txt", 1)]
    assert_same_rows(listing_df.select("folder", "file_name", "size_bytes"), expected)
    (file_row,) = read_listed_files(
        listing_df.filter("size_bytes = 3"), f"{share_dir}/"
    ).collect()
    assert file_row.file_bytes == b"abc"
    assert file_row.drop_id == listing_df.filter("size_bytes = 3").first().file_id


def test_folder_and_table_sources_return_same_cells(spark, tmp_path):
    files = {
        "empty.xlsx": b"",
        "junk.xlsm": b"PK",
        "_led.xlsx": workbook({"S": {"B2": 1}}),
    }
    (tmp_path / "share/_old").mkdir(parents=True)
    for name, content in files.items():
        (tmp_path / "share/_old" / name).write_bytes(content)
    drop_rows = [
        (n, "_old", name, None, content)
        for n, (name, content) in enumerate(files.items())
    ]
    data_dir = write_tables(tmp_path / "data", file_drops=drop_rows)
    folder_cells_df = workbook_cell_scan(
        spark, data_dir, share=f"{tmp_path}/share"
    ).drop("drop_id")
    assert folder_cells_df.count() == 3
    assert_same_rows(
        folder_cells_df, workbook_cell_scan(spark, data_dir).drop("drop_id")
    )


@pytest.mark.parametrize("split_at", [(), ("K",), ("5", "A'", "P")])
def test_jdbc_partition_predicates_cover_each_lot_exactly_once(split_at):
    serials = ["", "5", "A", "A'", "K", "P0", "z"]
    fetched_serials = [
        serial
        for predicate in LotDatabase(
            "jdbc:none", "lots", split_at=split_at
        ).predicates()
        for (serial,) in duckdb.sql(
            f"FROM (SELECT unnest(?) AS serial_no) WHERE {predicate}", params=[serials]
        ).fetchall()
    ]
    assert fetched_serials == serials
