"""Decode workbook bytes into the long-format cell table, one workbook at a time on the executors.

The Python workers only extract cell values. Casting, reshaping and validation run in
Spark, using the same logic as for previously landed cells.
"""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta
from itertools import batched
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame

from fabgauge.operators.ranges import CellRange, column_number
from fabgauge.sources.tables import SCHEMAS

UNREADABLE = "unreadable"
NO_SHEET = "no_sheet"
NO_DECODER = "no_decoder"
TAB = "tab"

# Excel's built-in date and time format IDs, and the epochs of its two date systems.
DATE_FORMAT_IDS = {*range(14, 23), *range(45, 48)}
EPOCH_1900 = datetime(1899, 12, 30)
EPOCH_1904 = datetime(1904, 1, 1)
LEGACY_SIGNATURE = b"\xd0\xcf\x11\xe0"

CELLS_PER_BATCH = 50_000
ARROW_CELL_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "sheet_name": pa.string(),
        "sheet_idx": pa.int32(),
        "row_no": pa.int32(),
        "col_no": pa.int32(),
        "cell_kind": pa.string(),
        "cell_text": pa.string(),
    }
)

Cell = tuple[int, int, str, str]
# One required sheet, a set of optional sheets, or None for all sheets.
SheetSelector = str | frozenset[str] | None


def _convert_time_cell(serial_date: str | float, epoch: datetime) -> tuple[str, str]:
    try:
        return "time", str(epoch + timedelta(seconds=round(float(serial_date) * 86400)))
    except (OverflowError, ValueError):
        return "number", str(serial_date)


def _is_date_format(format_code: str) -> bool:
    placeholders = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", format_code)
    return re.search("[ymdhs]", placeholders, re.IGNORECASE) is not None


class _OpenXmlWorkbook:
    """Reader for the stored cell values of an .xlsx or .xlsm file."""

    def __init__(self, content: bytes):
        self.archive = zipfile.ZipFile(io.BytesIO(content))
        workbook = ElementTree.fromstring(self.archive.read("xl/workbook.xml"))
        self.ns = workbook.tag.removesuffix("workbook")
        part_paths = {}
        for rel in ElementTree.fromstring(
            self.archive.read("xl/_rels/workbook.xml.rels")
        ):
            target = posixpath.normpath(posixpath.join("/xl", rel.get("Target")))[1:]
            part_paths[rel.get("Id")] = part_paths[
                posixpath.basename(rel.get("Type"))
            ] = target
        self.sheets = {
            sheet.get("name"): next(
                part_paths[v] for k, v in sheet.items() if k.endswith("}id")
            )
            for sheet in workbook.iter(f"{self.ns}sheet")
        }
        date1904_flags = [
            node.get("date1904") for node in workbook.iter(f"{self.ns}workbookPr")
        ]
        self.epoch = (
            EPOCH_1904 if {"1", "true"}.intersection(date1904_flags) else EPOCH_1900
        )
        self.strings = [
            self._text(item)
            for item in self._stream(part_paths.get("sharedStrings"), "si")
        ]
        self.date_styles = self._date_styles(part_paths.get("styles"))

    def cells(self, sheet: str) -> Iterator[Cell]:
        row_no = 0
        for row in self._stream(self.sheets[sheet], "row"):
            row_no, col_no = int(row.get("r", row_no + 1)), 0
            for cell in row.findall(f"{self.ns}c"):
                col_letters = cell.get("r", "").rstrip("0123456789")
                col_no = column_number(col_letters) if col_letters else col_no + 1
                yield row_no, col_no, *self._value(cell)

    def _value(self, cell: ElementTree.Element) -> tuple[str, str]:
        cell_type = cell.get("t", "n")
        raw_value = cell.findtext(f"{self.ns}v")
        if cell_type == "inlineStr":
            return "text", "".join(map(self._text, cell.findall(f"{self.ns}is")))
        if not raw_value:
            return "text", ""
        if cell_type == "n":
            is_date = int(cell.get("s", 0)) in self.date_styles
            return (
                _convert_time_cell(raw_value, self.epoch)
                if is_date
                else ("number", raw_value)
            )
        if cell_type == "s":
            return "text", self.strings[int(raw_value)]
        if cell_type == "b":
            return "bool", "TRUE" if raw_value in ("1", "true") else "FALSE"
        if cell_type == "d":
            return "time", raw_value[:19].replace("T", " ")
        return "error" if cell_type == "e" else "text", raw_value

    def _text(self, item: ElementTree.Element) -> str:
        """Concatenate plain text and rich text runs, excluding phonetic hints."""
        runs = (item, *item.findall(f"{self.ns}r"))
        text = "".join(run.findtext(f"{self.ns}t", "") for run in runs)
        return re.sub(
            "_x(00[0-9A-Fa-f]{2})_", lambda match: chr(int(match[1], 16)), text
        )

    def _date_styles(self, part_path: str | None) -> set[int]:
        if part_path is None:
            return set()
        styles = ElementTree.fromstring(self.archive.read(part_path))
        is_date = dict.fromkeys(DATE_FORMAT_IDS, True)
        for num_fmt in styles.iterfind(f"{self.ns}numFmts/{self.ns}numFmt"):
            is_date[int(num_fmt.get("numFmtId"))] = _is_date_format(
                num_fmt.get("formatCode", "")
            )
        formats = styles.iterfind(f"{self.ns}cellXfs/{self.ns}xf")
        return {
            i
            for i, style in enumerate(formats)
            if is_date.get(int(style.get("numFmtId", 0)))
        }

    def _stream(
        self, part_path: str | None, tag_name: str
    ) -> Iterator[ElementTree.Element]:
        if part_path is None:
            return
        qualified_tag = self.ns + tag_name
        with self.archive.open(part_path) as source:
            for _, node in ElementTree.iterparse(source):
                if node.tag == qualified_tag:
                    yield node
                    node.clear()


class _LegacyWorkbook:
    """Reader for the stored cell values of a binary .xls file. Needs the optional `xlrd` package."""

    def __init__(self, content: bytes):
        import xlrd

        self.xlrd = xlrd
        self.book = xlrd.open_workbook(file_contents=content, on_demand=True)
        self.sheets = self.book.sheet_names()

    def cells(self, sheet: str) -> Iterator[Cell]:
        for row_no, row in enumerate(
            self.book.sheet_by_name(sheet).get_rows(), start=1
        ):
            for col_no, cell in enumerate(row, start=1):
                yield row_no, col_no, *self._value(cell.ctype, cell.value)

    def _value(self, cell_type: int, value: object) -> tuple[str, str]:
        if cell_type == self.xlrd.XL_CELL_DATE:
            return _convert_time_cell(
                value, EPOCH_1904 if self.book.datemode else EPOCH_1900
            )
        if cell_type == self.xlrd.XL_CELL_NUMBER:
            return "number", repr(value).removesuffix(".0")
        if cell_type == self.xlrd.XL_CELL_BOOLEAN:
            return "bool", "TRUE" if value else "FALSE"
        if cell_type == self.xlrd.XL_CELL_ERROR:
            return "error", self.xlrd.error_text_from_code[value]
        return "text", value


def _to_record_batches(rows: Iterable[tuple]) -> list[pa.RecordBatch]:
    chunks = batched(rows, CELLS_PER_BATCH)
    return [
        pa.record_batch(list(zip(*chunk)), schema=ARROW_CELL_SCHEMA) for chunk in chunks
    ]


def decode_workbook(
    file_id: int, content: bytes, sheet: SheetSelector, cell_range: CellRange
) -> list[pa.RecordBatch]:
    """Return the selected cells of one workbook, or a single error row if it cannot be decoded.

    Corruption may only be detected at the end of the file, so all cells are buffered until then,
    as Arrow batches to save memory.
    """
    try:
        is_legacy = content.startswith(LEGACY_SIGNATURE)
        workbook = _LegacyWorkbook(content) if is_legacy else _OpenXmlWorkbook(content)
        if isinstance(sheet, str) and sheet not in workbook.sheets:
            return _to_record_batches([(file_id, None, 0, 0, 0, NO_SHEET, sheet)])
        optional_sheets = sheet if isinstance(sheet, frozenset) else ()
        sheets = list(enumerate(workbook.sheets, start=1))
        marker_rows = [
            (file_id, name, idx, 0, 0, TAB, "")
            for idx, name in sheets
            if name in optional_sheets
        ]
        return _to_record_batches(marker_rows) + _to_record_batches(
            (file_id, name, sheet_idx, row_no, col_no, kind, text)
            for sheet_idx, name in sheets
            if sheet in (None, name) or name in optional_sheets
            for row_no, col_no, kind, text in workbook.cells(name)
            if text and cell_range.holds(row_no, col_no)
        )
    except MemoryError:
        raise
    except ImportError as error:
        return _to_record_batches([(file_id, None, 0, 0, 0, NO_DECODER, str(error))])
    except Exception as error:
        # Catch broadly: a corrupt file can raise from the zip, zlib, XML or number parsers.
        return _to_record_batches([(file_id, None, 0, 0, 0, UNREADABLE, repr(error))])


def scan_workbooks(
    files_df: DataFrame, sheet: SheetSelector = None, area: str = "A1:"
) -> DataFrame:
    """Decode workbooks into the `sheet_cells` schema, using each `drop_id` as the `file_id`.

    Formulas return their cached values, and date-formatted numbers become timestamps. `sheet` and
    `area` are applied while decoding, because Catalyst cannot push filters into a Python worker.
    A file that is corrupt or lacks `sheet` yields one error row at position 0 instead of failing
    its task: `cell_kind` is `unreadable` or `no_sheet`, and `cell_text` has the details. A binary
    workbook on an executor without `xlrd` is marked `no_decoder` rather than treated as corrupt.
    If `sheet` is a set, each sheet that exists gets a `tab` marker row at position 0, even if empty.
    """
    cell_range = CellRange.parse(area)

    def decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_id, content in zip(*batch.columns):
                yield from decode_workbook(
                    file_id.as_py(), content.as_py(), sheet, cell_range
                )

    return files_df.select("drop_id", "file_bytes").mapInArrow(
        decode_files, SCHEMAS["sheet_cells"]
    )
