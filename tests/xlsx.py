"""Helpers for building minimal in-memory XLSX workbooks for tests."""

import io
import zipfile
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from xml.sax.saxutils import escape, quoteattr

from fabgauge.operators.ranges import CellRange
from tests.brute_force import group_by

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

# Cell styles by index: General, a built-in date, a custom date, and a number with a unit.
STYLES_XML = f"""<styleSheet xmlns="{MAIN_NS}"><numFmts>
<numFmt numFmtId="164" formatCode="yyyy/m/d"/><numFmt numFmtId="165" formatCode='[Red]0.0"nm"\\s'/>
</numFmts><cellXfs>
<xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/>
</cellXfs></styleSheet>"""


def _cell_xml(address: str, value: object) -> str:
    if isinstance(value, datetime):
        serial_date = (value - datetime(1899, 12, 30)) / timedelta(days=1)
        return f'<c r="{address}" s="1"><v>{serial_date}</v></c>'
    if isinstance(value, str):
        return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
    return f'<c r="{address}"><v>{value}</v></c>'


def _rows(values: Mapping[str, object]) -> str:
    cells_by_row = group_by(
        values.items(), lambda cell: CellRange.parse(cell[0]).first_row
    )
    return "".join(
        f'<row r="{row_no}">{"".join(_cell_xml(*cell) for cell in cells)}</row>'
        for row_no, cells in sorted(cells_by_row.items())
    )


def workbook(
    sheets: Mapping[str, Mapping[str, object] | str],
    shared_strings: Sequence[str] = (),
    from_1904: bool = False,
) -> bytes:
    """Build an XLSX file from sheets given as address-to-value mappings or raw row XML."""
    parts = {
        "styles": STYLES_XML,
        "sharedStrings": f'<sst xmlns="{MAIN_NS}">{"".join(f"<si>{s}</si>" for s in shared_strings)}</sst>',
    }
    sheets_xml = ""
    for index, (name, content) in enumerate(sheets.items()):
        rows_xml = content if isinstance(content, str) else _rows(content)
        parts[f"s{index}"] = (
            f'<worksheet xmlns="{MAIN_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
        sheets_xml += f'<sheet name={quoteattr(name)} r:id="s{index}"/>'
    rels_xml = "".join(
        f'<Relationship Id="{p}" Type="{RELATIONSHIPS_NS}/{p}" Target="{p}.xml"/>'
        for p in parts
    )
    parts["workbook"] = (
        f'<workbook xmlns="{MAIN_NS}" xmlns:r="{RELATIONSHIPS_NS}">'
        f'<workbookPr date1904="{from_1904:d}"/><sheets>{sheets_xml}</sheets></workbook>'
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr(
            "xl/_rels/workbook.xml.rels", f"<Relationships>{rels_xml}</Relationships>"
        )
        for name, part_xml in parts.items():
            archive.writestr(f"xl/{name}.xml", part_xml)
    return buffer.getvalue()
