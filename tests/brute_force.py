"""Slow, row-by-row reference implementations used to verify the Spark jobs."""

import csv
import io
import json
import math
import re
import statistics
import zipfile
from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import datetime, timedelta
from fnmatch import fnmatchcase
from html.parser import HTMLParser
from xml.dom import minidom

import regex

from tests.support import table_rows

CHECK_FIELDS = "date time operator scriber cleaving lot maker needle length force unseparate peeling".split()
TAGS = {"論文標題:": 0, "作者:": 1, "摘要:": 2, "期刊:": 3, "發表年份:": 4}


def trim(text: str) -> str:
    return regex.sub(r"\A\p{White_Space}+|\p{White_Space}+\Z", "", text)


def number(text: str | None) -> float | None:
    text = trim(text or "")
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        return float(text) if math.isfinite(float(text)) else None
    return None


def time(text: str | None) -> datetime | None:
    text = trim(text or "")
    time_pattern = r"( \d\d?:\d\d(:\d\d)?|T\d\d?:\d\d:\d\d|T\d\d?\.\d\d\.\d\d)?"
    if not re.fullmatch(r"\d{4}([-/])\d\d?\1\d\d?" + time_pattern, text, re.ASCII):
        return None
    try:
        return datetime(*map(int, re.findall("[0-9]+", text)))
    except ValueError:
        return None


def to_excel_day(timestamp: datetime) -> int:
    return (timestamp - datetime(1899, 12, 30)).days


def group_by(rows: Iterable, key: Callable) -> dict[object, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def read_matching_drops(data_dir: str, glob: str) -> list[dict]:
    rows = table_rows(data_dir, "file_drops")
    return [row for row in rows if fnmatchcase(row["file_name"], glob)]


def read_valid_lots(data_dir: str) -> dict[str, dict]:
    lots = table_rows(data_dir, "lots")
    return {
        lot["serial_no"]: lot
        for lot in lots
        if lot["part_number"] not in (None, "LDアレイ_")
    }


def read_latest_rows(data_dir: str) -> list[dict]:
    sorted_rows = sorted(
        table_rows(data_dir, "measurement_rows"), key=lambda row: row["saved_at"]
    )
    latest_by_key = {(row["file_id"], row["row_no"]): row for row in sorted_rows}
    return [
        row | {"start": time(row["start_text"]), "result": number(row["result_text"])}
        for _, row in sorted(latest_by_key.items())
    ]


def parse_csv_records(
    content: bytes, num_columns: int
) -> tuple[str, list[list[str | None]]]:
    try:
        encoding, text = "utf-8", content.decode("utf-8-sig")
    except UnicodeDecodeError:
        encoding, text = "latin-1", content.decode("latin-1")
    records = [
        record for record in csv.reader(io.StringIO(text, newline="")) if record
    ][1:]
    return encoding, [
        [field or None for field in (r + [""] * num_columns)[:num_columns]]
        for r in records
    ]


def scribe_checks(data_dir: str) -> list[dict]:
    checks = []
    for file_drop in read_matching_drops(data_dir, "dailycheck*.csv"):
        encoding, records = parse_csv_records(
            file_drop["file_bytes"], len(CHECK_FIELDS)
        )
        for row_no, fields in enumerate(records, start=2):
            timestamp = time(f"{fields[0]} {fields[1]}")
            metadata = {
                "row_no": row_no,
                "encoding": encoding,
                "fields": tuple(fields),
                "at": timestamp,
            }
            checks.append(file_drop | metadata | dict(zip(CHECK_FIELDS, fields)))
    return checks


def workbook_cells(
    content: bytes,
) -> dict[str, dict[tuple[int, int], tuple[str, object]]] | None:
    """Return each cell's type and value by sheet and position, or None if not a workbook."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return None

    def find_elements(part: str, tag: str) -> list:
        if f"xl/{part}" not in archive.namelist():
            return []
        return minidom.parseString(archive.read(f"xl/{part}")).getElementsByTagName(tag)

    def get_text(node, tag: str) -> str:
        elements = (
            t for t in node.getElementsByTagName(tag) if t.parentNode.tagName != "rPh"
        )
        return "".join(
            child.data for element in elements for child in element.childNodes
        )

    date_formats = {str(n) for n in (*range(14, 23), 45, 46, 47)} | {
        custom_format.getAttribute("numFmtId")
        for custom_format in find_elements("styles.xml", "numFmt")
        if "yy" in custom_format.getAttribute("formatCode")
    }
    styles = [
        xf
        for xf in find_elements("styles.xml", "xf")
        if xf.parentNode.tagName == "cellXfs"
    ]
    shared_strings = [
        get_text(item, "t") for item in find_elements("sharedStrings.xml", "si")
    ]
    relationships = find_elements("_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    is_1904 = (
        find_elements("workbook.xml", "workbookPr")[0].getAttribute("date1904") == "1"
    )
    epoch = datetime(1904, 1, 1) if is_1904 else datetime(1899, 12, 30)

    def parse_cell(cell) -> tuple[str, object]:
        cell_type = cell.getAttribute("t")
        raw_value = get_text(cell, "v")
        if cell_type in ("s", "str", "inlineStr") or not raw_value:
            return "text", (
                shared_strings[int(raw_value)]
                if cell_type == "s"
                else raw_value or get_text(cell, "t")
            )
        if cell_type:
            return (
                ("bool", ["FALSE", "TRUE"][int(raw_value)])
                if cell_type == "b"
                else ("error", raw_value)
            )
        if styles[int(cell.getAttribute("s"))].getAttribute("numFmtId") in date_formats:
            return "time", epoch + timedelta(seconds=round(float(raw_value) * 86400))
        return "number", float(raw_value)

    sheets = {}
    for sheet in find_elements("workbook.xml", "sheet"):
        cells = sheets[sheet.getAttribute("name")] = {}
        for cell in find_elements(targets[sheet.getAttribute("r:id")], "c"):
            col_letters, row_no = re.fullmatch(
                "([A-Z]+)([0-9]+)", cell.getAttribute("r")
            ).groups()
            col_no = sum(
                (ord(c) - 64) * 26**n for n, c in enumerate(reversed(col_letters))
            )
            if parse_cell(cell)[1] != "":
                cells[int(row_no), col_no] = parse_cell(cell)
    return sheets


def decode_text_lines(content: bytes) -> tuple[str, list[str]]:
    for label, encoding in (("utf-8", "utf-8-sig"), ("gbk", "gbk")):
        try:
            return label, [
                trim(line) for line in io.StringIO(content.decode(encoding), None)
            ]
        except UnicodeDecodeError:
            continue
    return "unreadable", []


def first_url(line: str) -> str | None:
    match = regex.search(r"https?://\P{White_Space}+", line)
    return match and match[0]


def parse_citations(content: bytes) -> list[tuple]:
    """Return the line number, URL and five forward-filled tag values of each citation."""
    tag_values, citations = [None] * len(TAGS), []
    for line_no, line in enumerate(decode_text_lines(content)[1], start=1):
        tag = next((tag for tag in TAGS if line.startswith(tag)), None)
        if tag:
            tag_values[TAGS[tag]] = trim(line[len(tag) :])
        if not TAGS.get(tag) and first_url(line):
            citations.append((line_no, first_url(line), *tag_values))
    return citations


class ParsedPage(HTMLParser):
    """An HTML page parsed with the standard library's parser."""

    def __init__(self, html: str | None):
        super().__init__()
        self.texts = {"p": [], "title": []}
        self.open_tags = set()
        self.metas = []
        self.feed(html or "")
        self.close()

    def handle_starttag(self, tag, attrs):
        self.open_tags.add(tag)
        if tag in self.texts:
            self.texts[tag].append("")
        elif tag == "meta":
            self.metas.append(dict(reversed(attrs)))

    def handle_endtag(self, tag):
        self.open_tags.discard(tag)

    def handle_data(self, data):
        if not self.open_tags & {"script", "style"}:
            for tag in self.open_tags & set(self.texts):
                self.texts[tag][-1] += data

    def _content(self, attribute: str, key: str) -> list[str]:
        return [
            meta.get("content") or ""
            for meta in self.metas
            if meta.get(attribute) == key
        ]

    def named(self, key: str) -> str | None:
        return trim([*self._content("name", key), ""][0]) or None

    def title(self) -> str:
        return trim([*self.texts["title"], "無標題"][0])

    def date(self) -> str:
        keys = ("article:published_time", "pubdate", "publish-date")
        dates = (
            [*self._content("property", k), *self._content("name", k), ""][0]
            for k in keys
        )
        return next(filter(None, dates), "")

    def paragraphs(self, min_chars: int = 50) -> list[str]:
        return [text for text in map(trim, self.texts["p"]) if len(text) > min_chars]


def read_valid_pages(data_dir: str) -> dict[str, ParsedPage]:
    return {
        page["page_url"]: ParsedPage(page["page_html"])
        for page in table_rows(data_dir, "stored_pages")
        if page["http_status"] == 200 and page["page_html"] is not None
    }


def searches(data_dir: str) -> list[tuple[dict, list[dict]]]:
    """Return each successful, parseable search response with its results that have a URL."""
    parsed_responses = []
    for response in table_rows(data_dir, "api_responses"):
        if (response["call_kind"], response["http_status"]) == ("search", 200):
            try:
                results = json.loads(response["body_json"] or "").get("results") or []
            except ValueError:
                continue
            parsed_responses.append(
                (response, [result for result in results if result.get("url")])
            )
    return parsed_responses


def trimmed_limits(values: list[float]) -> tuple[int, int, float, float]:
    """Iteratively clip at 3 sigma; return inlier count, passes that removed values, mean, stdev."""
    for passes in range(len(values)):
        mean, sigma = statistics.mean(values), statistics.stdev(values)
        inliers = [value for value in values if abs(value - mean) <= 3 * sigma]
        if inliers == values:
            return len(inliers), passes, mean, sigma
        values = inliers
    raise AssertionError("every value was removed")


def area_under_curve(labeled_scores: list[tuple[bool, float]]) -> float:
    positive_scores = [score for failed, score in labeled_scores if failed]
    negative_scores = [score for failed, score in labeled_scores if not failed]
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2
        for pos in positive_scores
        for neg in negative_scores
    )
    return u_statistic / (len(positive_scores) * len(negative_scores))
