"""Atomic force microscopy job: one sheet row per lot, with two dates and twelve shape measures."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import least, lit

from fabgauge.functions.times import excel_day, parse_time
from fabgauge.operators.catalog import DOLLAR_SIGN_GLOB, FileSearch, find_files
from fabgauge.operators.cursors import filter_since_time_cursor
from fabgauge.operators.enrich import LotPolicy, validate_lots
from fabgauge.operators.records import (
    Field,
    build_adjacent_fields,
    validate_fields,
    with_source_row_number,
)
from fabgauge.operators.reshape import Item
from fabgauge.operators.sheets import read_rows
from fabgauge.session import resolve_job_folder
from fabgauge.settings import AS_OF, Destination, Station
from fabgauge.sinks.cursors import TimeCursors, get_resume_cursors
from fabgauge.sinks.outbox import RecordIdentity, Outbox
from fabgauge.sinks.outputs import XmlDocumentSink
from fabgauge.sinks.xml import Header, Step, render_result_xml, build_sorting_step
from fabgauge.sources.tables import read_tables

OPERATION = "AFM_Step_Height"
STATION = Station(OPERATION)
WORKBOOKS = FileSearch("*afm_shape*.xlsx", skip=[DOLLAR_SIGN_GLOB])
SHEET, FIRST_ROW = "形状測定", 101
FOLDER, DAYS = "afm_step_height", 10
IDENTITY = RecordIdentity(["file_id", "row_no"])

# Loader item names: three measures, each at two left and two right positions.
ITEM_NAMES = [
    f"{measure}_{position}"
    for measure in ("Ah", "Da", "Dh")
    for position in ("L1", "L2", "R1", "R2")
]
MEASURES = [name.lower() for name in ITEM_NAMES]
FIELDS = [
    Field("serial_no", "B"),
    Field("operator_code", "C"),
    Field("scan_time", "D", "datetime"),
    Field("start_time", "E", "datetime"),
    Field("equipment", "H"),
    *build_adjacent_fields("J", MEASURES, "float"),
]


def read_afm_records(
    spark: SparkSession, data_dir: str, folder: str, as_of: datetime, days: int = DAYS
) -> DataFrame:
    """Read and validate rows with both dates at or after the cursor, or within `days` if none."""
    cells, files, lots, inherited_cursors = read_tables(
        spark, data_dir, "sheet_cells", "share_files", "lots", "job_cursors"
    )
    lookback_start = as_of - timedelta(days=days)
    earliest_time = least("start_time", "scan_time")
    new_rows = filter_since_time_cursor(
        read_rows(cells, SHEET, FIRST_ROW, FIELDS),
        get_resume_cursors(
            spark,
            folder,
            lots,
            LotPolicy.COMPLETE,
            lookback_start,
            inherited_cursors,
            time=earliest_time,
        ),
        [parse_time("start_time"), parse_time("scan_time")],
        lookback_start,
        find_files(files, WORKBOOKS),
        keep_unreadable=True,
    )
    validated = validate_fields(new_rows.drop("cursor_used"), FIELDS)
    return with_source_row_number(
        validate_lots(validated, lots, LotPolicy.COMPLETE), offset=-1
    )


def afm_step_height_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    days: int = DAYS,
    station: Station = STATION,
    destination: Destination = Destination(),
) -> DataFrame:
    """Publish an XML document with the twelve measures of each newly scanned lot.

    Both the scan time and the start time must be at or after the workbook's time cursor, or within
    `days` if there is no cursor, so a new scan of an old lot is excluded from the charts. Rows with
    an invalid measure or an incomplete lot are quarantined. The sheet's pass/fail result is ignored.
    """
    folder = resolve_job_folder(spark, out_dir, FOLDER)
    records = read_afm_records(spark, data_dir, folder, as_of, days)

    header = Header(station, operation=lit(OPERATION))
    items = [Item(name, name.lower(), units="um") for name in ITEM_NAMES]
    steps = [Step(OPERATION, items), build_sorting_step("sort_number")]
    body = render_result_xml(
        header, steps, description=OPERATION, equipment={"MOCVD": "equipment"}
    )
    outbox = Outbox(spark, folder, XmlDocumentSink(header, body, destination))
    published = outbox.publish(records, as_of, IDENTITY)
    TimeCursors(spark, folder).advance(published, "start_time")
    return published.select(
        "file_id",
        "row_no",
        "serial_no",
        "part_number",
        "lot9",
        "start_time",
        "scan_time",
        "operator_code",
        "equipment",
        *MEASURES,
        "sort_number",
        excel_day("start_time").alias("starttime_sorted"),
    )
