"""Waveguide step height job. Each sheet column holds one lot's data for two operations."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fabgauge.functions.codes import recode_verdict
from fabgauge.functions.text import split_fields
from fabgauge.functions.times import excel_day, parse_time
from fabgauge.operators.catalog import (
    DOLLAR_SIGN_GLOB,
    FileSearch,
    find_files,
    filter_by_files,
)
from fabgauge.operators.enrich import LotPolicy, validate_lots
from fabgauge.operators.records import Field, validate_fields, filter_recent
from fabgauge.operators.reshape import Item, explode_operations
from fabgauge.operators.sheets import compact_grid, select_cells, transpose_block
from fabgauge.session import resolve_job_folder
from fabgauge.settings import AS_OF, Destination, Station
from fabgauge.sinks.outbox import RecordIdentity, Outbox
from fabgauge.sinks.outputs import XmlDocumentSink
from fabgauge.sinks.xml import Header, Step, render_result_xml, build_sorting_step
from fabgauge.sources.tables import read_tables

STATION = Station("WG_Step_Height")
WORKBOOK_SEARCH = FileSearch("*wg_step*.xlsx", skip=[DOLLAR_SIGN_GLOB])
SHEET, HEADING_ROW = "段差推移図", 2
FOLDER, DAYS = "step_height", 31
IDENTITY = RecordIdentity(["file_id", "col_no", "operation_name"])

# Positions count non-empty rows, starting at the heading, because blank rows vary between files.
HEADING_FIELD = Field("heading", 1)
BODY_FIELDS = [
    Field("aa_ea", 11, "float"),
    Field("aa_ld", 12, "float"),
    Field("ah_ea", 13, "float"),
    Field("ah_ld", 14, "float"),
    Field("dh_ea", 15, "float"),
    Field("dh_ld", 16, "float"),
    Field("verdict", 17),
    Field("v_max_ea", 18, "float"),
    Field("v_max_ld", 19, "float"),
]
HEADING_LINE_FIELDS = [Field("start_time", dtype="datetime"), Field("serial_no")]

# Map internal operation and measure names to the names that the loader expects.
OPERATIONS = {"ea": "EA_WG_Step_Height", "ld": "LD_WG_Step Height"}
MEASURES = {"aa": "Aa", "ah": "Ah", "dh": "Dh", "v_max": "V_Max"}


def read_step_height_records(
    spark: SparkSession, data_dir: str, as_of: datetime, days: int = DAYS
) -> DataFrame:
    """Return two validated records per recent sheet column; any invalid measure rejects both."""
    cells, files, lots = read_tables(
        spark, data_dir, "sheet_cells", "share_files", "lots"
    )
    block = select_cells(cells, SHEET, f"C{HEADING_ROW}:")
    grid = compact_grid(block, HEADING_ROW, columns=False)
    # If the heading row is missing, do not treat the first non-empty row as the heading.
    grid = grid.filter(f"row_no = {HEADING_ROW} OR new_row > 1")
    transposed = transpose_block(
        grid, [HEADING_FIELD, *BODY_FIELDS], ["file_id"], "new_row"
    )
    raw_records = (
        filter_by_files(transposed, find_files(files, WORKBOOK_SEARCH))
        .withColumns(
            split_fields("heading", "\n", [field.name for field in HEADING_LINE_FIELDS])
        )
        .drop("heading")
    )
    recent = filter_recent(
        raw_records, [parse_time("start_time")], as_of, days, keep_unreadable=True
    )
    validated = validate_fields(recent, [*HEADING_LINE_FIELDS, *BODY_FIELDS])
    with_outcome = validated.withColumn("outcome", recode_verdict("verdict")).drop(
        "verdict"
    )
    columns_by_operation = {
        operation: {measure: f"{measure}_{side}" for measure in MEASURES}
        for side, operation in OPERATIONS.items()
    }
    return explode_operations(
        validate_lots(with_outcome, lots, LotPolicy.HAS_PART), columns_by_operation
    )


def step_height_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    days: int = DAYS,
    station: Station = STATION,
    destination: Destination = Destination(),
) -> DataFrame:
    """Publish one XML document per lot and operation, including the inspector's verdict.

    Processes sheet columns from the last `days` days. Each holds the modulator (EA) and laser (LD)
    sides of one lot, which the loader charts as two operations. Both records are quarantined
    unless all eight measures can be parsed and the lot has a part number.
    """
    records = read_step_height_records(spark, data_dir, as_of, days)

    header = Header(station, operator=lit(""))
    items = [Item(label, name, units="um") for name, label in MEASURES.items()]
    steps = [Step(col("operation_name"), items), build_sorting_step("col_no")]
    body = render_result_xml(header, steps, col("outcome"), "Facet Coating")
    outbox = Outbox(
        spark,
        resolve_job_folder(spark, out_dir, FOLDER),
        XmlDocumentSink(header, body, destination),
    )
    return outbox.publish(records, as_of, IDENTITY).select(
        *IDENTITY.key,
        "serial_no",
        "part_number",
        "lot9",
        "start_time",
        *MEASURES,
        "outcome",
        excel_day("start_time").alias("starttime_sorted"),
    )
