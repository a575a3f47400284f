"""Bar thickness jobs: one sheet row per lot, with five addresses, five readings and their average."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fabgauge.functions.times import excel_day, parse_time
from fabgauge.operators.catalog import (
    DOLLAR_SIGN_GLOB,
    FileSearch,
    find_files,
    filter_by_files,
)
from fabgauge.operators.cursors import filter_since_time_cursor
from fabgauge.operators.enrich import LotPolicy, validate_lots
from fabgauge.operators.records import (
    Field,
    build_adjacent_fields,
    cast_fields,
    validate_fields,
    drop_null_rows,
    with_source_row_number,
)
from fabgauge.operators.reshape import Item, explode_items, text_item
from fabgauge.operators.sheets import read_rows
from fabgauge.session import resolve_job_folder
from fabgauge.settings import AS_OF, Destination, Station
from fabgauge.sinks.cursors import TimeCursors, get_resume_cursors
from fabgauge.sinks.outbox import RecordIdentity, Outbox
from fabgauge.sinks.outputs import XmlDocumentSink
from fabgauge.sinks.xml import Header, Step, render_result_xml, build_sorting_step
from fabgauge.sources.tables import read_tables

OPERATION = "Chip_Thickness_Facet_Coating"
STATION = Station("SPUT_Coating")
WORKBOOK_SEARCH = FileSearch("*bar_thk*.xlsx", skip=[DOLLAR_SIGN_GLOB])
SHEET, FIRST_ROW = "EML", 101
FOLDER, DAYS = "bar_thickness", 30
IDENTITY = RecordIdentity(["file_id", "row_no"])

ADDRESS_COLUMNS = [f"address_{n}" for n in range(1, 6)]
THICKNESS_COLUMNS = ["tr_thk", "tl_thk", "bl_thk", "ce_thk", "br_thk"]
START_TIME_FIELD = Field("start_time", "B", "datetime")
OPERATOR_FIELD = Field("operator_code", "C")
SERIAL_FIELD = Field("serial_no", "E")
ADDRESS_FIELDS = build_adjacent_fields("F", ADDRESS_COLUMNS)
MEASURE_FIELDS = build_adjacent_fields("K", [*THICKNESS_COLUMNS, "avg_thk"], "float")

# Item names must match the spelling that the loader's charts expect.
THICKNESS_ITEMS = [
    *(
        text_item(f"Banchi_ID{n}", name)
        for n, name in enumerate(ADDRESS_COLUMNS, start=1)
    ),
    *(Item(name.upper(), name, units="um") for name in THICKNESS_COLUMNS),
    Item("Banchi_THK_AVG", "avg_thk"),
]


def read_bar_thickness_records(
    spark: SparkSession, data_dir: str, folder: str, as_of: datetime, days: int = DAYS
) -> DataFrame:
    """Read and validate rows at or after each workbook's cursor, or within `days` if it has none."""
    cells, files, lots, inherited_cursors = read_tables(
        spark, data_dir, "sheet_cells", "share_files", "lots", "job_cursors"
    )
    lookback_start = as_of - timedelta(days=days)
    fields = [
        START_TIME_FIELD,
        OPERATOR_FIELD,
        SERIAL_FIELD,
        *ADDRESS_FIELDS,
        *MEASURE_FIELDS,
    ]
    new_rows = filter_since_time_cursor(
        read_rows(cells, SHEET, FIRST_ROW, fields),
        get_resume_cursors(
            spark, folder, lots, LotPolicy.HAS_PART, lookback_start, inherited_cursors
        ),
        [parse_time("start_time")],
        lookback_start,
        find_files(files, WORKBOOK_SEARCH),
        keep_unreadable=True,
    )
    validated = validate_fields(new_rows.drop("cursor_used"), fields)
    return with_source_row_number(
        validate_lots(validated, lots, LotPolicy.HAS_PART), offset=-1
    )


def bar_thickness_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    days: int = DAYS,
    station: Station = STATION,
    destination: Destination = Destination(),
) -> DataFrame:
    """Publish an XML document for each new measurement, and return the published rows.

    A row is new if it is at or after its workbook's time cursor, or within `days` if there is no
    cursor. Rows are quarantined unless they have six valid numbers and a lot with a part number.
    The sheet's average is published unchanged; use `bar_average_check` to find incorrect ones.
    """
    folder = resolve_job_folder(spark, out_dir, FOLDER)
    records = read_bar_thickness_records(spark, data_dir, folder, as_of, days)

    header = Header(station, operation=lit(OPERATION))
    steps = [Step("THK_DEP", THICKNESS_ITEMS), build_sorting_step("sort_number")]
    sink = XmlDocumentSink(
        header,
        render_result_xml(header, steps, description="Facet Coating"),
        destination,
    )
    published = Outbox(spark, folder, sink).publish(records, as_of, IDENTITY)
    TimeCursors(spark, folder).advance(published, "start_time")
    return published.select(
        "file_id",
        "row_no",
        "serial_no",
        "part_number",
        "lot9",
        "start_time",
        "operator_code",
        *ADDRESS_COLUMNS,
        *THICKNESS_COLUMNS,
        "avg_thk",
        "sort_number",
        excel_day("start_time").alias("starttime_sorted"),
    )


def _read_typed_rows(
    spark: SparkSession, data_dir: str, fields: Sequence[Field]
) -> DataFrame:
    cells, files = read_tables(spark, data_dir, "sheet_cells", "share_files")
    rows = filter_by_files(
        read_rows(cells, SHEET, FIRST_ROW, fields), find_files(files, WORKBOOK_SEARCH)
    )
    return cast_fields(rows, fields)


def bar_average_check(
    spark: SparkSession, data_dir: str, tolerance: float = 0.025
) -> DataFrame:
    """Return rows whose sheet average, published unchanged, is off by more than `tolerance`."""
    return (
        _read_typed_rows(spark, data_dir, [SERIAL_FIELD, *MEASURE_FIELDS])
        .selectExpr(
            "file_id",
            "row_no",
            "serial_no",
            "avg_thk AS sheet_average",
            f"({' + '.join(THICKNESS_COLUMNS)}) / {len(THICKNESS_COLUMNS)} AS computed_average",
        )
        .filter(F.abs(col("sheet_average") - col("computed_average")) > tolerance)
    )


def measurement_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot rows with a start time into ordered, typed data items for control charts."""
    rows = _read_typed_rows(
        spark,
        data_dir,
        [START_TIME_FIELD, SERIAL_FIELD, *ADDRESS_FIELDS, *MEASURE_FIELDS],
    )
    timestamped_rows = with_source_row_number(
        drop_null_rows(rows, ["start_time"]), offset=-1
    )
    sorting_items = [
        Item("STARTTIME_SORTED", excel_day("start_time")),
        Item("SORTNUMBER", "sort_number"),
        text_item("LotNumber_5", "serial_no"),
    ]
    steps = {"THK_DEP": THICKNESS_ITEMS, "SORTED_DATA": sorting_items}
    return explode_items(timestamped_rows, ["file_id", "row_no"], steps)
