"""Facet thickness pipeline: parse raw workbooks and publish the records as a CSV batch."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from fabgauge.execution import materialize, spread
from fabgauge.functions.codes import composite_serial
from fabgauge.functions.numbers import parse_number
from fabgauge.functions.times import parse_time
from fabgauge.operators.catalog import (
    LOCK_FILE_GLOB,
    FileSearch,
    find_files,
    get_latest_files,
    filter_scan_by_files,
)
from fabgauge.operators.cursors import compute_next_row_cursors
from fabgauge.operators.enrich import LotPolicy, validate_lots
from fabgauge.operators.records import Field, validate_fields, map_fields, filter_recent
from fabgauge.operators.sheets import collect_cell_map
from fabgauge.session import resolve_job_folder
from fabgauge.settings import AS_OF, Destination, Station
from fabgauge.sinks.csv import CsvLayout
from fabgauge.sinks.cursors import RowCursors
from fabgauge.sinks.outbox import RecordIdentity, Outbox
from fabgauge.sinks.outputs import CsvBatchSink, ManifestConfig, get_leading_columns
from fabgauge.sinks.tables import VersionedTable
from fabgauge.sources.files import load_input_files
from fabgauge.sources.tables import read_tables
from fabgauge.sources.workbooks import scan_workbooks

OPERATION = "Facet_Thk"
STATION = Station("Facet")
FACET_WORKBOOKS = FileSearch("*facet_thk.xlsx", skip=[LOCK_FILE_GLOB])
ALL_WORKBOOKS = [
    FileSearch(glob, skip=[LOCK_FILE_GLOB]) for glob in ("*.xlsx", "*.xlsm")
]
SHEET, AREA = "4inchEML", "B21:H"
LOOKBACK_DAYS = 30
IDENTITY = RecordIdentity(["drop_id", "row_no"])

FIELDS = [
    Field("start_time", "B", "datetime"),
    Field("operator_code", "C"),
    Field("location_code", "D"),
    Field("serial_no", "E"),
    Field("address_code", "F"),
    Field("result_value", "G", "float", required=False),
    Field("verdict", "H"),
]

# The loader's CSV headers mapped to source columns, in output order after the leading columns.
CSV_COLUMNS = {
    "LotNumber_9": "lot9",
    "Operator": "operator_code",
    "Banchi": "address_code",
    "Location": "location_code",
    "Result": "result_value",
    "Judgement": "verdict",
}


def read_facet_rows(workbooks_df: DataFrame) -> DataFrame:
    """Read data rows as strings. An unreadable workbook produces a row 0 with `problem` set."""
    cells_df = scan_workbooks(workbooks_df, SHEET, AREA).withColumnRenamed(
        "file_id", "drop_id"
    )
    cell_value = expr("if(row_no = 0, cell_kind, cell_text)")
    rows_df = collect_cell_map(cells_df, ["drop_id", "row_no"], "col_no", cell_value)
    return map_fields(rows_df, [*FIELDS, Field("problem", 0)])


def get_latest_facet_workbooks(drops_df: DataFrame) -> DataFrame:
    """Return each folder's latest workbook, selected without reading or shuffling file contents."""
    workbooks_df = find_files(drops_df, FACET_WORKBOOKS)
    latest_df = get_latest_files(workbooks_df.drop("file_bytes"), file_id="drop_id")
    return spread(filter_scan_by_files(workbooks_df, latest_df, "drop_id"))


def build_facet_records(
    rows_df: DataFrame, lots_df: DataFrame, as_of: datetime, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Validate recent rows. The address is appended to the serial only after the lot lookup."""
    recent_df = filter_recent(
        rows_df, [parse_time("start_time")], as_of, days, keep_unreadable=True
    )
    validated_df = validate_lots(
        validate_fields(recent_df, FIELDS), lots_df, LotPolicy.REAL_PART
    )
    derived_cols = {
        "serial_no": composite_serial("serial_no", "address_code"),
        "operation_name": lit(OPERATION),
        "reasons": expr("if(problem IS NULL, reasons, array(problem))"),
    }
    return validated_df.withColumns(derived_cols).drop("problem")


def build_facet_batches(station: Station, destination: Destination) -> CsvBatchSink:
    """Build the CSV batch sink for facet thickness records."""
    layout = CsvLayout(get_leading_columns(station) | CSV_COLUMNS)
    return CsvBatchSink(
        ManifestConfig(station), layout, IDENTITY.key, destination=destination
    )


def facet_thickness_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    days: int = LOOKBACK_DAYS,
    station: Station = STATION,
    destination: Destination = Destination(),
) -> DataFrame:
    """Publish recent rows from each folder's latest workbook; older workbooks are never decoded.

    A row must have a start time within `days` and a lot that maps to a real part. Non-numeric
    results are written as empty values. A workbook that is corrupt or lacks the sheet is
    quarantined, with no fallback to an older one. Each workbook's next-row cursor is stored
    after publishing.
    """
    drops_df, lots_df = read_tables(spark, data_dir, "file_drops", "lots")
    rows_df = materialize(read_facet_rows(get_latest_facet_workbooks(drops_df)))

    folder = resolve_job_folder(spark, out_dir, "facet_thickness")
    outbox = Outbox(spark, folder, build_facet_batches(station, destination))
    published_df = outbox.publish(
        build_facet_records(rows_df, lots_df, as_of, days), as_of, IDENTITY
    )
    RowCursors(spark, folder, "drop_id").store(
        compute_next_row_cursors(rows_df.filter("row_no > 0"), "drop_id")
    )
    return published_df.select(
        "drop_id",
        "row_no",
        "serial_no",
        "part_number",
        "start_time",
        *CSV_COLUMNS.values()
    )


def workbook_cell_scan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    share: str | None = None,
) -> DataFrame:
    """Decode all delivered workbooks and persist them as a table of typed cells.

    If `share` is set, workbooks are read recursively from that folder instead of `file_drops`.
    """
    drops_df = load_input_files(spark, data_dir, share, ALL_WORKBOOKS)
    cell_kind = col("cell_kind")
    cells_df = scan_workbooks(drops_df).select(
        col("file_id").alias("drop_id"),
        "sheet_idx",
        "row_no",
        "col_no",
        "sheet_name",
        "cell_kind",
        when(cell_kind.isin("text", "bool", "error"), col("cell_text")).alias(
            "text_value"
        ),
        when(cell_kind == "number", parse_number("cell_text")).alias("num_value"),
        when(cell_kind == "time", parse_time("cell_text")).alias("time_value"),
    )
    return VersionedTable(
        spark, resolve_job_folder(spark, out_dir, "workbook_cells")
    ).replace(cells_df)
