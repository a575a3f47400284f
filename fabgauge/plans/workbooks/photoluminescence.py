"""Photoluminescence job. Each sheet row is a furnace batch with up to three wafer slots."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, exists, isnull, lit

from fabgauge.functions.codes import extract_part_code
from fabgauge.functions.columns import first_match
from fabgauge.functions.text import matches_glob
from fabgauge.functions.times import parse_time, timestamp_ntz_literal
from fabgauge.operators.catalog import filter_scan_by_files
from fabgauge.operators.records import (
    Field,
    build_adjacent_fields,
    validate_fields,
    add_rejection_reasons,
    drop_null_rows,
    filter_since,
)
from fabgauge.operators.reduce import count_by_drop_stage
from fabgauge.operators.reshape import unpivot_slots
from fabgauge.operators.sheets import read_rows
from fabgauge.session import resolve_job_folder
from fabgauge.settings import AS_OF, Destination, Station
from fabgauge.sinks.csv import CsvLayout
from fabgauge.sinks.outbox import RecordIdentity, Outbox
from fabgauge.sinks.outputs import CsvBatchSink, ManifestConfig
from fabgauge.sinks.tables import VersionedTable
from fabgauge.sources.tables import read_tables

OPERATION = "PLX"
STATION = Station("PL")
SHEET, FIRST_ROW = "Sheet1", 7
FOLDER = "photoluminescence"
IDENTITY = RecordIdentity(["file_id", "row_no", "slot"], looked_up=[])

# Maps each furnace to its workbook glob and retention period in days.
FURNACES = {"#8": ("furnace8_*.xlsx", 60), "#9": ("furnace9_*.xlsx", 10)}

SLOT_COLUMNS = {
    slot: (f"serial_{slot.lower()}", f"rate_{slot.lower()}") for slot in "ABC"
}
FIELDS = [
    Field("start_time", "A", "datetime"),
    Field("batch_code", "B"),
    Field("recipe", "C"),
    Field("operator_code", "K"),
    *build_adjacent_fields("O", ["mqw", "strain"], "float"),
    *build_adjacent_fields("Q", [serial for serial, _ in SLOT_COLUMNS.values()]),
    *build_adjacent_fields("T", [rate for _, rate in SLOT_COLUMNS.values()], "float"),
]

# Maps the downstream loader's CSV headers, in output order, to their source columns.
CSV_COLUMNS = {
    "Start_Date_Time": "start_time",
    "Operator": "operator_code",
    "batch_id": "batch_code",
    "Part_Number": "part_number",
    "MQW": "mqw",
    "Strain": "strain",
    "SORTNUMBER": "row_no",
    "Serial_Number": "serial_no",
    "Location": "slot",
    "AssignRate": "assign_rate",
    "PL_Tool": "tool_id",
}


def read_photoluminescence_records(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime,
    furnaces: Mapping[str, tuple[str, int]] = FURNACES,
) -> DataFrame:
    """Return one record per wafer in each valid, recent batch, plus one per rejected batch."""
    cells, files = read_tables(spark, data_dir, "sheet_cells", "share_files")
    midnight = datetime.combine(as_of, datetime.min.time())
    tool_id = first_match(
        (matches_glob("file_name", glob), tool) for tool, (glob, _) in furnaces.items()
    )
    cutoff = first_match(
        (col("tool_id") == tool, timestamp_ntz_literal(midnight - timedelta(days=days)))
        for tool, (_, days) in furnaces.items()
    )
    workbooks = drop_null_rows(files.select("file_id", tool_id.alias("tool_id")))
    # Filter by file because the default sheet name does not identify these workbooks.
    cells = filter_scan_by_files(cells, workbooks)
    rows = read_rows(cells, SHEET, FIRST_ROW, FIELDS).join(workbooks, "file_id")
    recent = filter_since(
        rows, [parse_time("start_time")], cutoff, keep_unreadable=True
    )
    batches = validate_fields(recent, FIELDS).withColumns(
        {"part_number": extract_part_code("recipe"), "operation_name": lit(OPERATION)}
    )
    return unpivot_slots(
        add_rejection_reasons(batches, part_code_missing=isnull("part_number")),
        SLOT_COLUMNS,
    )


def count_rejected_batches(quarantined: DataFrame) -> DataFrame:
    """Count batches per workbook rejected for a missing part code, invalid numbers or time."""
    drop_conditions = {
        "no_part_code": array_contains("reasons", "part_code_missing"),
        "bad_numbers": exists(
            "reasons", lambda reason: ~reason.startswith("start_time")
        ),
        "bad_time": lit(True),
    }
    return count_by_drop_stage(quarantined, ["file_id"], drop_conditions).drop("kept")


def photoluminescence_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    furnaces: Mapping[str, tuple[str, int]] = FURNACES,
    station: Station = STATION,
    destination: Destination = Destination(),
) -> DataFrame:
    """Publish each workbook's recent batches as a CSV with one row per wafer slot.

    The part number is extracted from the recipe name, and retention is set per furnace in whole
    days. A batch with no part code or with any unparseable number, even in an empty slot, is
    quarantined and counted in the `dropped_rows` table.
    """
    job_folder = resolve_job_folder(spark, out_dir, FOLDER)
    records = read_photoluminescence_records(spark, data_dir, as_of, furnaces)
    layout = CsvLayout(CSV_COLUMNS, time_style="slashed")
    sink = CsvBatchSink(
        ManifestConfig(station), layout, ["row_no", "slot"], ["file_id"], destination
    )
    outbox = Outbox(spark, job_folder, sink)
    published = outbox.publish(records, as_of, IDENTITY)
    VersionedTable(spark, f"{job_folder}/dropped_rows").replace(
        count_rejected_batches(outbox.quarantined())
    )
    return published.select(
        "file_id",
        "row_no",
        "slot",
        "start_time",
        "operator_code",
        "batch_code",
        "part_number",
        "mqw",
        "strain",
        "serial_no",
        "assign_rate",
        "tool_id",
    )
