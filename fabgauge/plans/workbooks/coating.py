"""Facet coating jobs: coater work logs have one sheet row per run, with a list of serials."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from fabgauge.execution import materialize
from fabgauge.functions.columns import any_of, first_match
from fabgauge.functions.text import clean_text, matches_glob
from fabgauge.functions.times import excel_day, parse_time
from fabgauge.operators.catalog import DOLLAR_SIGN_GLOB, FileSearch, find_files
from fabgauge.operators.enrich import PRODUCT_COLUMNS, classify_by_rules
from fabgauge.operators.records import (
    Field,
    validate_fields,
    filter_by_prefixes,
    add_rejection_reasons,
    drop_null_rows,
    filter_recent,
    with_source_row_number,
)
from fabgauge.operators.reshape import explode_serials, logged_item
from fabgauge.operators.sheets import read_rows
from fabgauge.session import resolve_job_folder
from fabgauge.settings import AS_OF, Destination, Station
from fabgauge.sinks.csv import CsvLayout
from fabgauge.sinks.cursors import TimeCursors
from fabgauge.sinks.outbox import RecordIdentity, Outbox
from fabgauge.sinks.outputs import CsvBatchSink, XmlDocumentSink, ManifestConfig
from fabgauge.sinks.xml import Header, Step, render_result_xml, build_sorting_step
from fabgauge.sources.tables import read_rules, read_tables

OPERATION = "Facet_Coating"
STATION = Station("Reflectivity")
WORK_LOG_SEARCH = FileSearch("coater*.xlsm", skip=[DOLLAR_SIGN_GLOB])
SHEET, FIRST_ROW = "作業記録", 1001
XML_EXPORT_SERIES = ("150", "115")
RETENTION_DAYS = 30
IDENTITY = RecordIdentity(["file_id", "row_no", "piece_no"], looked_up=PRODUCT_COLUMNS)

# Maps each coater to its log file glob and the sheet column that holds its reflectivity.
COATERS = {"#1": ("coater1_*", "AG"), "#2": ("coater2_*", "AL")}

FIELDS = [
    Field("start_time", "C", "datetime"),
    Field("operator_code", "D"),
    Field("end_time", "G", "datetime", required=False),
    Field("second_operator", "I"),
    Field("coating_type", "M"),
    Field("material", "Q"),
    Field("serials", "R"),
]

# Maps the loader's CSV headers to their source columns, in output order.
CSV_COLUMNS = {
    "Start_Date_Time": "start_time",
    "End_Date_Time": "end_time",
    "Operator": "operator_code",
    "key_Operator2": "second_operator",
    "Serial_Number": "serial_no",
    "Material_Type": "material",
    "Coating_Type": "coating_type",
    "Reflectivity": "reflectivity",
    "SORTNUMBER": "sort_number",
    "Part_Number": "part_number",
    "Chip_Part_Number": "chip_part",
    "COB_Part_Number": "cob_part",
    "CVD_Tool": "tool_id",
}


def _read_recent_runs(
    spark: SparkSession, data_dir: str, as_of: datetime, days: int
) -> DataFrame:
    """Read recent runs of known coaters as strings, with `tool_id` and its `reflectivity`."""
    cells, files = read_tables(spark, data_dir, "sheet_cells", "share_files")
    reflectivity_fields = [
        Field(sheet_col, sheet_col) for _, sheet_col in COATERS.values()
    ]
    tool_id = first_match(
        (matches_glob("file_name", glob), tool) for tool, (glob, _) in COATERS.items()
    )
    reflectivity = first_match(
        (col("tool_id") == tool, col(sheet_col))
        for tool, (_, sheet_col) in COATERS.items()
    )
    log_files = drop_null_rows(
        find_files(files, WORK_LOG_SEARCH).select("file_id", tool_id.alias("tool_id"))
    )
    runs = (
        read_rows(cells, SHEET, FIRST_ROW, [*FIELDS, *reflectivity_fields])
        .join(log_files, "file_id")
        .withColumns({"reflectivity": reflectivity, "operation_name": lit(OPERATION)})
        .drop(*(field.name for field in reflectivity_fields))
    )
    return filter_recent(
        runs, [parse_time("start_time")], as_of, days, keep_unreadable=True
    )


def build_serial_records(
    runs: DataFrame, rules: DataFrame, needs_reflectivity: bool
) -> DataFrame:
    """Validate runs, look up part numbers by material and explode to one record per serial."""
    reflectivity_field = Field(
        "reflectivity", dtype="float", required=needs_reflectivity
    )
    typed = materialize(validate_fields(runs, [*FIELDS, reflectivity_field]))
    classified = classify_by_rules(typed, "material", rules)
    validated = add_rejection_reasons(
        classified, product_unknown=any_of(map(isnull, PRODUCT_COLUMNS))
    )
    cleaned = validated.withColumn("material", clean_text("material", "single_line"))
    return explode_serials(with_source_row_number(cleaned, offset=-1), "serials")


def read_reflectivity_records(
    spark: SparkSession, data_dir: str, as_of: datetime, days: int = RETENTION_DAYS
) -> DataFrame:
    """Return one validated record per serial for recent runs with no missing values."""
    complete_runs = drop_null_rows(_read_recent_runs(spark, data_dir, as_of, days))
    rules = read_rules(spark, data_dir, "material")
    return build_serial_records(complete_runs, rules, needs_reflectivity=False)


def coating_reflectivity_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    days: int = RETENTION_DAYS,
    station: Station = STATION,
    destination: Destination = Destination(),
) -> DataFrame:
    """Publish each work log's recent, fully populated runs as a CSV with one row per serial.

    A run coats several serials at once. Their part numbers come from the first `material` rule
    that matches the run's material, not from the lots table. Unmatched records are quarantined.
    """
    layout = CsvLayout(CSV_COLUMNS, time_style="slashed")
    sink = CsvBatchSink(
        ManifestConfig(station), layout, IDENTITY.key[1:], ["file_id"], destination
    )
    outbox = Outbox(
        spark, resolve_job_folder(spark, out_dir, "coating_reflectivity"), sink
    )
    published = outbox.publish(
        read_reflectivity_records(spark, data_dir, as_of, days), as_of, IDENTITY
    )
    return published.select(*IDENTITY.key, *CSV_COLUMNS.values())


def coating_documents_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    days: int = RETENTION_DAYS,
    station: Station = STATION,
    destination: Destination = Destination(),
    series: Sequence[str] = XML_EXPORT_SERIES,
) -> DataFrame:
    """Publish an XML document per coated serial in `series`, using the coating type as item name.

    A run needs a start time within `days`, a valid reflectivity and a matching `material` rule.
    Each work log's latest published end time is stored as a cursor but never used to resume:
    runs overlap, so a new run may start before it.
    """
    runs = _read_recent_runs(spark, data_dir, as_of, days)
    serial_records = build_serial_records(
        runs, read_rules(spark, data_dir, "material"), needs_reflectivity=True
    )

    header = Header(station)
    part_items = logged_item("Chip_Part_Number", "chip_part"), logged_item(
        "COB_Part_Number", "cob_part"
    )
    steps = [
        Step(OPERATION, [logged_item(col("coating_type"), "reflectivity")]),
        build_sorting_step("sort_number", *part_items),
    ]
    body = render_result_xml(
        header, steps, description=OPERATION, equipment={"CVD": "tool_id"}
    )
    folder = resolve_job_folder(spark, out_dir, "coating_documents")
    outbox = Outbox(spark, folder, XmlDocumentSink(header, body, destination))
    # Ignore changes to end_time and second_operator: they are not in the XML and often arrive late.
    identity = RecordIdentity(
        IDENTITY.key, [*PRODUCT_COLUMNS, "end_time", "second_operator"]
    )
    published = outbox.publish(
        filter_by_prefixes(serial_records, "serial_no", series), as_of, identity
    )
    TimeCursors(spark, folder).advance(published, "end_time")
    return published.select(
        *IDENTITY.key,
        "serial_no",
        *PRODUCT_COLUMNS,
        "start_time",
        "operator_code",
        col("coating_type").alias("item_name"),
        "reflectivity",
        "tool_id",
        excel_day("start_time").alias("starttime_sorted"),
    )
