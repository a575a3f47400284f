"""Ingest daily scribing and cleaving checks from overlapping CSV files with mixed encodings."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from fabgauge.execution import spread, with_columns_no_pushdown
from fabgauge.functions.codes import machine_number, short_lot
from fabgauge.functions.names import batch_name
from fabgauge.functions.times import combine_date_time, excel_day, format_time
from fabgauge.operators.catalog import DOLLAR_SIGN_GLOB, FileSearch, find_files
from fabgauge.operators.cursors import filter_since_time_cursor
from fabgauge.operators.enrich import LotPolicy, validate_lots
from fabgauge.operators.records import (
    Field,
    cast_fields,
    validate_fields,
    drop_null_rows,
    filter_recent,
)
from fabgauge.operators.reshape import Item, text_item
from fabgauge.session import resolve_job_folder, qualify_path
from fabgauge.settings import AS_OF, Destination, Station
from fabgauge.sinks.csv import CsvLayout
from fabgauge.sinks.cursors import TimeCursors, get_resume_cursors
from fabgauge.sinks.outbox import RecordIdentity, Outbox
from fabgauge.sinks.outputs import CsvBatchSink, XmlDocumentSink, ManifestConfig
from fabgauge.sinks.xml import Header, Step, render_result_xml, build_sorting_step
from fabgauge.sources.csv_files import SPLIT_BYTES, scan_csv_files
from fabgauge.sources.files import build_file_location
from fabgauge.sources.tables import read_table, read_tables
from fabgauge.sources.text import alias_csv_fields, scan_csv
from fabgauge.sources.walk import list_files

OPERATION = "BE_Scriber_Cleaving"
STATION = Station("Daily_monitor")
CHECK_FILES = FileSearch("dailycheck*.csv")
FOLDER, DAYS = "scribe_documents", 15
IDENTITY = RecordIdentity(["drop_id", "row_no"])

MEASURES = ("scribe_length", "scribe_force", "unseparate", "peeling")

# The fields of a check file, in column order.
CHECK_FIELDS = (
    "date_text",
    "time_text",
    "operator_code",
    "scriber",
    "cleaving",
    "lot_code",
    "needle_maker",
    "needle_no",
    *MEASURES,
)

# Item names must match the spelling that the loader's charts expect.
ITEMS = [
    text_item("Scriber", "scriber"),
    text_item("Cleaving", "cleaving"),
    text_item("Neddle_vendor", "needle_maker"),
    text_item("Neddle_no", "needle_no"),
    Item("scribe_length", "scribe_length"),
    Item("scribe_force", "scribe_force"),
    Item("unseparate_No", "unseparate"),
    Item("peeling_No", "peeling"),
]

# The loader's CSV headers mapped to source columns, in output order.
CSV_COLUMNS = {
    "date_time": "date_time",
    "operator": "operator_code",
    "scriber": "scriber_no",
    "cleaving": "cleaving_no",
    "Lot": "lot_code",
    "Needle_maker": "needle_maker",
    "Needle_No": "needle_no",
    **{name: name for name in MEASURES},
}


def scan_checks(drops_df: DataFrame, search: FileSearch = CHECK_FILES) -> DataFrame:
    """Read check file records as strings and add `check_time`, which is null if unparseable."""
    records_df = scan_csv(spread(find_files(drops_df, search)), CHECK_FIELDS)
    return with_columns_no_pushdown(
        records_df, check_time=combine_date_time("date_text", "time_text")
    )


def cast_numeric_checks(checks_df: DataFrame, *columns: str) -> DataFrame:
    """Cast `columns` to numbers and drop rows where any of them or `check_time` is null."""
    typed_df = cast_fields(checks_df, [Field(name, dtype="float") for name in columns])
    return drop_null_rows(typed_df, ["check_time", *columns])


def deduplicate_checks(checks_df: DataFrame) -> DataFrame:
    """Deduplicate checks across the files of each folder, dropping those without a timestamp."""
    timestamped_df = drop_null_rows(checks_df, ["check_time"])
    return timestamped_df.select("folder", "check_time", *CHECK_FIELDS).distinct()


def scribe_csv_scan(
    spark: SparkSession,
    data_dir: str,
    share: str | None = None,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Return all check file records as strings, with row number, file mtime and encoding.

    If `share` is set, files are read recursively from that folder instead of `file_drops`. They
    can then be of any size, since each task reads a split of about `split_bytes`.
    """
    metadata_cols = ["drop_id", col("row_no").cast("int"), "mtime", "file_encoding"]
    if share is None:
        checks_df = scan_checks(read_table(spark, data_dir, "file_drops"))
        return checks_df.select(*metadata_cols, *CHECK_FIELDS)
    files_df = list_files(spark, share, [CHECK_FILES]).withColumnRenamed(
        "file_id", "drop_id"
    )
    file_locations_df = files_df.withColumn(
        "location", build_file_location(qualify_path(spark, share))
    )
    records_df = scan_csv_files(file_locations_df, split_bytes).filter("row_no > 1")
    return records_df.select(*metadata_cols, *alias_csv_fields(CHECK_FIELDS))


def load_scribe_records(
    spark: SparkSession, data_dir: str, folder: str, as_of: datetime, days: int = DAYS
) -> DataFrame:
    """Load and validate records since each file's cursor, or the last `days` if it has none."""
    drops_df, lots_df = read_tables(spark, data_dir, "file_drops", "lots")
    checks_df = scan_checks(
        drops_df, FileSearch(CHECK_FILES.glob, skip=[DOLLAR_SIGN_GLOB])
    )
    lookback_start = as_of - timedelta(days=days)
    cursors_df = get_resume_cursors(
        spark, folder, lots_df, LotPolicy.COMPLETE, lookback_start, key="drop_id"
    )
    new_checks_df = filter_since_time_cursor(
        checks_df, cursors_df, ["check_time"], lookback_start, keep_unreadable=True
    )
    records_df = new_checks_df.select(
        "drop_id",
        "row_no",
        short_lot("lot_code").alias("serial_no"),
        concat("date_text", lit(" "), "time_text").alias("start_time"),
        "operator_code",
        "scriber",
        "cleaving",
        "needle_maker",
        "needle_no",
        *MEASURES,
    )
    fields = [
        Field("start_time", dtype="datetime"),
        *(Field(m, dtype="float") for m in MEASURES),
    ]
    return validate_lots(
        validate_fields(records_df, fields), lots_df, LotPolicy.COMPLETE
    )


def scribe_documents_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    days: int = DAYS,
    station: Station = STATION,
    destination: Destination = Destination(),
) -> DataFrame:
    """Publish an XML document for each recent check, listing its scriber and cleaving machine.

    Each file is processed from its time cursor onward, or for the last `days` if it has none.
    The serial number is extracted from the long lot ID. Checks with an invalid number or an
    incomplete lot are quarantined. A check duplicated across files is published once per file.
    """
    folder = resolve_job_folder(spark, out_dir, FOLDER)
    records_df = load_scribe_records(spark, data_dir, folder, as_of, days)

    header = Header(station, operation=lit(OPERATION))
    steps = [Step(OPERATION, ITEMS), build_sorting_step("row_no")]
    equipment_cols = {"Scriber": "scriber", "Cleaving": "cleaving"}
    body = render_result_xml(
        header, steps, description=OPERATION, equipment=equipment_cols
    )
    outbox = Outbox(spark, folder, XmlDocumentSink(header, body, destination))
    published_df = outbox.publish(records_df, as_of, IDENTITY)
    TimeCursors(spark, folder, "drop_id").advance(published_df, "start_time")
    return published_df.select(
        "drop_id",
        "row_no",
        "serial_no",
        "part_number",
        "lot9",
        "start_time",
        "operator_code",
        "scriber",
        "cleaving",
        "needle_maker",
        "needle_no",
        *MEASURES,
        excel_day("start_time").alias("starttime_sorted"),
    )


def scribe_table_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    months: int = 1,
    station: Station = STATION,
    destination: Destination = Destination(),
) -> DataFrame:
    """Publish each file's complete checks from the last `months` as a typed CSV.

    Machine names are converted to machine numbers, and invalid numbers are written as empty
    values. No lot lookup is performed. Each CSV's manifest records the time range of its checks
    and its first operator.
    """
    checks_df = drop_null_rows(scan_checks(read_table(spark, data_dir, "file_drops")))
    recent_df = filter_recent(checks_df, ["check_time"], as_of, months=months)
    numeric_fields = [Field(name, dtype="float") for name in ("needle_no", *MEASURES)]
    derived_cols = {
        "date_time": col("check_time"),
        "scriber_no": machine_number("scriber"),
        "cleaving_no": machine_number("cleaving"),
        "operation_name": lit(OPERATION),
        "saved": format_time("mtime", "digits"),
    }
    records_df = (
        cast_fields(recent_df, numeric_fields)
        .withColumns(derived_cols)
        .select("drop_id", "row_no", "operation_name", "saved", *CSV_COLUMNS.values())
    )
    # Two files can be saved in the same second, so include the file ID in the CSV name.
    sink = CsvBatchSink(
        ManifestConfig(station, "date_time", serial="saved", operator="operator_code"),
        CsvLayout(CSV_COLUMNS, time_style="slashed", bom=False),
        order=["row_no"],
        per=["saved", "drop_id"],
        destination=destination,
    )
    outbox = Outbox(spark, resolve_job_folder(spark, out_dir, "scribe_table"), sink)
    batch_name_col = batch_name("operation_name", "saved").alias("batch_name")
    published_df = outbox.publish(
        records_df, as_of, RecordIdentity(IDENTITY.key, ["saved"], "date_time")
    )
    return published_df.select(
        "drop_id", "row_no", batch_name_col, *CSV_COLUMNS.values()
    )
