"""Current-voltage (IV) probe jobs. Each session is one workbook with four columns per device."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    count,
    count_if,
    desc,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    to_json,
    when,
)

from fabgauge.execution import with_columns_no_pushdown
from fabgauge.functions.codes import parse_device_label
from fabgauge.functions.numbers import larger_reading, parse_number
from fabgauge.functions.text import before_delimiter
from fabgauge.functions.times import excel_day
from fabgauge.operators.catalog import (
    FileSearch,
    find_files,
    filter_scan_by_files,
    filter_recent_files,
)
from fabgauge.operators.enrich import LotPolicy, validate_lots
from fabgauge.operators.records import accepted, is_accepted, add_rejection_reasons
from fabgauge.operators.reduce import keep_first_per_group, nest_readings, union_batches
from fabgauge.operators.reshape import Item, text_item
from fabgauge.operators.sheets import (
    join_fixed_cells,
    find_missing_sheets,
    select_cells,
    unstack_groups,
)
from fabgauge.operators.statistics import with_median_values
from fabgauge.session import resolve_job_folder
from fabgauge.settings import AS_OF, Destination, Station
from fabgauge.sinks.cursors import FileLedger
from fabgauge.sinks.outbox import RecordIdentity, Outbox
from fabgauge.sinks.outputs import XmlDocumentSink
from fabgauge.sinks.xml import (
    Header,
    Step,
    StepForEach,
    render_result_xml,
    build_sorting_step,
)
from fabgauge.sources.tables import read_table, read_tables

OPERATION = "IV_Probe"
STATION = Station(OPERATION)
WORKBOOK_SEARCH = FileSearch("*.xlsx", under="probe/", skip=["$*"])
SHEET = "macro"
DEVICE_COLUMNS = "C:EI"
LABEL_ROW = 11
VALUE_ROW = 214
TOOL_CELL = "E4"
UNKNOWN_TOOL = "No_Tool_data"
FOLDER, MAX_AGE_DAYS = "iv_probe", 10
IDENTITY = RecordIdentity(["file_id", "serial_no", "address_code"])


def filter_recent_workbooks(files: DataFrame, as_of: datetime, days: int) -> DataFrame:
    """Return the probe workbooks modified at most `days` whole days before `as_of`."""
    return filter_recent_files(find_files(files, WORKBOOK_SEARCH), as_of, days)


def build_probe_records(
    cells: DataFrame, workbooks: DataFrame, lots: DataFrame
) -> DataFrame:
    """Build validated records, keeping the highest-current device per workbook, serial and address.

    Unparseable devices are rejected individually and excluded from deduplication.
    """
    sheet_cells = select_cells(cells, SHEET)
    recent_cells = filter_scan_by_files(sheet_cells, workbooks)
    values = col("values")
    devices = with_columns_no_pushdown(
        unstack_groups(recent_cells, DEVICE_COLUMNS, LABEL_ROW, VALUE_ROW, width=4),
        device=parse_device_label("label"),
        voltage=parse_number(values[0]),
        current_ua=larger_reading(values[1], values[3]),
    )
    validated = add_rejection_reasons(
        devices.select("*", "device.serial_no", "device.address_code"),
        label_invalid=isnull("device"),
        voltage_invalid=isnull("voltage"),
        current_invalid=isnull("current_ua"),
    )
    rejected_col_no = when(~is_accepted(), col("col_no"))
    dedup_keys = ["file_id", "sheet_name", "serial_no", "address_code", rejected_col_no]
    deduplicated = keep_first_per_group(
        validated, dedup_keys, [desc("current_ua"), "col_no"]
    ).select(
        "file_id",
        "col_no",
        "serial_no",
        "address_code",
        "voltage",
        "current_ua",
        "reasons",
        when(~is_accepted(), to_json(struct("label", "values"))).alias("raw_text"),
    )
    sessions = join_fixed_cells(
        workbooks, sheet_cells.filter("cell_kind = 'text'"), {"tool": TOOL_CELL}
    )
    sessions = sessions.select(
        "file_id",
        col("mtime").alias("start_time"),
        before_delimiter("tool", "-", UNKNOWN_TOOL).alias("tool_id"),
    )
    return validate_lots(
        deduplicated.join(sessions, "file_id"), lots, LotPolicy.COMPLETE
    )


def _read_inputs(
    spark: SparkSession, data_dir: str, as_of: datetime, days: int
) -> list[DataFrame]:
    cells, files, lots = read_tables(
        spark, data_dir, "sheet_cells", "share_files", "lots"
    )
    return [cells, filter_recent_workbooks(files, as_of, days), lots]


def read_iv_probe_records(
    spark: SparkSession, data_dir: str, as_of: datetime, days: int = MAX_AGE_DAYS
) -> DataFrame:
    """Return validated records from recent workbooks, plus one per workbook missing the sheet."""
    cells, workbooks, lots = _read_inputs(spark, data_dir, as_of, days)
    missing_sheets = find_missing_sheets(workbooks, select_cells(cells, SHEET))
    return union_batches([build_probe_records(cells, workbooks, lots), missing_sheets])


def _build_measurement_step(operation: str, reading: Column) -> Step:
    items = [
        text_item("Banchi_ID", reading["address_code"]),
        Item("Current", reading["current_ua"], units="uA"),
        Item("Voltage", reading["voltage"], units="V"),
        Item(reading["address_code"], reading["current_ua"], units="uA"),
    ]
    return Step(operation, items)


def _build_xml_sink(
    measurement_step: Step | StepForEach,
    operation: str,
    station: Station,
    destination: Destination,
) -> XmlDocumentSink:
    header = Header(station, operation=lit(operation), operator=lit("Unknown"))
    steps = [measurement_step, build_sorting_step(None)]
    body = render_result_xml(
        header, steps, description=operation, equipment={"MOCVD": "tool_id"}
    )
    return XmlDocumentSink(header, body, destination)


def iv_probe_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    days: int = MAX_AGE_DAYS,
    station: Station = STATION,
    destination: Destination = Destination(),
    operation: str = OPERATION,
) -> DataFrame:
    """Publish an XML document per wafer address in each recent workbook.

    Devices probed at the same address are deduplicated, keeping the highest current. Sheets have no
    timestamp, so the file's mtime is used. Unparseable devices, incomplete lots and workbooks
    missing the sheet are quarantined. Each workbook version is recorded in the file ledger.
    """
    job_folder = resolve_job_folder(spark, out_dir, FOLDER)
    step = _build_measurement_step(
        operation, struct("address_code", "voltage", "current_ua")
    )
    outbox = Outbox(
        spark, job_folder, _build_xml_sink(step, operation, station, destination)
    )
    published = outbox.publish(
        read_iv_probe_records(spark, data_dir, as_of, days), as_of, IDENTITY
    )
    files = read_table(spark, data_dir, "share_files")
    FileLedger(spark, job_folder).record(filter_recent_workbooks(files, as_of, days))
    return published.select(
        "file_id",
        "serial_no",
        "address_code",
        "part_number",
        "lot9",
        "start_time",
        "voltage",
        "current_ua",
        "tool_id",
    )


def iv_probe_by_serial_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    days: int = MAX_AGE_DAYS,
    station: Station = STATION,
    destination: Destination = Destination(),
    operation: str = OPERATION,
) -> DataFrame:
    """Publish one XML document per wafer and workbook, listing the readings for all addresses.

    This writes the same readings as `iv_probe_job`, sorted by address, to far fewer files.
    """
    wafers = nest_readings(
        accepted(build_probe_records(*_read_inputs(spark, data_dir, as_of, days))),
        ["file_id", "serial_no", "part_number", "lot9", "tool_id"],
        ["address_code", "voltage", "current_ua"],
        "start_time",
    )
    job_folder = resolve_job_folder(spark, out_dir, "iv_probe_by_serial")
    steps = StepForEach("readings", partial(_build_measurement_step, operation))
    outbox = Outbox(
        spark, job_folder, _build_xml_sink(steps, operation, station, destination)
    )
    return outbox.publish(
        wafers, as_of, RecordIdentity(["file_id", "serial_no"])
    ).select(
        "file_id",
        "serial_no",
        "part_number",
        "lot9",
        "start_time",
        "tool_id",
        excel_day("start_time").alias("starttime_sorted"),
        array_size("readings").alias("address_count"),
        "readings",
    )


def wafer_address_map(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    days: int = MAX_AGE_DAYS,
) -> DataFrame:
    """Compute median and maximum leakage per part and address from each wafer's latest reading.

    Leakage is the absolute value of the current. High leakage at one address across many wafers
    indicates a process issue rather than a bad lot.
    """
    readings = accepted(
        build_probe_records(*_read_inputs(spark, data_dir, as_of, days))
    )
    group_keys = ["part_number", "address_code"]
    wafer_leakage = (
        readings.filter("address_code <> ''")
        .groupBy(*group_keys, "serial_no")
        .agg(
            F.abs(max_by("current_ua", struct("start_time", "file_id"))).alias(
                "leakage"
            ),
            (count("*") > 1).alias("retested"),
        )
    )
    return (
        with_median_values(wafer_leakage, group_keys, "leakage", ["serial_no"])
        .groupBy(*group_keys)
        .agg(
            count("*").alias("wafer_count"),
            count_if("retested").alias("retested_count"),
            avg("middle").alias("median_current"),
            F.max("leakage").alias("max_current"),
            min_by("serial_no", struct(-col("leakage"), "serial_no")).alias(
                "worst_serial"
            ),
        )
    )
