"""Publish logged measurements as daily CSV batches with manifests or as per-record XML files."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from fabgauge.execution import materialize
from fabgauge.functions.codes import recode_verdict
from fabgauge.functions.names import fit_name
from fabgauge.functions.times import timestamp_ntz_literal
from fabgauge.operators.enrich import LotPolicy, enrich_lots
from fabgauge.operators.records import drop_null_rows
from fabgauge.operators.reshape import Item
from fabgauge.plans.logs.batches import BATCH_KEY, CHANGE_TYPES, DailyBatches
from fabgauge.plans.logs.rows import (
    ROW_KEY,
    current_rows,
    read_current_rows,
    with_typed_columns,
)
from fabgauge.session import resolve_job_folder
from fabgauge.settings import AS_OF, Destination, Station
from fabgauge.sinks.files import write_documents
from fabgauge.sinks.outputs import DOCUMENTS_DIR, assign_unique_file_names
from fabgauge.sinks.tables import VersionedTable
from fabgauge.sinks.xml import (
    Header,
    Step,
    parse_result_xml,
    render_result_xml,
    build_sorting_step,
)
from fabgauge.sources.tables import read_table, read_tables

STATION = Station("Metrology")
FOLDER = "daily_batches"

# Use small row groups: the XML compresses so well that a default-sized row group would take a
# single task about a minute to parse.
DOCUMENT_WRITE_OPTIONS = {"parquet.block.size": 2**22}

# Schema for the subset of the result XML that is read back.
RESULT_XML_SCHEMA = """struct<
    _startDateTime: string, _Result: string,
    Header: struct<
        _SerialNumber: string, _PartNumber: string, _Operation: string, _Operator: string>,
    TestStep: array<struct<Data: array<struct<_Value: string>>>>
>"""


def get_publishable_records(rows: DataFrame, lots: DataFrame) -> DataFrame:
    """Return current rows with a valid timestamp, a numeric result and a non-placeholder part."""
    valid_df = drop_null_rows(
        with_typed_columns(current_rows(rows)), ["start_time", "result_value"]
    )
    return enrich_lots(valid_df, lots, LotPolicy.REAL_PART)


def _read_saves_and_lots(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "measurement_rows", "lots")


def csv_batch_publish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    station: Station = STATION,
    destination: Destination = Destination(),
) -> DataFrame:
    """Update the daily CSV batches and return each file's size and checksum.

    Writes one file per operation and day. Records must have a valid timestamp, a numeric result
    and a lot with a non-placeholder part. If corrections remove all of a file's records, only its
    header remains. Reruns are incremental: they process only the batches affected by new row
    versions or updated lots, and replace files by rename.
    """
    batches = DailyBatches(
        spark, resolve_job_folder(spark, out_dir, FOLDER), station, destination
    )
    index_df = batches.update(*_read_saves_and_lots(spark, data_dir)).filter(
        "record_count > 0"
    )
    return index_df.select(*BATCH_KEY, "record_count", "byte_count", "sha256")


def manifest_publish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    station: Station = STATION,
    destination: Destination = Destination(),
) -> DataFrame:
    """Update the daily CSV batches and return each batch's summary and manifest.

    The loader discovers a CSV only through its manifest, which is written once the CSV is complete.
    """
    batches = DailyBatches(
        spark, resolve_job_folder(spark, out_dir, FOLDER), station, destination
    )
    index_df = batches.update(*_read_saves_and_lots(spark, data_dir)).filter(
        "record_count > 0"
    )
    return index_df.select(
        *BATCH_KEY,
        "record_count",
        "first_time",
        "last_time",
        "serial_no",
        "operator_code",
        "table_item",
        batches.manifests.body(batches.folders).alias("manifest_xml"),
    )


def published_batch_upkeep(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    days: int = 7,
    station: Station = STATION,
    destination: Destination = Destination(),
) -> DataFrame:
    """Apply new row versions and lot updates to the daily CSV batches and report the changes.

    If nothing has been published yet, row versions at least `days` old are published as an initial
    load, and the report covers only the later versions. A file whose only change is new trailing
    records is appended to in place, so the loader should wait for its new manifest.
    """
    versions_df, lots_df = _read_saves_and_lots(spark, data_dir)
    folder = resolve_job_folder(spark, out_dir, FOLDER)
    batches = DailyBatches(spark, folder, station, destination, append_in_place=True)
    if batches.is_new():
        is_recent = col("saved_at") > timestamp_ntz_literal(
            as_of - timedelta(days=days)
        )
        batches.update(versions_df.filter(~is_recent), lots_df)
        versions_df = versions_df.filter(is_recent)
    count_columns = (f"{change_type}_count" for change_type in CHANGE_TYPES)
    report_df = batches.update(versions_df, lots_df)
    return report_df.select(
        *BATCH_KEY, "upkeep_action", *count_columns, "record_count", "sha256"
    )


def published_batch_audit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    restore: bool = False,
    station: Station = STATION,
    destination: Destination = Destination(),
) -> DataFrame:
    """Verify the integrity of every published daily CSV batch and its manifest.

    Incremental updates skip batches whose records are unchanged, so they do not detect external
    changes to the files. Each file is reported as intact, missing, altered or unreadable. With
    `restore`, only the damaged batches are republished from their last stored state; do not enable
    it if the loader removes files after ingesting them. If nothing has been published yet, a full
    load runs first.
    """
    batches = DailyBatches(
        spark, resolve_job_folder(spark, out_dir, FOLDER), station, destination
    )
    if batches.is_new():
        batches.update(*_read_saves_and_lots(spark, data_dir))
    return batches.audit(restore).selectExpr(
        *BATCH_KEY,
        "record_count",
        "byte_count",
        "csv.byte_count AS found_bytes",
        "csv.sha256 AS found_sha256",
        "csv_state",
        "manifest_state",
        "restored",
    )


def _with_document_name(df: DataFrame, station: Station) -> DataFrame:
    named_df = materialize(df.withColumn("base_name", Header(station).file_name()))
    return assign_unique_file_names(named_df, concat_ws("-", *ROW_KEY))


def document_names(
    spark: SparkSession, data_dir: str, station: Station = STATION
) -> DataFrame:
    """Return a safe, deterministic, unique file name for each current row with a valid timestamp.

    Measurements that share an operation, lot and timestamp would overwrite each other, so only
    those colliding names are suffixed with the file ID and row number.
    """
    current_df = read_current_rows(
        spark, data_dir, "operation_name", "serial_no", "start_time"
    )
    lots_df = read_table(spark, data_dir, "lots").drop("lot9")
    records_df = drop_null_rows(current_df, ["start_time"]).join(
        lots_df, "serial_no", "left"
    )
    return _with_document_name(records_df, station).select(
        *ROW_KEY, "base_name", "name_count", "file_name"
    )


def _extract_result_columns(result: Column) -> list[Column]:
    header = result["Header"]
    measurement_data = result["TestStep"][0]["Data"]
    sorting_data = result["TestStep"][1]["Data"]
    return [
        header["_SerialNumber"].alias("serial_no"),
        header["_PartNumber"].alias("part_number"),
        sorting_data[3]["_Value"].alias("lot9"),
        header["_Operation"].alias("operation_name"),
        header["_Operator"].alias("operator_code"),
        result["_startDateTime"].cast("timestamp_ntz").alias("start_time"),
        result["_Result"].alias("outcome"),
        measurement_data[0]["_Value"].cast("double").alias("result_value"),
        sorting_data[0]["_Value"].cast("int").alias("starttime_sorted"),
    ]


def result_xml_publish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    station: Station = STATION,
    as_files: bool = False,
    subfolders: int = 256,
) -> DataFrame:
    """Write one result XML document per measurement and return the fields parsed back from each.

    Documents are stored in a table of file names and XML bodies. With `as_files`, each is also
    written to its own file.
    """
    records_df = get_publishable_records(*_read_saves_and_lots(spark, data_dir))
    unused_columns = [
        "saved_at",
        "start_text",
        "result_text",
        "location_code",
        "address_code",
    ]
    named_df = _with_document_name(records_df.drop(*unused_columns), station)
    measurement_step = Step(col("operation_name"), [Item("Result", "result_value")])
    steps = [measurement_step, build_sorting_step("row_no")]
    body = render_result_xml(Header(station), steps, recode_verdict("verdict")).alias(
        "document_xml"
    )

    folder = resolve_job_folder(spark, out_dir, "result_documents")
    table = VersionedTable(spark, f"{folder}/table")
    documents_df = table.replace(
        named_df.select(*ROW_KEY, "file_name", body), DOCUMENT_WRITE_OPTIONS
    )
    if as_files:
        target_dir = f"{folder}/{DOCUMENTS_DIR}"
        write_documents(
            documents_df, fit_name("file_name"), "document_xml", target_dir, subfolders
        )
    parsed_df = documents_df.withColumn(
        "result", parse_result_xml("document_xml", RESULT_XML_SCHEMA)
    )
    return parsed_df.select(
        *ROW_KEY, *_extract_result_columns(col("result")), "document_xml"
    )
