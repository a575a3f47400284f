"""Generic job that runs any number of row-based operations defined by job specs."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    lit,
    make_dt_interval,
    when,
    zip_with,
)

from fabgauge.execution import materialize
from fabgauge.functions.columns import ColumnOrName, first_match
from fabgauge.functions.numbers import number_text
from fabgauge.functions.times import parse_time, sort_key, timestamp_ntz_literal
from fabgauge.operators.catalog import get_latest_files, filter_scan_by_files
from fabgauge.operators.cursors import compute_next_row_cursors
from fabgauge.operators.enrich import LotPolicy, validate_lots, with_tool_from_filename
from fabgauge.operators.records import Field, validate_fields, filter_since
from fabgauge.plans.workbooks.specs import (
    Footprint,
    match_files_to_specs,
    extract_spec_rows,
)
from fabgauge.session import resolve_job_folder
from fabgauge.settings import AS_OF, Destination, Station
from fabgauge.sinks.csv import CsvLayout
from fabgauge.sinks.cursors import RowCursors
from fabgauge.sinks.outbox import RecordIdentity, Outbox
from fabgauge.sinks.outputs import CsvBatchSink, ManifestConfig, get_leading_columns
from fabgauge.sources.tables import read_rules, read_tables

STATION = Station("Metrology")
IDENTITY = RecordIdentity(
    ["operation_name", "file_id", "row_no"],
    ["part_number", "lot9", "tool_name", "fields_json"],
)
_FIELD_LIST_TYPE = (
    "array<struct<field_name:string,col_no:int,side_row:int,dtype:string>>"
)


def select_latest_workbooks(matched_files: DataFrame) -> DataFrame:
    """Return the latest workbook per operation and folder from `match_files_to_specs` output."""
    return materialize(get_latest_files(matched_files, ["operation_name", "folder"]))


def extract_configured_rows(
    cells: DataFrame, workbooks: DataFrame, specs: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Extract non-empty rows of `workbooks` as text, keeping the workbook's `passthrough_cols`."""
    rows = extract_spec_rows(
        filter_scan_by_files(cells, workbooks), workbooks, Footprint.of(specs)
    )
    return extract_row_texts(rows, *passthrough_cols)


def extract_row_texts(rows: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select the cell text from `extract_spec_rows` output.

    Each row stores its spec's fields in `fields_json`, so it can be published with the schema it
    was read with.
    """
    return rows.selectExpr(
        *IDENTITY.key,
        *passthrough_cols,
        "keep_days",
        "cells[start_col].cell_text AS start_time",
        "cells[serial_col].cell_text AS serial_no",
        "field_cells.cell_text AS field_values",
        "to_json(field_list) AS fields_json",
    )


def build_configured_records(
    rows: DataFrame, lots: DataFrame, as_of: datetime
) -> DataFrame:
    """Filter rows to each spec's retention period and validate their start time and lot."""
    cutoff = timestamp_ntz_literal(as_of) - make_dt_interval("keep_days")
    recent = filter_since(
        rows, [parse_time("start_time")], cutoff, keep_unreadable=True
    )
    validated = validate_fields(
        recent.drop("keep_days"), [Field("start_time", dtype="datetime")]
    )
    return validate_lots(validated, lots, LotPolicy.REAL_PART)


def parse_record_fields() -> Column:
    """Parse `fields_json` into the field definitions for a record's `field_values`."""
    return from_json("fields_json", _FIELD_LIST_TYPE)


def _resolve_output_field(field: Column, text: Column) -> Column:
    """Return `text`, or the derived value of the same name if the field has no source column."""
    derived_columns = {
        "LotNumber_9": col("lot9"),
        "Tool_name": col("tool_name"),
        "STARTTIME_SORTED": number_text(sort_key("start_time", "row_no")),
        "SORTNUMBER": col("row_no").cast("string"),
    }
    derived_value = first_match(
        (field["field_name"] == name, value) for name, value in derived_columns.items()
    )
    return when(field["col_no"].isNull(), derived_value).otherwise(text)


def build_operation_csv_sink(
    manifest_config: ManifestConfig, destination: Destination, **columns: ColumnOrName
) -> CsvBatchSink:
    """Build a sink that writes one CSV per operation: leading columns, then the spec's fields.

    `columns` overrides or extends the default leading columns.
    """
    leading_columns = get_leading_columns(manifest_config.station) | columns
    layout = CsvLayout(
        {
            **leading_columns,
            "fields": zip_with(
                parse_record_fields(), "field_values", _resolve_output_field
            ),
        },
        header=concat(lit(list(leading_columns)), parse_record_fields()["field_name"]),
    )
    sort_cols = ["file_id", "row_no"]
    return CsvBatchSink(
        manifest_config,
        layout,
        sort_cols,
        destination=destination,
        details=["fields_json"],
    )


def configured_measurement_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    station: Station = STATION,
    destination: Destination = Destination(),
) -> DataFrame:
    """Publish one CSV per operation in `job_specs`, from the latest workbook in each folder.

    A row must have a start time within its spec's `keep_days` and a lot with a real part number.
    Field values are published unchanged, along with side cells from the same workbook. Each
    workbook's next-row cursor is stored after publishing.
    """
    cells, files, lots, specs = read_tables(
        spark, data_dir, "sheet_cells", "share_files", "lots", "job_specs"
    )
    latest_workbooks = select_latest_workbooks(match_files_to_specs(files, specs))
    workbooks = with_tool_from_filename(
        latest_workbooks, read_rules(spark, data_dir, "tool")
    )
    rows = materialize(extract_configured_rows(cells, workbooks, specs, "tool_name"))

    job_folder = resolve_job_folder(spark, out_dir, "configured_measurement")
    outbox = Outbox(
        spark,
        job_folder,
        build_operation_csv_sink(ManifestConfig(station), destination),
    )
    published = outbox.publish(
        build_configured_records(rows, lots, as_of), as_of, IDENTITY
    )
    RowCursors(spark, job_folder).store(compute_next_row_cursors(rows))
    return published.select(
        *IDENTITY.key,
        "serial_no",
        "part_number",
        "lot9",
        "start_time",
        sort_key("start_time", "row_no").alias("starttime_sorted"),
        "tool_name",
        "field_values",
    )
