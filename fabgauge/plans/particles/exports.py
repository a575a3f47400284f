"""Ingest particle counter exports, which vary in sheet name, header row and column order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fabgauge.execution import materialize
from fabgauge.operators.catalog import FileSearch, find_files, filter_scan_by_files
from fabgauge.operators.records import Field, cast_fields
from fabgauge.operators.reduce import LINEAGE_COLUMNS, join_group_summary
from fabgauge.operators.sheets import (
    SHEET_KEY,
    repartition_by_record,
    detect_header,
    list_sheets,
    read_by_header,
    resolve_sheet,
)
from fabgauge.plans.particles.readings import COUNT_FIELDS, COUNTER_HEADERS
from fabgauge.sources.tables import read_tables

EXPORTS = FileSearch("*.xls", under="counter_export/")
DATA_SHEET = "KeisokuDataTable"
DATA_COLUMNS = "A:U"
MIN_HEADER_HITS = 12
FIELDS = [
    Field("res_time", dtype="datetime"),
    Field("pt_name"),
    Field("sen_name"),
    *COUNT_FIELDS,
]


def _materialize_export_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the export cells once, since later scans cannot be pruned by sheet name."""
    cells_df, files_df = read_tables(spark, data_dir, "sheet_cells", "share_files")
    return materialize(
        repartition_by_record(
            filter_scan_by_files(cells_df, find_files(files_df, EXPORTS)),
            LINEAGE_COLUMNS,
        )
    )


def resolve_data_sheets(cells_df: DataFrame) -> DataFrame:
    """Return the data sheet and header row of each export."""
    sheets_df = resolve_sheet(list_sheets(cells_df), DATA_SHEET).select(
        *SHEET_KEY, "sheet_match"
    )
    return detect_header(
        sheets_df, cells_df, list(COUNTER_HEADERS.values()), MIN_HEADER_HITS
    )


def particle_header_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the resolved sheet, header row and data row count for each export."""
    cells_df = _materialize_export_cells(spark, data_dir)
    sheets_df = resolve_data_sheets(cells_df)
    return (
        join_group_summary(
            cells_df.select(*SHEET_KEY, "row_no").distinct(), sheets_df, SHEET_KEY
        )
        .groupBy(*SHEET_KEY, "sheet_match", "header_row", "detected", "header_hits")
        .agg(expr("count_if(row_no > header_row) AS data_rows"))
    )


def particle_sheet_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all exports into one typed DataFrame, matching columns by header name."""
    cells_df = _materialize_export_cells(spark, data_dir)
    headers = {field.name: COUNTER_HEADERS[field.name] for field in FIELDS}
    rows_df = read_by_header(
        cells_df, resolve_data_sheets(cells_df), DATA_COLUMNS, headers
    )
    return cast_fields(rows_df.drop("sheet_name"), FIELDS)
