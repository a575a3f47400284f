"""Data quality reports on the configured job: spec conformance and records that it misses."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    col,
    count_if,
    explode,
    isnotnull,
    isnull,
    posexplode,
    when,
)

from fabgauge.execution import materialize
from fabgauge.functions.columns import all_of
from fabgauge.functions.numbers import parse_flag, parse_integer, parse_number
from fabgauge.functions.times import parse_time
from fabgauge.operators.catalog import get_latest_files
from fabgauge.operators.records import accepted
from fabgauge.operators.reduce import join_group_summary
from fabgauge.plans.workbooks.configured import (
    build_configured_records,
    extract_configured_rows,
)
from fabgauge.plans.workbooks.specs import (
    Footprint,
    get_spec_row_columns,
    match_files_to_specs,
    extract_spec_rows,
)
from fabgauge.settings import AS_OF
from fabgauge.sources.tables import read_tables


def stranded_records(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return valid records that the configured job misses because they are only in older workbooks.

    The job reads only the latest workbook in each folder. A record is excluded from this report
    if that workbook has a valid record with the same serial number and start time.
    """
    cells, files, lots, specs = read_tables(
        spark, data_dir, "sheet_cells", "share_files", "lots", "job_specs"
    )
    workbooks = materialize(match_files_to_specs(files, specs))
    folder_key = ["operation_name", "folder"]
    latest_files = get_latest_files(workbooks, folder_key).selectExpr(
        *folder_key, "file_id AS newest_file_id"
    )
    versions = join_group_summary(workbooks, latest_files, folder_key)
    rows = extract_configured_rows(cells, versions, specs, "newest_file_id")
    measurement_key = ["operation_name", "newest_file_id", "serial_no", "start_time"]
    records = accepted(build_configured_records(rows, lots, as_of))
    records = materialize(records.select(*measurement_key, "file_id", "row_no"))
    latest_keys = (
        records.filter("file_id = newest_file_id").select(*measurement_key).distinct()
    )
    older_records = records.filter("file_id <> newest_file_id")
    return join_group_summary(older_records, latest_keys, measurement_key, "left_anti")


def typed_field_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each non-empty field of every matching workbook to its declared type and flag failures.

    Returns one row per record and field. Only the value column for the field's type is populated.
    """
    cells, files, specs = read_tables(
        spark, data_dir, "sheet_cells", "share_files", "job_specs"
    )
    field = col("field_list")[col("position")]
    text = col("cell.cell_text")
    conversions = {
        "text_value": ("str", text),
        "float_value": ("float", parse_number(text)),
        "int_value": ("int", parse_integer(text)),
        "time_value": ("datetime", parse_time(text)),
        "bool_value": ("bool", parse_flag(text, "cell.cell_kind")),
    }
    rows = extract_spec_rows(
        cells, match_files_to_specs(files, specs), Footprint.of(specs), any_cell=True
    )
    exploded_cells = posexplode("field_cells").alias("position", "cell")
    value_columns = {
        name: when(col("dtype") == dtype, value)
        for name, (dtype, value) in conversions.items()
    }
    return (
        rows.select("operation_name", "field_list", "file_id", "row_no", exploded_cells)
        .filter("cell IS NOT NULL")
        .select(
            "operation_name",
            "file_id",
            "row_no",
            (col("position") + 1).alias("field_no"),
            field["field_name"].alias("field_name"),
            field["dtype"].alias("dtype"),
            "cell",
        )
        .withColumns(value_columns)
        .withColumn("failed", all_of(map(isnull, value_columns)))
        .drop("cell")
    )


def sheet_shape_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each workbook has the sheets and columns its spec requires, with failure reasons.

    Older workbooks are checked too. A renamed sheet or missing columns raise no error in the job
    itself; it just produces fewer records.
    """
    cells, files, specs = read_tables(
        spark, data_dir, "sheet_cells", "share_files", "job_specs"
    )
    footprint = Footprint.of(specs)
    workbooks = materialize(match_files_to_specs(files, specs))
    rows = (
        cells.filter(
            col("sheet_name").isin([*footprint.sheets, *footprint.side_sheets])
        )
        .groupBy("file_id", col("sheet_name").alias("found_sheet"), "row_no")
        .agg(F.max("col_no").alias("last_col"))
    )
    exploded_sheet_names = explode(array_distinct(array("sheet_name", "side_sheet")))
    expected_sheets = workbooks.withColumn("found_sheet", exploded_sheet_names)
    workbook_key = ["operation_name", "file_id"]
    is_main_sheet = col("found_sheet") == col("sheet_name")
    is_record = is_main_sheet & (col("row_no") >= col("first_row"))
    workbook_stats = (
        join_group_summary(rows, expected_sheets, ["file_id", "found_sheet"])
        .groupBy(*workbook_key)
        .agg(
            F.max(when(is_record, col("last_col"))).alias("last_col"),
            count_if(is_record).alias("record_count"),
            count_if(is_main_sheet).alias("main_rows"),
            count_if(col("found_sheet") == col("side_sheet")).alias("side_rows"),
        )
    )
    shape_state = (
        when(col("main_rows") == 0, "no_sheet")
        .when(col("record_count") == 0, "no_records")
        .when(col("last_col") < col("needed_col"), "too_narrow")
        .when(isnotnull("side_sheet") & (col("side_rows") == 0), "no_side_sheet")
        .otherwise("ok")
    )
    return (
        workbooks.withColumn("needed_col", array_max(get_spec_row_columns()))
        .join(workbook_stats, workbook_key, "left")
        .fillna(0)
        .select(
            *workbook_key,
            "needed_col",
            "last_col",
            "record_count",
            shape_state.alias("shape_state")
        )
    )
