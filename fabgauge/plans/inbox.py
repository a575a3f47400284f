"""Import a loader's inbox into a single table of data items so that deliveries can be queried.

Documents and manifests are parsed with the same schema, regardless of their steps and items. A
CSV is read only if a manifest references it, and is split across tasks according to its size.
"""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    count,
    explode,
    from_xml,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    sequence,
    size,
    when,
)

from fabgauge.execution import (
    broadcast_if_small,
    materialize,
    prevent_broadcast,
    with_columns_no_pushdown,
)
from fabgauge.functions.numbers import parse_number
from fabgauge.functions.text import empty_to_null, is_blank
from fabgauge.functions.times import parse_time
from fabgauge.operators.catalog import FileSearch
from fabgauge.session import resolve_job_folder, qualify_path
from fabgauge.sinks.tables import VersionedTable
from fabgauge.sources.csv_files import scan_csv_files
from fabgauge.sources.files import build_file_location, file_size, read_listed_files
from fabgauge.sources.text import decode_utf8
from fabgauge.sources.walk import list_files

logger = logging.getLogger(__name__)

FOLDER = "inbox"
DOCUMENT_FILES = (FileSearch("*.xml"), FileSearch("*.XML"))

# Fields that identify an item's subject: output column -> (XML header attribute, CSV header).
SUBJECT_FIELDS = {
    "operation_name": ("Operation", "Operation"),
    "serial_no": ("SerialNumber", "Serial_Number"),
    "part_number": ("PartNumber", "Part_Number"),
    "start_time": ("StartTime", "Start_Date_Time"),
}
_DOCUMENT_SCHEMA = f"""Result array<struct<
    Header: struct<{", ".join(f"_{attribute}: string" for attribute, _ in SUBJECT_FIELDS.values())}>,
    TestStep: array<struct<
        _Name: string, Data: array<struct<_DataType: string, _Name: string, _Value: string>>>>>>,
corrupt string"""
_IS_MANIFEST_EXPR = """exists(results, result ->
    exists(result.TestStep, step -> array_contains(step.Data._DataType, 'Table')))"""


def read_inbox_documents(spark: SparkSession, inbox_dir: str) -> DataFrame:
    """Read the XML files under `inbox_dir` as `name` (full path) and `body` (raw bytes)."""
    files_df = read_listed_files(
        list_files(spark, inbox_dir, DOCUMENT_FILES), inbox_dir
    )
    full_path = build_file_location(qualify_path(spark, inbox_dir))
    return files_df.select(full_path.alias("name"), col("file_bytes").alias("body"))


def _parse_documents(documents_df: DataFrame) -> DataFrame:
    """Parse each document into `results`, or set `problem` if it is empty or malformed."""
    options = {
        "columnNameOfCorruptRecord": "corrupt",
        "ignoreSurroundingSpaces": "false",
    }
    decoded_df = documents_df.select(
        "name", decode_utf8(coalesce("body", lit(b""))).alias("text")
    )
    parsed_df = with_columns_no_pushdown(
        decoded_df, document=from_xml("text", _DOCUMENT_SCHEMA, options)
    )
    is_valid = isnull("document.corrupt") & isnotnull("document.Result")
    problem = when(isnotnull("text") & is_blank("text"), "empty").when(
        ~is_valid, "malformed"
    )
    results = when(is_valid, col("document.Result"))
    return parsed_df.select("name", problem.alias("problem"), results.alias("results"))


def _with_subject_columns(df: DataFrame, raw_cols: Mapping[str, Column]) -> DataFrame:
    """Parse `SUBJECT_FIELDS` once per result or record, before it is exploded into items."""
    normalized_cols = {
        name: empty_to_null(raw_col) for name, raw_col in raw_cols.items()
    }
    return with_columns_no_pushdown(
        df, **normalized_cols | {"start_time": parse_time(raw_cols["start_time"])}
    )


def _explode_data_elements(parsed_df: DataFrame) -> DataFrame:
    subject_cols = {
        name: col(f"Header._{attribute}")
        for name, (attribute, _) in SUBJECT_FIELDS.items()
    }
    return (
        _with_subject_columns(parsed_df.select("name", inline("results")), subject_cols)
        .selectExpr(
            "name", *SUBJECT_FIELDS, "inline(TestStep) AS (step_name, elements)"
        )
        .selectExpr(
            "name",
            *SUBJECT_FIELDS,
            "step_name",
            "inline(elements) AS (kind, item_name, value)",
        )
    )


def _resolve_csv_path(csv_dir: str | None) -> Column:
    """Resolve a manifest's CSV in `csv_dir` if set, else as an absolute or manifest-relative path."""
    declared_path = col("value")
    if csv_dir is not None:
        return concat(
            lit(f"{csv_dir}/"), regexp_replace(declared_path, r"(?s).*[/\\]", "")
        )
    manifest_relative_path = concat(
        regexp_replace("name", r"[^/]*\z", ""), declared_path
    )
    return when(declared_path.rlike(r"\A(?:\w\w+:)?/"), declared_path).otherwise(
        manifest_relative_path
    )


def _parse_csv_headers(records_df: DataFrame) -> DataFrame:
    """Return each CSV's `header` with the indices of `SUBJECT_FIELDS` and the rest (`further`)."""
    header = col("fields")
    subject_headers = {
        name: csv_header for name, (_, csv_header) in SUBJECT_FIELDS.items()
    }
    subject_indices = (
        (array_position(header, csv_header).cast("int") - 1).alias(f"{name}_at")
        for name, csv_header in subject_headers.items()
    )
    all_indices = sequence(lit(0), size(header) - 1)
    item_indices = F.filter(
        all_indices, lambda index: ~header[index].isin(list(subject_headers.values()))
    )
    return records_df.filter("row_no = 1").select(
        "location",
        header.alias("header"),
        *subject_indices,
        item_indices.alias("further"),
    )


def _read_csv_cells(table_items_df: DataFrame) -> DataFrame:
    """Read each table item's CSV and unpivot it to one row per record and non-subject column."""
    records_df = materialize(
        scan_csv_files(table_items_df.select("location", "size_bytes").distinct())
    )
    headers_df = prevent_broadcast(_parse_csv_headers(records_df))
    step_headers_df = materialize(
        table_items_df.select("location", "step_name").join(headers_df, "location")
    )
    data_rows_df = prevent_broadcast(records_df.filter("row_no > 1"))
    subject_cols = {name: get("fields", f"{name}_at") for name in SUBJECT_FIELDS}
    return (
        _with_subject_columns(
            data_rows_df.join(broadcast_if_small(step_headers_df), "location"),
            subject_cols,
        )
        .withColumn("place", explode("further"))
        .withColumns(
            {"item_name": get("header", "place"), "value": get("fields", "place")}
        )
    )


def _select_item_columns(
    df: DataFrame, origin: str, numeric_value: Column, text_value: Column
) -> DataFrame:
    return df.select(
        lit(origin).alias("origin"),
        *SUBJECT_FIELDS,
        *(empty_to_null(name).alias(name) for name in ("step_name", "item_name")),
        parse_number(numeric_value).alias("num_value"),
        empty_to_null(text_value).alias("text_value"),
    )


def import_deliveries(
    documents_df: DataFrame, out_dir: str | None = None, csv_dir: str | None = None
) -> DataFrame:
    """Persist every data item in `documents_df` (`name`, `body`) and return the stored table.

    A table item is expanded into the cells of the CSV it references. If the CSV files have
    moved, pass `csv_dir` to look them up there by file name. Empty, non-UTF-8 or malformed
    documents, and manifests whose CSV is missing, are recorded in the `problems` table without
    failing the import. Each import overwrites both tables and never modifies the inbox.
    """
    spark = documents_df.sparkSession
    value = col("value")
    kind = col("kind")
    parsed_df = materialize(
        _parse_documents(documents_df.withColumn("body", col("body").cast("binary")))
    )
    manifests_and_errors_df = materialize(
        parsed_df.filter(f"problem IS NOT NULL OR {_IS_MANIFEST_EXPR}")
    )
    csv_path = _resolve_csv_path(csv_dir and qualify_path(spark, csv_dir))
    table_items_df = (
        _explode_data_elements(manifests_and_errors_df)
        .filter(kind == "Table")
        .withColumn("location", csv_path)
    )
    table_items_df = materialize(
        table_items_df.withColumn("size_bytes", file_size("location"))
    )

    folder = resolve_job_folder(spark, out_dir, FOLDER)
    missing_csv_df = table_items_df.filter("size_bytes IS NULL").selectExpr(
        "name", "'csv_missing'", "location"
    )
    parse_errors_df = manifests_and_errors_df.filter("problem IS NOT NULL").selectExpr(
        "name", "problem", "NULL AS location"
    )
    problems_table = VersionedTable(spark, f"{folder}/problems")
    commit = problems_table.append(
        parse_errors_df.union(missing_csv_df),
        snapshot=True,
        metrics={"rows": count("*")},
    )
    if commit.metrics["rows"]:
        logger.warning(
            "%d deliveries were not read; see %s", commit.metrics["rows"], folder
        )

    is_numeric = kind.eqNullSafe("Numeric")
    inline_elements_df = _explode_data_elements(parsed_df).filter(
        ~kind.eqNullSafe("Table")
    )
    document_items_df = _select_item_columns(
        inline_elements_df,
        "document",
        when(is_numeric, value),
        when(~is_numeric, value),
    )
    csv_items_df = _select_item_columns(
        _read_csv_cells(table_items_df.filter("size_bytes IS NOT NULL")),
        "csv",
        value,
        value,
    )
    return VersionedTable(spark, f"{folder}/items").replace(
        document_items_df.union(csv_items_df)
    )
