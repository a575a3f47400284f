"""Schemas and readers for the landed input tables, stored as Parquet in a data directory."""

from pyspark.sql import DataFrame, SparkSession

CHANNELS = range(1, 7)

SCHEMAS = {
    "share_files": (
        "file_id bigint, folder string, file_name string, mtime timestamp_ntz, size_bytes bigint"
    ),
    "sheet_cells": (
        "file_id bigint, sheet_name string, sheet_idx int, row_no int, col_no int,"
        " cell_kind string, cell_text string"
    ),
    "file_drops": (
        "drop_id bigint, folder string, file_name string, mtime timestamp_ntz, file_bytes binary"
    ),
    "share_scans": (
        "file_id bigint, scan_no int, folder string, file_name string, mtime timestamp_ntz,"
        " file_bytes binary"
    ),
    "particle_readings": (
        "file_id bigint, row_no int, rec_no string, t_no string, res_time string, sen_id string,"
        " sen_name string, pt_no string, pt_name string, grp_no string, grp_name string, "
        + ", ".join(f"ch{n}_alarm string, ch{n}_count string" for n in CHANNELS)
    ),
    "measurement_rows": (
        "file_id bigint, saved_at timestamp_ntz, row_no int, operation_name string,"
        " start_text string, operator_code string, location_code string, serial_no string,"
        " address_code string, result_text string, verdict string"
    ),
    "lots": "serial_no string, part_number string, lot9 string",
    "job_cursors": "file_id bigint, time_cursor string, row_cursor int, seen_mtime timestamp_ntz",
    "match_rules": (
        "rule_id bigint, rule_set string, match_text string, outcome string, chip_part string,"
        " cob_part string"
    ),
    "job_specs": (
        "operation_name string, file_glob string, sheet_name string, first_row int,"
        " keep_days int, start_col int, serial_col int, side_sheet string,"
        " field_list array<struct<field_name:string,col_no:int,side_row:int,dtype:string>>"
    ),
    "stored_pages": "page_url string, fetched_at timestamp_ntz, http_status int, page_html string",
    "api_responses": (
        "response_id bigint, request_id bigint, call_kind string, attempt_no int,"
        " query_text string, received_at timestamp_ntz, http_status int, body_json string"
    ),
    "pages": "page_id bigint, url string, html string",
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the table `name` in a data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding schema inference from file footers."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_rules(spark: SparkSession, data_dir: str, rule_set: str) -> DataFrame:
    """Read the substring match rules of one rule set: `material` or `tool`."""
    rules = read_table(spark, data_dir, "match_rules")
    return rules.filter(rules["rule_set"] == rule_set)
