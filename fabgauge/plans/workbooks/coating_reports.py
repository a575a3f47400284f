"""Reports on coater work logs: material rule coverage, lot groups and run traceability."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    array_remove,
    count,
    desc,
    explode,
)

from fabgauge.execution import materialize, with_columns_no_pushdown
from fabgauge.operators.catalog import FileSearch, find_files, filter_by_files
from fabgauge.operators.components import connected_components
from fabgauge.operators.enrich import compute_rule_coverage
from fabgauge.operators.ordered import as_of_join
from fabgauge.operators.records import Field, cast_fields, drop_null_rows
from fabgauge.operators.reshape import explode_serials, split_serials
from fabgauge.operators.sheets import read_rows, select_cells
from fabgauge.plans.logs.rows import read_current_rows
from fabgauge.plans.workbooks.coating import FIRST_ROW, SHEET, WORK_LOG_SEARCH
from fabgauge.sources.tables import read_rules, read_tables


def material_rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each material rule matches, applies or is shadowed, to find unused rules."""
    cells, files = read_tables(spark, data_dir, "sheet_cells", "share_files")
    all_log_files = find_files(files, FileSearch(WORK_LOG_SEARCH.glob))
    materials = filter_by_files(
        select_cells(cells, SHEET, f"Q{FIRST_ROW}:Q"), all_log_files
    )
    return compute_rule_coverage(
        materials, "cell_text", read_rules(spark, data_dir, "material")
    )


def coating_lot_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group serials into connected components by shared runs, to scope a contamination hold.

    Each group is identified by its smallest serial.
    """
    cells, files = read_tables(spark, data_dir, "sheet_cells", "share_files")
    runs = filter_by_files(
        select_cells(cells, SHEET, f"R{FIRST_ROW}:R"),
        find_files(files, WORK_LOG_SEARCH),
    )
    serials = array_distinct(array_remove(split_serials("cell_text"), ""))
    # Link each serial to its run's smallest serial to connect the run without generating all pairs.
    edges = materialize(
        with_columns_no_pushdown(runs, serials=serials)
        .withColumn("anchor", array_min("serials"))
        .select("anchor", explode("serials").alias("node"))
    )
    members = (
        edges.groupBy("node")
        .agg(count("*").alias("run_count"))
        .join(connected_components(edges, "node", "anchor"), "node", "left")
    )
    return members.selectExpr(
        "node AS serial_no",
        "coalesce(component, node) AS group_serial",
        "coalesce(component_size, 1) AS group_size",
        "run_count",
    )


def coating_run_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each logged measurement to the latest preceding coating run of its lot.

    This traces a bad result back to its coater and recipe. The join key is the last five characters
    of a work log serial, which identify the lot. Coating columns are null if there is no prior run.
    """
    cells, files = read_tables(spark, data_dir, "sheet_cells", "share_files")
    fields = [
        Field("coating_time", "C", "datetime"),
        Field("coating_type", "M"),
        Field("serials", "R"),
    ]
    runs = filter_by_files(
        read_rows(cells, SHEET, FIRST_ROW, fields), find_files(files, WORK_LOG_SEARCH)
    )
    coated_lots = explode_serials(cast_fields(runs, fields), "serials").selectExpr(
        "right(serial_no, 5) AS serial_no",
        "file_id AS coating_file_id",
        "row_no AS coating_row_no",
        "coating_time",
        "coating_type",
    )
    measurements = drop_null_rows(
        read_current_rows(spark, data_dir, "serial_no", "start_time")
    )
    tie_breakers = [desc("coating_file_id"), desc("coating_row_no")]
    return as_of_join(
        measurements,
        coated_lots,
        ["serial_no"],
        "start_time",
        "coating_time",
        tie_breakers,
    )
