"""Extract sheet rows according to the specs in `job_specs`.

A spec defines an operation's workbooks, sheet and fields. Each field is read from column `col_no`,
either in the record's own row or in `side_row` of the side sheet. A field without a column is a
placeholder for a value that the job derives, such as the tool name.

The specs are kept as a DataFrame and joined to the file list, so all specs share the same scans
and shuffles.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    expr,
    inline_outer,
    map_keys,
    struct,
    transform,
    when,
)

from fabgauge.functions.text import matches_glob
from fabgauge.operators.catalog import LOCK_FILE_GLOB
from fabgauge.operators.patterns import join_on_glob
from fabgauge.operators.reduce import join_group_summary
from fabgauge.operators.sheets import SHEET_KEY, repartition_by_record, collect_cell_map


def get_spec_row_columns() -> Column:
    """Return an array of the column numbers that a spec reads from a record's own row."""
    row_columns_sql = "filter(field_list, field -> field.side_row IS NULL).col_no"
    return expr(f"array_compact(array(start_col, serial_col) || {row_columns_sql})")


@dataclass(frozen=True)
class Footprint:
    """The distinct sheets, rows and columns read by any spec, used as literal scan filters."""

    sheets: list[str]
    first_rows: list[int]
    columns: list[int]
    side_sheets: list[str]
    side_rows: list[int]
    side_columns: list[int]

    @classmethod
    def of(cls, specs: DataFrame) -> "Footprint":
        """Collect the footprint in a single pass over `specs`."""
        aggregated = specs.select("*", inline_outer("field_list")).selectExpr(
            "collect_set(sheet_name)",
            "collect_set(first_row)",
            "collect_set(start_col) || collect_set(serial_col)"
            " || collect_set(if(side_row IS NULL, col_no, NULL))",
            "collect_set(side_sheet)",
            "collect_set(side_row)",
            "collect_set(if(side_row IS NULL, NULL, col_no))",
        )
        return cls(*(sorted(set(values)) for values in aggregated.first()))


def match_files_to_specs(files: DataFrame, specs: DataFrame) -> DataFrame:
    """Join files to specs by glob, excluding lock files and keeping the columns of both."""
    non_lock_files = files.filter(~matches_glob("file_name", LOCK_FILE_GLOB))
    return join_on_glob(non_lock_files, "file_name", specs, "file_glob")


def _encode_cell_key(row_no: Column, col_no: Column) -> Column:
    return row_no.cast("bigint") * 2**32 + col_no


def extract_spec_rows(
    cells: DataFrame, workbooks: DataFrame, footprint: Footprint, any_cell: bool = False
) -> DataFrame:
    """Return the sheet rows that have a cell in a column declared by their spec.

    `workbooks` is the output of `match_files_to_specs`. With `any_cell`, rows with a cell in any
    column are included. Each row has a `cells` map keyed by column number, and a `field_cells`
    array holding the cell kind and text (or null) for each declared field. Side sheet cells are
    aggregated once per workbook.
    """
    sheet = col("sheet_name")
    row_no = col("row_no")
    col_no = col("col_no")
    cell = struct("cell_kind", "cell_text")
    is_declared = col_no.isin(footprint.columns)
    side_cells = cells.filter(
        sheet.isin(footprint.side_sheets)
        & row_no.isin(footprint.side_rows)
        & col_no.isin(footprint.side_columns)
    )
    side_cell_maps = collect_cell_map(
        side_cells, SHEET_KEY, _encode_cell_key(row_no, col_no), cell
    )
    workbooks = workbooks.join(
        side_cell_maps.toDF("file_id", "side_sheet", "side_cells"),
        ["file_id", "side_sheet"],
        "left",
    )

    first_row = min(footprint.first_rows, default=1)
    record_key = [*SHEET_KEY, "row_no"]
    data_cells = cells.filter(
        sheet.isin(footprint.sheets) & (row_no >= first_row) & (is_declared | any_cell)
    )
    rows = collect_cell_map(
        repartition_by_record(data_cells, record_key),
        record_key,
        "col_no",
        when(is_declared, cell),
    )

    def get_field_cell(field: Column) -> Column:
        side_cell = col("side_cells")[
            _encode_cell_key(field["side_row"], field["col_no"])
        ]
        row_cell = col("cells")[field["col_no"]]
        return when(field["side_row"].isNull(), row_cell).otherwise(side_cell)

    has_data = arrays_overlap(map_keys("cells"), get_spec_row_columns()) | any_cell
    return (
        join_group_summary(rows, workbooks, SHEET_KEY)
        .filter((row_no >= col("first_row")) & has_data)
        .withColumn("field_cells", transform("field_list", get_field_cell))
    )
