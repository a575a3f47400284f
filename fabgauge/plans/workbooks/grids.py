"""Layout-agnostic views of all sheets, used as a starting point for onboarding a new sheet."""

from pyspark.sql import DataFrame, SparkSession

from fabgauge.operators.ordered import with_dense_rank
from fabgauge.operators.sheets import (
    SHEET_KEY,
    compact_grid,
    select_cells,
    collect_sheet_rows,
)
from fabgauge.sources.tables import read_table


def sheet_range_table(
    spark: SparkSession, data_dir: str, area: str = "B21:Q"
) -> DataFrame:
    """Extract a cell range from every sheet as consecutively numbered positional records."""
    cells = read_table(spark, data_dir, "sheet_cells")
    records = with_dense_rank(
        collect_sheet_rows(cells, area),
        SHEET_KEY,
        "row_no",
        "record_no",
        among=select_cells(cells, area=area),
    )
    return records.select(
        *SHEET_KEY, "row_no", "record_no", "filled_count", "cell_values"
    )


def compact_sheet_grid(
    spark: SparkSession, data_dir: str, bound_row: int = 2
) -> DataFrame:
    """Trim each sheet to the width of `bound_row` and reindex it without empty rows and columns."""
    grid = compact_grid(read_table(spark, data_dir, "sheet_cells"), bound_row)
    return grid.select(
        *SHEET_KEY, "row_no", "col_no", "new_row", "new_col", "cell_text"
    )
