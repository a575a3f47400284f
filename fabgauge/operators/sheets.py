"""Build records from the long-format cell table: select sheets and ranges, detect headers.

Cells are aggregated per record before being joined to any per-file table. A record's size is
bounded by its layout while a workbook's is not, so this avoids skew in the largest shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    dense_rank,
    desc,
    expr,
    length,
    lit,
    map_from_entries,
    regexp_extract,
    struct,
    when,
)

from fabgauge.execution import saturates_cluster, materialize
from fabgauge.functions.columns import ColumnOrName, any_of, first_match
from fabgauge.functions.text import (
    SPACE_PATTERN,
    ascii_upper,
    clean_text,
    regex_literal,
    trim,
)
from fabgauge.operators.ordered import build_position_bitmasks, with_bitmask_ranks
from fabgauge.operators.ranges import UNBOUNDED, CellRange
from fabgauge.operators.records import Field, map_fields, add_rejection_reasons
from fabgauge.operators.reduce import (
    LINEAGE_COLUMNS,
    join_group_summary,
    keep_first_per_group,
)

SHEET_KEY = ("file_id", "sheet_name")
SHEET_MATCH_TYPES = ("exact", "normalized", "contains", "first")


def select_cells(
    cells: DataFrame, sheet_name: str | None = None, area: str | None = None
) -> DataFrame:
    """Filter cells by sheet name, cell range, or both."""
    if sheet_name is not None:
        cells = cells.filter(col("sheet_name") == sheet_name)
    return cells if area is None else cells.filter(CellRange.parse(area).condition())


def collect_cell_map(
    cells: DataFrame,
    keys: Sequence[str],
    position_col: ColumnOrName,
    value_col: ColumnOrName = "cell_text",
) -> DataFrame:
    """Aggregate to one row per key, with a `cells` map from position to value."""
    entries = collect_list(struct(position_col, value_col))
    return cells.groupBy(*keys).agg(map_from_entries(entries).alias("cells"))


def repartition_by_record(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition a scan of one sheet type for `collect_cell_map` if the table is small.

    In a small table those cells sit in one or two input splits, so shuffling first lets all
    cores aggregate them. In a large table they are aggregated first to reduce shuffle size.
    """
    return cells if saturates_cluster(cells) else cells.repartition(*keys)


def collect_sheet_rows(
    cells: DataFrame, area: str, sheet_name: str | None = None
) -> DataFrame:
    """Return positional `cell_values` and `filled_count` for each row with a cell in `area`."""
    bounds = CellRange.parse(area)
    if bounds.last_col == UNBOUNDED:
        raise ValueError(f"the range {area!r} needs a last column")
    rows = collect_cell_map(
        select_cells(cells, sheet_name, area), [*SHEET_KEY, "row_no"], "col_no"
    )
    values_sql = ", ".join(
        f"cells[{col_no}]" for col_no in range(bounds.first_col, bounds.last_col + 1)
    )
    return rows.selectExpr(
        *SHEET_KEY,
        "row_no",
        "size(cells) AS filled_count",
        f"array({values_sql}) AS cell_values",
    )


def _filter_declared_cells(
    cells: DataFrame, position_col: str, fields: Sequence[Field]
) -> DataFrame:
    return cells.filter(
        f"{position_col} IN ({', '.join(str(field.position) for field in fields)})"
    )


def read_rows(
    cells: DataFrame, sheet_name: str, first_row: int, fields: Sequence[Field]
) -> DataFrame:
    """Read one record per sheet row, starting at `first_row`, with the fields as strings.

    Only the declared columns are scanned, so a row with no cells in them produces no record.
    """
    field_cells = _filter_declared_cells(
        select_cells(cells, sheet_name, f"{first_row}:"), "col_no", fields
    )
    return map_fields(
        collect_cell_map(
            repartition_by_record(field_cells, LINEAGE_COLUMNS),
            LINEAGE_COLUMNS,
            "col_no",
        ),
        fields,
    )


def transpose_block(
    cells: DataFrame,
    fields: Sequence[Field],
    keys: Sequence[str] = SHEET_KEY,
    position_col: str = "row_no",
) -> DataFrame:
    """Return one record per sheet column, reading each field as a string from its source row."""
    field_cells = _filter_declared_cells(cells, position_col, fields)
    return map_fields(
        collect_cell_map(field_cells, [*keys, "col_no"], position_col), fields
    )


def compact_grid(
    cells: DataFrame, bound_row: int | None = None, columns: bool = True
) -> DataFrame:
    """Add `new_row` and `new_col`, the positions after removing a sheet's empty rows and columns.

    If a sheet has `bound_row`, cells to the right of that row's last cell are dropped first.
    The rest are reduced to two bitmasks per tile of 64 rows by 64 columns. Both rankings are
    computed on the bitmasks and applied in one more scan, so tasks buffer tiles but never cells.
    """
    rank_cols = {"row_no": "new_row"} | ({"col_no": "new_col"} if columns else {})
    bound_row_cells = cells.filter(col("row_no") == bound_row)
    last_cols = bound_row_cells.groupBy(*SHEET_KEY).agg(
        F.max("col_no").alias("_last_col")
    )
    in_bounds = "_last_col IS NULL OR col_no <= _last_col"
    bounded_cells = join_group_summary(
        cells, last_cols.hint("shuffle_hash"), SHEET_KEY, "left"
    ).filter(in_bounds)
    tile_masks = materialize(
        build_position_bitmasks(bounded_cells, [*SHEET_KEY, "_last_col"], *rank_cols)
    )
    return (
        with_bitmask_ranks(cells, tile_masks, SHEET_KEY, rank_cols)
        .filter(in_bounds)
        .drop("_last_col")
    )


def unstack_groups(
    cells: DataFrame, columns: str, label_row: int, value_row: int, width: int
) -> DataFrame:
    """Return `col_no`, `label` and `values` for each group of `width` non-empty columns.

    A column is non-empty if it has a cell in the label row or the value row. An incomplete last
    group is ignored. Each sheet contributes two rows of the `columns` range, which bounds the
    window partition size.
    """
    selected_cells = select_cells(cells, area=columns).filter(
        f"row_no IN ({label_row}, {value_row})"
    )
    col_index = dense_rank().over(Window.partitionBy(*SHEET_KEY).orderBy("col_no")) - 1

    def build_cell_sql(row_no: int, offset: int) -> str:
        return f"max(if(row_no = {row_no} AND place % {width} = {offset}, cell_text, NULL))"

    values_sql = ", ".join(build_cell_sql(value_row, offset) for offset in range(width))
    return (
        selected_cells.withColumn("place", col_index)
        .groupBy(*SHEET_KEY, expr(f"place div {width} AS run"))
        .agg(
            F.min("col_no").alias("col_no"),
            expr(f"{build_cell_sql(label_row, 0)} AS label"),
            expr(f"array({values_sql}) AS values"),
            expr(f"max(place) - min(place) + 1 = {width} AS complete"),
        )
        .filter("complete")
        .drop("run", "complete")
    )


def join_fixed_cells(
    df: DataFrame, cells: DataFrame, addresses: Mapping[str, str]
) -> DataFrame:
    """Join the cells at fixed addresses, such as `E4`, to every record from the same workbook.

    `cells` should be filtered to a single sheet name. Missing cells yield null.
    """
    conditions = {
        name: CellRange.parse(address).condition()
        for name, address in addresses.items()
    }
    value_aggs = [
        F.max(when(condition, col("cell_text"))).alias(name)
        for name, condition in conditions.items()
    ]
    values_per_file = (
        cells.filter(any_of(conditions.values())).groupBy("file_id").agg(*value_aggs)
    )
    return join_group_summary(df, values_per_file, ["file_id"], "left")


def list_sheets(cells: DataFrame) -> DataFrame:
    """Return one row per sheet with its tab index, `last_row` and `last_col`."""
    return cells.groupBy(*SHEET_KEY).agg(
        F.min("sheet_idx").alias("sheet_idx"),
        F.max("row_no").alias("last_row"),
        F.max("col_no").alias("last_col"),
    )


def validate_shape(
    sheets: DataFrame, needed_row: Column | int = 1, needed_col: Column | int = 1
) -> DataFrame:
    """Reject sheets smaller than their expected layout as `too_short` or `too_narrow`."""
    return add_rejection_reasons(
        sheets,
        too_short=col("last_row") < needed_row,
        too_narrow=col("last_col") < needed_col,
    )


def find_missing_sheets(files: DataFrame, cells: DataFrame) -> DataFrame:
    """Return a rejected record with reason `no_sheet` for each file with no rows in `cells`."""
    unmatched_files = files.join(
        cells.select("file_id").distinct(), "file_id", "left_anti"
    )
    return unmatched_files.selectExpr("file_id", "array('no_sheet') AS reasons")


def version_pattern(base_names: Sequence[str]) -> str:
    """Build a regex matching `base` and `base (n)`.

    Group 1 captures the base name and group 2 captures `n` without leading zeros.
    """
    base_pattern = "|".join(map(regex_literal, base_names))
    return rf"\A{SPACE_PATTERN}*({base_pattern})(?:{SPACE_PATTERN}*\((?=[0-9])0*([0-9]*)\))?{SPACE_PATTERN}*\z"


def get_latest_sheets(sheets: DataFrame, base_names: Sequence[str]) -> DataFrame:
    """Return the highest-version sheet per file and `base_name`, or the later tab on ties."""
    pattern = version_pattern(base_names)
    versioned_sheets = sheets.filter(col("sheet_name").rlike(pattern)).withColumn(
        "base_name", regexp_extract("sheet_name", pattern, 1)
    )
    # Sorting by length, then lexicographically, orders digit strings of any size numerically.
    version = regexp_extract("sheet_name", pattern, 2)
    sort_keys = [length(version), version, col("sheet_idx"), col("sheet_name")]
    return keep_first_per_group(
        versioned_sheets, ["file_id", "base_name"], [key.desc() for key in sort_keys]
    )


def resolve_sheet(sheets: DataFrame, target_name: str) -> DataFrame:
    """Return each file's best match for `target_name`, with the match type in `sheet_match`.

    In priority order: exact match, match ignoring case and whitespace, substring match, any
    sheet. Ties go to the earliest sheet.
    """
    normalized_name, normalized_target = (
        ascii_upper(clean_text(text, "no_space"))
        for text in ("sheet_name", lit(target_name))
    )
    conditions = [
        col("sheet_name") == target_name,
        normalized_name == normalized_target,
        normalized_name.contains(normalized_target),
    ]
    priority = first_match(zip(conditions, range(len(conditions))), len(conditions))
    best_matches = keep_first_per_group(
        sheets, ["file_id"], [priority, "sheet_idx", "sheet_name"]
    )
    return best_matches.withColumn(
        "sheet_match", lit(list(SHEET_MATCH_TYPES))[priority]
    )


def normalized_header_text() -> Column:
    """Return the cell text trimmed and uppercased for header matching."""
    return ascii_upper(trim("cell_text"))


def detect_header(
    sheets: DataFrame,
    cells: DataFrame,
    expected_headers: Sequence[str],
    min_hits: int,
    top_rows: int = 30,
) -> DataFrame:
    """Add `header_row`, `header_hits` and `detected` to each row of `sheets`.

    The header is the first row within `top_rows` where at least `min_hits` cells match an
    expected header. If no row qualifies, it defaults to row 1.
    """
    is_expected_header = normalized_header_text().isin(
        [name.upper() for name in expected_headers]
    )
    candidates = (
        select_cells(cells, area=f"1:{top_rows}")
        .filter(is_expected_header)
        .groupBy(*SHEET_KEY, col("row_no").alias("header_row"))
        .agg(count("*").cast("int").alias("header_hits"))
        .withColumn("detected", col("header_hits") >= min_hits)
        .filter("detected OR header_row = 1")
    )
    headers = keep_first_per_group(
        candidates, SHEET_KEY, [desc("detected"), "header_row"]
    )
    return sheets.join(headers, list(SHEET_KEY), "left").fillna(
        {"header_row": 1, "header_hits": 0, "detected": False}
    )


def read_by_header(
    cells: DataFrame,
    sheets: DataFrame,
    columns: str,
    headers: Mapping[str, str],
    top_rows: int = 30,
) -> DataFrame:
    """Read one record per row below each sheet's `header_row`, resolving columns by header text.

    `headers` maps field names to header text. For duplicate headers the leftmost is used, and
    a field whose header is missing is null. Header rows must be within the first `top_rows`.
    """
    range_cells = select_cells(cells, area=columns)
    position_aggs = [
        F.min(when(col("header") == header.upper(), col("col_no"))).alias(name)
        for name, header in headers.items()
    ]
    header_rows = sheets.select(*SHEET_KEY, "header_row")
    top_cells = select_cells(range_cells, area=f"1:{top_rows}").withColumnRenamed(
        "row_no", "header_row"
    )
    layouts = (
        header_rows.join(top_cells, header_rows.columns, "left")
        .withColumn("header", normalized_header_text())
        .groupBy(*header_rows.columns)
        .agg(*position_aggs)
    )
    rows = join_group_summary(
        collect_cell_map(range_cells, [*SHEET_KEY, "row_no"], "col_no"),
        layouts,
        SHEET_KEY,
    )
    field_exprs = [f"cells[`{name}`] AS `{name}`" for name in headers]
    return rows.filter("row_no > header_row").selectExpr(
        *SHEET_KEY, "row_no", *field_exprs
    )
