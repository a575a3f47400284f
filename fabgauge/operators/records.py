"""Operators for mapping, casting, validating and filtering record fields.

Records that fail validation are not dropped. They accumulate rejection `reasons` and stay in
the DataFrame, so a single pass over the input yields both the output and the quarantine.
"""

import calendar
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat,
    expr,
    isnotnull,
    isnull,
    lit,
    to_json,
    when,
)

from fabgauge.execution import with_columns_no_pushdown
from fabgauge.functions.columns import ColumnOrName, all_of, any_of, to_column
from fabgauge.functions.numbers import parse_flag, parse_integer, parse_number
from fabgauge.functions.text import is_blank
from fabgauge.functions.times import parse_time, timestamp_ntz_literal
from fabgauge.operators.ranges import column_number
from fabgauge.settings import UNKNOWN_PART

PARSERS = {
    "float": parse_number,
    "int": parse_integer,
    "bool": parse_flag,
    "datetime": parse_time,
}

# The columns that the process-control loader expects first in a table.
LEADING_COLUMNS = (
    "Serial_Number",
    "Part_Number",
    "Start_Date_Time",
    "Operation",
    "TestStation",
    "Site",
)


@dataclass(frozen=True)
class Field:
    """The schema definition of one record field.

    `source` is a column letter or a 1-based position. `dtype` is `str`, `float`, `int`,
    `bool` or `datetime`. Unless overridden by `required`, string fields are optional and
    all other types must parse successfully.
    """

    name: str
    source: str | int | None = None
    dtype: str = "str"
    required: bool | None = None

    def __post_init__(self):
        if self.dtype != "str" and self.dtype not in PARSERS:
            raise ValueError(f"field {self.name} has the unknown type {self.dtype!r}")

    @property
    def position(self) -> int:
        return (
            column_number(self.source) if isinstance(self.source, str) else self.source
        )

    @property
    def is_required(self) -> bool:
        return self.dtype != "str" if self.required is None else self.required


def build_adjacent_fields(
    first_column: str, names: Iterable[str], dtype: str = "str"
) -> list[Field]:
    """Build fields of the same type for consecutive columns starting at `first_column`."""
    indexed_names = enumerate(names, start=column_number(first_column))
    return [Field(name, position, dtype) for position, name in indexed_names]


def map_fields(
    df: DataFrame, fields: Sequence[Field], cells_col: str = "cells"
) -> DataFrame:
    """Replace a position-to-text map column with one named string column per field."""
    field_exprs = [
        f"`{cells_col}`[{field.position}] AS `{field.name}`" for field in fields
    ]
    return df.selectExpr("*", *field_exprs).drop(cells_col)


def cast_fields(
    df: DataFrame, fields: Sequence[Field], default_int: int | None = None
) -> DataFrame:
    """Cast string columns to their declared types.

    Unparseable values become null, or `default_int` for integer fields if it is given.
    """
    parsed_cols = {f.name: PARSERS[f.dtype](f.name) for f in fields if f.dtype != "str"}
    typed_df = with_columns_no_pushdown(df, **parsed_cols)
    int_cols = [field.name for field in fields if field.dtype == "int"]
    return (
        typed_df.fillna(default_int, int_cols)
        if int_cols and default_int is not None
        else typed_df
    )


def add_rejection_reasons(
    df: DataFrame, *reasons: Column, **conditions: Column
) -> DataFrame:
    """Append to `reasons` each non-null expression and each keyword whose condition is true."""
    named_reasons = [
        when(condition, reason) for reason, condition in conditions.items()
    ]
    reason_array = array_compact(array(*reasons, *named_reasons).cast("array<string>"))
    if "reasons" in df.columns:
        reason_array = concat("reasons", reason_array)
    return df.withColumn("reasons", reason_array)


def is_accepted() -> Column:
    """Return a predicate that is true for validated records with no rejection reasons."""
    return expr("size(reasons) = 0")


def accepted(validated_df: DataFrame) -> DataFrame:
    """Return the records that passed validation, without the validation metadata columns."""
    return validated_df.filter(is_accepted()).drop("reasons", "raw_text")


def validate_fields(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Cast the fields and flag bad required values as `<name>_missing` or `<name>_invalid`.

    Rejected records keep the original text of all their fields as JSON in `raw_text`.
    """
    reasons = []
    for field in filter(lambda field: field.is_required, fields):
        is_missing = is_blank(f"raw_text.`{field.name}`")
        reason = when(is_missing, f"{field.name}_missing")
        if field.dtype != "str":
            reason = when(isnull(field.name), reason.otherwise(f"{field.name}_invalid"))
        reasons.append(reason)
    raw_values = expr(
        "struct({})".format(", ".join(f"`{field.name}`" for field in fields))
    )
    validated_df = add_rejection_reasons(
        cast_fields(df.withColumn("raw_text", raw_values), fields), *reasons
    )
    return validated_df.withColumn(
        "raw_text", when(~is_accepted(), to_json("raw_text"))
    )


def drop_null_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of `cols` (all columns by default)."""
    return df.filter(
        all_of(isnotnull(name) for name in (df.columns if cols is None else cols))
    )


def period_start(as_of: datetime, days: int = 0, months: int = 0) -> datetime:
    """Subtract calendar `months` from `as_of`, clamping to month end, then subtract `days`."""
    year, month = divmod(as_of.year * 12 + as_of.month - 1 - months, 12)
    day = min(as_of.day, calendar.monthrange(year, month + 1)[1])
    return as_of.replace(year=year, month=month + 1, day=day) - timedelta(days=days)


def filter_since(
    df: DataFrame,
    cols: Sequence[ColumnOrName],
    cutoff: Column,
    keep_unreadable: bool = False,
) -> DataFrame:
    """Keep rows whose timestamps in all of `cols` are at or after `cutoff`.

    Set `keep_unreadable` for validated records so that invalid timestamps reach the quarantine.
    """
    is_recent = all_of(to_column(col) >= cutoff for col in cols)
    return df.filter(coalesce(is_recent, lit(True)) if keep_unreadable else is_recent)


def filter_recent(
    df: DataFrame,
    cols: Sequence[ColumnOrName],
    as_of: datetime,
    days: int = 0,
    months: int = 0,
    by_date: bool = False,
    keep_unreadable: bool = False,
) -> DataFrame:
    """Keep rows within a lookback period; `by_date` truncates the cutoff to midnight.

    A zero-length period disables the filter.
    """
    if not days and not months:
        return df
    start = period_start(as_of, days, months)
    cutoff = datetime.combine(start, time.min) if by_date else start
    return filter_since(df, cols, timestamp_ntz_literal(cutoff), keep_unreadable)


def filter_on_date(df: DataFrame, col: ColumnOrName, as_of: datetime) -> DataFrame:
    """Keep rows whose timestamp falls on the date of `as_of`."""
    midnight = datetime.combine(as_of, time.min)
    start = timestamp_ntz_literal(midnight)
    end = timestamp_ntz_literal(midnight + timedelta(days=1))
    return df.filter((to_column(col) >= start) & (to_column(col) < end))


def exclude_values(df: DataFrame, col: str, values: Sequence[object]) -> DataFrame:
    """Drop rows where `col` is in `values`; nulls are kept."""
    return df.filter(isnull(col) | ~F.col(col).isin(list(values)))


def filter_by_prefixes(df: DataFrame, col: str, prefixes: Sequence[str]) -> DataFrame:
    """Keep rows where `col` starts with one of `prefixes`."""
    return df.filter(any_of(F.col(col).startswith(prefix) for prefix in prefixes))


def filter_by_pattern(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Keep rows where `col` contains a match for the regex `pattern`, ignoring ASCII case."""
    return df.filter(F.col(col).rlike(f"(?i){pattern}"))


def with_source_row_number(
    df: DataFrame, offset: int = 0, position_col: str = "row_no"
) -> DataFrame:
    """Add `sort_number`, the record's position in its source, which is unaffected by filters."""
    return df.withColumn("sort_number", F.col(position_col) + offset)


def with_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Add constant columns. A blank part number becomes the loader's unknown-part code."""
    constants = dict(values)
    for name, value in values.items():
        if name.lower() == "part_number" and not str(value or "").strip():
            constants[name] = UNKNOWN_PART
    return df.withColumns({name: lit(value) for name, value in constants.items()})


def build_output_layout(
    columns: Sequence[str],
    renames: Mapping[str, str],
    leading_headers: Sequence[str] = LEADING_COLUMNS,
) -> dict[str, str]:
    """Map output headers to `columns`, with `leading_headers` first.

    Each header comes from `renames` or defaults to the column name without its `key_` prefix.
    Renames and leading headers with no matching column are ignored.
    """
    headers = {renames.get(name, name.removeprefix("key_")): name for name in columns}
    return {
        header: headers[header] for header in leading_headers if header in headers
    } | headers
