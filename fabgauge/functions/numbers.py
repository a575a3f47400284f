"""Parse and format numbers from manually maintained spreadsheets."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    greatest,
    lit,
    nanvl,
    regexp_extract,
    when,
)

from fabgauge.functions.columns import ColumnOrName, to_column
from fabgauge.functions.text import SPACE_PATTERN, trim

NUMBER_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"

# Enough decimal places for the smallest double.
MAX_DECIMALS = 340


def parse_number(col: ColumnOrName) -> Column:
    """Parse decimal or scientific notation as a finite double, returning null for anything else.

    A plain cast would also accept `1d`, `nan` and `Infinity`.
    """
    value = regexp_extract(
        col, rf"\A{SPACE_PATTERN}*+({NUMBER_PATTERN}){SPACE_PATTERN}*+\z", 1
    ).try_cast("double")
    # Modulo infinity leaves finite values unchanged and turns an overflow such as 1e999 into NaN.
    return nanvl(value % math.inf, lit(None))


def parse_integer(col: ColumnOrName) -> Column:
    """Parse a number and truncate it toward zero; return null if invalid or out of bigint range."""
    text, value = trim(col), parse_number(col)
    # Cast integer strings directly, since a double has only 53 bits of precision.
    return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("bigint")).when(
        (value >= -(2.0**63)) & (value < 2.0**63), value.try_cast("bigint")
    )


def parse_flag(text: ColumnOrName, kind: ColumnOrName | None = None) -> Column:
    """Parse a cell as a boolean: FALSE and zero are false, null stays null, all else is true.

    If the cell type `kind` is given, text cells containing `FALSE` or `0` are true.
    """
    text = to_column(text)
    is_false = text == "FALSE"
    is_zero = parse_number(text).eqNullSafe(0)
    if kind is not None:
        is_false &= to_column(kind) == "bool"
        is_zero &= to_column(kind) == "number"
    return when(text.isNotNull(), ~(is_false | is_zero))


def number_text(col: ColumnOrName, decimals: int = 1) -> Column:
    """Format a number so it round-trips, with at least `decimals` places and no exponent.

    A plain cast would produce strings such as `1.0E7`.
    """
    pattern = "0." + ("0" * decimals).ljust(MAX_DECIMALS, "#")
    return call_function("format_number", to_column(col).cast("double"), lit(pattern))


def larger_reading(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Parse two string readings and return the signed maximum, ignoring unparseable values."""
    return greatest(parse_number(first), parse_number(second))
