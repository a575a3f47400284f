"""Column expressions for the plant's serial numbers, part codes, device labels and verdicts."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    coalesce,
    concat,
    concat_ws,
    get,
    lit,
    regexp_extract,
    regexp_substr,
    split,
    struct,
    substring,
    when,
)

from fabgauge.functions.columns import ColumnOrName, to_column
from fabgauge.functions.text import empty_to_null
from fabgauge.functions.times import format_time, timestamp_ntz_literal
from fabgauge.settings import PASS_VERDICT

# Matches a part code in free text: QJ followed by six characters on the same line.
PART_CODE_PATTERN = r"QJ[^\n]{6}"


def dated_serial(prefix: str, time: ColumnOrName | None, as_of: datetime) -> Column:
    """Return `prefix` followed by `time` as `yyMMdd`, using `as_of` if `time` is missing."""
    timestamp = (
        timestamp_ntz_literal(as_of)
        if time is None
        else coalesce(time, timestamp_ntz_literal(as_of))
    )
    return concat(
        lit(prefix.strip()), substring(format_time(timestamp, "digits"), 3, 6)
    )


def extract_part_code(
    col: ColumnOrName, pattern: str = PART_CODE_PATTERN, prefix: str = "X"
) -> Column:
    """Return `prefix` followed by the first match of `pattern`, or null if there is no match."""
    return concat(lit(prefix), regexp_substr(col, lit(pattern)))


def machine_number(col: ColumnOrName) -> Column:
    """Extract the first number directly after a dot, e.g. 8 from `Scriber No.8`."""
    return empty_to_null(regexp_extract(col, r"\.([0-9]+)", 1)).try_cast("double")


def prefix_when(col: ColumnOrName, starts: str, prefix: str) -> Column:
    """Prepend `prefix` to values that start with `starts`, leaving other values unchanged."""
    col = to_column(col)
    return when(col.startswith(starts), concat(lit(prefix), col)).otherwise(col)


def short_lot(col: ColumnOrName) -> Column:
    """Extract the lot serial (characters 5 to 9) from a full lot id."""
    return substring(col, 5, 5)


def parse_device_label(col: ColumnOrName) -> Column:
    """Split `serial_address-place` into a struct of `serial_no`, `address_code` and `place`.

    Unless the label has exactly one underscore, the whole label is used as the serial number.
    A label with one underscore but not exactly one hyphen after it is invalid and returns null.
    """
    label_parts = split(col, "_")
    site_parts = split(get(label_parts, 1), "-")
    schema = "struct<serial_no:string,address_code:string,place:string>"
    serial_only = struct(col, lit(""), lit("")).cast(schema)
    parsed = struct(get(label_parts, 0), get(site_parts, 0), get(site_parts, 1)).cast(
        schema
    )
    return when(array_size(label_parts) != 2, serial_only).when(
        array_size(site_parts) == 2, parsed
    )


def composite_serial(serial: ColumnOrName, address: ColumnOrName) -> Column:
    """Return `serial_address`, or just the serial if the address is null."""
    return concat_ws("_", serial, address)


def recode_verdict(col: ColumnOrName, pass_token: str = PASS_VERDICT) -> Column:
    """Map an exact match of `pass_token` to `Passed` and all else, including null, to `Fail`."""
    return when(to_column(col) == pass_token, "Passed").otherwise("Fail")
