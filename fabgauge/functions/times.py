"""Timezone-naive timestamps in plant local time, independent of the session time zone."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    datediff,
    expr,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    replace,
    substring,
    try_to_timestamp,
    unix_seconds,
)

from fabgauge.functions.columns import ColumnOrName, to_column
from fabgauge.functions.text import SPACE_PATTERN

DATE_PATTERN = r"(?!0000)[0-9]{4}(?:-[0-9]{1,2}-|/[0-9]{1,2}/)[0-9]{1,2}"
TIME_PATTERN = (
    r" [0-9]{1,2}:[0-9]{2}(?::[0-9]{2})?|T[0-9]{1,2}(?::[0-9]{2}:|\.[0-9]{2}\.)[0-9]{2}"
)

# Each style is `yyyy-MM-dd HH:mm:ss` with these separators replaced.
TIME_STYLES = {
    "plain": {},
    "slashed": {"-": "/"},
    "xml": {" ": "T"},
    "file_name": {" ": "T", ":": "."},
    "digits": {"-": "", " ": "", ":": ""},
}

SPREADSHEET_EPOCH = datetime(1899, 12, 30)
UNIX_EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal; `F.lit` would apply the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(' ')}'")


def parse_time(col: ColumnOrName, formats: Sequence[str] = ()) -> Column:
    """Parse a date string with an optional time of day, returning null if it is invalid.

    Accepts `yyyy-M-d` or `yyyy/M/d`, alone or followed by ` H:mm`, ` H:mm:ss`, `TH:mm:ss`
    or `TH.mm.ss`. Additional Spark datetime `formats` are tried in order as fallbacks.
    """
    text = regexp_extract(
        col,
        rf"\A{SPACE_PATTERN}*+({DATE_PATTERN}(?:{TIME_PATTERN})?){SPACE_PATTERN}*+\z",
        1,
    )
    normalized = replace(replace(text, lit("/"), lit("-")), lit("."), lit(":"))
    parsed = normalized.try_cast("timestamp_ntz")
    for pattern in formats:
        utc_timestamp = try_to_timestamp(concat(col, lit(" Z")), lit(f"{pattern} X"))
        parsed = coalesce(parsed, from_epoch_seconds(unix_seconds(utc_timestamp)))
    return parsed


def combine_date_time(date: ColumnOrName, time: ColumnOrName) -> Column:
    """Combine date and time strings into a timestamp, or null if either is missing."""
    return parse_time(concat(date, lit(" "), time))


def leading_date(col: ColumnOrName) -> Column:
    """Parse the `yyyyMMdd` prefix of a string as a date, or null if it is missing or invalid."""
    digits = regexp_substr(col, lit(r"\A(?!0000)[0-9]{8}"))
    return regexp_replace(digits, "(....)(..)(..)", "$1-$2-$3").try_cast("date")


def format_time(col: ColumnOrName, style: str = "plain") -> Column:
    """Format a timestamp with second precision in one of `TIME_STYLES`."""
    text = substring(to_column(col).cast("string"), 1, 19)
    for separator, replacement in TIME_STYLES[style].items():
        text = replace(text, lit(separator), lit(replacement))
    return text


def excel_day(col: ColumnOrName) -> Column:
    """Return the Excel serial date: whole days since 1899-12-30."""
    return datediff(col, timestamp_ntz_literal(SPREADSHEET_EPOCH))


def sort_key(time: ColumnOrName, row_number: ColumnOrName) -> Column:
    """Return the sort key for chart points: the Excel serial date plus sheet row number / 1e6."""
    return excel_day(time) + to_column(row_number) / 1e6


def to_epoch_seconds(col: ColumnOrName) -> Column:
    """Convert a timestamp to whole seconds since 1970-01-01 in plant local time."""
    return (to_column(col) - timestamp_ntz_literal(UNIX_EPOCH)).cast("bigint")


def from_epoch_seconds(col: ColumnOrName) -> Column:
    """Convert epoch seconds to a TIMESTAMP_NTZ; the inverse of `to_epoch_seconds`."""
    return timestamp_ntz_literal(UNIX_EPOCH) + to_column(col).cast("interval second")


def time_bucket(col: ColumnOrName, hours: float) -> Column:
    """Floor a timestamp to its bucket start. Buckets are whole minutes, aligned to 1970-01-01."""
    bucket_seconds = int(hours * 60) * 60
    if bucket_seconds <= 0:
        raise ValueError(f"a bucket lasts at least one minute, not {hours} hours")
    seconds = to_epoch_seconds(col)
    return from_epoch_seconds(seconds - pmod(seconds, lit(bucket_seconds)))
