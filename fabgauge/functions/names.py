"""Build file names that the loader can parse and that are valid on any file system."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    concat,
    concat_ws,
    least,
    left,
    length,
    lit,
    make_valid_utf8,
    md5,
    octet_length,
    overlay,
    pmod,
    regexp_extract,
    regexp_replace,
    sequence,
    split,
    substring,
    substring_index,
    transform,
    when,
    xxhash64,
)

from fabgauge.functions.columns import ColumnOrName, to_column
from fabgauge.functions.text import SPACE_PATTERN, trim
from fabgauge.functions.times import format_time
from fabgauge.settings import NOT_AVAILABLE, UNKNOWN_PART, Station

# Characters that are not allowed in file names on Windows shares.
RESERVED_CHARS = r'<>:"/\\|?*\x00-\x1F'
MAX_NAME_BYTES = 255
MAX_NAME_FIELDS = 10
DIGEST_LENGTH = 16

# Keys in the loader's file names. Manifests capitalize two of them differently.
DOCUMENT_KEYS = ("Operation", "PartNumber", "SerialNumber", "Testdate")
MANIFEST_KEYS = ("Operation", "Partnumber", "Serialnumber", "Testdate")


def safe_name(col: ColumnOrName, fallback: str = NOT_AVAILABLE) -> Column:
    """Trim and replace reserved characters with `_`; use `fallback` if no content remains."""
    has_content = to_column(col).rlike(f"[^_{SPACE_PATTERN}{RESERVED_CHARS}]")
    return when(
        has_content, regexp_replace(trim(col), f"[{RESERVED_CHARS}]", "_")
    ).otherwise(fallback)


def document_name(
    station: Station,
    operation: ColumnOrName,
    part: ColumnOrName,
    serial: ColumnOrName,
    time: ColumnOrName,
    keys: Sequence[str] = DOCUMENT_KEYS,
) -> Column:
    """Build the XML file name from header fields. Records with equal headers get the same name."""
    values = [
        safe_name(operation),
        safe_name(part, UNKNOWN_PART),
        safe_name(serial),
        format_time(time, "file_name"),
    ]
    name_parts = [lit(f"Site={station.site},ProductFamily={station.product_family}")]
    for key, value in zip(keys, values):
        name_parts += [lit(f",{key}="), value]
    return concat(*name_parts, lit(".xml"))


def _truncate_with_digest(text: Column, max_bytes: Column) -> Column:
    """Truncate text longer than `max_bytes` and append a digest of the full value."""
    digest = concat(lit("~"), substring(md5(text), 1, DIGEST_LENGTH))
    head = substring(text.cast("binary"), 1, max_bytes - DIGEST_LENGTH - 1).cast(
        "string"
    )
    valid_head = regexp_replace(make_valid_utf8(head), r"\x{FFFD}+\z", "")
    too_long = octet_length(text) > max_bytes
    return when(too_long, concat(valid_head, digest)).otherwise(text)


def batch_name(prefix: ColumnOrName, *keys: ColumnOrName) -> Column:
    """Build `prefix_key_key.csv` from keys such as ids, dates and timestamps.

    If sanitizing changes the prefix, a digest is appended to prevent name collisions. The prefix
    is truncated only if the name would exceed the file system limit.
    """
    prefix, sanitized = to_column(prefix), safe_name(prefix)
    digest = when(sanitized != prefix, substring(md5(prefix), 1, DIGEST_LENGTH))
    suffix = concat(concat_ws("_", lit(""), digest, *keys), lit(".csv"))
    return concat(
        _truncate_with_digest(sanitized, MAX_NAME_BYTES - octet_length(suffix)), suffix
    )


def _last_dot_position(name: ColumnOrName) -> Column:
    return length(name) - length(substring_index(name, ".", -1))


def stem(name: ColumnOrName) -> Column:
    """Return the file name without its directory and extension."""
    return substring_index(left(name, _last_dot_position(name) - 1), "/", -1)


def with_suffix(name: ColumnOrName, suffix: ColumnOrName) -> Column:
    """Insert `_suffix` before a file name's extension."""
    return overlay(name, concat(lit("_"), suffix), _last_dot_position(name), 0)


def fit_name(name: ColumnOrName) -> Column:
    """Keep a name within the file system limit by truncating only its longest fields."""
    extension = regexp_extract(name, r"\.\w{1,5}\z", 0)
    base_name = left(name, length(name) - length(extension))
    fields = split(base_name, r",(?=\w+=)", MAX_NAME_FIELDS)
    available_bytes = MAX_NAME_BYTES - length(extension) - (F.size(fields) - 1)

    def fits(field_limit: Column) -> Column:
        sizes = transform(fields, lambda field: least(octet_length(field), field_limit))
        return aggregate(sizes, lit(0), lambda acc, size: acc + size) <= available_bytes

    field_limit = array_max(F.filter(sequence(lit(1), lit(MAX_NAME_BYTES)), fits))
    truncated = array_join(
        transform(fields, lambda field: _truncate_with_digest(field, field_limit)), ","
    )
    too_long = octet_length(name) > MAX_NAME_BYTES
    return when(too_long, concat(truncated, extension)).otherwise(to_column(name))


def to_bucketed_path(name: ColumnOrName, num_buckets: int) -> Column:
    """Return a file's path in one of `num_buckets` numbered folders, chosen by hashing its name."""
    if num_buckets <= 1:
        return to_column(name)
    return concat_ws("/", pmod(xxhash64(name), lit(num_buckets)), name)


def safe_path(path: ColumnOrName) -> Column:
    """Sanitize a relative path to prevent path traversal. Modified segments include a digest."""

    def sanitize_segment(segment: Column) -> Column:
        is_unsafe = segment.rlike(rf"\A\.*\z|[{RESERVED_CHARS}]")
        sanitized = concat_ws("_", substring(md5(segment), 1, 16), safe_name(segment))
        return fit_name(when(is_unsafe, sanitized).otherwise(segment))

    return array_join(transform(split(path, "/"), sanitize_segment), "/")
