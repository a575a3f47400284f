"""Parse delivered files into numbered CSV records and text lines.

Spark's built-in readers use one encoding for all files and do not number records, so these
functions parse each file's raw bytes with built-in expressions.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    decode,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import StringType

from fabgauge.execution import with_columns_no_pushdown
from fabgauge.functions.text import BYTE_ORDER_MARK, trim

UNREADABLE = "unreadable"
LINE_BREAK = r"\r\n|\r|\n"

# RFC 4180: a field may start with a quoted section, in which quotes are escaped by doubling.
_QUOTED_PATTERN = r'"((?:[^"]++|"")*+)"?+'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = rf"(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8 and strip the BOM. Return null for invalid UTF-8."""
    text = content.cast("string")
    without_bom = when(
        text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))
    ).otherwise(text)
    return try_validate_utf8(without_bom)


def _unquote(field: Column) -> Column:
    quoted = replace(
        regexp_extract(field, rf"\A{_QUOTED_PATTERN}", 1), lit('""'), lit('"')
    )
    rest = regexp_replace(field, rf"\A{_QUOTED_PATTERN}", "")
    return when(field.startswith('"'), concat(quoted, rest)).otherwise(field)


def split_csv_records(text: Column) -> Column:
    """Split text that starts outside quotes into records, dropping line endings and empty lines."""
    return regexp_extract_all(text, lit(_RECORD_PATTERN), 0)


def split_csv_fields(record: Column) -> Column:
    """Split a CSV record into an array of unquoted fields."""
    fields = regexp_extract_all(
        concat(lit(","), record), lit(rf"\G,({_FIELD_PATTERN})"), 1
    )
    return when(record.contains('"'), transform(fields, _unquote)).otherwise(
        split(record, ",")
    )


def alias_csv_fields(names: Sequence[str]) -> list[Column]:
    """Alias `fields` by position. Empty and missing fields are null; extra fields are ignored."""
    values = (get("fields", position) for position in range(len(names)))
    return [when(value != "", value).alias(name) for name, value in zip(names, values)]


def scan_csv(files: DataFrame, names: Sequence[str]) -> DataFrame:
    """Parse CSV files with a header into one row per record, naming the fields by position.

    A file that is not valid UTF-8 is decoded entirely as Latin-1, as recorded in `file_encoding`.
    `row_no` is 2 for the first data record and does not count empty lines. Empty and missing
    fields are null; extra fields are ignored. Input columns other than `file_bytes` are kept.
    """
    passthrough_cols = [name for name in files.columns if name != "file_bytes"]
    utf8 = col("utf8")
    decoded = files.withColumn("utf8", decode_utf8(col("file_bytes"))).select(
        *passthrough_cols,
        when(utf8.isNull(), "latin-1").otherwise("utf-8").alias("file_encoding"),
        coalesce(utf8, decode("file_bytes", "ISO-8859-1")).alias("text"),
    )
    exploded = posexplode(split_csv_records(col("text")))
    records = decoded.select(
        *passthrough_cols, "file_encoding", exploded.alias("position", "record")
    )
    records = with_columns_no_pushdown(
        records.filter("position > 0"), fields=split_csv_fields(col("record"))
    )
    row_no = (col("position") + 1).alias("row_no")
    return records.select(
        *passthrough_cols, "file_encoding", row_no, *alias_csv_fields(names)
    )


def _decode_with(encoding: str, content: Column) -> Column:
    """Decode in a UDF, for encodings that Spark's `decode` does not support; null if invalid."""

    def decode_value(data: bytes | None) -> str | None:
        try:
            return None if data is None else data.decode(encoding)
        except UnicodeDecodeError:
            return None

    def decode_batch(contents: pa.Array) -> pa.Array:
        return pa.array(
            [decode_value(data) for data in contents.to_pylist()], pa.string()
        )

    return arrow_udf(decode_batch, StringType())(content)


def scan_text_lines(files: DataFrame, fallback_encoding: str = "gbk") -> DataFrame:
    """Return one row per line, with a 1-based `line_no`, `file_encoding` and trimmed `line_text`.

    A file that is not valid UTF-8 is decoded entirely with `fallback_encoding`. If that also
    fails, it yields a single row with `line_no` 0, marked unreadable. Input columns other than
    `file_bytes` are kept.
    """
    passthrough_cols = [name for name in files.columns if name != "file_bytes"]
    content = col("file_bytes")
    utf8 = col("utf8")
    text = col("text")
    encoding = when(utf8.isNotNull(), "utf-8").when(
        isnotnull("other"), fallback_encoding
    )
    decoded = (
        files.withColumn("utf8", decode_utf8(content))
        .withColumn(
            "other", _decode_with(fallback_encoding, when(utf8.isNull(), content))
        )
        .select(
            *passthrough_cols,
            encoding.otherwise(UNREADABLE).alias("file_encoding"),
            coalesce(utf8, "other").alias("text"),
        )
    )
    lines = regexp_extract_all(text, lit(rf"(?!\z)([^\r\n]*+)(?:{LINE_BREAK})?"), 1)
    exploded = posexplode(coalesce(lines, array(lit(None)))).alias("position", "line")
    return decoded.select(*passthrough_cols, "file_encoding", exploded).select(
        *passthrough_cols,
        when(isnull("line"), 0).otherwise(col("position") + 1).alias("line_no"),
        "file_encoding",
        trim("line").alias("line_text"),
    )
