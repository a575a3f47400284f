"""Write named CSV batch files in the dialect expected by the process-control loader."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    replace,
    transform,
    when,
)

from fabgauge.functions.columns import ColumnOrName, to_column
from fabgauge.functions.numbers import number_text
from fabgauge.functions.text import BYTE_ORDER_MARK
from fabgauge.functions.times import format_time
from fabgauge.sinks.files import FilePartitioning, WritePolicy, write_ordered_files

LINE_END = "\r\n"


def _quote_field(text: Column) -> Column:
    """Format text as a CSV field, quoting only when needed. Null becomes an empty field."""
    quote = lit('"')
    quoted = concat(quote, replace(text, quote, lit('""')), quote)
    return when(text.rlike(r'[",\r\n]'), quoted).when(text.isNull(), "").otherwise(text)


@dataclass(frozen=True)
class CsvLayout:
    """CSV format. `columns` maps headers to values; string arrays expand to multiple fields.

    If headers vary between files, set `header` to an array expression over the file's
    partition keys.
    """

    columns: Mapping[str, ColumnOrName]
    header: Column | None = None
    time_style: str = "plain"
    bom: bool = True

    def preamble(self) -> Column:
        """Return the byte order mark, if enabled, followed by the header line."""
        header_names = lit(list(self.columns)) if self.header is None else self.header
        header_line = concat_ws(",", transform(header_names, _quote_field))
        return concat(
            lit(BYTE_ORDER_MARK if self.bom else ""), header_line, lit(LINE_END)
        )

    def line(self, df: DataFrame) -> Column:
        """Return an expression that serializes each row of `df` as a CSV line."""
        values = [to_column(value) for value in self.columns.values()]
        dtypes = [dtype for _, dtype in df.select(*values).dtypes]
        return concat(concat_ws(",", *map(self._text, values, dtypes)), lit(LINE_END))

    def _text(self, value: Column, dtype: str) -> Column:
        if dtype == "string":
            return _quote_field(value)
        if dtype == "array<string>":
            return transform(value, _quote_field)
        if dtype == "timestamp_ntz":
            return coalesce(format_time(value, self.time_style), lit(""))
        text = number_text(value) if dtype == "double" else value.cast("string")
        return coalesce(text, lit(""))


def write_csv_batch(
    df: DataFrame,
    split: FilePartitioning,
    layout: CsvLayout,
    folder: str,
    earlier: DataFrame | None = None,
    policy: WritePolicy = WritePolicy(),
) -> DataFrame:
    """Write records to named UTF-8 CSV files and return one receipt per file.

    The byte order mark and header are written once per file, even when appending; see
    `write_ordered_files`.
    """
    line = layout.line(df)
    preamble = layout.preamble()
    return write_ordered_files(df, split, line, folder, preamble, earlier, policy)
