"""Parallel reader for CSV files of any size.

A byte offset alone gives neither the quote state nor the number of preceding records, and the
encoding depends on the whole file. Large files are therefore read in two passes (Ge et al., 2019).
The first pass speculatively parses each split twice: starting inside quotes and outside them.
Running sums over the per-split summaries then resolve each split's actual quote state and the
offset and number of its first record. The second pass reads record-aligned byte ranges.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    concat,
    count_if,
    decode,
    element_at,
    explode,
    expr,
    is_valid_utf8,
    last,
    lead,
    least,
    length,
    lit,
    posexplode,
    sequence,
    struct,
    substr,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from fabgauge.execution import with_columns_no_pushdown
from fabgauge.filesystem import resolve_filesystem
from fabgauge.functions.text import BYTE_ORDER_MARK
from fabgauge.sources.text import split_csv_fields, split_csv_records

SPLIT_BYTES = 2**24
_SEEK_BYTES = 2**16
_BOM_BYTES = BYTE_ORDER_MARK.encode()


def _find_line_start(source: pa.NativeFile, offset: int, limit: int) -> int:
    """Return the first line start at or after `offset`, or `limit` if there is none before it."""
    if not offset:
        return 0
    for position in range(offset - 1, limit, _SEEK_BYTES):
        if (
            line_offset := source.read_at(
                min(_SEEK_BYTES, limit - position), position
            ).find(b"\n")
            + 1
        ):
            return position + line_offset
    return limit


def _read_ranges(
    whole_lines: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        range_columns = (
            batch.select(["location", "size_bytes", "start", "stop"])
            .to_pydict()
            .values()
        )
        for row_index, (location, size, start, stop) in enumerate(zip(*range_columns)):
            file_system, path = resolve_filesystem(location)
            with file_system.open_input_file(path) as source:
                if (
                    whole_lines
                    and (start := _find_line_start(source, start, stop)) < stop
                ):
                    stop = _find_line_start(source, stop, size)
                content = source.read_at(stop - start, start)
            row_batch = batch.slice(row_index, 1).append_column(
                "read_from", pa.array([start])
            )
            yield row_batch.append_column("content", pa.array([content]))


def _with_range_content(
    ranges: DataFrame, num_partitions: int, whole_lines: bool
) -> DataFrame:
    """Add the bytes from `start` to `stop` or, with `whole_lines`, the lines starting in that range."""
    schema = (
        StructType(list(ranges.schema))
        .add("read_from", "long")
        .add("content", "binary")
    )
    return ranges.repartition(num_partitions).mapInArrow(
        partial(_read_ranges, whole_lines), schema
    )


def _strip_bom(content: Column) -> Column:
    has_bom = (col("start") == 0) & content.startswith(lit(_BOM_BYTES))
    return when(has_bom, substr(content, lit(len(_BOM_BYTES) + 1))).otherwise(content)


def _summarize_splits(splits: DataFrame) -> DataFrame:
    """Summarize two speculative parses of each split, as `plain` and `other`.

    `plain` starts outside quotes and `other` inside them. The first split cannot start inside
    quotes, so its `other` parse strips the BOM instead and is used only if the whole file is UTF-8.
    """
    content = col("content")
    is_first = col("start") == 0
    alt_content = when(is_first, _strip_bom(content)).otherwise(
        concat(lit(b'"'), content)
    )

    def parse_records(data: Column) -> Column:
        # Latin-1 has one byte per character. The sentinel line is its own record unless a quote is open.
        return split_csv_records(concat(decode(data, "ISO-8859-1"), lit("\nx")))

    def summarize(name: str) -> Column:
        ends_in_quotes = element_at(name, -1) != "x"
        return struct(
            ends_in_quotes.alias("ends_inside"),
            (F.size(name) - (~ends_in_quotes).cast("int")).alias("records"),
            length(col(name)[0]).alias("first_length"),
        )

    parsed = with_columns_no_pushdown(
        splits, plain=parse_records(content), other=parse_records(alt_content)
    )
    summary_cols = {name: summarize(name) for name in ("plain", "other")}
    return parsed.withColumns(summary_cols | {"is_utf8": is_valid_utf8(content)}).drop(
        "content"
    )


def _compute_record_ranges(summaries: DataFrame) -> DataFrame:
    """Compute record-aligned byte ranges, with the number of preceding records in `before`.

    A split either preserves the quote state, flips it, or resets it to a fixed value regardless of
    its initial state. So the state at any split is that of the last reset, plus any flips since.
    """
    file_window = Window.partitionBy("location")
    ordered_window = file_window.orderBy("start")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    is_first, plain_end, other_end = map(
        expr, ["start = 0", "plain.ends_inside", "other.ends_inside"]
    )
    is_flipped = count_if(plain_end & ~other_end).over(preceding_window) % 2 == 1
    last_reset_state = last(
        when(plain_end == other_end, plain_end != col("flipped")), True
    )
    first_split_summary = when(is_first, expr("if(is_utf8, other, plain)"))
    return (
        summaries.withColumn("is_utf8", bool_and("is_utf8").over(file_window))
        .withColumns(
            {name: coalesce(first_split_summary, name) for name in ("plain", "other")}
        )
        .withColumn("flipped", is_flipped)
        .withColumn(
            "inside",
            ~is_first & (last_reset_state.over(preceding_window) != col("flipped")),
        )
        .withColumn("begun", expr("if(inside, other.records - 1, plain.records)"))
        .filter("begun > 0")
        .withColumn("cut", expr("read_from + if(inside, other.first_length - 1, 0)"))
        .withColumn("before", zeroifnull(F.sum("begun").over(preceding_window)))
        .withColumn("stop", coalesce(lead("cut").over(ordered_window), "size_bytes"))
        .withColumn("start", col("cut"))
    )


def scan_csv_files(files: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Return one row per CSV record of each distinct `location`, keeping the columns of `files`.

    Adds `row_no` (1 for the header), `fields` and `file_encoding`, with the same semantics as
    `scan_csv`. Each file is read up to its listed `size_bytes`, in ranges of about `split_bytes`.
    """
    size, start = col("size_bytes"), col("start")
    total_bytes, max_bytes = files.agg(
        zeroifnull(F.sum(size)), zeroifnull(F.max(size))
    ).first()
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, total_bytes // max(split_bytes, SPLIT_BYTES))
    whole_file_exprs = [
        "0L AS start",
        "size_bytes AS stop",
        "0L AS before",
        "boolean(NULL) AS is_utf8",
    ]
    ranges = files.filter(size <= split_bytes).selectExpr("*", *whole_file_exprs)
    if max_bytes > split_bytes:
        splits = (
            files.filter(size > split_bytes)
            .withColumn("start", explode(sequence(lit(0), size - 1, lit(split_bytes))))
            .withColumn("stop", least(start + split_bytes, size))
        )
        aligned_ranges = _compute_record_ranges(
            _summarize_splits(
                _with_range_content(splits, num_partitions, whole_lines=True)
            )
        )
        ranges = ranges.union(aligned_ranges.select(ranges.columns))

    content = col("content")
    is_utf8 = col("is_utf8")
    text = when(is_utf8, _strip_bom(content).cast("string"))
    exploded = posexplode(
        split_csv_records(text.otherwise(decode(content, "ISO-8859-1")))
    )
    records = (
        _with_range_content(ranges, num_partitions, whole_lines=False)
        .withColumn("is_utf8", coalesce(is_utf8, is_valid_utf8(content)))
        .select(
            *files.columns, "before", "is_utf8", exploded.alias("position", "record")
        )
    )
    return with_columns_no_pushdown(
        records, fields=split_csv_fields(col("record"))
    ).select(
        *files.columns,
        when(is_utf8, "utf-8").otherwise("latin-1").alias("file_encoding"),
        expr("before + position + 1 AS row_no"),
        "fields",
    )
