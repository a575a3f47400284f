"""Corpus table helpers, and the null and duplicate handling shared by all operators."""

import json
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc_nulls_last,
    from_json,
    greatest,
    inline,
    lit,
    row_number,
    struct,
    to_json,
    translate,
)
from pyspark.sql.types import StructType

from fabgauge.execution import spread
from fabgauge.sources.tables import get_table_path

ARROW_BATCH_BYTES = 2**22
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python workers, unless it is already configured.

    Each batch is held in several off-heap copies, which at Spark's default size takes hundreds of
    megabytes per core. The setting is not restored, because returned plans are evaluated lazily.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, ARROW_BATCH_BYTES)


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table such as `documents` without enforcing a schema."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], layout: str
) -> DataFrame:
    """Embed a few rows in the query plan. Unlike `createDataFrame`, starts no Python worker."""
    column_names = StructType.fromDDL(layout).names
    rows_json = json.dumps([dict(zip(column_names, row)) for row in rows])
    parsed = from_json(lit(rows_json), f"array<struct<{layout}>>")
    return spark.range(1, numPartitions=1).select(inline(parsed))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def get_unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def flatten_row_struct(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten the `row` struct into columns, adding or overwriting fields with `extra_cols`.

    Operators nest their input columns in `row` to avoid name collisions with internal columns.
    """
    row = col("row")
    for name in extra_cols:
        row = row.withField(name, col(name))
    return df.select(row.alias("row")).select("row.*")


def deduplicate_by_key(df: DataFrame, key: str, *order_cols: str) -> DataFrame:
    """Keep the row with the greatest `order_cols` for each key, dropping rows with a null key.

    Ties go to the row with the greatest JSON representation. If there are no duplicates, only the
    keys are shuffled.
    """
    non_null_df = df.filter(col(key).isNotNull())
    if non_null_df.groupBy(key).count().filter("count > 1").isEmpty():
        return non_null_df
    rank_col = get_unique_column_name(non_null_df, "rank")
    tiebreaker = to_json(struct("*")).desc()
    window = Window.partitionBy(key).orderBy(
        *map(desc_nulls_last, order_cols), tiebreaker
    )
    return (
        non_null_df.withColumn(rank_col, row_number().over(window))
        .filter(col(rank_col) == 1)
        .drop(rank_col)
    )


def select_doc_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, deduplicate by id, and replace null text with an empty string."""
    limit_arrow_batch_size(docs.sparkSession)
    unique_docs = deduplicate_by_key(
        docs.select(col("doc_id").cast("long"), "text"), "doc_id", "text"
    )
    return spread(unique_docs.withColumn("text", coalesce("text", lit(""))))


def with_new_word_count(spans: DataFrame) -> DataFrame:
    """Add `new_words`: the words in a span (`start`, `length`) not covered by earlier spans.

    Spans are compared within each document, so the per-document sum is the size of their union.
    """
    preceding_window = (
        Window.partitionBy("doc_id")
        .orderBy("start", "length")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    end = col("start") + col("length")
    uncovered_start = greatest("start", F.max(end).over(preceding_window))
    return spans.withColumn("new_words", greatest(end - uncovered_start, lit(0)))
