"""Join per-document results back to the corpus while avoiding a shuffle of the text.

A small lookup table is broadcast. A large one is partitioned into sidecar files, one per block of
rows in a Parquet file, much like a deletion vector. This shuffles only ids and values, and each
scan task opens only the sidecar files for its own rows, regardless of corpus size. Rows that are
not read directly from Parquet have no stable position, so they fall back to a shuffle join.
"""

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    floor,
    greatest,
    isnotnull,
    lit,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from fabgauge.execution import run
from fabgauge.filesystem import Folder
from fabgauge.llm.corpus import get_unique_column_name
from fabgauge.session import resolve_job_folder

# Broadcast lookup tables with up to this many rows and eight times as many array elements, which
# amounts to tens of megabytes.
BROADCAST_IDS = 500_000
BLOCK_ROWS = 2**14


def _is_broadcastable(lookup_df: DataFrame, name: str) -> bool:
    size = count("*")
    if isinstance(lookup_df.schema[name].dataType, ArrayType):
        size = greatest(size, F.sum(F.size(name)) / 8)
    return lookup_df.agg(size).first()[0] <= BROADCAST_IDS


def _is_parquet_scan(rows: DataFrame) -> bool:
    """Return whether `rows` is a direct Parquet scan, so each row has a stable file position."""
    plan = rows._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return (
        plan.nodeName() == "LogicalRelation" and plan.relation().toString() == "parquet"
    )


def _build_sidecar_lookup(
    rows: DataFrame, lookup_df: DataFrame, name: str, key: str
) -> Column:
    """Write the sidecar files for a scan and return an expression that looks up each row's value."""
    path = resolve_job_folder(rows.sparkSession, None, "side_files")
    metadata = rows.metadataColumn("_metadata")
    block_id = xxhash64(
        metadata["file_path"], floor(metadata["row_index"] / BLOCK_ROWS)
    )

    def write_block(entries: pa.Table) -> pa.Table:
        values = entries.select(["id", "value"]).drop_null()
        with Folder(path).writer(f"{entries['block'][0]}.arrow") as sink:
            with pa.ipc.new_stream(sink, values.schema) as stream:
                stream.write_table(values)
        return entries.select(["block"]).slice(0, 1)

    @arrow_udf(lookup_df.schema[name].dataType)
    def lookup_values(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        cached_read = lru_cache(1)(Folder(path).read)
        for block_ids, ids in batches:
            files = (
                cached_read(f"{block_id}.arrow") for block_id in block_ids.unique()
            )
            values = pa.concat_tables(
                pa.ipc.open_stream(file).read_all() for file in files
            )
            yield values["value"].take(pc.index_in(ids, values["id"])).combine_chunks()

    # Write a file for empty blocks too, so a missing file fails instead of reading as "no match".
    row_locations = rows.select(block_id.alias("block"), col(key).alias("id"))
    entries = row_locations.join(
        lookup_df.select(key, name).toDF("id", "value"), "id", "left"
    )
    run(entries.groupBy("block").applyInArrow(write_block, "block long"))
    # Mark nondeterministic so the optimizer does not inline it into a filter and run it twice.
    return lookup_values.asNondeterministic()(block_id, key)


def attach_values(
    rows: DataFrame, lookup_df: DataFrame, name: str, key: str = "doc_id"
) -> DataFrame:
    """Left join column `name` from `lookup_df`, which must be materialized and unique by `key`."""
    if _is_broadcastable(lookup_df, name):
        lookup_df = broadcast(lookup_df)
    elif _is_parquet_scan(rows):
        return rows.withColumn(name, _build_sidecar_lookup(rows, lookup_df, name, key))
    right_key = get_unique_column_name(rows, "joined_id")
    values_df = lookup_df.select(col(key).alias(right_key), name)
    return rows.join(values_df, col(key) == col(right_key), "left").drop(right_key)


def _filter_by_membership(
    docs: DataFrame, ids_df: DataFrame, wanted: bool
) -> DataFrame:
    flag_col = get_unique_column_name(docs, "is_listed")
    flagged_docs = attach_values(
        docs, ids_df.select("doc_id", lit(True).alias(flag_col)), flag_col
    )
    return flagged_docs.filter(isnotnull(flag_col) == wanted).drop(flag_col)


def keep_ids(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Keep rows whose `doc_id` is in `ids_df`, which must be materialized and unique by id."""
    return _filter_by_membership(docs, ids_df, True)


def exclude_ids(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Drop rows whose `doc_id` is in `ids_df`, which must be materialized and unique by id."""
    return _filter_by_membership(docs, ids_df, False)
