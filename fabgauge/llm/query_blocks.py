"""Queries split into bounded blocks that every task of an index scan reads one at a time.

The executors preprocess and write the blocks once. The index is then scanned once without a
shuffle, regardless of the number of queries, and the queries are never collected on a single node.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from fabgauge.filesystem import Folder
from fabgauge.session import resolve_job_folder


@dataclass(frozen=True)
class QueryBlocks:
    """Arrow files in shared storage, identified by `numbers`. Iteration loads one at a time."""

    path: str
    numbers: list[int]

    def __iter__(self) -> Iterator[pa.Table]:
        files = (
            Folder(self.path).read(f"{block_id}.arrow") for block_id in self.numbers
        )
        return (pa.ipc.open_stream(file).read_all() for file in files)


def write_query_blocks(
    queries: DataFrame,
    num_blocks: int,
    prepare: Callable[[pa.Table], pa.Table] = lambda block: block,
) -> QueryBlocks:
    """Hash-partition the rows into `num_blocks` blocks, apply `prepare` to each, and write them."""
    path = resolve_job_folder(queries.sparkSession, None, "query_blocks")

    def write_block(block: pa.Table) -> pa.Table:
        prepared = prepare(block.drop_columns("block"))
        with Folder(path).writer(f"{block['block'][0]}.arrow") as sink:
            with pa.ipc.new_stream(sink, prepared.schema) as writer:
                writer.write_table(prepared)
        return block.select(["block"]).slice(0, 1)

    bucketed = queries.withColumn(
        "block", pmod(xxhash64(*queries.columns), lit(num_blocks))
    )
    written_blocks = bucketed.groupBy("block").applyInArrow(write_block, "block long")
    return QueryBlocks(
        path, sorted(block_id for (block_id,) in written_blocks.collect())
    )
