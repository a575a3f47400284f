"""Assign node IDs in a trie whose vocabulary is too large for one machine.

Words are range-partitioned into blocks, and each task assigns the node IDs of one block. A node
can span blocks only if it is on the path of a block's first or last word. These boundary words
form a smaller trie, which is built first by recursion and whose node IDs the blocks reuse.

Prefixes are never materialized or hashed: equal node IDs imply equal prefixes, and the cost scales
with the total number of characters, regardless of word length.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    inline,
    lit,
    spark_partition_id,
    struct,
)

from fabgauge.execution import materialize
from fabgauge.llm.arrays import sizes_to_offsets, from_binary_array, to_list_array

WORDS_PER_BLOCK = 2**14
ROOT_NODE = 0


def _build_local_trie(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 1-based node ID for each character of the sorted words, and the word offsets."""
    chars = np.frombuffer(
        from_binary_array(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    lengths = pc.utf8_length(words).to_numpy()
    offsets = sizes_to_offsets(lengths)
    positions = np.arange(len(chars))
    depths = positions - offsets[:-1].repeat(lengths)
    prev_lengths = np.append(0, lengths[:-1]).repeat(lengths)
    cum_mismatches = sizes_to_offsets(
        (depths >= prev_lengths) | (chars != chars[positions - prev_lengths])
    )
    is_new_node = cum_mismatches[1:] > cum_mismatches[offsets[:-1]].repeat(lengths)
    # At each depth, words that share a node are contiguous, starting with the one that created it.
    depth_order = np.argsort(depths, kind="stable")
    node_ids = np.empty(len(chars), np.int64)
    node_ids[depth_order] = np.cumsum(is_new_node[depth_order])
    return node_ids, offsets


def _assign_block_node_ids(block: pa.Table) -> pa.Table:
    block = block.sort_by("word")
    local_ids, offsets = _build_local_trie(block["word"].combine_chunks())
    is_shared = np.bincount(local_ids) > 1
    global_ids = (block["block"][0].as_py() << 32) + np.arange(len(is_shared))
    for row in (0, len(block) - 1):
        inherited_ids = block["nodes"][row].as_py() or []
        boundary_path = local_ids[offsets[row] : offsets[row] + len(inherited_ids)]
        global_ids[boundary_path], is_shared[boundary_path] = inherited_ids, True
    shared_mask = is_shared[local_ids]
    paths = to_list_array(
        global_ids[local_ids[shared_mask]], sizes_to_offsets(shared_mask)[offsets]
    )
    return pa.table({"word_id": block["word_id"], "nodes": paths})


def _build_trie_paths(words: DataFrame, words_per_block: int, level: int) -> DataFrame:
    num_blocks = -(-words.count() // words_per_block)
    first_block_id = lit(level << 26).cast("long")
    if num_blocks <= 1:
        partitioned = words.withColumns(
            {"block": first_block_id, "nodes": array().cast("array<long>")}
        )
    else:
        block_id = first_block_id + spark_partition_id()
        partitioned = materialize(
            words.repartitionByRange(num_blocks, "word").withColumn("block", block_id)
        )
        entry = struct("word", "word_id")
        boundaries = partitioned.groupBy("block").agg(
            array(F.min(entry), F.max(entry)).alias("ends")
        )
        boundaries = materialize(boundaries.select(inline(array_distinct("ends"))))
        partitioned = partitioned.join(
            _build_trie_paths(boundaries, words_per_block, level + 1), "word_id", "left"
        )
    return partitioned.groupBy("block").applyInArrow(
        _assign_block_node_ids, "word_id long, nodes array<long>"
    )


def find_shared_prefix_paths(
    words: DataFrame, words_per_block: int = WORDS_PER_BLOCK
) -> DataFrame:
    """Return the trie path (`nodes`) for each `word_id`, excluding `ROOT_NODE`.

    `words` must be materialized and have distinct `word` values. Each path is truncated at the
    last node shared with another word, since nothing can match beyond that point.
    """
    if words_per_block < 8:
        raise ValueError("a block must hold several times the two words at its ends")
    return _build_trie_paths(words.select("word_id", "word"), words_per_block, 0)
