"""Pack tokenized documents into training sequences of bounded length, with little padding.

The whole corpus is treated as one bin packing problem. Spark computes a histogram of piece lengths,
`fabgauge.llm.bin_plan` builds a packing plan from it, and each piece is assigned a slot by its rank
among pieces of the same length. The result does not depend on how the input is partitioned.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from fabgauge.execution import materialize
from fabgauge.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    row_numbers,
    to_binary_array,
)
from fabgauge.llm.bin_plan import best_fit_decreasing, reduce_by_dominance
from fabgauge.llm.corpus import create_literal_df, select_doc_texts, flatten_row_struct
from fabgauge.llm.tokens import Vocabulary
from fabgauge.operators.ordered import with_row_number

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SLOTS_SCHEMA = (
    "length long, first_rank long, end_rank long, copies long, first_sequence long,"
    " first_offset long, dominant boolean"
)


def tokenize_and_split(
    docs: DataFrame, vocabulary: Vocabulary, eos_id: int, capacity: int
) -> DataFrame:
    """Tokenize each `text`, append `eos_id`, and split only documents longer than `capacity`.

    Returns `doc_id`, a zero-based `piece` index, `start`, `length` and `ids`. Every piece after a
    document's first has exactly `capacity` tokens. A null or empty text yields one piece containing
    only `eos_id`. Rows with a null `doc_id` are dropped, ids are deduplicated, and other columns
    are ignored.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids, offsets in vocabulary.encode(batches, eos_id):
            doc_lengths = np.diff(offsets)
            piece_counts = -(-doc_lengths // capacity)
            doc_index = row_numbers(piece_counts)
            piece_index = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            ends = (
                doc_lengths[doc_index]
                - (piece_counts[doc_index] - 1 - piece_index) * capacity
            )
            lengths = np.minimum(ends, capacity)
            columns = {
                "doc_id": doc_ids[doc_index],
                "piece": piece_index.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "ids": to_binary_array(token_ids, sizes_to_offsets(lengths)),
            }
            yield pa.record_batch(columns)

    return select_doc_texts(docs).mapInArrow(split_batches, _PIECES_SCHEMA)


def _plan_slots(length_counts: dict[int, int], capacity: int) -> Iterator[tuple]:
    """Yield the rank range, first sequence and offset for each length in each packing pattern.

    There are at most three patterns per length, each with under `sqrt(2 * capacity)` lengths.
    """
    dominant_patterns, remaining_counts = reduce_by_dominance(length_counts, capacity)
    assigned_counts, sequence_id = Counter(), 0
    for i, pattern in enumerate(
        dominant_patterns + best_fit_decreasing(remaining_counts, capacity)
    ):
        offset = 0
        for length, copies in pattern.items:
            first_rank = assigned_counts[length]
            assigned_counts[length] += copies * pattern.bins
            yield length, first_rank, assigned_counts[
                length
            ], copies, sequence_id, offset, i < len(dominant_patterns)
            offset += length * copies
        sequence_id += pattern.bins


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece (`doc_id`, `piece`, `length`) a `sequence_id` and an `offset` within it.

    `dominant` is true if the sequence came from dominance reduction rather than best-fit decreasing.
    Existing columns with these three names are overwritten, and all others are preserved. Pieces of
    equal length are assigned in `doc_id`, `piece` order, and duplicate rows each get their own slot.
    Raises `ValueError` if a length is null or outside 1 to `capacity`. Empty input returns no rows.
    """
    row_id = monotonically_increasing_id().alias("row_id")
    rows = materialize(pieces.select(row_id, struct("*").alias("row")))
    keys = materialize(rows.select("row_id", "row.length", "row.doc_id", "row.piece"))
    valid_length = when(col("length").between(1, capacity), col("length"))
    length_counts = dict(keys.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces have no length between 1 and {capacity}"
        )
    slots = create_literal_df(
        pieces.sparkSession, _plan_slots(length_counts, capacity), _SLOTS_SCHEMA
    )
    assignments = (
        with_row_number(keys, ["length"], ["doc_id", "piece"])
        .join(broadcast(slots), "length")
        .filter("position > first_rank AND position <= end_rank")
        .selectExpr(
            "row_id",
            "first_sequence + (position - 1 - first_rank) div copies AS sequence_id",
            "first_offset + (position - 1 - first_rank) % copies * length AS offset",
            "dominant",
        )
    )
    return flatten_row_struct(
        rows.join(assignments, "row_id"), "sequence_id", "offset", "dominant"
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate `ids` per `sequence_id`, with the `doc_ids` and `offsets` for attention masks."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )
