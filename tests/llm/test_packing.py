import random
from collections import Counter
from functools import cache

import numpy as np
import pytest

from fabgauge.llm.bin_plan import best_fit_decreasing, reduce_by_dominance
from fabgauge.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from fabgauge.llm.tokens import Vocabulary
from tests.llm.corpora import documents, with_edge_case_rows, words
from tests.llm.plain import token_ids
from tests.support import create_df


@cache
def fewest_bins(
    sizes: tuple[int, ...], capacity: int, rooms: tuple[int, ...] = ()
) -> int:
    if not sizes:
        return len(rooms)
    options = [(*rooms, capacity - sizes[0])] + [
        (*rooms[:n], free_space - sizes[0], *rooms[n + 1 :])
        for n, free_space in enumerate(rooms)
        if free_space >= sizes[0]
    ]
    return min(
        fewest_bins(sizes[1:], capacity, tuple(sorted(option))) for option in options
    )


def count_pattern_items(patterns) -> Counter:
    item_counts = Counter()
    for pattern in patterns:
        for size, count in pattern.items:
            item_counts[size] += count * pattern.bins
    return item_counts


def test_dominance_reduction_preserves_optimal_bin_count():
    rng, items_per_bin = random.Random(3), set()
    for _ in range(400):
        sizes = sorted(
            (rng.randint(4, 24) for _ in range(rng.randint(1, 9))), reverse=True
        )
        fixed, remaining = reduce_by_dominance(Counter(sizes), 30)
        assert count_pattern_items(fixed) + Counter(remaining) == Counter(sizes)
        assert all(pattern.load <= 30 for pattern in fixed)
        remaining_bins = fewest_bins(
            tuple(sorted(Counter(remaining).elements(), reverse=True)), 30
        )
        assert sum(pattern.bins for pattern in fixed) + remaining_bins == fewest_bins(
            tuple(sizes), 30
        )
        items_per_bin |= {sum(count for _, count in pattern.items) for pattern in fixed}
    assert items_per_bin == {1, 2, 3}


def test_histogram_best_fit_matches_per_item_best_fit():
    rng = random.Random(4)
    for _ in range(50):
        sizes, loads = (
            sorted((rng.randint(1, 40) for _ in range(200)), reverse=True),
            [],
        )
        for size in sizes:
            best_load = max((load for load in loads if load + size <= 50), default=0)
            if best_load:
                loads.remove(best_load)
            loads.append(best_load + size)
        patterns = best_fit_decreasing(Counter(sizes), 50)
        assert count_pattern_items(patterns) == Counter(sizes)
        assert sorted(p.load for p in patterns for _ in range(p.bins)) == sorted(loads)


def test_plan_size_does_not_grow_with_item_count():
    counts = {size: 10**12 // (size + 7) for size in range(1, 257)}
    fixed, remaining = reduce_by_dominance(counts, 256)
    patterns = fixed + best_fit_decreasing(remaining, 256)
    assert count_pattern_items(patterns) == counts and len(patterns) <= 3 * 256


def test_sequences_contain_every_token_once_with_little_padding(spark):
    rng = random.Random(5)
    rows, texts = with_edge_case_rows(
        " ".join(words(rng, rng.randrange(60))) for _ in range(150)
    )
    packed_df = pack_pieces(
        tokenize_and_split(documents(spark, rows), Vocabulary(spark), 2, 64), 64
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    reconstructed = {doc_id: [] for doc_id in texts}
    for piece in sorted(packed_df.collect()):
        assert piece.start == len(reconstructed[piece.doc_id])
        assert piece.length == 64 or piece.piece == 0
        reconstructed[piece.doc_id] += sequences[piece.sequence_id][piece.offset :][
            : piece.length
        ]
    assert reconstructed == {
        doc_id: [*token_ids(text), 2] for doc_id, text in texts.items()
    }
    total_tokens = sum(map(len, reconstructed.values()))
    assert (
        sum(map(len, sequences.values())) == total_tokens
        and max(map(len, sequences.values())) == 64
    )
    assert len(sequences) <= 1.02 * total_tokens / 64


def test_duplicate_pieces_get_distinct_slots_and_keep_extra_columns(spark):
    schema = "doc_id long, piece int, length long, position string, offset string"
    packed_df = pack_pieces(
        create_df(spark, schema, [(None, 0, 4, "kept", "replaced")] * 3), 8
    )
    slots = sorted(
        (row.sequence_id, row.offset, row.position) for row in packed_df.collect()
    )
    assert slots == [(0, 0, "kept"), (0, 4, "kept"), (1, 0, "kept")]
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(create_df(spark, schema, [(1, 0, 9), (2, 0, None)]), 8)


def test_empty_input_returns_no_pieces(spark):
    assert pack_pieces(
        tokenize_and_split(documents(spark, []), Vocabulary(spark), 2, 64), 64
    ).isEmpty()
