import math
import random
from collections import Counter

import pytest

from fabgauge.llm import id_lists, near_duplicates
from fabgauge.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm.corpora import documents, with_edge_case_rows, words
from tests.llm.plain import find_duplicate_groups
from tests.support import assert_same_rows


def edited(rng: random.Random, text: list[str], num_edits: int) -> list[str]:
    copy = list(text)
    for position, word in zip(
        rng.sample(range(len(text)), num_edits), words(rng, num_edits)
    ):
        copy[position] = word
    return copy


@pytest.fixture(scope="module")
def copies():
    """Build variants above and below the similarity threshold, an edit chain and boundary pairs."""
    rng = random.Random(6)
    base = words(rng, 150)
    chain = [words(rng, 120)]
    unique_words = [f"f{n}" for n in range(300)]
    for _ in range(25):
        chain.append(edited(rng, chain[-1], 2))
    texts = (
        [edited(rng, base, rng.choice([2, 3, 3, 4, 6])) for _ in range(90)]
        + chain
        + [base] * 9
    )
    texts += [
        unique_words[:103],
        unique_words[:83],
        unique_words[150:253],
        unique_words[150:232],
    ]
    texts += [
        ["A", "b"],
        ["a", "B"],
        ["a", "b", "c"],
        ["a", "b", "b", "c"],
        ["É"],
        ["é"],
    ]
    rng.shuffle(texts)
    return with_edge_case_rows(map(" ".join, texts))


@pytest.mark.parametrize("block_weight", [2**19, 2**13])
def test_groups_match_brute_force(spark, copies, block_weight):
    rows, texts = copies
    groups = group_near_duplicates(
        documents(spark, rows), SimilarityConfig(4), block_weight
    )
    assert_same_rows(groups, find_duplicate_groups(texts, 4))


def test_keeps_one_row_per_group_without_broadcast(spark, copies, monkeypatch):
    monkeypatch.setattr(id_lists, "BROADCAST_IDS", 0)
    rows, texts = copies
    docs = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        {row[2:] for row in find_duplicate_groups(texts, 5)},
    )


def test_templated_pages_avoid_pairwise_comparison_without_missing_duplicates(
    spark, monkeypatch
):
    rng = random.Random(26)
    template = words(rng, 160)
    pages = [template + words(rng, 40) for _ in range(400)]
    pages += [edited(rng, page, 2) for page in pages[:10]] + [
        page[:175] for page in pages[10:20]
    ]
    texts = dict(enumerate(map(" ".join, pages)))
    bundle_sizes = Counter()
    original_tiles_within_blocks = near_duplicates._tiles_within_blocks

    def record_bundle_sizes(members):
        bundle_sizes.update(row.bundle for row in members.collect())
        return original_tiles_within_blocks(members)

    monkeypatch.setattr(near_duplicates, "_tiles_within_blocks", record_bundle_sizes)
    groups = group_near_duplicates(
        documents(spark, texts.items()), SimilarityConfig(4), 2**14
    )
    assert_same_rows(groups, find_duplicate_groups(texts, 4))
    assert sum(math.comb(size, 2) for size in bundle_sizes.values()) < len(pages)


def test_collision_threshold_is_derived_from_false_negative_rate():
    assert SimilarityConfig().needed_collisions() == 79
    assert SimilarityConfig(threshold=1.0).needed_collisions() == 128


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(documents(spark, [])).isEmpty()
