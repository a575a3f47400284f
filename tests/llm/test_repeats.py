import random
from os.path import commonprefix

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from fabgauge.llm.arrays import sizes_to_offsets
from fabgauge.llm.repeats import remove_repeats, find_repeats
from fabgauge.llm.subtrees import Subtree
from fabgauge.llm.suffix_trees import (
    _fetch_words,
    find_repeat_starts,
    build_prefix_partitioner,
)
from tests.llm.corpora import documents, with_edge_case_rows, words
from tests.llm.plain import find_repeated_windows
from tests.support import assert_same_rows, create_df

SPANS_SCHEMA = "doc_id long, start long, words array<long>"


def assert_maximal_runs(spark, rows, texts_by_id, min_words, group_suffixes):
    repeats = find_repeats(documents(spark, rows), min_words, group_suffixes).collect()
    expected = find_repeated_windows(texts_by_id, min_words)
    actual = [
        (r.doc_id, start, r.source_id)
        for r in repeats
        for start in range(r.start, r.start + r.length - min_words + 1)
    ]
    assert sorted(actual) == sorted(expected)
    assert not any((r.doc_id, r.start - 1, r.source_id) in expected for r in repeats)


@pytest.mark.parametrize(
    "min_words, group_suffixes", [(50, 2**19), (6, 80), (1, 2**19)]
)
def test_finds_maximal_runs_of_repeated_windows(spark, min_words, group_suffixes):
    rng = random.Random(7)
    passage = words(rng, 90)
    excerpts = [
        passage[rng.randrange(30) :][: rng.choice([49, 50, 51, 70])] for _ in range(30)
    ]
    texts = [
        words(rng, rng.randrange(40), 3) + excerpt + words(rng, 20)
        for excerpt in excerpts
    ]
    texts += [
        passage,
        passage,
        words(rng, 60) * 2,
        ["la"] * 55,
        [w.upper() for w in passage],
    ]
    rows, texts_by_id = with_edge_case_rows(
        rng.choice([" ", "\n", " \t"]).join(text) for text in texts
    )
    assert_maximal_runs(spark, rows, texts_by_id, min_words, group_suffixes)


@pytest.mark.parametrize("min_words, group_suffixes", [(9, 2**19), (8, 120), (4, 40)])
def test_handles_frequent_source_changes_with_two_word_vocabulary(
    spark, min_words, group_suffixes
):
    rng = random.Random(min_words)
    texts = [rng.choices("ab", k=rng.randrange(90)) for _ in range(80)]
    texts += [*rng.choices(texts, k=10), "a" * 40, "a" * 70, "ab" * 30, "ba" * 35]
    rows, texts_by_id = with_edge_case_rows(map(" ".join, texts))
    assert_maximal_runs(spark, rows, texts_by_id, min_words, group_suffixes)


@pytest.mark.parametrize("count", [1, 2, 150])
def test_subtree_node_depths_match_longest_common_prefixes(count):
    rng = random.Random(count)
    suffixes = [
        tuple(rng.choices([-1, 1, 256], k=rng.randint(1, 7))) for _ in range(count)
    ]
    doc_ids = [rng.randrange(-3, 9) for _ in suffixes]
    offsets = sizes_to_offsets([len(suffix) for suffix in suffixes])
    tree = Subtree.build(np.concatenate(suffixes), offsets, np.array(doc_ids))
    common_prefixes = {
        commonprefix([a, b]) for n, a in enumerate(suffixes) for b in suffixes[:n]
    }
    assert sorted(tree.depths) == sorted(map(len, common_prefixes | {()}))
    for suffix, doc_id, node in zip(suffixes, doc_ids, tree.earlier_nodes()):
        earlier_suffixes = [
            other for other, other_id in zip(suffixes, doc_ids) if other_id < doc_id
        ]
        max_lcp = max(
            (len(commonprefix([suffix, other])) for other in earlier_suffixes),
            default=0,
        )
        assert tree.depths[node] == max_lcp


def test_many_duplicates_fetch_words_once_each_and_split_their_subtree(spark):
    passage = np.random.default_rng(9).integers(2**62, size=100).tolist()
    spans = create_df(
        spark, SPANS_SCHEMA, [(doc_id, 7, passage) for doc_id in range(600)]
    )
    repeat_starts = find_repeat_starts(
        spans, build_prefix_partitioner(spans, 10, 2**19)
    )
    assert_same_rows(
        repeat_starts.select("doc_id", "start", "length"),
        [(n, 7, 100) for n in range(1, 600)],
    )
    fetched = _fetch_words(spans, repeat_starts, group_words=8000)
    groups = (
        fetched.groupBy("group").agg(F.sum(F.size("words")), F.min("doc_id")).collect()
    )
    assert all(size <= 2 * 8000 and min_doc_id == 0 for _, size, min_doc_id in groups)


def test_partitioner_balances_skew_from_frequent_word_and_passage(spark):
    rng = np.random.default_rng(8)
    hot_word = rng.integers(2**62)
    passage = rng.integers(2**62, size=8).tolist()
    skewed_words = np.where(
        rng.random((3000, 8)) < 0.5, hot_word, rng.integers(2**62, size=(3000, 8))
    )
    rows = [
        (n, 0, span_words)
        for n, span_words in enumerate(skewed_words.tolist() + [passage] * 1500)
    ]
    spans = create_df(spark, SPANS_SCHEMA, rows)
    partitioner = build_prefix_partitioner(spans, 8, 100)
    (suffixes,) = partitioner.suffixes(spans.toArrow().combine_chunks().to_batches())
    assert len(partitioner.crowded) == 4 and 3000 in partitioner.first_leaves["doc_id"]
    assert np.bincount(partitioner.group_of(suffixes)).max() < 200


@pytest.mark.parametrize("drop_emptied", [False, True])
def test_remove_repeats_preserves_whitespace_and_other_columns(spark, drop_emptied):
    rows = list(
        enumerate(["a b c", "é\n a  b\nc d\n", " a b c ", None, "z a b c", ""], 1)
    )
    docs = documents(spark, [*rows, rows[1]]).select(lit(-1).alias("n_chars"), "*")
    result = remove_repeats(docs, find_repeats(docs, 3), drop_emptied)
    assert result.columns == docs.columns
    expected = [
        (-1, 1, "a b c"),
        (5, 2, "é\n d\n"),
        (-1, 4, None),
        (2, 5, "z "),
        (-1, 6, ""),
    ]
    emptied_rows = [] if drop_emptied else [(1, 3, " ")]
    assert_same_rows(
        result.select("n_chars", "doc_id", "text"), expected + emptied_rows
    )


def test_empty_input_returns_empty_result(spark):
    docs = documents(spark, [])
    assert remove_repeats(docs, find_repeats(docs)).isEmpty()
