"""Compare spelling groups with a brute-force reference, using synthetic words and misspellings."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import explode, lit, sequence

from fabgauge.llm.spelling import SpellingConfig, group_spellings, explode_words
from fabgauge.llm.tries import ROOT_NODE, find_shared_prefix_paths
from tests.llm.corpora import documents, with_conflicting_columns, with_edge_case_rows
from tests.llm.plain import find_spelling_groups
from tests.support import assert_same_rows, create_df


def random_words(seed, count, alphabet="abé🙂"):
    rng = random.Random(seed)
    return sorted(
        {"".join(rng.choices(alphabet, k=rng.randint(1, 7))) for _ in range(count)}
    )


def occurrences(spark, counts):
    words = create_df(spark, "word string, n int", counts.items())
    return with_conflicting_columns(
        words.withColumn("word_id", explode(sequence(lit(1), "n")))
    )


@pytest.mark.parametrize("block_words", [12, 1000])
def test_each_shared_prefix_has_one_node_id_across_blocks(spark, block_words):
    words = random_words(1, 300)
    df = create_df(spark, "word_id long, word string", enumerate(words)).repartition(3)
    prefix_nodes = [
        (words[word_id][:depth], node)
        for word_id, nodes in find_shared_prefix_paths(df, block_words).collect()
        for depth, node in enumerate(nodes, 1)
    ]
    prefix_counts = Counter(
        word[: end + 1] for word in words for end in range(len(word))
    )
    shared_prefixes = {
        prefix: count for prefix, count in prefix_counts.items() if count > 1
    }
    assert Counter(prefix for prefix, _ in prefix_nodes) == shared_prefixes
    assert (
        len(set(prefix_nodes))
        == len({node for _, node in prefix_nodes} - {ROOT_NODE})
        == len(shared_prefixes)
    )


@pytest.mark.parametrize("letters, block_words", [("ab", 1000), ("abé🙂", 100)])
def test_groups_match_brute_force(spark, letters, block_words):
    rng = random.Random(2)
    counts = {
        word: rng.choice([1, 1, 4, 5, 25, 125])
        for word in random_words(3, 900, letters)
    }
    result = group_spellings(
        occurrences(spark, counts), SpellingConfig(1, 1), block_words
    )
    assert_same_rows(result, find_spelling_groups(counts))


def test_long_variant_chain_resolves_to_single_root(spark):
    counts = {"abcdefghijkl"[: 6 + step]: 5 ** (step + 1) for step in range(7)}
    rare_or_short = {"abcdeg": 4, "abcde": 900, "": 9, None: 9}
    result = group_spellings(occurrences(spark, counts | rare_or_short))
    assert_same_rows(result, find_spelling_groups(counts))
    assert {row.root for row in result.collect()} == {"abcdefghijkl"}


def test_scales_to_very_long_words(spark):
    counts = {"y" * 70_000: 25, "y" * 69_999: 5, "y" * 35_000 + "x" + "y" * 34_999: 5}
    assert_same_rows(
        group_spellings(occurrences(spark, counts)), find_spelling_groups(counts)
    )


def test_explode_words_extracts_latin_runs_from_full_text_and_lowercases_only_ascii(
    spark,
):
    rows, _ = with_edge_case_rows(["ÉCOLE école2Straße", "x " * 100_000 + "Last"])
    word_counts = dict(
        explode_words(documents(spark, rows)).groupBy("word").count().collect()
    )
    singletons = "École école straße last it s a test naïve café endoftext end".split()
    assert word_counts == dict.fromkeys([*singletons, "y" * 70_000], 1) | {
        "x": 100_001,
        "la": 400,
    }


def test_empty_input_returns_no_groups(spark):
    assert group_spellings(explode_words(documents(spark, []))).isEmpty()
