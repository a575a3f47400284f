import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from fabgauge.llm.mixing import (
    MixConfig,
    compute_document_sizes,
    weights_from_table,
    mix_sources,
    plan_mix,
    round_robin_weights,
)
from fabgauge.session import temporary_settings
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.llm.plain import compute_mix_targets, split_on_whitespace
from tests.support import (
    LARGE_TABLE_CONF,
    assert_same_rows,
    get_executed_plan,
    create_df,
)


def make_source_docs(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "doc_id long, source string, text string", rows)
    )


def make_source_weights(spark, rows):
    return weights_from_table(create_df(spark, "source string, weight double", rows))


def compute_targets(spark, sizes, weighting, config=MixConfig()):
    rows = [(doc_id, *source) for doc_id, source in enumerate(sizes.items())]
    plan = plan_mix(
        create_df(spark, "doc_id long, source string, size long", rows),
        weighting,
        config,
    )
    return dict(plan.select("source", "target").collect())


def make_skewed_corpus(spark):
    source_expr = "if(id % 3 = 0, 'hot', string(id % 3)) AS source"
    return spark.range(0, 30_000, 1, 4).selectExpr(
        "id AS doc_id", source_expr, "'a b' AS text"
    )


@pytest.mark.parametrize("share", [0.5, 2.5, 9])
def test_redistributes_excess_until_no_source_exceeds_its_cap(spark, share):
    rng = random.Random(1)
    sizes = {f"s{n}": int(1.4**n) - 1 for n in range(40)}
    weights = {source: float(rng.randrange(6)) for source in sizes}
    targets = compute_targets(
        spark, sizes, make_source_weights(spark, weights.items()), MixConfig(share)
    )
    assert targets == pytest.approx(compute_mix_targets(sizes, weights, share))


def test_round_robin_weights_follow_code_point_order_with_nulls_last(spark):
    sorted_sources = ["", "B", "a", "Ａ", "\U0001f642", None]
    sizes = dict.fromkeys(reversed(sorted_sources), 80)
    targets = compute_targets(spark, sizes, round_robin_weights([5, 2, 1]))
    assert [targets[source] for source in sorted_sources] == [150, 60, 30] * 2


def test_invalid_weights_count_as_zero_and_duplicates_use_the_max(spark):
    weight_rows = [
        ("a", 1.0),
        ("a", 3.0),
        (None, 4.0),
        ("b", -1.0),
        ("c", math.nan),
        ("d", None),
    ]
    sizes = dict.fromkeys([*"abcdef", None], 10)
    targets = compute_targets(
        spark, sizes, make_source_weights(spark, weight_rows), MixConfig(share=0.5)
    )
    assert targets == dict.fromkeys("bcdef", 0) | {"a": 15, None: 20}


def test_extra_copy_is_sampled_with_fractional_part_of_rate(spark):
    weights = make_source_weights(spark, [("hot", 0.3), ("1", 1.0), ("2", 1.7)])
    mixed = mix_sources(make_skewed_corpus(spark), weights, MixConfig(draws=1))
    counts = {
        row[:2]: row[2] for row in mixed.groupBy("source", "copy").count().collect()
    }
    assert counts.pop(("1", 0)) == counts.pop(("2", 0)) == 10_000
    assert counts == pytest.approx({("hot", 0): 3000, ("2", 1): 7000}, abs=200)


def test_mix_depends_on_seed_but_not_on_partitioning_or_join_strategy(
    spark, monkeypatch
):
    docs = make_skewed_corpus(spark).filter("doc_id < 3000")
    weights = round_robin_weights([5, 2, 1])
    expected = mix_sources(docs, weights).collect()
    assert set(mix_sources(docs, weights, MixConfig(seed=1)).collect()) != set(expected)
    monkeypatch.setattr("fabgauge.execution.BROADCAST_TEXT_BYTES", 0)
    with temporary_settings(spark, LARGE_TABLE_CONF):
        mixed = mix_sources(docs.repartition(7), weights)
        plan = get_executed_plan(mixed)
        assert "skew=true" in plan and not re.search("Broadcast|Arrow|Eval", plan)
        assert_same_rows(mixed, expected)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [(doc_id, None, text) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    docs = make_source_docs(
        spark, [*rows, rows[-1], (None, "no id", "lost"), (50, "no words", " ")]
    )
    sizes = [
        (doc_id, None, len(split_on_whitespace(text or ""))) for doc_id, _, text in rows
    ]
    assert_same_rows(compute_document_sizes(docs), [*sizes, (50, "no words", 0)])
    docs = docs.withColumns(
        dict.fromkeys(["copy", "size", "rate", "draw"], lit("extra"))
    )
    mixed = mix_sources(docs, round_robin_weights([1]), MixConfig(share=2))
    assert mixed.columns == docs.columns
    assert_same_rows(
        mixed.select("doc_id", "source", "text", "copy", "rate"),
        [(*row, copy, "extra") for row in rows for copy in (0, 1)],
    )


def test_custom_size_column_overrides_word_count(spark):
    docs = make_source_docs(spark, [(1, "a", "x"), (3, "b", "x")])
    mixed = mix_sources(
        docs, round_robin_weights([1]), MixConfig(share=1.5), col("doc_id") * 100
    )
    assert Counter(row.doc_id for row in mixed.collect()) == {1: 3, 3: 1}


def test_empty_input_returns_empty_mix(spark):
    assert mix_sources(make_source_docs(spark, []), round_robin_weights([1])).isEmpty()
