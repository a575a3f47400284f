import random

import pytest

from fabgauge.llm.contamination import drop_contaminated, measure_contamination
from fabgauge.llm.positional_index import build_index, find_window_matches
from tests.llm.corpora import (
    documents,
    with_conflicting_columns,
    with_edge_case_rows,
    words,
)
from tests.llm.plain import window_matches
from tests.support import assert_same_rows, create_df


def benchmark(spark, items):
    return with_conflicting_columns(
        create_df(spark, "item_id long, text string", items)
    )


@pytest.mark.parametrize("stored", [False, True])
def test_phrase_search_matches_brute_force(spark, tmp_path, stored):
    rng = random.Random(9)
    rows, texts = with_edge_case_rows(
        ", ".join(words(rng, rng.randrange(40), 4)) for _ in range(50)
    )
    items = [
        (n, " ".join(words(rng, rng.randrange(1, 9), 4)).upper()) for n in range(20)
    ]
    items += [
        items[0],
        (0, "la " * 6),
        (None, "X"),
        (21, None),
        (22, "?!"),
        (23, "NAïVE café"),
    ]
    index = build_index(
        documents(spark, rows), str(tmp_path / "index") if stored else None, 900
    )
    matches_df = find_window_matches(
        index, benchmark(spark, items), 4, block_bytes=200 if stored else 10**6
    )
    assert set(map(tuple, matches_df.collect())) == window_matches(texts, items, 4)


def test_proximity_search_allows_slop_but_stays_within_a_document(spark):
    texts = [
        "one two three",
        "one and two three",
        "one two a b c three",
        "one two",
        "three",
    ]
    index = build_index(create_df(spark, "doc_id long, text string", enumerate(texts)))
    items_df = benchmark(spark, [(1, "one two three")])
    for slop, expected in ((0, {0}), (1, {0, 1}), (3, {0, 1, 2})):
        assert {
            row.doc_id
            for row in find_window_matches(index, items_df, 13, slop).collect()
        } == expected


def test_proximity_matches_do_not_depend_on_which_word_is_rarest(spark):
    rng = random.Random(20)
    texts = [words(rng, 30, 6) for _ in range(40)]
    item = ["w0", "w1", "w2", "w3"]
    expected = [
        (doc_id, start)
        for doc_id, text in enumerate(texts)
        for start in range(len(text))
        if text[start] == item[0]
        and all(
            item[n] in text[start + n - 1 : start + n + 2] for n in range(1, len(item))
        )
    ]
    index = build_index(
        documents(spark, enumerate(map(" ".join, texts))), segment_bytes=200
    )
    matches_df = find_window_matches(
        index, benchmark(spark, [(1, " ".join(item))]), 13, slop=1
    )
    assert expected
    assert_same_rows(matches_df.select("doc_id", "start"), expected)


def test_merged_matches_cover_the_same_words_in_fewer_rows(spark):
    rng = random.Random(21)
    passage = [f"p{n}" for n in range(40)]
    texts = [passage, passage, *(words(rng, 30, 3) for _ in range(30))]
    index = build_index(documents(spark, enumerate(map(" ".join, texts))))
    items_df = benchmark(
        spark, [(n, " ".join(texts[n])) for n in range(1, 5)] + [(9, "w1")]
    )
    unmerged, merged = (
        find_window_matches(index, items_df, 4, merge=merge).collect()
        for merge in (False, True)
    )

    def get_covered_positions(spans):
        return {
            (doc_id, item_id, start + n)
            for doc_id, item_id, start, length in spans
            for n in range(length)
        }

    assert get_covered_positions(merged) == get_covered_positions(unmerged)
    assert sorted(row for row in merged if row.doc_id < 2) == [
        (0, "1", 0, 40),
        (1, "1", 0, 40),
    ]


def test_document_is_contaminated_at_five_percent_word_overlap(spark):
    passage = " ".join(f"p{n}" for n in range(15))
    rows = [
        (1, passage + " x" * 285),
        (2, passage + " x" * 286),
        (3, None),
        (4, "solo"),
    ]
    docs_df = documents(spark, [*rows, rows[1]])
    items_df = benchmark(
        spark, [(9, passage), (10, "p3 p4"), (10, "p0"), (None, "solo")]
    )
    assert_same_rows(
        measure_contamination(build_index(docs_df), items_df),
        [
            (1, 300, 15, ["10", "9"], True),
            (2, 301, 15, ["10", "9"], False),
            (3, 0, 0, [], False),
            (4, 1, 1, [], True),
        ],
    )
    clean_df = drop_contaminated(docs_df, items_df)
    assert clean_df.columns == docs_df.columns and sorted(
        row.doc_id for row in clean_df.collect()
    ) == [2, 3]


def test_drop_contaminated_handles_empty_inputs(spark):
    assert drop_contaminated(
        documents(spark, []), benchmark(spark, [(1, "a")])
    ).isEmpty()
    assert (
        drop_contaminated(documents(spark, [(1, "a")]), benchmark(spark, [])).count()
        == 1
    )
