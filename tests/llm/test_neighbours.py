import math

import numpy as np
import pytest

from fabgauge.llm.hamming import MultiIndex, Quantizer
from fabgauge.llm.neighbours import (
    _search_index,
    build_vector_index,
    find_neighbours,
    load_vector_index,
    save_vector_index,
)
from tests.llm.corpora import with_conflicting_columns
from tests.llm.plain import cosine_similarity, nearest
from tests.support import assert_same_rows, get_executed_plan, create_df


def embeddings(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "vec_id long, embedding array<double>", rows)
    )


@pytest.mark.parametrize("count", [1, 300, 5000])
def test_multi_index_returns_exactly_the_codes_within_hamming_radius(count):
    rng = np.random.default_rng(15)
    bits = rng.random((count, 64)) < rng.random((count, 1))
    codes = np.packbits(bits, axis=1).view(np.uint64).ravel()
    index = MultiIndex(codes)
    for code in (0, 2**64 - 1, int(codes[0])):
        distances = np.bitwise_count(codes ^ np.uint64(code))
        for radius in range(65):
            assert np.array_equal(
                index.within(code, radius), np.flatnonzero(distances <= radius)
            )


def test_learned_rotation_has_lower_quantization_error_than_random():
    rng = np.random.default_rng(16)
    points = (
        rng.normal(size=(20, 64)).repeat(30, axis=0) + rng.normal(size=(600, 64)) / 3
    )
    quantizer = Quantizer.fit(points)
    random_rotation = np.linalg.qr(rng.normal(size=(64, 64))).Q
    centred = points - quantizer.centre
    assert np.allclose(quantizer.projection.T @ quantizer.projection, np.eye(64))
    assert (
        abs(centred @ quantizer.projection).sum()
        > 1.1 * abs(centred @ random_rotation).sum()
    )


def test_maintains_recall_across_shards_and_query_blocks(spark):
    rng = np.random.default_rng(17)
    points = (
        rng.normal(size=(30, 24)).repeat(20, axis=0) + rng.normal(size=(600, 24)) / 2
    )
    vectors = dict(enumerate(points.tolist()))
    df = embeddings(spark, vectors.items())
    index = build_vector_index(df, sample_values=24 * 100, shard_values=24 * 50)
    actual = find_neighbours(index, df.filter("vec_id % 5 = 0"), 3).collect()
    expected = {
        (query, neighbour)
        for query in range(0, 600, 5)
        for neighbour in nearest(vectors, query, 3)
    }
    assert len(actual) == len(expected)
    assert len(expected & {(row.query_id, row.vec_id) for row in actual}) >= 0.9 * len(
        expected
    )
    assert all(
        math.isclose(r.score, cosine_similarity(vectors[r.query_id], vectors[r.vec_id]))
        for r in actual
    )


def test_handles_ties_invalid_vectors_and_too_few_candidates_within_radius(spark):
    valid = {4: [1.0, 0.0], 3: [2.0, 0.0], 2: [1.0, 0.0], 1: [-1.0, 0.0], 0: [0.0, 3.0]}
    invalid = [None, [], [0.0, 0.0], [1.0, None], [math.nan, 1.0], [math.inf, 1.0]]
    rows = [
        *valid.items(),
        (4, [1.0, 0.0]),
        (None, [1.0, 0.0]),
        *enumerate(invalid, 10),
    ]
    df = embeddings(spark, rows)
    index = build_vector_index(df)
    for k in (2, 9):
        expected = [
            (query, rank, neighbour, cosine_similarity(valid[query], valid[neighbour]))
            for query in valid
            for rank, neighbour in enumerate(nearest(valid, query, k), 1)
        ]
        assert_same_rows(
            find_neighbours(index, df, k, radius=0).drop("distance"), expected
        )


def test_supports_mixed_dimensions_in_queries_and_candidates(spark):
    rng = np.random.default_rng(24)
    vectors = {
        n: rng.normal(size=4 if n % 3 else n % 7 + 1).tolist() for n in range(40)
    }
    padded = {vec_id: (vector + [0.0] * 7)[:7] for vec_id, vector in vectors.items()}
    df = embeddings(spark, vectors.items())
    result = find_neighbours(build_vector_index(df), df, 39)
    expected = [
        (a, b, cosine_similarity(padded[a], padded[b]))
        for a in padded
        for b in padded
        if a != b
    ]
    assert_same_rows(result.select("query_id", "vec_id", "score"), expected)


def test_search_does_not_shuffle_indexed_vectors(spark):
    df = embeddings(
        spark, enumerate(np.random.default_rng(25).normal(size=(90, 4)).tolist())
    )
    index = build_vector_index(df, shard_values=40)
    plan = get_executed_plan(
        _search_index(index, df.select("vec_id", "embedding"), 2, 20)
    )
    assert "Exchange" not in plan.split("== Initial Plan ==")[0].split("MapInArrow")[1]


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0])]])
def test_fewer_than_two_vectors_returns_no_neighbours(spark, rows):
    df = embeddings(spark, rows)
    assert find_neighbours(build_vector_index(df), df, 5).isEmpty()


@pytest.mark.parametrize("count", [0, 60])
def test_reloaded_index_returns_same_neighbours(spark, tmp_path, count):
    df = embeddings(
        spark, enumerate(np.random.default_rng(22).normal(size=(count, 4)).tolist())
    )
    original_index = build_vector_index(df)
    save_vector_index(original_index, str(tmp_path))
    before, after = (
        sorted(find_neighbours(index, df, 2, radius=20).collect())
        for index in (original_index, load_vector_index(spark, str(tmp_path)))
    )
    assert before == after and len(after) == 2 * count
