import math

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, when

from fabgauge.llm.slicing import SlicedCodebook
from fabgauge.llm.vector_codes import (
    QuantizationConfig,
    decode_vector,
    encode_vectors,
    load_codebooks,
    save_codebooks,
    train_codebooks,
)
from tests.llm.corpora import with_conflicting_columns
from tests.llm.plain import product_quantize
from tests.support import assert_same_rows, create_df


def embeddings(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "vec_id long, embedding array<double>", rows).repartition(3)
    )


def assert_matches_brute_force(df, vectors, config):
    expected_codebooks, expected_codes = product_quantize(
        vectors, config.parts, config.entries, config.passes
    )
    codebooks = train_codebooks(df, config)
    assert np.array_equal(codebooks.entries, expected_codebooks)
    result = encode_vectors(df, codebooks)
    assert result.columns == [*df.drop("embedding").columns, "error"]
    expected = [
        (vec_id, *code_and_error) for vec_id, code_and_error in expected_codes.items()
    ]
    assert_same_rows(result.select("vec_id", "code", "error"), expected)


@pytest.mark.parametrize("count", [1, 16, 64, 65, 256])
@pytest.mark.parametrize("spread", [2, 1000, 10**8])
def test_range_and_nearest_neighbor_search_match_brute_force(count, spread):
    rng = np.random.default_rng(count)
    entries = rng.integers(-spread, spread, (count, 3))
    points = rng.integers(-4 * spread, 4 * spread, (500, 3))
    codebook = SlicedCodebook(entries)
    differences = points[:, np.newaxis] - entries
    radii = rng.integers(0, 4 * spread, len(points))
    bits = np.unpackbits(
        codebook.within(points, radii).view(np.uint8), axis=1, bitorder="little"
    )
    assert np.array_equal(
        bits[:, :count], abs(differences).max(axis=2) <= radii[:, np.newaxis]
    )
    nearest_indices, squared_distances = codebook.nearest(points)
    assert np.array_equal(nearest_indices, (differences**2).sum(axis=2).argmin(axis=1))
    assert np.array_equal(squared_distances, (differences**2).sum(axis=2).min(axis=1))


def test_initial_radius_yields_few_candidates():
    entries, points = np.random.default_rng(1).integers(0, 1000, (2, 256, 4))
    codebook = SlicedCodebook(entries)
    masks = codebook.within(points, np.full(len(points), codebook.initial_radius))
    assert 0.3 < np.bitwise_count(masks).sum(axis=1).mean() < 3


@pytest.mark.parametrize(
    "settings", [QuantizationConfig(4, 5, 3), QuantizationConfig(2, 70, 1)]
)
def test_codes_match_brute_force(spark, settings):
    points = np.random.default_rng(2).normal(size=(300, 8))
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist(), -20))
    assert_matches_brute_force(embeddings(spark, vectors.items()), vectors, settings)


def test_handles_invalid_rows_ties_and_variable_length_vectors(spark):
    valid_vectors = {
        1: [1.0, -1e-9, 0.5],
        2: [1.0, -1e-9, 0.5],
        3: [],
        4: [0.0, 0.0],
        5: [-2.0],
    }
    invalid_vectors = [None, [1.0, None], [math.nan] * 9, [-math.inf, 1.0]]
    rows = [
        *valid_vectors.items(),
        (5, [-2.0]),
        (5, None),
        (None, [9.0]),
        *enumerate(invalid_vectors, -9),
    ]
    padded_vectors = {
        vec_id: [*vector, 0, 0, 0, 0][:4] for vec_id, vector in valid_vectors.items()
    }
    assert_matches_brute_force(
        embeddings(spark, rows), padded_vectors, QuantizationConfig(parts=2, passes=2)
    )


def test_no_valid_vectors_yields_empty_codebooks_and_codes(spark):
    df = embeddings(spark, [(1, None)])
    codebooks = train_codebooks(df)
    assert codebooks.entries.size == 0 and encode_vectors(df, codebooks).isEmpty()


def test_loaded_codebooks_approximate_vectors_and_reject_oversized_input(
    spark, tmp_path
):
    rng = np.random.default_rng(3)
    points = (
        np.tile(rng.normal(size=(4, 6)), (600, 1)) + rng.normal(size=(2400, 6)) / 100
    )
    df = embeddings(spark, enumerate(points.tolist()))
    save_codebooks(
        spark, train_codebooks(df, QuantizationConfig(3, 4, 1)), f"{tmp_path}/books.npz"
    )
    codebooks = load_codebooks(spark, f"{tmp_path}/books.npz")
    code = when(col("vec_id") > 0, col("code"))
    decoded_df = encode_vectors(df, codebooks).select(
        "vec_id", decode_vector(code, codebooks)
    )
    decoded_null, *decoded = (vector for _, vector in sorted(decoded_df.collect()))
    assert decoded_null is None and np.allclose(decoded, points[1:], atol=0.06)
    for vector, error_message in (
        ([0.0] * 7, "at most 6 components"),
        ([1e30], "exceed 64 bits"),
    ):
        with pytest.raises(PySparkException, match=error_message):
            encode_vectors(embeddings(spark, [(1, vector)]), codebooks).collect()
