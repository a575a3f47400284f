"""Compress embeddings to one byte per subvector with product quantization (Jegou et al., 2011).

Components are quantized to an integer grid, so sums are exact and results do not depend on
partitioning or task retries. Codebooks are trained on all vectors with Lloyd's algorithm. In each
iteration, a task finds the nearest centroids with `fabgauge.llm.slicing` and emits one partial sum
per centroid component. Only these sums are shuffled, regardless of cluster size.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, forall, size, struct, when

from fabgauge.execution import materialize, spread
from fabgauge.llm.arrays import (
    from_binary_array,
    from_list_array,
    to_binary_array,
    to_list_array,
)
from fabgauge.llm.corpus import (
    limit_arrow_batch_size,
    deduplicate_by_key,
    flatten_row_struct,
)
from fabgauge.llm.model_files import read_arrays, write_arrays
from fabgauge.llm.slicing import SlicedCodebook

_VECTOR_BATCH_SIZE = 2048


@dataclass(frozen=True)
class QuantizationConfig:
    """Settings for `parts` codebooks of `entries` centroids, quantizing x as floor(scale * x)."""

    parts: int = 8
    entries: int = 16
    passes: int = 6
    scale: int = 4096

    def __post_init__(self) -> None:
        if not 1 <= self.entries <= 256 or min(self.parts, self.scale) < 1:
            raise ValueError(
                "a codebook has 1 to 256 entries, and parts and scale start at 1"
            )


def _quantize_to_grid(
    embeddings: pa.Array, num_subspaces: int, sub_dim: int, scale: int
) -> np.ndarray:
    """Quantize vectors to integers of shape (rows, num_subspaces, sub_dim), zero-padding short ones."""
    values, offsets = from_list_array(embeddings)
    scaled = np.floor(values.astype(float) * scale)
    lengths = np.diff(offsets)
    if lengths.max(initial=0) > num_subspaces * sub_dim:
        raise ValueError(
            f"the codebooks are for vectors of at most {num_subspaces * sub_dim} components"
        )
    if np.abs(scaled).max(initial=0) > math.sqrt(2**60 / (num_subspaces * sub_dim)):
        raise ValueError(
            f"at scale {scale}, squared distances exceed 64 bits; use a smaller one"
        )
    quantized = np.zeros((len(lengths), num_subspaces * sub_dim), np.int64)
    quantized[np.arange(num_subspaces * sub_dim) < lengths[:, np.newaxis]] = scaled
    return quantized.reshape(len(lengths), num_subspaces, sub_dim)


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids (`entries`), indexed by subspace, centroid and component, and their `scale`."""

    entries: np.ndarray
    scale: int

    def assign(
        self, embeddings: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (quantized vectors, nearest centroid per subspace, squared errors)."""
        num_subspaces, _, sub_dim = self.entries.shape
        codebooks = list(map(SlicedCodebook, self.entries))
        for start in range(0, len(embeddings), _VECTOR_BATCH_SIZE):
            quantized = _quantize_to_grid(
                embeddings.slice(start, _VECTOR_BATCH_SIZE),
                num_subspaces,
                sub_dim,
                self.scale,
            )
            nearest = (
                codebook.nearest(quantized[:, subspace])
                for subspace, codebook in enumerate(codebooks)
            )
            assignments, squared_distances = zip(*nearest)
            yield quantized, np.column_stack(assignments), sum(squared_distances)

    def sha256(self) -> str:
        """Return a digest of all centroids, to identify the codebooks that produced a set of codes."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.flat)).encode()
        ).hexdigest()


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    limit_arrow_batch_size(vectors.sparkSession)
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    return spread(deduplicate_by_key(vectors.filter(is_finite), "vec_id", "embedding"))


def _compute_cluster_sums(
    codebooks: Codebooks, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's partial sum and count for each component of each non-empty cluster."""
    num_subspaces, num_centroids, sub_dim = codebooks.entries.shape
    totals = np.zeros((num_subspaces * num_centroids, sub_dim), np.int64)
    counts = np.zeros(num_subspaces * num_centroids, int)
    for batch in batches:
        for quantized, assignments, _ in codebooks.assign(batch["embedding"]):
            cluster_ids = (
                assignments + np.arange(num_subspaces) * num_centroids
            ).ravel()
            counts += np.bincount(cluster_ids, minlength=len(counts))
            for component, values in enumerate(quantized.reshape(-1, sub_dim).T):
                np.add.at(totals[:, component], cluster_ids, values)
    flat_idx = np.flatnonzero(counts.repeat(sub_dim))
    columns = {
        "cell": flat_idx,
        "total": totals.flat[flat_idx],
        "count": counts[flat_idx // sub_dim],
    }
    yield pa.record_batch(columns)


def _update_centroids(codebooks: Codebooks, vectors: DataFrame) -> Codebooks:
    cluster_sums = (
        vectors.mapInArrow(
            partial(_compute_cluster_sums, codebooks),
            "cell long, total long, count long",
        )
        .groupBy("cell")
        .sum("total", "count")
    )
    flat_idx, totals, counts = (
        column.to_numpy() for column in cluster_sums.toArrow().columns
    )
    centroids = codebooks.entries.copy()
    centroids.flat[flat_idx] = totals // counts
    return replace(codebooks, entries=centroids)


def train_codebooks(
    vectors: DataFrame, config: QuantizationConfig = QuantizationConfig()
) -> Codebooks:
    """Train one codebook per subspace on all rows of (`vec_id`, `embedding`).

    Centroids are initialized from the vectors with the smallest IDs, so there are never more
    centroids than vectors. Each iteration moves a centroid to the floored mean of its assigned
    subvectors; centroids of empty clusters are unchanged. Rows with a null ID, a null vector, or a
    null or non-finite component are dropped, and the rest are deduplicated by ID. Vectors of any
    length, including empty ones, are zero-padded to a common length that splits into equal
    subvectors. Other columns are ignored. Empty input returns empty codebooks.
    """
    valid_vectors = materialize(
        _filter_valid_vectors(vectors.select("vec_id", "embedding"))
    )
    (max_dim,) = valid_vectors.agg(F.max(size("embedding"))).first()
    sub_dim = math.ceil((max_dim or 1) / config.parts)
    seeds = valid_vectors.orderBy("vec_id").limit(config.entries).toArrow()["embedding"]
    initial_centroids = _quantize_to_grid(
        seeds.combine_chunks(), config.parts, sub_dim, config.scale
    )
    codebooks = Codebooks(initial_centroids.swapaxes(0, 1), config.scale)
    for _ in range(config.passes if len(seeds) else 0):
        codebooks = _update_centroids(codebooks, valid_vectors.select("embedding"))
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Replace `embedding` with its `code` (one byte per subvector) and squared `error` in grid units.

    Ties go to the centroid with the lower index. Rows are filtered and deduplicated as in
    `train_codebooks`. Other columns are preserved, but existing `code` or `error` columns are
    overwritten. Empty input returns an empty DataFrame. A vector that exceeds the codebooks'
    dimension raises an error instead of being truncated.
    """

    @arrow_udf("code binary, error long")
    def encode_udf(embeddings: pa.Array) -> pa.Array:
        _, assignments, errors = map(np.concatenate, zip(*codebooks.assign(embeddings)))
        codes = to_binary_array(
            assignments.astype(np.uint8),
            np.arange(len(assignments) + 1) * assignments.shape[1],
        )
        return pa.StructArray.from_arrays([codes, pa.array(errors)], ["code", "error"])

    encoded = _filter_valid_vectors(vectors).select(
        struct("*").alias("row"), encode_udf("embedding").alias("coded")
    )
    return flatten_row_struct(encoded.select("row", "coded.*"), "code", "error").drop(
        "embedding"
    )


def decode_vector(code: Column, codebooks: Codebooks) -> Column:
    """Reconstruct a vector from its code using grid cell centres. A null code returns null."""
    num_subspaces, _, sub_dim = codebooks.entries.shape

    @arrow_udf("array<float>")
    def decode_udf(codes: pa.Array) -> pa.Array:
        assignments = from_binary_array(codes.fill_null(bytes(num_subspaces)))[
            0
        ].reshape(-1, num_subspaces)
        values = (
            codebooks.entries[np.arange(num_subspaces), assignments] + 0.5
        ) / codebooks.scale
        offsets = np.arange(len(codes) + 1) * num_subspaces * sub_dim
        return to_list_array(values.astype(np.float32).ravel(), offsets)

    return when(code.isNotNull(), decode_udf(code))


def save_codebooks(spark: SparkSession, codebooks: Codebooks, path: str) -> None:
    """Save codebooks. Keep them alongside their codes, which cannot be decoded without them."""
    write_arrays(spark, path, vars(codebooks))


def load_codebooks(spark: SparkSession, path: str) -> Codebooks:
    """Load codebooks written by `save_codebooks`."""
    arrays = read_arrays(spark, path)
    return Codebooks(arrays["entries"], int(arrays["scale"]))
