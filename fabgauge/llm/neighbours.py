"""Approximate nearest neighbour search by cosine similarity, using multi-index hashing.

The index is a DataFrame of size-bounded shards, each holding its vectors, binary codes and substring
tables. Queries are sent to the shards, so the index is never shuffled. For each query, a task
retrieves all codes within a Hamming radius (`fabgauge.llm.hamming`) and reranks those candidates
using the original vectors. The radius is calibrated by running sample queries by brute force and
choosing the smallest radius that reaches the target recall.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    desc,
    expr,
    inline,
    lit,
    max_by,
    pmod,
    row_number,
    struct,
    xxhash64,
    zeroifnull,
)

from fabgauge.execution import materialize, create_empty_df, spread
from fabgauge.llm.arrays import (
    slice_by_total_size,
    sizes_to_offsets,
    from_list_array,
    concat_ranges,
    row_sums,
    to_list_array,
)
from fabgauge.llm.corpus import deduplicate_by_key
from fabgauge.llm.hamming import CODE_BITS, MultiIndex, Quantizer
from fabgauge.llm.model_files import read_arrays, write_arrays
from fabgauge.llm.query_blocks import QueryBlocks, write_query_blocks

# Approximate limits, in scalar values, for the training sample and for each shard or query block.
SAMPLE_VALUES = 2**19
SHARD_VALUES = 2**22
CALIBRATION_QUERIES = 200
TARGET_RECALL = 0.97

_CANDIDATES_SCHEMA = "query_id long, vec_id long, score double, distance int"
_NEIGHBOURS_SCHEMA = "query_id long, rank int, vec_id long, score double, distance int"


@dataclass(frozen=True)
class VectorIndex:
    """An index of `size` vectors: its `shards` in shared storage and the fitted `quantizer`."""

    shards: DataFrame
    size: int
    quantizer: Quantizer | None
    shard_values: int

    def vectors(self) -> DataFrame:
        """Return one row per vector with `vec_id`, `embedding` and `code`."""
        return self.shards.select(inline(arrays_zip("vec_id", "embedding", "code")))


class _RaggedVectors:
    """Variable-length double-precision vectors, treated as zero-padded."""

    def __init__(self, embeddings: pa.Array):
        values, self.bounds = from_list_array(embeddings)
        self.values, self.sizes = values.astype(float), np.diff(self.bounds)
        self.lengths = np.sqrt(row_sums(self.values**2, self.bounds))
        self._common_size = (
            self.sizes[0] if np.all(self.sizes == self.sizes[0]) else None
        )

    def row(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    def directions(self, dimensions: int) -> np.ndarray:
        """Return the L2-normalized vectors, truncated or zero-padded to `dimensions`."""
        matrix = np.zeros((len(self.sizes), dimensions))
        clipped_sizes = np.minimum(self.sizes, dimensions)
        mask = np.arange(dimensions) < clipped_sizes[:, np.newaxis]
        matrix[mask] = self.values[concat_ranges(self.bounds[:-1], clipped_sizes)]
        return matrix / self.lengths[:, np.newaxis]

    def products(self, rows: np.ndarray, vector: np.ndarray) -> np.ndarray:
        """Compute dot products. Both branches sum identically, so equal vectors tie across shards."""
        shared_dims = np.minimum(self.sizes[rows], len(vector))
        if self._common_size == len(vector):
            terms = (
                self.values.reshape(-1, len(vector)).take(rows, axis=0) * vector
            ).ravel()
        else:
            terms = (
                self.values[concat_ranges(self.bounds[rows], shared_dims)]
                * vector[concat_ranges(0, shared_dims)]
            )
        return row_sums(terms, sizes_to_offsets(shared_dims))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep one row per id with a finite, nonzero norm. Rows containing any null are dropped."""
    rows = vectors.select(col("vec_id").cast("long"), "embedding")
    squared_norm = expr(
        "aggregate(embedding, 0D, (sum, x) -> sum + double(x) * double(x))"
    )
    is_valid = squared_norm.between(
        float(np.finfo(float).tiny), float(np.finfo(float).max)
    )
    return deduplicate_by_key(rows.filter(is_valid), "vec_id", "embedding")


def _with_codes(quantizer: Quantizer, rows: pa.Table) -> pa.Table:
    normalized = _RaggedVectors(rows["embedding"].combine_chunks()).directions(
        len(quantizer.centre)
    )
    return rows.append_column(
        "code", pa.array(quantizer.codes(normalized).view(np.int64))
    )


def _portions(batches: Iterator[pa.RecordBatch], max_values: int) -> Iterator[pa.Table]:
    buffer, num_values = [], 0
    for batch in batches:
        sizes = batch["embedding"].value_lengths().to_numpy()
        for rows in slice_by_total_size(sizes, max_values):
            if buffer and num_values + sizes[rows].sum() > max_values:
                yield pa.Table.from_batches(buffer)
                buffer, num_values = [], 0
            buffer.append(batch[rows])
            num_values += sizes[rows].sum()
    if buffer:
        yield pa.Table.from_batches(buffer)


def _build_shards(
    quantizer: Quantizer, shard_values: int, batches: Iterator[pa.RecordBatch]
) -> Iterator:
    for chunk in _portions(batches, shard_values):
        rows = _with_codes(quantizer, chunk.sort_by("vec_id"))
        columns = {name: rows[name].combine_chunks() for name in rows.column_names}
        columns["tables"] = MultiIndex(
            rows["code"].to_numpy().view(np.uint64)
        ).orders.ravel()
        yield pa.record_batch(
            {
                name: to_list_array(values, [0, len(values)])
                for name, values in columns.items()
            }
        )


def build_vector_index(
    vectors: DataFrame,
    sample_values: int = SAMPLE_VALUES,
    shard_values: int = SHARD_VALUES,
) -> VectorIndex:
    """Fit the quantizer on a bounded sample of (`vec_id`, `embedding`) and index all rows.

    Rows are dropped if the id is null, or if the vector is null, empty, all zeros, or contains a
    null or non-finite value. Vectors may differ in dimension: shorter ones are treated as
    zero-padded, and codes use the most common dimension. Ids are deduplicated and other columns
    are ignored. Searching an empty index returns no rows.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    dimension_counts = materialize(
        valid_vectors.groupBy(F.size("embedding").alias("dimensions")).count()
    )
    dimension_mode = max_by("dimensions", struct("count", "dimensions"))
    dimensions, num_vectors = dimension_counts.agg(
        dimension_mode, F.sum("count")
    ).first()
    if not num_vectors:
        return VectorIndex(valid_vectors, 0, None, shard_values)
    sample = _sample_rows(
        valid_vectors, num_vectors, max(sample_values // dimensions, 1)
    ).toArrow()["embedding"]
    quantizer = Quantizer.fit(
        _RaggedVectors(sample.combine_chunks()).directions(dimensions)
    )
    embedding_field = f"embedding array<{dict(valid_vectors.dtypes)['embedding']}>"
    schema = (
        f"vec_id array<long>, {embedding_field}, code array<long>, tables array<int>"
    )
    shards = spread(valid_vectors).mapInArrow(
        partial(_build_shards, quantizer, shard_values), schema
    )
    return VectorIndex(materialize(shards), num_vectors, quantizer, shard_values)


def save_vector_index(index: VectorIndex, path: str) -> None:
    """Write the index to a new directory for reuse by other applications."""
    # Rows are megabytes in size, so the Parquet writer must check its buffer size after every row.
    index.shards.write.option("parquet.page.size.row.check.min", 1).parquet(
        f"{path}/shards"
    )
    metadata = {"shape": np.array([index.size, index.shard_values])}
    quantizer_params = vars(index.quantizer) if index.quantizer else {}
    write_arrays(
        index.shards.sparkSession, f"{path}/quantizer.npz", metadata | quantizer_params
    )


def load_vector_index(spark: SparkSession, path: str) -> VectorIndex:
    """Load an index written by `save_vector_index`."""
    arrays = read_arrays(spark, f"{path}/quantizer.npz")
    num_vectors, shard_values = arrays.pop("shape").tolist()
    quantizer = Quantizer(**arrays) if arrays else None
    return VectorIndex(
        spark.read.parquet(f"{path}/shards"), num_vectors, quantizer, shard_values
    )


def _sample_rows(rows: DataFrame, num_rows: int, sample_size: int) -> DataFrame:
    """Take a deterministic hash-based sample, prefiltering so few rows reach a single task."""
    id_hash = xxhash64("vec_id")
    prefiltered = rows.filter(
        pmod(id_hash, lit(max(num_rows // (2 * sample_size + 64), 1))) == 0
    )
    return prefiltered.orderBy(id_hash, "vec_id").limit(sample_size)


def _highest(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the top `k` scores, breaking ties by lowest index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    candidates = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return candidates[np.argsort(-scores[candidates], kind="stable")[:k]]


class _ShardSearcher:
    """In-memory searcher for a single index shard."""

    def __init__(self, shard: pa.RecordBatch):
        self.ids, codes, orders = (
            from_list_array(shard[n])[0] for n in ("vec_id", "code", "tables")
        )
        self.codes = codes.view(np.uint64)
        self.vectors = _RaggedVectors(shard["embedding"].flatten())
        self.index = MultiIndex(self.codes, orders.reshape(-1, len(codes)))

    def search(self, block: pa.Table, k: int, radius: int) -> pa.RecordBatch:
        """Return the top `k` matches per query in `block`. The maximum radius runs a full scan."""
        query_vectors = _RaggedVectors(block["embedding"].combine_chunks())
        all_rows = np.arange(len(self.ids))
        ids = block["vec_id"].to_numpy()
        codes = block["code"].to_numpy().view(np.uint64)
        matches = []
        for query, code in enumerate(codes.tolist()):
            rows = self.index.within(code, radius) if radius < CODE_BITS else all_rows
            rows = rows[self.ids[rows] != ids[query]]
            cosines = self.vectors.products(rows, query_vectors.row(query))
            cosines /= self.vectors.lengths[rows] * query_vectors.lengths[query]
            top_k = _highest(cosines, k)
            matches.append((np.full(len(top_k), query), rows[top_k], cosines[top_k]))
        queries, rows, scores = map(np.concatenate, zip(*matches))
        distances = np.bitwise_count(codes[queries] ^ self.codes[rows]).astype(np.int32)
        columns = [ids[queries], self.ids[rows], scores, distances]
        return pa.record_batch(columns, ["query_id", "vec_id", "score", "distance"])


def _search_shards(
    blocks: QueryBlocks, k: int, radius: int, batches: Iterator
) -> Iterator:
    for shard in (
        _ShardSearcher(batch.slice(row, 1))
        for batch in batches
        for row in range(len(batch))
    ):
        yield from (shard.search(block, k, radius) for block in blocks)


def _search_index(
    index: VectorIndex, queries: DataFrame, k: int, radius: int
) -> DataFrame:
    """Return the top `k` matches within `radius` per query. `queries` must be materialized."""
    (num_values,) = queries.agg(zeroifnull(F.sum(F.size("embedding")))).first()
    num_blocks = num_values // index.shard_values + 1
    blocks = write_query_blocks(
        queries, num_blocks, partial(_with_codes, index.quantizer)
    )
    candidates = index.shards.mapInArrow(
        partial(_search_shards, blocks, k, radius), _CANDIDATES_SCHEMA
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = candidates.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "distance"
    )
    return ranked.filter(col("rank") <= k)


def measure_recall_by_radius(
    index: VectorIndex, k: int, num_queries: int = CALIBRATION_QUERIES
) -> np.ndarray:
    """Return recall@`k` for each Hamming radius.

    Ground truth comes from a brute-force search for a sample of `num_queries` indexed vectors.
    """
    queries = materialize(
        _sample_rows(index.vectors().drop("code"), index.size, num_queries)
    )
    counts = dict(
        _search_index(index, queries, k, CODE_BITS)
        .groupBy("distance")
        .count()
        .collect()
    )
    cumulative_counts = np.cumsum(
        [counts.get(distance, 0) for distance in range(CODE_BITS + 1)]
    )
    return (
        cumulative_counts / cumulative_counts[-1] if counts else np.ones(CODE_BITS + 1)
    )


def find_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    target_recall: float = TARGET_RECALL,
    radius: int | None = None,
) -> DataFrame:
    """Find `k` approximate nearest neighbours per query (`vec_id`, `embedding`), excluding its own id.

    Returns `query_id`, a one-based `rank`, `vec_id`, the double-precision cosine similarity as
    `score`, and the Hamming `distance` between codes. Ties go to the smaller id. Queries with fewer
    than `k` matches within the radius fall back to a full scan. Queries that are invalid for
    indexing return no rows.
    """
    if not index.size:
        return create_empty_df(queries.sparkSession, _NEIGHBOURS_SCHEMA)
    if radius is None:
        radius = int(np.searchsorted(measure_recall_by_radius(index, k), target_recall))
    valid_queries = materialize(_filter_valid_vectors(queries))
    matches = materialize(_search_index(index, valid_queries, k, radius))
    complete_ids = matches.filter(col("rank") == k).select("query_id")
    fallback_queries = materialize(
        valid_queries.join(complete_ids.toDF("vec_id"), "vec_id", "left_anti")
    )
    if fallback_queries.isEmpty():
        return matches
    return matches.join(complete_ids, "query_id", "left_semi").union(
        _search_index(index, fallback_queries, k, CODE_BITS)
    )
