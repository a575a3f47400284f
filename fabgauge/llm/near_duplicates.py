"""Cluster near-duplicate documents using an inverted index over MinHash coordinates.

1. Every distinct shingle set is indexed under each (coordinate, value) pair of its signature.
2. Two signatures that collide in `min_collisions` coordinates must share one of their shortest
   posting lists. Only these lists, the document's prefix, are merged to generate candidates. Long
   lists are skipped and only probed for the candidates found (DivideSkip; Li, Lu and Lu, 2008).
3. Candidates with enough collisions are verified against their full shingle sets. Candidates already
   in the same component are skipped, so a cluster yields a spanning tree rather than all pairs.

Posting lists with the same minimum document id form a bucket (the `bundle` column) and are merged in
one task, so each document is shuffled to few tasks. A bucket too large for one task is hash
partitioned into blocks. Each block is self-joined first, which connects most of a large cluster.
Then every pair of blocks that could still add an edge is joined. A tile is one such unit of work: a
block or a pair of blocks. Buckets are never truncated.

Pages generated from the same template create oversized buckets without being similar enough to
match. An exact prefix filter on their rarest shingles removes them before any block is joined.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    lit,
    max_by,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from fabgauge.execution import broadcast_if_small, materialize
from fabgauge.llm.arrays import (
    sizes_to_offsets,
    from_list_array,
    concat_ranges,
    row_numbers,
    sorted_unique,
    to_list_array,
)
from fabgauge.llm.corpus import deduplicate_by_key, select_doc_texts
from fabgauge.llm.id_lists import keep_ids, exclude_ids
from fabgauge.llm.words import (
    WHITESPACE_TOKEN_PATTERN,
    mix64,
    compute_ngram_hashes,
    tokenize_words,
    chunk_text_batches,
)
from fabgauge.operators.components import find_component_roots
from fabgauge.operators.reduce import join_group_summary

# Document weight is shingle count plus a fixed overhead, so a block holds at most 512 documents.
MAX_BLOCK_WEIGHT = 2**19
_DOCUMENT_WEIGHT = 2**10
_SHINGLE_BATCH_SIZE = 512
_MAX_BROADCAST_SHINGLES = 2**20


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash settings for near-duplicate detection.

    A text's shingle set contains its distinct n-grams of `shingle_words` words, after ASCII
    lowercasing; a shorter text is a single shingle. Sets match if their Jaccard similarity is at
    least `threshold`. `miss_rate` bounds the false negative probability for a pair exactly at the
    threshold.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    coordinates: int = 128
    miss_rate: float = 1e-6

    def needed_collisions(self) -> int:
        """Return the highest collision count that can be required without exceeding `miss_rate`."""
        n, p = self.coordinates, self.threshold
        cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return max(1, sum(probability <= self.miss_rate for probability in cdf))

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the sorted shingle fingerprints of each text."""
        words = tokenize_words(pc.ascii_lower(texts), WHITESPACE_TOKEN_PATTERN)
        word_hashes = words.fingerprints()
        shingles = compute_ngram_hashes(word_hashes, self.shingle_words)[-1]
        for start, end in zip(words.bounds.tolist(), words.bounds[1:].tolist()):
            if end - start >= self.shingle_words:
                yield sorted_unique(shingles[start : end - self.shingle_words + 1])
            else:
                yield compute_ngram_hashes(word_hashes[start:end], max(end - start, 1))[
                    -1
                ]


def _compute_sketches(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each document's shingle count, set digest and one posting key per coordinate."""
    num_hashes = similarity.coordinates
    coordinates = np.arange(num_hashes, dtype=np.uint64)
    permutations = (mix64(coordinates + 1) | 1)[:, np.newaxis]
    for chunk in chunk_text_batches(batches):
        shingle_sets = list(similarity.shingle_sets(chunk["text"]))
        signatures = np.full((len(shingle_sets), num_hashes), np.iinfo(np.uint64).max)
        for signature, shingles in zip(signatures, shingle_sets):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                permuted = permutations * shingles[start : start + _SHINGLE_BATCH_SIZE]
                np.minimum(signature, permuted.min(axis=1), out=signature)
        keys = (signatures * np.uint64(num_hashes) + coordinates).view(np.int64)
        columns = {
            "doc_id": chunk["doc_id"],
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
            "keys": to_list_array(
                keys.ravel(), np.arange(len(shingle_sets) + 1) * num_hashes
            ),
        }
        yield pa.record_batch(columns)


def _with_shingle_sets(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator:
    for chunk in chunk_text_batches(batches):
        shingle_sets = list(similarity.shingle_sets(chunk["text"]))
        offsets = sizes_to_offsets([len(shingles) for shingles in shingle_sets])
        column = to_list_array(np.concatenate(shingle_sets).view(np.int64), offsets)
        yield chunk.drop_columns("text").append_column("shingles", column)


class _ShingleSets:
    """Per-document sets within a task, encoded for one-to-many intersection counts."""

    def __init__(self, column: pa.ChunkedArray):
        values, self.bounds = from_list_array(column.combine_chunks())
        distinct, self.items = np.unique(values, return_inverse=True)
        self.sizes = np.diff(self.bounds)
        self._rows = np.split(self.items, self.bounds[1:-1])
        self._marked = np.zeros(len(distinct), bool)

    def overlaps(self, row: int, others: np.ndarray) -> np.ndarray:
        self._marked[self._rows[row]] = True
        is_shared = self._marked[
            np.concatenate([self._rows[other] for other in others.tolist()])
        ]
        self._marked[self._rows[row]] = False
        return np.add.reduceat(
            is_shared, sizes_to_offsets(self.sizes[others])[:-1], dtype=np.int64
        )


def _iter_prefix_candidates(
    keys: _ShingleSets, min_collisions: int
) -> Iterator[np.ndarray]:
    """For each document, yield a mask of the earlier documents in its prefix's posting lists."""
    prefix_sizes = keys.sizes - min_collisions + 1
    prefix_keys = keys.items[concat_ranges(keys.bounds[:-1], prefix_sizes)]
    postings = row_numbers(prefix_sizes)[np.argsort(prefix_keys)]
    lengths = np.bincount(prefix_keys)
    starts = sizes_to_offsets(lengths)
    for row, prefix in enumerate(
        np.split(prefix_keys, sizes_to_offsets(prefix_sizes)[1:-1])
    ):
        is_candidate = np.zeros(len(prefix_sizes), bool)
        is_candidate[postings[concat_ranges(starts[prefix], lengths[prefix])]] = True
        yield is_candidate[:row]


def _find_tile_edges(
    min_collisions: int, threshold: Fraction, tile: pa.Table
) -> pa.Table:
    """Return verified edges that form a spanning forest over the tile's existing components."""
    keys = _ShingleSets(tile["keys"])
    shingles = _ShingleSets(tile["shingles"])
    component = tile["component"].to_numpy().copy()
    edges = []
    for row, is_candidate in enumerate(_iter_prefix_candidates(keys, min_collisions)):
        candidates = np.flatnonzero(is_candidate & (component[:row] != component[row]))
        if not len(candidates):
            continue
        collisions = keys.overlaps(row, candidates)
        candidates = candidates[
            np.argsort(-collisions)[: np.sum(collisions >= min_collisions)]
        ]
        # Verify the best candidate first: within a duplicate cluster, a match skips all the others.
        for to_verify in np.split(candidates, [1]):
            to_verify = to_verify[component[to_verify] != component[row]]
            if not len(to_verify):
                continue
            intersection = shingles.overlaps(row, to_verify)
            union = shingles.sizes[row] + shingles.sizes[to_verify] - intersection
            for other in to_verify[
                intersection * threshold.denominator >= union * threshold.numerator
            ]:
                if component[other] != component[row]:
                    component[component == component[other]] = component[row]
                    edges.append((row, other))
    endpoints = tile["doc_id"].to_numpy()[np.array(edges, np.intp).reshape(-1, 2)]
    return pa.table({"doc_id": endpoints[:, 0], "other_id": endpoints[:, 1]})


def _find_identical_sets(sketches: DataFrame) -> DataFrame:
    """Return documents with a duplicate shingle set, mapped to its smallest id as `original`."""
    digests = sketches.select("doc_id", "digest")
    originals = digests.groupBy("digest").agg(F.min("doc_id").alias("original"))
    return (
        join_group_summary(digests, originals, ["digest"])
        .filter("doc_id > original")
        .drop("digest")
    )


def _find_candidate_docs(sketches: DataFrame, min_collisions: int) -> DataFrame:
    """Return documents with enough shared `keys` (sorted rarest first) and their prefix `bundles`."""
    postings = sketches.select("doc_id", explode("keys").alias("key"))
    key_stats = postings.groupBy("key").agg(
        count("*").alias("size"), F.min("doc_id").alias("bundle")
    )
    return (
        join_group_summary(postings, key_stats.filter("size > 1"), ["key"])
        .groupBy("doc_id")
        .agg(sort_array(collect_list(struct("size", "key", "bundle"))).alias("lists"))
        .filter(F.size("lists") >= min_collisions)
        .selectExpr(
            "doc_id",
            "lists.key AS keys",
            f"array_distinct(slice(lists.bundle, 1, size(lists) - {min_collisions} + 1)) AS bundles",
        )
    )


def _with_block_counts(members: DataFrame, block_weight: int) -> DataFrame:
    """Drop singleton buckets and add the number of `blocks` each remaining bucket needs."""
    bucket_stats = members.groupBy("bundle").agg(
        count("*").alias("size"), ceil(F.sum("weight") / block_weight).alias("blocks")
    )
    return materialize(
        join_group_summary(
            members, bucket_stats.filter("size > 1").drop("size"), ["bundle"]
        )
    )


def _compute_rare_prefixes(
    docs: DataFrame, threshold: Fraction, max_doc_frequency: int
) -> DataFrame:
    """Compute each document's `is_distinctive` flag and the `bundles` of its rare prefix shingles.

    With shingles sorted by document frequency within `docs`, two matching sets must share a shingle
    in their prefixes (Bayardo, Ma and Srikant, 2007). A document is distinctive if its entire prefix
    is rare. A shingle unique to one document counts toward the prefix but yields no candidates.
    """
    postings = docs.select("doc_id", explode("shingles").alias("shingle"))
    rare_shingles = materialize(
        postings.groupBy("shingle")
        .agg(count("*").alias("size"), F.min("doc_id").alias("bundle"))
        .filter(col("size") <= max_doc_frequency)
        .groupBy(expr("if(size > 1, shingle, NULL) AS shingle"), "size", "bundle")
        .count()
    )
    shared_shingles = (
        postings.join(
            broadcast_if_small(
                rare_shingles.filter("size > 1"), _MAX_BROADCAST_SHINGLES
            ),
            "shingle",
        )
        .groupBy("doc_id")
        .agg(
            sort_array(collect_list(struct("size", "shingle", "bundle"))).alias(
                "shared"
            )
        )
    )
    size = F.size("shingles").cast("long")
    shared_buckets = coalesce("shared.bundle", array())
    prefix_length = size - ceil(size * threshold.numerator / threshold.denominator) + 1
    remaining_length = greatest(col("prefix") - zeroifnull("count"), lit(0)).cast("int")
    return (
        docs.select("doc_id", "weight", prefix_length.alias("prefix"))
        .join(
            rare_shingles.filter("size = 1").selectExpr("bundle AS doc_id", "count"),
            "doc_id",
            "left",
        )
        .join(shared_shingles, "doc_id", "left")
        .select(
            "doc_id",
            "weight",
            (F.size(shared_buckets) >= remaining_length).alias("is_distinctive"),
            array_distinct(F.slice(shared_buckets, 1, remaining_length)).alias(
                "bundles"
            ),
        )
    )


def _assign_buckets(
    candidates: DataFrame, threshold: Fraction, block_weight: int
) -> DataFrame:
    """Return one row per document and bucket where it may match, with the bucket's `blocks` count.

    Distinctive documents are removed from oversized buckets and rebucketed by their rare shingles.
    """
    candidates = candidates.withColumn("weight", F.size("shingles") + _DOCUMENT_WEIGHT)
    member_cols = ["doc_id", "weight", "bundle"]
    exploded = candidates.withColumn("bundle", explode("bundles"))
    members = _with_block_counts(exploded.select(member_cols), block_weight)
    skewed_ids = materialize(members.filter("blocks > 1").select("doc_id").distinct())
    if skewed_ids.isEmpty():
        return members
    max_block_docs = max(block_weight // _DOCUMENT_WEIGHT, 1)
    prefixes = materialize(
        _compute_rare_prefixes(
            keep_ids(candidates, skewed_ids), threshold, max_block_docs
        )
    )
    retained = members.join(
        prefixes.select("doc_id", "is_distinctive"), "doc_id", "left"
    )
    retained = retained.filter("blocks = 1 OR NOT is_distinctive")
    rebucketed = prefixes.withColumn("bundle", explode("bundles"))
    rebucketed = rebucketed.join(
        rebucketed.filter("is_distinctive").select("bundle"), "bundle", "left_semi"
    )
    rebucketed = rebucketed.withColumn("bundle", xxhash64("bundle"))
    return _with_block_counts(
        retained.select(member_cols).union(rebucketed.select(member_cols)), block_weight
    )


def _tiles_within_blocks(members: DataFrame) -> DataFrame:
    """Build one tile per block, partitioning oversized buckets twice so blocks overlap and connect."""
    return members.selectExpr(
        "*", "explode(sequence(1, least(blocks, 2))) AS deal"
    ).selectExpr(
        "doc_id",
        "doc_id AS component",
        "xxhash64(bundle, deal, pmod(xxhash64(doc_id, bundle, deal), blocks)) AS tile",
    )


def _build_cross_block_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Build one tile per block pair, skipping pairs within the bucket's largest component by weight."""
    component_weights = members.groupBy("bundle", "component").agg(
        F.sum("weight").alias("weight")
    )
    bucket_stats = component_weights.groupBy("bundle").agg(
        max_by("component", struct("weight", "component")).alias("core"),
        ceil(F.max("weight") / block_weight).alias("core_blocks"),
        ceil((F.sum("weight") - F.max("weight")) / block_weight).alias("outer_blocks"),
    )
    block_pairs = join_group_summary(
        members, bucket_stats.filter("outer_blocks > 0"), ["bundle"]
    ).selectExpr(
        "*",
        "if(component = core, outer_blocks + pmod(xxhash64(doc_id), core_blocks),"
        " pmod(xxhash64(doc_id), outer_blocks)) AS block",
        "explode(sequence(0, outer_blocks - 1 + if(component = core, 0, core_blocks))) AS other",
    )
    tile_expr = "xxhash64(bundle, least(block, other), greatest(block, other)) AS tile"
    return block_pairs.selectExpr("doc_id", "component", tile_expr)


def _with_component(rows: DataFrame, components: DataFrame, node_col: str) -> DataFrame:
    lookup = components.select(col("node").alias(node_col), "component")
    return rows.join(lookup, node_col, "left").withColumn(
        "component", coalesce("component", node_col)
    )


def _find_connected_components(
    candidates: DataFrame, similarity: SimilarityConfig, block_weight: int
) -> DataFrame:
    min_collisions = similarity.needed_collisions()
    threshold = Fraction(similarity.threshold).limit_denominator()

    def process_tile(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(min_collisions, threshold, tile)

    def find_edges(tiles: DataFrame) -> DataFrame:
        grouped = tiles.join(candidates.drop("bundles"), "doc_id").groupBy("tile")
        return materialize(
            grouped.applyInArrow(process_tile, "doc_id long, other_id long")
        )

    members = _assign_buckets(candidates, threshold, block_weight)
    edges = find_edges(_tiles_within_blocks(members))
    components = find_component_roots(edges, "doc_id", "other_id")
    skewed_members = members.filter("blocks > 1")
    if skewed_members.isEmpty():
        return components
    skewed_members = materialize(_with_component(skewed_members, components, "doc_id"))
    cross_block_edges = find_edges(
        _build_cross_block_tiles(skewed_members, block_weight)
    )
    if cross_block_edges.isEmpty():
        return components
    return find_component_roots(
        cross_block_edges.union(components), "doc_id", "other_id"
    )


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_weight: int = MAX_BLOCK_WEIGHT,
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    Null, empty and blank texts have no shingles and match nothing. Long texts are not truncated.
    Rows with a null `doc_id` are dropped, ids are deduplicated, and other columns are ignored.
    Empty input returns no rows. `block_weight` limits the work per task and does not affect the
    result.
    """
    texts = select_doc_texts(docs)
    schema = "doc_id long, n_shingles long, digest binary, keys array<long>"
    sketches = materialize(
        texts.mapInArrow(partial(_compute_sketches, similarity), schema)
    )
    non_empty = sketches.filter("n_shingles > 0")
    duplicates = materialize(_find_identical_sets(non_empty))
    candidates = materialize(
        _find_candidate_docs(
            exclude_ids(non_empty, duplicates), similarity.needed_collisions()
        )
    )
    schema = "doc_id long, keys array<long>, bundles array<long>, shingles array<long>"
    with_text = keep_ids(texts, candidates).join(candidates, "doc_id")
    candidates = materialize(
        with_text.mapInArrow(partial(_with_shingle_sets, similarity), schema)
    )
    originals = (
        sketches.select("doc_id", "n_shingles")
        .join(duplicates, "doc_id", "left")
        .withColumn("original", coalesce("original", "doc_id"))
    )
    components = _find_connected_components(candidates, similarity, block_weight)
    return _with_component(originals, components, "original").selectExpr(
        "doc_id", "n_shingles", "component AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each cluster, preserving all columns."""
    docs = deduplicate_by_key(docs, "doc_id", "text")
    clusters = group_near_duplicates(docs, similarity)
    return exclude_ids(
        docs, materialize(clusters.filter("doc_id > component_id").select("doc_id"))
    )
