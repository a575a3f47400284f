"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
Each step is a partial aggregate and a join, so a high-degree node's edges are never collected
in one task, and the number of iterations grows logarithmically with the longest chain.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, greatest, least

from fabgauge.execution import materialize
from fabgauge.operators.reduce import join_group_summary

TASK_LINKS = 250_000
MAX_LOCAL_EDGES = 2_000_000


def _contract_to_stars(edges: pa.Table) -> list[pa.RecordBatch]:
    """Rewrite edges so each node points directly to the smallest node in its local component."""
    nodes = pc.unique(
        pa.chunked_array(edges["node"].chunks + edges["parent"].chunks)
    ).sort()
    left, right = (pc.index_in(end, nodes).to_numpy() for end in edges.columns)
    root = np.arange(len(nodes))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        roots_differ = root[left] != root[right]
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
    non_roots = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.table(
        [nodes.take(non_roots), nodes.take(root[non_roots])], edges.schema
    ).to_batches(65_536)


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges locally, in bounded chunks, to reduce the iteration count."""
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        num_edges += batch.num_rows
        if num_edges >= MAX_LOCAL_EDGES:
            yield from _contract_to_stars(pa.Table.from_batches(buffer))
            buffer, num_edges = [], 0
    if num_edges:
        yield from _contract_to_stars(pa.Table.from_batches(buffer))


def _with_min_neighbor(edges: DataFrame, end: str) -> DataFrame:
    """Add `lowest`, the minimum of each edge's `end` node and that node's neighbors."""
    min_neighbors = edges.groupBy(col("node").alias(end)).agg(
        F.min("parent").alias("lowest")
    )
    return join_group_summary(edges, min_neighbors, [end], "left").withColumn(
        "lowest", coalesce("lowest", end)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    return (
        _with_min_neighbor(edges, "parent")
        .selectExpr("node", "lowest AS parent")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    node_expr = "if(parent = lowest, node, parent) AS node"
    return (
        _with_min_neighbor(edges, "node")
        .selectExpr(node_expr, "lowest AS parent")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one parent and every parent is a root."""
    endpoints = edges.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) AS (member, parents, leads)"
    )
    role_counts = endpoints.groupBy("member").agg(
        expr("sum(parents) + max(leads) AS load")
    )
    return role_counts.filter("load > 1").isEmpty()


def find_component_roots(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each non-root `node` with the smallest node reachable from it as `component`.

    `edges` is read twice, so materialize it if it is expensive to compute.
    """
    parent_edges = edges.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("node"),
        least(src_col, dst_col).alias("parent"),
    )
    # Larger partitions need fewer iterations, so coalesce to about `TASK_LINKS` edges each.
    num_partitions = parent_edges.count() // TASK_LINKS + 1
    while True:
        parent_edges = materialize(
            parent_edges.coalesce(num_partitions).mapInArrow(
                _contract_partition, parent_edges.schema
            )
        )
        if _is_star_forest(parent_edges):
            return parent_edges.withColumnRenamed("parent", "component")
        parent_edges = _small_star(_large_star(parent_edges))


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each `node` with its `component` (the smallest node in it) and `component_size`.

    Nodes that have only self-loops are omitted.
    """
    non_roots = find_component_roots(edges, src_col, dst_col)
    sizes = non_roots.groupBy("component").agg((count("*") + 1).alias("component_size"))
    roots = sizes.withColumn("node", col("component"))
    return join_group_summary(non_roots, sizes, ["component"]).unionByName(roots)
