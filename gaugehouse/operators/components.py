"""Connected components by iterative graph contraction."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse.operators.joins import join_lookup
from gaugehouse.sources.scratch import materialize

EDGES_PER_TASK = 500_000


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to its root, the lowest-hash node in its partition-local component."""
    if edge_batches := list(batches):
        a, b, hash_a, hash_b = (
            column.to_numpy() for column in pa.Table.from_batches(edge_batches).columns
        )
        nodes, first_indices, endpoints = np.unique(
            np.r_[a, b], return_index=True, return_inverse=True
        )
        hashes = np.r_[hash_a, hash_b][first_indices]
        hash_order = np.argsort(hashes)
        nodes = nodes[hash_order]
        hashes = hashes[hash_order]
        endpoints = np.argsort(hash_order)[endpoints].reshape(2, -1)
        parent = np.arange(len(nodes))
        while (parent[endpoints[0]] != parent[endpoints[1]]).any():
            np.minimum.at(
                parent, parent[endpoints].max(axis=0), parent[endpoints].min(axis=0)
            )
            while (parent != parent[parent]).any():
                parent = parent[parent]
        yield pa.record_batch(
            {"node": nodes, "component": nodes[parent], "lot": hashes[parent]}
        )


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    label_lookup = labels.select(
        F.col("node").alias(column), F.col("component").alias("renamed")
    )
    joined = join_lookup(df, label_lookup, [column], "left")
    return joined.withColumn(column, F.coalesce("renamed", column)).drop("renamed")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.filter(F.col("a") != F.col("b")).distinct()


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in the edges (``a``, ``b``) with the root node of its ``component``.

    Each iteration contracts the components within partitions of about ``edges_per_task`` edges and
    continues with the remaining edges, until they fit in one partition. Range partitioning
    co-locates neighbors, which resolves most of a graph at once. Choosing roots by hash shrinks any
    graph by a constant factor, so even a long chain takes a logarithmic number of iterations.
    """
    root_mappings = []
    while True:
        edges = materialize(_normalize_edges(edges), "edges")
        num_partitions = -(-edges.count() // edges_per_task)
        partitioned = (
            edges.repartitionByRange(num_partitions, "a", "b")
            if num_partitions > 1
            else edges.coalesce(1)
        )
        hashes = (
            F.xxhash64(F.lit(len(root_mappings)), endpoint) for endpoint in ("a", "b")
        )
        local_roots = partitioned.select("a", "b", *hashes).mapInArrow(
            _find_local_roots, "node bigint, component bigint, lot bigint"
        )
        if num_partitions <= 1:
            break
        roots = local_roots.groupBy("node").agg(
            F.min_by("component", "lot").alias("component")
        )
        root_mappings.append(materialize(roots, "leaders"))
        edges = _relabel_nodes(
            _relabel_nodes(edges, "a", root_mappings[-1]), "b", root_mappings[-1]
        )
    labels = materialize(local_roots.drop("lot"), "leaders")
    while root_mappings:
        labels = materialize(
            _relabel_nodes(root_mappings.pop(), "component", labels), "components"
        )
    return labels
