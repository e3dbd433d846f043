"""Distributed connected components for graphs that do not fit on one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, count

from sparehouse.llm.arrays import rebatch_by_key
from sparehouse.llm.runtime import prepare_workers
from sparehouse.operators.joins import lookup
from sparehouse.plans.scratch import Materializer, materialize

# Each edge points from the larger node id to the smaller one.
EDGE_SCHEMA = "node long, root long"
MAX_IN_MEMORY_EDGES = 1_000_000


def connected_components(
    edges: DataFrame, materializer: Materializer = materialize
) -> DataFrame:
    """Map every non-root `node` to its `root`, the smallest node id in its component.

    Each iteration moves all edges one hop closer to the root, in a join whose skewed keys adaptive execution can split.
    It then repartitions the edges by their larger endpoint and merges components within each partition. This is the
    alternating large-star/small-star algorithm (Kiveris et al., 2014), whose iteration count is logarithmic in
    component size.
    """
    prepare_workers(edges.sparkSession)
    edges = materializer(_merge_within_partitions(edges))
    while not _is_star_forest(edges):
        next_roots = edges.groupBy("node").agg(F.min("root").alias("next_root"))
        updated_edges = lookup(edges, next_roots, {"node": "root"}).select(
            "node", coalesce("next_root", "root").alias("root")
        )
        edges = materializer(_merge_within_partitions(updated_edges))
    return edges


def build_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Find connected components in memory, returning an edge from each non-root node to its component's minimum."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left = node_indices[: len(src)]
    right = node_indices[len(src) :]
    roots = np.arange(len(nodes))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    is_leaf = roots != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[roots[is_leaf]]})


def _merge_within_partitions(edges: DataFrame) -> DataFrame:
    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "node", MAX_IN_MEMORY_EDGES):
            yield build_star_edges(batch["node"].to_numpy(), batch["root"].to_numpy())

    return (
        edges.repartition("node")
        .sortWithinPartitions("node")
        .mapInArrow(merge_partition, EDGE_SCHEMA)
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every leaf has exactly one root, and no root is also a leaf."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, is_leaf)")
    is_unconverged = bool_or("is_leaf") & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_unconverged.alias("is_unsettled"))
        .where("is_unsettled")
        .count()
        == 0
    )
