"""Resolve chains of "replaced by" links to their terminal nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, least, lit, struct, when

from sparehouse.operators.joins import lookup
from sparehouse.plans.scratch import materialize


def resolve_link_chains(links: DataFrame, node: str, target: str) -> DataFrame:
    """Set each node's `target` to the terminal node of its chain, or to the minimum node of any cycle it reaches.

    `links` has one row per node with an outgoing link; a target without a row is terminal. Each pointer
    jump doubles the path length, so a chain of a million links takes twenty jumps.
    """
    paths = links.withColumns({"_lowest": col(node), "_done": lit(False)})
    while True:
        paths = materialize(
            _pointer_jump(_pointer_jump(paths, node, target), node, target), "links"
        )
        if paths.where("NOT _done").isEmpty():
            return paths.drop("_lowest", "_done")


def _pointer_jump(paths: DataFrame, node: str, target: str) -> DataFrame:
    """Extend each unresolved path with the path that starts at its current target.

    `_lowest` is the minimum node visited before the target. If both paths have the same minimum, that
    node has been visited twice, so it is the minimum node of a cycle.
    """
    next_paths = paths.select(node, struct(target, "_lowest", "_done").alias("_next"))
    next_path = col("_next")
    at_end = col("_done") | next_path.isNull()
    in_cycle = ~next_path["_done"] & (next_path["_lowest"] == col("_lowest"))
    updates = {
        target: when(at_end, col(target))
        .when(in_cycle, col("_lowest"))
        .otherwise(next_path[target]),
        "_lowest": least("_lowest", next_path["_lowest"]),
        "_done": at_end | in_cycle | next_path["_done"],
    }
    return lookup(paths, next_paths, {node: target}).withColumns(updates).drop("_next")
