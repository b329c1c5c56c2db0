"""Connected components of a graph represented as an edge list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortwise.functions.columns import named_exprs
from cohortwise.functions.vectors import to_vector
from cohortwise.operators.joins import join_lookup
from cohortwise.storage import materialize

MAX_LINKS_PER_TASK = 2_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the ``(a, b)`` edges with its ``component``, identified by the lowest node id in it.

    Until the graph fits in one task, it is contracted by merging each node into its neighbour with the lowest hash.
    This shrinks even a long chain by a constant factor per step (Łącki, Mirrokni and Włodarczyk, 2018).
    """
    return _find_components(edges, depth=0)


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each node pair's sets in place. On entry and exit, ``roots`` maps each node to the lowest in its set."""
    while len(unmerged := np.flatnonzero(roots[left] != roots[right])):
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _find_components(edges: DataFrame, depth: int) -> DataFrame:
    edges = materialize(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    if edges.count() <= MAX_LINKS_PER_TASK:
        return materialize(
            edges.coalesce(1).mapInArrow(
                _find_local_components, "node BIGINT, component BIGINT"
            )
        )
    leaders = materialize(
        edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)")
        .groupBy("node")
        .agg(*named_exprs(leader=f"min_by(neighbour, xxhash64(neighbour, {depth}))"))
    )
    for endpoint in ("a", "b"):
        edges = (
            join_lookup(edges, leaders.toDF(endpoint, "leader"), [endpoint])
            .drop(endpoint)
            .withColumnRenamed("leader", endpoint)
        )
    merged = _find_components(edges, depth + 1).toDF("leader", "merged")
    grouped = join_lookup(leaders, merged, ["leader"], "left").selectExpr(
        "node", "coalesce(merged, leader) AS leader"
    )
    component_ids = materialize(
        grouped.groupBy("leader").agg(*named_exprs(component="min(node)"))
    )
    return materialize(
        join_lookup(grouped, component_ids, ["leader"]).select("node", "component")
    )


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        nodes, endpoints = np.unique(
            np.concatenate([to_vector(edges["a"]), to_vector(edges["b"])]),
            return_inverse=True,
        )
        roots = np.arange(len(nodes))
        union_sets(roots, *np.split(endpoints, 2))
        yield pa.record_batch({"node": nodes, "component": nodes[roots]})
