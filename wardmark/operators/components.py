"""Connected components by randomised contraction.

Each node merges into the neighbour with the smallest hash, which shrinks any graph, including long chains,
by a constant factor per iteration (Bögeholz, Brand and Todor, "In-database connected component
analysis", ICDE 2020). Once the edge count is small enough, the remaining graph is labelled in a single task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    min_by,
    when,
    xxhash64,
)

from wardmark import tuning
from wardmark.operators.skew import spread_join, with_group_totals
from wardmark.scratch import checkpoint, checkpoint_with_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component`` (the component's minimum node) and that component's ``size``.

    ``edges`` must have two columns of the same scalar type. Nodes with only self-loops are omitted.
    """
    max_single_task_edges = tuning.SINGLE_TASK_EDGES.get(edges.sparkSession)
    edges, num_edges = checkpoint_with_count(_canonicalize_edges(edges))
    leader_mappings = []
    while num_edges > max_single_task_edges:
        leaders = checkpoint(_choose_leaders(edges, seed=len(leader_mappings)))
        leader_mappings.append(leaders)
        edges, num_edges = checkpoint_with_count(_contract_edges(edges, leaders))

    schema = edges.selectExpr("a AS node", "a AS component", "0L AS size").schema
    labels = checkpoint(edges.coalesce(1).mapInArrow(_label_in_memory, schema))
    if not leader_mappings:
        return labels
    for leaders in reversed(leader_mappings):
        propagated = spread_join(
            leaders, labels.withColumnRenamed("node", "leader"), ["leader"], "left"
        )
        labels = propagated.select(
            "node", coalesce("component", "leader").alias("component")
        )
    labels_with_stats = with_group_totals(
        labels, ["component"], least=F.min("node"), size=count("*")
    )
    return labels_with_stats.select("node", col("least").alias("component"), "size")


def with_component(
    nodes: DataFrame, node_col: str, edges: DataFrame, component_col: str, size_col: str
) -> DataFrame:
    """Add each node's component as ``component_col`` and its size as ``size_col``. Isolated nodes are singletons."""
    labelled = nodes.join(
        connected_components(edges).toDF(node_col, component_col, size_col),
        node_col,
        "left",
    )
    return labelled.withColumns(
        {
            component_col: coalesce(component_col, node_col),
            size_col: coalesce(size_col, lit(1)),
        }
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the ``leader`` it merges into, which is either itself or one of its neighbours."""
    neighbours = edges.union(edges.select("b", "a")).toDF("node", "neighbour")
    min_hash_neighbours = neighbours.groupBy("node").agg(
        min_by("neighbour", xxhash64("neighbour", lit(seed))).alias("neighbour"),
        count("*").alias("degree"),
    )
    neighbour_has_lower_hash = xxhash64("neighbour", lit(seed)) < xxhash64(
        "node", lit(seed)
    )
    # Groups are usually linked as a star around their minimum node. Merging leaves contracts it in one iteration.
    is_leaf = expr("degree = 1 AND neighbour < node")
    leader = when(neighbour_has_lower_hash | is_leaf, col("neighbour")).otherwise(
        col("node")
    )
    return min_hash_neighbours.select("node", leader.alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    partially_relabelled = checkpoint(
        spread_join(edges, leaders.toDF("a", "new_a"), ["a"]).select("new_a", "b")
    )
    return _canonicalize_edges(
        spread_join(partially_relabelled, leaders.toDF("b", "new_b"), ["b"]).select(
            "new_a", "new_b"
        )
    )


def _label_in_memory(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label components with vectorized union-find: attach higher roots to lower ones, then compress paths."""
    batches = list(batches)
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    nodes = pc.unique(pa.chunked_array(edges["a"].chunks + edges["b"].chunks)).sort()
    a, b = (pc.index_in(edges[endpoint], nodes).to_numpy() for endpoint in "ab")

    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    yield pa.record_batch(
        {"node": nodes, "component": nodes.take(root), "size": np.bincount(root)[root]}
    )
