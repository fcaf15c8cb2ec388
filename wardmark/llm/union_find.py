"""Distributed union-find (connected components) using only joins and aggregations.

Each round attaches every root to its smallest neighbouring root, then compresses paths by pointer jumping.
The number of roots at least halves every two rounds. No step requires a whole component to fit in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from wardmark.llm.intermediate import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

_ROWS_PER_TASK = 100_000


def union_find(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component. Roots themselves are omitted.

    ``edges`` must have two columns of the same type, without nulls.
    """
    edges, n_edges = materialize_with_count(_orient_edges_descending(edges))
    rounds = []
    while n_edges:
        # The edge count drops sharply each round, so scale the partition count down to avoid near-empty tasks.
        num_partitions = math.ceil(n_edges / _ROWS_PER_TASK)
        edges = edges.coalesce(num_partitions)
        parents = _compress_paths(
            edges.groupBy("node").agg(F.min("root").alias("root")), num_partitions
        )
        rounds.append((parents, num_partitions))
        contracted = with_root(
            with_root(edges, "node", parents).coalesce(num_partitions), "root", parents
        ).coalesce(num_partitions)
        edges, n_edges = materialize_with_count(
            _orient_edges_descending(contracted).distinct().coalesce(num_partitions)
        )

    forest = rounds.pop()[0] if rounds else edges
    for parents, num_partitions in reversed(rounds):
        forest = materialize(
            with_root(parents, "root", forest).union(forest).coalesce(num_partitions)
        )
    return forest


def with_root(
    df: DataFrame, node_col: str, forest: DataFrame, output_col: str | None = None
) -> DataFrame:
    """Look up the root of ``node_col`` in ``forest`` and write it to ``output_col`` (default: ``node_col``)."""
    joined_df = df.join(forest.toDF(node_col, "_root"), node_col, "left")
    return (
        joined_df.select(*df.columns, "_root")
        .withColumn(output_col or node_col, coalesce("_root", node_col))
        .drop("_root")
    )


def _orient_edges_descending(edges: DataFrame) -> DataFrame:
    return (
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    )


def _compress_paths(parents: DataFrame, num_partitions: int) -> DataFrame:
    parents = materialize(parents.coalesce(num_partitions))
    changed = True
    while changed:
        joined_df = parents.join(
            parents.toDF("root", "above"), "root", "left"
        ).coalesce(num_partitions)
        joined_df, metrics = materialize_with_metrics(joined_df, moved=count("above"))
        parents = joined_df.select("node", coalesce("above", "root").alias("root"))
        changed = metrics["moved"]
    return parents
