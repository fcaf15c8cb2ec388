"""Exact row numbers and order statistics, computed without sorting a whole table or group in one task.

Rows are range-partitioned, so the partition sizes are enough to convert a rank within a partition
into a global rank. The range boundaries come from sampling, so the rows are checkpointed before
they are counted and read again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    desc,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from wardmark.scratch import checkpoint


def with_position(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Sort the rows and add ``position``, a 1-based row number with no gaps."""
    # The tie-breaker lets a long run of equal rows span several partitions.
    sorted_df = df.withColumn("_tie", spark_partition_id()).orderBy(*order_by, "_tie")
    indexed_df = checkpoint(
        sorted_df.withColumns(
            {"_part": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    # Collects one row per shuffle partition. Ids are consecutive within a partition.
    partition_stats = (
        indexed_df.groupBy("_part").agg(count("*"), F.min("_id")).collect()
    )
    offsets = [0] * (max((row[0] for row in partition_stats), default=0) + 1)
    next_position = 1
    for partition_id, row_count, first_id in sorted(partition_stats):
        offsets[partition_id] = next_position - first_id
        next_position += row_count
    offset = expr(f"array({', '.join(f'{value}L' for value in offsets)})[_part]")
    return indexed_df.select(*df.columns, (col("_id") + offset).alias("position"))


def compute_order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    /,
    **rank_fns: Callable[[Column], Column],
) -> DataFrame:
    """Compute each group's ``count``, ``mean`` and the values at the given ranks in ascending order.

    Each entry in ``rank_fns`` names an output column and maps the group's count to a 1-based rank.
    The keys and the value column must not contain nulls.
    """
    weight = col("weight")
    value_counts = df.groupBy(*keys, value_column).agg(count("*").alias("weight"))
    partitioned_df = checkpoint(
        value_counts.repartitionByRange(*keys, value_column).withColumn(
            "part", spark_partition_id()
        )
    )

    group_window = Window.partitionBy(*keys)
    partition_stats = (
        partitioned_df.groupBy(*keys, "part")
        .agg(
            F.sum(weight).alias("size"),
            F.sum(weight * col(value_column)).alias("total"),
        )
        .withColumn("count", F.sum("size").over(group_window))
        .withColumn("mean", F.sum("total").over(group_window) / col("count"))
        .withColumn(
            "before", F.sum("size").over(group_window.orderBy("part")) - col("size")
        )
    )
    local_ranks = {
        name: rank_fn(col("count")) - col("before")
        for name, rank_fn in rank_fns.items()
    }
    contains_target_rank = array_contains(
        array(*(rank.between(1, col("size")) for rank in local_ranks.values())), True
    )

    cumulative_weight = F.sum(weight).over(
        Window.partitionBy(*keys, "part").orderBy(value_column)
    )
    ranked_df = partitioned_df.join(
        partition_stats.filter(contains_target_rank), [*keys, "part"]
    ).withColumn("reached", cumulative_weight)
    first_rank = col("reached") - weight + 1
    last_rank = col("reached")
    return ranked_df.groupBy(*keys).agg(
        F.max("count").alias("count"),
        F.max("mean").alias("mean"),
        *(
            F.max(when(rank.between(first_rank, last_rank), col(value_column))).alias(
                name
            )
            for name, rank in local_ranks.items()
        ),
    )


def keep_latest(df: DataFrame, keys: Sequence[str], version_column: str) -> DataFrame:
    """Return all rows with the latest version for their key. Each map task shuffles only its own latest rows."""
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(desc(version_column)))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_column``.

    Spark applies the limit in every map task before the shuffle, so large groups stay cheap.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= n)
