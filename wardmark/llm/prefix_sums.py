"""Distributed prefix sums (running totals) that avoid sorting an entire group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id

from wardmark.llm.intermediate import materialize


def with_prefix_sums(
    df: DataFrame, group: Column, order_by: Sequence[str], /, **values: Column
) -> DataFrame:
    """Add an exclusive prefix sum for each of ``values``: its sum over the preceding rows in the same ``group``.

    Rows are range-partitioned by ``group`` and ``order_by``. One subtotal per partition and group is enough to
    convert partition-local sums into global sums. The group and the values must not be null.
    """
    partitioned_df = df.withColumn("_group", group).repartitionByRange(
        "_group", *order_by
    )
    partitioned_df = materialize(
        partitioned_df.withColumn("_range", spark_partition_id())
    )

    def sum_preceding(
        value: Column | str, *, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum(value).over(window), lit(0))

    partition_keys = ["_group", "_range"]
    subtotals_df = partitioned_df.groupBy(*partition_keys).agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    offsets_df = subtotals_df.withColumns(
        {
            name: sum_preceding(name, partition_cols=["_group"], order_cols=["_range"])
            for name in values
        }
    )
    prefix_sums = {
        name: col(name)
        + sum_preceding(value, partition_cols=partition_keys, order_cols=order_by)
        for name, value in values.items()
    }
    return (
        partitioned_df.join(offsets_df, partition_keys)
        .withColumns(prefix_sums)
        .drop(*partition_keys)
    )
