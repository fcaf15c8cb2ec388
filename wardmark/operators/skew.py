"""Skew-resistant joins, for when one join key holds a large share of the rows.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle. Most
joins here have an aggregate on one side, so their hot keys are detected and salted explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from wardmark import tuning
from wardmark.scratch import checkpoint, checkpoint_with_metrics, estimate_size_bytes

_SAMPLED_ROWS_PER_HOT_KEY = 100
_MAX_HOT_KEYS = 1000
# Salts are hashed to partitions, so one salt per partition would leave about a third of them without any.
_SALTS_PER_PARTITION = 4
_BYTES_PER_ROW = 32
_BYTES_PER_FIELD = 16


def spread_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Run a salted equi-join that distributes each hot key of ``left`` across all shuffle partitions.

    The result equals that of ``join_where`` for inner, left, semi and anti joins. Rows of ``right``
    that have a hot key are replicated to every partition, so reduce that side to a few rows per key
    first. ``left`` is read twice and should be a scan or a checkpoint.
    """
    key_hash = xxhash64(*on)
    hot_key_hashes = _find_hot_keys(left, key_hash)
    if not hot_key_hashes:
        return join_where(left, right, on, how, condition)

    is_hot_key = key_hash.isin(hot_key_hashes)
    num_salts = _SALTS_PER_PARTITION * tuning.get_shuffle_partitions(left.sparkSession)
    # Hashing the partition id spreads exact duplicates too. Unlike a random salt, it is stable across task retries.
    salt = pmod(F.hash(spark_partition_id(), *left.columns), lit(num_salts))
    max_salt = when(is_hot_key, num_salts - 1).otherwise(0)
    salted_left = left.withColumn("_salt", when(is_hot_key, salt).otherwise(0))
    replicated_right = right.withColumn("_salt", explode(sequence(lit(0), max_salt)))
    return join_where(
        salted_left, replicated_right, [*on, "_salt"], how, condition
    ).drop("_salt")


def many_to_many_join(
    left: DataFrame, right: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Run an inner or left join where both sides have duplicate keys, so either side may be skewed."""
    right = right.filter(col(join_key).isNotNull())
    right_hot_keys = _find_hot_keys(right, col(join_key))
    if not right_hot_keys:
        return spread_join(left, right, [join_key], how)

    is_hot_key = col(join_key).isNotNull() & col(join_key).isin(right_hot_keys)
    non_hot_df = spread_join(
        left.filter(~is_hot_key), right.filter(~is_hot_key), [join_key], how
    )
    return non_hot_df.unionByName(
        spread_join(right.filter(is_hot_key), left.filter(is_hot_key), [join_key])
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
    limit: tuning.ConfigThreshold | None = None,
) -> DataFrame:
    """Join to a flat lookup table, broadcasting it when it is small enough to avoid shuffling ``rows``.

    The lookup table is checkpointed and its size estimated. Above the broadcast threshold, this falls
    back to ``spread_join``. A lower ``limit`` also overrides Spark's automatic broadcast: above it
    neither side is broadcast, however small its compressed files are.
    """
    if fits_in_single_task(rows) and not limit:
        return join_where(rows, lookup, on, how, condition)
    lookup, metrics = checkpoint_with_metrics(
        lookup, size=F.sum(_estimate_row_bytes(lookup))
    )
    if (metrics["size"] or 0) <= min(
        threshold.get(rows.sparkSession)
        for threshold in (tuning.BROADCAST_BYTES, limit)
        if threshold
    ):
        return join_where(rows, broadcast(lookup), on, how, condition)
    return spread_join(
        rows, lookup.hint("merge") if limit else lookup, on, how, condition
    )


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], /, **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row. Uses a join because a window would process each group in one task."""
    rows = checkpoint(rows)
    group_totals = rows.groupBy(*keys).agg(
        *(agg_expr.alias(name) for name, agg_expr in aggregates.items())
    )
    return spread_join(rows, group_totals, keys)


def join_where(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    """Join on the ``on`` columns and an optional extra condition. The join keys appear once in the result."""
    if condition is None:
        return left.join(right, list(on), how)
    right_key_aliases = {key: f"_right_{key}" for key in on}
    key_conditions = [
        col(key) == col(right_key) for key, right_key in right_key_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_key_aliases), [*key_conditions, condition], how
    ).drop(*right_key_aliases.values())


def _find_hot_keys(rows: DataFrame, key: Column) -> list:
    """Return the most frequent hot values of ``key``. Sampling affects only partitioning, never the join result."""
    if rows.isStreaming or fits_in_single_task(rows):
        return []
    hot_key_threshold = tuning.HOT_KEY_ROWS.get(rows.sparkSession)
    sample_fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / hot_key_threshold)
    top_key_counts = (
        rows.sample(sample_fraction, seed=0)
        .groupBy(key.alias("key"))
        .count()
        .filter(col("count") >= hot_key_threshold * sample_fraction)
        .orderBy(desc("count"))
        .take(_MAX_HOT_KEYS)
    )
    return [row.key for row in top_key_counts]


def fits_in_single_task(rows: DataFrame) -> bool:
    """Return whether a single task could process all the rows, based on Spark's size estimate."""
    return not rows.isStreaming and estimate_size_bytes(
        rows
    ) < tuning.SMALL_INPUT_BYTES.get(rows.sparkSession)


def _estimate_row_bytes(rows: DataFrame) -> Column:
    string_columns = [name for name, dtype in rows.dtypes if dtype == "string"]
    fixed_bytes = _BYTES_PER_ROW + _BYTES_PER_FIELD * len(rows.columns)
    return octet_length(concat_ws("", *string_columns)) + fixed_bytes
