"""Exact anti join of two large tables that shuffles only the join keys.

A Bloom filter of the right side's keys is broadcast to the left side. Rows that it rejects have no match.
Its few false positives are identified by a key-only anti join and then joined back to the left side.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.types import NumericType

from wardmark import tuning
from wardmark.operators.skew import fits_in_single_task, lookup_join, spread_join
from wardmark.scratch import checkpoint

# Split-block Bloom filter with one row per block. Each key sets one bit in every word of its block.
_BLOOM_WORD_EXPRESSIONS = {
    f"_word_{n}": f"shiftleft(1L, int(shiftright(_hash, {6 * n}) & 63))"
    for n in range(8)
}
_KEYS_PER_BLOCK = 40
_BLOCK_BYTES = 128


def anti_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``left`` whose ``key`` is null or absent from ``right``, preserving duplicates.

    Both sides may be read several times and should be scans or checkpoints. The Bloom filter is capped at the
    broadcast limit. Full rows are shuffled only if ``left`` is small or narrow, or if the false positives also
    exceed that limit.
    """
    right_keys = right.select(key)
    # Equal values of different types hash differently, so the Bloom filter requires matching key types.
    if (
        fits_in_single_task(left)
        or left.schema[key].dataType != right_keys.schema[key].dataType
    ):
        return spread_join(left, right_keys.distinct(), [key], "left_anti")
    if _has_narrow_schema(left, key):
        return spread_join(
            left, right_keys.distinct().hint("merge"), [key], "left_anti"
        )

    probed = _with_bloom_filter_match(left, right_keys, key)
    false_positives = spread_join(
        probed.filter("_suspect").select(key),
        right_keys.distinct().hint("merge"),
        [key],
        "left_anti",
    )
    flagged = lookup_join(
        probed,
        false_positives.distinct().withColumn("_cleared", lit(True)),
        [key],
        "left",
    )
    return flagged.filter("NOT _suspect OR _cleared").drop("_suspect", "_cleared")


def _has_narrow_schema(df: DataFrame, key: str) -> bool:
    """Return whether ``df`` has only the key and at most one numeric column, so a key-only shuffle would save little."""
    non_key_fields = df.drop(key).schema
    return len(non_key_fields) <= 1 and all(
        isinstance(field.dataType, NumericType) for field in non_key_fields
    )


def _with_bloom_filter_match(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Add ``_suspect``, which is true for every row whose key is in ``keys`` and for a few false positives."""
    required_blocks = math.ceil(
        keys.agg(approx_count_distinct(key)).first()[0] / _KEYS_PER_BLOCK
    )
    num_blocks = max(
        1,
        min(
            required_blocks, tuning.BROADCAST_BYTES.get(df.sparkSession) // _BLOCK_BYTES
        ),
    )
    hash_columns = {
        "_block": pmod(F.hash(key), lit(num_blocks)),
        "_hash": xxhash64(key),
    }
    word_aggs = (
        expr(f"bit_or({mask}) AS {word}")
        for word, mask in _BLOOM_WORD_EXPRESSIONS.items()
    )
    bloom_filter = checkpoint(
        keys.withColumns(hash_columns).groupBy("_block").agg(*word_aggs)
    )

    all_bits_set = expr(
        " AND ".join(
            f"(coalesce({word}, 0L) & {mask}) != 0"
            for word, mask in _BLOOM_WORD_EXPRESSIONS.items()
        )
    )
    return (
        df.withColumns(hash_columns)
        .join(broadcast(bloom_filter), "_block", "left")
        .withColumn("_suspect", col(key).isNotNull() & all_bits_set)
        .drop(*hash_columns, *_BLOOM_WORD_EXPRESSIONS)
    )
