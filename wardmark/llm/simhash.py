"""SimHash fingerprints of sliding word windows, computed with 64-bit bitwise operations.

Each fingerprint bit is the majority vote of that bit across the window's word hashes. A bit-sliced adder network
counts all 64 positions in parallel: each column is a bit plane holding one binary digit of the 64 counts. Windows
with the same start share the network, so larger windows reuse the partial counts of smaller ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    posexplode,
    sequence,
    transform,
    xxhash64,
)

# Sizes are odd to avoid ties. A larger adder network would exceed the JVM's method size limit for compilation.
WINDOW_SIZES = [1, 3, 5, 7, 11, 15, 23, 31]


def compute_window_fingerprints(
    df: DataFrame, sizes: Sequence[int], stride: int = 1
) -> DataFrame:
    """Explode ``words`` into windows, adding ``start``, ``size`` and ``fingerprint``. ``sizes`` must be ascending."""
    passthrough_cols = [*df.columns, "_hashes", "start"]
    adder_df = df.withColumn(
        "_hashes", transform("words", lambda word: xxhash64(word))
    ).withColumn("start", explode(sequence(lit(0), F.size("_hashes"), lit(stride))))
    bit_planes: list[str] = []
    for prev_size, size in zip([0, *sizes], sizes):
        vote_exprs = {
            f"_vote{i}": f"coalesce(get(_hashes, start + {i}), 0L)"
            for i in range(prev_size, size)
        }
        adder_df, bit_planes = _add_bit_counts(
            _with_columns(adder_df, vote_exprs),
            bit_planes,
            list(vote_exprs),
            f"_sum{size}_",
        )
        adder_df = _with_columns(
            adder_df,
            {f"_majority{size}": _count_at_least_expr(bit_planes, size // 2 + 1)},
        )

    exploded_df = adder_df.select(
        *passthrough_cols, posexplode(array(*(f"_majority{size}" for size in sizes)))
    )
    windows_df = exploded_df.withColumn("size", lit(list(sizes))[col("pos")]).filter(
        "start + size <= size(_hashes)"
    )
    return windows_df.select(
        *df.columns, "start", "size", col("col").alias("fingerprint")
    )


def _with_columns(df: DataFrame, exprs: dict[str, str]) -> DataFrame:
    return df.selectExpr("*", *(f"{expr} AS {name}" for name, expr in exprs.items()))


def _add_bit_counts(
    df: DataFrame, bit_planes: list[str], addends: list[str], prefix: str
) -> tuple[DataFrame, list[str]]:
    """Add the one-bit ``addends`` to the counts stored in ``bit_planes``, ordered least significant first."""
    col_names = (f"{prefix}{i}" for i in count())
    sum_planes: list[str] = []
    while operands := addends + bit_planes[len(sum_planes) : len(sum_planes) + 1]:
        addends = []
        while len(operands) > 1:
            a, b, c = [*operands, None][:3]
            sum_col = next(col_names)
            carry_col = next(col_names)
            if c:
                adder_exprs = {
                    sum_col: f"{a} ^ {b} ^ {c}",
                    carry_col: f"({a} & {b}) | ({c} & ({a} | {b}))",
                }
            else:
                adder_exprs = {sum_col: f"{a} ^ {b}", carry_col: f"{a} & {b}"}
            df = _with_columns(df, adder_exprs)
            operands = [*operands[3:], sum_col]
            addends.append(carry_col)
        sum_planes.append(operands[0])
    return df, sum_planes


def _count_at_least_expr(bit_planes: list[str], threshold: int) -> str:
    """Build a SQL expression for the bitmask of positions whose count is at least ``threshold``."""
    expr = "-1L"
    for bit, plane in enumerate(bit_planes):
        expr = f"({plane} {'&' if threshold >> bit & 1 else '|'} {expr})"
    return expr
