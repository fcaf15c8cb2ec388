"""Approximate distinct counts per district from stored HyperLogLog sketches, which can be merged across years."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
    xxhash64,
)

from wardmark.operators.membership import with_stored_districts
from wardmark.sources.schemas import DISTRICT_COLUMNS

# 2^14 HyperLogLog buckets: at most 16 kB per sketch, with a standard error below 1%.
_LOG2_BUCKETS = 14


def build_yearly_sketches(requests: DataFrame, tags: DataFrame) -> DataFrame:
    """Build ``requests`` and ``lots`` HLL sketches per stored district and creation year."""
    facts_df = requests.filter("created_date IS NOT NULL").selectExpr(
        "sr_number", "bbl", "year(created_date) AS year"
    )
    return (
        with_stored_districts(facts_df, tags)
        .groupBy(*DISTRICT_COLUMNS, "year")
        .agg(
            _build_hll_sketch("sr_number").alias("requests"),
            _build_hll_sketch("bbl").alias("lots"),
        )
    )


def estimate_distinct_counts(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct requests and lots per district, for each year and across all years (period ``all``)."""
    periods = explode(array(format_string("%04d", "year"), lit("all")))
    return (
        sketches_df.withColumn("period", periods)
        .groupBy(*DISTRICT_COLUMNS, "period")
        .agg(
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in ("requests", "lots")
            )
        )
    )


def _build_hll_sketch(column: str) -> Column:
    # Hash the values first, because hll_sketch_agg ignores empty strings.
    return hll_sketch_agg(
        when(col(column).isNotNull(), xxhash64(column)), _LOG2_BUCKETS
    )
