import pytest
from pyspark.sql.functions import count, lit, spark_partition_id

from tests.support import builders as make
from tests.support.builders import to_multiset
from wardmark import tuning
from wardmark.operators.skew import (
    lookup_join,
    many_to_many_join,
    spread_join,
    with_group_totals,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def left(spark):
    keys = ["hot"] * 30 + ["lonely"] * 10 + [None] * 10 + ["a", "b", "crowded"]
    return make.table(
        spark, "key string, n int", [(key, n % 7) for n, key in enumerate(keys)]
    )


@pytest.fixture
def right(spark):
    keys = ["hot", "hot", "a", "unused", None] + ["crowded"] * 20
    return make.table(
        spark, "key string, m int", [(key, m) for m, key in enumerate(keys)]
    )


@pytest.mark.parametrize("join", [spread_join, lookup_join])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(left, right, join, how):
    joined = join(left, right, ["key"], how)
    assert "_salt" in make.get_executed_plan(joined)
    assert to_multiset(joined) == to_multiset(left.join(right, "key", how))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_many_to_many_join_handles_skew_on_either_side(left, right, how):
    assert to_multiset(many_to_many_join(left, right, "key", how)) == to_multiset(
        left.join(right, "key", how)
    )


def test_lookup_within_threshold_is_broadcast(left, right, override):
    override(tuning.BROADCAST_BYTES.setting, 1 << 20)
    joined = lookup_join(left, right, ["key"])
    assert "BroadcastHashJoin" in make.get_executed_plan(
        joined
    ) and "_salt" not in make.get_executed_plan(joined)
    assert to_multiset(joined) == to_multiset(left.join(right, "key"))


def test_duplicate_rows_are_distributed_across_partitions(spark, uncoalesced):
    duplicates_df = spark.range(0, 6400, numPartitions=32).select(
        lit("hot").alias("key")
    )
    joined = spread_join(
        duplicates_df,
        make.table(spark, "key string", [("hot",)]).hint("merge"),
        ["key"],
    )
    assert max(to_multiset(joined.select(spark_partition_id())).values()) < 6400 / 3


def test_group_totals(left):
    totals = with_group_totals(left.dropna(), ["key"], rows=count("*")).select(
        "key", "rows"
    )
    assert to_multiset(totals) == {
        ("hot", 30): 30,
        ("lonely", 10): 10,
        ("a", 1): 1,
        ("b", 1): 1,
        ("crowded", 1): 1,
    }
