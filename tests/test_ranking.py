import math
import random
from statistics import mean

import pytest
from pyspark.sql.functions import ceil

from tests.support import builders as make
from wardmark.operators.membership import sort_membership
from wardmark.operators.ranking import compute_order_statistics

pytestmark = pytest.mark.usefixtures("uncoalesced")


def test_global_row_numbers_follow_lexicographic_order_with_nulls_last(spark):
    rng = random.Random(2)
    rows = [("copy", "CD", "1")] * 200
    rows += [
        tuple(rng.choice(["10", "2", "B", "a", "a ", None]) for _ in range(3))
        for _ in range(400)
    ]
    expected = sorted(
        rows, key=lambda row: [(row[n] is None, row[n]) for n in (0, 2, 1)]
    )

    actual = sorted(sort_membership(make.tags(spark, rows).repartition(5)).collect())
    assert actual == [
        (position, *row) for position, row in enumerate(expected, start=1)
    ]


def test_order_statistics_of_groups_that_span_partitions(spark):
    rng = random.Random(3)
    groups = {
        "huge": [float(rng.randint(-200, 200)) for _ in range(1001)],
        "constant": [4.0] * 50,
        "pair": [2.0, 1.0],
        "single": [7.0],
    }
    df = make.table(
        spark,
        "name string, value double",
        [(name, v) for name in groups for v in groups[name]],
    )
    stats_df = compute_order_statistics(
        df, ["name"], "value", middle=lambda n: ceil(n / 2), last=lambda n: n
    )
    assert {row.name: row[1:] for row in stats_df.collect()} == {
        name: (
            len(values),
            pytest.approx(mean(values)),
            sorted(values)[math.ceil(len(values) / 2) - 1],
            max(values),
        )
        for name, values in groups.items()
    }
