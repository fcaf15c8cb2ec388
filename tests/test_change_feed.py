import random
from datetime import date
from itertools import groupby

import pytest

from tests.support import builders as make
from tests.support.builders import (
    OUTSIDE_POINT,
    BORDER_POINT,
    EAST_POINT,
    WEST_POINT,
    to_multiset,
    change,
    request,
)
from tests.support.geometry import covers
from wardmark.plans import change_feed
from wardmark.plans.history import build_membership_intervals


def test_only_latest_change_per_request_is_applied(spark, warehouse, town_index):
    unchanged_tags = [("other", "CD", "9"), ("other", "CD", "9"), (None, "CD", "9")]
    stale_tags = [(sr_number, "EBC", "7") for sr_number in ("moved", "deleted", "lost")]
    warehouse.membership().replace(make.tags(spark, [*unchanged_tags, *stale_tags]))
    change_rows = [
        *[change(2, "moved", EAST_POINT)] * 2,
        change(1, "moved", WEST_POINT),
        change(3, "deleted", WEST_POINT, op="D"),
        change(4, "lost"),
        change(5, "back", op="D"),
        change(6, "back", WEST_POINT, op="I"),
    ]
    for _ in range(2):
        table = change_feed.retag_changed_requests(
            warehouse, make.changes(spark, change_rows), town_index
        )
        assert to_multiset(table.read()) == to_multiset(
            [*unchanged_tags, ("moved", "CD", "102"), ("back", "CD", "101")]
        )


@pytest.mark.parametrize("ids_per_block", [1, 7, 10_000])
def test_membership_intervals_are_independent_of_block_size(
    spark, town_index, ids_per_block
):
    rng = random.Random(7)
    points = [WEST_POINT, WEST_POINT, BORDER_POINT, EAST_POINT, OUTSIDE_POINT]
    change_rows = [
        change(n, "busy", rng.choice(points), op=rng.choice("UUUUUD"))
        for n in range(0, 200, 2)
    ]

    expected = []
    for layer, geoid, rings in make.SAMPLE_DISTRICTS:
        runs = groupby(
            change_rows,
            lambda row: row["op"] != "D"
            and bool(covers(rings, row["lon"], row["lat"])),
        )
        starts = [(inside, next(run)) for inside, run in runs]
        ends = [*(row["changed_at"] for _, row in starts[1:]), None]
        expected += [
            ("busy", layer, geoid, first["change_id"], first["changed_at"], end)
            for (inside, first), end in zip(starts, ends)
            if inside
        ]
    changes_df = make.changes(spark, rng.sample(change_rows * 2, 2 * len(change_rows)))
    assert to_multiset(
        build_membership_intervals(changes_df, town_index, ids_per_block)
    ) == to_multiset(expected)


def test_daily_counts_are_rewritten_only_for_affected_days(spark, warehouse, cd_index):
    snapshot = [
        request("quiet", WEST_POINT, "2025-01-01"),
        request("deleted", WEST_POINT, "2025-01-02"),
        request("stays", WEST_POINT, "2025-01-03"),
        request("moved", WEST_POINT, "2025-01-03 08:00"),
    ]
    changes_df = make.changes(
        spark,
        [
            change(1, "deleted", op="D"),
            change(2, "moved", EAST_POINT, created="2025-01-04"),
        ],
    )
    change_feed.store_daily_counts(warehouse, make.requests(spark, snapshot), cd_index)

    # Omit the "quiet" request from the snapshot, so the unaffected day's count can only come from the stored table.
    for _ in range(2):
        change_feed.update_daily_counts(
            warehouse, make.requests(spark, snapshot[1:]), changes_df, cd_index
        )
        assert to_multiset(change_feed.read_daily_counts(warehouse)) == to_multiset(
            [
                (date(2025, 1, 1), "101", 1),
                (date(2025, 1, 3), "101", 1),
                (date(2025, 1, 4), "102", 1),
            ]
        )


def test_skips_stale_changes_and_applies_late_arriving_new_ones(
    spark, warehouse, town_index
):
    def apply_changes(*change_rows):
        return change_feed.retag_changed_requests(
            warehouse, make.changes(spark, change_rows), town_index
        ).read()

    initial_df = apply_changes(change(10, "a", WEST_POINT))
    assert (
        apply_changes(
            change(10, "a", WEST_POINT), change(2, "a", EAST_POINT)
        ).inputFiles()
        == initial_df.inputFiles()
    )
    assert to_multiset(
        apply_changes(change(2, "a", EAST_POINT), change(3, "late", EAST_POINT))
    ) == to_multiset([("a", "CD", "101"), ("late", "CD", "102")])
