import math
import random

import pytest

from tests.support import builders as make
from tests.support.builders import (
    AS_OF,
    OUTSIDE_POINT,
    WEST_POINT,
    to_multiset,
    request,
)
from tests.support.geometry import offset
from wardmark import tuning
from wardmark.audits import coverage, reconciliation, request_quality, tag_quality


def ids(df):
    return sorted(row.sr_number for row in df.collect())


def test_null_id_in_tags_empties_only_the_not_in_query(spark, at_any_size):
    requests_df = make.requests(
        spark,
        [
            request("1", WEST_POINT),
            *[request("2", WEST_POINT)] * 3,
            request("3", {"lat": math.nan}),
        ],
    )
    tags_df = make.tags(spark, [("1", "CD", "101"), (None, "CD", "101")])
    assert ids(coverage.untagged_not_in(requests_df, tags_df)) == []
    assert ids(coverage.untagged_not_in(requests_df, tags_df.dropna())) == ["2"] * 3
    assert ids(coverage.unmatched_rows(requests_df, tags_df)) == ["2"] * 3


def test_null_type_tags_are_unmatched_even_if_request_has_valid_tag(spark, at_any_size):
    requests_df = make.requests(spark, [request("a", WEST_POINT)] * 2)
    tags_df = make.tags(spark, [("a", "CD", "101"), *[("a", None, "101")] * 3])
    assert ids(coverage.unmatched_rows(requests_df, tags_df)) == ["a"] * 6
    assert coverage.count_untagged(requests_df, tags_df).collect() == [(6,)]


def test_untagged_reasons_consider_all_rows_of_a_request(spark, town_index):
    rows = [
        request("no_point", {"lon": 984_250.0, "lat": 200_000.0}),
        request("outside", OUTSIDE_POINT),
        request("open", WEST_POINT),
        request("missed", WEST_POINT),
        request("missed", closed=AS_OF),
    ]
    tags_df = make.tags(spark, [("missed", "CD", None)])
    reasons_df = coverage.untagged_reasons(
        make.requests(spark, rows), tags_df, town_index
    )
    assert to_multiset(reasons_df) == to_multiset(
        (name, name, None) for name in ("no_point", "outside", "open", "missed")
    )


def test_reconciliation_and_freshness_handle_empty_input(spark):
    requests_df = make.requests(spark, [])
    tags_df = make.tags(spark, [])
    assert reconciliation.reconcile_day(requests_df, tags_df, AS_OF).collect() == [
        (None, 0, 0, 0)
    ]
    assert reconciliation.freshness_report(requests_df, tags_df, AS_OF).collect() == [
        (0, None, None)
    ]


def test_duplicate_keys_on_both_sides_are_counted_without_join_explosion(spark):
    range_df = spark.range(1_000_000)
    requests_df = range_df.selectExpr(
        "'a' AS sr_number", "timestamp_ntz'2025-01-18 13:00:00' AS created_date"
    )
    tags_df = range_df.selectExpr("'a' AS sr_number", "'CD' AS type", "'101' AS geoid")
    assert reconciliation.reconcile_day(requests_df, tags_df, AS_OF).collect() == [
        (10**12, 10**12, 1, 10**6)
    ]


def test_drift_is_audited_only_for_known_requests_with_tags(spark, town_index):
    requests_df = make.requests(
        spark,
        [request("a", WEST_POINT), request("blank"), request("untagged", WEST_POINT)],
    )
    tags_df = make.tags(
        spark, [("a", "CD", "101.0"), ("blank", "CD", "101"), ("unknown", "CD", "101")]
    )
    assert to_multiset(
        tag_quality.tag_drift_audit(requests_df, tags_df, town_index)
    ) == to_multiset(
        [
            ("a", "CD", "101.0", "stale"),
            ("a", "CD", "101", "missing"),
            ("blank", "CD", "101", "stale"),
        ]
    )


def test_misplaced_point_is_flagged_only_if_lot_has_enough_points(spark):
    metres_east = {"a": 0, "b": 20, "c": 40, "far": 1030}
    rows = [
        request(sr_number, offset(WEST_POINT, east_m), bbl="busy")
        for sr_number, east_m in metres_east.items()
    ]
    rows += [
        request("x", WEST_POINT, bbl="quiet"),
        request("y", OUTSIDE_POINT, bbl="quiet"),
    ] * 2
    [outlier] = request_quality.misplaced_points(make.requests(spark, rows)).collect()
    assert outlier[:3] == ("far", "busy", pytest.approx(1000))


def test_review_sample_has_exact_size_and_is_uniform_and_order_independent(spark):
    sizes = {"small": 3, **{str(number): 200 for number in range(20)}}
    rows = [
        (f"{rank:03d}", "CD", geoid)
        for geoid, size in sizes.items()
        for rank in range(size)
    ]
    sample = tag_quality.review_sample_by_district(make.tags(spark, rows)).collect()

    reordered_df = make.tags(
        spark, [*rows[::-1], *rows[:500], (None, "CD", "small")]
    ).repartition(3)
    assert to_multiset(
        tag_quality.review_sample_by_district(reordered_df)
    ) == to_multiset(sample)
    assert to_multiset(
        (row.geoid, row.draw_no, row.population) for row in sample
    ) == to_multiset(
        (geoid, draw + 1, size)
        for geoid, size in sizes.items()
        for draw in range(min(size, 20))
    )
    assert len({(row.geoid, row.sr_number) for row in sample}) == len(sample)
    quantiles = [
        (int(row.sr_number) + 0.5) / 200 for row in sample if row.population == 200
    ]
    assert sum(quantiles) / len(quantiles) == pytest.approx(
        0.5, abs=1 / math.sqrt(len(quantiles))
    )


def run_audit_on_wide_rows(audit, spark, spark_folder, override):
    """Run an audit on 2 MB of requests with only the even ids tagged. Return the result ids and shuffle bytes written."""
    override(tuning.SMALL_INPUT_BYTES.setting, 0)
    override("spark.sql.autoBroadcastJoinThreshold", -1)
    request_rows = [
        request(
            f"{n:03d}",
            WEST_POINT,
            caller_comments=random.Random(n).randbytes(5000).hex(),
        )
        for n in range(200)
    ]
    tag_rows = [
        *((f"{n:03d}", "CD", "101") for n in range(0, 200, 2)),
        ("000", None, "101"),
    ]
    existing_files = set(spark_folder.rglob("shuffle_*.data"))
    result_df = audit(make.requests(spark, request_rows), make.tags(spark, tag_rows))
    result_ids = ids(result_df)
    new_files = set(spark_folder.rglob("shuffle_*.data")) - existing_files
    return result_ids, sum(file.stat().st_size for file in new_files if file.exists())


def test_untagged_not_in_does_not_shuffle_full_rows(spark, spark_folder, override):
    result_ids, shuffle_bytes = run_audit_on_wide_rows(
        coverage.untagged_not_in, spark, spark_folder, override
    )
    assert result_ids == [f"{n:03d}" for n in range(1, 200, 2)]
    assert shuffle_bytes < 200_000


@pytest.mark.parametrize("place", [["lat"], ["lat", "lon"]], ids=["narrow", "wide"])
@pytest.mark.parametrize("broadcast_bytes", [0, 1024, 1 << 20])
def test_untagged_requests_are_exact_at_any_broadcast_threshold(
    spark, override, broadcast_bytes, place
):
    override(tuning.SMALL_INPUT_BYTES.setting, 0)
    override(tuning.BROADCAST_BYTES.setting, broadcast_bytes)
    requests_df = make.requests(
        spark,
        [
            request(sr_number, WEST_POINT)
            for sr_number in [*map(str, range(2000)), None] * 2
        ],
    )
    tags_df = make.tags(
        spark,
        [(sr_number, "CD", "101") for sr_number in [*map(str, range(1000)), None] * 2],
    )
    untagged_df = coverage.untagged_requests(
        requests_df.select("sr_number", *place), tags_df
    )
    assert to_multiset(untagged_df) == to_multiset(
        (sr_number, *map(WEST_POINT.get, place))
        for sr_number in [*map(str, range(1000, 2000)), None] * 2
    )


def test_unmatched_rows_shuffles_only_requests_with_null_type_tags(
    spark, spark_folder, override
):
    result_ids, shuffle_bytes = run_audit_on_wide_rows(
        coverage.unmatched_rows, spark, spark_folder, override
    )
    assert result_ids == ["000", *(f"{n:03d}" for n in range(1, 200, 2))]
    assert shuffle_bytes < 200_000
