import math
from datetime import date

from tests.support import builders as make
from tests.support import duck
from tests.support.builders import AS_OF, WEST_POINT, at, to_multiset, request
from wardmark.plain_sql import with_shared_definitions
from wardmark.reports import dashboard, districts, queries, timelines


def test_registered_views_are_queryable_by_name(spark):
    requests_df = make.requests(
        spark, [request("a", {"lat": math.nan}, "2025-01-18 13:00")] * 2
    )
    tags_df = make.tags(
        spark, [("a", "CD", "101"), ("a", "CD", None), ("a", "PD", "9")]
    )
    for name in dashboard.VIEWS:
        dashboard.register_view(name, requests_df, tags_df, AS_OF)
    assert to_multiset(spark.sql("SELECT geoid, lat FROM district_requests_day")) == {
        ("101", None): 2,
        (None, None): 2,
    }
    assert to_multiset(spark.sql("SELECT expr1 FROM district_requests_recent")) == {
        ("a",): 4
    }
    assert to_multiset(spark.sql("SELECT * FROM district_counts_day")) == to_multiset(
        [("101", 2), (None, 2)]
    )


def test_rollup_counts_distinct_requests_at_each_level(spark, at_any_size):
    requests_df = make.requests(
        spark, [request("a", agency="ROADS"), *[request("a", closed=AS_OF)] * 3]
    )
    rollup = districts.district_rollup(
        requests_df, make.tags(spark, [("a", "CD", "101"), ("a", "CD", "102")])
    )
    assert to_multiset(
        rollup.select("depth", "agency", "requests", "closed_requests")
    ) == {
        (0, None, 1, 1): 1,
        (1, None, 1, 1): 1,
        (2, None, 1, 1): 2,
        (3, None, 1, 1): 2,
        (4, None, 1, 1): 2,
        (4, "ROADS", 1, 0): 2,
    }


def test_rollup_of_empty_input_returns_grand_total_row(spark):
    rollup = districts.district_rollup(make.requests(spark, []), make.tags(spark, []))
    assert rollup.collect() == [(0, None, None, None, None, 0, 0)]


def test_backlog_interval_is_start_inclusive_and_end_exclusive(spark, cd_index):
    rows = [
        request("exact", WEST_POINT, "2024-02-01", "2024-04-01"),
        request("never closed", WEST_POINT),
        request("never closed", None, "2024-02-01 00:00:01"),
        request("reversed", WEST_POINT, "2024-03-15", "2024-01-15"),
    ]
    backlog = timelines.open_backlog_by_month(
        make.requests(spark, rows), cd_index, date(2024, 1, 1), date(2024, 4, 1)
    )
    assert [row[2:] for row in sorted(backlog.filter("geoid = '101'").collect())] == [
        (0, None),
        (1, at("2024-02-01")),
        (2, at("2024-02-01")),
        (1, at("2024-02-01 00:00:01")),
    ]


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    query = """
        SELECT type, geoid, period, count(DISTINCT sr_number), count(DISTINCT bbl)
        FROM (SELECT *, unnest([strftime(created_date, '%Y'), 'all']) AS period FROM requests)
        JOIN sound_tags USING (sr_number)
        WHERE created_date IS NOT NULL GROUP BY ALL
    """
    exact = {
        row[:3]: row[3:]
        for row in duck.connect(data_dir).sql(with_shared_definitions(query)).fetchall()
    }
    estimated = {
        row[:3]: row[3:]
        for row in queries.approx_distinct_by_district(spark, data_dir).collect()
    }
    assert estimated.keys() == exact.keys()
    for key, counts in exact.items():
        assert all(
            abs(estimate - count) <= max(2, 0.05 * count)
            for estimate, count in zip(estimated[key], counts)
        )


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    query = """
        SELECT geoid, agency, list_sort(list(date_diff('second', created_date, closed_date) / 3600))
        FROM (SELECT DISTINCT geoid, agency, sr_number, created_date, closed_date FROM cd_requests)
        WHERE agency IS NOT NULL AND closed_date >= created_date GROUP BY ALL
    """
    exact = {
        row[:2]: row[2]
        for row in duck.connect(data_dir).sql(with_shared_definitions(query)).fetchall()
    }
    estimated = queries.approx_resolution_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.durations for row in estimated} == {
        key: len(hours) for key, hours in exact.items()
    }
    for geoid, agency, count, *estimates in estimated:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            low = math.floor((quantile - 0.005) * count)
            high = math.ceil((quantile + 0.005) * count)
            assert estimate in exact[geoid, agency][max(low, 1) - 1 : high]
