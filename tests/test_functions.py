import math
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col

from tests.support import builders as make
from tests.support.builders import AS_OF, at, request
from wardmark.functions import clock, text
from wardmark.functions.projection import PROJECTED_SYSTEMS, STATE_PLANE, LambertConic
from wardmark.operators import filters
from wardmark.sources.dataset import Dataset

# The worked example in Snyder's manual, on the Clarke 1866 ellipsoid.
TEXTBOOK_CONIC = LambertConic(
    6_378_206.4, 294.9786982, parallels=(33, 45), origin_lat=23, origin_lon=-96
)


def evaluate(spark, function, data_type, values):
    df = make.table(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(function(col("value"))).collect()]


@pytest.mark.parametrize(
    ("projection", "projected", "degrees"),
    [
        (TEXTBOOK_CONIC, (1_894_410.898, 1_564_649.478), (-75, 35)),
        (
            PROJECTED_SYSTEMS[STATE_PLANE],
            (1_018_884.097, 212_546.598),
            (-73.875, 40.75),
        ),
        (PROJECTED_SYSTEMS[STATE_PLANE], (984_250, 0), (-74, 40 + 10 / 60)),
    ],
)
def test_inverse_projection(spark, projection, projected, degrees):
    [[vertex]] = evaluate(
        spark,
        projection.ring_to_degrees,
        "array<struct<x: double, y: double>>",
        [[projected]],
    )
    assert tuple(vertex) == pytest.approx(degrees, abs=1e-8)


def test_numeric_ids_are_cast_to_integer_strings(spark):
    assert evaluate(spark, text.geoid_checked, "double", [101.0, -0.0, 1e10]) == [
        "101",
        "0",
        "10000000000",
    ]
    assert evaluate(spark, text.geoid_truncated, "double", [101.9, -1.9]) == [
        "101",
        "-1",
    ]


@pytest.mark.parametrize(
    ("function", "value"),
    [
        (text.geoid_checked, 1.5),
        (text.geoid_checked, math.nan),
        (text.geoid_truncated, math.nan),
        (text.geoid_truncated, None),
    ],
)
def test_invalid_ids_raise(spark, function, value):
    with pytest.raises(Exception, match="District id"):
        evaluate(spark, function, "double", [value])


def test_strip_text_removes_leading_and_trailing_whitespace(spark):
    values = ["\t a b\N{NO-BREAK SPACE}\n", " ", None]
    assert evaluate(spark, text.strip_text, "string", values) == ["a b", "", None]


def test_calendar_bounds():
    assert clock.month_bounds(2024, 12) == (datetime(2024, 12, 1), datetime(2025, 1, 1))
    assert clock.month_bounds(2024, 2) == (datetime(2024, 2, 1), datetime(2024, 3, 1))
    assert clock.day_bounds(at("2024-03-01 09:30"), 2) == (
        datetime(2024, 2, 28),
        datetime(2024, 2, 29),
    )


def test_format_period_does_not_zero_pad(spark):
    assert evaluate(
        spark, clock.format_period, "timestamp_ntz", [at("2024-03-31 23:59"), None]
    ) == ["2024-3", None]


def test_hours_between_uses_wall_clock_time_across_dst_gap(spark):
    def hours_since_midnight(timestamp):
        return clock.hours_between(
            clock.timestamp_ntz_literal(at("2024-03-10")), timestamp
        )

    timestamps = [at("2024-03-10 02:30"), at("2024-03-10 04:00")]
    assert evaluate(spark, hours_since_midnight, "timestamp_ntz", timestamps) == [
        2.5,
        4,
    ]


def test_time_buckets_have_equal_width_before_and_after_epoch(spark):
    def hour_bucket(timestamp):
        return clock.time_bucket(clock.epoch_micros(timestamp), timedelta(hours=1))

    timestamps = [
        at("1969-12-31 23:59:59.999999"),
        at("1970-01-01"),
        at("1970-01-01 01:00"),
    ]
    assert evaluate(spark, hour_bucket, "timestamp_ntz", timestamps) == [-1, 0, 1]


@pytest.mark.parametrize(
    ("window", "kept", "dropped"),
    [
        (
            lambda df: filters.closed_since(df, AS_OF),
            ["2024-10-22 12:00:01", "2030-01-01"],
            ["2024-10-22 12:00"],
        ),
        (
            lambda df: filters.closed_in_month(df, 2024, 2),
            ["2024-02-01", "2024-02-29 23:59:59"],
            ["2024-01-15", "2024-03-01"],
        ),
        (
            lambda df: filters.created_on_day(df, AS_OF),
            ["2025-01-18 00:00:01", "2025-01-18 23:59:59"],
            ["2025-01-18", "2025-01-19"],
        ),
        (
            lambda df: filters.created_recently(df, AS_OF),
            ["2025-01-18 12:00:01", "2025-01-20 12:00"],
            ["2025-01-18 12:00", "2025-01-20 12:00:01"],
        ),
    ],
    ids=["closed_since", "closed_in_month", "created_on_day", "created_recently"],
)
def test_time_filters_have_exact_bounds_and_are_pushed_down(
    spark, data_dir, window, kept, dropped
):
    requests_df = make.requests(
        spark,
        [request(time, created=time, closed=time) for time in [*kept, *dropped, None]],
    )
    assert sorted(row.sr_number for row in window(requests_df).collect()) == kept
    assert (
        "GreaterThan"
        in make.get_executed_plan(window(Dataset(spark, data_dir).requests)).partition(
            "PushedFilters"
        )[2]
    )
