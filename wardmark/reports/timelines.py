"""Request time series per district, for a single layer."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count_distinct,
    dayofweek,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
)

from wardmark.functions.clock import day_bounds, explode_days, month_start
from wardmark.operators.filters import filter_created_between
from wardmark.operators.requests import project_points
from wardmark.operators.spatial_join import PolygonIndex
from wardmark.operators.tagging import build_membership_rows

BASELINE_WEEKS = 8
SPIKE_MIN_REQUESTS = 5
SPIKE_FACTOR = 3


def count_requests_per_day(requests: DataFrame, index: PolygonIndex) -> DataFrame:
    """Count distinct requests per ``created_day`` and ``geoid``, omitting days with no requests."""
    return (
        build_membership_rows(
            requests.filter("created_date IS NOT NULL"), index, "created_date"
        )
        .groupBy(col("created_date").cast("date").alias("created_day"), "geoid")
        .agg(count_distinct("sr_number").alias("requests"))
    )


def build_daily_series(
    requests: DataFrame, index: PolygonIndex, start: datetime, end: datetime
) -> DataFrame:
    """Zero-fill ``count_requests_per_day`` for every district and day in [``start``, ``end``), both at midnight."""
    last_day, _ = day_bounds(end, days_back=1)
    date_spine_df = index.districts().select(
        "geoid", explode_days(start.date(), last_day.date()).alias("created_day")
    )
    counts_df = count_requests_per_day(
        filter_created_between(requests, start, end), index
    )
    return date_spine_df.join(counts_df, ["geoid", "created_day"], "left").fillna(
        {"requests": 0}
    )


def district_daily_trend(
    requests: DataFrame, index: PolygonIndex, as_of: datetime, days: int = 366
) -> DataFrame:
    """Return each district's counts for the last ``days`` full days, with a rolling 7-day sum and a spike flag.

    ``usual`` is the baseline: the mean for the same weekday over the previous eight weeks.
    """
    history_start, report_start, end = (
        day_bounds(as_of, days_back)[0]
        for days_back in (days + 7 * BASELINE_WEEKS, days, 0)
    )
    rolling_week_window = (
        Window.partitionBy("geoid").orderBy("created_day").rowsBetween(-6, 0)
    )
    baseline_window = (
        Window.partitionBy("geoid", dayofweek("created_day"))
        .orderBy("created_day")
        .rowsBetween(-BASELINE_WEEKS, -1)
    )
    count = col("requests")
    return (
        build_daily_series(requests, index, history_start, end)
        .withColumn("last_7_days", F.sum(count).over(rolling_week_window))
        .withColumn("usual", avg(count).over(baseline_window))
        .withColumn(
            "spike",
            (count >= SPIKE_MIN_REQUESTS) & (count > SPIKE_FACTOR * col("usual")),
        )
        .filter(col("created_day") >= report_start.date())
    )


def open_backlog_by_month(
    requests: DataFrame, index: PolygonIndex, first_month: date, last_month: date
) -> DataFrame:
    """Count open requests per district at the start of each month, with the oldest one's creation time."""
    lifetimes_df = (
        index.tag(
            project_points(requests, "created_date", "closed_date"), keep_unmatched=True
        )
        .groupBy("sr_number", "geoid")
        .agg(F.min("created_date").alias("start"), F.max("closed_date").alias("end"))
        .withColumn("start", F.min("start").over(Window.partitionBy("sr_number")))
        .withColumn("end", F.max("end").over(Window.partitionBy("sr_number")))
        .filter("geoid IS NOT NULL AND start IS NOT NULL")
    )
    one_microsecond = expr("INTERVAL 1 MICROSECOND")
    one_month = expr("INTERVAL 1 MONTH")
    first_open = greatest(
        add_months(month_start(col("start") - one_microsecond), 1), lit(first_month)
    )
    last_open = least(month_start(col("end") - one_microsecond), lit(last_month))

    # Pre-aggregate requests that are open over the same month range before exploding it into months.
    backlog_df = (
        lifetimes_df.filter(first_open <= last_open)
        .groupBy("geoid", first_open.alias("first_open"), last_open.alias("last_open"))
        .agg(F.count("*").alias("requests"), F.min("start").alias("start"))
        .withColumn(
            "month_start", explode(sequence("first_open", "last_open", one_month))
        )
        .groupBy("geoid", "month_start")
        .agg(
            F.sum("requests").alias("open_requests"),
            F.min("start").alias("oldest_created"),
        )
    )
    months = explode(sequence(lit(first_month), lit(last_month), one_month)).alias(
        "month_start"
    )
    date_spine_df = index.districts().select("geoid", months)
    return date_spine_df.join(backlog_df, ["geoid", "month_start"], "left").fillna(
        {"open_requests": 0}
    )
