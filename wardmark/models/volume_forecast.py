"""Forecast daily request volume per district.

Individual districts are too noisy to estimate trend or weekly seasonality, so both are fitted on citywide
daily totals and the forecast is allocated by each district's recent share. Surge days, such as storms, are
excluded from all three estimates. The full history is used, with exponentially decaying daily weights.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    datediff,
    expr,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    log1p,
    pmod,
    sqrt,
    struct,
    try_divide,
    when,
)

from wardmark.functions.clock import timestamp_ntz_literal
from wardmark.models.evaluation import EvaluationResult, report_metrics
from wardmark.operators.spatial_join import PolygonIndex
from wardmark.reports.timelines import build_daily_series, count_requests_per_day
from wardmark.scratch import checkpoint, checkpoint_with_metrics
from wardmark.sinks.warehouse import Warehouse

MODEL_NAME = "district_volume"

# Lag used to measure growth, and half-width of the surge detection window, in weeks.
_TREND_WEEKS = 6
_MAX_DAILY_GROWTH = 0.02
_SURGE_FACTOR = 1.3
_SHARE_HALF_LIFE_DAYS = 56


def forecast_district_volume(
    warehouse: Warehouse,
    requests: DataFrame,
    index: PolygonIndex,
    start: datetime,
    horizon_days: int = 14,
    half_life_days: float = 21,
) -> EvaluationResult:
    """Forecast ``horizon_days`` days from ``start`` (a midnight), training only on rows created before it.

    ``half_life_days`` controls the weight decay for the citywide level and trend.
    The metrics compare total absolute error with a seasonal naive baseline that repeats the last training week.
    """
    day_offset = datediff("created_day", lit(start.date()))
    calendar_columns = {"day": day_offset, "weekday": pmod(day_offset, lit(7))}
    daily_counts = count_requests_per_day(
        requests.filter(col("created_date") < timestamp_ntz_literal(start)), index
    )
    history, history_stats = checkpoint_with_metrics(
        daily_counts.withColumns(calendar_columns), first=F.min("day")
    )
    eval_series = build_daily_series(
        requests,
        index,
        start - timedelta(weeks=1),
        start + timedelta(days=horizon_days),
    )
    eval_series = checkpoint(eval_series.withColumns(calendar_columns))
    actuals = eval_series.filter("day >= 0")
    baseline = eval_series.filter("day < 0").selectExpr(
        "geoid", "weekday", "requests AS repeated"
    )

    # One row per day of history, which bounds the size of the windows and broadcasts below.
    date_spine = history.sparkSession.range(
        min(history_stats["first"] or 0, -7), 0, 1, 1
    ).selectExpr("id AS day", "0L AS requests")
    daily_totals = (
        history.select("day", "requests")
        .union(date_spine)
        .groupBy("day")
        .agg(F.sum("requests").alias("total"))
    )
    weighted_totals = daily_totals.selectExpr(
        "*", "pmod(day, 7) AS weekday", f"pow(2, day / {half_life_days}) AS weight"
    )
    recency_weight = F.pow(2.0, col("day") / _SHARE_HALF_LIFE_DAYS)
    non_surge_days, city_stats = checkpoint_with_metrics(
        _get_non_surge_days(weighted_totals),
        requests=F.sum(recency_weight * col("total")),
    )
    levels = non_surge_days.groupBy("weekday", "growth").agg(
        expr("sum(weight * total) / sum(exp(ln(weight) + growth * day)) AS level")
    )
    shares = (
        history.join(broadcast(non_surge_days.select("day")), "day")
        .groupBy("geoid")
        .agg(
            try_divide(
                F.sum(recency_weight * col("requests")), lit(city_stats["requests"])
            ).alias("share")
        )
    )

    forecasts = checkpoint(
        actuals.join(broadcast(levels), "weekday")
        .join(shares, "geoid", "left")
        .join(baseline, ["geoid", "weekday"])
        .selectExpr(
            "geoid",
            "created_day AS forecast_day",
            "requests AS actual",
            "coalesce(share, 0) * level * exp(growth * day) AS forecast",
            "repeated",
        )
    )
    metrics = forecasts.selectExpr(
        "sum(actual) AS actual",
        "sum(abs(actual - forecast)) AS error",
        "sum(abs(actual - repeated)) AS last_week_error",
    )
    return report_metrics(warehouse, MODEL_NAME, forecasts.drop("repeated"), metrics)


def _get_non_surge_days(daily_totals: DataFrame) -> DataFrame:
    """Filter out surge days and add the daily ``growth`` rate, the clamped weighted median of all days' rates."""
    weekday_window = Window.partitionBy("weekday").orderBy("day")
    log_total = log1p("total")
    global_window = Window.partitionBy()
    slope = (log_total - lag(log_total, _TREND_WEEKS).over(weekday_window)) / (
        7 * _TREND_WEEKS
    )
    weight_sum = F.sum(when(isnotnull("slope"), col("weight")))
    upper_half_slope = when(
        2 * weight_sum.over(global_window.orderBy("slope"))
        >= weight_sum.over(global_window),
        col("slope"),
    )
    median_slope = coalesce(F.min("upper_half").over(global_window), lit(0.0))
    nearby_totals = collect_list(struct("day", "total")).over(
        weekday_window.rowsBetween(-_TREND_WEEKS, _TREND_WEEKS)
    )
    trend_adjusted_sql = (
        "transform(nearby, other -> other.total * exp(growth * (day - other.day)))"
    )
    rolling_median = expr(f"sort_array({trend_adjusted_sql})[size(nearby) div 2]")
    return (
        daily_totals.withColumns({"slope": slope, "nearby": nearby_totals})
        .withColumn("upper_half", upper_half_slope)
        .withColumn(
            "growth",
            least(
                greatest(median_slope, lit(-_MAX_DAILY_GROWTH)), lit(_MAX_DAILY_GROWTH)
            ),
        )
        .filter(
            col("total")
            <= _SURGE_FACTOR * rolling_median + 3 * sqrt(rolling_median + 1)
        )
        .select(*daily_totals.columns, "growth")
    )
