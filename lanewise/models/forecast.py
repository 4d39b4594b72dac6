"""Forecasts of each route's daily median travel time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.analytics.trends import compute_daily_medians
from lanewise.functions.clock import is_weekend
from lanewise.functions.numbers import clamp
from lanewise.models.baselines import significant_drift
from lanewise.session import checkpoint_with_metrics

_RECENT_VALUES = 9
# Clip each day's log deviation to this limit so that faulty readings do not distort the weekend effect.
_MAX_DEVIATION = 0.25


def forecast_daily_duration(
    traffic: DataFrame,
    first_day: dt.date,
    horizon_days: int = 7,
    min_history_days: int = 14,
) -> DataFrame:
    """Forecast ``horizon_days`` from ``first_day`` for routes with at least ``min_history_days`` prior daily medians.

    The forecast is the route's typical daily duration, adjusted to its recent level if there is significant
    drift. The weekend effect is pooled across the network because a single route has too few weekends.
    ``actual_duration`` is the observed value, if any; data from ``first_day`` onward never leaks into a
    forecast. All medians here are taken over a route's daily values, not its individual readings.
    """
    start_date = F.lit(first_day.isoformat()).cast("date")
    is_history = F.col("date") < start_date
    daily, weekend_effect = _daily_levels(
        traffic.filter(F.col("date") < F.date_add(start_date, horizon_days)), is_history
    )

    seasonality = F.when(is_weekend(), weekend_effect).otherwise(0.0)
    adjusted_level = F.col("level") - seasonality
    route_stats = daily.groupBy("route_code").agg(
        F.count(adjusted_level).alias("values"),
        F.median(adjusted_level).alias("typical"),
        F.median(F.when(F.col("age") <= _RECENT_VALUES, adjusted_level)).alias(
            "recent"
        ),
        F.map_from_entries(
            F.collect_list(F.when(~is_history, F.struct("date", "median")))
        ).alias("actuals"),
    )
    horizon = F.sequence(start_date, F.date_add(start_date, horizon_days - 1))
    route_dates = route_stats.filter(F.col("values") >= min_history_days).withColumn(
        "date", F.explode(horizon)
    )
    return route_dates.select(
        "route_code",
        "date",
        F.exp(
            F.col("typical")
            + significant_drift(F.col("recent") - F.col("typical"))
            + seasonality
        ).alias("forecast_duration"),
        F.col("actuals")[F.col("date")].alias("actual_duration"),
    )


def _daily_levels(traffic: DataFrame, is_history: Column) -> tuple[DataFrame, float]:
    """Return the daily medians and the historical log-scale difference between weekends and weekdays.

    Days matching ``is_history`` also get a ``level`` (log median) and an ``age`` (1 for the route's latest such day).
    """
    route_window = Window.partitionBy("route_code")
    recency_window = route_window.orderBy(
        F.desc_nulls_last(F.when(is_history, F.col("date")))
    )
    levels = compute_daily_medians(traffic).withColumn(
        "level", F.when(is_history, F.log("median"))
    )
    deviation = F.col("level") - F.median("level").over(route_window)
    ranked = levels.withColumns(
        {"age": F.row_number().over(recency_window), "deviation": deviation}
    )
    clipped_deviation = clamp(F.col("deviation"), _MAX_DEVIATION)
    weekend_effect = F.avg(F.when(is_weekend(), clipped_deviation)) - F.avg(
        F.when(~is_weekend(), clipped_deviation)
    )
    return checkpoint_with_metrics(ranked, F.round(F.zeroifnull(weekend_effect), 6))
