"""Time series analysis of route travel times.

All window functions run over a route's daily or hourly aggregates rather than raw readings, so
window size is bounded by the date range and frequently polled routes do not cause skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.analytics.profiles import FREE_FLOW_QUANTILE
from lanewise.functions.clock import HOUR, hour_number, hour_of_day, moment_to_timestamp
from lanewise.operators.quantiles import exact_median, exact_quantiles
from lanewise.operators.rows import filter_valid_readings


def compute_hourly_means(traffic: DataFrame) -> DataFrame:
    """Return (route_code, hour, readings, duration) for each route and calendar hour with readings."""
    grouped = filter_valid_readings(traffic, "date", "time").groupBy(
        "route_code", hour_number().alias("hour")
    )
    return grouped.agg(
        F.count("*").alias("readings"), F.avg("duration").alias("duration")
    )


def compute_daily_medians(traffic: DataFrame) -> DataFrame:
    """Return (route_code, date, median) for each route and day with readings."""
    return exact_median(
        filter_valid_readings(traffic, "date"),
        ["route_code", "date"],
        "duration",
        "median",
    )


def compute_network_congestion_index(traffic: DataFrame) -> DataFrame:
    """Compute the hourly ratio of travel time to free-flow time, averaged across routes."""
    readings = filter_valid_readings(traffic, "date", "time")
    free_flow = exact_quantiles(
        readings, ["route_code"], "duration", {"free_flow": FREE_FLOW_QUANTILE}
    )
    route_hours = readings.groupBy("route_code", "date", hour_of_day()).agg(
        F.count("*").alias("readings"), F.avg("duration").alias("duration")
    )
    return (
        route_hours.join(free_flow.drop("readings"), "route_code")
        .groupBy("date", "hour_of_day")
        .agg(
            F.count("*").alias("routes"),
            F.sum("readings").alias("readings"),
            F.avg(F.col("duration") / F.col("free_flow")).alias("congestion_index"),
        )
    )


def compute_rolling_route_trend(traffic: DataFrame) -> DataFrame:
    """Compare the seven-day rolling mean travel time with that of the previous seven days, per route and day."""
    grouped = filter_valid_readings(traffic, "date").groupBy("route_code", "date")
    daily_totals = grouped.agg(
        F.sum("duration").alias("minutes"), F.count("*").alias("readings")
    )

    def rolling_mean(start_offset: int, end_offset: int) -> Column:
        window = (
            Window.partitionBy("route_code")
            .orderBy("day")
            .rangeBetween(start_offset, end_offset)
        )
        return F.sum("minutes").over(window) / F.sum("readings").over(window)

    means = daily_totals.withColumn("day", F.unix_date("date")).select(
        "route_code",
        "date",
        (F.col("minutes") / F.col("readings")).alias("day_avg"),
        rolling_mean(-6, 0).alias("week_avg"),
        rolling_mean(-13, -7).alias("previous_week_avg"),
    )
    return means.withColumn(
        "week_ratio", F.col("week_avg") / F.col("previous_week_avg")
    )


def build_hourly_route_series(traffic: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Return each route's hourly mean travel time, linearly interpolating gaps of up to ``max_gap_hours``."""
    route_window = Window.partitionBy("route_code").orderBy("hour")
    gap = F.lead("hour").over(route_window) - F.col("hour")
    spans = compute_hourly_means(traffic).withColumns(
        {
            "span": F.when(gap <= max_gap_hours, gap).otherwise(1),
            "next_duration": F.lead("duration").over(route_window),
        }
    )
    step, duration = F.col("step"), F.col("duration")
    interpolated = duration + (F.col("next_duration") - duration) * step / F.col("span")
    return spans.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.col("span") - 1))
    ).select(
        "route_code",
        moment_to_timestamp((F.col("hour") + step) * HOUR).alias("hour_start"),
        F.when(step == 0, F.col("readings")).otherwise(0).alias("readings"),
        F.when(step == 0, duration).otherwise(interpolated).alias("duration"),
    )


def detect_route_level_shifts(traffic: DataFrame, min_days: int = 7) -> DataFrame:
    """Find the change point that best splits each route's daily medians into two segments of at least ``min_days``."""
    route_window = Window.partitionBy("route_code").orderBy("date")
    preceding_window = route_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = route_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    half_minutes = (F.col("median") * 2).cast("long")
    splits = compute_daily_medians(traffic).withColumns(
        {
            "days": F.count("*").over(full_window),
            "total": F.sum(half_minutes).over(full_window),
            "days_before": F.count("*").over(preceding_window),
            "total_before": F.sum(half_minutes).over(preceding_window),
        }
    )
    days_before = F.col("days_before")
    total_before = F.col("total_before")
    days_after = F.col("days") - days_before
    total_after = F.col("total") - total_before
    score = F.struct(
        _variance_explained(total_before, days_before, total_after, days_after),
        -days_before,
    )
    shift = F.struct(
        F.col("days").cast("int").alias("days"),
        F.col("date").alias("shift_date"),
        (total_before / (2 * days_before)).alias("level_before"),
        (total_after / (2 * days_after)).alias("level_after"),
    )
    valid_splits = splits.filter((days_before >= min_days) & (days_after >= min_days))
    best_splits = (
        valid_splits.groupBy("route_code")
        .agg(F.max_by(shift, score).alias("shift"))
        .select("route_code", "shift.*")
    )
    return best_splits.withColumn(
        "shift_ratio", F.col("level_after") / F.col("level_before")
    )


def _variance_explained(
    sum_a: Column, count_a: Column, sum_b: Column, count_b: Column
) -> Column:
    """Score a split of integer values; the highest score minimizes the within-segment sum of squared deviations.

    The score is contrast^2 / (count_a * count_b), returned as a struct of its integer and fractional
    parts so that rounding cannot create or break a tie.
    """
    contrast = (sum_a * count_b - sum_b * count_a).cast("decimal(19,0)")
    numerator = contrast * contrast
    denominator = count_a * count_b
    remainder = numerator % denominator
    return F.struct(
        (numerator - remainder) / denominator, remainder.cast("double") / denominator
    )
