"""Route travel time profiles: period rollups, hourly patterns and reliability."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanewise.functions.clock import hour_of_day, iso_weekday, explode_periods
from lanewise.operators.quantiles import exact_quantiles
from lanewise.operators.routes import get_unique_route_names
from lanewise.operators.rows import filter_valid_readings, union_all
from lanewise.operators.summaries import HOURLY

FREE_FLOW_QUANTILE = 0.1


def compute_route_period_rollup(traffic: DataFrame) -> DataFrame:
    """Aggregate travel times by week, by month and overall, per route and for the whole network.

    Rows with a null date are included only in the overall totals.
    """
    route_days = HOURLY.totals(traffic, "route_code", "date").withColumn(
        "scope", F.lit("route")
    )
    network_days = HOURLY.regroup(route_days, "date").withColumn(
        "scope", F.lit("network")
    )
    periods = union_all([route_days, network_days]).select(
        "*", explode_periods("date", "week", "month", "all")
    )
    valid_periods = periods.filter(
        F.col("date").isNotNull() | (F.col("grain") == "all")
    )
    return valid_periods.groupBy("grain", "scope", "period_start", "route_code").agg(
        F.count("date").cast("int").alias("days_observed"),
        F.sum("total_records").alias("total_records"),
        F.try_divide(F.sum("duration_sum"), F.sum("duration_count")).alias(
            "avg_duration"
        ),
        F.min("min_duration").alias("min_duration"),
        F.max("max_duration").alias("max_duration"),
    )


def compute_weekday_hour_profile(traffic: DataFrame) -> DataFrame:
    """Compute each route's mean travel time and speed in km/h by weekday and hour."""
    has_distance = F.col("distance") > 0
    total_km = F.sum(F.when(has_distance, F.col("distance"))).cast("double")
    total_minutes = F.sum(F.when(has_distance, F.col("duration")))
    grouped = filter_valid_readings(traffic, "date", "time").groupBy(
        "route_code", iso_weekday().alias("weekday"), hour_of_day()
    )
    return grouped.agg(
        F.count("*").alias("readings"),
        F.avg("duration").alias("avg_duration"),
        (60 * total_km / total_minutes).alias("speed_kmh"),
    )


def find_route_peak_hours(traffic: DataFrame, routes: DataFrame) -> DataFrame:
    """Return each route's slowest and fastest hour of day by mean travel time; ties go to the earlier hour."""
    hourly_means = (
        filter_valid_readings(traffic, "time")
        .groupBy("route_code", hour_of_day())
        .agg(F.avg("duration").alias("mean"))
    )
    mean = F.col("mean")
    extremes = hourly_means.groupBy("route_code").agg(
        F.min_by("hour_of_day", F.struct(-mean, "hour_of_day")).alias("peak_hour"),
        F.max(mean).alias("peak_duration"),
        F.min_by("hour_of_day", F.struct(mean, "hour_of_day")).alias("quiet_hour"),
        F.min(mean).alias("quiet_duration"),
        (F.max(mean) / F.min(mean)).alias("peak_ratio"),
    )
    with_names = extremes.join(get_unique_route_names(routes), "route_code", "left")
    return with_names.select(
        "route_code", "route_name", *extremes.drop("route_code").columns
    )


def find_slowest_routes_per_day(
    traffic: DataFrame, routes: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each day's ``top_n`` slowest routes by minutes per kilometre; ties go to the smaller route code."""
    # Divide whole numbers so that equal ratios produce identical doubles and tie exactly.
    pace = (F.sum("duration") * 100) / (F.sum("distance") * 100).cast("double")
    readings = filter_valid_readings(traffic, "date").filter(F.col("distance") > 0)
    daily_pace = readings.groupBy("date", "route_code").agg(
        F.count("*").alias("readings"), pace.alias("minutes_per_km")
    )
    # Filtering on the rank lets Spark keep only each partition's top rows before the shuffle (WindowGroupLimit).
    rank = F.row_number().over(
        Window.partitionBy("date").orderBy(F.desc("minutes_per_km"), "route_code")
    )
    slowest_routes = daily_pace.withColumn("position", rank).filter(
        F.col("position") <= top_n
    )
    with_names = slowest_routes.join(
        get_unique_route_names(routes), "route_code", "left"
    )
    return with_names.select(
        "date", "position", "route_code", "route_name", "readings", "minutes_per_km"
    )


def compute_travel_time_reliability(traffic: DataFrame) -> DataFrame:
    """Compute each route's exact free-flow, median and p95 travel times, and its planning index (p95 / free flow)."""
    quantiles = {
        "free_flow": FREE_FLOW_QUANTILE,
        "median_duration": 0.5,
        "p95_duration": 0.95,
    }
    route_quantiles = exact_quantiles(
        filter_valid_readings(traffic), ["route_code"], "duration", quantiles
    )
    return route_quantiles.withColumn(
        "planning_index", F.col("p95_duration") / F.col("free_flow")
    )
