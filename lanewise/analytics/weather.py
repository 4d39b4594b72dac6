"""Analytics on the weather columns that are dropped in the silver layer."""

from __future__ import annotations

from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.functions.clock import DAY, HOUR, hour_of_day, moment, time_text
from lanewise.functions.text import empty_to_null, trim_and_upper
from lanewise.operators.lookup import Lookup
from lanewise.operators.routes import get_route_stations
from lanewise.operators.rows import filter_not_null, filter_valid_readings

WEATHER_MEASURES = ("temp", "realfeel", "humidity", "aqi")
FILLED_MEASURES = ("temp", "humidity", "aqi")


def compute_station_daily_weather(traffic: DataFrame, routes: DataFrame) -> DataFrame:
    """Aggregate weather by station and day. Averages weight hours equally so busy routes do not dominate."""
    timestamped_df = filter_not_null(traffic, "date", "time").select(
        "route_code", "date", "time", *FILLED_MEASURES
    )
    readings = Lookup(get_route_stations(routes), ["route_code"]).join(timestamped_df)
    hourly_df = readings.groupBy("station", "date", hour_of_day()).agg(
        F.min("temp").alias("min_temp"),
        F.max("temp").alias("max_temp"),
        (F.sum("humidity").cast("double") / F.count("humidity")).alias("humidity"),
        (F.sum("aqi").cast("double") / F.count("aqi")).alias("aqi"),
        F.max("aqi").alias("max_aqi"),
    )
    return hourly_df.groupBy("station", "date").agg(
        F.count("min_temp").cast("int").alias("temp_hours"),
        F.min("min_temp").alias("min_temp"),
        F.max("max_temp").alias("max_temp"),
        F.avg("humidity").alias("avg_humidity"),
        F.avg("aqi").alias("avg_aqi"),
        F.max("max_aqi").alias("max_aqi"),
    )


def compute_weather_flag_effect(traffic: DataFrame) -> DataFrame:
    """For each weather flag, compute the average ratio of travel time to the mean for the same route and hour."""
    grouped = filter_valid_readings(traffic, "time").groupBy(
        "route_code", hour_of_day(), "rsi_flag"
    )
    totals_df = grouped.agg(
        F.count("*").alias("readings"), F.sum("duration").alias("minutes")
    )
    route_hour_window = Window.partitionBy("route_code", "hour_of_day")
    baseline = F.sum("minutes").over(route_hour_window) / F.sum("readings").over(
        route_hour_window
    )
    ratios_df = totals_df.withColumns(
        {
            "flag": empty_to_null(trim_and_upper("rsi_flag")),
            "ratios": F.col("minutes") / baseline,
        }
    )
    return ratios_df.groupBy("flag").agg(
        F.sum("readings").alias("readings"),
        F.count_distinct("route_code").alias("routes"),
        (F.sum("ratios") / F.sum("readings")).alias("avg_ratio"),
    )


def compute_weather_duration_correlation(traffic: DataFrame) -> DataFrame:
    """Compute the correlation with travel time and the slope (minutes per unit) by route and weather measure."""
    readings = filter_valid_readings(traffic).withColumns(
        {name: F.col(name).cast("double") for name in WEATHER_MEASURES}
    )
    unpivoted_df = filter_not_null(
        readings.unpivot(
            ["route_code", "duration"], WEATHER_MEASURES, "measure", "value"
        ),
        "value",
    )
    # Floating-point error can give a constant column a nonzero variance, so compare min and max instead.
    value_varies, duration_varies = (
        F.min(name) < F.max(name) for name in ("value", "duration")
    )
    covariance = F.covar_pop("value", "duration")
    value_variance = F.var_pop("value")
    correlation = covariance / F.sqrt(value_variance * F.var_pop("duration"))
    return unpivoted_df.groupBy("route_code", "measure").agg(
        F.count("*").alias("readings"),
        F.when(value_varies & duration_varies, correlation).alias("correlation"),
        F.when(value_varies, covariance / value_variance).alias("slope"),
    )


def fill_missing_weather(
    traffic: DataFrame, routes: DataFrame, max_age: int = 3 * HOUR
) -> DataFrame:
    """Forward-fill missing weather from the station's latest report that is at most ``max_age`` seconds old.

    Ties on timestamp resolve to the maximum value. Complete readings bypass the join, and each
    station's timeline is aggregated to one row per second and partitioned by day for sorting.
    """
    stations = Lookup(get_route_stations(routes), ["route_code"])
    readings = traffic.select(
        "date", "time", "route_code", *FILLED_MEASURES, moment().alias("moment")
    )
    has_nulls = reduce(or_, (F.col(name).isNull() for name in FILLED_MEASURES))

    fallback_df = _get_fallback_weather(
        stations.join(filter_not_null(readings, "date", "time")), has_nulls, max_age
    )
    incomplete_df = Lookup(fallback_df, ["station", "moment"]).join(
        stations.join(readings.filter(has_nulls), "left"), "left"
    )
    fill_flags = (
        (F.col(name).isNull() & F.col(f"spare_{name}").isNotNull()).cast("int")
        for name in FILLED_MEASURES
    )
    filled_df = incomplete_df.withColumn(
        "filled_values", reduce(add, fill_flags)
    ).withColumns({name: F.coalesce(name, f"spare_{name}") for name in FILLED_MEASURES})
    complete_df = readings.filter(~has_nulls).withColumn("filled_values", F.lit(0))
    columns = ["date", time_text(), "route_code", *FILLED_MEASURES, "filled_values"]
    return complete_df.select(*columns).unionByName(filled_df.select(*columns))


def _get_fallback_weather(
    readings: DataFrame, has_nulls: Column, max_age: int
) -> DataFrame:
    """Return each measure's latest value within ``max_age`` as spare_NAME, for each station and moment with nulls."""
    reports = readings.groupBy("station", "moment").agg(
        F.bool_or(has_nulls).alias("wanted"),
        *(F.max(name).alias(name) for name in FILLED_MEASURES),
    )
    # Replicate each report into later day partitions within max_age so the fill can cross midnight.
    days = F.sequence(
        F.floor(F.col("moment") / DAY), F.floor((F.col("moment") + max_age) / DAY)
    )
    fill_window = (
        Window.partitionBy("station", "day")
        .orderBy("moment")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    fallback_cols = {}
    for name in FILLED_MEASURES:
        age = F.col("moment") - F.max(
            F.when(F.col(name).isNotNull(), F.col("moment"))
        ).over(fill_window)
        fallback_cols[f"spare_{name}"] = F.when(
            age <= max_age, F.last(name, ignorenulls=True).over(fill_window)
        )
    timeline = reports.select(
        "*", F.posexplode(days).alias("days_ahead", "day")
    ).withColumns(fallback_cols)
    return timeline.filter(F.col("wanted") & (F.col("days_ahead") == 0)).select(
        "station", "moment", *fallback_cols
    )
