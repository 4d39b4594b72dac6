"""Query entry points that run each analysis on a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lanewise.analytics import (
    co_movement,
    disruptions,
    incident_log,
    network,
    profiles,
    sketches,
    trends,
    weather,
)
from lanewise.data_folder import DataFolder
from lanewise.sinks.layer import Layer


def route_period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate travel times by week, by month and overall, per route and for the network."""
    return profiles.compute_route_period_rollup(DataFolder(spark, data_dir).traffic)


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's mean travel time and speed by weekday and hour."""
    return profiles.compute_weekday_hour_profile(DataFolder(spark, data_dir).traffic)


def route_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's slowest and fastest hour of day."""
    data = DataFolder(spark, data_dir)
    return profiles.find_route_peak_hours(data.traffic, data.routes)


def slowest_routes_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's ten slowest routes by minutes per kilometre."""
    data = DataFolder(spark, data_dir)
    return profiles.find_slowest_routes_per_day(data.traffic, data.routes)


def travel_time_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's free-flow, median and 95th-percentile travel times."""
    return profiles.compute_travel_time_reliability(DataFolder(spark, data_dir).traffic)


def network_congestion_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly network-wide slowdown relative to free flow."""
    return trends.compute_network_congestion_index(DataFolder(spark, data_dir).traffic)


def rolling_route_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each route's seven-day rolling mean travel time with the previous week's."""
    return trends.compute_rolling_route_trend(DataFolder(spark, data_dir).traffic)


def hourly_route_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each route to an hourly time series, interpolating short gaps."""
    return trends.build_hourly_route_series(DataFolder(spark, data_dir).traffic)


def route_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date of the strongest level shift in each route's travel time."""
    return trends.detect_route_level_shifts(DataFolder(spark, data_dir).traffic)


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's congestion episodes with their start, end and peak travel time."""
    return disruptions.find_congestion_episodes(DataFolder(spark, data_dir).traffic)


def duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings whose duration is an outlier for their route and hour."""
    return disruptions.find_duration_outliers(DataFolder(spark, data_dir).traffic)


def route_detours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a route's distance was longer than usual."""
    return disruptions.find_route_detours(DataFolder(spark, data_dir).traffic)


def incident_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each incident's delay in minutes relative to the route's incident-free baseline at comparable times."""
    data = DataFolder(spark, data_dir)
    return incident_log.compute_incident_impact(data.known_incidents, data.traffic)


def co_moving_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return route pairs that share a weather station and have correlated travel times."""
    data = DataFolder(spark, data_dir)
    return co_movement.find_correlated_routes(data.traffic, data.routes)


def station_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each station's daily weather from its routes' readings."""
    data = DataFolder(spark, data_dir)
    return weather.compute_station_daily_weather(data.traffic, data.routes)


def weather_flag_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the slowdown under each weather flag, controlling for route and hour."""
    return weather.compute_weather_flag_effect(DataFolder(spark, data_dir).traffic)


def weather_duration_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each route's travel time with temperature, humidity and air quality."""
    return weather.compute_weather_duration_correlation(
        DataFolder(spark, data_dir).traffic
    )


def fill_missing_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings, filling missing weather from the station's latest report."""
    data = DataFolder(spark, data_dir)
    return weather.fill_missing_weather(data.traffic, data.routes)


def fastest_times_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest travel time from the main hub to every reachable place, using median route times."""
    return network.compute_fastest_times_from_hub(DataFolder(spark, data_dir).traffic)


def route_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the places in the routes table into connected components."""
    return network.find_route_network_components(DataFolder(spark, data_dir).routes)


def direction_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare outward and return travel times for each place pair and hour of day."""
    return network.compute_direction_imbalance(DataFolder(spark, data_dir).traffic)


def place_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inbound and outbound reliability per place, to distinguish junction bottlenecks from unreliable roads."""
    return network.compute_place_bottlenecks(DataFolder(spark, data_dir).traffic)


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each route's median and tail travel times."""
    return sketches.approx_duration_percentiles(DataFolder(spark, data_dir).traffic)


def approx_active_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily HyperLogLog sketches and use them to estimate the distinct route count per period."""
    table = sketches.ROUTE_SKETCHES
    layer = Layer.scratch(spark, table)
    layer.publish(
        {table.name: sketches.daily_route_sketches(DataFolder(spark, data_dir).traffic)}
    )
    return sketches.approx_active_routes(layer.read(table.name))


def approx_busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy-hitter routes, which are polled often enough to dominate network-wide averages."""
    return sketches.approx_busiest_routes(DataFolder(spark, data_dir).traffic)
