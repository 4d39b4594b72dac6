"""Route attributes by route code: names, weather station, origin and destination."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions.text import matches
from lanewise.operators.lookup import Lookup
from lanewise.operators.rows import filter_not_null


def get_route_listings(routes: DataFrame) -> DataFrame:
    """Return (route_code, route_name) for every row of the route list, keeping duplicates."""
    return routes.select("route_code", F.col("label_full").alias("route_name"))


def get_unique_route_names(routes: DataFrame) -> DataFrame:
    """Return one name per route code, taking the minimum if there are several."""
    return (
        filter_not_null(routes, "route_code")
        .groupBy("route_code")
        .agg(F.min("label_full").alias("route_name"))
    )


def get_route_stations(routes: DataFrame) -> DataFrame:
    """Return the weather station for each route code that has one, taking the minimum if there are several."""
    stations_df = filter_not_null(routes, "route_code", "accuweather_station")
    return stations_df.groupBy("route_code").agg(
        F.min("accuweather_station").alias("station")
    )


def join_route_names(traffic: DataFrame, routes: DataFrame) -> DataFrame:
    """Left-join route names onto readings: one row per matching listing, or one with a null name if unmatched."""
    readings = traffic.select("date", "time", "route_code", "duration", "distance")
    joined_df = Lookup(
        filter_not_null(get_route_listings(routes), "route_code"), ["route_code"]
    ).join(readings, "left")
    return joined_df.select(
        "date", "time", "route_code", "route_name", "duration", "distance"
    )


def with_origin_destination(df: DataFrame) -> DataFrame:
    """Keep rows whose route code has the form FROM-TO, and split it into ``origin`` and ``destination``."""
    code_parts = F.split("route_code", "-")
    valid_df = df.filter(matches("route_code", "[^-]+-[^-]+"))
    return valid_df.withColumns(
        {"origin": F.get(code_parts, 0), "destination": F.get(code_parts, 1)}
    )
