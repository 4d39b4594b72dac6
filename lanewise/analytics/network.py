"""Graph analytics on the route network, with places as vertices and routes as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.analytics.profiles import compute_travel_time_reliability
from lanewise.functions.clock import hour_of_day
from lanewise.operators.graph import shortest_paths, connected_components
from lanewise.operators.lookup import Lookup
from lanewise.operators.quantiles import exact_median, exact_quantiles
from lanewise.operators.routes import with_origin_destination
from lanewise.operators.rows import filter_not_null, filter_valid_readings
from lanewise.session import checkpoint


def compute_fastest_times_from_hub(traffic: DataFrame) -> DataFrame:
    """Compute the shortest travel time from the hub to every reachable place, breaking ties by fewest hops.

    Each route with readings is a directed edge weighted by its lower median travel time.
    The hub is the origin of the route with the most readings.
    """
    medians = exact_quantiles(
        filter_valid_readings(traffic),
        ["route_code"],
        "duration",
        {"cost": 0.5},
        interpolate=False,
    )
    edges = checkpoint(with_origin_destination(medians))
    hub = (
        edges.orderBy(F.desc("readings"), "route_code")
        .limit(1)
        .select(F.col("origin").alias("place"))
    )
    return shortest_paths(edges, hub).withColumnRenamed("cost", "minutes")


def find_route_network_components(routes: DataFrame) -> DataFrame:
    """Return each place with its connected component, labelled by its smallest place name, and the component's size."""
    edges = with_origin_destination(routes.select("route_code").distinct())
    out_degrees = edges.groupBy(F.col("origin").alias("place")).count()
    places = checkpoint(connected_components(edges).join(out_degrees, "place", "left"))
    components = places.groupBy("component").agg(
        F.min("place").alias("network"),
        F.count("*").alias("network_places"),
        F.sum("count").alias("network_routes"),
    )
    return (
        Lookup(components, ["component"])
        .join(places)
        .select("place", "network", "network_places", "network_routes")
    )


def compute_direction_imbalance(traffic: DataFrame) -> DataFrame:
    """Compute median outward and return minutes for each place pair and hour with readings in both directions.

    A ratio above 1 in the morning and below 1 in the evening indicates a commuter flow.
    ``place_a`` is the name that sorts first, and is the origin of the 'outward' direction.
    """
    readings = filter_valid_readings(traffic, "time").withColumn(
        "hour_of_day", hour_of_day()
    )
    medians = with_origin_destination(
        exact_median(readings, ["route_code", "hour_of_day"], "duration", "minutes")
    )
    origin = F.col("origin")
    destination = F.col("destination")
    pair_keys = F.least(origin, destination).alias("place_a"), F.greatest(
        origin, destination
    ).alias("place_b")
    pair_medians = medians.groupBy(*pair_keys, "hour_of_day").agg(
        F.max(F.when(origin < destination, F.col("minutes"))).alias("outward_minutes"),
        F.max(F.when(origin > destination, F.col("minutes"))).alias("return_minutes"),
    )
    bidirectional = filter_not_null(pair_medians, "outward_minutes", "return_minutes")
    return bidirectional.withColumn(
        "outward_ratio", F.col("outward_minutes") / F.col("return_minutes")
    )


def compute_place_bottlenecks(traffic: DataFrame) -> DataFrame:
    """Compute the mean planning index of each place's inbound and outbound routes.

    If every inbound route is unreliable (has a high index), the bottleneck is the place rather than any single road.
    """
    edges = with_origin_destination(compute_travel_time_reliability(traffic))
    endpoints = edges.unpivot(
        "planning_index", ["origin", "destination"], "end", "place"
    )
    is_inbound = F.col("end") == "destination"
    planning_index = F.col("planning_index")
    return endpoints.groupBy("place").agg(
        F.count_if(is_inbound).alias("routes_in"),
        F.count_if(~is_inbound).alias("routes_out"),
        F.avg(F.when(is_inbound, planning_index)).alias("inbound_index"),
        F.min(F.when(is_inbound, planning_index)).alias("best_inbound_index"),
        F.avg(F.when(~is_inbound, planning_index)).alias("outbound_index"),
    )
