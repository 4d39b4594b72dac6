"""Incident detection that separates real incidents from slowdowns with a known cause."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanewise.analytics.disruptions import CONGESTION_FACTOR
from lanewise.functions.clock import hour_number, moment, moment_to_timestamp
from lanewise.maintenance.repairs import PLACEHOLDER_DURATION
from lanewise.models.predictors import WEATHER_FEATURES, DurationModel
from lanewise.operators.lookup import SLICE, Lookup, SparseLookup
from lanewise.operators.routes import get_unique_route_names, get_route_stations
from lanewise.operators.rows import filter_not_null, union_all
from lanewise.operators.timeline import with_run_id
from lanewise.session import checkpoint, checkpoints_as_tables

# A reading of at least this multiple of its expected duration is a spike. A spike is treated as valid unless
# it is isolated, meaning that at most _ISOLATED_SPIKE_FRACTION of the other readings around it are slow.
SPIKE_FACTOR = 4
_ISOLATED_SPIKE_FRACTION = 0.02
_MIN_NEIGHBOURS = 3
_MAX_GAP_HOURS = 2
_KNOWN_CAUSES = ("rush_hour", "weather", "detour", "lasting_change")


def detect_incidents(
    traffic: DataFrame, routes: DataFrame, factor: float = CONGESTION_FACTOR
) -> DataFrame:
    """Return one row per episode of anomalous hours on a route, with its ``cause``.

    Each reading is compared with the :class:`DurationModel` prediction for its route, hour, day
    type, weather and distance. The first matching rule determines the cause:

    - 'collector_fault': a placeholder duration or an isolated spike;
    - 'area_wide': at least ``factor`` times the expected duration, as on most routes sharing its weather station;
    - 'incident': at least ``factor`` times the expected duration, without an area-wide slowdown;
    - 'rush_hour', 'weather', 'detour' or 'lasting_change': at least ``factor`` times the route's median (from
      before any level shift), but in line with the prediction; the cause is the largest contributing effect.
    """
    route_hours = _aggregate_route_hours(traffic, factor)
    classified = _classify_causes(
        _flag_faulty_hours(route_hours),
        route_hours.filter(F.col("figures").isNull()),
        routes,
        math.log(factor),
    )
    episodes = _merge_into_episodes(classified)
    with_names = episodes.join(get_unique_route_names(routes), "route_code", "left")
    return with_names.select(
        "route_code", "route_name", *episodes.drop("route_code").columns
    )


def _aggregate_route_hours(traffic: DataFrame, factor: float) -> DataFrame:
    """Count readings per route and hour, grouping placeholders and spikes separately.

    ``figures`` (time range, slowdown and its components) is populated only for the few anomalous hours.
    """
    model = DurationModel.fit(traffic)
    scored = model.score(
        filter_not_null(traffic, "date", "time", "duration"), hour_number()
    )
    duration = F.col("duration")
    expected = F.col("predicted_duration")
    is_placeholder = (duration <= 0) | (duration == PLACEHOLDER_DURATION)
    flags = is_placeholder.alias("placeholder"), (
        duration >= SPIKE_FACTOR * expected
    ).alias("spike")
    route_hours = scored.groupBy(
        "route_code", SLICE, hour_number().alias("hour"), *flags
    ).agg(
        F.min(moment()).alias("first"),
        F.max(moment()).alias("last"),
        F.count("*").alias("readings"),
        F.count_if(~is_placeholder).alias("real_readings"),
        F.count_if(~is_placeholder & (duration >= factor * expected)).alias(
            "slow_readings"
        ),
        F.max(duration).alias("peak_duration"),
        F.avg(expected).alias("expected_duration"),
        F.avg(F.log(duration / expected)).alias("excess"),
        F.avg(F.log(duration / F.col("median_duration")) - F.col("drift_before")).alias(
            "slowness"
        ),
        F.avg(F.col("pace") + model.effect_of("pace")).alias("rush_hour"),
        F.avg(model.effect_of(*WEATHER_FEATURES)).alias("weather"),
        F.avg(model.effect_of("detour")).alias("detour"),
        F.avg(F.col("drift") - F.col("drift_before")).alias("lasting_change"),
    )
    base_cols = ("route_code", "hour", "real_readings", "slow_readings")
    is_anomalous = (
        F.col("placeholder")
        | F.col("spike")
        | (F.greatest("excess", "slowness") >= math.log(factor))
    )
    metrics = F.when(
        is_anomalous, F.struct(*route_hours.drop(SLICE, *base_cols).columns)
    )
    with checkpoints_as_tables(traffic.sparkSession):
        return checkpoint(route_hours.select(*base_cols, metrics.alias("figures")))


def _flag_faulty_hours(route_hours: DataFrame) -> DataFrame:
    """Return anomalous hours, flagging placeholders and isolated spikes as ``faulty`` and nulling their ``excess``."""
    join_keys = ["route_code", "hour"]
    anomalies = filter_not_null(route_hours, "figures").select(*join_keys, "figures.*")
    spikes = anomalies.filter(F.col("spike") & ~F.col("placeholder"))
    nearby_hour = F.explode(
        F.sequence(F.col("hour") - _MAX_GAP_HOURS, F.col("hour") + _MAX_GAP_HOURS)
    )
    nearby_keys = spikes.select(
        "route_code", F.col("hour").alias("spike_hour"), nearby_hour.alias("hour")
    )
    nearby_counts = SparseLookup(nearby_keys, join_keys, salted=False).join(
        route_hours.drop("figures")
    )
    other_count, other_slow_count = (
        F.sum(name) - 1 for name in ("real_readings", "slow_readings")
    )
    is_isolated = (other_count > 0) & (
        other_slow_count <= _ISOLATED_SPIKE_FRACTION * other_count
    )
    spike_flags = nearby_counts.groupBy(
        "route_code", F.col("spike_hour").alias("hour")
    ).agg(is_isolated.alias("isolated"))
    flagged = SparseLookup(spike_flags, join_keys, salted=False).join(anomalies, "left")
    flagged = flagged.withColumn(
        "faulty", F.col("placeholder") | (F.col("spike") & F.col("isolated"))
    )
    return flagged.withColumn("excess", F.when(~F.col("faulty"), F.col("excess")))


def _classify_causes(
    anomalies: DataFrame,
    normal_hours: DataFrame,
    routes: DataFrame,
    log_threshold: float,
) -> DataFrame:
    """Return the anomalous hours that are faulty or slow by at least ``log_threshold``, each with its ``cause``."""
    stations = Lookup(get_route_stations(routes), ["route_code"], salted=False)
    area_keys = ["station", "hour"]
    with_stations = stations.join(anomalies, "left")
    is_unexplained = F.col("excess") >= log_threshold
    slow_by_area = (
        filter_not_null(with_stations, "station")
        .filter(is_unexplained)
        .groupBy(*area_keys)
    )
    slow_counts = slow_by_area.agg(F.count_distinct("route_code").alias("slow_routes"))
    candidates = SparseLookup(
        slow_counts.filter(F.col("slow_routes") > _MIN_NEIGHBOURS),
        area_keys,
        salted=False,
    )
    valid_hours = union_all(
        df.select("route_code", "hour")
        for df in (normal_hours, filter_not_null(anomalies, "excess"))
    )
    by_area = candidates.join(stations.join(valid_hours)).groupBy(
        *area_keys, "slow_routes"
    )
    route_counts = by_area.agg(F.count_distinct("route_code").alias("routes"))
    slow_areas = route_counts.filter(2 * F.col("slow_routes") > F.col("routes"))

    contributions = (
        F.struct(F.col(name).alias("size"), F.lit(name).alias("cause"))
        for name in _KNOWN_CAUSES
    )
    cause = (
        F.when(F.col("faulty"), "collector_fault")
        .when(is_unexplained & F.col("slow_routes").isNotNull(), "area_wide")
        .when(is_unexplained, "incident")
        .otherwise(F.greatest(*contributions)["cause"])
    )
    reportable = with_stations.filter(
        F.col("faulty") | is_unexplained | (F.col("slowness") >= log_threshold)
    )
    return (
        Lookup(slow_areas, area_keys)
        .join(reportable, "left")
        .withColumn("cause", cause)
    )


def _merge_into_episodes(classified: DataFrame) -> DataFrame:
    """Sessionize hours by route and cause, starting a new episode when the gap exceeds ``_MAX_GAP_HOURS``."""
    keys = ["route_code", "cause"]
    gap_hours = F.col("hour") - F.lag("hour").over(
        Window.partitionBy(*keys).orderBy("order")
    )
    with_sort_key = classified.withColumn(
        "order", F.struct("hour", "placeholder", "spike")
    )
    runs = with_run_id(
        with_sort_key, keys, "order", gap_hours <= _MAX_GAP_HOURS
    ).groupBy(*keys, "run")
    return runs.agg(
        moment_to_timestamp(F.min("first")).alias("started_at"),
        moment_to_timestamp(F.max("last")).alias("ended_at"),
        F.sum("readings").alias("readings"),
        F.max("peak_duration").alias("peak_duration"),
        F.avg("expected_duration").alias("expected_duration"),
    ).drop("run")
