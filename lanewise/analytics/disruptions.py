"""Route anomaly detection: congestion episodes, duration outliers and detours."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanewise.functions.clock import (
    DAY,
    HOUR,
    hour_of_day,
    moment,
    moment_to_timestamp,
    time_text,
)
from lanewise.operators.lookup import Lookup
from lanewise.operators.quantiles import exact_median, exact_quantiles
from lanewise.operators.rows import filter_not_null, filter_valid_readings
from lanewise.operators.timeline import with_run_id
from lanewise.session import checkpoint_partitioned, shuffle_partitions

# Thresholds for congestion (a multiple of the route's median travel time) and detours (a multiple
# of its most frequent distance).
CONGESTION_FACTOR = 1.5
DETOUR_FACTOR = 1.1


def find_congestion_episodes(
    traffic: DataFrame, factor: float = CONGESTION_FACTOR, max_gap: int = 2 * HOUR
) -> DataFrame:
    """Return each route's maximal runs of consecutive congested timestamps at most ``max_gap`` seconds apart.

    Each timestamp uses its maximum duration. Runs are detected per day, and only those that include
    the day's first or last timestamp are considered for merging across days.
    """
    readings = filter_valid_readings(traffic, "date", "time")
    moments = checkpoint_partitioned(_partition_moments_by_day(readings))
    medians = Lookup(
        exact_median(moments, ["route_code"], "value", "median"),
        ["route_code"],
        salted=False,
    )
    # Avoid reshuffling the moments: join the medians on the partition keys, one row per congested route and day.
    route_day_keys = ["route_code", "day"]
    is_congested = F.col("value") >= factor * F.col("median")
    daily_peaks = moments.groupBy(*route_day_keys).agg(F.max("value").alias("value"))
    congested_days = medians.join(daily_peaks).filter(is_congested).drop("value")
    flagged = moments.join(congested_days.hint("merge"), route_day_keys).withColumn(
        "congested", is_congested
    )
    return _merge_runs_across_midnight(
        _find_daily_congestion_runs(flagged, max_gap), max_gap
    )


def _partition_moments_by_day(readings: DataFrame) -> DataFrame:
    """Return one row per route and timestamp, partitioned and sorted by route and day.

    Deduplicating before the sort caps each route and day at one row per second, even for heavily skewed routes.
    """
    day = F.floor(F.col("moment") / DAY)
    # A task buffers rows in both aggregation phases and the sort, so keep partitions under a third of the usual size.
    num_partitions = 4 * shuffle_partitions(readings.sparkSession)
    partitioned = readings.select(
        "route_code", moment().alias("moment"), "duration"
    ).repartition(num_partitions, "route_code", day)
    moments = (
        partitioned.withColumn("day", day)
        .groupBy("route_code", "day", "moment")
        .agg(F.max("duration").alias("value"))
    )
    return moments.sortWithinPartitions("route_code", "day")


def _find_daily_congestion_runs(flagged: DataFrame, max_gap: int) -> DataFrame:
    """Return one row per intraday congestion run, flagging runs that include the day's first or last timestamp."""
    route_day_keys = ["route_code", "day"]
    day_window = Window.partitionBy(*route_day_keys).orderBy("moment")
    within_max_gap = F.col("moment") - F.lag("moment").over(day_window) <= max_gap
    with_boundaries = flagged.withColumns(
        {
            "opens_day": F.lag("moment").over(day_window).isNull(),
            "closes_day": F.lead("moment").over(day_window).isNull(),
            "continues": F.lag("congested").over(day_window) & within_max_gap,
        }
    )
    runs = with_run_id(
        with_boundaries.filter("congested"),
        route_day_keys,
        "moment",
        F.col("continues"),
    )
    return runs.groupBy(*route_day_keys, "run").agg(
        F.min("moment").alias("first"),
        F.max("moment").alias("last"),
        F.count("*").alias("moments"),
        F.max("value").alias("peak"),
        F.bool_or("opens_day").alias("opens_day"),
        F.bool_or("closes_day").alias("closes_day"),
    )


def _merge_runs_across_midnight(daily_runs: DataFrame, max_gap: int) -> DataFrame:
    """Build episodes by merging a run that ends one day with a run that starts the next within ``max_gap``."""
    # Runs that touch neither day boundary are partitioned by day, leaving at most two a day in the route-wide partition.
    partition_keys = ["route_code", "inner_day"]
    route_window = Window.partitionBy(*partition_keys).orderBy("first")
    daily_runs = daily_runs.withColumn(
        "inner_day", F.when(~F.col("opens_day") & ~F.col("closes_day"), F.col("day"))
    )
    gap = F.col("first") - F.lag("last").over(route_window)
    is_next_day = F.col("day") == F.lag("day").over(route_window) + 1
    crosses_midnight = (
        F.col("opens_day")
        & F.lag("closes_day").over(route_window)
        & is_next_day
        & (gap <= max_gap)
    )
    episodes = with_run_id(
        daily_runs, partition_keys, "first", crosses_midnight
    ).groupBy(*partition_keys, "run")
    return episodes.agg(
        moment_to_timestamp(F.min("first")).alias("started_at"),
        moment_to_timestamp(F.max("last")).alias("ended_at"),
        F.sum("moments").alias("moments"),
        F.max("peak").alias("peak_duration"),
    ).drop("inner_day", "run")


def find_duration_outliers(
    traffic: DataFrame, min_readings: int = 8, iqr_multiplier: float = 3
) -> DataFrame:
    """Return readings more than ``iqr_multiplier`` IQRs outside the quartiles for their route and hour of day."""
    keys = ["route_code", "hour_of_day"]
    readings = filter_not_null(traffic, "time", "route_code", "duration").withColumn(
        "hour_of_day", hour_of_day()
    )
    quartiles = exact_quantiles(readings, keys, "duration", {"q1": 0.25, "q3": 0.75})
    margin = iqr_multiplier * (F.col("q3") - F.col("q1"))
    fences = quartiles.filter(F.col("readings") >= min_readings).select(
        *keys,
        (F.col("q1") - margin).alias("lower_fence"),
        (F.col("q3") + margin).alias("upper_fence"),
    )
    with_fences = Lookup(fences, keys).join(
        readings.select(*keys, "date", "time", "duration")
    )
    outliers = with_fences.filter(
        ~F.col("duration").between(F.col("lower_fence"), F.col("upper_fence"))
    )
    return outliers.select(
        "date", time_text(), "route_code", "duration", "lower_fence", "upper_fence"
    )


def find_route_detours(traffic: DataFrame, factor: float = DETOUR_FACTOR) -> DataFrame:
    """Return the days on which a route's distance exceeded ``factor`` times its most frequent distance."""
    readings = filter_not_null(traffic, "date", "route_code").filter(
        F.col("distance") > 0
    )
    distance_counts = readings.groupBy("route_code", "distance").count()
    modal_distance = F.min_by("distance", F.struct(-F.col("count"), "distance"))
    baselines = Lookup(
        distance_counts.groupBy("route_code").agg(
            modal_distance.alias("usual_distance")
        ),
        ["route_code"],
    )

    is_detour = F.col("distance") > F.col("usual_distance") * F.lit(factor).cast(
        "decimal(7,4)"
    )
    flagged = baselines.join(
        readings.select("route_code", "date", "distance", "duration")
    ).withColumn("detour", is_detour)
    daily_stats = flagged.groupBy("route_code", "date", "usual_distance").agg(
        F.count("*").alias("readings"),
        F.count_if("detour").alias("detours"),
        F.max("distance").alias("max_distance"),
        F.avg(
            F.when(F.col("detour") & (F.col("duration") > 0), F.col("duration"))
        ).alias("avg_detour_duration"),
    )
    return daily_stats.filter(F.col("detours") > 0)
