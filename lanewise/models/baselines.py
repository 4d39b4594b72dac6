"""Per-route baselines, estimated from medians for robustness to incidents and faulty readings.

A *slot* is an hour of a weekday (0-23) or of a weekend day (24-47).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.analytics.trends import compute_daily_medians
from lanewise.functions.clock import is_weekend, time_text
from lanewise.functions.numbers import clamp
from lanewise.maintenance.repairs import PLACEHOLDER_DURATION
from lanewise.operators.lookup import Lookup
from lanewise.operators.quantiles import exact_median, medians_by_part
from lanewise.operators.rows import filter_not_null, filter_valid_readings
from lanewise.session import checkpoint

NUM_SLOTS = 48

# Weight of the network-wide prior, as an equivalent number of readings in a route's slot.
_PRIOR_READINGS = 1.0
# Maximum weight, in readings, that a route's slot contributes to the prior.
_MAX_SLOT_WEIGHT = 10
_DRIFT_NOISE_THRESHOLD = 0.08
# Level shift thresholds: minimum observed days on each side, and minimum size in standard errors.
_MIN_LEVEL_DAYS = 4
_MIN_STANDARD_ERRORS = 3.5


def slot() -> Column:
    return F.hour("time") + F.when(is_weekend(), 24).otherwise(0)


def significant_drift(log_shift: Column) -> Column:
    """Return the log-scale level shift, or 0 if it is small enough to be noise such as a week of bad weather."""
    return F.when(F.abs(log_shift) > _DRIFT_NOISE_THRESHOLD, log_shift).otherwise(0.0)


def fit_baselines(traffic: DataFrame) -> DataFrame:
    """Fit one baseline row per route from timestamped readings with a positive duration.

    ``median_duration``, ``least_duration``, ``greatest_duration`` and ``usual_distance`` are route-level
    statistics. ``pace`` holds the log ratio of each slot's typical duration to the route median, shrunk
    towards the network-wide profile for slots with few or no readings. If the route has a lasting level
    shift, for example after road works, ``changed_on`` is the first day of the new level, and
    ``drift_before`` and ``drift_after`` are the log ratios of the two levels to the median.
    """
    valid_df = filter_valid_readings(traffic, "date", "time")
    shifts = Lookup(detect_level_shifts(valid_df), ["route_code"])
    readings = shifts.join(
        valid_df.select("route_code", "date", "time", "duration"), "left"
    )
    medians = _slot_medians(
        readings,
        slot() + F.when(F.col("date") >= F.col("changed_on"), NUM_SLOTS).otherwise(0),
    )
    with_drift = medians.join(shifts.table, "route_code", "left").fillna(
        0.0, ["drift_before", "drift_after"]
    )
    distances = exact_median(
        valid_df.filter(F.col("distance") > 0),
        ["route_code"],
        "distance",
        "usual_distance",
    )
    return _with_pace(with_drift, F.col("drift_before"), F.col("drift_after")).join(
        distances, "route_code", "left"
    )


def detect_level_shifts(readings: DataFrame) -> DataFrame:
    """Return (route_code, changed_on, drift_before, drift_after) for routes with a level shift in daily medians.

    Each route is evaluated independently. The change point is chosen by least squares on the log scale,
    and each level is the median of its segment, so a few outlier days do not register as a shift.
    """
    by_date = Window.partitionBy("route_code").orderBy("date")
    preceding_rows = by_date.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = by_date.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    daily = compute_daily_medians(
        readings.filter(F.col("duration") != PLACEHOLDER_DURATION)
    )
    daily = daily.withColumn(
        "level",
        F.log(
            F.col("median") / F.median("median").over(Window.partitionBy("route_code"))
        ),
    )
    n_before = F.count("*").over(preceding_rows)
    n_after = F.count("*").over(all_rows) - n_before
    cusum = F.sum("level").over(preceding_rows) - n_before * F.avg("level").over(
        all_rows
    )
    split_score = F.when(
        F.least(n_before, n_after) >= _MIN_LEVEL_DAYS, cusum**2 / (n_before * n_after)
    )
    scored = daily.withColumn("merit", split_score).withColumn(
        "changed_on", F.max_by("date", "merit").over(all_rows)
    )

    is_after = F.col("date") >= F.col("changed_on")
    before = F.when(~is_after, F.col("level"))
    after = F.when(is_after, F.col("level"))
    pooled_variance = (
        F.var_pop(before) * F.count(before) + F.var_pop(after) * F.count(after)
    ) / (F.count("*") - 2)
    levels = (
        filter_not_null(scored, "changed_on")
        .groupBy("route_code", "changed_on")
        .agg(
            F.median(before).alias("drift_before"),
            F.median(after).alias("drift_after"),
            F.sqrt(
                pooled_variance / F.count(before) + pooled_variance / F.count(after)
            ).alias("error"),
        )
    )
    log_shift = significant_drift(F.col("drift_after") - F.col("drift_before"))
    return levels.filter(F.abs(log_shift) > _MIN_STANDARD_ERRORS * F.col("error")).drop(
        "error"
    )


def impute_missing_durations(traffic: DataFrame) -> DataFrame:
    """Estimate null durations of timestamped readings from the route's baseline for that hour and day type."""
    medians = _slot_medians(filter_valid_readings(traffic, "date", "time"), slot())
    baselines = Lookup(_with_pace(medians, F.lit(0.0)), ["route_code"])
    missing = (
        filter_not_null(traffic, "date", "time")
        .filter(F.col("duration").isNull())
        .select("route_code", "date", "time")
    )
    expected = F.col("median_duration") * F.exp(F.get("pace", slot()))
    estimate = F.greatest(
        "least_duration", F.least(expected, "greatest_duration")
    ).alias("estimated_duration")
    return baselines.join(missing).select("date", time_text(), "route_code", estimate)


def _slot_medians(readings: DataFrame, slot_col: Column) -> DataFrame:
    """Return per-route duration statistics and ``slots``, a map from each observed slot to (readings, median)."""
    renames = {name: f"{name}_duration" for name in ("least", "median", "greatest")}
    medians = medians_by_part(readings, "route_code", slot_col, "duration")
    return checkpoint(medians.withColumnsRenamed({**renames, "parts": "slots"}))


def _with_pace(medians: DataFrame, *drifts: Column) -> DataFrame:
    """Replace ``slots`` with ``pace``, a weighted average of the route's profile and the network-wide prior.

    ``slots`` has one block of ``NUM_SLOTS`` slots per route level, each adjusted by its entry in ``drifts``.
    """

    def route_pace(median: Column, drift: Column) -> Column:
        return _clipped_log_ratio(median, F.col("median_duration") * F.exp(drift))

    slots = medians.select("*", F.explode("slots").alias("slot", "own"))
    weight = F.least("own.readings", F.lit(_MAX_SLOT_WEIGHT))
    drift = F.array(*drifts)[F.floor(F.col("slot") / NUM_SLOTS)]
    weighted_mean = F.sum(weight * route_pace(F.col("own.median"), drift)) / F.sum(
        weight
    )
    network_profile = slots.groupBy((F.col("slot") % NUM_SLOTS).alias("slot")).agg(
        weighted_mean.alias("pace")
    )
    network_prior = network_profile.agg(
        F.map_from_entries(F.collect_list(F.struct("slot", "pace")))
    ).scalar()

    def smoothed_pace(index: Column) -> Column:
        total = _PRIOR_READINGS * F.zeroifnull(F.col("network")[index])
        total_weight = F.lit(_PRIOR_READINGS)
        for level, drift in enumerate(drifts):
            slot_stats = F.col("slots")[index + level * NUM_SLOTS]
            total += F.zeroifnull(
                slot_stats["readings"] * route_pace(slot_stats["median"], drift)
            )
            total_weight += F.zeroifnull(slot_stats["readings"])
        return total / total_weight

    pace = F.transform(F.sequence(F.lit(0), F.lit(NUM_SLOTS - 1)), smoothed_pace).cast(
        "array<float>"
    )
    return (
        medians.withColumn("network", network_prior)
        .withColumn("pace", pace)
        .drop("slots", "network")
    )


def _clipped_log_ratio(value: Column, base: Column) -> Column:
    """Return the log ratio clipped to [-1, 1], since a median based on a single reading may be an outlier."""
    return clamp(F.log(value / base), 1.0)
