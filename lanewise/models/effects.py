"""Multiplicative decomposition of travel time into route, date and hour effects.

Controlling for the route makes dates comparable even when different routes were measured on each.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.functions.clock import format_date
from lanewise.operators.rows import filter_not_null, filter_valid_readings, union_all
from lanewise.session import checkpoint

_HOURS = 24


def decompose_effects(traffic: DataFrame, num_iterations: int = 10) -> DataFrame:
    """Return one (factor, level, readings, multiplier) row for each route, each date and each hour of day.

    Log duration is fitted by backfitting, with all effects initialized to zero. Each iteration updates the
    route, date and hour effects in that order, setting each to the mean residual given the other two.

    The readings are scanned once to build pairwise co-occurrence counts, so an iteration needs only one
    pass over the routes. Route effects stay distributed. Only the date and hour effects, whose size is
    bounded by the calendar, are kept on the driver between passes, as a single vector with the hours first.
    """
    pairs = _aggregate_factor_pairs(traffic)
    calendar = pairs.filter(F.col("route_code").isNull())
    days, counts, log_sums = _build_calendar_arrays(calendar)
    position = F.coalesce(
        "hour", F.array_position(F.lit(days), F.col("day")).cast("int") + (_HOURS - 1)
    )
    routes = _routes_with_overlaps(pairs, position)

    effects = np.zeros(_HOURS + len(days))
    route_effect = F.lit(0.0)
    for _ in range(num_iterations):
        route_effect = _route_effect(effects)
        route_sums = _sum_route_effects(routes, route_effect, len(effects))
        date_effects = (
            log_sums.sum(axis=1) - route_sums[_HOURS:] - counts @ effects[:_HOURS]
        ) / counts.sum(axis=1)
        hour_effects = (
            log_sums.sum(axis=0) - route_sums[:_HOURS] - date_effects @ counts
        ) / counts.sum(axis=0).clip(1)
        effects = np.concatenate([hour_effects, date_effects])

    marginals = calendar.groupingSets([["day"], ["hour"]], "day", "hour").agg(
        F.sum("readings").alias("readings")
    )
    calendar_effect = F.get(F.lit(effects), position)
    return union_all(
        [
            _format_factor_levels("route", routes, F.col("route_code"), route_effect),
            _format_factor_levels(
                "date",
                filter_not_null(marginals, "day"),
                format_date(F.date_from_unix_date("day")),
                calendar_effect,
            ),
            _format_factor_levels(
                "hour",
                filter_not_null(marginals, "hour"),
                F.lpad("hour", 2, "0"),
                calendar_effect,
            ),
        ]
    )


def _aggregate_factor_pairs(traffic: DataFrame) -> DataFrame:
    """Count readings and sum log durations for each pair of route_code, day and hour; the third column is null."""
    readings = filter_valid_readings(traffic, "date", "time").withColumns(
        {"day": F.unix_date("date"), "hour": F.hour("time")}
    )
    factors = ("route_code", "day", "hour")
    pairs = readings.groupingSets(
        [list(pair) for pair in combinations(factors, 2)], *factors
    )
    return checkpoint(
        pairs.agg(
            F.count("*").alias("readings"), F.sum(F.log("duration")).alias("logs")
        )
    )


def _routes_with_overlaps(pairs: DataFrame, position: Column) -> DataFrame:
    """Return each route's totals and ``overlaps``, its reading count at each position of the calendar vector."""
    is_hourly = F.col("day").isNull()
    by_route = filter_not_null(pairs, "route_code").groupBy("route_code")
    return checkpoint(
        by_route.agg(
            F.sum(F.when(is_hourly, F.col("readings"))).alias("readings"),
            F.sum(F.when(is_hourly, F.col("logs"))).alias("logs"),
            F.collect_list(
                F.struct(position.alias("position"), F.col("readings").alias("shared"))
            ).alias("overlaps"),
        )
    )


def _route_effect(calendar_effects: np.ndarray) -> Column:
    """Return a route's mean log duration after subtracting the date and hour effects."""

    def add_weighted_effect(acc: Column, overlap: Column) -> Column:
        return acc + overlap["shared"] * F.get(
            F.lit(calendar_effects), overlap["position"]
        )

    return (
        F.col("logs") - F.aggregate("overlaps", F.lit(0.0), add_weighted_effect)
    ) / F.col("readings")


def _sum_route_effects(
    routes: DataFrame, route_effect: Column, num_positions: int
) -> np.ndarray:
    """Sum the route effects for each hour and each date, weighted by reading count."""
    overlaps = routes.withColumn("effect", route_effect).select(
        "effect", F.inline("overlaps")
    )
    totals = dict(
        overlaps.groupBy("position")
        .agg(F.sum(F.col("shared") * F.col("effect")))
        .collect()
    )
    return np.array([totals.get(position, 0.0) for position in range(num_positions)])


def _format_factor_levels(
    factor: str, df: DataFrame, level: Column, effect: Column
) -> DataFrame:
    multiplier = F.exp(effect).alias("multiplier")
    return df.select(
        F.lit(factor).alias("factor"), level.alias("level"), "readings", multiplier
    )


def _build_calendar_arrays(
    calendar: DataFrame,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the days that have readings, plus day-by-hour matrices of reading counts and summed log durations."""
    cells = np.array(
        calendar.select("day", "hour", "readings", "logs").collect()
    ).reshape(-1, 4)
    days, day_indices = np.unique(cells[:, 0].astype("int32"), return_inverse=True)
    matrices = np.zeros((2, len(days), _HOURS))
    matrices[:, day_indices, cells[:, 1].astype(int)] = cells[:, 2:].T
    return days, matrices[0], matrices[1]
