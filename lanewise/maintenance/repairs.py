"""Fixes for known data quality issues in collector output that would otherwise propagate to the summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions.text import empty_to_null, trim_and_upper
from lanewise.operators.lookup import Lookup
from lanewise.operators.quantiles import exact_quantiles
from lanewise.operators.rows import filter_not_null
from lanewise.schemas import BRONZE_TRAFFIC

# Collectors report a missing travel time as either this sentinel or a non-positive value.
PLACEHOLDER_DURATION = 999

# A distance between these multiples of its route's median is assumed to be in metres.
_METRES_RATIO_RANGE = (500, 2000)


def repair_readings(traffic: DataFrame, routes: DataFrame) -> DataFrame:
    """Return all readings with known errors fixed. ``repairs`` lists the changed columns, or is null if none.

    - ``route_code``: replaced with the listed code if exactly one matches, ignoring case and padding.
    - ``duration``: placeholders are set to null so that mean, min and max ignore them.
    - ``distance``: values in metres are converted to kilometres.
    """
    readings = _with_normalised_code(traffic)
    valid_df = filter_not_null(readings, "plain_code").filter(F.col("distance") > 0)
    medians = exact_quantiles(
        valid_df, ["plain_code"], "distance", {"usual_distance": 0.5}, interpolate=False
    )
    canonical_codes = (
        filter_not_null(_with_normalised_code(routes), "plain_code")
        .groupBy("plain_code")
        .agg(
            F.when(
                F.min("route_code") == F.max("route_code"), F.min("route_code")
            ).alias("listed_code")
        )
    )
    route_lookup = Lookup(
        medians.drop("readings").join(canonical_codes, "plain_code", "full"),
        ["plain_code"],
    )

    duration = F.col("duration")
    distance = F.col("distance")
    in_metres = distance.between(
        *(F.col("usual_distance") * factor for factor in _METRES_RATIO_RANGE)
    )
    distance_km = (distance / 1000).cast(BRONZE_TRAFFIC.types["distance"])
    repaired = {
        "route_code": F.coalesce("listed_code", "route_code"),
        "duration": F.when(
            (duration > 0) & (duration != PLACEHOLDER_DURATION), duration
        ),
        "distance": F.when(in_metres, distance_km).otherwise(distance),
    }
    changed_cols = (
        F.when(~value.eqNullSafe(F.col(name)), name) for name, value in repaired.items()
    )
    result = route_lookup.join(readings, "left").withColumns(
        {**repaired, "repairs": F.concat_ws(",", *changed_cols)}
    )
    return result.select(*traffic.columns, empty_to_null("repairs").alias("repairs"))


def _with_normalised_code(df: DataFrame) -> DataFrame:
    return df.withColumn("plain_code", empty_to_null(trim_and_upper("route_code")))
