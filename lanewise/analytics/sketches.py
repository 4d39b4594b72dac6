"""Single-pass, bounded-memory approximate aggregations using Spark's mergeable sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions.clock import explode_periods
from lanewise.operators.rows import filter_not_null, filter_valid_readings
from lanewise.schemas import Table

ROUTE_SKETCHES = Table(
    "daily_route_sketches", {"date": "DATE", "readings": "BIGINT", "routes": "BINARY"}
)

# 2^14 registers: about 8 KB per daily sketch, with a standard error of 0.8 percent.
_REGISTER_BITS = 14
_MERGE_TASKS = 256


def approx_duration_percentiles(
    traffic: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate each route's p50, p90 and p99 travel times, with a relative rank error of at most ``rank_error``."""
    estimates = F.percentile_approx(
        "duration", [0.5, 0.9, 0.99], math.ceil(1 / rank_error)
    )
    percentile_cols = (
        estimates[index].alias(name) for index, name in enumerate(("p50", "p90", "p99"))
    )
    return (
        filter_valid_readings(traffic)
        .groupBy("route_code")
        .agg(F.count("*").alias("readings"), *percentile_cols)
    )


def daily_route_sketches(traffic: DataFrame) -> DataFrame:
    """Build one ``ROUTE_SKETCHES`` row per day, with the reading count and a HyperLogLog sketch of route codes."""
    # Hash route codes first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("route_code"), _REGISTER_BITS)
    grouped = filter_not_null(traffic, "date", "route_code").groupBy("date")
    return grouped.agg(F.count("*").alias("readings"), sketch.alias("routes"))


def approx_active_routes(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct route count per day, week, month and overall, using only the daily sketches."""
    periods = sketches.select(
        "*", explode_periods("date", "day", "week", "month", "all")
    )
    return periods.groupBy("grain", "period_start").agg(
        F.sum("readings").alias("readings"),
        F.hll_sketch_estimate(F.hll_union_agg("routes")).alias("active_routes"),
    )


def approx_busiest_routes(traffic: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return heavy hitters: every route with at least ``min_share`` of all readings, and none below half that share."""
    # The sketch's count error is below 3.5 / max_items_tracked of all rows, i.e. under an eighth of min_share.
    max_items_tracked = F.lit(math.ceil(28 / min_share))
    top_k = F.lit(math.ceil(2 / min_share))
    # Merge sketches in two stages so that no single task receives one from every input file.
    grouped = filter_not_null(traffic, "route_code").groupBy(
        F.spark_partition_id() % _MERGE_TASKS
    )
    partial_sketches = grouped.agg(
        F.call_function(
            "approx_top_k_accumulate", F.col("route_code"), max_items_tracked
        ).alias("sketch"),
        F.count("*").alias("rows"),
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_items_tracked
    )
    # Group by a constant so that empty input, which has no sketch to read, produces no rows.
    top_routes = partial_sketches.groupBy(F.lit(True)).agg(
        F.call_function("approx_top_k_estimate", merged_sketch, top_k).alias("leaders"),
        F.sum("rows").alias("total_readings"),
    )
    estimates = top_routes.select(
        F.inline("leaders").alias("route_code", "estimated_readings"), "total_readings"
    )
    return estimates.filter(
        F.col("estimated_readings") >= 0.75 * min_share * F.col("total_readings")
    )
