"""Data quality checks for collector availability, latency and consistency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions.clock import (
    moment,
    moment_to_timestamp,
    previous_day,
    timestamp_to_date,
)
from lanewise.operators.quantiles import exact_quantiles
from lanewise.operators.rows import apply_types, filter_not_null
from lanewise.sources.feeds import records_with_verdict


def collector_health(downloads: DataFrame) -> DataFrame:
    """Summarise download attempts and the resulting batch status per feed and run date.

    ``status`` is the first that applies: 'failed' (no valid response), 'stale' (no response has rows for
    the batch date), 'doubled' (multiple responses do, so duplicate rows are landed) or 'ok'.
    """
    records = records_with_verdict(downloads, "fetched_at").withColumn(
        "run_date", timestamp_to_date("fetched_at")
    )
    attempts = records.groupBy(
        "download_id", "url", "fetched_at", "run_date", "verdict"
    ).agg(
        F.count_if(F.col("day") == previous_day("run_date")).alias("batch_rows"),
        F.max("day").alias("last_day"),
    )
    n_valid = F.count_if(F.col("verdict") == "ok")
    n_fresh = F.count_if(F.col("batch_rows") > 0)
    status = (
        F.when(n_valid == 0, "failed")
        .when(n_fresh == 0, "stale")
        .when(n_fresh > 1, "doubled")
        .otherwise("ok")
    )
    return attempts.groupBy("url", "run_date").agg(
        F.count("*").alias("attempts"),
        n_valid.alias("usable_answers"),
        F.max_by("verdict", F.struct("fetched_at", "download_id")).alias(
            "last_verdict"
        ),
        F.max("last_day").alias("last_day"),
        status.alias("status"),
    )


def feed_arrival_delays(feed: DataFrame) -> DataFrame:
    """Compute daily percentiles of the delay from event time to feed arrival, in whole minutes.

    The percentiles show how long landing must wait for a day's data to be nearly complete. A negative
    ``least_minutes`` indicates clock skew: a collector's clock is running ahead.
    """
    arrival = moment(timestamp_to_date("arrived_at"), "arrived_at")
    delays = apply_types(feed).select(
        "date", F.floor((arrival - moment()) / 60).alias("minutes")
    )
    quantiles = {
        "least_minutes": 0,
        "median_minutes": 0.5,
        "p95_minutes": 0.95,
        "p99_minutes": 0.99,
        "most_minutes": 1,
    }
    return exact_quantiles(delays, ["date"], "minutes", quantiles)


def conflicting_readings(traffic: DataFrame) -> DataFrame:
    """Find conflicting durations for the same route and timestamp. The summaries count all such readings."""
    readings = filter_not_null(traffic, "date", "time", "route_code", "duration")
    duration_stats = readings.groupBy("route_code", moment().alias("observed_at")).agg(
        F.count("*").alias("readings"),
        F.min("duration").alias("min_duration"),
        F.max("duration").alias("max_duration"),
    )
    conflicts = duration_stats.filter(F.col("min_duration") < F.col("max_duration"))
    return conflicts.withColumn("observed_at", moment_to_timestamp("observed_at"))
