"""Profiling, volume and completeness checks for the loaded traffic history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanewise.functions.clock import HOUR, moment, moment_to_timestamp
from lanewise.operators.quantiles import exact_median
from lanewise.operators.rows import filter_not_null, union_all
from lanewise.session import checkpoint

MEASURES = ("duration", "distance", "temp", "realfeel", "humidity", "aqi")


def profile_measures(traffic: DataFrame) -> DataFrame:
    """Compute row, null and exact distinct counts, plus min, max and mean, per date and measure."""
    values = traffic.select("date", *(F.col(name).cast("double") for name in MEASURES))
    histogram = (
        values.unpivot("date", MEASURES, "measure", "value")
        .groupBy("date", "measure", "value")
        .count()
    )
    value, count = F.col("value"), F.col("count")
    non_null_count = F.zeroifnull(F.sum(F.when(value.isNotNull(), count)))
    # All measures have at most two decimal places, so this sum is exact and independent of row order.
    total = F.sum(value.cast("decimal(12,2)") * count).cast("double")
    return histogram.groupBy("date", "measure").agg(
        F.sum(count).alias("row_count"),
        (F.sum(count) - non_null_count).alias("null_count"),
        F.count(value).alias("distinct_count"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.try_divide(total, non_null_count).alias("avg_value"),
    )


def daily_volume_check(traffic: DataFrame, lookback_days: int = 7) -> DataFrame:
    """Label each date in the data's range 'empty', 'thin' (under half the trailing average row count) or 'ok'."""
    counts = checkpoint(filter_not_null(traffic, "date").groupBy("date").count())
    date_range = counts.agg(F.sequence(F.min("date"), F.max("date")).alias("dates"))
    date_spine = date_range.select(F.posexplode("dates").alias("days_before", "date"))
    # Fan out each daily count to the dates whose lookback window includes it, to avoid sorting the date spine.
    target_dates = F.sequence("date", F.date_add("date", lookback_days))
    lagged_counts = counts.select(
        "count", F.posexplode(target_dates).alias("age", "date")
    )
    trailing_total = F.zeroifnull(F.sum(F.when(F.col("age") > 0, F.col("count"))))
    by_date = union_all([date_spine, lagged_counts]).groupBy("date")
    volumes = by_date.agg(
        F.zeroifnull(F.sum(F.when(F.col("age") == 0, F.col("count")))).alias(
            "row_count"
        ),
        F.try_divide(
            trailing_total, F.least(F.max("days_before"), F.lit(lookback_days))
        ).alias("usual_rows"),
        F.max("days_before").isNotNull().alias("in_span"),
    )
    row_count = F.col("row_count")
    status = (
        F.when(row_count == 0, "empty")
        .when(row_count < F.col("usual_rows") / 2, "thin")
        .otherwise("ok")
    )
    return volumes.filter("in_span").drop("in_span").withColumn("status", status)


def route_day_coverage(traffic: DataFrame, routes: DataFrame) -> DataFrame:
    """Count readings and hours covered for each route in ``routes`` and date in ``traffic``, filling gaps with 0."""
    readings = filter_not_null(traffic, "date")
    is_usable = F.col("duration") > 0
    hour_bit = F.call_function("shiftleft", F.lit(1), F.hour("time"))
    observed = readings.groupBy("route_code", "date").agg(
        F.count("*").alias("readings"),
        F.count_if(is_usable).alias("usable_readings"),
        F.bit_count(F.bit_or(F.when(is_usable, hour_bit))).alias("hours_covered"),
    )
    # The array has one element per date, so it stays small regardless of the row count.
    all_dates = readings.select("date").distinct().agg(F.collect_list("date")).scalar()
    expected = (
        filter_not_null(routes, "route_code")
        .select("route_code")
        .distinct()
        .withColumn("date", F.explode(all_dates))
    )
    return expected.join(observed, ["route_code", "date"], "left").fillna(0)


def collection_gaps(
    traffic: DataFrame, min_seconds: int = HOUR, median_multiplier: float = 3
) -> DataFrame:
    """Find gaps longer than both ``min_seconds`` and ``median_multiplier`` times the route's median gap."""
    gaps = _consecutive_timestamps(traffic).withColumn(
        "gap_seconds", F.col("moment") - F.col("previous")
    )
    median_gaps = exact_median(gaps, ["route_code"], "gap_seconds", "usual_seconds")
    # A route has only a few long gaps per day regardless of polling frequency, so this join is not skewed.
    long_gaps = gaps.filter(F.col("gap_seconds") > min_seconds).join(
        median_gaps, "route_code"
    )
    return long_gaps.filter(
        F.col("gap_seconds") > median_multiplier * F.col("usual_seconds")
    ).select(
        "route_code",
        moment_to_timestamp("previous").alias("silent_from"),
        moment_to_timestamp("moment").alias("silent_to"),
        "gap_seconds",
        "usual_seconds",
    )


def _consecutive_timestamps(traffic: DataFrame) -> DataFrame:
    """Return (route_code, previous, moment) for each pair of consecutive distinct timestamps of a route.

    A day has at most 86,400 distinct timestamps regardless of polling frequency, so each route-day fits
    in one sorted array. Only its first and last timestamps go through the cross-day window.
    """
    by_route_day = filter_not_null(traffic, "date", "time", "route_code").groupBy(
        "route_code", "date"
    )
    daily_timestamps = checkpoint(
        by_route_day.agg(F.sort_array(F.collect_set(moment())).alias("moments"))
    )

    n_pairs = F.size("moments") - 1
    starts = F.slice("moments", 1, n_pairs).alias("previous")
    ends = F.slice("moments", 2, n_pairs).alias("moment")
    intraday = daily_timestamps.select(
        "route_code", F.inline(F.arrays_zip(starts, ends))
    )

    bounds = daily_timestamps.select(
        "route_code",
        F.array_min("moments").alias("moment"),
        F.array_max("moments").alias("last"),
    )
    previous_end = F.lag("last").over(
        Window.partitionBy("route_code").orderBy("moment")
    )
    cross_day = filter_not_null(
        bounds.select("route_code", previous_end.alias("previous"), "moment"),
        "previous",
    )
    return intraday.unionByName(cross_day)
