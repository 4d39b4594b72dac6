"""Queries over a data folder: the daily and hourly summaries, and each of their intermediate steps."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from lanewise.data_folder import DataFolder
from lanewise.errors import EmptyBatchError
from lanewise.operators import routes, rows, summaries
from lanewise.operators.sizing import estimate_num_partitions
from lanewise.schemas import SILVER_ROUTES

log = logging.getLogger(__name__)

BATCH_DAY = dt.date(2024, 1, 15)


def daily_route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the record count, mean/min/max travel time and mean distance per route and day."""
    data = DataFolder(spark, data_dir)
    return summaries.daily_route_summary(data.traffic, data.routes)


def hourly_traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate travel times by route and hour of day over the full history."""
    data = DataFolder(spark, data_dir)
    return summaries.hourly_traffic_summary(data.traffic, data.routes)


def join_route_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join route names onto the readings; unknown routes get a null name."""
    data = DataFolder(spark, data_dir)
    return rows.with_time_text(routes.join_route_names(data.traffic, data.routes))


def preview_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the traffic schema and return ten readings with the total row count, to check the table is readable."""
    traffic = DataFolder(spark, data_dir).traffic
    log.info(
        "traffic has the columns %s",
        ", ".join(f"{name} {dtype}" for name, dtype in traffic.dtypes),
    )
    return rows.with_time_text(rows.preview(traffic))


def filter_batch_date(
    spark: SparkSession, data_dir: str, day: dt.date = BATCH_DAY
) -> DataFrame:
    """Return the raw feed rows for one day."""
    return rows.filter_days(DataFolder(spark, data_dir).feed, day, day)


def require_non_empty(
    spark: SparkSession, data_dir: str, day: dt.date = BATCH_DAY
) -> DataFrame:
    """Return the typed feed rows for one day, logging an error if the batch is empty."""
    batch = rows.filter_days(DataFolder(spark, data_dir).feed, day, day)
    try:
        rows.require_non_empty(batch, f"the batch of {day}")
    except EmptyBatchError as error:
        log.error("%s", error)
    return rows.with_time_text(rows.apply_types(batch))


def drop_weather_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the weather columns from the readings to match the silver schema."""
    return rows.with_time_text(rows.drop_weather(DataFolder(spark, data_dir).traffic))


def project_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the silver schema's columns from the route list."""
    return DataFolder(spark, data_dir).routes.select(*SILVER_ROUTES.columns)


def listed_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's route code and full label, which the summaries use as the route name."""
    return routes.get_route_listings(DataFolder(spark, data_dir).routes)


def repartition_for_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition readings evenly into bounded partitions, at least one per core, regardless of input file layout."""
    traffic = DataFolder(spark, data_dir).traffic
    num_writers = max(
        estimate_num_partitions(traffic), spark.sparkContext.defaultParallelism
    )
    return rows.with_time_text(rows.repartition_for_writers(traffic, num_writers))


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings in the traffic history."""
    return rows.count_rows(DataFolder(spark, data_dir).traffic)


def first_routes(spark: SparkSession, data_dir: str, num_rows: int = 10) -> DataFrame:
    """Return the first ``num_rows`` rows of the sorted route list as a deterministic preview."""
    return (
        DataFolder(spark, data_dir)
        .routes.orderBy(*SILVER_ROUTES.columns)
        .limit(num_rows)
    )


def daily_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per route and day, including those with null measures."""
    return _daily_figure(spark, data_dir, "total_records")


def daily_mean_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean duration per route and day, ignoring nulls."""
    return _daily_figure(spark, data_dir, "avg_duration")


def daily_least_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum duration per route and day."""
    return _daily_figure(spark, data_dir, "min_duration")


def daily_greatest_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum duration per route and day."""
    return _daily_figure(spark, data_dir, "max_duration")


def daily_mean_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean distance per route and day, rounded to six decimal places."""
    return _daily_figure(spark, data_dir, "avg_distance")


def _daily_figure(spark: SparkSession, data_dir: str, metric: str) -> DataFrame:
    """Select one metric from the daily summary; Spark prunes the other aggregates and their input columns."""
    return daily_route_summary(spark, data_dir).select(*summaries.DAILY.keys, metric)
