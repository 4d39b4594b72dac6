"""Queries that run each date and time function in isolation on a data folder to inspect its output on real data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.data_folder import DataFolder
from lanewise.functions import clock, parsing


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed row's raw date string and parsed date."""
    feed = DataFolder(spark, data_dir).feed
    return feed.select(
        "line_id", F.col("date").alias("date_text"), parsing.parse_date().alias("date")
    )


def parse_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed row's raw time string and parsed timestamp on 1970-01-01."""
    feed = DataFolder(spark, data_dir).feed
    return feed.select(
        "line_id",
        F.col("time").alias("time_text"),
        parsing.parse_time_of_day().alias("time"),
    )


def format_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed row's date in the yyyy-MM-dd format used by the landing zone."""
    return DataFolder(spark, data_dir).feed.select(
        "line_id", clock.format_date(parsing.parse_date()).alias("iso_date")
    )


def timestamp_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed row's arrival date."""
    arrival_date = clock.timestamp_to_date("arrived_at")
    return DataFolder(spark, data_dir).feed.select(
        "line_id", arrival_date.alias("arrival_date")
    )


def previous_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch date (the previous day) for the run on each feed row's arrival date."""
    batch_date = clock.previous_day(clock.timestamp_to_date("arrived_at"))
    return DataFolder(spark, data_dir).feed.select(
        "line_id", batch_date.alias("batch_date")
    )


def hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour of day used to aggregate each reading."""
    return DataFolder(spark, data_dir).traffic.select(
        "date", clock.time_text(), "route_code", clock.hour_of_day()
    )


def cast_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each reading's duration and distance to double, the type used for averages in the summary tables."""
    measures = (F.col(name).cast("double") for name in ("duration", "distance"))
    return DataFolder(spark, data_dir).traffic.select("date", "route_code", *measures)
