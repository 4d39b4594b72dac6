"""Sink queries over a data folder. Each writes to a scratch location and reads the result back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.data_folder import DataFolder
from lanewise.functions.clock import timestamp_to_date
from lanewise.operators.rows import drop_weather, with_time_text
from lanewise.schemas import BRONZE_ROUTES, BRONZE_TRAFFIC, SILVER_TRAFFIC
from lanewise.session import scratch_dir, unique_name
from lanewise.sinks import catalog
from lanewise.sinks.files import write_parquet
from lanewise.sinks.landing_zone import LandingZone
from lanewise.sources.jdbc import Database

EARLIER_LOAD_END = dt.date(2023, 12, 4)


def sink_csv_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed to a landing zone as date-partitioned CSV."""
    zone = LandingZone(spark, scratch_dir(spark, "landing"))
    zone.land(DataFolder(spark, data_dir).feed)
    return zone.read()


def sink_skip_existing(
    spark: SparkSession, data_dir: str, first_run: dt.date = dt.date(2024, 1, 12)
) -> DataFrame:
    """Land the rows that arrived before ``first_run``, then the full feed, skipping existing partitions."""
    feed_df = DataFolder(spark, data_dir).feed
    zone = LandingZone(spark, scratch_dir(spark, "landing"))
    zone.land(feed_df.filter(timestamp_to_date("arrived_at") < first_run.isoformat()))
    zone.land(feed_df)
    return zone.read()


def sink_parquet_overwrite(
    spark: SparkSession, data_dir: str, cutoff_date: dt.date = EARLIER_LOAD_END
) -> DataFrame:
    """Stage the readings before ``cutoff_date`` as Parquet, then overwrite them with the full history."""
    readings_df = drop_weather(DataFolder(spark, data_dir).traffic)
    path = scratch_dir(spark, "staging")
    write_parquet(readings_df.filter(F.col("date") < cutoff_date.isoformat()), path)
    write_parquet(readings_df, path)
    return with_time_text(spark.read.schema(SILVER_TRAFFIC.schema).parquet(path))


def ensure_namespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the routes into a new catalog schema, then repeat the schema creation, which is idempotent."""
    namespace = unique_name("bronze")
    location = scratch_dir(spark, "schema")
    catalog.ensure_namespace(spark, namespace, location)
    table_name = catalog.ensure_table(
        spark, namespace, BRONZE_ROUTES, f"{location}/routes"
    )
    catalog.append_by_name(DataFolder(spark, data_dir).routes, table_name)
    catalog.ensure_namespace(spark, namespace, location)
    return spark.table(table_name)


def ensure_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the readings into a new typed catalog table, then repeat the table creation, which is idempotent."""
    namespace = unique_name("silver")
    location = scratch_dir(spark, "schema")
    table = SILVER_TRAFFIC.without_limits()
    catalog.ensure_namespace(spark, namespace, location)
    table_name = catalog.ensure_table(spark, namespace, table, f"{location}/traffic")
    catalog.append_by_name(DataFolder(spark, data_dir).traffic, table_name)
    return with_time_text(
        spark.table(
            catalog.ensure_table(spark, namespace, table, f"{location}/traffic")
        )
    )
