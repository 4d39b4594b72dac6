"""Warehouse jobs over a data folder. Each runs in a scratch warehouse and returns the data it wrote."""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.data_folder import DataFolder
from lanewise.errors import LoadError, ValueTooLongError
from lanewise.operators.rows import filter_days, union_all, with_time_text
from lanewise.plans import bronze, gold, landing, nightly, silver
from lanewise.plans.screening import ValidatedFeed
from lanewise.plans.warehouse import LAYER_TABLES, Warehouse
from lanewise.schemas import DAILY_SUMMARY, HOURLY_SUMMARY
from lanewise.session import checkpoint, scratch_dir
from lanewise.sinks.files import write_csv
from lanewise.sinks.landing_zone import LandingZone
from lanewise.sources.jdbc import Database

log = logging.getLogger(__name__)

RUN_DATE = dt.date(2024, 1, 16)


def land_daily_batch(
    spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Land the downloaded feed rows for the day before ``run_date`` and read them back."""
    zone = LandingZone(spark, scratch_dir(spark, "landing"))
    landing.land_daily_batch(DataFolder(spark, data_dir).downloads, zone, run_date)
    return zone.read()


def backfill_missed_days(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = dt.date(2024, 1, 8),
    end: dt.date = dt.date(2024, 1, 21),
) -> DataFrame:
    """Backfill the days missing from the landing zone and report each day's status."""
    data = DataFolder(spark, data_dir)
    return landing.backfill(
        data.feed, LandingZone.restored(data.landed_lines), start, end
    )


def ingest_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the bronze load: read every CSV source and return row and non-null counts per column."""
    profiles = []
    for name, df in bronze.ingest(
        spark, _csv_sources(DataFolder(spark, data_dir))
    ).items():
        counts = df.agg(
            F.count("*").alias("row_count"),
            *(F.count(column).alias(column) for column in df.columns),
        )
        labelled_df = counts.withColumn("table_name", F.lit(name))
        profiles.append(
            labelled_df.unpivot(
                ["table_name", "row_count"], df.columns, "column_name", "filled_values"
            )
        )
    return union_all(profiles).select(
        "table_name", "column_name", "row_count", "filled_values"
    )


def load_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed files and the route list as bronze tables, and return bronze traffic."""
    layer = Warehouse.scratch(spark).bronze
    bronze.load_bronze(_csv_sources(DataFolder(spark, data_dir)), layer)
    return with_time_text(layer.read("traffic"))


def type_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed and quarantine malformed rows; return all rows typed, with their ``bad_fields``."""
    validated_feed = ValidatedFeed(spark, scratch_dir(spark, "screened_feed"))
    validated_feed.replace(DataFolder(spark, data_dir).feed)
    return with_time_text(validated_feed.all_rows())


def build_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both silver tables and return silver traffic, which is empty if a value exceeds its length limit."""
    layer = Warehouse.scratch(spark, in_catalog=True, enforce_lengths=True).silver
    try:
        silver.build_silver(DataFolder(spark, data_dir), layer, rebalance=True)
    except ValueTooLongError as error:
        log.error("silver was not published: %s", error)
    return with_time_text(layer.read("traffic"))


def build_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both gold summaries and return their union, which is empty if a value exceeds its length limit."""
    layer = Warehouse.scratch(spark, in_catalog=True, enforce_lengths=True).gold
    try:
        gold.build_gold(DataFolder(spark, data_dir), layer)
    except ValueTooLongError as error:
        log.error("gold was not published: %s", error)
    snapshot = layer.latest()
    combined_df = union_all(
        snapshot.read(table.name).withColumn("summary", F.lit(label))
        for label, table in (("daily", DAILY_SUMMARY), ("hourly", HOURLY_SUMMARY))
    )
    keys = ["summary", "date", "route_code", "route_name", "hour_of_day"]
    return combined_df.select(
        *keys, *(column for column in DAILY_SUMMARY.columns if column not in keys)
    )


def feed_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four stages on the full feed in an empty warehouse and return the gold daily summary."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    nightly.run(warehouse, data.feed, _routes_folder(data))
    return warehouse.gold.read(DAILY_SUMMARY.name)


def resume_daily_run(
    spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Simulate recovery: stop a nightly run before gold, resume it, then rerun it. Return the hourly summary."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    nightly.import_history(warehouse, data)
    day = landing.batch_day(run_date)
    for last_stage in ("silver", "gold", "gold"):
        nightly.run(
            warehouse, filter_days(data.feed, day, day), through=last_stage, day=day
        )
    return warehouse.gold.read(HOURLY_SUMMARY.name)


def _routes_folder(data: DataFolder) -> str:
    folder = scratch_dir(data.spark, "routes")
    write_csv(data.routes, folder)
    return folder


def _csv_sources(data: DataFolder) -> list[bronze.CsvSource]:
    return bronze.csv_sources(
        LandingZone.restored(data.landed_lines), _routes_folder(data)
    )
