"""Streaming queries over a data folder. Each processes all available input and returns the stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lanewise.data_folder import DataFolder
from lanewise.operators.rows import with_time_text
from lanewise.plans.warehouse import Warehouse
from lanewise.schemas import BRONZE_TRAFFIC, DAILY_SUMMARY, FEED_FIELDS
from lanewise.session import scratch_dir
from lanewise.sinks.files import write_csv
from lanewise.sinks.landing_zone import LandingZone
from lanewise.sinks.layer import Layer
from lanewise.sources.csv_files import read_csv
from lanewise.streaming import ingest, jobs
from lanewise.streaming.catch_up import catch_up
from lanewise.streaming.delivery import AVAILABLE_NOW


def stream_land_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed, including late rows, to CSV partitioned by event date and return the landed rows."""
    feed = DataFolder(spark, data_dir).stream("traffic_feed")
    work_dir = scratch_dir(spark, "landing")
    ingest.land_feed(
        feed, f"{work_dir}/data", f"{work_dir}/checkpoint"
    ).awaitTermination()
    return read_csv(
        spark, f"{work_dir}/data", ingest.STREAMED_LANDING, multiline=True
    ).select("line_id", *FEED_FIELDS)


def stream_load_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load landed files into bronze and return the bronze traffic table."""
    zone = LandingZone.restored(DataFolder(spark, data_dir).landed_lines)
    bronze = Layer.scratch(spark, BRONZE_TRAFFIC)
    ingest.load_bronze(zone.root.path, bronze).awaitTermination()
    return with_time_text(bronze.read(BRONZE_TRAFFIC.name))


def stream_feed_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the streaming feed, including late rows, through all layers and return the gold daily summary."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    routes_dir = scratch_dir(spark, "routes")
    write_csv(data.routes, routes_dir)
    catch_up(warehouse, data.stream("traffic_feed"), routes_dir)
    return warehouse.gold.read(DAILY_SUMMARY.name)


def stream_dedupe_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the streaming feed and return the distinct readings."""
    return _run_to_completion(
        jobs.DISTINCT_FEED, DataFolder(spark, data_dir)
    ).withColumnRenamed("date_text", "date")


def stream_daily_route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily summary from a stream of historical readings."""
    return _run_to_completion(jobs.DAILY_SUMMARY, DataFolder(spark, data_dir))


def stream_hourly_traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the hour-of-day summary directly from the raw feed."""
    return _run_to_completion(jobs.HOURLY_SUMMARY, DataFolder(spark, data_dir))


def stream_sliding_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each route's travel times over two-hour windows with a one-hour slide."""
    return _run_to_completion(jobs.SLIDING_WINDOWS, DataFolder(spark, data_dir))


def stream_latest_route_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a status table with the latest travel time for each route."""
    return _run_to_completion(jobs.ROUTE_STATUS, DataFolder(spark, data_dir))


def stream_slowdown_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on incoming readings whose duration far exceeds the historical median for their route and hour."""
    return _run_to_completion(jobs.SLOWDOWN_ALERTS, DataFolder(spark, data_dir))


def _run_to_completion(job: jobs.StreamJob, data: DataFolder) -> DataFrame:
    store = Layer.scratch(data.spark, job.table)
    job.start(data, store, AVAILABLE_NOW).awaitTermination()
    return store.read(job.table.name)
