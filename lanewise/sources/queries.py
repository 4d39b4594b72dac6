"""Source queries over a data folder. Input tables are staged first if a reader needs files or a database."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lanewise.data_folder import DataFolder
from lanewise.operators.rows import apply_types, with_iso_dates, with_time_text
from lanewise.operators.summaries import control_totals
from lanewise.schemas import BRONZE_ROUTES, BRONZE_TRAFFIC, FEED_FIELDS, SILVER_TRAFFIC
from lanewise.session import scratch_dir
from lanewise.sinks.files import rebalance_by_day, write_csv
from lanewise.sinks.landing_zone import LandingZone
from lanewise.sources import feeds
from lanewise.sources.csv_files import read_csv, read_partitioned_csv
from lanewise.sources.jdbc import Database


def scan_csv_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each download's validation result and, if it is valid, its record count and date range."""
    return feeds.scan_downloads(DataFolder(spark, data_dir).downloads)


def scan_csv_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each accepted download from all of its values."""
    return feeds.infer_column_types(DataFolder(spark, data_dir).downloads)


def scan_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed files with the declared schema, matching columns by position and nulling malformed fields."""
    zone = LandingZone.restored(DataFolder(spark, data_dir).landed_lines)
    return with_time_text(read_csv(spark, zone.root.path, BRONZE_TRAFFIC))


def scan_csv_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feed as CSV with dates only in the partition paths, then read it back as one typed table."""
    export_dir = scratch_dir(spark, "feed")
    feed_df = with_iso_dates(DataFolder(spark, data_dir).feed.select(*FEED_FIELDS))
    write_csv(rebalance_by_day(feed_df), export_dir, "date")
    return with_time_text(
        apply_types(
            read_partitioned_csv(spark, export_dir, BRONZE_TRAFFIC, multiline=True)
        )
    )


def load_routes_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the route list through CSV. Text is preserved, except that empty strings become null."""
    export_dir = scratch_dir(spark, "routes")
    write_csv(DataFolder(spark, data_dir).routes, export_dir)
    return read_csv(spark, export_dir, BRONZE_ROUTES, multiline=True)


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the traffic history from Parquet."""
    return with_time_text(DataFolder(spark, data_dir).traffic)
