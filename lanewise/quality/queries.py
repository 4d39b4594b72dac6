"""Data quality queries that run against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lanewise.data_folder import DataFolder
from lanewise.quality import collectors, coverage, intake, route_codes


def collector_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each feed failed, was stale, was duplicated or was healthy on each run date."""
    return collectors.collector_health(DataFolder(spark, data_dir).downloads)


def feed_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily feed latency percentiles, to help choose the landing cutoff hour."""
    return collectors.feed_arrival_delays(DataFolder(spark, data_dir).feed)


def conflicting_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting travel times reported for the same route and timestamp."""
    return collectors.conflicting_readings(DataFolder(spark, data_dir).traffic)


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report differences between download headers and the expected schema."""
    return intake.feed_schema_drift(DataFolder(spark, data_dir).downloads)


def parse_date_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the feed's distinct date strings with their row counts and, where parseable, their ISO dates."""
    return intake.date_spellings(DataFolder(spark, data_dir).feed)


def late_rows_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed rows per day that missed the cutoff for write-once landing."""
    return intake.late_rows_by_day(DataFolder(spark, data_dir).feed)


def reconcile_feed_with_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched, feed-only and landed-only readings per batch date."""
    data = DataFolder(spark, data_dir)
    return intake.reconcile_feed_with_landed(data.feed, data.landed_lines)


def audit_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each landed file that the positional bronze read would silently corrupt."""
    return intake.audit_landed_files(DataFolder(spark, data_dir).landed_lines)


def check_column_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check string columns for length violations that would fail a load."""
    data = DataFolder(spark, data_dir)
    return route_codes.check_column_lengths(
        {name: data.read(name) for name in ("traffic", "routes", "route_edits")}
    )


def route_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unknown, unused and duplicate route codes, and how much each inflates the summary counts."""
    data = DataFolder(spark, data_dir)
    return route_codes.route_code_audit(data.traffic, data.routes)


def suggest_route_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest known routes for codes with typos or incorrect casing."""
    data = DataFolder(spark, data_dir)
    return route_codes.suggest_route_matches(data.traffic, data.routes)


def profile_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each measure's null count, distinct count, range and mean per day."""
    return coverage.profile_measures(DataFolder(spark, data_dir).traffic)


def daily_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag dates with no rows or unusually low volume."""
    return coverage.daily_volume_check(DataFolder(spark, data_dir).traffic)


def route_day_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily coverage for every known route, including days on which it has no readings."""
    data = DataFolder(spark, data_dir)
    return coverage.route_day_coverage(data.traffic, data.routes)


def collection_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps between a route's readings that are much longer than its median gap."""
    return coverage.collection_gaps(DataFolder(spark, data_dir).traffic)
