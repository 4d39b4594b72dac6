"""Extract daily batches from the feed and write them idempotently to the landing zone."""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions.clock import format_date
from lanewise.functions.parsing import parse_date
from lanewise.operators.rows import filter_days
from lanewise.sinks.landing_zone import LandingZone
from lanewise.sources.feeds import feed_rows, require_accepted

log = logging.getLogger(__name__)

WRITTEN = "written"
EMPTY = "empty"
ALREADY_EXISTS = "already_exists"


@dataclass(frozen=True)
class LandingReport:
    """The result of landing one day. ``rows`` is the record count in its folder afterwards."""

    day: dt.date
    rows: int
    location: str
    status: str


def batch_day(run_date: dt.date) -> dt.date:
    """Return the day before ``run_date``, which is the latest complete day."""
    return run_date - dt.timedelta(days=1)


def land_daily_batch(
    downloads: DataFrame, zone: LandingZone, run_date: dt.date, *, strict: bool = False
) -> LandingReport:
    """Land the batch day's rows from all valid downloads.

    Error and HTML responses are skipped; with ``strict`` they fail the job before anything is written.
    """
    if strict:
        require_accepted(downloads)
    day = batch_day(run_date)
    return land_day(feed_rows(downloads, day), zone, day)


def land_day(feed: DataFrame, zone: LandingZone, day: dt.date) -> LandingReport:
    """Land one day of the feed, skipping it if it is empty or already landed."""
    batch = filter_days(feed, day, day)
    iso_date = day.isoformat()
    if zone.land(batch, rebalance=False):
        status = WRITTEN
    else:
        status = EMPTY if batch.isEmpty() else ALREADY_EXISTS
    row_count = (
        zone.read([iso_date]).count() if zone.folder(iso_date).holds_data() else 0
    )
    report = LandingReport(day, row_count, zone.folder(iso_date).path, status)
    log.info("%s", report)
    return report


def backfill(
    feed: DataFrame, zone: LandingZone, start: dt.date, end: dt.date
) -> DataFrame:
    """Land the missing days from ``start`` to ``end``, inclusive, in one pass and report each day's status.

    ``feed_rows`` is a day's row count in the feed and ``landed_rows`` its count in the landing zone.
    Landed days are immutable, so late-arriving rows make the two differ.
    """
    if start > end:
        raise ValueError(f"the first day, {start}, is after the last, {end}")
    batch = filter_days(feed, start, end)
    new_days = zone.land(batch)
    existing_days = [
        day
        for day in zone.days()
        if start.isoformat() <= day <= end.isoformat() and day not in new_days
    ]

    day = F.date_add(F.lit(start.isoformat()), F.col("id").cast("int"))
    calendar = feed.sparkSession.range((end - start).days + 1).select(day.alias("date"))
    feed_counts = batch.groupBy(parse_date().alias("date")).agg(
        F.count("*").alias("feed_rows")
    )
    counts = (
        calendar.join(feed_counts, "date", "left")
        .join(zone.count_rows(existing_days), "date", "left")
        .fillna(0)
    )
    is_new = format_date().isin(new_days)
    return counts.select(
        F.col("date").alias("batch_date"),
        F.when(F.col("feed_rows") == 0, EMPTY)
        .when(is_new, WRITTEN)
        .otherwise(ALREADY_EXISTS)
        .alias("status"),
        "feed_rows",
        F.when(is_new, F.col("feed_rows"))
        .otherwise(F.col("count"))
        .alias("landed_rows"),
    )
