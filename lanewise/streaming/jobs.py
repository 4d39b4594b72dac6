"""Registry of schedulable streaming jobs, keyed by the table that each maintains from a data folder."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql.streaming import StreamingQuery

from lanewise.data_folder import DataFolder
from lanewise.operators.rows import parse_dated_readings
from lanewise.operators.summaries import DAILY, HOURLY, SLIDING
from lanewise.schemas import Table
from lanewise.sinks.layer import Layer
from lanewise.streaming import ingest, monitoring, summaries
from lanewise.streaming.delivery import Trigger


class StreamJob(NamedTuple):
    """A target table and the function that starts its stream. Restarting on the same layer resumes the stream."""

    table: Table
    start: Callable[[DataFolder, Layer, Trigger], StreamingQuery]


def _start_daily_summary(
    data: DataFolder, store: Layer, trigger: Trigger
) -> StreamingQuery:
    return summaries.maintain_summary(
        data.stream("traffic"), data.routes, DAILY, store, trigger
    )


def _start_hourly_summary(
    data: DataFolder, store: Layer, trigger: Trigger
) -> StreamingQuery:
    return summaries.maintain_summary(
        parse_dated_readings(data.stream("traffic_feed")),
        data.routes,
        HOURLY,
        store,
        trigger,
    )


def _start_sliding_windows(
    data: DataFolder, store: Layer, trigger: Trigger
) -> StreamingQuery:
    return summaries.maintain_sliding_windows(data.stream("traffic"), store, trigger)


def _start_distinct_feed(
    data: DataFolder, store: Layer, trigger: Trigger
) -> StreamingQuery:
    return ingest.dedupe_feed(data.stream("traffic_feed"), store, trigger)


def _start_route_status(
    data: DataFolder, store: Layer, trigger: Trigger
) -> StreamingQuery:
    return monitoring.maintain_route_status(data.stream("traffic_feed"), store, trigger)


def _start_slowdown_alerts(
    data: DataFolder, store: Layer, trigger: Trigger
) -> StreamingQuery:
    return monitoring.raise_slowdown_alerts(
        data.stream("traffic_feed"), data.traffic, store, trigger
    )


DAILY_SUMMARY = StreamJob(DAILY.partial_table, _start_daily_summary)
HOURLY_SUMMARY = StreamJob(HOURLY.partial_table, _start_hourly_summary)
SLIDING_WINDOWS = StreamJob(SLIDING.partial_table, _start_sliding_windows)
DISTINCT_FEED = StreamJob(ingest.DISTINCT_FEED, _start_distinct_feed)
ROUTE_STATUS = StreamJob(monitoring.ROUTE_STATUS, _start_route_status)
SLOWDOWN_ALERTS = StreamJob(monitoring.SLOWDOWN_ALERTS, _start_slowdown_alerts)

JOBS_BY_TABLE = {
    job.table.name: job
    for job in (
        DAILY_SUMMARY,
        HOURLY_SUMMARY,
        SLIDING_WINDOWS,
        DISTINCT_FEED,
        ROUTE_STATUS,
        SLOWDOWN_ALERTS,
    )
}
