"""Definitions of every table the library reads or writes, shared by readers, writers and DDL."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

_VARCHAR = re.compile(r"VARCHAR\((\d+)\)")


@dataclass(frozen=True)
class Table:
    """A table's name, schema and storage layout.

    ``types`` maps user-facing columns to SQL types; ``VARCHAR(n)`` declares a length limit.
    ``internal`` holds bookkeeping columns that are stored but not exposed. A ``by_day`` table is
    partitioned by its ``date`` column. ``sorted_by`` names the sort column, which enables data skipping
    for filters on it. If ``fold`` is set, the table may store partial rows, which that function
    merges on read.
    """

    name: str
    types: Mapping[str, str]
    internal: Mapping[str, str] = field(default_factory=dict)
    by_day: bool = False
    sorted_by: str | None = None
    fold: Callable[[DataFrame], DataFrame] | None = None

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def stored_types(self) -> dict[str, str]:
        return {**self.types, **self.internal}

    @property
    def partition_columns(self) -> list[str]:
        return ["date"] if self.by_day else []

    @property
    def limits(self) -> dict[str, int]:
        """The maximum length of each VARCHAR column, in characters."""
        matches = {
            name: _VARCHAR.fullmatch(sql_type) for name, sql_type in self.types.items()
        }
        return {name: int(match[1]) for name, match in matches.items() if match}

    @property
    def schema(self) -> str:
        """The stored columns as a DDL string for Spark's readers."""
        return ", ".join(
            f"`{name}` {sql_type}"
            for name, sql_type in self.without_limits().stored_types.items()
        )

    def without_limits(self) -> Table:
        return replace(
            self,
            types={
                name: _VARCHAR.sub("STRING", sql_type)
                for name, sql_type in self.types.items()
            },
        )

    def without_internal(self) -> Table:
        return replace(self, internal={})

    def as_text(self) -> Table:
        """Return a copy with every user-facing column typed as STRING."""
        return replace(self, types=dict.fromkeys(self.types, "STRING"))

    def with_columns(self, **types: str) -> Table:
        return replace(self, types={**self.types, **types})

    def named(self, name: str) -> Table:
        return replace(self, name=name)


# Warehouse column types. Durations are in minutes, distances in kilometres and temperatures in Celsius.
# `time` is a time of day stored as a timestamp on 1970-01-01.
_READING_TYPES = {
    "date": "DATE",
    "time": "TIMESTAMP_NTZ",
    "route_code": "VARCHAR(100)",
    "duration": "INT",
    "distance": "DECIMAL(10,2)",
}
_WEATHER_TYPES = {
    "temp": "DECIMAL(5,2)",
    "realfeel": "DECIMAL(5,2)",
    "humidity": "DECIMAL(5,2)",
    "rsi_flag": "STRING",
    "aqi": "DECIMAL(8,2)",
}
_ROUTE_TYPES = {
    "route_code": "VARCHAR(100)",
    "label_full": "VARCHAR(500)",
    "label_short": "VARCHAR(200)",
    "map_link": "VARCHAR(1000)",
    "accuweather_station": "VARCHAR(500)",
}
_NAMED_ROUTE_TYPES = {
    "route_code": _ROUTE_TYPES["route_code"],
    "route_name": _ROUTE_TYPES["label_full"],
}
_DURATION_METRIC_TYPES = {
    "total_records": "BIGINT",
    "avg_duration": "DOUBLE",
    "min_duration": "INT",
    "max_duration": "INT",
}

# Counts and sums are stored with each mean so it can be updated incrementally without losing precision.
_DURATION_SUM_TYPES = {"duration_count": "BIGINT", "duration_sum": "BIGINT"}
_DISTANCE_SUM_TYPES = {"distance_count": "BIGINT", "distance_sum": "DECIMAL(22,2)"}

BRONZE_TRAFFIC = Table(
    "traffic", _READING_TYPES | _WEATHER_TYPES, by_day=True
).without_limits()
BRONZE_ROUTES = Table("routes", _ROUTE_TYPES).without_limits()
SILVER_TRAFFIC = Table("traffic", _READING_TYPES, by_day=True)
SILVER_ROUTES = Table("routes", _ROUTE_TYPES)
DAILY_SUMMARY = Table(
    "daily_route_summary",
    {
        "date": "DATE",
        **_NAMED_ROUTE_TYPES,
        **_DURATION_METRIC_TYPES,
        "avg_distance": "DOUBLE",
    },
    internal=_DURATION_SUM_TYPES | _DISTANCE_SUM_TYPES,
    by_day=True,
)
HOURLY_SUMMARY = Table(
    "hourly_traffic_summary",
    {**_NAMED_ROUTE_TYPES, "hour_of_day": "INT", **_DURATION_METRIC_TYPES},
    internal=_DURATION_SUM_TYPES,
)
# Partial aggregates used to rebuild the hourly summary after a correction; `date` is the first day of the month.
MONTHLY_HOURS = Table(
    "monthly_hours",
    {"date": "DATE", "route_code": "STRING", "hour_of_day": "INT"},
    internal={
        "total_records": "BIGINT",
        "min_duration": "INT",
        "max_duration": "INT",
        **_DURATION_SUM_TYPES,
    },
    by_day=True,
)
SLIDING_SUMMARY = Table(
    "sliding_durations",
    {"route_code": "STRING", "window_start": "TIMESTAMP_NTZ", **_DURATION_METRIC_TYPES},
    internal={"date": "DATE", **_DURATION_SUM_TYPES},
    by_day=True,
)

WEATHER_COLUMNS = list(_WEATHER_TYPES)
FEED_FIELDS = BRONZE_TRAFFIC.columns
FEED_HEADER = ",".join(FEED_FIELDS)

LANDED_TRAFFIC = BRONZE_TRAFFIC.as_text()
TRAFFIC_FEED = Table(
    "traffic_feed",
    {"line_id": "BIGINT", "arrived_at": "TIMESTAMP_NTZ", **LANDED_TRAFFIC.types},
)
ROUTE_EDITS = Table(
    "route_edits",
    {
        "edit_id": "BIGINT",
        "changed_at": "TIMESTAMP_NTZ",
        "deleted": "BOOLEAN",
        **BRONZE_ROUTES.types,
    },
)
LANDED_LINES = Table(
    "landed_lines",
    {"file_id": "BIGINT", "folder_date": "DATE", "line_no": "BIGINT", "line": "STRING"},
)
FEED_DOWNLOADS = Table(
    "feed_downloads",
    {
        "download_id": "BIGINT",
        "url": "STRING",
        "fetched_at": "TIMESTAMP_NTZ",
        "status": "INT",
        "content_type": "STRING",
        "body": "STRING",
    },
)
KNOWN_INCIDENTS = Table(
    "known_incidents",
    {
        "incident_id": "BIGINT",
        "route_code": "STRING",
        "started_at": "TIMESTAMP_NTZ",
        "ended_at": "TIMESTAMP_NTZ",
        "cause": "STRING",
    },
)
