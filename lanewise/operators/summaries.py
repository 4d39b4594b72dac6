"""Travel-time summaries built from partial aggregates that can be merged exactly.

Readings are aggregated before the join to the route list, so the join sees one row per group regardless
of route skew. Every mean is stored with its sum and count to avoid averaging averages.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.functions.clock import hour_of_day
from lanewise.operators.routes import get_route_listings
from lanewise.operators.rows import union_all
from lanewise.schemas import DAILY_SUMMARY, HOURLY_SUMMARY, SLIDING_SUMMARY, Table

DISTANCE_DECIMALS = 6


@dataclass(frozen=True)
class Summary:
    """A summary table and its grouping keys."""

    table: Table
    keys: tuple[str, ...]

    @property
    def partial_table(self) -> Table:
        """The merge-on-read table for frequent loads: each appends partial aggregates, which readers combine."""
        return replace(self.table, fold=self.combine)

    @property
    def unnamed_keys(self) -> list[str]:
        """The grouping keys used before route names are joined."""
        return [key for key in self.keys if key != "route_name"]

    @property
    def inputs(self) -> list[str]:
        """The columns that :meth:`of` requires in the readings."""
        period_col = "time" if "hour_of_day" in self.keys else "date"
        return [
            "route_code",
            period_col,
            "duration",
            *(["distance"] if self._has_distance else []),
        ]

    def of(self, readings: DataFrame, routes: DataFrame) -> DataFrame:
        """Aggregate readings and join route names, returning the table's stored columns.

        A reading counts once per listing of its route, or once under a null name if there is none.
        """
        if "hour_of_day" in self.keys:
            readings = readings.withColumn("hour_of_day", hour_of_day())
        return self.named(self.totals(readings, *self.unnamed_keys), routes)

    def named(self, totals: DataFrame, routes: DataFrame) -> DataFrame:
        """Build the summary by joining route names onto ``totals``, which must be unique on :attr:`unnamed_keys`."""
        listings = (
            get_route_listings(routes)
            .groupBy("route_code", "route_name")
            .agg(F.count("*").alias("listings"))
        )
        joined_df = totals.join(listings, "route_code", "left").fillna(1, "listings")
        return self.with_means(
            joined_df.withColumns(
                {name: F.col(name) * F.col("listings") for name in self._sums}
            )
        )

    def renamed(
        self, stored: DataFrame, old_routes: DataFrame, new_routes: DataFrame
    ) -> DataFrame:
        """Remap a summary built with ``old_routes`` to ``new_routes`` without rescanning the readings."""
        listings = old_routes.groupBy("route_code").agg(
            F.count("*").cast("decimal(12,0)").alias("listings")
        )
        joined_df = (
            self.regroup(stored, *self.unnamed_keys)
            .join(listings, "route_code", "left")
            .fillna(1, "listings")
        )
        # Undo the join fan-out. Each reading was counted once per listing, so the decimal division is exact.
        sums = {
            name: (F.col(name) / F.col("listings")).cast(self.table.stored_types[name])
            for name in self._sums
        }
        return self.named(joined_df.withColumns(sums).drop("listings"), new_routes)

    def combine(self, *partials: DataFrame) -> DataFrame:
        """Merge summaries or partial aggregates into a single summary."""
        return self.with_means(self.regroup(union_all(partials), *self.keys))

    def totals(self, readings: DataFrame, *keys: Column | str) -> DataFrame:
        """Aggregate readings by ``keys`` into sums, counts and min/max durations."""
        sums = (agg_expr.alias(name) for name, agg_expr in self._sums.items())
        min_max = F.min("duration").alias("min_duration"), F.max("duration").alias(
            "max_duration"
        )
        return readings.groupBy(*keys).agg(*sums, *min_max)

    def regroup(self, totals: DataFrame, *keys: Column | str) -> DataFrame:
        """Roll up partial aggregates to the grain given by ``keys``."""
        sums = (
            F.sum(name).cast(self.table.stored_types[name]).alias(name)
            for name in self._sums
        )
        min_max = F.min("min_duration").alias("min_duration"), F.max(
            "max_duration"
        ).alias("max_duration")
        return totals.groupBy(*keys).agg(*sums, *min_max)

    def with_means(self, totals: DataFrame) -> DataFrame:
        """Compute means from the sums and counts, and select the table's stored columns."""
        means = {"avg_duration": F.try_divide("duration_sum", "duration_count")}
        if self._has_distance:
            avg_distance = F.try_divide("distance_sum", "distance_count")
            means["avg_distance"] = F.round(avg_distance, DISTANCE_DECIMALS).cast(
                "double"
            )
        return totals.withColumns(means).select(*self.table.stored_types)

    @property
    def _has_distance(self) -> bool:
        return "avg_distance" in self.table.types

    @property
    def _sums(self) -> dict[str, Column]:
        sums = {
            "total_records": F.count("*"),
            "duration_count": F.count("duration"),
            "duration_sum": F.sum("duration"),
        }
        if self._has_distance:
            sums |= {
                "distance_count": F.count("distance"),
                "distance_sum": F.sum("distance"),
            }
        return sums


DAILY = Summary(DAILY_SUMMARY, ("date", "route_code", "route_name"))
HOURLY = Summary(HOURLY_SUMMARY, ("route_code", "route_name", "hour_of_day"))
SLIDING = Summary(SLIDING_SUMMARY, ("route_code", "window_start", "date"))


def daily_route_summary(traffic: DataFrame, routes: DataFrame) -> DataFrame:
    """Compute the record count, mean/min/max travel time and mean distance per route and day."""
    return DAILY.of(traffic, routes).select(*DAILY_SUMMARY.columns)


def hourly_traffic_summary(traffic: DataFrame, routes: DataFrame) -> DataFrame:
    """Aggregate travel times by route and hour of day across all dates."""
    return HOURLY.of(traffic, routes).select(*HOURLY_SUMMARY.columns)


def control_totals(readings: DataFrame, *keys: str) -> DataFrame:
    """Compute counts and exact sums per group, for reconciling two copies of the same readings."""
    return readings.groupBy(*keys).agg(
        F.count("*").alias("row_count"),
        F.count("route_code").alias("coded_rows"),
        F.sum("duration").alias("duration_sum"),
        F.sum("distance").alias("distance_sum"),
    )
