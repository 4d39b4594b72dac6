"""Join the control room's incident log to traffic readings to measure incident impact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.functions.clock import (
    hour_of_day,
    is_weekend,
    moment,
    moment_to_timestamp,
    timestamp_to_date,
)
from lanewise.maintenance.repairs import PLACEHOLDER_DURATION
from lanewise.operators.lookup import Lookup, SparseLookup
from lanewise.operators.quantiles import histogram_quantiles
from lanewise.operators.rows import filter_not_null, filter_valid_readings
from lanewise.session import checkpoint

# Incidents spanning up to this many days are exploded to one row per day. Longer ones may end centuries
# in the future, so they are expanded only to the dates on which their route has readings.
_SHORT_INCIDENT_DAYS = 31


def compute_incident_impact(incidents: DataFrame, traffic: DataFrame) -> DataFrame:
    """Compute the reading count, peak duration and average delay in minutes for each incident.

    An incident matches its route's readings between its start and end, inclusive; a reading counts towards
    every incident it matches. Delay is relative to the median of the incident-free readings for the same
    route, hour and day type (weekday or weekend). Placeholder durations are excluded.
    """
    baseline_keys = ["route_code", "hour_of_day", "weekend"]
    readings = filter_valid_readings(traffic, "date", "time").filter(
        F.col("duration") < PLACEHOLDER_DURATION
    )
    readings = readings.select("route_code", "date", "time", "duration")
    with_incidents = SparseLookup(
        _group_incidents_by_day(incidents, readings), ["route_code", "date"]
    ).join(readings, "left")

    def covers_reading(incident: Column) -> Column:
        return moment_to_timestamp(moment()).between(
            incident["started_at"], incident["ended_at"]
        )

    incident_id = F.explode_outer(
        F.filter("entries", covers_reading)["incident_id"]
    ).alias("incident_id")
    labelled = with_incidents.select(
        "route_code",
        hour_of_day(),
        is_weekend().alias("weekend"),
        "duration",
        incident_id,
    )
    histogram = checkpoint(
        labelled.groupBy(*baseline_keys, "incident_id", "duration").count()
    )
    baselines = histogram_quantiles(
        histogram.filter(F.col("incident_id").isNull()),
        baseline_keys,
        "duration",
        {"usual": 0.5},
    )
    count = F.col("count")
    delay = F.col("duration") - F.col("usual")
    impacts = (
        filter_not_null(histogram, "incident_id")
        .join(baselines, baseline_keys, "left")
        .groupBy("incident_id")
        .agg(
            F.sum(count).alias("readings"),
            F.max("duration").alias("peak_duration"),
            (F.sum(count * delay) / F.sum(F.when(delay.isNotNull(), count))).alias(
                "avg_delay"
            ),
        )
    )
    incident_details = incidents.select("incident_id", "route_code", "cause")
    return incident_details.join(impacts, "incident_id", "left").fillna(0, "readings")


def _group_incidents_by_day(incidents: DataFrame, readings: DataFrame) -> DataFrame:
    """Group incidents into (route_code, date, entries) so each reading is compared only with that day's incidents."""
    start_date = timestamp_to_date("started_at")
    end_date = timestamp_to_date("ended_at")
    valid_df = filter_not_null(incidents, "route_code").filter(
        F.col("started_at") <= F.col("ended_at")
    )
    is_short = F.datediff(end_date, start_date) < _SHORT_INCIDENT_DAYS
    incident_days = valid_df.filter(is_short).withColumn(
        "date", F.explode(F.sequence(start_date, end_date))
    )
    long_incidents = valid_df.filter(~is_short)
    if not long_incidents.isEmpty():
        observed_days = Lookup(
            readings.select("route_code", "date").distinct(), ["route_code"]
        )
        incident_days = incident_days.unionByName(
            observed_days.join(long_incidents).filter(
                F.col("date").between(start_date, end_date)
            )
        )
    incident = F.struct("incident_id", "started_at", "ended_at")
    return incident_days.groupBy("route_code", "date").agg(
        F.collect_list(incident).alias("entries")
    )
