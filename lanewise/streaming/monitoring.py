"""Monitoring jobs on the raw feed: latest travel time per route and slowdown alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lanewise.analytics.disruptions import CONGESTION_FACTOR
from lanewise.functions.clock import hour_of_day, moment, moment_to_timestamp
from lanewise.functions.parsing import parse_as
from lanewise.operators.lookup import Lookup
from lanewise.operators.quantiles import exact_median
from lanewise.operators.rows import apply_types, filter_not_null, filter_valid_readings
from lanewise.schemas import SILVER_TRAFFIC, Table
from lanewise.session import checkpoints_in
from lanewise.sinks.layer import Layer, Load
from lanewise.streaming.delivery import AVAILABLE_NOW, Trigger, start_layer_stream


def _get_latest_per_route(statuses: DataFrame) -> DataFrame:
    latest = F.max(F.struct("observed_at", "arrived_at", "line_id", "duration")).alias(
        "newest"
    )
    per_route_df = statuses.groupBy("route_code").agg(
        latest, F.sum("readings").alias("readings")
    )
    return per_route_df.select("route_code", "newest.*", "readings")


ROUTE_STATUS = Table(
    "route_status",
    {
        "route_code": "STRING",
        "observed_at": "TIMESTAMP_NTZ",
        "duration": "INT",
        "line_id": "BIGINT",
        "readings": "BIGINT",
    },
    internal={"arrived_at": "TIMESTAMP_NTZ"},
    fold=_get_latest_per_route,
)
SLOWDOWN_ALERTS = Table(
    "slowdown_alerts",
    {
        "line_id": "BIGINT",
        "route_code": "STRING",
        "observed_at": "TIMESTAMP_NTZ",
        "duration": "INT",
        "usual_duration": "DOUBLE",
    },
    internal={"date": "DATE"},
    by_day=True,
)


def maintain_route_status(
    feed: DataFrame, store: Layer, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain the latest valid reading per route. A late-arriving older reading never replaces a newer one.

    Ties on event time are broken by latest arrival, which is treated as a correction. Each micro-batch
    appends one row per route in the batch, and the latest row per route is selected on read.
    """
    valid_df = filter_valid_readings(apply_types(feed), "date", "time")
    statuses = valid_df.withColumns(
        {"observed_at": moment_to_timestamp(moment()), "readings": F.lit(1)}
    )

    def append_statuses(load: Load, batch_df: DataFrame) -> None:
        load.append(ROUTE_STATUS.name, _get_latest_per_route(batch_df))

    return start_layer_stream(
        statuses.select(*ROUTE_STATUS.stored_types), store, append_statuses, trigger
    )


def raise_slowdown_alerts(
    feed: DataFrame,
    history: DataFrame,
    store: Layer,
    trigger: Trigger = AVAILABLE_NOW,
    factor: float = CONGESTION_FACTOR,
) -> StreamingQuery:
    """Append an alert when a duration is at least ``factor`` times the historical median for its route and hour.

    Route codes are matched without normalisation, including empty strings. The medians are recomputed on
    every start and checkpointed under ``store``, since the stream may outlive the contents of the shared
    checkpoint directory.
    """
    join_keys = ["route_code", "hour_of_day"]
    valid_history_df = filter_valid_readings(history, "time").withColumn(
        "hour_of_day", hour_of_day()
    )
    with checkpoints_in((store.root / "_usual_durations").path):
        median_lookup = Lookup(
            exact_median(valid_history_df, join_keys, "duration", "usual_duration"),
            join_keys,
        )
    parsed_columns = {
        name: parse_as(name, SILVER_TRAFFIC.types[name])
        for name in ("date", "time", "duration")
    }

    def append_alerts(load: Load, batch_df: DataFrame) -> None:
        joined_df = median_lookup.join(
            batch_df.withColumns(parsed_columns).withColumn(
                "hour_of_day", hour_of_day()
            )
        )
        slow_df = filter_not_null(joined_df, "date").filter(
            F.col("duration") >= factor * F.col("usual_duration")
        )
        load.append(
            SLOWDOWN_ALERTS.name,
            slow_df.withColumn("observed_at", moment_to_timestamp(moment())),
        )

    return start_layer_stream(
        feed.select("line_id", "route_code", *parsed_columns),
        store,
        append_alerts,
        trigger,
    )
