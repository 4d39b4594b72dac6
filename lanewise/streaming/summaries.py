"""Incremental updates to summary tables.

Without a watermark, a streaming aggregation would keep every group in state indefinitely. Here the
stored table is the only state: each micro-batch is aggregated independently and its partial aggregates
are appended, so its cost depends only on the batch size. Partial aggregates are merged on read, and
compaction persists the merged result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lanewise.functions.clock import (
    HOUR,
    hour_number,
    moment_to_timestamp,
    timestamp_to_date,
)
from lanewise.operators.rows import filter_not_null
from lanewise.operators.sizing import repartition_by_range
from lanewise.operators.summaries import SLIDING, Summary
from lanewise.sinks.layer import Layer, Load
from lanewise.sinks.stored_summary import upsert_summary
from lanewise.streaming.delivery import AVAILABLE_NOW, Trigger, start_layer_stream

WINDOW_HOURS = 2


def maintain_summary(
    readings: DataFrame,
    routes: DataFrame,
    summary: Summary,
    store: Layer,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Incrementally update the daily or hour-of-day summary in ``store`` from a stream of typed readings."""

    def upsert_batch(load: Load, batch_df: DataFrame) -> None:
        upsert_summary(load, summary, summary.of(batch_df, routes))

    return start_layer_stream(
        readings.select(*summary.inputs), store, upsert_batch, trigger
    )


def maintain_sliding_windows(
    readings: DataFrame, store: Layer, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Incrementally update the :func:`sliding_windows` aggregates in ``store`` from a stream of typed readings."""

    def upsert_batch(load: Load, batch_df: DataFrame) -> None:
        upsert_summary(load, SLIDING, sliding_windows(batch_df), rebalance=False)

    return start_layer_stream(
        readings.select("date", "time", "route_code", "duration"),
        store,
        upsert_batch,
        trigger,
    )


def sliding_windows(readings: DataFrame, window_hours: int = WINDOW_HOURS) -> DataFrame:
    """Aggregate travel times per route over ``window_hours`` windows with a one-hour slide, clustered by date."""
    valid_df = filter_not_null(readings, "date", "time", "route_code").withColumn(
        "hour", hour_number()
    )
    start_hours = F.array(*(F.col("hour") - offset for offset in range(window_hours)))
    windowed_df = valid_df.select(
        "route_code", "duration", F.explode(start_hours).alias("start")
    )
    totals_df = SLIDING.totals(
        repartition_by_range(windowed_df, "start", "route_code"), "route_code", "start"
    )
    window_start = moment_to_timestamp(F.col("start") * HOUR)
    summary_df = totals_df.withColumns(
        {"window_start": window_start, "date": timestamp_to_date(window_start)}
    )
    return SLIDING.with_means(summary_df)
