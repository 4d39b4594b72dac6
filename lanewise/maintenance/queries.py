"""Maintenance job entry points for a data folder. Each runs on a scratch copy and reads back the result."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.data_folder import DataFolder
from lanewise.functions.clock import timestamp_to_date
from lanewise.maintenance import readings, repairs, retention, route_edits, upkeep
from lanewise.maintenance.compaction import compact
from lanewise.maintenance.history import PartitionedHistory
from lanewise.maintenance.summaries import merge_batch, find_restatements
from lanewise.operators.rows import (
    parse_dated_readings,
    drop_weather,
    union_all,
    with_time_text,
)
from lanewise.operators.summaries import DAILY, HOURLY, control_totals
from lanewise.plans.gold import update_gold
from lanewise.plans.nightly import import_history
from lanewise.plans.silver import update_silver
from lanewise.plans.warehouse import Warehouse
from lanewise.schemas import (
    BRONZE_ROUTES,
    DAILY_SUMMARY,
    HOURLY_SUMMARY,
    SILVER_TRAFFIC,
)
from lanewise.session import scratch_dir
from lanewise.sinks.layer import Layer


def refresh_touched_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the historical daily summary, then merge the feed, rewriting only the affected date partitions."""
    data = DataFolder(spark, data_dir)
    layer = Layer.scratch(spark, DAILY_SUMMARY)
    merge_batch(layer, DAILY, "history", data.traffic, data.routes)
    merge_batch(layer, DAILY, "feed", parse_dated_readings(data.feed), data.routes)
    return layer.read(DAILY_SUMMARY.name)


def summary_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return before and after values for published daily summary rows changed by late-arriving readings."""
    data = DataFolder(spark, data_dir)
    layer = Layer.scratch(spark, DAILY_SUMMARY)
    merge_batch(layer, DAILY, "history", data.traffic, data.routes)
    published_snapshot = layer.latest()
    merge_batch(layer, DAILY, "feed", parse_dated_readings(data.feed), data.routes)
    return find_restatements(published_snapshot, layer.latest())


def merge_hourly_summary(
    spark: SparkSession, data_dir: str, first_new_day: dt.date = dt.date(2024, 1, 6)
) -> DataFrame:
    """Merge hourly summary batches from before, on and after ``first_new_day``; a replayed batch is skipped."""
    data = DataFolder(spark, data_dir)
    layer = Layer.scratch(spark, HOURLY_SUMMARY)
    date = F.col("date")
    cutoff = first_new_day.isoformat()
    batch_filters = {
        "history": date.isNull() | (date < cutoff),
        "first": date == cutoff,
        "second": date > cutoff,
    }
    for batch_id in ("history", "first", "second", "first"):
        merge_batch(
            layer,
            HOURLY,
            batch_id,
            data.traffic.filter(batch_filters[batch_id]),
            data.routes,
        )
    return layer.read(HOURLY_SUMMARY.name)


def upsert_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's new and corrected readings into silver and return each row with its merge outcome."""
    data = DataFolder(spark, data_dir)
    silver = Layer.scratch(spark, SILVER_TRAFFIC.with_columns(outcome="STRING"))
    silver.publish({"traffic": data.traffic.withColumn("outcome", F.lit("kept"))})
    readings.upsert_observations(silver, data.feed)
    return with_time_text(silver.read("traffic"))


def corrections_to_gold(
    spark: SparkSession, data_dir: str, second_run: dt.date = dt.date(2024, 1, 9)
) -> DataFrame:
    """Correct silver in two batches and replay the first, compacting after each; return the gold hourly summary."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    import_history(warehouse, data, expect_corrections=True)
    in_first_batch = timestamp_to_date("arrived_at") < second_run.isoformat()
    for batch_id, batch_filter in (
        ("first", in_first_batch),
        ("second", ~in_first_batch),
        ("first", in_first_batch),
    ):
        upkeep.apply_corrections(
            warehouse, data.feed.filter(batch_filter), batch_id, new_days=True
        )
        for layer_name in ("bronze", "silver"):
            upkeep.tidy(warehouse, layer_name)
        update_silver(warehouse.bronze, warehouse.silver)
        update_gold(warehouse.silver, warehouse.gold)
    return warehouse.gold.read(HOURLY_SUMMARY.name)


def dedupe_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the historical readings and store each with its occurrence count."""
    silver = Layer.scratch(spark, SILVER_TRAFFIC.with_columns(copies="BIGINT"))
    readings.dedupe_observations(silver, DataFolder(spark, data_dir).traffic)
    return with_time_text(silver.read("traffic"))


def repair_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings with route codes normalised, placeholder durations nulled and metres converted to km."""
    data = DataFolder(spark, data_dir)
    return with_time_text(
        repairs.repair_readings(drop_weather(data.traffic), data.routes)
    )


def upsert_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all route edits and return the routes table, with the ``edit_id`` of each changed row."""
    data = DataFolder(spark, data_dir)
    layer = Layer.scratch(spark, BRONZE_ROUTES.with_columns(edit_id="BIGINT"))
    layer.publish(
        {"routes": data.routes.withColumn("edit_id", F.lit(None).cast("long"))}
    )
    route_edits.upsert_routes(layer, data.route_edits)
    return layer.read("routes")


def route_label_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of route names."""
    data = DataFolder(spark, data_dir)
    table = route_edits.LABEL_HISTORY
    layer = Layer.scratch(spark, table)
    layer.publish(
        {table.name: route_edits.build_label_history(data.routes, data.route_edits)}
    )
    return layer.read(table.name)


def daily_summary_as_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily summary using the route name in effect at the time of each reading."""
    data = DataFolder(spark, data_dir)
    return route_edits.daily_summary_with_historical_names(
        data.traffic, data.routes, data.route_edits
    )


def partition_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the history as evenly sized Parquet files partitioned by date and return daily control totals."""
    history = PartitionedHistory(spark, scratch_dir(spark, "history"))
    history.replace(DataFolder(spark, data_dir).traffic)
    return history.day_totals()


def compact_late_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed to silver, compact the partitions that received late data, and return control totals."""
    data = DataFolder(spark, data_dir)
    silver = Layer.scratch(spark, SILVER_TRAFFIC)
    for batch_df in (data.traffic, parse_dated_readings(data.feed)):
        with silver.load() as load:
            load.append("traffic", batch_df)
    compact(silver, "traffic")
    return control_totals(silver.read("traffic"), "date")


def archive_old_days(
    spark: SparkSession,
    data_dir: str,
    run_date: dt.date = dt.date(2024, 1, 8),
    retention_days: int = 28,
) -> DataFrame:
    """Simulate a failure after the archive copy step, rerun the job, and return daily totals for both tables."""
    layer = Layer.scratch(spark, retention.LIVE_TABLE, retention.ARCHIVE_TABLE)
    layer.publish({retention.LIVE_TABLE.name: DataFolder(spark, data_dir).traffic})
    retention.copy_expired(layer.load(), run_date, retention_days)
    retention.archive_old_days(layer, run_date, retention_days)
    snapshot = layer.latest()
    all_rows = union_all(
        snapshot.read(table.name).withColumn("store", F.lit(label))
        for label, table in (
            ("live", retention.LIVE_TABLE),
            ("archive", retention.ARCHIVE_TABLE),
        )
    )
    return all_rows.groupBy("store", "date").agg(
        F.count("*").alias("row_count"), F.sum("duration").alias("duration_sum")
    )
