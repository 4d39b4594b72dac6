"""Streaming ingestion. Unlike the nightly batch jobs, it processes rows on arrival and keeps late data."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lanewise.functions.parsing import parse_date
from lanewise.operators.lookup import SparseLookup
from lanewise.operators.rows import apply_types, with_iso_dates
from lanewise.schemas import BRONZE_TRAFFIC, FEED_FIELDS, LANDED_TRAFFIC, Table
from lanewise.sinks.files import CSV_WRITE_OPTIONS, rebalance_by_day
from lanewise.sinks.layer import Layer, Load, days_of
from lanewise.sources.csv_files import stream_csv_text
from lanewise.streaming.delivery import (
    AVAILABLE_NOW,
    Trigger,
    start_layer_stream,
    start,
)

# The ten feed fields come first, so bronze can read these files like any other landed file.
STREAMED_LANDING = LANDED_TRAFFIC.with_columns(line_id="BIGINT")

# Partitioned by the date parsed from ``date_text``; readings with an unparseable date share one partition.
DISTINCT_FEED = Table(
    "distinct_feed",
    dict.fromkeys(["date_text", *FEED_FIELDS[1:]], "STRING"),
    internal={"date": "DATE"},
    by_day=True,
    sorted_by="time",
)


def land_feed(
    feed: DataFrame, path: str, checkpoint_dir: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Append each feed row exactly once to the CSV partition for its date, however late it arrives.

    Read the output from the root ``path``: Spark's metadata log there is what excludes files from
    uncommitted batches.
    """
    landing_df = rebalance_by_day(
        with_iso_dates(feed.select(*STREAMED_LANDING.columns))
    )
    # Spark omits the partition column from data files, so duplicate the date under another name.
    writer = (
        landing_df.select(F.col("date").alias("day"), "*")
        .writeStream.format("csv")
        .partitionBy("date")
    )
    return start(
        writer.options(**CSV_WRITE_OPTIONS, path=path), checkpoint_dir, trigger
    )


def load_bronze(
    path: str,
    bronze: Layer,
    trigger: Trigger = AVAILABLE_NOW,
    *,
    multiline: bool = False,
) -> StreamingQuery:
    """Append each new CSV file under ``path`` to the bronze traffic table exactly once."""
    typed_df = apply_types(
        stream_csv_text(bronze.spark, path, BRONZE_TRAFFIC, multiline=multiline)
    )
    return start_layer_stream(
        typed_df,
        bronze,
        lambda load, batch_df: load.append(
            BRONZE_TRAFFIC.name, batch_df, rebalance=False
        ),
        trigger,
    )


def dedupe_feed(
    feed: DataFrame, store: Layer, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Append each new reading to ``DISTINCT_FEED``, dropping duplicates however late they arrive.

    The deduplication key is the exact text of all ten feed fields. Spark's streaming ``dropDuplicates``
    would keep unbounded state and send all duplicates of a reading to a single task. Here duplicates are
    combined before the shuffle. Only the stored dates and hours present in a batch are scanned, and only
    the rows whose hash occurs in the batch are shuffled for comparison.
    """
    table_name = DISTINCT_FEED.name
    row_hash = F.xxhash64(*DISTINCT_FEED.columns).alias("digest")

    def append_new_readings(load: Load, batch_df: DataFrame) -> None:
        readings = batch_df.distinct().withColumn("date", parse_date("date_text"))
        if load.base.parts_of(table_name):
            incoming = SparseLookup(readings.select(row_hash, "*"), ["digest"])
            existing_df = load.base.read_stored(
                table_name, days_of(incoming.table)
            ).filter(_time_range_filter(incoming.table))
            readings = incoming.table.subtract(
                incoming.join(existing_df.select(row_hash, "*"), "left_semi")
            )
        load.append(table_name, readings)

    return start_layer_stream(
        feed.withColumnRenamed("date", "date_text").select(*DISTINCT_FEED.columns),
        store,
        append_new_readings,
        trigger,
    )


def _time_range_filter(readings: DataFrame) -> Column:
    """Build a pushdown predicate that limits ``time`` to the min/max string range of each hour in ``readings``."""
    time = F.col("time")
    by_hour = readings.groupBy(F.regexp_extract(time, "^[0-9]{1,2}", 0))
    time_ranges = by_hour.agg(
        F.min(time).alias("first"), F.max(time).alias("last")
    ).collect()
    predicates = (
        time.isNull() if row.first is None else time.between(row.first, row.last)
        for row in time_ranges
    )
    return reduce(or_, predicates, F.lit(False))
