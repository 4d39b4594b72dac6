"""Upserts and deduplication for a layer's ``traffic`` table.

Each job also produces an audit column, ``outcome`` or ``copies``, which is stored only if
the table schema declares it.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions.clock import (
    format_date,
    moment,
    moment_to_timestamp,
    second_of_day,
)
from lanewise.operators.lookup import SparseLookup, store
from lanewise.operators.rows import apply_types, filter_not_null, union_all
from lanewise.operators.sizing import repartition_by_range
from lanewise.schemas import SILVER_TRAFFIC
from lanewise.sinks.files import rebalance_by_day
from lanewise.sinks.layer import Layer, days_of

log = logging.getLogger(__name__)


def upsert_observations(
    silver: Layer, feed: DataFrame, batch_id: str | None = None
) -> int:
    """Upsert feed rows into the stored readings, keeping the latest arrival per route and timestamp.

    Each update replaces all stored rows with the same key ('updated') or is added ('inserted').
    Feed rows without a valid date, time or route are skipped. Only affected date partitions are rewritten;
    returns their new total row count. A feed with a ``batch_id`` is applied only once, so replaying it
    cannot overwrite later corrections.
    """
    join_keys = ["route_code", "moment"]
    batch_markers = {f"corrections/{batch_id}": 1} if batch_id else {}
    if batch_markers.keys() & silver.latest().marks.keys():
        return 0
    grouped = filter_not_null(apply_types(feed), "date", "time", "route_code").groupBy(
        "date", "time", "route_code"
    )
    latest = grouped.agg(
        F.max_by(
            F.struct("duration", "distance"), F.struct("arrived_at", "line_id")
        ).alias("latest")
    )
    updates = store(
        latest.select("date", "time", "route_code", "latest.*")
    ).rows.withColumn("moment", moment())
    affected_days = days_of(updates)
    with silver.load() as load:
        load.marks |= batch_markers
        existing = load.base.read_stored("traffic", affected_days).withColumn(
            "moment", moment()
        )
        # Only updates to existing partitions can match stored rows. Unchanged rows stay grouped by day.
        in_existing_partition = format_date().isin(
            affected_days & load.base.days_of("traffic")
        )
        lookup = SparseLookup(
            updates.filter(in_existing_partition).select(*join_keys),
            join_keys,
            salted=False,
        )
        unchanged = lookup.join(existing, "left_anti").withColumn(
            "outcome", F.lit("kept")
        )
        matched = (
            lookup.join(existing.select(*join_keys), "left_semi")
            .distinct()
            .withColumn("outcome", F.lit("updated"))
        )
        upserts = updates.join(matched, join_keys, "left").fillna("inserted", "outcome")
        return load.replace_days(
            "traffic",
            affected_days,
            union_all([unchanged, rebalance_by_day(upserts)]),
            rebalance=False,
        )


def distinct_readings(traffic: DataFrame) -> DataFrame:
    """Deduplicate readings, recording each one's occurrence count in ``copies``.

    Times are compared in whole seconds and weather columns are ignored. The output is grouped by day.
    """
    keys = SILVER_TRAFFIC.columns
    grouped = repartition_by_range(
        traffic.withColumn("time", second_of_day()).select(*keys), *keys
    ).groupBy(*keys)
    return grouped.agg(F.count("*").alias("copies")).withColumn(
        "time", moment_to_timestamp("time")
    )


def dedupe_observations(silver: Layer, traffic: DataFrame | None = None) -> int:
    """Overwrite the table with deduplicated readings and return the number of duplicates removed.

    If ``traffic`` is provided, it is used as the source instead of the table's current contents.
    """
    with silver.load() as load:
        source_df = load.base.read("traffic") if traffic is None else traffic
        removed_count = source_df.count() - load.replace(
            "traffic", distinct_readings(source_df), rebalance=False
        )
    log.info("removed %d repeated readings", removed_count)
    return removed_count
