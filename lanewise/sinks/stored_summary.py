"""Incremental updates to a layer's summary tables, without rescanning historical readings."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lanewise.operators.summaries import Summary
from lanewise.session import checkpoint
from lanewise.sinks.layer import Load, days_of


def upsert_summary(
    load: Load, summary: Summary, updates_df: DataFrame, *, rebalance: bool = True
) -> int:
    """Upsert ``updates_df`` into the stored summary and return the number of rows written.

    ``updates_df`` is the same aggregation computed over the new readings only. For date-partitioned summaries,
    only the affected partitions are read and rewritten. Summaries stored as partial aggregates are appended to.
    Pass ``rebalance=False`` if the updates are already partitioned by day.
    """
    name = summary.table.name
    if load.layer.tables[name].fold:
        return load.append(name, updates_df, rebalance=rebalance)
    if not load.base.parts_of(name):
        return load.replace(name, updates_df, rebalance=rebalance)
    if not summary.table.by_day:
        return load.replace(
            name, summary.combine(load.base.read_stored(name), updates_df)
        )
    updates_df = checkpoint(updates_df)
    affected_days = days_of(updates_df)
    if affected_days & load.base.days_of(name):
        updates_df = summary.combine(
            load.base.read_stored(name, affected_days), updates_df
        )
    return load.replace_days(name, affected_days, updates_df)
