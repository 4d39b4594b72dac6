"""Ordered window operations that avoid processing all rows of a skewed key in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.operators.rows import union_all


def with_lag_lead(
    df: DataFrame, key: str, order_col: str, period: Column, value: Column
) -> DataFrame:
    """Add ``previous`` and ``following``: the lag and lead of ``value`` within each key.

    ``order_col`` must be unique within a key, ``value`` must be non-null, and ``period`` must be a coarser
    grain of ``order_col``, such as its day. Each period is sorted separately. Only the first and last
    rows of each period then go through a per-key window to find their neighbours in adjacent periods.
    """
    by_period = Window.partitionBy(key, period).orderBy(order_col)
    by_key = Window.partitionBy(key).orderBy(order_col)
    lag_lead_df = df.withColumns(
        {
            "previous": F.lag(value).over(by_period),
            "following": F.lead(value).over(by_period),
        }
    )
    is_boundary = F.col("previous").isNull() | F.col("following").isNull()
    boundary_df = lag_lead_df.filter(is_boundary).withColumns(
        {
            "previous": F.coalesce("previous", F.lag(value).over(by_key)),
            "following": F.coalesce("following", F.lead(value).over(by_key)),
        }
    )
    return lag_lead_df.filter(~is_boundary).unionByName(boundary_df)


def as_of_join(
    df: DataFrame, events: DataFrame, keys: Sequence[str], order_col: str, value: str
) -> DataFrame:
    """Add the ``value`` of the latest event with the same keys at or before each row, or null if there is none.

    Rows and events are unioned and sorted once, so no row is ever matched to more than one event.
    If a key could be skewed, include a period such as the day in ``keys``.
    """
    timeline = union_all(
        [
            events.withColumn("_is_row", F.lit(False)),
            df.withColumn("_is_row", F.lit(True)),
        ]
    )
    window = (
        Window.partitionBy(*keys)
        .orderBy(order_col, "_is_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        timeline.withColumn(value, F.last(value, ignorenulls=True).over(window))
        .filter("_is_row")
        .drop("_is_row")
    )


def with_run_id(
    df: DataFrame, keys: Sequence[str], order_col: str, continues_run: Column
) -> DataFrame:
    """Add ``run``, an ID that increments within ``keys`` at each row where ``continues_run`` is false or null."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    flagged_df = df.withColumn("run", F.when(continues_run, 0).otherwise(1))
    return flagged_df.withColumn("run", F.sum("run").over(window))
