"""Exact quantiles computed without shuffling a group's raw rows into one partition.

Rows are first counted per group and value, using map-side partial aggregation. Only the resulting histogram
is sorted, and even a route with billions of readings has just a few hundred distinct durations.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    *,
    interpolate: bool = True,
) -> DataFrame:
    """Return one row per group, with the count (``readings``) and each named quantile of the non-null values.

    The p-quantile of n sorted values is at zero-based position p * (n - 1). A fractional position is
    interpolated linearly, or takes the lower value if ``interpolate`` is False.
    """
    histogram = (
        df.filter(F.col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    )
    return histogram_quantiles(
        histogram, keys, value_col, quantiles, interpolate=interpolate
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return one row per group, with its median in ``output_col``."""
    return exact_quantiles(df, keys, value_col, {output_col: 0.5}).drop("readings")


def medians_by_part(
    df: DataFrame, key: str, subgroup: Column, value_col: str
) -> DataFrame:
    """Compute each key's ``least``, ``median`` and ``greatest`` value, plus its subgroup medians, in a single scan.

    The ``parts`` column maps each ``subgroup`` value to its (readings, median), so ``subgroup`` must be
    non-null and have low cardinality, such as the hour of day.
    """
    histogram = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(key, subgroup.alias("part"), value_col)
        .count()
    )
    # Emit each count twice: once for its subgroup, and once with a null part for the key-level rollup.
    expanded = histogram.repartition(key).withColumn(
        "part", F.explode(F.array("part", F.lit(None)))
    )
    medians = histogram_quantiles(
        expanded, [key, "part"], value_col, {"least": 0, "median": 0.5, "greatest": 1}
    )
    is_rollup = F.col("part").isNull()
    entry = F.struct("part", F.struct("readings", "median"))
    return medians.groupBy(key).agg(
        *(
            F.max(F.when(is_rollup, F.col(name))).alias(name)
            for name in ("least", "median", "greatest")
        ),
        F.map_from_entries(F.collect_list(F.when(~is_rollup, entry))).alias("parts"),
    )


def histogram_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    *,
    interpolate: bool = True,
) -> DataFrame:
    """Compute :func:`exact_quantiles` from a pre-aggregated histogram with each value's frequency in ``count``."""
    by_value = Window.partitionBy(*keys).orderBy(value_col)
    running_window = by_value.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = by_value.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative = histogram.withColumns(
        {
            "reached": F.sum("count").over(running_window),
            "readings": F.sum("count").over(full_window),
        }
    )

    def value_at(position: Column) -> Column:
        return F.min(F.when(F.col("reached") > position, F.col(value_col)))

    def quantile(p: float) -> Column:
        position = (F.col("readings") - 1) * p
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return (
            lower + (upper.cast("double") - lower) * (position - F.floor(position))
            if interpolate
            else lower
        )

    return cumulative.groupBy(*keys, "readings").agg(
        *(quantile(p).alias(name) for name, p in quantiles.items())
    )
