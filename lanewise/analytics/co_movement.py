"""Find neighbouring routes with correlated travel times.

Self-joining a station's routes on hour would produce one row per pair per hour. Instead, routes are
hashed into blocks of bounded size, each pair of blocks (a tile) is correlated with a few matrix
products, and only qualifying pairs are emitted as rows. Larger stations simply have more blocks.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.analytics.trends import compute_hourly_means
from lanewise.operators.lookup import Lookup
from lanewise.operators.routes import get_route_stations
from lanewise.session import shuffle_partitions

# Pickle the helpers below by value, so executors need numpy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PAIRS_SCHEMA = "route_a STRING, route_b STRING, station STRING, shared_hours BIGINT, correlation DOUBLE"

# A variance below this fraction of its sum of squares is unreliable due to catastrophic cancellation.
_MIN_RELIABLE_VARIANCE = 1e-4


def find_correlated_routes(
    traffic: DataFrame,
    routes: DataFrame,
    min_hours: int = 24,
    min_correlation: float = 0.7,
    block_size: int = 256,
) -> DataFrame:
    """Return same-station route pairs whose hourly means correlate over at least ``min_hours`` shared hours."""
    stations = get_route_stations(routes)
    block_counts = stations.groupBy("station").agg(
        F.ceil(F.count("*") / block_size).cast("int").alias("blocks")
    )
    route_blocks = (
        Lookup(block_counts, ["station"])
        .join(stations)
        .withColumn("block", F.pmod(F.hash("route_code"), "blocks"))
    )
    # One entry per calendar hour, regardless of polling frequency.
    hourly_values = F.collect_list(F.struct("hour", "duration"))
    series = (
        compute_hourly_means(traffic)
        .groupBy("route_code")
        .agg(hourly_values.alias("series"))
    )
    partner_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    replicated = series.join(route_blocks, "route_code").withColumn(
        "partner", F.explode(partner_blocks)
    )
    tiles = replicated.select(
        "station",
        F.least("block", "partner").alias("left_block"),
        F.greatest("block", "partner").alias("right_block"),
        "block",
        "route_code",
        "series.hour",
        "series.duration",
    )
    tile_keys = ["station", "left_block", "right_block"]
    # Fix the partition count: tiles are compute-heavy but small, so AQE would otherwise coalesce them.
    partitioned = tiles.repartition(
        shuffle_partitions(traffic.sparkSession), *tile_keys
    )
    return partitioned.groupBy(*tile_keys).applyInPandas(
        lambda pdf: _find_correlated_pairs(pdf, min_hours, min_correlation),
        _PAIRS_SCHEMA,
    )


def _find_correlated_pairs(
    tile: pd.DataFrame, min_hours: int, min_correlation: float
) -> pd.DataFrame:
    """Return the route pairs across the tile's left and right blocks that meet both thresholds."""
    tile = tile.sort_values("route_code")
    lengths = tile["hour"].map(len)
    hours, hour_idx = np.unique(
        np.concatenate(tile["hour"].to_list()), return_inverse=True
    )
    durations = np.full((len(tile), len(hours)), np.nan)
    durations[np.repeat(np.arange(len(tile)), lengths), hour_idx] = np.concatenate(
        tile["duration"].to_list()
    )

    left_idx, right_idx = (
        np.flatnonzero(tile["block"] == tile[side])
        for side in ("left_block", "right_block")
    )
    shared_hours, correlation = _pairwise_pearson(
        durations[left_idx], durations[right_idx], min_hours
    )
    is_correlated = correlation >= min_correlation
    if tile["left_block"].iat[0] == tile["right_block"].iat[0]:
        is_correlated = np.triu(is_correlated, 1)
    i, j = np.nonzero(is_correlated)
    route_codes = tile["route_code"].to_numpy()
    return pd.DataFrame(
        {
            "route_a": route_codes[np.minimum(left_idx[i], right_idx[j])],
            "route_b": route_codes[np.maximum(left_idx[i], right_idx[j])],
            "station": tile["station"].iat[0],
            "shared_hours": shared_hours[i, j].astype("int64"),
            "correlation": correlation[i, j],
        }
    )


def _pairwise_pearson(
    left: np.ndarray, right: np.ndarray, min_periods: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the observation count and Pearson correlation for each pair of rows from ``left`` and ``right``.

    Only columns where neither row is NaN are used. The correlation is NaN if there are fewer than
    ``min_periods`` such columns, or if either row is constant across them.
    """
    has_x = (~np.isnan(left)).astype(float)
    has_y = (~np.isnan(right)).astype(float).T
    x = np.nan_to_num(left - np.nanmean(left, axis=1, keepdims=True))
    y = np.nan_to_num(right - np.nanmean(right, axis=1, keepdims=True)).T
    n_obs = has_x @ has_y
    sum_x = x @ has_y
    sum_y = has_x @ y
    sum_sq_x = (x * x) @ has_y
    sum_sq_y = has_x @ (y * y)
    with np.errstate(divide="ignore", invalid="ignore"):
        sq_dev_x = sum_sq_x - sum_x**2 / n_obs
        sq_dev_y = sum_sq_y - sum_y**2 / n_obs
        correlation = (x @ y - sum_x * sum_y / n_obs) / np.sqrt(sq_dev_x * sq_dev_y)

    has_min_periods = n_obs >= min_periods
    is_unstable = (sq_dev_x <= _MIN_RELIABLE_VARIANCE * sum_sq_x) | (
        sq_dev_y <= _MIN_RELIABLE_VARIANCE * sum_sq_y
    )
    for i, j in zip(*np.nonzero(has_min_periods & is_unstable), strict=True):
        pair = np.stack([left[i], right[j]])
        pair = pair[:, ~np.isnan(pair).any(axis=0)]
        correlation[i, j] = (
            np.corrcoef(pair)[0, 1] if np.ptp(pair, axis=1).all() else np.nan
        )
    return n_obs, np.where(has_min_periods, correlation.clip(-1, 1), np.nan)
