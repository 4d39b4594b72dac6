"""Models that predict a reading's travel time or congestion probability from its route, time and weather.

Both models are regressions on top of the route baselines. Features are quantized to a coarse grid and
training rows are pre-aggregated per grid point, so MLlib iterates over only a few weighted rows.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.analytics.disruptions import CONGESTION_FACTOR, DETOUR_FACTOR
from lanewise.folders import Folder
from lanewise.functions.numbers import clamp
from lanewise.models.baselines import fit_baselines, slot
from lanewise.operators.lookup import Lookup
from lanewise.operators.rows import filter_valid_readings, union_all
from lanewise.session import checkpoint
from lanewise.sinks.files import write_parquet

WEATHER_FEATURES = ("wet", "flag_unknown", "humid")
_FEATURES = ("pace", "drift", *WEATHER_FEATURES)

_GRID_STEP = 0.02
_HUMID_PERCENT = 90
# A distance above this multiple of the usual one is treated as a unit error, not a detour.
_MAX_DETOUR = 3
# Clip log residuals to this limit during training so that incidents do not bias the fit.
_MAX_RESIDUAL = 0.5


@dataclass(frozen=True)
class _Predictor:
    """Base class holding the route baselines and the linear weights of the features derived from them."""

    baselines: Lookup
    intercept: float
    weights: Mapping[str, float]

    def save(self, path: str) -> None:
        """Save the model to a new folder. The weights are written last, so a partial save cannot be loaded."""
        folder = Folder(self.baselines.table.sparkSession, path)
        if (folder / "weights.json").exists():
            raise FileExistsError(f"{path} already holds a model")
        write_parquet(self.baselines.table, (folder / "baselines").path)
        folder.add_text(
            "weights.json",
            json.dumps({"intercept": self.intercept, "weights": self.weights}),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model for scoring."""
        folder = Folder(spark, path)
        params = json.loads(folder.read_text("weights.json"))
        return cls(
            Lookup(spark.read.parquet((folder / "baselines").path), ["route_code"]),
            **params,
        )

    def effect_of(self, *features: str) -> Column:
        """Return the contribution of ``features`` to the linear score of a scored row."""
        return sum((F.col(name) * self.weights[name] for name in features), F.lit(0.0))

    def _linear_score(self) -> Column:
        return self.effect_of(*self.weights) + self.intercept


class DurationModel(_Predictor):
    """Predicts travel time as the route's baseline for the time slot, scaled for weather, detours and level shifts."""

    @classmethod
    def fit(cls, traffic: DataFrame) -> Self:
        """Fit the baselines, then regress their log residuals on the features."""
        baselines = Lookup(fit_baselines(traffic), ["route_code"])
        features = (*_FEATURES, "detour")
        residual = F.log(F.col("duration") / F.col("median_duration")) - F.col("pace")
        label = F.avg(clamp(residual, _MAX_RESIDUAL))
        train_df = _with_features(
            filter_valid_readings(traffic, "date", "time"), baselines
        )
        grid = train_df.groupBy(*_quantize_features(features)).agg(
            label.alias("label"), F.count("*").alias("weight")
        )
        regression = LinearRegression(
            weightCol="weight", regParam=1e-6, solver="normal"
        )
        return cls(
            baselines, *_fit_weights(regression, grid, features, neutral_labels=[0.0])
        )

    def score(self, readings: DataFrame, period: Column | None = None) -> DataFrame:
        """Add the features and ``predicted_duration`` to the timestamped readings of known routes.

        Pass ``period`` if the scores will be aggregated by route and period; see :meth:`Lookup.join_sliced`.
        """
        predicted = F.col("median_duration") * F.exp(
            F.col("pace") + self._linear_score()
        )
        return _with_features(readings, self.baselines, period).withColumn(
            "predicted_duration", predicted
        )

    @staticmethod
    def evaluate(scored: DataFrame) -> dict[str, float | None]:
        """Return the mean relative error, capped at 1 per row, of the model and of the route-median baseline."""

        def mean_error(prediction_col: str) -> Column:
            return F.avg(
                F.least(
                    F.abs(F.col(prediction_col) - F.col("duration"))
                    / F.col("duration"),
                    F.lit(1.0),
                )
            )

        errors = mean_error("predicted_duration").alias("model_error"), mean_error(
            "median_duration"
        ).alias("baseline_error")
        return scored.agg(F.count("*").alias("rows"), *errors).first().asDict()


class CongestionModel(_Predictor):
    """Predicts the probability that a duration is at least ``CONGESTION_FACTOR`` times the route's median."""

    @classmethod
    def fit(cls, traffic: DataFrame) -> Self:
        """Fit the baselines, then a logistic regression of congestion on the features."""
        baselines = Lookup(fit_baselines(traffic), ["route_code"])
        train_df = _with_features(
            filter_valid_readings(traffic, "date", "time"), baselines
        )
        label = _is_congested().cast("double").alias("label")
        grid = train_df.groupBy(*_quantize_features(_FEATURES), label).agg(
            F.count("*").alias("weight")
        )
        regression = LogisticRegression(weightCol="weight", regParam=1e-5, tol=1e-4)
        return cls(
            baselines,
            *_fit_weights(regression, grid, _FEATURES, neutral_labels=[0.0, 1.0]),
        )

    def score(self, readings: DataFrame) -> DataFrame:
        """Add ``probability`` and the observed ``congested`` label to the timestamped readings of known routes."""
        scores = {
            "congested": _is_congested(),
            "probability": 1 / (1 + F.exp(-self._linear_score())),
        }
        return _with_features(readings, self.baselines).withColumns(scores)

    @staticmethod
    def evaluate(scored: DataFrame) -> dict[str, float | None]:
        """Return the ROC AUC, using probabilities rounded to three decimals, and overall calibration metrics."""
        bins = scored.groupBy(F.round("probability", 3))
        bin_totals = bins.agg(
            F.count("*"), F.count_if("congested"), F.sum("probability")
        )
        _, counts, positives, probability_sums = (
            np.array(sorted(bin_totals.collect())).reshape(-1, 4).T
        )
        negatives = counts - positives
        total = float(counts.sum())
        num_pairs = float(positives.sum() * negatives.sum())
        return {
            "rows": int(total),
            "auc": (
                float(positives @ (negatives.cumsum() - negatives / 2)) / num_pairs
                if num_pairs
                else None
            ),
            "congested_share": float(positives.sum()) / total if total else None,
            "mean_probability": (
                float(probability_sums.sum()) / total if total else None
            ),
        }


def _is_congested() -> Column:
    return F.col("duration") >= CONGESTION_FACTOR * F.col("median_duration")


def _with_features(
    readings: DataFrame, baselines: Lookup, period: Column | None = None
) -> DataFrame:
    flag = F.trim("rsi_flag")
    distance_ratio = F.col("distance").cast("double") / F.col("usual_distance")
    features = {
        "pace": F.get("pace", slot()),
        "drift": F.when(
            F.col("date") >= F.col("changed_on"), F.col("drift_after")
        ).otherwise(F.col("drift_before")),
        "wet": flag.isin("Y", "y"),
        "flag_unknown": flag.isNull() | ~flag.isin("Y", "y", "N", "n"),
        "humid": F.col("humidity") >= _HUMID_PERCENT,
        "detour": F.when(
            distance_ratio.between(DETOUR_FACTOR, _MAX_DETOUR), F.log(distance_ratio)
        ),
    }
    numeric_features = {
        name: F.zeroifnull(value.cast("double")) for name, value in features.items()
    }
    pruned = readings.drop("temp", "realfeel", "aqi")
    joined = (
        baselines.join(pruned)
        if period is None
        else baselines.join_sliced(pruned, period)
    )
    return joined.withColumns(numeric_features)


def _quantize_features(features: tuple[str, ...]) -> list[Column]:
    return [
        (F.rint(F.col(name) / _GRID_STEP) * _GRID_STEP).alias(name) for name in features
    ]


def _fit_weights(
    regression: Estimator,
    grid: DataFrame,
    features: tuple[str, ...],
    neutral_labels: list[float],
) -> tuple[float, dict[str, float]]:
    """Fit on weighted grid points. One zero-feature row per neutral label keeps the fit defined even on empty input."""
    neutral_df = grid.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(neutral_labels)).alias("label"), F.lit(1).alias("weight")
    )
    train_df = checkpoint(union_all([grid, neutral_df]).fillna(0.0))
    model = regression.fit(
        train_df.select(
            "label", "weight", array_to_vector(F.array(*features)).alias("features")
        )
    )
    return model.intercept, dict(
        zip(features, map(float, model.coefficients), strict=True)
    )
