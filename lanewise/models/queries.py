"""Model queries over a data folder. Predictive models train before a cutoff date and are evaluated from it onward."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.data_folder import DataFolder
from lanewise.functions.clock import time_text
from lanewise.models import baselines, clustering, effects, forecast, incidents
from lanewise.models.predictors import CongestionModel, DurationModel
from lanewise.operators.rows import filter_valid_readings
from lanewise.session import scratch_dir

log = logging.getLogger(__name__)

FIRST_UNSEEN_DAY = dt.date(2024, 1, 1)


def separate_route_day_hour_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose travel time into multiplicative route, date and hour-of-day effects."""
    return effects.decompose_effects(DataFolder(spark, data_dir).traffic)


def cluster_route_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster routes into four groups by daily profile, such as morning peak, evening peak or both."""
    return clustering.cluster_route_profiles(DataFolder(spark, data_dir).traffic)


def predict_duration(
    spark: SparkSession,
    data_dir: str,
    first_day: dt.date = FIRST_UNSEEN_DAY,
    model_dir: str | None = None,
) -> DataFrame:
    """Train and save a travel-time model, then predict the duration of each holdout reading."""
    scored = _train_and_score(
        DurationModel, DataFolder(spark, data_dir).traffic, first_day, model_dir
    )
    return scored.select(
        "date", time_text(), "route_code", "duration", "predicted_duration"
    )


def predict_congestion(
    spark: SparkSession,
    data_dir: str,
    first_day: dt.date = FIRST_UNSEEN_DAY,
    model_dir: str | None = None,
) -> DataFrame:
    """Train and save a congestion model, then predict the congestion probability of each holdout reading."""
    scored = _train_and_score(
        CongestionModel, DataFolder(spark, data_dir).traffic, first_day, model_dir
    )
    return scored.select("date", time_text(), "route_code", "congested", "probability")


def forecast_daily_duration(
    spark: SparkSession, data_dir: str, first_day: dt.date = FIRST_UNSEEN_DAY
) -> DataFrame:
    """Forecast each route's daily median travel time for the first holdout week, alongside the actuals."""
    return forecast.forecast_daily_duration(
        DataFolder(spark, data_dir).traffic, first_day
    )


def impute_missing_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute travel times that were blank or lost during ingestion."""
    return baselines.impute_missing_durations(DataFolder(spark, data_dir).traffic)


def detect_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect slow episodes and classify each by cause, such as an incident, rush hour, weather, a detour or a fault."""
    data = DataFolder(spark, data_dir)
    return incidents.detect_incidents(data.traffic, data.routes)


def _train_and_score(
    model_cls: type[DurationModel] | type[CongestionModel],
    traffic: DataFrame,
    first_day: dt.date,
    model_dir: str | None,
) -> DataFrame:
    is_holdout = F.col("date") >= first_day.isoformat()
    model_dir = model_dir or scratch_dir(traffic.sparkSession, "model")
    model = model_cls.fit(traffic.filter(~is_holdout))
    model.save(model_dir)
    scored = model.score(
        filter_valid_readings(traffic, "date", "time").filter(is_holdout)
    )
    log.info(
        "%s saved to %s; on the unseen days: %s",
        model_cls.__name__,
        model_dir,
        model.evaluate(scored),
    )
    return scored
