"""Tests that evaluate the models on holdout dates and on events injected into synthetic data."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lanewise.data_folder import DataFolder
from lanewise.models import queries
from lanewise.models.forecast import forecast_daily_duration
from lanewise.models.incidents import detect_incidents
from lanewise.models.predictors import CongestionModel, DurationModel
from lanewise.models.queries import FIRST_UNSEEN_DAY
from lanewise.operators.rows import filter_valid_readings
from tests.support import (
    assert_results_equal,
    create_routes_df,
    collect_sorted_rows,
    run_sql,
    create_traffic_df,
)


@pytest.fixture(scope="module")
def readings(sample_dir) -> pd.DataFrame:
    """Return the sample readings with a non-null route and a positive duration."""
    query = """
        SELECT route_code, date, hour(time) AS hour, isodow(date) > 5 AS weekend, duration
        FROM traffic WHERE route_code IS NOT NULL AND duration > 0
    """
    return run_sql(query, sample_dir).to_pandas()


@pytest.fixture(scope="module")
def training_medians(readings) -> pd.Series:
    valid_pdf = readings.dropna()
    return (
        valid_pdf[valid_pdf.date < FIRST_UNSEEN_DAY]
        .groupby("route_code")
        .duration.median()
    )


@pytest.fixture(scope="module")
def unseen(readings, training_medians) -> pd.DataFrame:
    valid_pdf = readings.dropna()
    return valid_pdf[
        (valid_pdf.date >= FIRST_UNSEEN_DAY)
        & valid_pdf.route_code.isin(training_medians.index)
    ]


def mean_relative_error(predictions: pd.Series, actuals: pd.Series) -> float:
    return ((predictions - actuals).abs() / actuals).clip(upper=1).mean()


def load_holdout_data(spark, data_dir):
    return filter_valid_readings(DataFolder(spark, data_dir).traffic, "time").where(
        F.col("date") >= FIRST_UNSEEN_DAY
    )


def test_duration_model_beats_route_median_baseline(
    spark, sample_dir, training_medians, unseen, tmp_path
):
    scored_pdf = queries.predict_duration(
        spark, sample_dir, model_dir=str(tmp_path)
    ).toPandas()
    model_error = mean_relative_error(
        scored_pdf.predicted_duration, scored_pdf.duration
    )
    baseline_error = mean_relative_error(
        scored_pdf.route_code.map(training_medians), scored_pdf.duration
    )
    assert sorted(scored_pdf.duration) == sorted(unseen.duration)
    assert (scored_pdf.predicted_duration > 0).all()
    assert model_error <= 0.8 * baseline_error

    loaded_model = DurationModel.load(spark, str(tmp_path))
    metrics = loaded_model.evaluate(
        loaded_model.score(load_holdout_data(spark, sample_dir))
    )
    assert metrics == pytest.approx(
        {
            "rows": len(unseen),
            "model_error": model_error,
            "baseline_error": baseline_error,
        }
    )
    with pytest.raises(FileExistsError):
        loaded_model.save(str(tmp_path))


def test_congestion_model_has_high_auc_and_is_calibrated(
    spark, sample_dir, training_medians, unseen, tmp_path
):
    scored_pdf = queries.predict_congestion(
        spark, sample_dir, model_dir=str(tmp_path)
    ).toPandas()
    n_pos = scored_pdf.congested.sum()
    n_neg = (~scored_pdf.congested).sum()
    auc = (
        scored_pdf.probability.rank()[scored_pdf.congested].sum()
        - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)
    assert len(scored_pdf) == len(unseen)
    assert (
        n_pos
        == (unseen.duration >= 1.5 * unseen.route_code.map(training_medians)).sum()
    )
    assert scored_pdf.probability.between(0, 1).all()
    assert auc >= 0.8
    assert scored_pdf.probability.mean() == pytest.approx(
        scored_pdf.congested.mean(), abs=0.1
    )

    loaded_model = CongestionModel.load(spark, str(tmp_path))
    assert loaded_model.evaluate(
        loaded_model.score(load_holdout_data(spark, sample_dir))
    )["auc"] == pytest.approx(auc, abs=0.01)


def test_holdout_labels_do_not_leak_into_predictions(spark, awkward_dir, tmp_path):
    traffic_df = DataFolder(spark, awkward_dir).traffic
    is_holdout = (F.col("date") >= FIRST_UNSEEN_DAY) & (F.col("duration") > 0)
    altered_df = traffic_df.withColumn(
        "duration", F.when(is_holdout, 77).otherwise(F.col("duration"))
    )
    altered_df.write.parquet(str(tmp_path / "traffic.parquet"))
    for query, label_col in (
        (queries.predict_duration, "duration"),
        (queries.predict_congestion, "congested"),
    ):
        assert_results_equal(
            *(
                query(spark, data_dir).drop(label_col)
                for data_dir in (awkward_dir, str(tmp_path))
            )
        )
    forecast_dfs = (
        forecast_daily_duration(df, FIRST_UNSEEN_DAY) for df in (traffic_df, altered_df)
    )
    assert_results_equal(
        *(forecast_df.drop("actual_duration") for forecast_df in forecast_dfs)
    )


def test_forecast_beats_route_daily_median_baseline(spark, sample_dir, readings):
    daily_medians = readings.groupby(["route_code", "date"]).duration.median()
    train_by_route = daily_medians[
        daily_medians.index.get_level_values("date") < FIRST_UNSEEN_DAY
    ].groupby("route_code")
    forecast_pdf = (
        queries.forecast_daily_duration(spark, sample_dir)
        .toPandas()
        .join(daily_medians, on=["route_code", "date"])
    )
    assert forecast_pdf.route_code.value_counts().to_dict() == dict.fromkeys(
        train_by_route.size().index[train_by_route.size() >= 14], 7
    )
    assert forecast_pdf.actual_duration.equals(forecast_pdf.duration)
    assert (forecast_pdf.forecast_duration > 0).all()
    baseline_error = mean_relative_error(
        forecast_pdf.route_code.map(train_by_route.median()), forecast_pdf.duration
    )
    assert (
        mean_relative_error(forecast_pdf.forecast_duration, forecast_pdf.duration)
        < baseline_error
    )


def test_imputed_durations_are_close_to_group_medians(spark, sample_dir, readings):
    observed_pdf = readings.dropna()
    group_keys = ["route_code", "hour", "weekend"]
    missing_sql = "SELECT route_code FROM traffic WHERE duration IS NULL AND date IS NOT NULL AND time IS NOT NULL"
    imputed_pdf = queries.impute_missing_durations(spark, sample_dir).toPandas()
    assert (
        len(imputed_pdf)
        == run_sql(missing_sql, sample_dir)
        .to_pandas()
        .route_code.isin(observed_pdf.route_code)
        .sum()
    )

    bounds_pdf = imputed_pdf.join(
        observed_pdf.groupby("route_code").duration.agg(["min", "max"]), on="route_code"
    )
    assert bounds_pdf.estimated_duration.between(
        bounds_pdf["min"], bounds_pdf["max"]
    ).all()

    keyed_pdf = imputed_pdf.assign(
        hour=imputed_pdf.time.str[:2].astype(float),
        weekend=[day.weekday() > 4 for day in imputed_pdf.date],
    )
    comparison_pdf = keyed_pdf.join(
        observed_pdf.groupby(group_keys).duration.agg(["size", "median"]), on=group_keys
    ).query("size >= 5")
    assert (
        (comparison_pdf.estimated_duration / comparison_pdf["median"] - 1).abs() <= 0.15
    ).mean() >= 0.7


def test_clusters_are_compact_and_centroid_distances_are_correct(
    spark, sample_dir, readings
):
    valid_pdf = readings.dropna(subset="hour")
    hourly_pdf = valid_pdf.pivot_table(
        "duration", "route_code", "hour", "median"
    ).dropna(thresh=12)
    profiles_pdf = (
        hourly_pdf.div(
            valid_pdf.groupby("route_code").duration.median()[hourly_pdf.index], axis=0
        )
        .clip(upper=3)
        .fillna(1)
    )
    clusters_pdf = (
        queries.cluster_route_profiles(spark, sample_dir)
        .toPandas()
        .set_index("route_code")
        .sort_index()
    )
    assert list(clusters_pdf.index) == list(profiles_pdf.index)
    assert set(clusters_pdf.cluster) == {0, 1, 2, 3}

    centroids = profiles_pdf.groupby(clusters_pdf.cluster).mean().to_numpy()
    distances = np.linalg.norm(profiles_pdf.to_numpy()[:, None] - centroids, axis=2)
    assert list(clusters_pdf.centre_distance) == pytest.approx(
        distances[np.arange(len(clusters_pdf)), clusters_pdf.cluster]
    )
    assert (distances.argmin(axis=1) == clusters_pdf.cluster).mean() >= 0.95
    assert (clusters_pdf.centre_distance**2).sum() <= 0.75 * (
        (profiles_pdf - profiles_pdf.mean()) ** 2
    ).to_numpy().sum()


def test_injected_events_are_classified_by_cause(spark):
    rng = random.Random(0)
    codes = [f"R{n}" for n in range(6)]

    def generate_reading(code: str, day: int, hour: int) -> dict:
        is_wet = day in (3, 10) and hour == 14
        is_detour = (code, day, hour) == ("R1", 11, 12)
        slowdown_flags = [
            is_wet,
            is_detour,
            code == "R0" and hour == 8,
            (code, day) == ("R2", 15) and hour in (10, 11),
            (day, hour) == (17, 20),
        ]
        return {
            "date": dt.date(2024, 1, day),
            "time": f"{hour:02d}:15:00",
            "route_code": code,
            "duration": (
                999
                if (code, day, hour) == ("R3", 16, 3)
                else rng.randint(29, 31) * (2 if any(slowdown_flags) else 1)
            ),
            "distance": 20 if is_detour else 10,
            "rsi_flag": "Y" if is_wet else "N",
        }

    traffic_df = create_traffic_df(
        spark,
        [
            generate_reading(c, day, hour)
            for c in codes
            for day in range(1, 29)
            for hour in range(24)
        ],
    )
    routes_df = create_routes_df(
        spark, [{"route_code": code, "accuweather_station": "North"} for code in codes]
    )
    incidents = collect_sorted_rows(
        detect_incidents(traffic_df, routes_df),
        "cause",
        "route_code",
        "started_at",
        "readings",
    )
    assert incidents == [
        *(("area_wide", code, "2024-01-17 20:15:00", 1) for code in codes),
        ("collector_fault", "R3", "2024-01-16 03:15:00", 1),
        ("detour", "R1", "2024-01-11 12:15:00", 1),
        ("incident", "R2", "2024-01-15 10:15:00", 2),
        *(
            ("rush_hour", "R0", f"2024-01-{day:02d} 08:15:00", 1)
            for day in range(1, 29)
        ),
        *(
            ("weather", code, f"2024-01-{day:02d} 14:15:00", 1)
            for code in codes
            for day in (3, 10)
        ),
    ]


def test_distinguishes_closure_spike_and_roadworks_regardless_of_other_routes(spark):
    closure_durations = {10: 130, 11: 150, 12: 125}
    rng = random.Random(0)

    def generate_duration(code: str, day: int, hour: int) -> int:
        anomalies = {
            "closed": closure_durations.get(hour),
            "spiked": {10: 150}.get(hour),
            "stuck": {10: 999}.get(hour),
        }
        return (day == 9 and anomalies.get(code)) or rng.randint(29, 31) * (
            2 if code == "works" and day >= 15 else 1
        )

    time_slots = [(day, hour) for day in range(1, 29) for hour in range(24)]
    rows = [
        (
            dt.date(2024, 1, day),
            f"{hour:02d}:00:00",
            code,
            generate_duration(code, day, hour),
        )
        for code in ("closed", "spiked", "stuck", "works")
        for day, hour in time_slots
    ]
    for future_rows in ([], [("2042-01-01", "08:00:00", "stuck", 30)]):
        incidents_df = detect_incidents(
            create_traffic_df(spark, rows + future_rows), create_routes_df(spark, [])
        )
        assert collect_sorted_rows(
            incidents_df, "route_code", "cause", "started_at", "readings"
        ) == [
            ("closed", "incident", "2024-01-09 10:00:00", 3),
            ("spiked", "collector_fault", "2024-01-09 10:00:00", 1),
            ("stuck", "collector_fault", "2024-01-09 10:00:00", 1),
            ("works", "lasting_change", "2024-01-15 00:00:00", 14 * 24),
        ]
