"""Test analytics and data quality checks on handcrafted inputs, and sketches against their error bounds."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict

import numpy as np
import pytest

from lanewise.analytics import queries
from lanewise.analytics.co_movement import find_correlated_routes
from lanewise.analytics.disruptions import find_congestion_episodes
from lanewise.analytics.weather import fill_missing_weather
from lanewise.quality.collectors import collector_health
from lanewise.quality.coverage import collection_gaps
from lanewise.schemas import FEED_DOWNLOADS
from tests.support import (
    create_df,
    create_routes_df,
    collect_sorted_rows,
    run_sql,
    create_traffic_df,
)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("block_size", [3, 256])
def test_finds_correlated_routes_regardless_of_block_size(spark, block_size):
    rng = random.Random(0)
    base = [rng.randint(10, 40) for _ in range(48)]
    series = {
        f"R{n:02d}": {
            hour: base[hour] + rng.randint(0, 4 * n)
            for hour in rng.sample(range(48), 36)
        }
        for n in range(12)
    }
    series["constant"] = dict.fromkeys(range(48), 2**31 - 1)
    expected = {}
    for a, b in itertools.combinations(sorted(series), 2):
        overlap = np.array(
            [
                (series[a][hour], series[b][hour])
                for hour in series[a].keys() & series[b].keys()
            ]
        ).T
        if (
            overlap.shape[1] >= 24
            and np.ptp(overlap, axis=1).all()
            and np.corrcoef(overlap)[0, 1] >= 0.7
        ):
            expected[a, b] = np.corrcoef(overlap)[0, 1]

    readings = [
        (f"2024-01-0{1 + hour // 24}", f"{hour % 24:02d}:30:00", code, duration)
        for code, durations in series.items()
        for hour, duration in durations.items()
    ]
    routes_df = create_routes_df(
        spark, [{"route_code": code, "accuweather_station": "North"} for code in series]
    )
    actual = find_correlated_routes(
        create_traffic_df(spark, readings), routes_df, block_size=block_size
    ).collect()
    assert 0 < len(actual) == len(expected) < 66
    assert {
        (row.route_a, row.route_b): row.correlation for row in actual
    } == pytest.approx(expected)


def test_congestion_episode_spans_midnight_but_splits_on_long_gap(spark):
    baseline = [("2023-12-31", f"{hour:02d}:00:00", "A", 10) for hour in range(9)]
    congested = [
        ("2024-01-01", "23:00:00", "A", 15),
        ("2024-01-02", "01:00:00", "A", 30),
    ]
    traffic_df = create_traffic_df(
        spark, [*baseline, *congested, *congested, ("2024-01-02", "03:00:01", "A", 20)]
    )
    assert collect_sorted_rows(find_congestion_episodes(traffic_df)) == [
        ("A", "2024-01-01 23:00:00", "2024-01-02 01:00:00", 2, 30),
        ("A", "2024-01-02 03:00:01", "2024-01-02 03:00:01", 1, 20),
    ]


def test_detects_collection_gaps_within_and_across_days(spark):
    regular = [("2024-01-01", f"08:{minute}0:00", "A") for minute in range(6)]
    traffic_df = create_traffic_df(
        spark,
        [
            *regular,
            *regular,
            ("2024-01-01", "10:00:00", "A"),
            ("2024-01-04", "10:00:00", "A"),
        ],
    )
    assert collect_sorted_rows(collection_gaps(traffic_df)) == [
        ("A", "2024-01-01 08:50:00", "2024-01-01 10:00:00", 4200, 600.0),
        ("A", "2024-01-01 10:00:00", "2024-01-04 10:00:00", 259200, 600.0),
    ]


def test_forward_fills_weather_from_same_station_for_up_to_three_hours(spark):
    stations = {"A": "North", "B": "North", "C": "South"}
    routes_df = create_routes_df(
        spark,
        [
            {"route_code": code, "accuweather_station": name}
            for code, name in stations.items()
        ],
    )
    with_weather = {
        "date": "2024-01-01",
        "time": "22:00:00",
        "route_code": "A",
        "temp": 7,
    }
    no_weather = [
        ("2024-01-02", "01:00:00", "B"),
        ("2024-01-02", "01:00:01", "B"),
        ("2024-01-01", "22:00:00", "C"),
    ]
    filled_df = fill_missing_weather(
        create_traffic_df(spark, [with_weather, *no_weather]), routes_df
    )
    assert collect_sorted_rows(filled_df, "route_code", "time", "temp") == [
        ("A", "22:00:00", "7.00"),
        ("B", "01:00:00", "7.00"),
        ("B", "01:00:01", None),
        ("C", "22:00:00", None),
    ]


def test_collector_health_reflects_data_delivered_for_batch_day(spark):
    current = "date\n2024-01-15"
    stale = "date\n2024-01-14"
    responses = [
        ("down", 503, current),
        ("old", 200, stale),
        ("retried", 503, None),
        ("retried", 200, current),
    ]
    responses += [("twice", 200, current)] * 2
    rows = [
        (n, url, "2024-01-16 02:00:00", status, None, body)
        for n, (url, status, body) in enumerate(responses)
    ]
    assert collect_sorted_rows(
        collector_health(create_df(spark, FEED_DOWNLOADS, rows)), "url", "status"
    ) == [
        ("down", "failed"),
        ("old", "stale"),
        ("retried", "ok"),
        ("twice", "doubled"),
    ]


def test_approx_percentiles_rank_error_is_within_one_percent(spark, data_dir):
    durations = defaultdict(list)
    valid_readings_sql = "SELECT route_code, duration FROM traffic WHERE route_code IS NOT NULL AND duration > 0"
    for code, duration in collect_sorted_rows(run_sql(valid_readings_sql, data_dir)):
        durations[code].append(duration)
    estimates = queries.approx_duration_percentiles(spark, data_dir).collect()
    assert sorted(row.route_code for row in estimates) == sorted(durations)
    for row in estimates:
        values = np.array(durations[row.route_code])
        assert row.readings == len(values)
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in values
            assert (values < estimate).sum() <= (quantile + 0.01) * len(values) + 1
            assert (values <= estimate).sum() >= (quantile - 0.01) * len(values) - 1


def test_approx_active_routes_error_is_within_five_percent(spark, data_dir):
    exact_sql = """
        SELECT grain, CASE WHEN grain <> 'all' THEN date_trunc(grain, date)::DATE END AS period_start,
               count(*), count(DISTINCT route_code)
        FROM traffic, unnest(['day', 'week', 'month', 'all']) AS grains(grain)
        WHERE date IS NOT NULL AND route_code IS NOT NULL
        GROUP BY ALL
    """
    estimated = collect_sorted_rows(queries.approx_active_routes(spark, data_dir))
    exact = collect_sorted_rows(run_sql(exact_sql, data_dir))
    assert estimated == [
        (*row[:3], pytest.approx(row[3], rel=0.05, abs=2)) for row in exact
    ]


def test_approx_busiest_routes_includes_heavy_hitters_and_excludes_rare_routes(
    spark, data_dir
):
    exact_sql = "SELECT route_code, count(*) FROM traffic WHERE route_code IS NOT NULL GROUP BY ALL"
    counts = dict(collect_sorted_rows(run_sql(exact_sql, data_dir)))
    total = sum(counts.values())
    busiest = collect_sorted_rows(queries.approx_busiest_routes(spark, data_dir))
    assert {code for code, count in counts.items() if count >= 0.001 * total} <= {
        row[0] for row in busiest
    }
    for code, estimate, total_readings in busiest:
        assert counts[code] >= 0.0005 * total
        assert (estimate, total_readings) == (
            pytest.approx(counts[code], abs=0.0005 * total),
            total,
        )
