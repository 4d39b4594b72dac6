"""Tests for reports, using small synthetic datasets with hand-computed expected results."""

from __future__ import annotations

import datetime as dt

import pytest

from lanewise.analytics import queries as analytics
from lanewise.operators import queries as operators
from lanewise.quality import queries as quality
from tests.support import collect_sorted_rows, write_tables


def test_feed_is_stale_without_rows_for_batch_date(spark, tmp_path):
    responses = [
        ("stopped", ["2024-01-10", "2042-01-01"]),
        ("gap", ["2024-01-14", "2024-01-16"]),
        ("fine", ["2024-01-14", "2024-01-15"]),
        ("fine", ["2024-01-16"]),
        *[("twice", ["2024-01-15"])] * 2,
    ]
    fetched_at = "2024-01-16 02:00:00"
    rows = [
        (n, url, fetched_at, 200, None, "\n".join(["date", *days]))
        for n, (url, days) in enumerate(responses)
    ]
    rows.append((9, "down", fetched_at, 503, None, "date\n2024-01-15"))
    assert collect_sorted_rows(
        quality.collector_health(spark, write_tables(tmp_path, feed_downloads=rows)),
        "url",
        "status",
    ) == [
        ("down", "failed"),
        ("fine", "ok"),
        ("gap", "stale"),
        ("stopped", "stale"),
        ("twice", "doubled"),
    ]


def test_arrival_delays_are_floored_to_whole_minutes(spark, tmp_path):
    arrival_times = [
        "2024-01-01 07:59:30",
        "2024-01-01 08:10:59",
        "2024-01-02 08:00:00",
    ]
    feed_rows = [
        (n, arrived_at, "2024-01-01", "08:00:00")
        for n, arrived_at in enumerate(arrival_times)
    ]
    feed_rows.append((9, arrival_times[0], "2024-01-01", "soon"))
    delays_df = quality.feed_arrival_delays(
        spark, write_tables(tmp_path, traffic_feed=feed_rows)
    )
    assert collect_sorted_rows(delays_df) == [
        ("2024-01-01", 3, -1, 10, pytest.approx(1297), pytest.approx(1411.4), 1440)
    ]


def test_readings_with_same_route_and_timestamp_conflict_only_if_durations_differ(
    spark, tmp_path
):
    readings = [
        ("A", 10),
        ("A", 10),
        ("A", 14),
        ("A", None),
        ("B", 10),
        ("B", 10),
        ("a", 12),
    ]
    data_dir = write_tables(
        tmp_path, traffic=[("2024-01-01", "08:00:00", *reading) for reading in readings]
    )
    assert collect_sorted_rows(quality.conflicting_readings(spark, data_dir)) == [
        ("A", "2024-01-01 08:00:00", 3, 10, 14)
    ]


def test_direction_imbalance_includes_only_hours_with_both_directions(spark, tmp_path):
    readings = [
        ("08", "A-B", 20),
        ("08", "A-B", 40),
        ("08", "B-A", 20),
        ("09", "A-B", 10),
        ("08", "A-C", 5),
    ]
    data_dir = write_tables(
        tmp_path,
        traffic=[("2024-01-01", f"{hour}:00:00", *rest) for hour, *rest in readings],
    )
    assert collect_sorted_rows(analytics.direction_imbalance(spark, data_dir)) == [
        ("A", "B", 8, 30.0, 20.0, 1.5)
    ]


def test_place_bottleneck_index_is_mean_of_route_indexes(spark, tmp_path):
    durations_by_route = {
        "A-C": [10] * 5 + [30] * 5,
        "B-C": [10] * 5 + [20] * 5,
        "C-A": [10] * 10,
    }
    traffic_rows = [
        ("2024-01-01", "08:00:00", code, minutes)
        for code, durations in durations_by_route.items()
        for minutes in durations * 3
    ]
    assert collect_sorted_rows(
        analytics.place_bottlenecks(spark, write_tables(tmp_path, traffic=traffic_rows))
    ) == [
        ("A", 1, 1, 1.0, 1.0, 3.0),
        ("B", 0, 1, None, None, 2.0),
        ("C", 2, 1, 2.5, 2.0, 1.0),
    ]


def test_incident_delay_is_measured_against_incident_free_baseline(spark, tmp_path):
    readings = [
        (1, "08", 20),
        (2, "08", 22),
        (3, "08", 51),
        (3, "09", 40),
        (3, "08", 999),
    ]
    readings += [(6, "08", 5), (31, "08", 19)]
    incidents = [
        (1, "A", "2024-01-03 08:00:00", "2024-01-03 09:00:00"),
        (2, "A", "2024-01-03 08:00:00.5", "2024-01-03 23:00:00"),
        (3, "A", "2024-01-02 09:00:00", "2024-01-02 07:00:00"),
        (4, "A", "2024-01-20 00:00:00", "9999-12-31 00:00:00"),
        (5, "a", "2024-01-03 08:00:00", None),
    ]
    traffic_rows = [
        (dt.date(2024, 1, day), f"{hour}:00:00", "A", minutes)
        for day, hour, minutes in readings
    ]
    impact_df = analytics.incident_impact(
        spark, write_tables(tmp_path, traffic=traffic_rows, known_incidents=incidents)
    )
    assert collect_sorted_rows(
        impact_df, "incident_id", "readings", "peak_duration", "avg_delay"
    ) == [
        (1, 2, 51, 30.0),
        (2, 1, 40, None),
        (3, 0, None, None),
        (4, 1, 19, -2.0),
        (5, 0, None, None),
    ]


def test_empty_batch_is_logged_as_error(spark, empty_dir, caplog):
    assert operators.require_non_empty(spark, empty_dir, dt.date(2024, 1, 18)).isEmpty()
    errors = [
        record.getMessage() for record in caplog.records if record.levelname == "ERROR"
    ]
    assert errors == ["the batch of 2024-01-18 has no rows"]
