"""A restarted nightly run scans the feed only if its day is still missing, and aggregates that day once."""

from __future__ import annotations

import datetime as dt

import pytest

from lanewise.data_folder import DataFolder
from lanewise.definitions import get_sql_definition
from lanewise.maintenance.summaries import merge_batch
from lanewise.operators.summaries import DAILY, daily_route_summary
from lanewise.plans import nightly
from lanewise.plans.queries import resume_daily_run
from lanewise.plans.warehouse import Warehouse
from lanewise.schemas import DAILY_SUMMARY
from lanewise.sinks import landing_zone, layer
from tests.support import (
    assert_results_equal,
    create_feed_df,
    get_physical_plan,
    create_routes_df,
    collect_sorted_rows,
    run_sql,
    create_traffic_df,
    write_tables,
)

DAY = dt.date(2024, 1, 15)
# Synthetic data: a duplicate, rows with missing fields, and a row from another day.
EDGE_CASE_ROWS = [
    *[("2024-01-15", "08:00:00", "A", "20")] * 2,
    (" 2024-01-15 08:00", None, None, "x"),
    (None, "08:00:00", "A", "30"),
    ("2024-01-14", "08:00:00", "A", "40"),
]


@pytest.fixture
def feed_scans(monkeypatch) -> list[str]:
    """Record the staging directory written by each feed scan."""
    staging_paths = []
    original_write = landing_zone.write_csv

    def spy_write(df, path, *partition_by):
        staging_paths.append(path)
        original_write(df, path, *partition_by)

    monkeypatch.setattr(landing_zone, "write_csv", spy_write)
    return staging_paths


def test_restart_and_rerun_scan_feed_once(spark, tmp_path, feed_scans):
    feed_rows = [
        (line_number, "2024-01-16 00:00:00", *row)
        for line_number, row in enumerate(EDGE_CASE_ROWS)
    ]
    data_dir = write_tables(
        tmp_path,
        traffic=[("2024-01-01", "08:00:00", "A", 10), (None,)],
        traffic_feed=feed_rows,
    )
    assert_results_equal(
        resume_daily_run(spark, data_dir),
        run_sql(get_sql_definition(resume_daily_run), data_dir),
    )
    assert len(feed_scans) == 1


def test_empty_day_is_retried_on_next_run(spark):
    warehouse = Warehouse.scratch(spark)
    runs = [
        nightly.run(warehouse, create_feed_df(spark, rows), through="landing", day=DAY)
        for rows in ([], EDGE_CASE_ROWS[:2])
    ]
    assert [run.landed_days for run in runs] == [[], ["2024-01-15"]]


def test_staged_day_is_recovered_after_failure_without_rescanning_feed(
    spark, monkeypatch, feed_scans
):
    def fail_move(*_):
        raise ConnectionError("made-up stop before the rename")

    zone = Warehouse.scratch(spark).landing
    feed_df = create_feed_df(spark, EDGE_CASE_ROWS[:2])
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(zone, "_move_in", fail_move)
        zone.land(feed_df, day=DAY.isoformat())
    assert zone.land(feed_df, day=DAY.isoformat()) == []
    assert (collect_sorted_rows(zone.read(), "duration"), len(feed_scans)) == (
        [("20",)] * 2,
        1,
    )


@pytest.mark.parametrize(
    ("stored_day", "regrouped"), [("2024-01-01", False), ("2024-01-15", True)]
)
def test_daily_summary_is_reaggregated_only_if_day_exists_in_gold(
    spark, tmp_path, monkeypatch, stored_day, regrouped
):
    plans, original_write = [], layer.write_parquet

    def spy_write(df, path, *partition_by):
        if f"/{DAILY_SUMMARY.name}/" in path:
            plans.append(get_physical_plan(df))
        original_write(df, path, *partition_by)

    data = DataFolder(
        spark, write_tables(tmp_path, traffic=[(stored_day, "08:00:00", "A", 10)])
    )
    warehouse = Warehouse.scratch(spark)
    nightly.import_history(warehouse, data)
    monkeypatch.setattr(layer, "write_parquet", spy_write)
    nightly.run(warehouse, create_feed_df(spark, EDGE_CASE_ROWS[:3]), day=DAY)
    assert ["Aggregate" in plan for plan in plans] == [regrouped]
    expected_df = daily_route_summary(warehouse.silver.read("traffic"), data.routes)
    assert_results_equal(warehouse.gold.read(DAILY_SUMMARY.name), expected_df)


def test_merging_new_existing_null_date_and_empty_batches_matches_full_recompute(spark):
    # Synthetic data: a duplicate route, and duplicate readings with and without a route code.
    routes_df = create_routes_df(spark, [("A", "name")] * 2)
    store = layer.Layer.scratch(spark, DAILY_SUMMARY)
    readings = []
    for batch_id, days in enumerate(
        [["2024-01-01"], [None], [], [None, "2024-01-02"], ["2024-01-03"]]
    ):
        batch = [
            (day, None, code, 10, distance)
            for day in days
            for code in ("A", None)
            for distance in (1, 1, 2)
        ]
        merge_batch(
            store, DAILY, str(batch_id), create_traffic_df(spark, batch), routes_df
        )
        readings += batch
    assert_results_equal(
        store.read(DAILY_SUMMARY.name),
        daily_route_summary(create_traffic_df(spark, readings), routes_df),
    )
