"""Tests that maintenance jobs modify only affected data and are safe to interrupt or rerun."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from lanewise.errors import CountMismatchError
from lanewise.maintenance import readings, retention, route_edits
from lanewise.maintenance.history import PartitionedHistory
from lanewise.maintenance.queries import partition_history
from lanewise.maintenance.repairs import repair_readings
from lanewise.maintenance.summaries import merge_batch, find_restatements
from lanewise.operators.queries import preview_table
from lanewise.operators.summaries import DAILY, HOURLY, daily_route_summary
from lanewise.schemas import (
    BRONZE_ROUTES,
    DAILY_SUMMARY,
    HOURLY_SUMMARY,
    ROUTE_EDITS,
    SILVER_TRAFFIC,
)
from lanewise.sinks.layer import Layer
from lanewise.sources.queries import scan_parquet
from tests.support import (
    assert_results_equal,
    create_feed_df,
    create_df,
    create_routes_df,
    collect_sorted_rows,
    run_sql,
    create_traffic_df,
)

HISTORY = [
    ("2024-01-01", "08:00:00", "A", 10, 1),
    ("2024-01-02", "08:00:00", "A", 20, 1),
    ("2024-01-02", "08:00:00", "A", 20, 1),
    (None, None, None),
]


@pytest.fixture
def history(spark):
    return create_traffic_df(spark, HISTORY)


def create_populated_layer(spark, df, *tables):
    layer = Layer.scratch(spark, *tables)
    layer.publish({tables[0].name: df})
    return layer


def test_incremental_refresh_rewrites_only_affected_partitions(spark, history):
    store = Layer.scratch(spark, DAILY_SUMMARY)
    routes_df = create_routes_df(spark, [("A", "name")] * 2)
    late_df = create_traffic_df(
        spark, [("2024-01-02", "09:00:00", "A", 50, 2), ("2024-01-03", None, "B")]
    )
    merge_batch(store, DAILY, "history", history, routes_df)
    old_snapshot = store.latest()
    merge_batch(store, DAILY, "late", late_df, routes_df)
    assert store.latest().days_changed_since(old_snapshot, DAILY_SUMMARY.name) == {
        "2024-01-02",
        "2024-01-03",
    }
    assert_results_equal(
        store.read(DAILY_SUMMARY.name),
        daily_route_summary(history.union(late_df), routes_df),
    )
    assert collect_sorted_rows(find_restatements(old_snapshot, store.latest())) == [
        ("2024-01-02", "A", "name", 4, 6, 20.0, 30.0)
    ]


def test_merged_batch_is_skipped_after_restart(spark, history):
    store = Layer.scratch(spark, HOURLY_SUMMARY)
    routes_df = create_routes_df(spark, [])
    assert merge_batch(store, HOURLY, "first", history, routes_df)
    assert not merge_batch(
        Layer(spark, store.root.path, [HOURLY_SUMMARY]),
        HOURLY,
        "first",
        history,
        routes_df,
    )
    assert collect_sorted_rows(store.read(HOURLY_SUMMARY.name), "total_records") == [
        (1,),
        (3,),
    ]


def test_upsert_observations_is_idempotent_and_rewrites_only_affected_partitions(
    spark, history
):
    silver = create_populated_layer(spark, history, SILVER_TRAFFIC)
    old_snapshot = silver.latest()
    feed_df = create_feed_df(
        spark,
        [("2024-01-02", "08:00:00", "A", "21"), ("2024-01-02", "08:00:00", "A", "22")],
    )
    for _ in range(2):
        readings.upsert_observations(silver, feed_df)
        assert collect_sorted_rows(silver.read("traffic"), "duration") == [
            (None,),
            (10,),
            (22,),
        ]
    assert silver.latest().days_changed_since(old_snapshot, "traffic") == {"2024-01-02"}


def test_deduplication_returns_removed_row_count(spark, history):
    silver = create_populated_layer(spark, history.union(history), SILVER_TRAFFIC)
    assert [readings.dedupe_observations(silver) for _ in range(2)] == [5, 0]


def test_upsert_routes_is_idempotent(spark):
    routes_df = create_routes_df(
        spark, [("A", "old"), ("A", "older"), ("B", "gone"), (None, "kept")]
    )
    store = create_populated_layer(spark, routes_df, BRONZE_ROUTES)
    edited_at = "2024-01-01 12:00:00"
    edits_df = create_df(
        spark,
        ROUTE_EDITS,
        [
            (2, edited_at, False, "A", "new"),
            (1, edited_at, True, "A"),
            (3, edited_at, True, "B"),
        ],
    )
    for _ in range(2):
        route_edits.upsert_routes(store, edits_df)
        assert collect_sorted_rows(
            store.read("routes"), "route_code", "label_full"
        ) == [(None, "kept"), ("A", "new")]


def test_archiving_moves_each_partition_once(spark, history):
    store = create_populated_layer(
        spark, history, retention.LIVE_TABLE, retention.ARCHIVE_TABLE
    )
    archived_counts = [
        retention.archive_old_days(store, dt.date(2024, 1, day), 7)
        for day in (9, 9, 10)
    ]
    assert archived_counts == [{"2024-01-01": 1}, {}, {"2024-01-02": 2}]
    assert_results_equal(
        store.read(retention.ARCHIVE_TABLE.name), history.filter("date IS NOT NULL")
    )
    assert_results_equal(
        store.read(retention.LIVE_TABLE.name), history.filter("date IS NULL")
    )


def test_archive_count_mismatch_leaves_live_table_unchanged(
    spark, history, monkeypatch
):
    store = create_populated_layer(
        spark, history, retention.LIVE_TABLE, retention.ARCHIVE_TABLE
    )
    partial_df = history.filter("date IS NOT NULL").distinct()
    monkeypatch.setattr(
        retention,
        "copy_expired",
        lambda load, *_: load.append(retention.ARCHIVE_TABLE.name, partial_df),
    )
    with pytest.raises(CountMismatchError, match="on 2024-01-02$"):
        retention.archive_old_days(store, dt.date(2024, 2, 1), 7)
    assert_results_equal(store.read(retention.LIVE_TABLE.name), history)


def test_partitioned_history_preserves_all_rows(spark, awkward_dir):
    partition_stats = partition_history(spark, awkward_dir).toArrow()
    totals_sql = """
        SELECT date, count(*) AS row_count, sum(duration)::BIGINT AS duration_sum,
               sum(distance)::DECIMAL(20, 2) AS distance_sum
        FROM traffic GROUP BY date
    """
    assert_results_equal(
        partition_stats.drop_columns("file_count"), run_sql(totals_sql, awkward_dir)
    )
    assert all(
        1 <= file_count <= row_count
        for file_count, row_count in collect_sorted_rows(
            partition_stats, "file_count", "row_count"
        )
    )


def test_history_partition_is_read_and_overwritten_independently(
    spark, history, tmp_path
):
    history_table = PartitionedHistory(spark, str(tmp_path / "history"))
    for _ in range(2):
        history_table.replace(history)
    history_table.replace_days(
        create_traffic_df(spark, [("2024-01-02", "08:00:00", "A", 21)])
    )
    assert collect_sorted_rows(history_table.read(), "duration") == [
        (None,),
        (10,),
        (21,),
    ]
    for file in (tmp_path / "history" / "date=2024-01-01").glob("*.parquet"):
        file.write_text(
            "Deliberately corrupted for the test, so that opening it would fail."
        )
    assert collect_sorted_rows(
        history_table.read_day(dt.date(2024, 1, 2)), "duration"
    ) == [(21,)]


def test_repairs_fix_only_unambiguous_errors(spark):
    readings = [("A-B", 10, 5)] * 3 + [
        (" a-b", 999, 5125),
        ("A-B", 998, 50),
        ("c-d", -1, 9000),
        (None, 0, None),
    ]
    traffic_df = create_traffic_df(
        spark, [(None, None, *reading) for reading in readings]
    )
    repaired_df = repair_readings(
        traffic_df, create_routes_df(spark, [("A-B",), ("A-B",), ("C-D",), ("C-d",)])
    ).distinct()
    assert collect_sorted_rows(
        repaired_df, "route_code", "duration", "distance", "repairs"
    ) == [
        (None, None, None, "duration"),
        ("A-B", None, "5.13", "route_code,duration,distance"),
        ("A-B", 10, "5.00", None),
        ("A-B", 998, "50.00", None),
        ("c-d", None, "9000.00", "duration"),
    ]


def test_preview_returns_source_rows_with_total_count(spark, awkward_dir):
    preview_rows = collect_sorted_rows(preview_table(spark, awkward_dir))
    all_rows = collect_sorted_rows(scan_parquet(spark, awkward_dir))
    assert [row[-1] for row in preview_rows] == [len(all_rows)] * 10
    assert Counter(row[:-1] for row in preview_rows) <= Counter(all_rows)
