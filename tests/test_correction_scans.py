"""Test that a warehouse expecting corrections aggregates its history by hour only once."""

from __future__ import annotations

import pytest

from lanewise.data_folder import DataFolder
from lanewise.maintenance.queries import corrections_to_gold
from lanewise.maintenance.upkeep import apply_corrections
from lanewise.operators.summaries import hourly_traffic_summary
from lanewise.plans.nightly import import_history
from lanewise.plans.warehouse import Warehouse
from lanewise.schemas import HOURLY_SUMMARY
from lanewise.sinks import layer
from tests.support import (
    assert_results_equal,
    create_feed_df,
    collect_sorted_rows,
    write_tables,
)

# Synthetic test data: duplicate readings, and readings with a null in each field in turn.
EDGE_CASE_READINGS = [
    *[("2023-12-31", "08:00:00", "A", 10)] * 2,
    *[("2024-01-01", "08:00:00", "A", 999)] * 2,
    (None, "08:30:00", "A", 5),
    ("2024-01-01", None, "A", 7),
    ("2024-01-01", "08:00:00", None, 8),
    ("2024-01-02", "09:00:00", "", None),
    (None, None, None, None),
]


def test_each_summary_scans_uncorrected_month_once(spark, tmp_path, monkeypatch):
    writes_scanning_month = []
    original_write = layer.write_parquet

    def write_parquet_spy(df, path, *partition_by):
        if any(
            "/silver/traffic/" in file and "2023-12-31" in file
            for file in df.inputFiles()
        ):
            writes_scanning_month.append(path)
        original_write(df, path, *partition_by)

    monkeypatch.setattr(layer, "write_parquet", write_parquet_spy)
    traffic = [
        ("2023-12-31", "08:00:00", "A", 10),
        ("2024-01-01", "08:00:00", "A", 999),
    ]
    feed = [(1, "2024-01-02 12:00:00", "2024-01-01", "08:00:00", "A", "20")]
    hourly_df = corrections_to_gold(
        spark, write_tables(tmp_path, traffic=traffic, traffic_feed=feed)
    )
    assert collect_sorted_rows(hourly_df) == [("A", None, 8, 2, 15.0, 10, 20)]
    assert len(writes_scanning_month) == 2


@pytest.mark.parametrize("traffic", [EDGE_CASE_READINGS, []])
def test_monthly_aggregates_roll_up_to_hourly_summary(spark, tmp_path, traffic):
    routes = [("A", "name"), ("A", "name"), ("A", "other name"), (None, "no code")]
    data = DataFolder(spark, write_tables(tmp_path, traffic=traffic, routes=routes))
    warehouse = Warehouse.scratch(spark)
    import_history(warehouse, data, expect_corrections=True)
    assert_results_equal(
        warehouse.gold.read(HOURLY_SUMMARY.name),
        hourly_traffic_summary(data.traffic, data.routes),
    )
    apply_corrections(
        warehouse,
        create_feed_df(spark, [("2024-01-01", "08:00:00", "A", "20")]),
        new_days=True,
    )
    corrected_df = warehouse.silver.read("traffic")
    assert_results_equal(
        warehouse.gold.read(HOURLY_SUMMARY.name),
        hourly_traffic_summary(corrected_df, data.routes),
    )
