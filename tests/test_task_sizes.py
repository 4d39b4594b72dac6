"""The task count must scale with the row count so that task sizes stay bounded."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lanewise.data_folder import DataFolder
from lanewise.maintenance.readings import distinct_readings
from lanewise.operators import sizing
from lanewise.operators.queries import repartition_for_write
from lanewise.streaming.summaries import sliding_windows
from tests.support import write_tables

READINGS, ROWS_PER_TASK = 2000, 50


@pytest.fixture
def busy_day(spark, tmp_path, monkeypatch) -> DataFolder:
    """Create a single-day dataset that far exceeds the target row count per task."""
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", ROWS_PER_TASK)
    readings = [
        ("2024-01-01", f"{n % 8 * 3:02d}:00:00", f"A-{n // 8}", 10)
        for n in range(READINGS)
    ]
    return DataFolder(spark, write_tables(tmp_path, traffic=readings))


def assert_task_sizes_bounded(df, expected_row_count: int) -> None:
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    assert len(partition_ids) == expected_row_count
    assert (
        max(partition_ids.value_counts().field("counts").to_pylist())
        <= 2 * ROWS_PER_TASK
    )


def test_sliding_window_aggregation_has_bounded_task_sizes(busy_day):
    assert_task_sizes_bounded(sliding_windows(busy_day.traffic), 2 * READINGS)


def test_deduplication_has_bounded_task_sizes(busy_day):
    assert_task_sizes_bounded(distinct_readings(busy_day.traffic), READINGS)


def test_repartition_for_write_has_bounded_task_sizes(spark, busy_day):
    assert_task_sizes_bounded(repartition_for_write(spark, busy_day.path), READINGS)
