"""Test that readings already clustered by day are imported and corrected without a shuffle."""

from __future__ import annotations

import re

import pytest

from lanewise.data_folder import DataFolder
from lanewise.maintenance.readings import upsert_observations
from lanewise.plans.nightly import import_history
from lanewise.plans.warehouse import Warehouse
from lanewise.schemas import SILVER_TRAFFIC
from lanewise.sinks import files, layer
from lanewise.sinks.layer import Layer
from tests.support import (
    create_feed_df,
    get_physical_plan,
    collect_sorted_rows,
    create_traffic_df,
    write_tables,
)


@pytest.fixture
def plans(monkeypatch) -> list[str]:
    """Capture the physical plan of each write to a ``traffic`` table."""
    captured_plans = []
    original_write = layer.write_parquet

    def write_parquet_spy(df, path, *partition_by):
        if "/traffic/" in path:
            captured_plans.append(get_physical_plan(df))
        original_write(df, path, *partition_by)

    monkeypatch.setattr(layer, "write_parquet", write_parquet_spy)
    return captured_plans


@pytest.mark.parametrize(("days", "shuffled"), [(1, False), (5, True)])
def test_import_history_shuffles_only_to_avoid_small_files(
    spark, tmp_path, plans, days, shuffled
):
    readings = [
        (f"2024-01-0{1 + n % days}", "08:00:00", "A-B", 10) for n in range(30_000)
    ]
    warehouse = Warehouse.scratch(spark)
    original_setting = spark.conf.get(files.OPEN_FILES_SETTING)
    import_history(
        warehouse, DataFolder(spark, write_tables(tmp_path, traffic=readings))
    )
    assert ["Exchange" in plan for plan in plans] == [shuffled, False]
    assert warehouse.silver.read("traffic").count() == len(readings)
    assert spark.conf.get(files.OPEN_FILES_SETTING) == original_setting


def test_upsert_repartitions_only_correction_rows_by_day(spark, plans):
    silver = Layer.scratch(spark, SILVER_TRAFFIC)
    silver.publish(
        {
            "traffic": create_traffic_df(
                spark, [("2024-01-01", f"0{n}:00:00", "A-B", n) for n in (1, 2)]
            )
        }
    )
    upsert_observations(
        silver,
        create_feed_df(
            spark, [(f"2024-01-0{n}", "01:00:00", "A-B", f"{n}0") for n in (1, 2)]
        ),
    )
    assert collect_sorted_rows(silver.read("traffic"), "duration") == [
        (2,),
        (10,),
        (20,),
    ]
    assert re.search("Union|Exchange", plans[-1])[0] == "Union"
