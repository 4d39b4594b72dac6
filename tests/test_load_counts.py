"""Tests that loads read their stored row counts from Parquet footers."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from lanewise.definitions import get_sql_definition
from lanewise.errors import CountMismatchError
from lanewise.maintenance.queries import corrections_to_gold
from lanewise.schemas import SILVER_ROUTES, SILVER_TRAFFIC, Table
from lanewise.sinks import layer
from lanewise.sinks.files import count_pushdown_reader
from lanewise.sinks.layer import Layer, Load
from tests.support import (
    assert_results_equal,
    get_physical_plan,
    create_routes_df,
    run_sql,
    settings,
    create_traffic_df,
    write_tables,
)

# Synthetic readings: a duplicate, a null date, a null route and an all-null row.
EDGE_CASE_READINGS = [
    *[("2024-01-01", "08:00:00", "A", 999)] * 2,
    (None, "08:30:00", "A", 5),
    ("2024-01-02", "08:00:00", None, 8),
    (None,),
]


@pytest.fixture
def counts(monkeypatch) -> list[DataFrame]:
    """Capture a row count query for each table staged during the test."""
    count_dfs, original_read = [], Load.read_staged

    def read_staged_spy(*args, **kwargs):
        staged_df = original_read(*args, **kwargs)
        if staged_df.inputFiles():
            count_dfs.append(staged_df.groupBy().count())
        return staged_df

    monkeypatch.setattr(Load, "read_staged", read_staged_spy)
    return count_dfs


def test_corrections_use_count_pushdown(spark, tmp_path, counts):
    feed_rows = [(1, "2024-01-02 12:00:00", "2024-01-01", "08:00:00", "A", "20")]
    data_dir = write_tables(
        tmp_path, traffic=EDGE_CASE_READINGS, traffic_feed=feed_rows
    )
    assert_results_equal(
        corrections_to_gold(spark, data_dir),
        run_sql(get_sql_definition(corrections_to_gold), data_dir),
    )
    assert {
        "PushedAggregation: [COUNT(*)]" in get_physical_plan(count_df)
        for count_df in counts
    } == {True}


@pytest.mark.parametrize(
    ("readings", "routes"), [(EDGE_CASE_READINGS, [("A",), ("A",), (None,)]), ([], [])]
)
def test_row_counts_handle_duplicates_nulls_and_empty_tables(spark, readings, routes):
    store = Layer.scratch(spark, SILVER_TRAFFIC, SILVER_ROUTES)
    row_counts = store.publish(
        {
            "traffic": create_traffic_df(spark, readings),
            "routes": create_routes_df(spark, routes),
        }
    )
    assert row_counts == {"traffic": len(readings), "routes": len(routes)}


def test_file_with_multiple_row_groups_and_splits_is_counted_once(spark):
    store = Layer.scratch(spark, Table("numbers", {"id": "BIGINT"}))
    with settings(
        spark, {"parquet.block.size": "4096", "spark.sql.files.maxPartitionBytes": "8k"}
    ):
        assert store.publish({"numbers": spark.range(20_000, numPartitions=1)}) == {
            "numbers": 20_000
        }


def test_publish_fails_when_staged_file_is_missing(spark, monkeypatch):
    original_write = layer.write_parquet

    def write_and_delete_one_file(df, path, *partition_by):
        original_write(df, path, *partition_by)
        next(Path(path).glob("date=2024-01-02/*.parquet")).unlink()

    monkeypatch.setattr(layer, "write_parquet", write_and_delete_one_file)
    with pytest.raises(
        CountMismatchError, match="5 rows were written but 4 were loaded"
    ):
        Layer.scratch(spark, SILVER_TRAFFIC).publish(
            {"traffic": create_traffic_df(spark, EDGE_CASE_READINGS)}
        )


def test_count_pushdown_reader_inherits_session_config_without_modifying_it(
    spark, tmp_path
):
    viewfs_conf = {
        "fs.viewfs.mounttable.counted.link./data": tmp_path.as_uri(),
        "fs.viewfs.impl.disable.cache": "true",
    }
    with settings(spark, viewfs_conf):
        conf_before = spark.conf.getAll
        spark.range(3).write.parquet("viewfs://counted/data/numbers")
        assert (
            count_pushdown_reader(spark)
            .parquet("viewfs://counted/data/numbers")
            .count()
            == 3
        )
        assert spark.conf.getAll == conf_before
