"""Tests for atomic multi-table publishing to Parquet and to a database."""

from __future__ import annotations

import shutil
from dataclasses import replace
from pathlib import Path

import pytest

from lanewise.errors import CountMismatchError, MissingTableError, ConcurrentLoadError
from lanewise.maintenance.compaction import compact
from lanewise.schemas import SILVER_ROUTES, SILVER_TRAFFIC
from lanewise.session import unique_name
from lanewise.sinks import catalog
from lanewise.sinks import layer as layer_module
from lanewise.sinks.layer import Layer
from lanewise.sources.jdbc import Database
from tests.support import (
    assert_results_equal,
    get_file_mtimes,
    get_physical_plan,
    create_routes_df,
    collect_sorted_rows,
    create_traffic_df,
)

TABLES = (SILVER_TRAFFIC, SILVER_ROUTES)


@pytest.fixture
def layer(spark, tmp_path):
    return Layer(
        spark, str(tmp_path / "silver"), TABLES, namespace=unique_name("silver")
    )


@pytest.fixture(scope="module")
def database(spark):
    return Database.scratch(spark, "silver")


def create_load_tables(spark, route_code, *days):
    readings = [(day, "08:00:00", route_code, 10) for day in days or ["2024-01-01"]]
    return {
        "traffic": create_traffic_df(spark, readings),
        "routes": create_routes_df(spark, [(route_code,)]),
    }


def read_route_codes(read_table):
    return [
        code
        for name in ("traffic", "routes")
        for (code,) in collect_sorted_rows(read_table(name), "route_code")
    ]


def test_publish_fails_when_files_contain_extra_rows(spark, layer, monkeypatch):
    original_write = layer_module.write_parquet

    def write_and_duplicate_files(df, path, *partition_by):
        original_write(df, path, *partition_by)
        for file in list(Path(path).rglob("*.parquet")):
            shutil.copy(file, file.with_name(f"copy-{file.name}"))

    monkeypatch.setattr(layer_module, "write_parquet", write_and_duplicate_files)
    with pytest.raises(
        CountMismatchError, match="1 rows were written but 2 were loaded"
    ):
        layer.publish(create_load_tables(spark, "A"))
    with pytest.raises(MissingTableError):
        layer.published()


def test_staged_rows_are_hidden_from_layer_and_views_until_commit(spark, layer):
    def read_view(name):
        return spark.table(catalog.identifier(layer.views.namespace, name))

    layer.publish(create_load_tables(spark, "old", None))
    old_snapshot = layer.latest()
    with layer.load() as load:
        for name, df in create_load_tables(spark, "new").items():
            load.replace(name, df)
        assert (
            read_route_codes(layer.read)
            == read_route_codes(read_view)
            == ["old", "old"]
        )
    assert read_route_codes(layer.read) == read_route_codes(read_view) == ["new", "new"]
    assert read_route_codes(old_snapshot.read) == ["old", "old"]
    assert "dynamicpruningexpression(load_no" in get_physical_plan(read_view("traffic"))
    schema_df = spark.sql(f"DESCRIBE {layer.views.namespace}.routes_loads")
    assert ("route_code", "varchar(100)") in collect_sorted_rows(
        schema_df, "col_name", "data_type"
    )


def test_concurrent_load_conflict_leaves_published_files_unchanged(spark, layer):
    with pytest.raises(ConcurrentLoadError), layer.load() as slow_load:
        layer.publish(create_load_tables(spark, "fast"))
        slow_load.replace("traffic", create_load_tables(spark, "slow")["traffic"])
    assert read_route_codes(layer.read) == ["fast", "fast"]


def test_latest_returns_most_recent_snapshot(layer):
    for batch_no in range(1, 13):
        with layer.load() as load:
            load.marks["batch"] = batch_no
        assert layer.latest().marks == {"batch": batch_no}


def test_compaction_preserves_rows_and_skips_unfragmented_partitions(spark, layer):
    for days in (["2024-01-01", "2024-01-02", None], ["2024-01-02", None]):
        with layer.load() as load:
            load.append("traffic", create_load_tables(spark, "A", *days)["traffic"])
    old_snapshot = layer.latest()
    assert layer.superseded() == []
    assert compact(layer, "traffic") == 4
    assert_results_equal(layer.read("traffic"), old_snapshot.read("traffic"))
    rewritten_parts = layer.latest().parts_of("traffic") - old_snapshot.parts_of(
        "traffic"
    )
    assert {part.day for part in rewritten_parts} == {"2024-01-02", None}
    assert layer.latest().days_changed_since(old_snapshot, "traffic") == set()
    assert len(layer.superseded()) == 4
    assert not any(
        folder in file
        for folder in layer.superseded()
        for file in layer.read("traffic").inputFiles()
    )
    mtimes_before = get_file_mtimes(layer.root.path)
    assert compact(layer, "traffic") == 0
    assert get_file_mtimes(layer.root.path) == mtimes_before


def test_catalog_drops_superseded_partitions_but_retains_files(spark, layer):
    for route_code in "ABC":
        layer.publish(create_load_tables(spark, route_code))
    partitions_df = spark.sql(f"SHOW PARTITIONS {layer.views.namespace}.routes_loads")
    assert collect_sorted_rows(partitions_df) == [("load_no=2",), ("load_no=3",)]
    assert (
        spark.sql(f"SHOW PARTITIONS {layer.views.namespace}.traffic_loads").count() == 2
    )
    assert read_route_codes(layer.snapshot(1).read) == ["A", "A"]


def test_database_repr_hides_credentials(spark):
    # Dummy credentials.
    database = Database(
        spark, "jdbc:example://host?password=made-up", "silver", {"password": "made-up"}
    )
    assert "made-up" not in repr(database)


def test_bulk_append_matches_columns_by_name_and_preserves_existing_rows(
    spark, tmp_path
):
    routes_df = create_routes_df(spark, [("A", "full", "short")])
    namespace = unique_name("silver")
    append_args = (
        str(tmp_path / "staging"),
        namespace,
        SILVER_ROUTES,
        str(tmp_path / "tables"),
    )
    assert catalog.bulk_append(routes_df, *append_args) == 1
    assert (
        catalog.bulk_append(
            routes_df.select(*reversed(routes_df.columns)), *append_args
        )
        == 2
    )
    assert_results_equal(spark.table(f"{namespace}.routes"), routes_df.union(routes_df))
