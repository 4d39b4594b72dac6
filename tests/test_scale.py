"""Cluster-scale requirements: column pruning, no unnecessary shuffles, skew handling and safe task retries."""

from __future__ import annotations

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from lanewise import session
from lanewise.analytics import queries as analytics
from lanewise.data_folder import DataFolder
from lanewise.operators import lookup
from lanewise.operators import queries as operators
from lanewise.operators.lookup import Lookup, SparseLookup
from lanewise.plans import bronze, silver
from lanewise.plans.warehouse import Warehouse
from lanewise.schemas import BRONZE_TRAFFIC
from lanewise.sinks import layer
from lanewise.sinks.landing_zone import LandingZone
from lanewise.sinks.layer import Layer
from tests import example
from tests.support import (
    assert_results_equal,
    create_feed_df,
    get_file_mtimes,
    get_physical_plan,
    settings,
    disable_broadcast_joins,
)

FACT_ROW_COUNT = 90_000


@pytest.fixture
def names(spark):
    return spark.range(0, FACT_ROW_COUNT, 2).select(
        F.col("id").alias("key"), F.col("id").cast("string").alias("name")
    )


def create_skewed_facts(spark, hot_key: int | None):
    """Create a fact table where every third row has ``hot_key`` and all other keys are unique."""
    key = F.when(F.col("id") % 3 == 0, hot_key).otherwise(F.col("id"))
    return spark.range(FACT_ROW_COUNT, numPartitions=32).select(key.alias("key"))


def fail_first_attempt(df):
    """Return the same rows, but fail each task's first attempt after it has emitted all its output."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made-up loss of an executor")

    return df.mapInArrow(yield_then_fail, df.schema)


def test_summary_prunes_columns_and_partially_aggregates_before_shuffle_and_join(
    spark, sample_dir
):
    plan = get_physical_plan(operators.hourly_traffic_summary(spark, sample_dir))
    assert "struct<time:timestamp_ntz,route_code:string,duration:int>" in plan
    assert "struct<route_code:string,label_full:string>" in plan
    assert re.search(
        r"Join.*Exchange.*partial_count.*traffic\.parquet", plan, re.DOTALL
    )


def test_filters_are_pushed_down_to_scan(spark, sample_dir):
    pushed_filters = re.search(
        r"PushedFilters: \[(.*?)\]",
        get_physical_plan(analytics.weekday_hour_profile(spark, sample_dir)),
    )[1]
    assert {
        "IsNotNull(route_code)",
        "IsNotNull(date)",
        "GreaterThan(duration,0)",
    } <= set(pushed_filters.split(", "))


def test_daily_top_n_applies_window_group_limit_before_shuffle(spark, sample_dir):
    assert re.search(
        r"WindowGroupLimit .*, 10, Partial",
        get_physical_plan(analytics.slowest_routes_per_day(spark, sample_dir)),
    )


def test_landing_to_silver_does_not_shuffle(spark, tmp_path, monkeypatch):
    written_dfs = []
    original_write = layer.write_parquet

    def spy_write(df, *args):
        written_dfs.append(df)
        original_write(df, *args)

    monkeypatch.setattr(layer, "write_parquet", spy_write)
    warehouse = Warehouse.scratch(spark)
    warehouse.landing.land(create_feed_df(spark, example.FEED_ROWS))
    bronze.load_bronze(
        bronze.csv_sources(warehouse.landing, example.write_routes_csv(tmp_path)),
        warehouse.bronze,
    )
    silver.build_silver(warehouse.bronze, warehouse.silver)
    assert ["Exchange" in get_physical_plan(df) for df in written_dfs] == [False] * 4


def test_lookup_selects_join_strategy_by_measured_size(spark, names, monkeypatch):
    def get_join_strategy(lookup_df) -> str:
        return re.search(
            r"\w+Join",
            get_physical_plan(
                Lookup(lookup_df, ["key"]).join(create_skewed_facts(spark, 0))
            ),
        )[0]

    # Spark's size estimate ignores the actual string lengths, so it would broadcast this table.
    wide_df = names.withColumn("name", F.repeat("name", 100))
    assert get_join_strategy(names) == "BroadcastHashJoin"
    assert get_join_strategy(wide_df) == "ShuffledHashJoin"
    monkeypatch.setattr(lookup, "_MAX_HASHED_BYTES", 1024)
    assert get_join_strategy(wide_df) == "SortMergeJoin"


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("kind", [Lookup, SparseLookup])
def test_salting_and_prefiltering_preserve_join_results(spark, names, how, kind):
    facts_df = create_skewed_facts(spark, 0).union(
        create_skewed_facts(spark, None).filter("key IS NULL")
    )
    lookup_df = names.union(names.filter("key = 0"))
    with disable_broadcast_joins(spark):
        assert_results_equal(
            kind(lookup_df, ["key"]).join(facts_df, how),
            facts_df.join(lookup_df, "key", how),
        )


@pytest.mark.parametrize("hot_key", [0, None])
@pytest.mark.parametrize("input_tasks", [1, 32])
def test_skewed_join_key_is_distributed_across_partitions(
    spark, names, hot_key, input_tasks
):
    facts_df = create_skewed_facts(spark, hot_key)
    if input_tasks == 1:
        facts_df = facts_df.coalesce(1).withColumn(
            "serial", F.monotonically_increasing_id()
        )
    fixed_partitions_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with disable_broadcast_joins(spark), settings(spark, fixed_partitions_conf):
        joined_df = Lookup(names, ["key"]).join(facts_df, "left")
        partition_stats = (
            joined_df.groupBy(F.spark_partition_id())
            .agg(F.count("*").alias("rows"), F.max("name"))
            .collect()
        )
    assert max(partition.rows for partition in partition_stats) < FACT_ROW_COUNT / 6


def test_task_retries_do_not_lose_or_duplicate_rows(spark, awkward_dir, tmp_path):
    data = DataFolder(spark, awkward_dir)
    store = Layer.scratch(spark, BRONZE_TRAFFIC)
    assert store.publish(
        {"traffic": fail_first_attempt(data.traffic)}, rebalance=False
    ) == {"traffic": data.traffic.count()}
    assert_results_equal(store.read("traffic"), data.traffic)

    retried_zone, baseline_zone = (
        LandingZone(spark, str(tmp_path / name)) for name in ("shaky", "steady")
    )
    assert retried_zone.land(
        fail_first_attempt(data.feed), rebalance=False
    ) == baseline_zone.land(data.feed)
    assert_results_equal(retried_zone.read(), baseline_zone.read())


def test_checkpoint_is_written_to_shared_storage_not_executors(spark):
    checkpoint_dir = Path(spark.conf.get(session.CHECKPOINT_SETTING))
    mtimes_before = get_file_mtimes(checkpoint_dir)
    session.checkpoint(spark.range(10))
    assert get_file_mtimes(checkpoint_dir).keys() > mtimes_before.keys()


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_SETTING):
        session.shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
