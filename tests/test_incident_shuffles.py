"""Test that incident detection does not shuffle the metrics of every route-hour."""

from __future__ import annotations

from pyspark.sql import functions as F

from lanewise.models import incidents
from lanewise.operators.lookup import SLICE, Lookup
from tests.support import (
    get_physical_plan,
    create_routes_df,
    collect_sorted_rows,
    create_traffic_df,
    disable_broadcast_joins,
)


def test_route_hours_aggregate_without_reshuffle_and_only_anomalies_keep_metrics(
    spark, monkeypatch
):
    captured_dfs = []
    original_checkpoint = incidents.checkpoint
    monkeypatch.setattr(
        incidents,
        "checkpoint",
        lambda df: captured_dfs.append(df) or original_checkpoint(df),
    )
    hours = [(day, hour) for day in range(1, 6) for hour in range(24)]
    readings = [
        (f"2024-01-0{d}", f"{h:02d}:00:00", "A-B", 90 if (d, h) == (3, 0) else 10)
        for d, h in hours
    ]
    with disable_broadcast_joins(spark):
        incidents_df = incidents.detect_incidents(
            create_traffic_df(spark, readings), create_routes_df(spark, [])
        )
        assert collect_sorted_rows(incidents_df, "cause", "started_at") == [
            ("collector_fault", "2024-01-03 00:00:00")
        ]
        assert (
            "Exchange"
            not in get_physical_plan(captured_dfs[0]).partition("ShuffledHashJoin")[0]
        )
    assert tuple(captured_dfs[0].agg(F.count("*"), F.count("figures")).first()) == (
        len(hours),
        1,
    )


def test_salted_join_spreads_skewed_key_but_keeps_each_group_together(spark):
    facts_df = spark.range(20_000).selectExpr("0L AS key", "id % 200 AS part")
    with disable_broadcast_joins(spark):
        joined_df = Lookup(spark.range(1).toDF("key"), ["key"]).join_sliced(
            facts_df, F.col("part")
        )
        group_counts = joined_df.groupBy("key", SLICE, "part").count().toArrow()
    assert collect_sorted_rows(group_counts, "part", "count") == [
        (part, 100) for part in range(200)
    ]
    assert len(group_counts[SLICE].unique()) > 8
