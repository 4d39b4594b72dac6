"""Test that iteration counts and plan size estimates stay bounded in the graph operators."""

from __future__ import annotations

import pytest

from lanewise import session
from lanewise.operators.graph import shortest_paths, connected_components
from tests.support import collect_sorted_rows


@pytest.fixture
def estimates(monkeypatch) -> list[int]:
    """Capture Spark's size estimate, in bytes, for each checkpoint created through ``session.checkpoint``."""
    sizes = []
    original_checkpoint = session.checkpoint

    def checkpoint_spy(df):
        checkpointed_df = original_checkpoint(df)
        sizes.append(
            checkpointed_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        )
        return checkpointed_df

    monkeypatch.setattr(session, "checkpoint", checkpoint_spy)
    return sizes


def test_shortest_paths_traverses_cycle_once_regardless_of_unrelated_edges(
    spark, estimates
):
    cycle_df = spark.range(3).selectExpr(
        "id AS origin", "(id + 1) % 3 AS destination", "1 AS cost"
    )
    unrelated_edges_df = spark.range(3, 1100).selectExpr(
        "id AS origin", "-id AS destination", "1 AS cost"
    )
    paths_df = shortest_paths(
        cycle_df.union(unrelated_edges_df), spark.range(1).toDF("place")
    )
    assert collect_sorted_rows(paths_df) == [(0, 0, 0), (1, 1, 1), (2, 2, 2)]
    assert len(estimates) < 10


def test_size_estimates_do_not_compound_across_iterations(spark, estimates):
    chain_df = spark.range(8).selectExpr(
        "id AS origin", "id + 1 AS destination", "1 AS cost"
    )
    assert shortest_paths(chain_df, spark.range(1).toDF("place")).count() == 9
    assert connected_components(chain_df).select("component").distinct().count() == 1
    assert max(estimates) < 1024**2
