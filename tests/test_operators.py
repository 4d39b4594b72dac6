"""Tests that compare the shared operators with brute-force reference results."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lanewise import session
from lanewise.operators.graph import shortest_paths, connected_components
from lanewise.operators.quantiles import exact_quantiles, medians_by_part
from lanewise.operators.timeline import as_of_join, with_lag_lead
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def values():
    """Return (key, part, value) rows with null keys, null values, many ties, and one- and two-row groups."""
    rng = random.Random(0)
    rows = [
        (
            rng.choice(["a", "b", None]),
            rng.randrange(3),
            rng.choice([None, *range(-3, 20)]),
        )
        for _ in range(300)
    ]
    return [
        *rows,
        ("one", 0, 7),
        ("two", 0, -(2**31)),
        ("two", 1, 2**31 - 1),
        ("none", 0, None),
    ]


def group_pairs(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        if value is not None:
            groups[key].append(value)
    return groups


@pytest.mark.parametrize("method", ["linear", "lower"])
def test_quantiles_are_exact(spark, values, method):
    quantiles = {"least": 0.0, "p10": 0.1, "median": 0.5, "p95": 0.95, "greatest": 1.0}
    df = spark.createDataFrame(values, "key STRING, part INT, value INT")
    result_df = exact_quantiles(
        df, ["key"], "value", quantiles, interpolate=method == "linear"
    )
    expected = {
        key: pytest.approx(
            [len(group), *np.quantile(group, list(quantiles.values()), method=method)]
        )
        for key, group in group_pairs((key, value) for key, _, value in values).items()
    }
    assert {key: stats for key, *stats in result_df.collect()} == expected


def test_group_and_subgroup_medians_are_exact(spark, values):
    df = spark.createDataFrame(values, "key STRING, part INT, value INT")
    result = medians_by_part(df, "key", F.col("part"), "value").collect()
    groups = group_pairs((key, value) for key, _, value in values)
    subgroups = group_pairs(((key, part), value) for key, part, value in values)
    assert {row.key: (row.least, row.median, row.greatest) for row in result} == {
        key: (min(group), np.median(group), max(group)) for key, group in groups.items()
    }
    assert {
        (row.key, part): tuple(stats)
        for row in result
        for part, stats in row.parts.items()
    } == {key: (len(group), np.median(group)) for key, group in subgroups.items()}


def test_lag_and_lead_cross_period_boundaries(spark):
    rng = random.Random(0)
    times_by_key = {
        "dense": sorted(rng.sample(range(100), 60)),
        "sparse": [3, 35, 36, 99],
        "alone": [5],
    }
    df = spark.createDataFrame(
        [(key, ts) for key in times_by_key for ts in times_by_key[key]],
        "key STRING, at INT",
    )
    result_df = with_lag_lead(df, "key", "at", F.floor(F.col("at") / 10), F.col("at"))
    expected = [
        (key, *window_values)
        for key, times in sorted(times_by_key.items())
        for window_values in zip(
            times, [None, *times[:-1]], [*times[1:], None], strict=True
        )
    ]
    assert collect_sorted_rows(result_df) == expected


def test_as_of_join_matches_latest_event_at_or_before_each_row(spark):
    left_df = spark.createDataFrame(
        [("a", 1), ("a", 2), ("a", 2), ("a", 9), ("b", 9)], "key STRING, at INT"
    )
    events_df = spark.createDataFrame(
        [("a", 2, "x"), ("a", 5, "y"), ("a", 10, "z")],
        "key STRING, at INT, event STRING",
    )
    assert collect_sorted_rows(
        as_of_join(left_df, events_df, ["key"], "at", "event")
    ) == [
        ("a", 1, None),
        ("a", 2, "x"),
        ("a", 2, "x"),
        ("a", 9, "y"),
        ("b", 9, None),
    ]


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = [(f"chain{n}", f"chain{n + 1}") for n in range(300)]
    star = [(f"star{n}", "star0") for n in range(1, 300)]
    edges = [
        *chain,
        *star,
        *star,
        ("loop", "loop"),
        ("pair1", "pair2"),
        ("pair2", "pair1"),
    ]
    edges_df = spark.createDataFrame(edges, "origin STRING, destination STRING")
    actual = group_pairs(
        (component, node)
        for node, component in connected_components(edges_df).collect()
    )
    expected = group_pairs(
        (node.rstrip("0123456789"), node)
        for node in {node for edge in edges for node in edge}
    )
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, expected.values())
    )


def test_shortest_paths_break_cost_ties_by_fewest_hops(spark):
    rng = random.Random(0)
    low_cost_chain = [(n, n + 1, 1) for n in range(14)]
    shortcuts = [
        (rng.randrange(40), rng.randrange(40), rng.randint(9, 14)) for _ in range(60)
    ]
    edges = [*low_cost_chain, *shortcuts, (0, 2, 2), (99, 0, 1)]
    expected = {0: (0, 0)}
    for _ in edges:
        for origin, destination, cost in edges:
            if origin in expected:
                candidate = expected[origin][0] + cost, expected[origin][1] + 1
                expected[destination] = min(
                    candidate, expected.get(destination, candidate)
                )
    edges_df = spark.createDataFrame(edges, "origin INT, destination INT, cost INT")
    paths_df = shortest_paths(edges_df, spark.createDataFrame([(0,)], "place INT"))
    assert collect_sorted_rows(paths_df) == sorted(
        (node, *cost_and_hops) for node, cost_and_hops in expected.items()
    )


def test_shortest_paths_converge_in_few_iterations_on_long_bidirectional_chain(
    spark, monkeypatch
):
    checkpoint_calls = []
    monkeypatch.setattr(
        session,
        "checkpoint",
        lambda df, original=session.checkpoint: checkpoint_calls.append(1)
        or original(df),
    )
    edges = [edge for n in range(1000) for edge in ((n, n + 1, 2), (n + 1, n, 3))]
    edges_df = spark.createDataFrame(edges, "origin INT, destination INT, cost INT")
    paths_df = shortest_paths(edges_df, spark.createDataFrame([(100,)], "place INT"))
    assert collect_sorted_rows(paths_df) == [
        (n, abs(n - 100) * (2 if n > 100 else 3), abs(n - 100)) for n in range(1001)
    ]
    assert len(checkpoint_calls) < 25


def test_shortest_paths_are_exact_on_grid_and_cycle(spark):
    cells = [(x, y) for x in range(5) for y in range(5)]
    adjacent_cells = [
        (x, y, u, v) for x, y in cells for u, v in cells if abs(x - u) + abs(y - v) == 1
    ]
    grid = [
        (10 * x + y, 10 * u + v, 1 + 2 * abs(x - u)) for x, y, u, v in adjacent_cells
    ]
    cycle = [(100 + n, 100 + (n + 1) % 9, 1) for n in range(9)]
    edges_df = spark.createDataFrame(
        [*grid, *cycle, (0, 100, 1), (0, 0, 1)], "origin INT, destination INT, cost INT"
    )
    paths_df = shortest_paths(edges_df, spark.createDataFrame([(0,)], "place INT"))
    expected_grid_paths = [(10 * x + y, 3 * x + y, x + y) for x, y in cells]
    assert collect_sorted_rows(paths_df) == expected_grid_paths + [
        (100 + n, n + 1, n + 1) for n in range(9)
    ]
