"""Property-based tests for the daily and hourly summaries."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lanewise.operators.rows import conform_to_schema
from lanewise.operators.summaries import DAILY, HOURLY, daily_route_summary
from tests.support import (
    assert_results_equal,
    create_routes_df,
    collect_sorted_rows,
    create_traffic_df,
)

route_codes = st.sampled_from(["A", "a", "B", "", None])
readings = st.tuples(
    st.sampled_from(["2024-01-01", "2024-01-02", None]),
    st.sampled_from(["08:00:00", "08:59:59", "23:00:00", None]),
    route_codes,
    st.none() | st.integers(-(2**31), 2**31 - 1),
    st.none() | st.decimals("-99999999.99", "99999999.99", places=2),
)
batches = st.lists(readings, min_size=20, max_size=60)
listings = st.lists(
    st.tuples(route_codes, st.sampled_from(["One", "Two", None])),
    min_size=3,
    max_size=8,
)

parametrize_summaries = pytest.mark.parametrize(
    "summary", [DAILY, HOURLY], ids=["daily", "hourly"]
)
few_examples = settings(max_examples=3, deadline=None, derandomize=True, database=None)


@parametrize_summaries
@few_examples
@given(batches, listings)
def test_counts_match_left_join_cardinality_and_averages_are_between_min_and_max(
    spark, summary, batch, route_rows
):
    summary_rows = summary.of(
        create_traffic_df(spark, batch), create_routes_df(spark, route_rows)
    ).collect()
    route_counts = Counter(code for code, _ in route_rows if code is not None)
    assert sum(row.total_records for row in summary_rows) == sum(
        route_counts[reading[2]] or 1 for reading in batch
    )
    for row in summary_rows:
        assert (
            row.avg_duration is None
            or row.min_duration <= row.avg_duration <= row.max_duration
        )


@parametrize_summaries
@few_examples
@given(batches, batches, listings)
def test_combined_batch_summaries_match_summary_of_union(
    spark, summary, first_batch, second_batch, route_rows
):
    routes_df = create_routes_df(spark, route_rows)
    partial_summaries = (
        summary.of(create_traffic_df(spark, batch), routes_df)
        for batch in (first_batch, second_batch)
    )
    expected_df = summary.of(
        create_traffic_df(spark, first_batch + second_batch), routes_df
    )
    assert_results_equal(
        conform_to_schema(summary.combine(*partial_summaries), summary.table),
        conform_to_schema(expected_df, summary.table),
    )


@parametrize_summaries
@few_examples
@given(batches, listings, listings)
def test_renamed_summary_matches_recompute_with_new_routes(
    spark, summary, batch, old_route_rows, new_route_rows
):
    traffic_df = create_traffic_df(spark, batch)
    old_routes_df = create_routes_df(spark, old_route_rows)
    new_routes_df = create_routes_df(spark, new_route_rows)
    renamed_df = summary.renamed(
        conform_to_schema(summary.of(traffic_df, old_routes_df), summary.table),
        old_routes_df,
        new_routes_df,
    )
    assert_results_equal(
        conform_to_schema(renamed_df, summary.table),
        conform_to_schema(summary.of(traffic_df, new_routes_df), summary.table),
    )


@pytest.mark.parametrize("sign", [1, -1])
def test_avg_distance_rounds_half_away_from_zero(spark, sign):
    distances = [sign * 0.01] + [0] * 31
    traffic_df = create_traffic_df(
        spark, [("2024-01-01", None, "A", None, distance) for distance in distances]
    )
    assert collect_sorted_rows(
        daily_route_summary(traffic_df, create_routes_df(spark, [])), "avg_distance"
    ) == [(sign * 0.000313,)]
