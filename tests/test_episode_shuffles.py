"""Test that congestion episodes are detected without reshuffling each route's time series."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from lanewise.analytics.queries import congestion_episodes
from lanewise.definitions import get_sql_definition
from lanewise.session import ADAPTIVE_SETTING, checkpoint_partitioned
from tests.support import (
    assert_results_equal,
    run_sql,
    disable_broadcast_joins,
    write_tables,
)

# Synthetic test data: duplicates, two durations in the same second, an uncongested reading between two episodes,
# an episode spanning midnight, an uncongested day between two congested days, an empty route code, and readings
# with a null in each field in turn.
EDGE_CASE_READINGS = [
    *[
        ("1969-12-29", f"{hour:02d}:00:00", code, 10)
        for hour in range(12)
        for code in ("A", "")
    ],
    *[("1969-12-31", "22:00:00", "A", 40)] * 30,
    ("1969-12-31", "22:30:00", "A", 14),
    ("1969-12-31", "23:30:00", "A", 5),
    ("1969-12-31", "23:30:00.5", "A", 15),
    ("1970-01-01", "00:30:00", "A", 20),
    ("1970-01-02", "00:30:00", "A", 10),
    ("1970-01-03", "00:30:00", "A", 20),
    ("1970-01-01", "00:30:00", "", 20),
    (None, "00:00:00", "A", 99),
    ("1970-01-01", None, "A", 99),
    ("1970-01-01", "00:00:00", None, 99),
    ("1970-01-01", "00:00:00", "A", None),
    ("1970-01-01", "00:10:00", "A", 0),
]


def test_checkpointed_time_series_is_not_reshuffled(spark, tmp_path, capsys):
    with disable_broadcast_joins(spark):
        congestion_episodes(
            spark, write_tables(tmp_path, traffic=EDGE_CASE_READINGS)
        ).explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert exchange_inputs
    assert not [columns for columns in exchange_inputs if "moment#" in columns]


@pytest.mark.parametrize(("traffic", "episodes"), [(EDGE_CASE_READINGS, 4), ([], 0)])
def test_episodes_match_sql_definition_on_edge_cases(
    spark, tmp_path, traffic, episodes
):
    data_dir = write_tables(tmp_path, traffic=traffic)
    expected = run_sql(get_sql_definition(congestion_episodes), data_dir)
    assert len(expected) == episodes
    with disable_broadcast_joins(spark):
        assert_results_equal(congestion_episodes(spark, data_dir), expected)


def test_checkpoint_restores_adaptive_execution_even_on_failure(spark):
    checkpoint_partitioned(spark.range(1))
    with pytest.raises(Exception, match="made-up failure"):
        checkpoint_partitioned(spark.range(1).select(F.raise_error("made-up failure")))
    assert spark.conf.get(ADAPTIVE_SETTING) == "true"
