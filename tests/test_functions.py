"""Property-based tests comparing column expressions with plain Python on generated strings."""

from __future__ import annotations

import csv
import datetime as dt
import io
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Column
from pyspark.sql import functions as F

from lanewise.functions import clock, csv_text, parsing
from lanewise.functions.text import trim_and_upper
from tests import support

# Each example triggers a Spark job, so use few examples with many values each.
few_examples = settings(max_examples=6, deadline=None, derandomize=True, database=None)


def large_lists(elements: st.SearchStrategy) -> st.SearchStrategy:
    return st.lists(elements, min_size=40, max_size=80)


def evaluate(spark, expression: Column, texts: list[str | None]) -> list:
    """Evaluate ``expression`` on a ``text`` column built from ``texts`` and return the results."""
    df = spark.range(1).select(
        F.explode(F.lit(texts).cast("array<string>")).alias("text")
    )
    return df.select(expression).toArrow().column(0).to_pylist()


@few_examples
@given(
    large_lists(
        st.text("0123456789+-. e", max_size=12) | st.integers(-(2**32), 2**32).map(str)
    )
)
def test_parse_integer_accepts_only_int32_literals(spark, texts):
    def reference_parse(text):
        return (
            int(text)
            if re.fullmatch(r"[+-]?\d+", text) and -(2**31) <= int(text) < 2**31
            else None
        )

    assert evaluate(spark, parsing.parse_integer("text"), texts) == list(
        map(reference_parse, texts)
    )


@few_examples
@given(
    large_lists(
        st.text("0159+-. e", max_size=8) | st.decimals(-1100, 1100, places=3).map(str)
    )
)
def test_parse_decimal_rounds_half_away_from_zero_and_returns_null_on_overflow(
    spark, texts
):
    def reference_parse(text):
        if not re.fullmatch(r"[+-]?\d+(\.\d+)?", text):
            return None
        rounded = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
        return rounded if abs(rounded) < 1000 else None

    assert evaluate(
        spark, parsing.parse_decimal("text", "DECIMAL(5,2)"), texts
    ) == list(map(reference_parse, texts))


@few_examples
@given(
    large_lists(
        st.tuples(
            st.dates(),
            st.sampled_from(parsing.DATE_FORMATS),
            st.sampled_from(["", " ", "T08:00", " 8h"]),
        )
    )
)
def test_parse_date_lenient_round_trips_supported_formats(spark, cases):
    texts = [
        fmt.replace("yyyy", f"{day.year:04d}")
        .replace("MM", f"{day:%m}")
        .replace("dd", f"{day:%d}")
        + suffix
        for day, fmt, suffix in cases
    ]
    expected = [{"format": fmt, "date": day} for day, fmt, _ in cases]
    assert evaluate(spark, parsing.parse_date_lenient("text"), texts) == expected


@few_examples
@given(
    large_lists(st.lists(st.text('ab ,"\\\xe9', max_size=5), min_size=1, max_size=6))
)
def test_split_line_round_trips_csv_records(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert (
        evaluate(spark, csv_text.split_line("text"), buffer.getvalue().splitlines())
        == records
    )


def test_split_line_preserves_very_long_quoted_field(spark):
    field = 'say "hi", ' * 50_000
    line = '"' + field.replace('"', '""') + '",end'
    assert evaluate(spark, csv_text.split_line("text"), [line]) == [[field, "end"]]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_malformed_dates_and_times_parse_to_null(spark, ansi):
    dates = [
        "2023-02-29",
        "2024-1-15",
        "0000-01-01",
        "2024-01",
        "\t2024-01-15",
        "",
        None,
    ]
    times = [
        "24:00:00",
        "8:10:05",
        "08:10",
        "08:10:05.5",
        "23:59:60",
        "08:10:05\n",
        None,
    ]
    with support.settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert set(evaluate(spark, parsing.parse_date("text"), dates)) == {None}
        assert set(evaluate(spark, parsing.parse_time_of_day("text"), times)) == {None}


def test_local_time_in_session_dst_gap_is_preserved(spark):
    dst_gap_time = clock.moment(
        F.lit("2024-03-10").cast("date"), parsing.parse_time_of_day("text")
    )
    timestamp = clock.moment_to_timestamp(dst_gap_time)
    assert evaluate(spark, timestamp, ["02:30:00"]) == [dt.datetime(2024, 3, 10, 2, 30)]
    assert evaluate(spark, clock.time_text(timestamp), ["02:30:00"]) == ["02:30:00"]


def test_trim_and_upper_changes_only_surrounding_spaces_and_ascii_case(spark):
    assert evaluate(spark, trim_and_upper("text"), [" a-b c ", "\t\xe9\xdf"]) == [
        "A-B C",
        "\t\xe9\xdf",
    ]
