"""Test the bronze, silver and gold jobs, individually and as part of the nightly pipeline."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

import pytest
from lanewise.maintenance.readings import upsert_observations
from lanewise.operators.rows import filter_days
from lanewise.operators.summaries import daily_route_summary, hourly_traffic_summary
from lanewise.plans import bronze, gold, nightly, silver
from lanewise.plans.screening import ValidatedFeed
from lanewise.plans.warehouse import Warehouse
from lanewise.session import unique_name
from tests import example
from tests.support import (
    assert_results_equal,
    create_feed_df,
    get_file_mtimes,
    collect_sorted_rows,
    create_traffic_df,
)

FIRST = dt.date(2024, 1, 1)
SECOND = dt.date(2024, 1, 2)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), schema_prefix=None)


@pytest.fixture
def feed(spark):
    return create_feed_df(spark, example.FEED_ROWS)


@pytest.fixture
def routes(tmp_path):
    return example.write_routes_csv(tmp_path)


def read_summaries(layer):
    return collect_sorted_rows(layer.read("daily_route_summary")), collect_sorted_rows(
        layer.read("hourly_traffic_summary")
    )


def assert_gold_matches_silver(warehouse):
    silver_dfs = warehouse.silver.read("traffic"), warehouse.silver.read("routes")
    assert_results_equal(
        warehouse.gold.read("daily_route_summary"), daily_route_summary(*silver_dfs)
    )
    assert_results_equal(
        warehouse.gold.read("hourly_traffic_summary"),
        hourly_traffic_summary(*silver_dfs),
    )


def corrupt_silver(warehouse, day):
    """Corrupt the files in a silver traffic date partition so that any job reading them fails."""
    files = list(
        Path(warehouse.silver.root.path).glob(f"traffic/*/date={day}/*.parquet")
    )
    assert files
    for file in files:
        file.write_text("Deliberately corrupted for the test.")


def test_jobs_are_idempotent(warehouse, feed, routes):
    warehouse.landing.land(feed)
    for _ in range(2):
        sources = bronze.csv_sources(warehouse.landing, routes)
        assert bronze.load_bronze(sources, warehouse.bronze) == {
            "routes": 3,
            "traffic": 8,
        }
        assert silver.build_silver(warehouse.bronze, warehouse.silver) == {
            "routes": 3,
            "traffic": 8,
        }
        assert gold.build_gold(warehouse.silver, warehouse.gold) == dict.fromkeys(
            warehouse.gold.tables, 6
        )
    assert read_summaries(warehouse.gold) == (
        example.EXPECTED_DAILY,
        example.EXPECTED_HOURLY,
    )
    assert warehouse.silver.read("traffic").columns == [
        "date",
        "time",
        "route_code",
        "duration",
        "distance",
    ]


def test_nightly_run_processes_only_new_days(warehouse, feed, routes):
    nightly.run(warehouse, filter_days(feed, FIRST, FIRST), routes)
    report = nightly.run(warehouse, filter_days(feed, SECOND, SECOND), routes)
    assert report.landed_days == ["2024-01-02"]
    assert report.written_rows == {
        "bronze": {"traffic": 4, "routes": 0},
        "silver": {"traffic": 4, "routes": 0},
        "gold": {"daily_route_summary": 4, "hourly_traffic_summary": 6},
    }
    assert read_summaries(warehouse.gold) == (
        example.EXPECTED_DAILY,
        example.EXPECTED_HOURLY,
    )

    mtimes_before = get_file_mtimes(warehouse.root)
    nightly.run(warehouse, feed, routes)
    assert get_file_mtimes(warehouse.root) == mtimes_before


@pytest.mark.parametrize("stopped_after", ["landing", "bronze", "silver"])
def test_rerun_completes_interrupted_run(warehouse, feed, routes, stopped_after):
    nightly.run(warehouse, filter_days(feed, FIRST, FIRST), routes)
    summaries_before = read_summaries(warehouse.gold)
    nightly.run(warehouse, feed, routes, through=stopped_after)
    assert read_summaries(warehouse.gold) == summaries_before
    assert nightly.run(warehouse, feed, routes).landed_days == []
    assert read_summaries(warehouse.gold) == (
        example.EXPECTED_DAILY,
        example.EXPECTED_HOURLY,
    )


def test_catalog_views_can_be_registered_after_loading(spark, warehouse, feed, routes):
    nightly.run(warehouse, feed, routes)
    prefix = f"{unique_name('reader')}_"
    Warehouse(spark, warehouse.root, schema_prefix=prefix).register_views()
    assert (
        collect_sorted_rows(spark.table(f"{prefix}gold.daily_route_summary"))
        == example.EXPECTED_DAILY
    )


def test_views_resolve_relative_warehouse_path(spark, feed, routes, tmp_path):
    prefix = f"{unique_name('relative')}_"
    nightly.run(
        Warehouse(
            spark, os.path.relpath(tmp_path / "the warehouse"), schema_prefix=prefix
        ),
        feed,
        routes,
    )
    assert (
        collect_sorted_rows(spark.table(f"{prefix}gold.daily_route_summary"))
        == example.EXPECTED_DAILY
    )


def test_bronze_loads_external_files_with_crlf_line_endings(spark, tmp_path):
    (tmp_path / "elsewhere" / "date=2024-01-01").mkdir(parents=True)
    (tmp_path / "elsewhere" / "date=2024-01-01" / "traffic.csv").write_text(
        example.FEED, newline="\r\n"
    )
    routes_path = example.write_routes_csv(
        tmp_path, example.ROUTES_CSV.replace("\n", "\r\n")
    )
    warehouse = Warehouse(
        spark,
        str(tmp_path / "warehouse"),
        landing=str(tmp_path / "elsewhere"),
        schema_prefix=None,
    )
    bronze.load_bronze(
        bronze.csv_sources(warehouse.landing, routes_path), warehouse.bronze
    )
    assert collect_sorted_rows(
        warehouse.bronze.read("routes"), "accuweather_station"
    ) == [("ST1",), ("ST1",), ("ST2",)]
    assert warehouse.bronze.read("traffic").filter("aqi IS NOT NULL").count() == 8


def test_correction_propagates_to_gold_without_rewriting_other_days(
    spark, warehouse, feed, routes
):
    nightly.run(warehouse, feed, routes)
    with warehouse.bronze.load() as load:
        load.replace_days(
            "traffic",
            {"2024-01-01"},
            create_traffic_df(spark, [("2024-01-01", "08:00:00", "A", 12)]),
        )
    assert silver.update_silver(warehouse.bronze, warehouse.silver) == {
        "traffic": 1,
        "routes": 0,
    }
    upsert_observations(
        warehouse.silver, create_feed_df(spark, [("2024-01-01", "08:00:00", "A", "11")])
    )
    assert (
        gold.update_gold(warehouse.silver, warehouse.gold)["daily_route_summary"] == 1
    )
    assert_gold_matches_silver(warehouse)


def test_new_routes_and_new_day_propagate_to_gold_without_rescanning_history(
    warehouse, feed, tmp_path
):
    dirty_routes_csv = (
        example.ROUTES_CSV + "A,Second name\nA,Second name\nZ,Soon withdrawn\n"
    )
    nightly.run(
        warehouse,
        filter_days(feed, FIRST, FIRST),
        example.write_routes_csv(tmp_path, dirty_routes_csv),
    )
    corrupt_silver(warehouse, FIRST)
    nightly.run(warehouse, feed, example.write_routes_csv(tmp_path))
    assert read_summaries(warehouse.gold) == (
        example.EXPECTED_DAILY,
        example.EXPECTED_HOURLY,
    )


def test_subsequent_corrections_scan_only_affected_month(spark, warehouse):
    def apply_correction(duration):
        upsert_observations(
            warehouse.silver,
            create_feed_df(spark, [("2024-02-01", "08:00:00", "A", duration)]),
        )
        gold.update_gold(warehouse.silver, warehouse.gold)
        return collect_sorted_rows(warehouse.gold.read("hourly_traffic_summary"))

    durations = {"2024-01-31": "20", "2024-02-01": "999", "2024-02-29": "30"}
    nightly.run(
        warehouse,
        create_feed_df(
            spark,
            [(day, "08:00:00", "A", minutes) for day, minutes in durations.items()],
        ),
    )
    assert apply_correction("40") == [("A", None, 8, 3, 30.0, 20, 40)]
    corrupt_silver(warehouse, "2024-01-31")
    assert apply_correction("25") == [("A", None, 8, 3, 25.0, 20, 30)]


@pytest.mark.parametrize("line", ["2024-02-30,08:00:00,A", "2024-01-01,24:00:00,A"])
def test_strict_mode_fails_on_invalid_date_or_time(spark, warehouse, tmp_path, line):
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "traffic.csv").write_text(f"header\n{line}\n")
    sources = [
        bronze.CsvSource(warehouse.bronze.tables["traffic"], str(tmp_path / "files"))
    ]
    with pytest.raises(Exception, match="unreadable"):
        bronze.load_bronze(sources, warehouse.bronze, strict=True)
    assert bronze.load_bronze(sources, warehouse.bronze) == {"traffic": 1}

    validated_feed = ValidatedFeed(spark, str(tmp_path / "screened"))
    with pytest.raises(Exception, match="unreadable"):
        validated_feed.replace(
            create_feed_df(spark, [tuple(line.split(","))]), strict=True
        )


def test_quarantined_rows_retain_raw_values_and_invalid_field_names(spark, tmp_path):
    validated_feed = ValidatedFeed(spark, str(tmp_path / "screened"))
    feed_df = create_feed_df(
        spark, [("2024-01-01", "", "A", "25"), ("2024-01-01", "8:10", "A", "25.0")]
    )
    assert validated_feed.replace(feed_df) == {"typed": 1, "quarantine": 1}
    assert collect_sorted_rows(validated_feed.typed(), "time", "duration") == [
        (None, 25)
    ]
    assert collect_sorted_rows(
        validated_feed.quarantine(), "time", "duration", "bad_fields"
    ) == [("8:10", "25.0", "time,duration")]


def test_missing_source_directory_raises_instead_of_truncating_bronze(
    warehouse, tmp_path
):
    with pytest.raises(FileNotFoundError):
        bronze.load_bronze(
            bronze.csv_sources(warehouse.landing, str(tmp_path / "missing")),
            warehouse.bronze,
        )
