"""End-to-end CLI tests, from feed ingestion to the gold summaries."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lanewise.cli import main
from lanewise.plans.warehouse import Warehouse
from lanewise.registry import all_queries, parse_query_options
from lanewise.schemas import TRAFFIC_FEED
from lanewise.session import unique_name
from lanewise.sources.jdbc import Database
from lanewise.streaming import delivery, ingest
from tests import example
from tests.support import (
    create_arrow_table,
    collect_sorted_rows,
    settings,
    write_tables,
)


@pytest.fixture
def prefix():
    return f"{unique_name('cli')}_"


@pytest.fixture
def lanewise(spark, tmp_path, prefix, capsys):
    """Return a helper that runs a CLI command on the test warehouse and returns its captured output."""

    def run(command, *args, status=0):
        assert (
            main(
                [command, str(tmp_path / "warehouse"), *args, "--schema-prefix", prefix]
            )
            == status
        )
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run


def test_two_nightly_runs_populate_catalog_views(spark, lanewise, tmp_path, prefix):
    args = (
        "--feed",
        example.write_feed_csv(tmp_path),
        "--routes",
        example.write_routes_csv(tmp_path),
    )
    for run_date, day in (("2024-01-02", "2024-01-01"), ("2024-01-03", "2024-01-02")):
        assert json.loads(lanewise("nightly", *args, "--run-date", run_date))[
            "landed_days"
        ] == [day]
    assert (
        collect_sorted_rows(spark.table(f"{prefix}gold.daily_route_summary"))
        == example.EXPECTED_DAILY
    )
    assert (
        collect_sorted_rows(spark.table(f"{prefix}gold.hourly_traffic_summary"))
        == example.EXPECTED_HOURLY
    )
    assert "gold.hourly_traffic_summary|6 " in lanewise("audit")
    assert "total_rows" in lanewise("preview", "silver.traffic")
    assert len(json.loads(lanewise("tidy", "gold"))["superseded"]) == 1
    assert "no rows for 2024-01-03" in lanewise(
        "nightly", *args, "--run-date", "2024-01-04", status=1
    )

    queries = all_queries()
    warehouse_dir = str(tmp_path / "warehouse")
    assert (
        collect_sorted_rows(queries["daily_route_summary"](spark, warehouse_dir))
        == example.EXPECTED_DAILY
    )
    landed = collect_sorted_rows(
        queries["audit_landed_files"](spark, warehouse_dir),
        "folder_date",
        "header_ok",
        "data_rows",
    )
    assert landed == [("2024-01-01", True, 4), ("2024-01-02", True, 4)]
    assert main(["query", "late_rows_by_day", warehouse_dir]) == 1


def test_overlong_route_code_fails_unless_length_check_is_disabled(lanewise, tmp_path):
    args = (
        "--feed",
        example.write_feed_csv(tmp_path, "date,route_code\n2024-01-01," + "x" * 101),
        "--run-date=2024-01-02",
    )
    assert "route_code holds 101 characters" in lanewise("nightly", *args, status=1)
    assert json.loads(lanewise("nightly", *args, "--any-length"))["written_rows"][
        "silver"
    ] == {"traffic": 1}


def test_layers_can_be_stored_in_jdbc_database(spark, lanewise, tmp_path, prefix):
    lanewise(
        "backfill",
        "2024-01-01",
        "2024-01-05",
        "--feed",
        example.write_feed_csv(tmp_path),
    )
    with settings(
        spark,
        {"spark.lanewise.jdbc.url": f"jdbc:derby:{tmp_path / 'database'};create=true"},
    ):
        lanewise("bronze", "--routes", example.write_routes_csv(tmp_path), "--database")
        assert json.loads(lanewise("silver", "--database")) == {
            "routes": 3,
            "traffic": 8,
        }
        lanewise("gold", "--database")
        assert "gold.daily_route_summary   |6 " in lanewise("audit", "--database")
        gold = Database.configured(spark, f"{prefix}gold")
    assert (
        collect_sorted_rows(gold.read("daily_route_summary")) == example.EXPECTED_DAILY
    )
    assert (
        collect_sorted_rows(gold.read("hourly_traffic_summary"))
        == example.EXPECTED_HOURLY
    )


def test_external_csv_files_load_one_row_per_line_regardless_of_quoting(
    spark, lanewise, tmp_path, prefix
):
    valid = [f"2024-01-01,08:00:00,A,{duration}" for duration in range(1000)]
    # Deliberately malformed: an unclosed quote, a blank first line, and a tab-only line.
    files = {
        "quote": ["date,time", '2024-01-01,"08:00:00,A', *valid],
        "blank": ["", valid[0], "  ", "\t", valid[1]],
    }
    landing_dir = tmp_path / "landing"
    (landing_dir / "date=2024-01-01").mkdir(parents=True)
    for name, lines in files.items():
        (landing_dir / "date=2024-01-01" / f"{name}.csv").write_text("\n".join(lines))
    expected = [
        (None,),
        (None,),
        *sorted((duration,) for duration in (0, 1, *range(1000))),
    ]
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "8000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        lanewise(
            "bronze",
            "--landing",
            str(landing_dir),
            "--routes",
            example.write_routes_csv(tmp_path),
        )
        streaming_bronze = Warehouse.scratch(spark).bronze
        ingest.load_bronze(str(landing_dir), streaming_bronze).awaitTermination()
    assert (
        collect_sorted_rows(spark.table(f"{prefix}bronze.traffic"), "duration")
        == expected
    )
    assert collect_sorted_rows(streaming_bronze.read("traffic"), "duration") == expected
    assert (
        len(
            list(
                (tmp_path / "warehouse" / "bronze" / "traffic").glob(
                    "*/date=2024-01-01/*.parquet"
                )
            )
        )
        >= 3
    )


def test_compaction_preserves_corrections_without_duplicating_readings(
    spark, lanewise, tmp_path, prefix, monkeypatch
):
    def create_feed_row(minute: int, duration: int) -> tuple:
        return (
            minute,
            "2024-01-02 12:00:00",
            "2024-01-01",
            f"08:{minute:02d}:00",
            "A",
            str(duration),
        )

    def ingest_batch(*rows: tuple) -> None:
        pq.write_table(
            create_arrow_table(TRAFFIC_FEED, rows),
            tmp_path / "traffic_feed.parquet" / f"{rows[0][0]}.parquet",
        )
        lanewise("catch-up", str(tmp_path), "--routes", routes_path)

    routes_path = example.write_routes_csv(tmp_path, "route_code\nA\n")
    monkeypatch.setattr(delivery, "MAX_FOLDERS_PER_DAY", 2)
    for subdir in ("traffic_feed.parquet", "corrections"):
        (tmp_path / subdir).mkdir()
    ingest_batch(
        create_feed_row(0, 999), create_feed_row(1, 21), create_feed_row(1, 21)
    )
    lanewise(
        "correct",
        write_tables(
            tmp_path / "corrections",
            traffic_feed=[create_feed_row(0, 20), create_feed_row(2, 22)],
        ),
    )
    lanewise("dedupe")
    for minute in (3, 4, 5):
        ingest_batch(create_feed_row(minute, 20 + minute))
    for layer in ("bronze", "silver"):
        assert json.loads(lanewise("tidy", layer))["rewritten_rows"]["traffic"] == 6
    ingest_batch(create_feed_row(6, 26))
    metrics = (7, 23.0, 20, 26)
    assert collect_sorted_rows(spark.table(f"{prefix}gold.daily_route_summary")) == [
        ("2024-01-01", "A", None, *metrics, None)
    ]
    assert collect_sorted_rows(spark.table(f"{prefix}gold.hourly_traffic_summary")) == [
        ("A", None, 8, *metrics)
    ]


def test_corrections_route_edits_and_deduplication_propagate_to_gold(
    spark, lanewise, tmp_path, prefix
):
    noon = "2024-01-03 12:00:00"
    data_dir = write_tables(
        tmp_path,
        traffic=[("2024-01-01", "08:00:00", "A", 10)] * 2
        + [("2024-01-02", "08:00:00", "A", 20)],
        routes=[("A", "Old name")],
        traffic_feed=[
            (1, noon, "2024-01-02", "08:00:00", "A", "30"),
            (2, noon, "2024-01-03", "08:00:00", "A", "99"),
        ],
        route_edits=[(1, noon, False, "A", "New name")],
    )
    for command in ("import", "correct", "edit-routes"):
        lanewise(command, data_dir)
    assert json.loads(lanewise("dedupe"))["silver"] == {"removed": 1}
    assert collect_sorted_rows(spark.table(f"{prefix}gold.hourly_traffic_summary")) == [
        ("A", "New name", 8, 2, 20.0, 10, 30)
    ]


def test_catch_up_propagates_late_rows_to_gold_regardless_of_file_age(
    spark, lanewise, tmp_path, prefix
):
    feed_dir = tmp_path / "traffic_feed.parquet"
    routes_path = example.write_routes_csv(tmp_path)
    rows = [
        (n, "2024-01-03 12:00:00", *fields)
        for n, fields in enumerate(example.FEED_ROWS)
    ]
    feed_dir.mkdir()
    pq.write_table(
        create_arrow_table(TRAFFIC_FEED, rows[::2]), feed_dir / "first.parquet"
    )
    lanewise("catch-up", str(tmp_path), "--routes", routes_path)
    pq.write_table(
        create_arrow_table(TRAFFIC_FEED, rows[1::2]), feed_dir / "late.parquet"
    )
    os.utime(feed_dir / "late.parquet", (1e9, 1e9))
    row_counts = [
        json.loads(lanewise("catch-up", str(tmp_path)))["silver"]["traffic"]
        for _ in range(2)
    ]
    assert row_counts == [4, 0]
    assert (
        collect_sorted_rows(spark.table(f"{prefix}gold.daily_route_summary"))
        == example.EXPECTED_DAILY
    )
    assert (
        collect_sorted_rows(spark.table(f"{prefix}gold.hourly_traffic_summary"))
        == example.EXPECTED_HOURLY
    )


def test_stream_restart_is_idempotent(spark, tmp_path, capsys):
    data_dir = write_tables(
        tmp_path,
        traffic_feed=[(1, "2024-01-01 09:00:00", "2024-01-01", "08:00:00", "A", "10")],
    )
    for _ in range(2):
        assert main(["stream", "distinct_feed", data_dir, str(tmp_path / "store")]) == 0
        assert json.loads(capsys.readouterr().out) == {"distinct_feed": 1}


def test_rejected_feed_fails_landing_unless_skipped(spark, lanewise, tmp_path):
    feed_args = (
        "--feed",
        example.write_feed_csv(tmp_path),
        "--feed",
        example.write_feed_csv(tmp_path, name="page.html"),
    )
    assert "page.html was refused" in lanewise(
        "land", *feed_args, "--run-date", "2024-01-02", status=1
    )
    assert Warehouse(spark, str(tmp_path / "warehouse")).landing.days() == []
    report = json.loads(
        lanewise("land", *feed_args, "--run-date", "2024-01-02", "--skip-refused")
    )
    assert (report["day"], report["rows"], report["status"]) == (
        "2024-01-01",
        4,
        "written",
    )


def test_layer_build_fails_if_upstream_was_never_loaded(lanewise):
    assert "never loaded" in lanewise("gold", status=1)


def test_registered_queries_can_be_listed_and_results_saved(
    spark, awkward_dir, tmp_path, capsys
):
    main(["queries"])
    assert all(json.loads(capsys.readouterr().out).values())
    assert (
        main(
            ["query", "first_routes", awkward_dir, "--output", str(tmp_path / "result")]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 10
    assert (
        main(
            [
                "query",
                "first_routes",
                awkward_dir,
                "--set",
                "size=3",
                "--output",
                str(tmp_path / "three"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "three")).count() == 3


def test_query_options_are_parsed_by_type():
    queries = all_queries()
    assert all(parse_query_options(query, {}) == {} for query in queries.values())
    options = parse_query_options(
        queries["predict_duration"],
        {"first_day": "2025-03-01", "model_dir": "models/march"},
    )
    assert options == {"first_day": dt.date(2025, 3, 1), "model_dir": "models/march"}
    with pytest.raises(ValueError, match="no option day; it has first_day, model_dir"):
        parse_query_options(queries["predict_duration"], {"day": "2025-03-01"})
