"""Streaming results match batch results regardless of micro-batch size, and across restarts."""

from __future__ import annotations

import random
import re
import shutil
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lanewise.data_folder import DataFolder
from lanewise.definitions import get_sql_definition
from lanewise.operators.rows import with_time_text
from lanewise.schemas import BRONZE_ROUTES, BRONZE_TRAFFIC, FEED_HEADER, TRAFFIC_FEED
from lanewise.sinks import layer
from lanewise.sinks.layer import Layer
from lanewise.streaming import delivery, ingest, jobs, queries
from lanewise.streaming.delivery import AVAILABLE_NOW
from tests.support import (
    create_arrow_table,
    assert_results_equal,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    write_tables,
)

# Maps each query to its source table and streaming job.
JOBS = {
    queries.stream_daily_route_summary: ("traffic", jobs.DAILY_SUMMARY),
    queries.stream_hourly_traffic_summary: ("traffic_feed", jobs.HOURLY_SUMMARY),
    queries.stream_sliding_durations: ("traffic", jobs.SLIDING_WINDOWS),
    queries.stream_dedupe_feed: ("traffic_feed", jobs.DISTINCT_FEED),
    queries.stream_latest_route_status: ("traffic_feed", jobs.ROUTE_STATUS),
    queries.stream_slowdown_alerts: ("traffic_feed", jobs.SLOWDOWN_ALERTS),
}


def write_files_incrementally(
    source_dir: str, table_name: str, target_dir: Path, pieces: int = 3
):
    """Randomly split a table's rows into files in ``target_dir``, yielding after each file is written."""
    table = pq.read_table(f"{source_dir}/{table_name}.parquet")
    shuffled_indices = random.Random(0).sample(range(len(table)), len(table))
    (target_dir / f"{table_name}.parquet").mkdir()
    for file_index in range(pieces):
        pq.write_table(
            table.take(shuffled_indices[file_index::pieces]),
            target_dir / f"{table_name}.parquet" / f"{file_index}.parquet",
        )
        yield file_index


def remove_last_commit(checkpoint_dir: str | Path) -> None:
    """Delete the last commit log entry to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(checkpoint_dir) / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def test_long_running_stream_compacts_micro_batch_output(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(delivery, "MAX_FOLDERS_PER_DAY", 2)
    assert (
        len(
            list(
                write_files_incrementally(
                    awkward_dir, "traffic_feed", tmp_path, pieces=4
                )
            )
        )
        == 4
    )
    store = Layer.scratch(spark, ingest.DISTINCT_FEED)
    feed_stream = DataFolder(spark, str(tmp_path)).stream(
        "traffic_feed", bytes_per_batch=1
    )
    ingest.dedupe_feed(feed_stream, store).awaitTermination()
    assert store.latest().marks == {"stream": 3}
    assert (
        max(
            Counter(
                part.day for part in store.latest().parts_of("distinct_feed")
            ).values()
        )
        == 2
    )
    result_df = store.read("distinct_feed").withColumnRenamed("date_text", "date")
    assert_results_equal(
        result_df, run_sql(get_sql_definition(queries.stream_dedupe_feed), awkward_dir)
    )


@pytest.mark.parametrize(
    "name", ["hourly_traffic_summary", "route_status", "distinct_feed"]
)
def test_single_row_batch_writes_one_row_without_shuffling_target_table(
    spark, tmp_path, monkeypatch, name
):
    plans, original_write = [], layer.write_parquet

    def spy_write(df, *args):
        plans.append(get_physical_plan(df))
        original_write(df, *args)

    monkeypatch.setattr(layer, "write_parquet", spy_write)
    rows = [
        (n, "2024-01-02", "2024-01-01", f"{n % 24:02d}:00:00", f"R{n % 50}", str(n + 1))
        for n in range(2001)
    ]
    job = jobs.JOBS_BY_TABLE[name]
    store = Layer.scratch(spark, job.table)
    pq.write_table(create_arrow_table(BRONZE_ROUTES, []), tmp_path / "routes.parquet")
    (tmp_path / "traffic_feed.parquet").mkdir()
    for batch in (rows[1:], rows[:1]):
        pq.write_table(
            create_arrow_table(TRAFFIC_FEED, batch),
            tmp_path / "traffic_feed.parquet" / f"{len(batch)}.parquet",
        )
        job.start(
            DataFolder(spark, str(tmp_path)), store, AVAILABLE_NOW
        ).awaitTermination()
    assert (
        store.read_parts(
            name, store.latest().appended_since(store.snapshot(1), name)
        ).count()
        == 1
    )
    assert not (store.root / "_work").holds_data()
    if job is jobs.DISTINCT_FEED:
        assert re.search(
            r"BroadcastHashJoin.*LeftSemi(?s:(?!Exchange).)*GreaterThanOrEqual\(time,00:00:00",
            plans[-1],
        )
    else:
        assert store.root.path not in plans[-1]


def test_alerts_treat_empty_route_code_as_valid(spark, tmp_path):
    history_rows = [("2024-01-01", "08:00:00", code, 10) for code in ("", None, "A")]
    feed_rows = [
        (n, "2024-01-09", "2024-01-08", "08:30:00", *row)
        for n, row in enumerate([("", "15"), (None, "15")])
    ]
    alerts_df = queries.stream_slowdown_alerts(
        spark, write_tables(tmp_path, traffic=history_rows, traffic_feed=feed_rows)
    )
    assert collect_sorted_rows(alerts_df) == [(0, "", "2024-01-08 08:30:00", 15, 10.0)]


def test_bronze_skips_already_loaded_files(spark, tmp_path):
    bronze = Layer.scratch(spark, BRONZE_TRAFFIC)
    for day in ("2024-01-01", "2024-01-02"):
        (tmp_path / f"date={day}").mkdir()
        (tmp_path / f"date={day}" / "traffic.csv").write_text(
            f"{FEED_HEADER}\n{day},08:00:00,A\n"
        )
        ingest.load_bronze(str(tmp_path), bronze).awaitTermination()
        remove_last_commit((bronze.root / "_checkpoint").path)
    assert collect_sorted_rows(
        with_time_text(bronze.read("traffic")), "date", "time", "route_code"
    ) == [
        ("2024-01-01", "08:00:00", "A"),
        ("2024-01-02", "08:00:00", "A"),
    ]
