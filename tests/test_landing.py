"""Tests for feed downloads and idempotent daily writes to the landing zone."""

from __future__ import annotations

import datetime as dt
import email
import io
import shutil
from http.client import HTTPResponse, IncompleteRead
from types import SimpleNamespace
from urllib.error import HTTPError

import pandas as pd
import pytest

from lanewise.errors import EmptyBatchError, FeedRefusedError
from lanewise.folders import Folder
from lanewise.operators.rows import require_non_empty
from lanewise.plans import landing
from lanewise.schemas import BRONZE_TRAFFIC, FEED_DOWNLOADS, FEED_HEADER
from lanewise.sinks.files import CSV_WRITE_OPTIONS, write_csv
from lanewise.sinks.landing_zone import LandingZone
from lanewise.sources import feeds
from lanewise.sources.csv_files import read_csv, read_csv_inferred, read_partitioned_csv
from tests import example
from tests.support import (
    create_feed_df,
    get_file_mtimes,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)

FIRST, SECOND, THIRD = (dt.date(2024, 1, day) for day in (1, 2, 3))


@pytest.fixture
def zone(spark, tmp_path):
    return LandingZone(spark, str(tmp_path / "landing"))


@pytest.fixture
def feed(spark):
    return create_feed_df(spark, example.FEED_ROWS)


def create_downloads_df(spark, *responses):
    rows = [
        (n, f"https://feeds.example.invalid/{n}", "2024-01-02 02:00:00", *rest)
        for n, rest in enumerate(responses)
    ]
    return create_df(spark, FEED_DOWNLOADS, rows)


def test_downloads_are_validated_by_content_type(spark, tmp_path):
    urls = [
        example.write_feed_csv(tmp_path),
        example.write_feed_csv(tmp_path, name="page.html"),
    ]
    downloads_df = feeds.fetch_feeds(spark, urls)
    assert collect_sorted_rows(feeds.scan_downloads(downloads_df)) == [
        (1, urls[0], "ok", 9, "2024-01-01", "2024-01-02"),
        (2, urls[1], "html", None, None, None),
    ]
    with pytest.raises(FeedRefusedError, match="page.html"):
        feeds.scan_downloads(downloads_df, strict=True)


def test_http_error_is_recorded_as_response(monkeypatch):
    def urlopen_unavailable(url, timeout):
        """Simulate an HTTP 503 response without making a request."""
        assert timeout == 60
        headers = email.message_from_string("Content-Type: text/plain; charset=latin-1")
        raise HTTPError(
            url, 503, "Service Unavailable", headers, io.BytesIO(b"occup\xe9")
        )

    monkeypatch.setattr("urllib.request.urlopen", urlopen_unavailable)
    fetch = feeds._make_downloader(
        ["https://feeds.example.invalid/1"], feeds.TIMEOUT_SECONDS, feeds.CHARS_PER_ROW
    )
    (download_pdf,) = fetch([pd.DataFrame({"id": [1]})])
    assert list(download_pdf.iloc[0, 3:]) == [
        503,
        "text/plain; charset=latin-1",
        "occup\xe9",
    ]


def test_fetch_fails_on_unreachable_feed(spark, tmp_path):
    with pytest.raises(Exception, match="URLError"):
        feeds.fetch_feeds(spark, [(tmp_path / "missing.csv").as_uri()])


def test_multi_block_feed_is_parsed_completely(spark):
    body = "duration,date\r\n" + "".join(f"{n},2024-01-01\r\n" for n in range(7000))
    parsed_df = feeds.feed_rows(create_downloads_df(spark, (200, None, body)))
    assert sorted(
        int(duration) for (duration,) in collect_sorted_rows(parsed_df, "duration")
    ) == list(range(7000))


def test_large_feed_is_fetched_in_bounded_chunks_and_fully_landed(
    spark, zone, tmp_path, monkeypatch
):
    monkeypatch.setattr(feeds, "CHARS_PER_ROW", 10_000)
    body = "\N{ZERO WIDTH NO-BREAK SPACE}\r\n\nduration,date\r\n"
    body += "\r\n".join(f"{n},2024-01-01" for n in range(20_000))
    downloads_df = feeds.fetch_feeds(spark, [example.write_feed_csv(tmp_path, body)])
    assert (
        max(len(chunk) for (chunk,) in collect_sorted_rows(downloads_df, "body"))
        < 10_100
    )
    assert collect_sorted_rows(
        feeds.scan_downloads(downloads_df), "verdict", "records"
    ) == [("ok", 20_000)]
    landing.land_daily_batch(downloads_df, zone, SECOND)
    assert sorted(
        int(duration) for (duration,) in collect_sorted_rows(zone.read(), "duration")
    ) == list(range(20_000))


def test_fetch_fails_on_truncated_response(monkeypatch):
    def urlopen_truncated(url, timeout):
        """Return a fake response whose body is shorter than its Content-Length."""
        stream = io.BytesIO(
            b"HTTP/1.1 200 OK\r\nContent-Length: 99\r\n\r\ndate\n2024-01-01\n"
        )
        response = HTTPResponse(SimpleNamespace(makefile=lambda mode: stream))
        response.begin()
        return response

    monkeypatch.setattr("urllib.request.urlopen", urlopen_truncated)
    fetch = feeds._make_downloader(
        ["https://feeds.example.invalid/1"], feeds.TIMEOUT_SECONDS, feeds.CHARS_PER_ROW
    )
    with pytest.raises(IncompleteRead):
        list(fetch([pd.DataFrame({"id": [1]})]))


def test_date_filter_matches_only_date_column(spark):
    lines = [
        "date,route_code",
        *["2023-12-31,old"] * 5000,
        "2024-01-02,2024-01-01",
        '" 2024-01-01 08:00",kept',
    ]
    filtered_df = feeds.feed_rows(
        create_downloads_df(spark, (200, None, "\n".join(lines))), FIRST
    )
    assert collect_sorted_rows(filtered_df, "route_code") == [("kept",)]


def test_rejected_responses_are_skipped_or_raise_in_strict_mode(spark, zone):
    downloads_df = create_downloads_df(
        spark, (200, "text/csv", example.FEED), (503, "text/csv", example.FEED)
    )
    with pytest.raises(FeedRefusedError, match="503"):
        landing.land_daily_batch(downloads_df, zone, SECOND, strict=True)
    assert zone.days() == []
    assert landing.land_daily_batch(downloads_df, zone, SECOND).rows == 4


def test_land_day_writes_raw_values_as_csv_with_header(zone, feed, tmp_path):
    report = landing.land_day(feed, zone, FIRST)
    partition_dir = tmp_path / "landing" / "date=2024-01-01"
    assert report == landing.LandingReport(FIRST, 4, str(partition_dir), "written")
    assert all(
        path.read_text().startswith(FEED_HEADER + "\n")
        for path in partition_dir.glob("*.csv")
    )
    assert collect_sorted_rows(zone.read(), "duration") == [
        (None,),
        (None,),
        ("10",),
        ("20",),
    ]


def test_existing_partition_is_not_overwritten(spark, zone, feed):
    landing.land_day(feed, zone, FIRST)
    mtimes_before = get_file_mtimes(zone.root.path)
    report = landing.land_day(
        create_feed_df(spark, [("2024-01-01", "10:00:00", "late")]), zone, FIRST
    )
    assert (report.status, report.rows) == ("already_exists", 4)
    assert get_file_mtimes(zone.root.path) == mtimes_before


def test_empty_day_creates_no_partition(zone, feed):
    assert landing.land_day(feed, zone, THIRD).status == "empty"
    assert zone.root.partition_values("date") == []
    with pytest.raises(EmptyBatchError):
        require_non_empty(zone.read(), "the zone")


def test_storage_error_is_not_treated_as_missing_partition(spark, feed):
    with pytest.raises(Exception, match="No FileSystem for scheme"):
        landing.land_day(feed, LandingZone(spark, "unknown://bucket/landing"), FIRST)


def test_partially_staged_partition_is_not_treated_as_landed(zone, feed, tmp_path):
    stale_staging_dir = tmp_path / "landing" / "_staging" / "stopped" / "day=2024-01-01"
    stale_staging_dir.mkdir(parents=True)
    (stale_staging_dir / "part-0.csv").write_text(f"{FEED_HEADER}\n2024-01-01,08:00")
    report = landing.land_day(feed, zone, FIRST)
    assert (report.status, report.rows) == ("written", 4)


def test_retry_completes_interrupted_partition_move(
    spark, zone, feed, tmp_path, monkeypatch
):
    def move_one_file_then_fail(source: Folder, target: Folder) -> None:
        (tmp_path / target.path).mkdir()
        shutil.move(next((tmp_path / source.path).glob("*.csv")), target.path)
        raise OSError("stopped")

    monkeypatch.setitem(CSV_WRITE_OPTIONS, "maxRecordsPerFile", 1)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "move_to", move_one_file_then_fail)
        landing.land_day(feed, zone, FIRST)
    assert landing.land_day(feed, zone, FIRST).rows == 4


def test_backfill_writes_only_missing_partitions(spark, zone, feed):
    landing.land_day(create_feed_df(spark, example.FEED_ROWS[:1]), zone, FIRST)
    assert collect_sorted_rows(landing.backfill(feed, zone, FIRST, THIRD)) == [
        ("2024-01-01", "already_exists", 4, 1),
        ("2024-01-02", "written", 4, 4),
        ("2024-01-03", "empty", 0, 0),
    ]
    mtimes_before = get_file_mtimes(zone.root.path)
    assert collect_sorted_rows(landing.backfill(feed, zone, SECOND, SECOND)) == [
        ("2024-01-02", "already_exists", 4, 4)
    ]
    assert get_file_mtimes(zone.root.path) == mtimes_before


def test_counts_rows_per_day_when_one_task_reads_multiple_files(zone, feed, tmp_path):
    landing.land_day(feed, zone, FIRST)
    extra_counts = {f"2024-02-{day:02d}": day for day in range(1, 29)}
    for day, row_count in extra_counts.items():
        (tmp_path / "landing" / f"date={day}").mkdir()
        (tmp_path / "landing" / f"date={day}" / "traffic.csv").write_text(
            "date\n" + "x\n" * row_count
        )
    assert collect_sorted_rows(zone.count_rows(zone.days())) == [
        ("2024-01-01", 4),
        *extra_counts.items(),
    ]


def test_line_numbers_are_preserved_across_file_splits(spark, zone, tmp_path):
    expected = [
        (day, line_no, f"line {line_no}")
        for day in ("2024-01-01", "2024-01-02")
        for line_no in range(1, 501)
    ]
    for day in ("2024-01-01", "2024-01-02"):
        (tmp_path / "landing" / f"date={day}").mkdir(parents=True)
        text = "".join(f"{line}\n" for line_day, _, line in expected if line_day == day)
        (tmp_path / "landing" / f"date={day}" / "traffic.csv").write_text(text)
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        assert (
            collect_sorted_rows(zone.lines(), "folder_date", "line_no", "line")
            == expected
        )


def test_read_csv_keeps_columns_aligned_when_files_contain_partition_column(
    spark, tmp_path
):
    (tmp_path / "date=2024-01-01").mkdir()
    (tmp_path / "date=2024-01-01" / "traffic.csv").write_text(
        f"{FEED_HEADER}\n2024-01-01,08:00:00,A,25.0,1.005,1000\n"
    )
    typed_df = read_csv(spark, str(tmp_path), BRONZE_TRAFFIC)
    assert collect_sorted_rows(typed_df, *BRONZE_TRAFFIC.columns[:6]) == [
        ("2024-01-01", "1970-01-01 08:00:00", "A", None, "1.01", None)
    ]


def test_read_partitioned_csv_prunes_partitions_by_date(spark, feed, tmp_path):
    write_csv(feed.select(*BRONZE_TRAFFIC.columns), str(tmp_path / "feed"), "date")
    day_df = read_partitioned_csv(spark, str(tmp_path / "feed"), BRONZE_TRAFFIC).where(
        "date = '2024-01-02'"
    )
    assert collect_sorted_rows(day_df, "duration") == [("30",), ("45",), ("5",), ("7",)]
    assert "PartitionFilters: [isnotnull(date" in get_physical_plan(day_df)


def test_csv_schema_is_inferred_from_file_content(spark, tmp_path):
    dtypes = dict(read_csv_inferred(spark, example.write_feed_csv(tmp_path)).dtypes)
    assert (dtypes["route_code"], dtypes["duration"], dtypes["distance"]) == (
        "string",
        "int",
        "double",
    )
