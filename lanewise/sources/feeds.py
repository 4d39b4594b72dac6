"""Download, validate and parse the collectors' CSV feeds.

A *download* is one HTTP response, with the schema ``schemas.FEED_DOWNLOADS``. A large response may span
several rows, each with a body made up of the CSV header and a chunk of lines.
"""

from __future__ import annotations

import datetime as dt
import http.client
import io
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.errors import FeedRefusedError
from lanewise.functions.csv_text import (
    split_body_into_blocks,
    get_field,
    parse_header,
    find_field_position,
    split_records,
)
from lanewise.functions.parsing import (
    NUMBER,
    TIME_OF_DAY,
    parse_date,
    parse_integer,
    parse_iso_date,
)
from lanewise.functions.text import matches
from lanewise.operators.rows import filter_days, filter_not_null
from lanewise.schemas import FEED_DOWNLOADS, FEED_FIELDS
from lanewise.session import checkpoint

TIMEOUT_SECONDS = 60
CHARS_PER_ROW = 4 * 1024**2
_LINES_PER_BLOCK = 2000


def fetch_feeds(
    spark: SparkSession, urls: Sequence[str], timeout: float = TIMEOUT_SECONDS
) -> DataFrame:
    """Download each URL in a separate task, assigning download ids from 1.

    HTTP error responses are returned as data and rejected downstream; an unreachable host or a truncated
    response fails the job. Bodies are streamed into rows of about CHARS_PER_ROW characters, so they need not
    fit in memory. The result is checkpointed so that all downstream steps see the same responses.
    """
    ids_df = spark.range(1, len(urls) + 1, numPartitions=max(len(urls), 1))
    return checkpoint(
        ids_df.mapInPandas(
            _make_downloader(list(urls), timeout, CHARS_PER_ROW), FEED_DOWNLOADS.schema
        )
    )


def _make_downloader(
    urls: list[str], timeout: float, chars_per_row: int
) -> Callable[[Iterable[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Build the function that maps ids to downloads. It is a closure, so executors do not need this package."""

    def read_chunks_with_header(stream: io.TextIOBase) -> Iterator[str]:
        header = stream.readline().removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
        while header in ("\n", "\r\n"):
            header = stream.readline()
        yield header + "".join(stream.readlines(chars_per_row))
        while lines := stream.readlines(chars_per_row):
            yield header + "".join(lines)

    def fetch(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for download_id in (
            download_id for batch in batches for download_id in batch["id"]
        ):
            url = urls[download_id - 1]
            try:
                response = urllib.request.urlopen(url, timeout=timeout)
            except urllib.error.HTTPError as error_response:
                response = error_response
            meta = (
                download_id,
                url,
                pd.Timestamp.now(),
                response.status or 200,
                response.headers.get("Content-Type"),
            )
            with io.TextIOWrapper(
                response, response.headers.get_content_charset("utf-8"), "replace", "\n"
            ) as stream:
                for body in read_chunks_with_header(stream):
                    yield pd.DataFrame([(*meta, body)])
                # Unlike a full read, incremental reads do not detect a body shorter than its Content-Length.
                if missing_bytes := getattr(response, "length", None):
                    raise http.client.IncompleteRead(b"", missing_bytes)

    return fetch


def refusal() -> Column:
    """Return a response's rejection reason, 'http_error' or 'html', or null if it is accepted."""
    return F.when(F.col("status") >= 400, "http_error").when(
        F.col("content_type").contains("text/html"), "html"
    )


def filter_accepted(downloads: DataFrame) -> DataFrame:
    """Filter out HTTP errors and HTML responses."""
    return downloads.where(refusal().isNull())


def require_accepted(downloads: DataFrame) -> None:
    """Raise :class:`FeedRefusedError` if any response is rejected."""
    rejected_df = downloads.where(refusal().isNotNull())
    details = F.struct("url", "status", refusal().alias("reason"))
    rejected_count, first = rejected_df.agg(
        F.count_distinct("download_id"), F.min(details)
    ).first()
    if rejected_count:
        suffix = (
            f", and so were {rejected_count - 1} more" if rejected_count > 1 else ""
        )
        raise FeedRefusedError(
            f"{first.url} was refused ({first.reason}, status {first.status}){suffix}"
        )


def records(downloads: DataFrame, *extra_cols: str, containing: str = "") -> DataFrame:
    """Explode downloads into one row per CSV record, with ``extra_cols``, ``header`` and ``fields``.

    A download with no records still produces one row, with null ``fields``. Bodies are split into blocks of
    lines and repartitioned before parsing, so a large feed is parsed in parallel. If ``containing`` is set,
    blocks without that substring are dropped before the shuffle, and lines without it are not parsed.
    """
    passthrough_cols = ["download_id", *extra_cols, "header"]
    numbered_blocks = F.posexplode_outer(
        split_body_into_blocks("body", _LINES_PER_BLOCK)
    ).alias("block_no", "block")
    blocks_df = downloads.withColumn("header", parse_header("body")).select(
        *passthrough_cols, numbered_blocks
    )
    if containing:
        blocks_df = blocks_df.where(F.col("block").contains(containing))
    shuffled_df = blocks_df.repartition("download_id", "block_no", "block")
    return shuffled_df.select(
        *passthrough_cols,
        F.explode_outer(split_records("block", containing)).alias("fields"),
    )


def feed_rows(downloads: DataFrame, day: dt.date | None = None) -> DataFrame:
    """Parse accepted responses into the ten feed fields as string columns, matched by header name.

    A feed may contain its collector's full history. If ``day`` is set, only that day's records are parsed.
    """
    raw_df = filter_not_null(
        records(filter_accepted(downloads), containing=day.isoformat() if day else ""),
        "fields",
    )
    feed_df = raw_df.select(*(_named_field(name).alias(name) for name in FEED_FIELDS))
    return filter_days(feed_df, day, day) if day else feed_df


def scan_downloads(downloads: DataFrame, *, strict: bool = False) -> DataFrame:
    """Return one row per download with its validation result and, if valid, its record count and date range.

    With ``strict``, a rejected response raises :class:`FeedRefusedError`.
    """
    if strict:
        require_accepted(downloads)
    return (
        records_with_verdict(downloads)
        .groupBy("download_id", "url", "verdict")
        .agg(
            F.when(F.col("verdict") == "ok", F.count("fields")).alias("records"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )


def records_with_verdict(downloads: DataFrame, *extra_cols: str) -> DataFrame:
    """Like :func:`records`, adding the download's ``url`` and validation ``verdict``, and the record's ``day``."""
    flagged_df = downloads.withColumns(
        {"refusal": refusal(), "body": F.when(refusal().isNull(), F.col("body"))}
    )
    verdict = F.coalesce(
        "refusal",
        F.when(F.col("header").isNull(), "empty").when(
            find_field_position("header", "date") == 0, "no_date_column"
        ),
        F.lit("ok"),
    )
    df = records(flagged_df, "url", "refusal", *extra_cols).withColumns(
        {"verdict": verdict, "date": _named_field("date")}
    )
    return df.withColumn("day", parse_date())


def infer_column_types(downloads: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values, for each column of each accepted download."""
    cells_df = records(filter_accepted(downloads)).select(
        "download_id", "fields", F.posexplode("header").alias("index", "column_name")
    )
    position = F.col("index") + 1
    values_df = cells_df.withColumns(
        {"position": position, "value": get_field("fields", position)}
    )

    # Use one bit flag per type so that the types in a column can be aggregated with a bitwise OR.
    integer_bit = 1
    number_bit = 2
    date_bit = 4
    time_bit = 8
    text_bit = 16
    type_bit = (
        F.when(F.col("value").isNull(), 0)
        .when(parse_integer("value", "BIGINT").isNotNull(), integer_bit)
        .when(matches("value", NUMBER), number_bit)
        .when(matches("value", TIME_OF_DAY), time_bit)
        .when(parse_iso_date("value").isNotNull(), date_bit)
        .otherwise(text_bit)
    )
    type_mask = F.bit_or(type_bit)
    inferred_type = (
        F.when(type_mask == 0, "empty")
        .when(type_mask == integer_bit, "integer")
        .when(type_mask.isin(number_bit, integer_bit | number_bit), "number")
        .when(type_mask == date_bit, "date")
        .when(type_mask == time_bit, "time")
        .otherwise("text")
    )
    return values_df.groupBy("download_id", "position", "column_name").agg(
        inferred_type.alias("inferred_type"), F.count("value").alias("filled_values")
    )


def _named_field(name: str) -> Column:
    return get_field("fields", find_field_position("header", name))
