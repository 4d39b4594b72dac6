"""Ingestion checks for downloads, the feed and landed files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.functions.clock import format_date, timestamp_to_date
from lanewise.functions.csv_text import (
    get_field,
    parse_header,
    find_field_position,
    split_line,
)
from lanewise.functions.parsing import parse_date, parse_date_lenient, parse_integer
from lanewise.functions.text import empty_to_null
from lanewise.operators.rows import filter_not_null, union_all
from lanewise.schemas import FEED_FIELDS, FEED_HEADER
from lanewise.sources.feeds import filter_accepted

LANDING_HOUR = 2


def feed_schema_drift(downloads: DataFrame) -> DataFrame:
    """Return one row per missing, extra or moved column in each accepted download's header."""
    expected_header = F.array(*map(F.lit, FEED_FIELDS))
    headers = filter_accepted(downloads).select(
        "download_id", parse_header("body").alias("header")
    )
    columns_df = headers.withColumn(
        "column_name", F.explode(F.array_union(expected_header, "header"))
    )
    expected_pos = F.nullifzero(
        find_field_position(expected_header, F.col("column_name"))
    )
    actual_pos = F.nullifzero(find_field_position("header", F.col("column_name")))
    return columns_df.filter(~expected_pos.eqNullSafe(actual_pos)).select(
        "download_id",
        "column_name",
        F.when(actual_pos.isNull(), "missing")
        .when(expected_pos.isNull(), "extra")
        .otherwise("moved")
        .alias("issue"),
        expected_pos.alias("expected_position"),
        actual_pos.alias("found_position"),
    )


def date_spellings(feed: DataFrame) -> DataFrame:
    """Count rows per distinct date string, adding the matched format and ISO date where it can be parsed."""
    date_counts = feed.groupBy(F.col("date").alias("date_text")).agg(
        F.count("*").alias("feed_rows")
    )
    return date_counts.withColumn("parsed", parse_date_lenient("date_text")).select(
        "date_text",
        F.col("parsed.format").alias("matched_format"),
        format_date("parsed.date").alias("iso_date"),
        "feed_rows",
    )


def late_rows_by_day(feed: DataFrame, landing_hour: int = LANDING_HOUR) -> DataFrame:
    """Summarise late-arriving rows per batch date. The cutoff is ``landing_hour`` on the following day."""
    arrivals = feed.select(parse_date().alias("batch_date"), "route_code", "arrived_at")
    lag_days = F.datediff(timestamp_to_date("arrived_at"), "batch_date")
    is_late = (lag_days > 1) | (
        (lag_days == 1) & (F.hour("arrived_at") >= landing_hour)
    )
    route_stats = arrivals.groupBy(
        "batch_date", F.when(is_late, F.col("route_code")).alias("late_route")
    ).agg(
        F.count("*").alias("rows"),
        F.count_if(is_late).alias("late"),
        F.max(F.when(is_late, lag_days)).alias("days_late"),
    )
    return (
        filter_not_null(route_stats, "batch_date")
        .groupBy("batch_date")
        .agg(
            F.sum("rows").alias("feed_rows"),
            F.sum("late").alias("late_rows"),
            (F.sum("late") / F.sum("rows")).alias("late_share"),
            F.count("late_route").alias("late_routes"),
            F.max("days_late").alias("max_days_late"),
        )
    )


def reconcile_feed_with_landed(feed: DataFrame, lines: DataFrame) -> DataFrame:
    """Count matched, feed-only and landed-only readings per batch date.

    Time, route and duration are compared as exact strings, and duplicates are matched one-to-one.
    """
    match_keys = ["time", "route_code", "duration"]
    feed_records = feed.select(
        parse_date().alias("batch_date"),
        *(empty_to_null(name).alias(name) for name in match_keys),
        F.lit(1).alias("in_feed"),
    )
    parsed_lines = lines.filter(_is_record()).withColumn("fields", split_line("line"))
    landed_records = parsed_lines.select(
        F.col("folder_date").alias("batch_date"),
        *(_field(name).alias(name) for name in match_keys),
        F.lit(1).alias("landed"),
    )
    by_key = union_all(
        [filter_not_null(feed_records, "batch_date"), landed_records]
    ).groupBy("batch_date", *match_keys)
    key_counts = by_key.agg(
        F.count("in_feed").alias("in_feed"), F.count("landed").alias("landed")
    )
    matched_count = F.sum(F.least("in_feed", "landed"))
    return key_counts.groupBy("batch_date").agg(
        matched_count.alias("matched"),
        (F.sum("in_feed") - matched_count).alias("feed_only"),
        (F.sum("landed") - matched_count).alias("landed_only"),
    )


def audit_landed_files(lines: DataFrame) -> DataFrame:
    """Count rows per landed file with a wrong field count, wrong date or unparseable duration when read by position."""
    duration = _field("duration")
    checks = {
        "short_rows": F.size("fields") < len(FEED_FIELDS),
        "long_rows": F.size("fields") > len(FEED_FIELDS),
        "misdated_rows": ~_field("date").eqNullSafe(format_date("folder_date")),
        "lost_durations": duration.isNotNull() & parse_integer(duration).isNull(),
    }
    by_file = lines.withColumn("fields", split_line("line")).groupBy(
        "file_id", "folder_date"
    )
    return by_file.agg(
        F.bool_or((F.col("line_no") == 1) & (F.col("line") == FEED_HEADER)).alias(
            "header_ok"
        ),
        F.count_if(_is_record()).alias("data_rows"),
        *(
            F.count_if(_is_record() & condition).alias(name)
            for name, condition in checks.items()
        ),
    )


def _is_record() -> Column:
    return (F.col("line_no") != 1) & (F.trim("line") != "")


def _field(name: str) -> Column:
    return get_field("fields", FEED_FIELDS.index(name) + 1)
