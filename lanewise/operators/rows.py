"""Row-level operations on readings: casting, filtering, projection and counting."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.errors import EmptyBatchError
from lanewise.functions.clock import time_text
from lanewise.functions.parsing import extract_date_text, parse_as, parse_date
from lanewise.schemas import BRONZE_TRAFFIC, WEATHER_COLUMNS, Table


def apply_types(
    raw_df: DataFrame, table: Table = BRONZE_TRAFFIC, *, strict: bool = False
) -> DataFrame:
    """Parse the table's columns to their declared types. Unparseable values become null; no rows are dropped.

    With ``strict``, an unparseable date or time fails the job instead.
    """
    return raw_df.withColumns(
        {
            name: parse_as(name, dtype, strict=strict)
            for name, dtype in table.types.items()
        }
    )


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select only the table's stored columns, by name, and cast them to their declared types."""
    return df.select(
        *(
            F.col(name).cast(dtype)
            for name, dtype in table.without_limits().stored_types.items()
        )
    )


def parse_dated_readings(feed: DataFrame) -> DataFrame:
    """Parse the feed and keep rows with a valid date, matching the result of the landing and bronze stages."""
    return filter_not_null(apply_types(feed), "date")


def with_iso_dates(feed: DataFrame) -> DataFrame:
    """Keep feed rows with a valid date and normalise it to yyyy-MM-dd, leaving other columns unchanged."""
    return feed.filter(parse_date().isNotNull()).withColumn("date", extract_date_text())


def filter_days(feed: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Return the raw feed rows dated from ``start`` to ``end``, inclusive."""
    return feed.filter(
        extract_date_text().between(start.isoformat(), end.isoformat())
        & parse_date().isNotNull()
    )


def require_non_empty(df: DataFrame, description: str) -> DataFrame:
    """Return ``df``, or raise :class:`EmptyBatchError` if it is empty. The scan stops at the first row."""
    if df.isEmpty():
        raise EmptyBatchError(f"{description} has no rows")
    return df


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this is pushed down to the file scan."""
    return reduce(lambda acc, name: acc.filter(F.col(name).isNotNull()), columns, df)


def filter_valid_readings(traffic: DataFrame, *columns: str) -> DataFrame:
    """Keep readings with a route code, a positive duration and no nulls in ``columns``."""
    return filter_not_null(traffic, "route_code", *columns).filter(
        F.col("duration") > 0
    )


def drop_weather(traffic: DataFrame) -> DataFrame:
    return traffic.drop(*WEATHER_COLUMNS)


def repartition_for_writers(df: DataFrame, num_writers: int) -> DataFrame:
    """Repartition evenly into ``num_writers`` partitions, for a target with a connection limit."""
    return df.repartition(num_writers)


def with_time_text(df: DataFrame) -> DataFrame:
    """Format the ``time`` column as HH:mm:ss."""
    return df.withColumn("time", time_text())


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def empty_dataframe(spark: SparkSession, table: Table) -> DataFrame:
    """Create an empty DataFrame with the table's stored columns."""
    columns = (
        F.lit(None).cast(dtype).alias(name)
        for name, dtype in table.without_limits().stored_types.items()
    )
    return spark.range(0).select(*columns).limit(0)


def count_rows(df: DataFrame) -> DataFrame:
    return df.agg(F.count("*").alias("row_count"))


def preview(df: DataFrame, num_rows: int = 10) -> DataFrame:
    """Return up to ``num_rows`` arbitrary rows, with the full row count added as ``total_rows``."""
    return df.limit(num_rows).withColumn("total_rows", count_rows(df).scalar())


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
