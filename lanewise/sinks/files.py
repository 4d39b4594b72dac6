"""Parquet and CSV file sinks. Each writer overwrites its output directory."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from lanewise.sources.csv_files import CSV_DIALECT

# Multiline CSV files are not splittable, so cap the number of records per file.
CSV_WRITE_OPTIONS = {**CSV_DIALECT, "lineSep": "\n", "maxRecordsPerFile": 2_000_000}

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 64
_MIN_ROWS_PER_FILE = 25_000


def write_parquet(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Write ``rows`` as Parquet, partitioned by the ``partition_by`` columns."""
    _overwrite_writer(rows, *partition_by).parquet(path)


def write_csv(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Write ``rows`` as CSV with a header, using options that round-trip strings losslessly."""
    _overwrite_writer(rows, *partition_by).options(**CSV_WRITE_OPTIONS).csv(path)


def rebalance_by_day(rows: DataFrame) -> DataFrame:
    """Shuffle by date for evenly sized output files, coalescing small partitions and splitting large ones.

    Without this, each task writes one file for every date in its partition.
    """
    return rows.hint("rebalance", "date")


def needs_rebalance(rows: DataFrame) -> bool:
    """Return whether writing by date as is would create small files or too many per task. Scans the date column."""
    file_stats = rows.groupBy(F.spark_partition_id().alias("task"), "date").count()
    task_stats = file_stats.groupBy("task").agg(
        F.count("*").alias("files"), F.sum("count").alias("rows")
    )
    is_fragmented = (F.max("files") > _MAX_OPEN_FILES) | (
        F.sum("rows") < _MIN_ROWS_PER_FILE * F.sum("files")
    )
    return bool(task_stats.agg(is_fragmented).first()[0])


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output writers, so tasks keep one file open per date instead of sorting by date."""
    previous_value = spark.conf.get(OPEN_FILES_SETTING)
    # Add 1 because Spark falls back to sorting a task's remaining rows as soon as the limit is reached.
    spark.conf.set(OPEN_FILES_SETTING, _MAX_OPEN_FILES + 1)
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES_SETTING, previous_value)


def count_pushdown_reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader that computes counts from Parquet footers instead of scanning rows.

    Session settings, such as storage credentials, are passed to the file system as reader options.
    """
    return _count_pushdown_session(spark).read.options(**spark.conf.getAll)


@lru_cache(maxsize=1)
def _count_pushdown_session(spark: SparkSession) -> SparkSession:
    """Enable the V2 Parquet source, which count pushdown requires, in a new session so the caller's is unaffected."""
    session = spark.newSession()
    session.conf.set("spark.sql.sources.useV1SourceList", "")
    session.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    return session


def _overwrite_writer(rows: DataFrame, *partition_by: str) -> DataFrameWriter:
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    return writer.partitionBy(*partition_by) if partition_by else writer
