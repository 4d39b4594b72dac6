"""Shared configuration for streaming file sources."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

from lanewise.schemas import Table

# Input size limit per micro-batch, so that a backlog is processed in resumable increments.
BYTES_PER_BATCH = 256 * 1024**3

MAX_FILE_AGE_SETTING = "spark.lanewise.stream.maxFileAge"


def file_stream(
    spark: SparkSession, table: Table, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataStreamReader:
    """Return a stream reader that processes each file once, overriding Spark's default 7-day ``maxFileAge``.

    This requires tracking every file name. Set MAX_FILE_AGE_SETTING (e.g. ``90d``) to bound that state: files
    older than the newest file by more than this age are evicted, and are ignored if they arrive that late.
    """
    max_age = spark.conf.get(MAX_FILE_AGE_SETTING, "36500d")
    return spark.readStream.schema(table.schema).options(
        maxBytesPerTrigger=bytes_per_batch, maxFileAge=max_age
    )
