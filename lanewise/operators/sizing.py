"""Shuffle partition sizing that scales with the row count, keeping partitions bounded as a table grows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

ROWS_PER_TASK = 1_000_000
# Smaller partitions are not worth the task overhead or the small files they produce.
_MIN_ROWS_PER_TASK = 50_000


def estimate_num_partitions(rows: DataFrame) -> int:
    """Estimate the partition count needed for at most ROWS_PER_TASK rows per partition.

    Uses all cores if there is enough data to justify it. Triggers a ``count()`` action.
    """
    row_count = rows.count()
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(
        math.ceil(row_count / ROWS_PER_TASK),
        min(row_count // _MIN_ROWS_PER_TASK, num_cores),
        1,
    )


def repartition_by_range(rows: DataFrame, *keys: str) -> DataFrame:
    """Range-partition by ``keys`` into partitions of bounded size, ahead of a high-cardinality aggregation.

    Aggregating first would hold a whole input split in memory for little reduction. If the first key is
    chronological, the output is also clustered by date and can be written without another shuffle.
    """
    return rows.repartitionByRange(estimate_num_partitions(rows), *keys)
