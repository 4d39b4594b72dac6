"""Idempotent batch merges into the summary tables, and reporting of the resulting restatements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.operators.rows import union_all
from lanewise.operators.summaries import DAILY, Summary
from lanewise.sinks.layer import Layer, Snapshot
from lanewise.sinks.stored_summary import upsert_summary


def merge_batch(
    layer: Layer,
    summary: Summary,
    batch_id: str,
    readings: DataFrame,
    routes: DataFrame,
) -> bool:
    """Merge a batch of readings into a summary table; return False if the batch was already merged.

    Reads only the batch, the routes and the stored aggregates. For the daily summary, only affected date
    partitions are rewritten. The batch ID is committed atomically with the new aggregates, so the batch
    is counted exactly once even if the job fails and is retried.
    """
    batch_marker = f"{summary.table.name}/{batch_id}"
    with layer.load() as load:
        if batch_marker in load.marks:
            return False
        upsert_summary(load, summary, summary.of(readings, routes))
        load.marks[batch_marker] = 1
    return True


def find_restatements(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return daily summary groups whose count or mean changed, for days already published in ``before``.

    New groups on those days have a ``records_before`` of 0. Only days rewritten between the snapshots are read.
    """
    table_name = DAILY.table.name
    changed_days = after.days_changed_since(before, table_name) & before.days_of(
        table_name
    )

    def read_metrics(snapshot: Snapshot, suffix: str) -> DataFrame:
        renames = {
            "total_records": f"records_{suffix}",
            "avg_duration": f"avg_duration_{suffix}",
        }
        return (
            snapshot.read_stored(table_name, changed_days)
            .select(*DAILY.keys, *renames)
            .withColumnsRenamed(renames)
        )

    versions = union_all([read_metrics(before, "before"), read_metrics(after, "after")])
    comparison = versions.groupBy(*DAILY.keys).agg(
        *(
            F.zeroifnull(F.max(column)).alias(column)
            for column in ("records_before", "records_after")
        ),
        *(
            F.max(column).alias(column)
            for column in ("avg_duration_before", "avg_duration_after")
        ),
    )
    same_mean = F.col("avg_duration_before").eqNullSafe(F.col("avg_duration_after"))
    return comparison.filter(
        (F.col("records_before") != F.col("records_after")) | ~same_mean
    )
