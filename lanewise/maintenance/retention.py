"""Data retention: move expired date partitions from the live table to the archive.

Both tables belong to the same layer, so the copy and the delete are committed atomically. A job that
fails between the two steps leaves both tables unchanged, and a retry stages the copy again.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.errors import CountMismatchError
from lanewise.functions.clock import format_date
from lanewise.schemas import BRONZE_TRAFFIC
from lanewise.sinks.layer import Day, Layer, Load

log = logging.getLogger(__name__)

LIVE_TABLE = BRONZE_TRAFFIC
ARCHIVE_TABLE = BRONZE_TRAFFIC.named("traffic_archive")


def archive_old_days(
    store: Layer, run_date: dt.date, retention_days: int
) -> dict[Day, int]:
    """Archive readings older than ``retention_days`` as of ``run_date`` and return the row count moved per day."""
    with store.load() as load:
        copy_expired(load, run_date, retention_days)
        live_counts = _count_rows_per_day(
            _read_expired_rows(load, run_date, retention_days)
        )
        archived_counts = _count_rows_per_day(load.read_staged(ARCHIVE_TABLE.name))
        if archived_counts != live_counts:
            mismatched_days = sorted(
                {day for day, _ in archived_counts.items() ^ live_counts.items()}
            )
            raise CountMismatchError(
                f"the archive's copy differs from the live table on {', '.join(mismatched_days)}"
            )
        load.drop_days(LIVE_TABLE.name, set(archived_counts))
    log.info(
        "archived %d readings of %d days",
        sum(archived_counts.values()),
        len(archived_counts),
    )
    return archived_counts


def copy_expired(load: Load, run_date: dt.date, retention_days: int) -> None:
    """Stage expired readings in the archive. Appends, because late rows can arrive for an already archived day."""
    load.append(
        ARCHIVE_TABLE.name,
        _read_expired_rows(load, run_date, retention_days),
        rebalance=False,
    )


def _read_expired_rows(load: Load, run_date: dt.date, retention_days: int) -> DataFrame:
    cutoff = run_date - dt.timedelta(days=retention_days)
    return load.base.read(LIVE_TABLE.name).filter(F.col("date") < cutoff.isoformat())


def _count_rows_per_day(rows: DataFrame) -> dict[Day, int]:
    return dict(rows.groupBy("date").count().select(format_date(), "count").collect())
