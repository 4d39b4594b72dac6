"""Silver layer: the route list and the readings without weather columns, subject to string length limits."""

from __future__ import annotations

import logging

from lanewise.operators.rows import drop_weather
from lanewise.session import run_concurrently
from lanewise.sinks import Target
from lanewise.sinks.layer import Layer, Load, Snapshot
from lanewise.sources import Source

log = logging.getLogger(__name__)

# Marker key for the last bronze load applied to silver.
BRONZE_MARKER = "bronze"


def build_silver(
    source: Source, target: Target, *, rebalance: bool = False
) -> dict[str, int]:
    """Atomically replace both silver tables and return their row counts.

    Rows are not filtered or deduplicated, and a rerun overwrites the previous load instead of appending.
    Bronze is partitioned by date, so it needs no shuffle; pass ``rebalance`` if the source files mix dates.
    """
    table_dfs = {
        "routes": source.read("routes"),
        "traffic": drop_weather(source.read("traffic")),
    }
    counts = target.publish(table_dfs, rebalance=rebalance)
    log.info("silver rows: %s", counts)
    return counts


def update_silver(bronze: Layer, silver: Layer) -> dict[str, int]:
    """Incrementally update silver from bronze and return the number of rows written per table.

    New bronze rows are appended, even if bronze has since been compacted, so corrections made in silver
    are preserved. Date partitions and unpartitioned tables that were overwritten in bronze are reloaded.
    """
    latest = bronze.latest()
    table_names = [name for name in silver.tables if name in latest.parts]
    with silver.load() as load:
        previous = bronze.snapshot(load.marks.get(BRONZE_MARKER, 0))
        load.marks[BRONZE_MARKER] = latest.load_no
        return run_concurrently(
            silver.spark,
            lambda name: _sync_table(load, name, previous, latest),
            table_names,
        )


def _sync_table(load: Load, name: str, previous: Snapshot, latest: Snapshot) -> int:
    """Update one silver table with the changes between two bronze snapshots."""
    added = latest.appended_since(previous, name)
    if added is not None:
        return (
            load.append(
                name,
                drop_weather(latest.layer.read_parts(name, added)),
                rebalance=False,
            )
            if added
            else 0
        )
    if name in previous.parts and load.layer.tables[name].by_day:
        days = latest.days_changed_since(previous, name)
        return load.replace_days(
            name, days, drop_weather(latest.read_stored(name, days)), rebalance=False
        )
    return load.replace(name, drop_weather(latest.read(name)), rebalance=False)
