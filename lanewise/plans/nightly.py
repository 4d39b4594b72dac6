"""The end-to-end nightly pipeline, from feed to gold.

Every stage is incremental and processes only the upstream changes it has not yet loaded. Each run
therefore scales with the new data rather than the full history, an interrupted run can be resumed
by rerunning it, and a run with no changes writes nothing.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from lanewise.plans.bronze import csv_sources, update_bronze
from lanewise.plans.gold import update_gold
from lanewise.plans.silver import update_silver
from lanewise.plans.warehouse import Warehouse
from lanewise.sinks.files import needs_rebalance, unsorted_writes
from lanewise.sources import Source

log = logging.getLogger(__name__)

STAGES = ("landing", "bronze", "silver", "gold")


@dataclass
class RunReport:
    """The days landed by a run, and the number of rows written per layer and table."""

    landed_days: list[str]
    written_rows: dict[str, dict[str, int]] = field(default_factory=dict)


def run(
    warehouse: Warehouse,
    feed: DataFrame,
    routes_folder: str | None = None,
    *,
    through: str = "gold",
    day: dt.date | None = None,
) -> RunReport:
    """Land ``feed`` and update each layer in order, stopping at the first stage that fails.

    ``routes_folder`` holds the route list as CSV; if omitted, the existing route list is kept.
    ``through`` is the last stage to run. Pass ``day`` if ``feed`` is filtered to a single day, so that
    a restart can skip reading the feed once that day has been landed.
    """
    update_fns = {
        "bronze": lambda: update_bronze(
            csv_sources(warehouse.landing, routes_folder), warehouse.bronze
        ),
        "silver": lambda: update_silver(warehouse.bronze, warehouse.silver),
        "gold": lambda: update_gold(warehouse.silver, warehouse.gold),
    }
    layers = STAGES[1 : STAGES.index(through) + 1]
    report = RunReport(
        warehouse.landing.land(feed, day=day.isoformat() if day else None)
    )
    log.info("landed days: %s", report.landed_days)
    for layer in layers:
        report.written_rows[layer] = update_fns[layer]()
        log.info("%s rows written: %s", layer, report.written_rows[layer])
    return report


def import_history(
    warehouse: Warehouse, history: Source, *, expect_corrections: bool = False
) -> None:
    """Bootstrap a warehouse from typed ``traffic`` and ``routes`` tables that predate its landing zone.

    The readings are shuffled only if they are not clustered by date well enough to write directly. Pass
    ``expect_corrections`` to avoid another full scan of the history on the first correction.
    """
    table_dfs = {name: history.read(name) for name in warehouse.bronze.tables}
    with unsorted_writes(warehouse.spark):
        warehouse.bronze.publish(
            table_dfs, rebalance=needs_rebalance(table_dfs["traffic"])
        )
        update_silver(warehouse.bronze, warehouse.silver)
    update_gold(warehouse.silver, warehouse.gold, expect_corrections=expect_corrections)
