"""End-to-end incremental pipeline from a streaming feed to gold.

The nightly pipeline lands each day once, so it misses late-arriving rows. This pipeline updates the
summaries with every row received since the last run, regardless of event date. Use only one of the
two per warehouse, as neither tracks which rows the other has ingested.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from lanewise.plans.bronze import route_list, update_bronze
from lanewise.plans.gold import update_gold
from lanewise.plans.silver import update_silver
from lanewise.plans.warehouse import Warehouse
from lanewise.streaming import ingest


def catch_up(
    warehouse: Warehouse, feed: DataFrame, routes_dir: str | None = None
) -> dict[str, dict[str, int]]:
    """Process new rows from the ``feed`` stream through all layers; return the row counts written to silver and gold.

    ``routes_dir`` contains the route list as CSV. If it is omitted, the existing route list is kept.
    """
    landing_dir = f"{warehouse.root}/streamed/landing"
    checkpoint_dir = f"{warehouse.root}/streamed/progress"
    ingest.land_feed(feed, landing_dir, checkpoint_dir).awaitTermination()
    ingest.load_bronze(landing_dir, warehouse.bronze, multiline=True).awaitTermination()
    if routes_dir:
        update_bronze([route_list(routes_dir)], warehouse.bronze)
    return {
        "silver": update_silver(warehouse.bronze, warehouse.silver),
        "gold": update_gold(warehouse.silver, warehouse.gold),
    }
