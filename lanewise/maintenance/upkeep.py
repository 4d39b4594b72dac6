"""Maintenance jobs for a live warehouse. Each updates one layer and propagates the change to gold.

Each job returns the row counts written per layer and table, and can be rerun to recover from a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from lanewise.functions.parsing import extract_date_text
from lanewise.maintenance.compaction import compact
from lanewise.maintenance.readings import dedupe_observations, upsert_observations
from lanewise.maintenance.route_edits import upsert_routes
from lanewise.plans.gold import READINGS_MARKER, update_gold
from lanewise.plans.silver import BRONZE_MARKER, update_silver
from lanewise.plans.warehouse import Warehouse

Report = dict[str, dict[str, int]]


def apply_corrections(
    warehouse: Warehouse,
    feed: DataFrame,
    batch_id: str | None = None,
    *,
    new_days: bool = False,
) -> Report:
    """Upsert late-arriving and corrected feed rows into existing silver date partitions.

    Rows for other days are left to the nightly run, which would otherwise duplicate them. If the warehouse
    has no nightly run, set ``new_days`` to include them. A feed with a ``batch_id`` is applied only once.
    """
    days = warehouse.silver.published().days_of("traffic") - {None}
    row_count = upsert_observations(
        warehouse.silver,
        feed if new_days else feed.filter(extract_date_text().isin(days)),
        batch_id,
    )
    return {
        "silver": {"traffic": row_count},
        "gold": update_gold(warehouse.silver, warehouse.gold),
    }


def apply_route_edits(warehouse: Warehouse, edits: DataFrame) -> Report:
    """Apply edits to the routes table. They remain in effect until a changed routes CSV is loaded."""
    return {
        "bronze": {"routes": upsert_routes(warehouse.bronze, edits)},
        "silver": update_silver(warehouse.bronze, warehouse.silver),
        "gold": update_gold(warehouse.silver, warehouse.gold),
    }


def deduplicate_silver(warehouse: Warehouse) -> Report:
    """Deduplicate the silver readings. The report's silver entry is the number of rows removed."""
    removed_count = dedupe_observations(warehouse.silver)
    return {
        "silver": {"removed": removed_count},
        "gold": update_gold(warehouse.silver, warehouse.gold),
    }


def tidy(warehouse: Warehouse, layer_name: str) -> dict:
    """Compact a layer and list its superseded directories, excluding any not yet consumed downstream."""
    layer = warehouse.layers[layer_name]
    rewritten_counts = {table: compact(layer, table) for table in layer.tables}
    consumed_versions = {
        "bronze": warehouse.silver.latest().marks.get(BRONZE_MARKER),
        "silver": warehouse.gold.latest().marks.get(READINGS_MARKER),
    }
    return {
        "rewritten_rows": rewritten_counts,
        "superseded": layer.superseded(up_to=consumed_versions.get(layer_name)),
    }
