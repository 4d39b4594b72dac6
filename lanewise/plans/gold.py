"""Gold layer: daily and hour-of-day summaries of the silver readings, joined with route names."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.folders import Folder
from lanewise.functions.clock import hour_of_day
from lanewise.operators.summaries import DAILY, HOURLY, Summary
from lanewise.schemas import MONTHLY_HOURS
from lanewise.session import (
    checkpoint,
    shared_dir,
    run_concurrently,
    temporary_checkpoints,
)
from lanewise.sinks import Target
from lanewise.sinks.layer import Day, Layer, Load, Snapshot
from lanewise.sinks.stored_summary import upsert_summary
from lanewise.sources import Source

log = logging.getLogger(__name__)

SUMMARIES = {summary.table.name: summary for summary in (DAILY, HOURLY)}

# Marker keys for the last silver loads applied to the summaries: one for readings, one for the route list.
READINGS_MARKER = "silver"
_ROUTES_MARKER = "silver_routes"


def build_gold(
    source: Source, target: Target, *, read_once: bool = False
) -> dict[str, int]:
    """Atomically replace both summaries and return their row counts.

    Each summary runs its own scan of the columns it needs. Pass ``read_once`` when reads are expensive,
    such as from a database.
    """
    traffic = source.read("traffic")
    routes = source.read("routes")
    if not read_once:
        return _publish_summaries(traffic, routes, target)
    spark = traffic.sparkSession
    with temporary_checkpoints(Folder(spark, shared_dir(spark))):
        return _publish_summaries(checkpoint(traffic), checkpoint(routes), target)


def _publish_summaries(
    traffic: DataFrame, routes: DataFrame, target: Target
) -> dict[str, int]:
    counts = target.publish(
        {name: summary.of(traffic, routes) for name, summary in SUMMARIES.items()}
    )
    log.info("gold rows: %s", counts)
    return counts


def update_gold(
    silver: Layer, gold: Layer, *, expect_corrections: bool = False
) -> dict[str, int]:
    """Incrementally update gold from silver and return the number of rows written per table.

    - New readings are aggregated separately and upserted into the stored summaries.
    - A changed route list updates the route names in the stored summaries.
    - A correction can invalidate any min or max, so the affected days are recomputed (months for the hourly summary).

    With ``expect_corrections``, the initial load persists monthly totals and rolls them up into the hourly summary.
    Otherwise the first correction needs a full scan of silver to build them.
    """
    latest = silver.latest()
    renamed_counts = _sync_route_names(gold, latest)
    with temporary_checkpoints(gold.root / "_work"), gold.load() as load:
        previous = silver.snapshot(load.marks.get(READINGS_MARKER, 0))
        load.marks |= {READINGS_MARKER: latest.load_no, _ROUTES_MARKER: latest.load_no}
        updated_counts = run_concurrently(
            gold.spark,
            lambda key: _sync_summary(
                load, SUMMARIES[key], previous, latest, expect_corrections
            ),
            SUMMARIES,
        )
    return {
        name: count + renamed_counts.get(name, 0)
        for name, count in updated_counts.items()
    }


def _sync_route_names(gold: Layer, latest: Snapshot) -> dict[str, int]:
    """Republish both summaries with the new route names if silver's route list has changed."""
    with gold.load() as load:
        previous = latest.layer.snapshot(load.marks.get(_ROUTES_MARKER, 0))
        if not previous.load_no or not latest.days_changed_since(previous, "routes"):
            return {}
        old_routes = previous.read("routes")
        new_routes = latest.read("routes")

        def rename_routes(name: str) -> int:
            return load.replace(
                name,
                SUMMARIES[name].renamed(
                    load.base.read_stored(name), old_routes, new_routes
                ),
            )

        load.marks[_ROUTES_MARKER] = latest.load_no
        return run_concurrently(gold.spark, rename_routes, SUMMARIES)


def _sync_summary(
    load: Load,
    summary: Summary,
    previous: Snapshot,
    latest: Snapshot,
    expect_corrections: bool,
) -> int:
    """Update one summary with the changes to silver's readings between two snapshots."""
    name = summary.table.name
    routes = latest.read("routes")
    if not previous.load_no:
        if summary is HOURLY and expect_corrections:
            return load.replace(
                name, _roll_up_monthly_totals(load.layer, latest, routes)
            )
        return load.replace(name, summary.of(latest.read("traffic"), routes))
    changed_days = latest.days_changed_since(previous, "traffic")
    if not changed_days:
        return 0
    if appended := latest.appended_since(previous, "traffic"):
        return upsert_summary(
            load,
            summary,
            summary.of(latest.layer.read_parts("traffic", appended), routes),
        )
    if summary is DAILY:
        return load.replace_days(
            name,
            changed_days,
            DAILY.of(latest.read_stored("traffic", changed_days), routes),
        )
    return load.replace(name, _roll_up_monthly_totals(load.layer, latest, routes))


def _roll_up_monthly_totals(
    gold: Layer, latest: Snapshot, routes: DataFrame
) -> DataFrame:
    """Build the hourly summary for all of silver by rolling up its monthly totals."""
    return HOURLY.named(
        HOURLY.regroup(_refresh_monthly_totals(gold, latest), *HOURLY.unnamed_keys),
        routes,
    )


def _refresh_monthly_totals(gold: Layer, latest: Snapshot) -> DataFrame:
    """Refresh and return silver's totals per month, route and hour.

    The totals are stored alongside gold, and only changed months are recomputed.
    """
    totals_layer = Layer(
        gold.spark, (gold.root / "partial_totals").path, [MONTHLY_HOURS]
    )
    with totals_layer.load() as load:
        previous = latest.layer.snapshot(load.marks.get(READINGS_MARKER, 0))
        changed_months = set(
            map(_month_start, latest.days_changed_since(previous, "traffic"))
        )
        days = {
            day
            for day in latest.days_of("traffic")
            if _month_start(day) in changed_months
        }
        keys = F.trunc("date", "month").alias("date"), "route_code", hour_of_day()
        totals = HOURLY.totals(latest.read_stored("traffic", days), *keys)
        load.replace_days(MONTHLY_HOURS.name, changed_months, totals, rebalance=False)
        load.marks[READINGS_MARKER] = latest.load_no
    return totals_layer.latest().read_stored(MONTHLY_HOURS.name)


def _month_start(day: Day) -> Day:
    """Return the first day of the month containing ``day``."""
    return day and f"{day[:-2]}01"
