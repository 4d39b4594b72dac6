"""Route edit processing: current-state upserts, name history and point-in-time reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions.clock import second_of_day, timestamp_to_date
from lanewise.operators.lookup import Lookup
from lanewise.operators.routes import get_unique_route_names
from lanewise.operators.rows import drop_weather, filter_not_null, union_all
from lanewise.operators.summaries import DAILY
from lanewise.operators.timeline import as_of_join, with_lag_lead
from lanewise.schemas import BRONZE_ROUTES, DAILY_SUMMARY, Table
from lanewise.sinks.layer import Layer

LABEL_HISTORY = Table(
    "route_label_history",
    {
        "route_code": "STRING",
        "valid_from": "TIMESTAMP_NTZ",
        "valid_to": "TIMESTAMP_NTZ",
        "route_name": "STRING",
    },
)


def upsert_routes(layer: Layer, edits: DataFrame) -> int:
    """Atomically apply edits to a layer's ``routes`` table and return its new row count.

    The latest edit for each route code either deletes all of its rows or replaces them with a single row,
    including ``edit_id`` if the table declares that column. Rows for other codes are unchanged.
    """
    edit = F.struct("deleted", "edit_id", *BRONZE_ROUTES.columns)
    latest = F.max_by(edit, F.struct("changed_at", "edit_id")).alias("edit")
    updates = Lookup(
        filter_not_null(edits, "route_code")
        .groupBy("route_code")
        .agg(latest)
        .select("edit.*"),
        ["route_code"],
    )
    with layer.load() as load:
        unchanged = updates.join(load.base.read("routes"), "left_anti")
        return load.replace(
            "routes", union_all([unchanged, updates.table.filter(~F.col("deleted"))])
        )


def build_label_history(routes: DataFrame, edits: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of route names, with one row per contiguous validity period.

    ``valid_from`` is inclusive and null for a name from the initial route list; ``valid_to`` is exclusive
    and null for the current name. Deleting a route leaves a gap in its history.
    """
    initial = F.struct(F.lit(False).alias("deleted"), "route_name")
    states = union_all(
        [
            _route_states_from_edits(edits),
            get_unique_route_names(routes).select("route_code", initial.alias("state")),
        ]
    )
    change_date = timestamp_to_date("changed_at")
    lagged = with_lag_lead(
        states, "route_code", "changed_at", change_date, F.col("state")
    )
    changes = lagged.filter(~F.col("state").eqNullSafe(F.col("previous"))).select(
        "route_code", "changed_at", "state"
    )
    periods = with_lag_lead(
        changes, "route_code", "changed_at", change_date, F.struct("changed_at")
    )
    return periods.filter(~F.col("state.deleted")).select(
        "route_code",
        F.col("changed_at").alias("valid_from"),
        F.col("following.changed_at").alias("valid_to"),
        "state.route_name",
    )


def daily_summary_with_historical_names(
    traffic: DataFrame, routes: DataFrame, edits: DataFrame
) -> DataFrame:
    """Build the daily summary using the route name in effect at the time of each reading.

    Readings are pre-aggregated by day, or by second on the few days when their route was edited.
    The name comes from the latest applicable edit that day, falling back to edits on earlier days and
    then to the route list. A null reading time is treated as midnight.
    """
    # Readings have whole-second precision, so round each edit's effective time up to a whole second.
    valid_from = F.col("changed_at") + F.expr("INTERVAL '0.999999' SECOND")
    states = _route_states_from_edits(edits).withColumns(
        {"date": timestamp_to_date(valid_from), "second": second_of_day(valid_from)}
    )
    latest_state = F.max_by("state", "changed_at")
    by_second = states.groupBy("route_code", "date", "second").agg(
        latest_state.alias("same_day")
    )
    by_day = states.groupBy("route_code", "date").agg(latest_state.alias("earlier_day"))

    edited_days = Lookup(
        by_day.select("route_code", "date", F.lit(True).alias("edited")),
        ["route_code", "date"],
    )
    readings = edited_days.join(filter_not_null(drop_weather(traffic), "date"), "left")
    second = F.coalesce(F.when(F.col("edited"), second_of_day()), F.lit(0))
    totals = DAILY.totals(readings, "route_code", "date", second.alias("second"))

    totals = as_of_join(totals, by_second, ["route_code", "date"], "second", "same_day")
    totals = DAILY.regroup(totals, "route_code", "date", "same_day")
    # Key already resolved totals by date, so each route's unresolved group has at most one row per day.
    totals = totals.withColumn(
        "settled_on", F.when(F.col("same_day").isNotNull(), F.col("date"))
    )
    start_of_day_states = by_day.withColumn("date", F.date_add("date", 1))
    totals = as_of_join(
        totals, start_of_day_states, ["route_code", "settled_on"], "date", "earlier_day"
    )

    state = F.coalesce("same_day", "earlier_day")
    route_name = F.when(state.isNotNull(), state["route_name"]).otherwise(
        F.col("route_name")
    )
    resolved = totals.join(
        get_unique_route_names(routes), "route_code", "left"
    ).withColumn("route_name", route_name)
    return DAILY.combine(resolved).select(*DAILY_SUMMARY.columns)


def _route_states_from_edits(edits: DataFrame) -> DataFrame:
    """Return each route's ``state`` struct (deleted, route_name) as of each edit timestamp."""
    state = F.struct(
        "deleted", F.when(~F.col("deleted"), F.col("label_full")).alias("route_name")
    )
    grouped_edits = filter_not_null(edits, "route_code").groupBy(
        "route_code", "changed_at"
    )
    return grouped_edits.agg(F.max_by(state, "edit_id").alias("state"))
