"""CLI command handlers. Each handler's docstring is its help text, and its return value is printed."""

from __future__ import annotations

import logging
from argparse import Namespace
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession

from lanewise.data_folder import DataFolder
from lanewise.errors import EmptyBatchError, FeedRefusedError
from lanewise.maintenance import upkeep
from lanewise.operators.rows import preview
from lanewise.plans import audit, bronze, gold, landing, nightly, silver
from lanewise.plans.database_loads import DatabaseWarehouse
from lanewise.plans.warehouse import LAYER_TABLES, Warehouse
from lanewise.registry import all_queries, parse_query_options
from lanewise.sinks.jdbc import BulkCopy, DatabaseLayer
from lanewise.sinks.layer import Layer
from lanewise.sources import Source, feeds
from lanewise.sources.jdbc import Database
from lanewise.streaming import jobs
from lanewise.streaming.catch_up import catch_up
from lanewise.streaming.delivery import AVAILABLE_NOW

log = logging.getLogger(__name__)


def land(args: Namespace) -> dict:
    """Ingest the day before the run date into the landing zone (idempotent)."""
    return asdict(
        landing.land_daily_batch(
            _get_downloads(args), _warehouse(args).landing, args.run_date
        )
    )


def backfill(args: Namespace) -> DataFrame:
    """Backfill the landing zone with the missing days in a date range."""
    report = landing.backfill(
        feeds.feed_rows(_get_downloads(args)),
        _warehouse(args).landing,
        args.first,
        args.last,
    )
    return report.orderBy("batch_date")


def load_bronze(args: Namespace) -> dict[str, int]:
    """Overwrite the bronze tables with typed data from the route list and all landed days."""
    sources = bronze.csv_sources(_warehouse(args).landing, args.routes)
    if args.database:
        return _get_layer(args, "bronze").publish(
            bronze.ingest(_get_spark_session(args), sources, strict=args.strict)
        )
    return bronze.load_bronze(sources, _warehouse(args).bronze, strict=args.strict)


def build_silver(args: Namespace) -> dict[str, int]:
    """Rebuild both silver tables from bronze."""
    return silver.build_silver(_get_source(args, "bronze"), _get_layer(args, "silver"))


def build_gold(args: Namespace) -> dict[str, int]:
    """Rebuild both gold summary tables from silver."""
    return gold.build_gold(
        _get_source(args, "silver"), _get_layer(args, "gold"), read_once=args.database
    )


def run_nightly(args: Namespace) -> dict:
    """Ingest the day before the run date and incrementally load all new data through to gold (idempotent)."""
    warehouse = _warehouse(args)
    batch_date = landing.batch_day(args.run_date)
    feed = feeds.feed_rows(_get_downloads(args), batch_date)
    report = asdict(
        nightly.run(
            warehouse,
            feed,
            args.routes,
            through="bronze" if args.database else "gold",
            day=batch_date,
        )
    )
    if args.database:
        db_warehouse = DatabaseWarehouse(
            _get_layer(args, "silver"), _get_layer(args, "gold")
        )
        report["database"] = db_warehouse.add_new_days(warehouse.bronze.latest())
    if not warehouse.landing.folder(batch_date.isoformat()).holds_data():
        raise EmptyBatchError(
            f"the layers are up to date, but the feeds have no rows for {batch_date}"
        )
    return report


def catch_up_with_feed(args: Namespace) -> dict:
    """Load a data folder's new traffic_feed files, including late rows, through to gold (alternative to nightly)."""
    return catch_up(
        _warehouse(args), _get_data_folder(args).stream("traffic_feed"), args.routes
    )


def import_history(args: Namespace) -> DataFrame:
    """Bootstrap a warehouse from a data folder's typed traffic and routes tables."""
    warehouse = _warehouse(args)
    nightly.import_history(warehouse, _get_data_folder(args))
    return audit.audit_layers(warehouse.layers)


def correct(args: Namespace) -> upkeep.Report:
    """Merge late-arriving and corrected rows from a data folder's traffic_feed into silver and gold."""
    return upkeep.apply_corrections(
        _warehouse(args), _get_data_folder(args).feed, args.batch
    )


def edit_routes(args: Namespace) -> upkeep.Report:
    """Apply a data folder's route_edits to the route list and update route names in the summary tables."""
    return upkeep.apply_route_edits(
        _warehouse(args), _get_data_folder(args).route_edits
    )


def dedupe(args: Namespace) -> upkeep.Report:
    """Deduplicate silver readings and update the summary tables."""
    return upkeep.deduplicate_silver(_warehouse(args))


def tidy(args: Namespace) -> dict:
    """Compact a layer's date partitions written by multiple loads, and list obsolete folders."""
    return upkeep.tidy(_warehouse(args), args.layer)


def audit_layers(args: Namespace) -> DataFrame:
    """Reconcile row counts across the six tables and show where readings were duplicated or dropped."""
    return audit.audit_layers({name: _get_source(args, name) for name in LAYER_TABLES})


def preview_table(args: Namespace) -> DataFrame:
    """Show a table's schema, ten sample rows and row count."""
    layer, table_name = args.table.split(".")
    df = _get_source(args, layer).read(table_name)
    df.printSchema()
    return preview(df)


def stream(args: Namespace) -> dict[str, int]:
    """Stream new files from a data folder into a table, resuming from the last checkpoint."""
    job = jobs.JOBS_BY_TABLE[args.table]
    data_folder = _get_data_folder(args)
    sink = Layer(data_folder.spark, args.store, [job.table])
    job.start(
        data_folder,
        sink,
        {"processingTime": args.every} if args.every else AVAILABLE_NOW,
    ).awaitTermination()
    return {args.table: sink.read(args.table).count()}


def list_queries(args: Namespace) -> dict[str, str]:
    """List the built-in queries."""
    return {name: query.__doc__ for name, query in all_queries().items()}


def run_query(args: Namespace) -> DataFrame | dict[str, str]:
    """Run a built-in query against a data folder or a warehouse."""
    query = all_queries()[args.name]
    options = parse_query_options(query, dict(args.set))
    result = query(_get_spark_session(args), args.data_dir, **options)
    if not args.output:
        return result
    result.write.parquet(args.output)
    return {"output": args.output}


def _get_spark_session(args: Namespace) -> SparkSession:
    defaults = {
        "spark.ui.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    return (
        SparkSession.builder.appName("lanewise")
        .config(map=defaults | dict(args.conf))
        .getOrCreate()
    )


def _get_data_folder(args: Namespace) -> DataFolder:
    return DataFolder(_get_spark_session(args), args.data_dir)


def _warehouse(args: Namespace) -> Warehouse:
    return Warehouse(
        _get_spark_session(args),
        args.warehouse,
        landing=args.landing,
        schema_prefix=args.schema_prefix,
        enforce_lengths=not args.any_length,
    )


def _get_layer(args: Namespace, name: str) -> Layer | DatabaseLayer:
    layer = _warehouse(args).layers[name]
    if not args.database:
        return layer
    database = replace(
        Database.configured(_get_spark_session(args), args.schema_prefix + name),
        connections=args.connections,
        batch_size=args.batch_size,
        table_setup=args.table_setup,
    )
    bulk_copy = (
        BulkCopy(f"{args.warehouse}/staging", args.copy_statement)
        if args.copy_statement
        else None
    )
    return DatabaseLayer(database, layer.tables.values(), bulk_copy)


def _get_source(args: Namespace, name: str) -> Source:
    layer = _get_layer(args, name)
    return layer if args.database else layer.published()


def _get_downloads(args: Namespace) -> DataFrame:
    downloads = feeds.fetch_feeds(_get_spark_session(args), args.feed, args.timeout)
    try:
        feeds.require_accepted(downloads)
    except FeedRefusedError as error:
        if not args.skip_refused:
            raise
        log.warning("%s", error)
    return downloads
