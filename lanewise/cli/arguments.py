"""CLI subcommand and argument definitions."""

from __future__ import annotations

import datetime as dt
from argparse import ArgumentParser
from collections.abc import Callable

from lanewise.cli import commands
from lanewise.plans.warehouse import LAYER_TABLES
from lanewise.registry import all_queries
from lanewise.sources.feeds import TIMEOUT_SECONDS
from lanewise.sources.jdbc import BATCH_SIZE, CONNECTIONS
from lanewise.streaming import jobs


def build_parser(description: str) -> ArgumentParser:
    parser = ArgumentParser(prog="lanewise", description=description)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable, *argument_adders: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        _add_key_value_argument(subparser, "--conf", "a Spark setting")
        for add_arguments in argument_adders:
            add_arguments(subparser)
        return subparser

    add_command(
        "nightly",
        commands.run_nightly,
        _warehouse,
        _add_feed_arguments,
        _add_run_date_argument,
        _add_routes_argument,
        _add_database_arguments,
    )
    add_command(
        "catch-up",
        commands.catch_up_with_feed,
        _warehouse,
        _add_data_dir_argument,
        _add_routes_argument,
    )
    add_command(
        "land", commands.land, _warehouse, _add_feed_arguments, _add_run_date_argument
    )
    backfill = add_command(
        "backfill", commands.backfill, _warehouse, _add_feed_arguments
    )
    for bound in ("first", "last"):
        backfill.add_argument(
            bound, type=dt.date.fromisoformat, help=f"the {bound} day, as YYYY-MM-DD"
        )
    bronze = add_command(
        "bronze", commands.load_bronze, _warehouse, _add_database_arguments
    )
    bronze.add_argument(
        "--routes", required=True, help="the folder of the route list as CSV"
    )
    bronze.add_argument(
        "--strict", action="store_true", help="fail on an unreadable date or time"
    )
    add_command("silver", commands.build_silver, _warehouse, _add_database_arguments)
    add_command("gold", commands.build_gold, _warehouse, _add_database_arguments)

    add_command("import", commands.import_history, _warehouse, _add_data_dir_argument)
    correct = add_command(
        "correct", commands.correct, _warehouse, _add_data_dir_argument
    )
    correct.add_argument(
        "--batch",
        metavar="NAME",
        help="corrections under a name that was merged before are ignored",
    )
    add_command("edit-routes", commands.edit_routes, _warehouse, _add_data_dir_argument)
    add_command("dedupe", commands.dedupe, _warehouse)
    add_command("tidy", commands.tidy, _warehouse).add_argument(
        "layer", choices=LAYER_TABLES
    )
    add_command("audit", commands.audit_layers, _warehouse, _add_database_arguments)
    preview = add_command(
        "preview", commands.preview_table, _warehouse, _add_database_arguments
    )
    qualified_names = [
        f"{layer}.{table.name}"
        for layer, tables in LAYER_TABLES.items()
        for table in tables
    ]
    preview.add_argument("table", choices=qualified_names)

    stream = add_command("stream", commands.stream)
    stream.add_argument("table", choices=jobs.JOBS_BY_TABLE)
    _add_data_dir_argument(stream)
    stream.add_argument(
        "store", help="the folder of the table and of the stream's progress"
    )
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '1 minute'; without it, stop when up to date",
    )

    add_command("queries", commands.list_queries)
    query = add_command("query", commands.run_query)
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="see the command 'queries'"
    )
    _add_data_dir_argument(query)
    query.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it some rows are shown",
    )
    _add_key_value_argument(
        query, "--set", "an option of the query, such as first_day=2025-03-01"
    )
    return parser


def _add_key_value_argument(command: ArgumentParser, flag: str, help_text: str) -> None:
    def assignment(text: str) -> tuple[str, str]:
        name, value = text.split("=", 1)
        return name, value

    command.add_argument(
        flag,
        action="append",
        default=[],
        type=assignment,
        metavar="NAME=VALUE",
        help=help_text,
    )


def _warehouse(command: ArgumentParser) -> None:
    command.add_argument(
        "warehouse", help="the folder of the landing zone and the layers"
    )
    command.add_argument(
        "--landing",
        metavar="FOLDER",
        help="a landing zone that lies outside the warehouse",
    )
    command.add_argument(
        "--schema-prefix",
        default="",
        help="put before the schema names bronze, silver and gold",
    )
    command.add_argument(
        "--any-length",
        action="store_true",
        help="take text that exceeds its column's limit",
    )


def _add_data_dir_argument(command: ArgumentParser) -> None:
    command.add_argument(
        "data_dir",
        help="the folder that holds traffic.parquet, routes.parquet and the others",
    )


def _add_run_date_argument(command: ArgumentParser) -> None:
    command.add_argument(
        "--run-date",
        type=dt.date.fromisoformat,
        default=dt.date.today(),
        help="default: today",
    )


def _add_routes_argument(command: ArgumentParser) -> None:
    command.add_argument(
        "--routes",
        help="the folder of the route list as CSV; without it the stored list is kept",
    )


def _add_feed_arguments(command: ArgumentParser) -> None:
    group = command.add_argument_group("feeds")
    group.add_argument(
        "--feed",
        action="append",
        required=True,
        metavar="URL",
        help="a collector's CSV feed",
    )
    group.add_argument(
        "--timeout",
        type=float,
        default=TIMEOUT_SECONDS,
        help="seconds to wait for a feed",
    )
    group.add_argument(
        "--skip-refused",
        action="store_true",
        help="go on without feeds that send errors or HTML",
    )


def _add_database_arguments(command: ArgumentParser) -> None:
    group = command.add_argument_group("layers in an SQL database")
    group.add_argument(
        "--database",
        action="store_true",
        help="keep the layers at spark.lanewise.jdbc.url",
    )
    group.add_argument(
        "--connections",
        type=int,
        default=CONNECTIONS,
        help="readers or writers per table",
    )
    group.add_argument(
        "--batch-size", type=int, default=BATCH_SIZE, help="rows per insert or fetch"
    )
    group.add_argument(
        "--table-setup",
        action="append",
        default=[],
        metavar="SQL",
        help="run on each new {table}",
    )
    group.add_argument(
        "--copy-statement",
        metavar="SQL",
        help="fills {table} from the Parquet files in WAREHOUSE/staging/{folder}",
    )
