"""Discovery of built-in queries: the functions taking (spark, data_dir) in each package's ``queries`` module."""

from __future__ import annotations

import datetime as dt
import importlib
import inspect
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "plans",
    "operators",
    "functions",
    "sources",
    "sinks",
    "maintenance",
    "quality",
    "analytics",
    "models",
    "streaming",
)

# Parsers for option strings, keyed by the type of the parameter's default value.
_OPTION_PARSERS = {dt.date: dt.date.fromisoformat, int: int, type(None): str}


def all_queries() -> dict[str, Query]:
    """Return every public function defined in a ``queries`` module, keyed by name."""
    queries = {}
    for package in PACKAGES:
        module = importlib.import_module(f"{__package__}.{package}.queries")
        for name, function in vars(module).items():
            if (
                inspect.isfunction(function)
                and function.__module__ == module.__name__
                and not name.startswith("_")
            ):
                queries[name] = function
    return queries


def parse_query_options(
    query: Query, raw_options: Mapping[str, str]
) -> dict[str, object]:
    """Parse option strings into typed values for a query's optional parameters, such as its run date."""
    _spark, _data_dir, *optional_params = inspect.signature(query).parameters.values()
    parsers = {
        parameter.name: _OPTION_PARSERS[type(parameter.default)]
        for parameter in optional_params
    }
    if unknown := sorted(raw_options.keys() - parsers.keys()):
        raise ValueError(
            f"{query.__name__} has no option {unknown[0]}; it has {', '.join(parsers) or 'none'}"
        )
    return {name: parsers[name](value) for name, value in raw_options.items()}
