"""Reference SQL definitions for the built-in queries.

Each package stores them in its ``sql`` folder, one file per query function, in DuckDB's dialect. They
read the input tables and the shared views in ``lanewise/sql``. They are written for clarity rather than
scale, and the tests validate each query's output against its reference SQL.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

# In dependency order: each view may reference earlier ones.
_SHARED_VIEWS = (
    "dated_feed",
    "typed_feed",
    "landed_records",
    "typed_landed",
    "download_records",
    "scanned_downloads",
    "route_details",
)


def get_sql_definition(query: Callable) -> str | None:
    """Return a query's reference SQL, or None if it has no fixed expected result (e.g. model output)."""
    path = (
        files(inspect.getmodule(query).__package__ or __package__)
        / "sql"
        / f"{query.__name__}.sql"
    )
    if not path.is_file():
        return None
    statement = path.read_text(encoding="utf-8")
    for view in reversed(_SHARED_VIEWS):
        if re.search(rf"\b{view}\b", statement):
            definition = (files(__package__) / "sql" / f"{view}.sql").read_text(
                encoding="utf-8"
            )
            statement = (
                f"WITH {view} AS (\n{definition})\nSELECT * FROM (\n{statement})\n"
            )
    return statement
