"""Access to the folder of input tables used by the built-in queries."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from lanewise.errors import MissingTableError
from lanewise.folders import Folder
from lanewise.plans.warehouse import Warehouse
from lanewise.schemas import (
    BRONZE_ROUTES,
    BRONZE_TRAFFIC,
    FEED_DOWNLOADS,
    KNOWN_INCIDENTS,
    LANDED_LINES,
    ROUTE_EDITS,
    TRAFFIC_FEED,
)
from lanewise.sinks.layer import Snapshot
from lanewise.sources.file_streams import BYTES_PER_BATCH, file_stream

_TABLES = (
    BRONZE_TRAFFIC,
    BRONZE_ROUTES,
    ROUTE_EDITS,
    TRAFFIC_FEED,
    LANDED_LINES,
    FEED_DOWNLOADS,
    KNOWN_INCIDENTS,
)
INPUT_TABLES = {table.name: table for table in _TABLES}


@dataclass(frozen=True)
class DataFolder:
    """Reads tables stored as ``NAME.parquet`` (a single file or a folder) using their declared schemas.

    The path can also be a warehouse root, in which case ``traffic`` and ``routes`` come from the
    bronze tables and ``landed_lines`` comes from the landing zone files.
    """

    spark: SparkSession
    path: str

    def read(self, name: str) -> DataFrame:
        table = INPUT_TABLES[name]
        parquet = Folder(self.spark, f"{self.path}/{name}.parquet")
        if parquet.exists():
            return (
                self.spark.read.schema(table.schema)
                .parquet(parquet.path)
                .select(*table.columns)
            )
        if table is LANDED_LINES and self._warehouse.landing.root.exists():
            return self._warehouse.landing.lines()
        if name in self._bronze.parts:
            return self._bronze.read(name)
        raise MissingTableError(f"{self.path} holds no table {name}")

    def stream(self, name: str, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
        """Read the table's existing and newly arriving files as a stream."""
        reader = file_stream(self.spark, INPUT_TABLES[name], bytes_per_batch)
        # File streams accept a folder or a glob but not a single file; the braces make the path a glob.
        return reader.parquet(f"{self.path}/{{{name}.parquet}}")

    @property
    def traffic(self) -> DataFrame:
        """Historical traffic readings with typed columns."""
        return self.read("traffic")

    @property
    def routes(self) -> DataFrame:
        """The supplied route list."""
        return self.read("routes")

    @property
    def route_edits(self) -> DataFrame:
        """Change records for the route list."""
        return self.read("route_edits")

    @property
    def feed(self) -> DataFrame:
        """The collectors' combined feed, split into fields but untyped."""
        return self.read("traffic_feed")

    @property
    def landed_lines(self) -> DataFrame:
        """The landed CSV files, one row per line."""
        return self.read("landed_lines")

    @property
    def downloads(self) -> DataFrame:
        """The collectors' HTTP responses."""
        return self.read("feed_downloads")

    @property
    def known_incidents(self) -> DataFrame:
        """The control room's log of reported incidents."""
        return self.read("known_incidents")

    @property
    def _warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.path, schema_prefix=None)

    @cached_property
    def _bronze(self) -> Snapshot:
        """The latest bronze snapshot, cached so that readings and routes come from the same load."""
        return self._warehouse.bronze.latest()
