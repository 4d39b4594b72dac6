"""Parallel JDBC reads of the tables in a database schema."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise
from urllib.parse import urlparse

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import TimestampType

from lanewise.functions.clock import instant_to_local
from lanewise.session import is_local, scratch_dir, unique_name

JDBC_SETTINGS = "spark.lanewise.jdbc."
CONNECTIONS = 4
BATCH_SIZE = 5000

DATE_COLUMN = '"date"'

# Concurrent Derby writes are twice as fast with a table lock as with contended row locks.
_EMBEDDED_TABLE_SETUP = (
    "ALTER TABLE {table} LOCKSIZE TABLE",
    "CALL SYSCS_UTIL.SYSCS_SET_DATABASE_PROPERTY('derby.locks.waitTimeout', '-1')",
)


@dataclass(frozen=True)
class Database:
    """Access to the tables of one ``schema`` at a JDBC ``url``.

    ``properties``, such as ``user``, ``password`` and the JDBC ``driver`` class, are passed to the
    connection unchanged. ``connections`` limits the concurrent connections per table read or write, and
    ``batch_size`` sets the number of rows per round trip. ``table_setup`` holds SQL statements, such as
    grants, to run on every new ``{table}`` before it is loaded.
    """

    spark: SparkSession
    url: str = field(repr=False)
    schema: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = CONNECTIONS
    batch_size: int = BATCH_SIZE
    table_setup: Sequence[str] = ()

    @classmethod
    def configured(cls, spark: SparkSession, schema: str) -> Database:
        """The database at ``spark.lanewise.jdbc.url``; other settings with that prefix are its properties."""
        properties = {
            key.removeprefix(JDBC_SETTINGS): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(JDBC_SETTINGS)
        }
        if "url" not in properties:
            raise RuntimeError(
                f"set {JDBC_SETTINGS}url to a database that all executors can reach"
            )
        return cls(spark, properties.pop("url"), schema, properties)

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> Database:
        """Return a new scratch schema in the configured database.

        A local session without a JDBC URL falls back to an embedded Derby database, which no other
        process can open.
        """
        if not is_local(spark) or spark.conf.get(f"{JDBC_SETTINGS}url", None):
            return cls.configured(spark, unique_name(purpose))
        uri = urlparse(scratch_dir(spark, "database"))
        path = (
            uri.path
            if uri.scheme in ("", "file")
            else os.path.join(tempfile.mkdtemp(), "database")
        )
        return cls(
            spark,
            f"jdbc:derby:{path};create=true",
            purpose,
            table_setup=_EMBEDDED_TABLE_SETUP,
        )

    @property
    def is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    @property
    def jdbc_zone(self) -> str:
        """The JVM's default time zone, which JDBC uses to convert local timestamps to instants."""
        return self.spark._jvm.java.time.ZoneId.systemDefault().getId()

    def full_name(self, name: str) -> str:
        return f"{self.schema}.{name}"

    def options(self, name: str) -> dict[str, str]:
        """Return the Spark JDBC options for reading or writing a table."""
        return {**self.properties, "url": self.url, "dbtable": self.full_name(name)}

    def read(
        self, name: str, bounds: tuple[dt.date, dt.date] | None = None
    ) -> DataFrame:
        """Read a full table, using the column names and types reported by the database.

        A table with a ``date`` column is partitioned into date ranges, one per connection. The ranges have
        roughly equal row counts or, if ``bounds`` is given, split that interval evenly. Rows outside the
        bounds and rows with a null date are included.
        """
        df = self._divided(name, bounds)
        timestamp_columns = (
            column.name
            for column in df.schema
            if isinstance(column.dataType, TimestampType)
        )
        return df.withColumns(
            {
                column: instant_to_local(column, self.jdbc_zone)
                for column in timestamp_columns
            }
        )

    def count(self, name: str) -> int:
        return int(
            self._ask(name, "SELECT COUNT(*) AS row_count FROM {table}").first()[0]
        )

    def count_by_day(self, name: str) -> dict[dt.date | None, int]:
        counts = self._ask(
            name,
            f"SELECT {DATE_COLUMN}, COUNT(*) AS row_count FROM {{table}} GROUP BY {DATE_COLUMN}",
        )
        return {day: int(count) for day, count in counts.collect()}

    def _divided(self, name: str, bounds: tuple[dt.date, dt.date] | None) -> DataFrame:
        if bounds:
            partition_options = {
                "partitionColumn": "date",
                "lowerBound": str(bounds[0]),
                "upperBound": str(bounds[1]),
            }
            return (
                self._reader(name)
                .options(**partition_options, numPartitions=self.connections)
                .load()
            )
        unpartitioned_df = self._reader(name).load()
        boundaries = (
            self._even_cuts(name) if ("date", "date") in unpartitioned_df.dtypes else []
        )
        if not boundaries:
            return unpartitioned_df
        predicates = [
            f"{DATE_COLUMN} < '{boundaries[0]}' OR {DATE_COLUMN} IS NULL",
            *(
                f"{DATE_COLUMN} >= '{low}' AND {DATE_COLUMN} < '{high}'"
                for low, high in pairwise(boundaries)
            ),
            f"{DATE_COLUMN} >= '{boundaries[-1]}'",
        ]
        return self._reader(name).jdbc(
            self.url, self.full_name(name), predicates=predicates
        )

    def _even_cuts(self, name: str) -> list[dt.date]:
        """Return partition boundary dates that balance row counts across connections.

        Evenly spaced dates would cause skew: one reading from a reset clock extends the range by decades.
        """
        daily_counts = sorted(
            (day, count)
            for day, count in self.count_by_day(name).items()
            if day is not None
        )
        total_rows = sum(count for _, count in daily_counts)
        cumulative_rows = 0
        partition_starts = {}
        for day, count in daily_counts:
            partition_starts.setdefault(
                cumulative_rows * self.connections // total_rows, day
            )
            cumulative_rows += count
        return list(partition_starts.values())[1:]

    def _ask(self, name: str, statement: str) -> DataFrame:
        """Push an aggregate query down to the database to avoid transferring the table's rows."""
        subquery = f"({statement.format(table=self.full_name(name))}) figures"
        return self._reader(name).option("dbtable", subquery).load()

    def _reader(self, name: str) -> DataFrameReader:
        reader = self.spark.read.format("jdbc")
        return reader.options(**self.options(name), fetchsize=self.batch_size)
