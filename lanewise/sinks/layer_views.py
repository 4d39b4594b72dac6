"""Spark catalog views that expose a layer's tables to SQL consumers."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from lanewise.schemas import Table
from lanewise.sinks.catalog import (
    ensure_namespace,
    ensure_table,
    identifier,
    sql_literal,
)

LOAD_RECORDS = Table(
    "loads",
    {"load_no": "INT", "parts": "MAP<STRING, ARRAY<STRUCT<load_no: INT, day: DATE>>>"},
)

# A table's partitions as (load_no, day) pairs.
Folders = Collection[tuple[int, str | None]]


@dataclass(frozen=True)
class LayerViews:
    """Manages two catalog objects per table: a typed table ``NAME_loads`` over all loads, and a view ``NAME``.

    Each view selects the partitions listed in the latest commit record, so a commit updates all views at once.
    """

    spark: SparkSession
    namespace: str
    location: str

    def register(self, tables: Iterable[tuple[Table, Folders, Folders]]) -> None:
        """Create any missing catalog objects for each (table, partitions, already registered partitions) tuple."""
        ensure_namespace(self.spark, self.namespace, self.location)
        ensure_table(
            self.spark,
            self.namespace,
            LOAD_RECORDS,
            self._folder(LOAD_RECORDS),
            file_format="json",
        )
        for table, parts, registered_parts in tables:
            if registered_parts and self.spark.catalog.tableExists(
                identifier(self.namespace, table.name)
            ):
                self._add_partitions(table, set(parts) - set(registered_parts))
            else:
                self._ensure_view(table, self._ensure_all_loads(table, parts))

    def forget(self, table: Table, parts: Folders) -> None:
        """Drop superseded partitions from the catalog. The table is external, so their files are retained."""
        if parts:
            specs = ", ".join(_partition_specs(table, parts))
            self.spark.sql(
                f"ALTER TABLE {self._all_loads(table)} DROP IF EXISTS {specs}"
            )

    def refresh(self) -> None:
        """Refresh cached metadata so that this session sees new commit records."""
        self.spark.catalog.refreshTable(identifier(self.namespace, LOAD_RECORDS.name))

    def _ensure_all_loads(self, table: Table, parts: Folders) -> str:
        backing_table = table.named(f"{table.name}_loads").with_columns(load_no="INT")
        keys = ["load_no", *table.partition_columns]
        name = ensure_table(
            self.spark,
            self.namespace,
            backing_table,
            self._folder(table),
            partitioned_by=keys,
        )
        self._add_partitions(table, parts)
        return name

    def _add_partitions(self, table: Table, parts: Folders) -> None:
        if parts:
            specs = " ".join(_partition_specs(table, parts))
            self.spark.sql(
                f"ALTER TABLE {self._all_loads(table)} ADD IF NOT EXISTS {specs}"
            )

    def _all_loads(self, table: Table) -> str:
        return identifier(self.namespace, f"{table.name}_loads")

    def _ensure_view(self, table: Table, backing_table_name: str) -> None:
        # Dynamic partition pruning skips superseded loads only if the other side of the join has a filter.
        self.spark.sql(f"""
            CREATE VIEW IF NOT EXISTS {identifier(self.namespace, table.name)} AS
            SELECT {", ".join(map(identifier, table.columns))}
            FROM {backing_table_name} AS loaded
            LEFT SEMI JOIN (
                SELECT inline(max_by(parts[{sql_literal(table.name)}], load_no))
                FROM {identifier(self.namespace, LOAD_RECORDS.name)}
                WHERE load_no > 0
            ) AS in_force
            ON loaded.load_no = in_force.load_no {"AND loaded.date <=> in_force.day" if table.by_day else ""}
        """)

    def _folder(self, table: Table) -> str:
        return f"{self.location}/{table.name}"


def _partition_specs(table: Table, parts: Folders) -> list[str]:
    template = (
        "PARTITION (load_no = {}, date = {})"
        if table.by_day
        else "PARTITION (load_no = {})"
    )
    return [template.format(load_no, sql_literal(day)) for load_no, day in parts]
