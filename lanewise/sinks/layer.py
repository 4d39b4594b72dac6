"""Atomic commits across multiple Parquet tables.

Parquet has no transactions, so a load never modifies committed files. It stages its rows in separate
folders, validates them, and then writes a small commit record that lists the active folders::

    traffic/load_no=1/date=2024-01-14/...
    traffic/load_no=2/date=2024-01-15/...
    routes/load_no=2/...
    loads/0000000002.json

A failed or interrupted load writes no commit record, and the next load overwrites its staged files.
Concurrent writers to a layer are not supported.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.errors import LoadError, MissingTableError, ConcurrentLoadError
from lanewise.folders import Folder
from lanewise.functions.clock import format_date
from lanewise.operators.rows import conform_to_schema, empty_dataframe, union_all
from lanewise.schemas import Table
from lanewise.session import scratch_dir, run_concurrently
from lanewise.sinks.checks import WriteValidator
from lanewise.sinks.files import count_pushdown_reader, rebalance_by_day, write_parquet
from lanewise.sinks.layer_views import LOAD_RECORDS, LayerViews

log = logging.getLogger(__name__)

# An ISO date string, or None for rows with a null date.
Day = str | None

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Part(NamedTuple):
    """One table partition: the output of a single load, for a single day if the table is date-partitioned."""

    load_no: int
    day: Day = None


Parts = Mapping[str, frozenset[Part]]


def days_of(rows: DataFrame) -> set[Day]:
    """Collect the distinct days in ``rows``. The result size is bounded by the date range, not the row count."""
    return {
        row.day
        for row in rows.select("date")
        .distinct()
        .select(format_date().alias("day"))
        .collect()
    }


class Layer:
    """A group of tables under one root folder that are updated atomically.

    If ``namespace`` is set, the tables are also exposed as views in that Spark catalog schema.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        tables: Iterable[Table],
        namespace: str | None = None,
    ):
        self.spark = spark
        self.root = Folder(spark, path)
        self.tables = {table.name: table for table in tables}
        self.records = self.root / LOAD_RECORDS.name
        self.views = LayerViews(spark, namespace, self.root.path) if namespace else None
        if namespace and any(table.fold for table in self.tables.values()):
            raise ValueError(
                "a table of partial rows cannot be shown as a catalog view"
            )

    @classmethod
    def scratch(cls, spark: SparkSession, *tables: Table) -> Layer:
        """Create an empty layer in the session's shared scratch folder, without string length limits."""
        return cls(
            spark,
            scratch_dir(spark, tables[0].name),
            [table.without_limits() for table in tables],
        )

    def latest(self) -> Snapshot:
        """Return the latest committed snapshot. Use a single snapshot for consistent reads across tables."""
        # Load numbers are contiguous, so an exponential search finds the latest without listing them all.
        load_no, step = 0, 1
        while step:
            if (self.records / _load_record_filename(load_no + step)).exists():
                load_no, step = load_no + step, step * 2
            else:
                step //= 2
        return self.snapshot(load_no)

    def published(self) -> Snapshot:
        """Like :meth:`latest`, but raise if any table has never been loaded instead of treating it as empty."""
        latest = self.latest()
        if missing := sorted(self.tables.keys() - latest.parts.keys()):
            raise MissingTableError(
                f"never loaded in {self.root.path}: {', '.join(missing)}"
            )
        return latest

    def snapshot(self, load_no: int) -> Snapshot:
        """Return the snapshot as of ``load_no``; 0 is the empty layer."""
        if not load_no:
            return Snapshot(self, 0, {}, {})
        record = json.loads(self.records.read_text(_load_record_filename(load_no)))
        parts = {
            name: frozenset(Part(**entry) for entry in entries)
            for name, entries in record["parts"].items()
        }
        return Snapshot(
            self, load_no, parts, record["marks"], record.get("last_compaction", 0)
        )

    def read(self, name: str) -> DataFrame:
        """Read a table from the latest snapshot."""
        return self.latest().read(name)

    def load(self) -> Load:
        """Begin a load. Used as a context manager, it commits on exit unless the block raises."""
        return Load(self.latest())

    def publish(
        self,
        table_dfs: Mapping[str, DataFrame],
        *,
        rebalance: bool = True,
        marks: Mapping[str, int] | None = None,
    ) -> dict[str, int]:
        """Atomically overwrite the given tables and the layer's marks, and return the row count per table."""
        with self.load() as load:
            load.marks = dict(marks or {})
            return run_concurrently(
                self.spark,
                lambda name: load.replace(name, table_dfs[name], rebalance=rebalance),
                table_dfs,
            )

    def register_views(
        self, parts: Parts | None = None, known: Parts | None = None
    ) -> None:
        """Register the tables and their ``parts`` (the active ones by default) in the catalog. Runs on each commit.

        Partitions in ``known`` are skipped if their table is already registered.
        """
        if self.views:
            parts, known = self.latest().parts if parts is None else parts, known or {}
            self.records.create()
            self.views.register(
                (self.tables[name], active, known.get(name, ()))
                for name, active in parts.items()
            )

    def superseded(self, up_to: int | None = None) -> list[str]:
        """Return the paths of partitions that are no longer active, optionally only for loads through ``up_to``.

        They are never deleted here, since a reader may still be using an older snapshot. Leave them to the
        storage lifecycle policy, with enough retention for the longest-running query to finish.
        """
        latest, paths = self.latest(), []
        for name, table in self.tables.items():
            load_nos = (
                int(value) for value in (self.root / name).partition_values("load_no")
            )
            eligible_load_nos = (
                load_no for load_no in load_nos if load_no <= (up_to or latest.load_no)
            )
            stored_parts = (
                part
                for load_no in eligible_load_nos
                for part in self.parts_in(table, load_no)
            )
            paths += (
                self.folder_of(name, part).path
                for part in stored_parts
                if part not in latest.parts_of(name)
            )
        return sorted(paths)

    def parts_in(self, table: Table, load_no: int) -> frozenset[Part]:
        """Return the partitions that a load wrote to a table, whether or not they are active."""
        if not table.by_day:
            return frozenset([Part(load_no)])
        days = (self.root / table.name / f"load_no={load_no}").partition_values("date")
        return frozenset(
            Part(load_no, None if day == _NULL_PARTITION else day) for day in days
        )

    def folder_of(self, name: str, part: Part) -> Folder:
        load_folder = self.root / name / f"load_no={part.load_no}"
        return (
            load_folder / f"date={part.day or _NULL_PARTITION}"
            if self.tables[name].by_day
            else load_folder
        )

    def read_parts(
        self, name: str, parts: Iterable[Part], *, to_count: bool = False
    ) -> DataFrame:
        """Read all stored columns from the given partitions of a table.

        Set ``to_count`` if only the row count is needed. Spark then pushes the count down and sums per-file counts.
        """
        table = self.tables[name]
        paths = sorted(self.folder_of(name, part).path for part in parts)
        if not paths:
            return empty_dataframe(self.spark, table)
        reader = count_pushdown_reader(self.spark) if to_count else self.spark.read
        reader = reader.schema(table.schema).option("basePath", (self.root / name).path)
        return reader.parquet(*paths).select(*table.stored_types)


@dataclass(frozen=True)
class Snapshot:
    """The state of a layer as of one load. ``marks`` maps each ingested input to its version.

    ``last_compaction`` is the most recent load that only rewrote existing rows into new folders.
    """

    layer: Layer
    load_no: int
    parts: Parts
    marks: Mapping[str, int]
    last_compaction: int = 0

    def read(self, name: str) -> DataFrame:
        """Read a table's public columns. The result is empty if the table has never been loaded."""
        return self.read_stored(name).select(*self.layer.tables[name].columns)

    def read_stored(self, name: str, days: set[Day] | None = None) -> DataFrame:
        """Read a table including its internal columns. ``days`` prunes other partitions before file listing."""
        parts = [
            part for part in self.parts_of(name) if days is None or part.day in days
        ]
        df = self.layer.read_parts(name, parts)
        merge_partials = self.layer.tables[name].fold
        return (
            merge_partials(df)
            if merge_partials and len(parts) > len({part.day for part in parts})
            else df
        )

    def parts_of(self, name: str) -> frozenset[Part]:
        return self.parts.get(name, frozenset())

    def days_of(self, name: str) -> set[Day]:
        """Return the days in a table from metadata, without scanning it."""
        return {part.day for part in self.parts_of(name)}

    def appended_since(self, earlier: Snapshot, name: str) -> frozenset[Part] | None:
        """Return the partitions appended since ``earlier``, or None if the table is new or had non-append changes.

        Compaction does not count as a change, so some of the returned partitions may since have been compacted.
        """
        changes = list(self._steps_since(earlier, name))
        if name not in earlier.parts or not all(
            before <= after for before, after in changes
        ):
            return None
        return frozenset(part for before, after in changes for part in after - before)

    def days_changed_since(self, earlier: Snapshot, name: str) -> set[Day]:
        """Return the days of a table that were added, appended to, overwritten or dropped since ``earlier``."""
        if name not in earlier.parts:
            return self.days_of(name)
        return {
            part.day
            for before, after in self._steps_since(earlier, name)
            for part in before ^ after
        }

    def _steps_since(
        self, earlier: Snapshot, name: str
    ) -> Iterator[tuple[frozenset[Part], frozenset[Part]]]:
        """Yield a table's (before, after) partitions for each sequence of loads between compactions."""
        current = self
        while current.last_compaction > earlier.load_no:
            yield self.layer.snapshot(current.last_compaction).parts_of(
                name
            ), current.parts_of(name)
            current = self.layer.snapshot(current.last_compaction - 1)
        yield earlier.parts_of(name), current.parts_of(name)


class Load:
    """A transaction on a layer, invisible to readers until :meth:`commit`. Each table can be written once.

    Write methods return the number of rows written. Pass ``rebalance=False`` if the input is
    already partitioned by day.
    """

    def __init__(self, base: Snapshot):
        self.base = base
        self.layer = base.layer
        self.load_no = base.load_no + 1
        self.parts = dict(base.parts)
        self.marks = dict(base.marks)
        self._last_compaction = base.last_compaction
        self._staged: dict[str, frozenset[Part]] = {}

    def __enter__(self) -> Load:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_value is None:
            self.commit()

    def replace(self, name: str, rows: DataFrame, *, rebalance: bool = True) -> int:
        """Overwrite the entire table with ``rows``."""
        row_count = self._stage(name, rows, rebalance)
        self.parts[name] = self._staged[name]
        return row_count

    def append(self, name: str, rows: DataFrame, *, rebalance: bool = True) -> int:
        """Append ``rows`` to the table."""
        row_count = self._stage(name, rows, rebalance)
        self.parts[name] = self.parts.get(name, frozenset()) | self._staged[name]
        return row_count

    def replace_days(
        self, name: str, days: set[Day], rows: DataFrame, *, rebalance: bool = True
    ) -> int:
        """Overwrite the partitions for ``days`` with ``rows``, leaving other partitions' files untouched."""
        self.drop_days(name, days)
        return self.append(name, rows, rebalance=rebalance)

    def compact_days(self, name: str, days: set[Day]) -> int:
        """Compact ``days``. Incremental consumers skip this load, so it must not include any other changes."""
        self._last_compaction = self.load_no
        return self.replace_days(name, days, self.base.read_stored(name, days))

    def drop_days(self, name: str, days: set[Day]) -> None:
        """Drop the partitions for ``days``. Their files are retained for readers of earlier snapshots."""
        self.parts[name] = frozenset(
            part for part in self.parts.get(name, ()) if part.day not in days
        )

    def read_staged(self, name: str, *, to_count: bool = False) -> DataFrame:
        """Read back the files that this load has staged for a table."""
        return self.layer.read_parts(name, self._staged[name], to_count=to_count)

    def commit(self) -> None:
        """Publish all changes atomically. No commit record is written if nothing changed."""
        if self.parts == self.base.parts and self.marks == self.base.marks:
            return
        self._require_turn()
        self.layer.register_views(self.parts, known=self.base.parts)
        parts = {
            name: [part._asdict() for part in sorted(active, key=str)]
            for name, active in self.parts.items()
        }
        record = {"load_no": self.load_no, "parts": parts, "marks": self.marks}
        record["last_compaction"] = self._last_compaction
        self.layer.records.add_text(
            _load_record_filename(self.load_no), json.dumps(record)
        )
        if self.layer.views:
            self.layer.views.refresh()
            # Keep the previous snapshot's partitions registered, since in-flight queries still need them.
            for name, old_parts in self.layer.snapshot(
                max(self.load_no - 2, 0)
            ).parts.items():
                self.layer.views.forget(
                    self.layer.tables[name], old_parts - self.base.parts_of(name)
                )
        log.info("published load %d of %s", self.load_no, self.layer.root.path)

    def _stage(self, name: str, rows: DataFrame, rebalance: bool) -> int:
        if name in self._staged:
            raise ValueError(f"{name} has already been written in this load")
        self._require_turn()
        table = self.layer.tables[name]
        folder = self.layer.root / name / f"load_no={self.load_no}"
        output_df = conform_to_schema(rows, table)
        validator = WriteValidator(table)
        if rebalance and table.by_day:
            output_df = rebalance_by_day(output_df)
        if table.sorted_by:
            output_df = output_df.sortWithinPartitions(
                *table.partition_columns, table.sorted_by
            )
        write_parquet(validator.watch(output_df), folder.path, *table.partition_columns)
        self._staged[name] = self.layer.parts_in(table, self.load_no)
        return validator.verify(self.read_staged(name, to_count=True).count())

    def _require_turn(self) -> None:
        """Raise if another writer has already committed this load number and therefore owns its folders."""
        if (self.layer.records / _load_record_filename(self.load_no)).exists():
            raise ConcurrentLoadError(
                f"another writer has published load {self.load_no} of {self.layer.root.path}"
            )


def publish_sequentially(
    layer: Layer, loads: Iterable[Mapping[str, DataFrame]]
) -> DataFrame:
    """Publish loads in order, logging and skipping any that raise :class:`LoadError`.

    Returns one row per load and table, with the load status and the row count visible after that load.
    """
    report_dfs = []
    for load_no, table_dfs in enumerate(loads, start=1):
        try:
            layer.publish(table_dfs)
            status = "committed"
        except LoadError as error:
            log.error("load %d was not published: %s", load_no, error)
            status = "failed"
        snapshot = layer.latest()
        for name in layer.tables:
            labels = (
                F.lit(load_no).alias("load_no"),
                F.lit(name).alias("table_name"),
                F.lit(status).alias("status"),
            )
            report_dfs.append(
                snapshot.read(name).agg(*labels, F.count("*").alias("visible_rows"))
            )
    return union_all(report_dfs)


def _load_record_filename(load_no: int) -> str:
    return f"{load_no:010d}.json"
