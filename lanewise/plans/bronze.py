"""Bronze layer: raw landed data parsed to its declared types, with no rows dropped.

Each landed file holds one day, so rows are written to bronze's date partitions without a shuffle.
"""

from __future__ import annotations

import logging
import zlib
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lanewise.folders import Folder
from lanewise.schemas import BRONZE_ROUTES, BRONZE_TRAFFIC, Table
from lanewise.session import run_concurrently
from lanewise.sinks.landing_zone import LandingZone
from lanewise.sinks.layer import Layer, Load
from lanewise.sources.csv_files import read_csv

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CsvSource:
    """A bronze table definition and its source folder of CSV files with header rows."""

    table: Table
    folder: str
    multiline: bool = False

    def read(
        self,
        spark: SparkSession,
        entries: Iterable[str] | None = None,
        *,
        strict: bool = False,
    ) -> DataFrame:
        """Read typed rows from the whole folder, or only from the files and subfolders in ``entries``."""
        paths = [
            f"{self.folder}/{entry}"
            for entry in sorted(
                _list_source_entries(spark, self) if entries is None else entries
            )
        ]
        return read_csv(
            spark, paths, self.table, strict=strict, multiline=self.multiline
        )


def route_list(folder: str) -> CsvSource:
    """Return the CSV source for the route list, in multiline mode because labels may contain line breaks."""
    return CsvSource(BRONZE_ROUTES, folder, multiline=True)


def csv_sources(zone: LandingZone, routes_folder: str | None) -> list[CsvSource]:
    """Return the bronze sources: the route list, if ``routes_folder`` is given, and the landing zone."""
    route_sources = [route_list(routes_folder)] if routes_folder else []
    return [*route_sources, CsvSource(BRONZE_TRAFFIC, zone.root.path)]


def ingest(
    spark: SparkSession, sources: Sequence[CsvSource], *, strict: bool = False
) -> dict[str, DataFrame]:
    """Read each source into a typed DataFrame, keyed by table name and ready to publish to any target."""
    return {source.table.name: source.read(spark, strict=strict) for source in sources}


def load_bronze(
    sources: Sequence[CsvSource], bronze: Layer, *, strict: bool = False
) -> dict[str, int]:
    """Fully reload the bronze tables from their source folders and return the row count per table.

    Unparseable values become null. With ``strict``, an invalid date or time fails the load.
    """
    table_dfs, markers = {}, {}
    for source in sources:
        entries = _list_source_entries(bronze.spark, source)
        table_dfs[source.table.name] = source.read(bronze.spark, entries, strict=strict)
        markers |= _build_load_markers(source, entries)
    counts = bronze.publish(table_dfs, rebalance=False, marks=markers)
    log.info("bronze rows: %s", counts)
    return counts


def update_bronze(
    sources: Sequence[CsvSource], bronze: Layer, *, strict: bool = False
) -> dict[str, int]:
    """Load bronze incrementally and return the number of rows written per table.

    For date-partitioned tables, only new date folders are appended, as existing ones are never rewritten.
    Any other table is fully reloaded if its files have changed.
    """
    by_name = {source.table.name: source for source in sources}
    with bronze.load() as load:
        return run_concurrently(
            bronze.spark,
            lambda name: _ingest_incremental(load, by_name[name], strict),
            by_name,
        )


def _ingest_incremental(load: Load, source: CsvSource, strict: bool) -> int:
    spark = load.layer.spark
    name = source.table.name
    previous_markers = load.base.marks
    entries = _list_source_entries(spark, source)
    load.marks.update(_build_load_markers(source, entries))
    if source.table.by_day:
        new_entries = [
            entry for entry in entries if f"{name}/{entry}" not in previous_markers
        ]
        if new_entries or name not in load.base.parts:
            return load.append(
                name, source.read(spark, new_entries, strict=strict), rebalance=False
            )
    elif load.marks[name] != previous_markers.get(name):
        return load.replace(name, source.read(spark, entries, strict=strict))
    return 0


def _list_source_entries(spark: SparkSession, source: CsvSource) -> dict[str, int]:
    folder = Folder(spark, source.folder)
    if not folder.exists():
        raise FileNotFoundError(
            f"the source folder of {source.table.name} is missing: {source.folder}"
        )
    return folder.entries()


def _build_load_markers(source: CsvSource, entries: dict[str, int]) -> dict[str, int]:
    """Build markers recording ``entries`` as loaded: one per date folder, or a listing checksum if unpartitioned."""
    if source.table.by_day:
        return {f"{source.table.name}/{entry}": 1 for entry in entries}
    return {source.table.name: zlib.crc32(repr(sorted(entries.items())).encode())}
