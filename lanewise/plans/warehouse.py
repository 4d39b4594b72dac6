"""Warehouse storage layout under a single root directory."""

from __future__ import annotations

from pyspark.sql import SparkSession

from lanewise.schemas import (
    BRONZE_ROUTES,
    BRONZE_TRAFFIC,
    DAILY_SUMMARY,
    HOURLY_SUMMARY,
    SILVER_ROUTES,
    SILVER_TRAFFIC,
    Table,
)
from lanewise.session import scratch_dir, unique_name
from lanewise.sinks.landing_zone import LandingZone
from lanewise.sinks.layer import Layer

LAYER_TABLES: dict[str, tuple[Table, ...]] = {
    "bronze": (BRONZE_TRAFFIC, BRONZE_ROUTES),
    "silver": (SILVER_TRAFFIC, SILVER_ROUTES),
    "gold": (DAILY_SUMMARY, HOURLY_SUMMARY),
}


class Warehouse:
    """A landing zone plus the bronze, silver and gold layers.

    Everything is stored under ``root`` unless ``landing`` overrides the landing zone path. Each layer
    is also a catalog schema named ``schema_prefix`` plus the layer name; a prefix of None disables
    catalog registration. If ``enforce_lengths`` is False, string columns have no length limits.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        landing: str | None = None,
        schema_prefix: str | None = "",
        enforce_lengths: bool = True,
    ):
        self.spark = spark
        self.root = root
        self.landing = LandingZone(spark, landing or f"{root}/landing")
        self.layers = {
            name: Layer(
                spark,
                f"{root}/{name}",
                (
                    tables
                    if enforce_lengths
                    else [table.without_limits() for table in tables]
                ),
                namespace=None if schema_prefix is None else schema_prefix + name,
            )
            for name, tables in LAYER_TABLES.items()
        }
        self.bronze, self.silver, self.gold = self.layers.values()

    def register_views(self) -> None:
        """Register catalog views for previously loaded tables, e.g. in a new session."""
        for layer in self.layers.values():
            layer.register_views()

    @classmethod
    def scratch(
        cls,
        spark: SparkSession,
        *,
        in_catalog: bool = False,
        enforce_lengths: bool = False,
    ) -> Warehouse:
        """Create an empty, uniquely named warehouse in the session's shared directory."""
        prefix = f"{unique_name('scratch')}_" if in_catalog else None
        return cls(
            spark,
            scratch_dir(spark, "warehouse"),
            schema_prefix=prefix,
            enforce_lengths=enforce_lengths,
        )
