"""Data sinks: plain directories, the landing zone, catalog tables and atomically published layers."""

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame


class Target(Protocol):
    """A sink that can overwrite multiple tables together, such as a layer or a SQL database schema."""

    def publish(
        self, dataframes: Mapping[str, DataFrame], *, rebalance: bool = True
    ) -> dict[str, int]:
        """Overwrite the named tables and return their row counts. If ``rebalance`` is False, no rows are shuffled."""
