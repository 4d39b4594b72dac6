"""Data sources: CSV folders, collector feeds and SQL databases."""

from typing import Protocol

from pyspark.sql import DataFrame


class Source(Protocol):
    """Interface for reading tables by name from a data folder, layer snapshot or database schema."""

    def read(self, name: str) -> DataFrame: ...
