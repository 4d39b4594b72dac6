"""Validation checks that every load must pass before it is published."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lanewise.errors import CountMismatchError, ValueTooLongError
from lanewise.schemas import Table


class WriteValidator:
    """Validates a table's row count and string lengths using metrics observed on write, avoiding a second pass."""

    def __init__(self, table: Table):
        self.table = table
        self._observation = Observation()

    def watch(self, df: DataFrame) -> DataFrame:
        """Attach the metrics. Call this just before writing: only the write stage counts retried tasks exactly once."""
        max_lengths = (
            F.max(F.length(column)).alias(column) for column in self.table.limits
        )
        return df.observe(self._observation, F.count("*").alias("_rows"), *max_lengths)

    def verify_lengths(self) -> None:
        """After the write, raise :class:`ValueTooLongError` if any value exceeded its column's length limit."""
        for column, limit in self.table.limits.items():
            max_length = self._observation.get[column] or 0
            if max_length > limit:
                raise ValueTooLongError(
                    f"{self.table.name}.{column} holds {max_length} characters; the limit is {limit}"
                )

    def verify(self, loaded_count: int) -> int:
        """Return the written row count, raising if a value is too long or the count differs from ``loaded_count``."""
        self.verify_lengths()
        written_count = self._observation.get["_rows"]
        if written_count != loaded_count:
            raise CountMismatchError(
                f"{self.table.name}: {written_count} rows were written but {loaded_count} were loaded"
            )
        return loaded_count
