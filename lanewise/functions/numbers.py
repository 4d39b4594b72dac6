"""Numeric helpers with no Spark built-in equivalent."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clamp(value: Column, bound: float) -> Column:
    """Clamp the value to ``[-bound, bound]``. Preserves nulls, which ``least`` and ``greatest`` would skip."""
    return F.when(value < -bound, -bound).when(value > bound, bound).otherwise(value)
