"""Array column expressions that scale to very long texts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SUMS_PER_BLOCK = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def index_range(count: Column) -> Column:
    """Return an array of integers from 0 (inclusive) to ``count`` (exclusive)."""
    return F.when(count > 0, F.sequence(F.lit(0), (count - 1).cast("int"))).otherwise(
        F.array().cast("array<int>")
    )


def total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def prefix_sums(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an array.

    Appending copies the array, so sums are computed per block and offset by the total of the preceding blocks.
    """

    def split_into_blocks(values: Column) -> Column:
        block_indices = index_range(F.ceil(F.size(values) / _SUMS_PER_BLOCK))
        return F.transform(
            block_indices,
            lambda i: F.slice(values, i * _SUMS_PER_BLOCK + 1, _SUMS_PER_BLOCK),
        )

    def accumulate_blocks(blocks: Column) -> Column:
        def accumulate_from_offset(block: Column, offset: Column) -> Column:
            return F.slice(_prefix_sums_from(offset, block), 2, _SUMS_PER_BLOCK)

        offsets = F.slice(
            _prefix_sums_from(F.lit(0), F.transform(blocks, total)), 1, F.size(blocks)
        )
        return F.flatten(F.zip_with(blocks, offsets, accumulate_from_offset))

    return let(let(numbers, split_into_blocks), accumulate_blocks)


def _prefix_sums_from(start: Column, numbers: Column) -> Column:
    """Return ``start`` followed by the running total after adding each element."""
    initial = F.array(start).cast("array<bigint>")
    return F.aggregate(
        numbers, initial, lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x)
    )
