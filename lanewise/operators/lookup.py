"""Skew-safe joins between readings and lookup tables.

Adaptive query execution (AQE) alone is not enough here: it switches to a broadcast join only after the
readings have been shuffled, and it does not split a skewed join whose other side comes directly from an
aggregation on the join key.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from lanewise.operators.rows import unique_column_name, filter_not_null
from lanewise.operators.sizing import estimate_num_partitions
from lanewise.session import (
    broadcast_limit,
    checkpoint_with_metrics,
    shuffle_partitions,
)

# Hot keys are detected from a sample. Sampling affects only partitioning, never the join result.
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 20
_SLICES_PER_TASK = 4

# Column added by :meth:`Lookup.join_sliced` to identify each slice (salt bucket) of a key.
SLICE = "_slice"

# Maximum build-side size per task for a shuffle hash join.
_MAX_HASHED_BYTES = 64 * 1024**2
_BYTES_PER_TASK = 8 * 1024**2

# The Bloom filter is a table of at most this many 64-bit words (16 MiB including their indices). It targets
# _KEYS_PER_WORD; above _MAX_KEYS_PER_WORD its false positive rate is too high to be useful.
_MAX_FILTER_WORDS = 1 << 20
_KEYS_PER_WORD, _MAX_KEYS_PER_WORD = 4, 24


class CheckpointedFrame(NamedTuple):
    """A checkpointed DataFrame with its row count and estimated size in bytes."""

    rows: DataFrame
    count: int
    size: int


def store(rows: DataFrame) -> CheckpointedFrame:
    """Checkpoint ``rows``, record the row count and estimated size, and coalesce partitions to suit that size."""
    total_bytes = F.zeroifnull(F.sum(_estimate_bytes(F.struct("*"), rows.schema)))
    checkpointed, row_count, size_bytes = checkpoint_with_metrics(
        rows, F.count("*"), total_bytes
    )
    return CheckpointedFrame(
        checkpointed.coalesce(size_bytes // _BYTES_PER_TASK + 1), row_count, size_bytes
    )


class Lookup:
    """A lookup table that picks the cheapest join strategy for its measured size.

    A table within the session's broadcast limit is broadcast, which avoids shuffling the facts. A larger one
    uses a salted shuffle hash join, or a sort-merge join if its partitions are too large to hash.
    The table is materialized and measured once, on construction.

    Salting requires an extra scan of the facts' join keys. If they are nearly unique, pass ``salted=False``. The
    table is read from a checkpoint, so AQE can still split a key that turns out to be skewed.
    """

    def __init__(self, table: DataFrame, on: Sequence[str], *, salted: bool = True):
        spark = table.sparkSession
        self.on, self.salted = list(on), salted
        self.table, self.count, size_bytes = store(table)
        if size_bytes <= broadcast_limit(spark):
            self.strategy = "broadcast"
        elif size_bytes <= _MAX_HASHED_BYTES * shuffle_partitions(spark):
            self.strategy = "shuffle_hash"
        else:
            self.strategy = "merge"

    @property
    def is_small(self) -> bool:
        return self.strategy == "broadcast"

    def join(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``facts`` to the lookup table; ``how`` is 'inner', 'left', 'left_semi' or 'left_anti'."""
        if self.is_small or not self.salted:
            return facts.join(self.table.hint(self.strategy), self.on, how)
        return SaltedFacts(facts, self.on).join(self.table, how, self.strategy)

    def join_sliced(self, facts: DataFrame, slice_by: Column) -> DataFrame:
        """Inner join ``facts`` to the lookup table, salting hot keys only by ``slice_by``, such as the hour.

        Grouping the result by the join keys, SLICE and ``slice_by`` needs no shuffle beyond that of the join.
        """
        if self.is_small:
            return self.join(facts).withColumn(SLICE, F.lit(0))
        return SaltedFacts(facts, self.on, slice_by).join(
            self.table, "inner", self.strategy
        )


class SparseLookup(Lookup):
    """A lookup for selective joins, where few facts match and most need not be shuffled.

    If the table is too large to broadcast, a Bloom filter of its keys is broadcast instead. The filter
    is bounded in size and only prefilters the facts for the exact join, so false positives are harmless.
    """

    def join(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        if self.is_small or self.count > _MAX_FILTER_WORDS * _MAX_KEYS_PER_WORD:
            return super().join(facts, how)
        num_words = min(self.count // _KEYS_PER_WORD + 1, _MAX_FILTER_WORDS)
        key_hash = F.xxhash64(
            *(
                F.col(name).cast(self.table.schema[name].dataType.simpleString())
                for name in self.on
            )
        )
        word_index = F.pmod(key_hash, F.lit(num_words))
        mask = _bloom_mask(key_hash)
        word_col = unique_column_name(facts, "_word")
        bits_col = unique_column_name(facts, "_bits")
        bloom_filter = self.table.groupBy(word_index.alias(word_col)).agg(
            F.bit_or(mask).alias(bits_col)
        )
        probed = facts.join(
            F.broadcast(bloom_filter), word_index == F.col(word_col), "left"
        )
        may_match = F.col(bits_col).bitwiseAND(mask).eqNullSafe(mask)
        joined = super().join(probed.filter(may_match).drop(word_col, bits_col), how)
        if how in ("inner", "left_semi"):
            return joined
        return joined.unionByName(
            probed.filter(~may_match).drop(word_col, bits_col), allowMissingColumns=True
        )


def _bloom_mask(key_hash: Column) -> Column:
    """Build a 64-bit mask from four bit positions taken from the high bits of ``key_hash``."""
    positions = (
        F.shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52, 58)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


class SaltedFacts:
    """A fact table salted so that a join spreads its hot keys and null keys across many tasks.

    By default the salt hashes all hashable columns, so prune unused columns first. With ``slice_by``, the salt
    hashes only that expression and is kept as SLICE, and the facts are repartitioned to bound task size.
    """

    def __init__(
        self, facts: DataFrame, on: Sequence[str], slice_by: Column | None = None
    ):
        self.on = list(on)
        self._sliced = slice_by is not None
        self._salt = unique_column_name(facts, "_salt")
        self._ways = unique_column_name(facts, "_ways")
        num_partitions = max(
            shuffle_partitions(facts.sparkSession),
            estimate_num_partitions(facts) if self._sliced else 1,
        )
        num_slices = _SLICES_PER_TASK * num_partitions
        self._hot_keys = _hot_keys(facts, self.on, num_slices)
        has_null_key = reduce(or_, (F.col(name).isNull() for name in self.on))
        # Column values spread a key within an input partition; the partition ID separates identical rows across them.
        # Unlike a row's position, both are deterministic across task retries.
        hash_cols = [
            f"`{field.name.replace('`', '``')}`"
            for field in facts.schema
            if _is_hashable(field.dataType)
        ]
        salt_hash = (
            F.hash(slice_by)
            if self._sliced
            else F.hash(F.spark_partition_id(), *hash_cols)
        )
        salt = F.pmod(
            salt_hash, F.when(has_null_key, num_slices).otherwise(F.col(self._ways))
        )
        self._facts = (
            self._with_ways(facts).withColumn(self._salt, salt).drop(self._ways)
        )
        if self._sliced:
            self._facts = self._facts.repartition(num_partitions, *self.on, self._salt)

    def join(
        self, table: DataFrame, how: str = "inner", strategy: str | None = None
    ) -> DataFrame:
        """Join the facts to ``table``, replicating its hot-key rows once per salt value.

        ``strategy`` is a Spark join hint; if omitted, Spark chooses the strategy.
        """
        salts = F.sequence(F.lit(0), F.col(self._ways) - 1)
        replicated = (
            self._with_ways(table)
            .withColumn(self._salt, F.explode(salts))
            .drop(self._ways)
        )
        joined = self._facts.join(
            replicated.hint(strategy) if strategy else replicated,
            [*self.on, self._salt],
            how,
        )
        return (
            joined.withColumnRenamed(self._salt, SLICE)
            if self._sliced
            else joined.drop(self._salt)
        )

    def _with_ways(self, rows: DataFrame) -> DataFrame:
        if self._hot_keys is None:
            return rows.withColumn(self._ways, F.lit(1))
        hot_keys = self._hot_keys.toDF(*self.on, self._ways)
        return rows.join(F.broadcast(hot_keys), self.on, "left").fillna(1, self._ways)


def _is_hashable(kind: DataType) -> bool:
    if isinstance(kind, StructType):
        return all(_is_hashable(field.dataType) for field in kind)
    if isinstance(kind, ArrayType):
        return _is_hashable(kind.elementType)
    return not isinstance(kind, MapType | VariantType)


def _hot_keys(facts: DataFrame, on: list[str], num_slices: int) -> DataFrame | None:
    """Return the keys with over 1/``num_slices`` of the sampled facts and their salt counts, or None if there are none.

    There are fewer than ``num_slices`` such keys, regardless of the size of the facts.
    """
    counts = facts.select(*on).sample(_SAMPLE_FRACTION, seed=0).groupBy(*on).count()
    counts, total, max_count = checkpoint_with_metrics(
        counts, F.zeroifnull(F.sum("count")), F.zeroifnull(F.max("count"))
    )
    threshold = max(total // num_slices + 1, _MIN_SAMPLED_ROWS)
    if max_count < threshold:
        return None
    hot_keys = filter_not_null(counts, *on).filter(F.col("count") >= threshold)
    return hot_keys.select(
        *on, F.ceil(F.col("count") / total * num_slices).cast("int").alias("_ways")
    )


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    """Estimate a value's size in Spark memory: an 8-byte word plus any variable-length data."""
    word_size = F.lit(8).cast("long")
    if isinstance(kind, StringType | BinaryType):
        return word_size + F.coalesce(F.octet_length(value), F.lit(0))
    if isinstance(kind, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in kind),
            word_size,
        )
    if isinstance(kind, ArrayType):
        return F.coalesce(
            F.aggregate(
                value,
                word_size,
                lambda acc, item: acc + _estimate_bytes(item, kind.elementType),
            ),
            word_size,
        )
    if isinstance(kind, MapType):
        key_bytes = _estimate_bytes(F.map_keys(value), ArrayType(kind.keyType))
        return key_bytes + _estimate_bytes(
            F.map_values(value), ArrayType(kind.valueType)
        )
    return word_size
