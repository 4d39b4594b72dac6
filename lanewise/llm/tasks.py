"""Running numpy code in tasks: Arrow batches in and out, with only a few megabytes unpacked at a time.

Spark's own limit on a batch is 64 MB, and a task holds several copies of it outside the JVM's heap. So that
limit is lowered for the session, unless the caller has set it.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_UNPACK_BATCH_ROWS = 256
_BYTES_PER_BATCH = 4 << 20
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

StreamFunction = Callable[[Iterator], Iterable]


def map_rows(rows: DataFrame, function: StreamFunction, schema: str) -> DataFrame:
    """Pass each task's rows to ``function`` as tuples, and return the tuples that it yields.

    Arrays of numbers arrive as numpy arrays, and may be returned as such.
    """
    row_type = to_arrow_type(DataType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacked = (
            row
            for batch in batches
            for row in zip(*map(_unpack, batch.columns), strict=True)
        )
        return map(
            pa.RecordBatch.from_struct_array,
            _to_arrow_batches(function(unpacked), row_type),
        )

    run.__name__ = getattr(function, "func", function).__name__
    _set_default_batch_size(rows.sparkSession)
    return rows.mapInArrow(run, schema)


def map_values(column: Column, function: StreamFunction, result_type: str) -> Column:
    """Pass each task's values of a column to ``function``, which yields one result for each."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _to_arrow_batches(
            function(value for batch in batches for value in _unpack(batch)), arrow_type
        )

    run.__name__ = getattr(function, "func", function).__name__
    _set_default_batch_size(SparkSession.active())
    return F.arrow_udf(run, result_type)(column)


def _set_default_batch_size(spark: SparkSession) -> None:
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, _BYTES_PER_BATCH)


def _unpack(column: pa.Array) -> Iterator:
    if pa.types.is_list(column.type) and pa.types.is_primitive(column.type.value_type):
        values = column.values.to_numpy(zero_copy_only=False)
        yield from (
            values[start:end] for start, end in pairwise(column.offsets.to_pylist())
        )
    else:
        for start in range(0, len(column), _UNPACK_BATCH_ROWS):
            yield from column.slice(start, _UNPACK_BATCH_ROWS).to_pylist()


def _to_arrow_batches(values: Iterable, arrow_type: pa.DataType) -> Iterator[pa.Array]:
    batch, size = [], 0
    for value in values:
        batch.append(value)
        size += _size_of(value)
        if size >= _BYTES_PER_BATCH:
            yield pa.array(batch, arrow_type)
            batch, size = [], 0
    if batch:
        yield pa.array(batch, arrow_type)


def _size_of(value: object) -> int:
    """Roughly the bytes that Python needs for a value."""
    if isinstance(value, tuple | list):
        return 64 + sum(map(_size_of, value))
    if isinstance(value, np.ndarray):
        return 128 + value.nbytes
    return 64 + (len(value) if isinstance(value, bytes | str) else 0)
