"""Test helpers for building small inputs and comparing results against reference SQL."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from decimal import Decimal
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lanewise.data_folder import INPUT_TABLES
from lanewise.schemas import BRONZE_ROUTES, BRONZE_TRAFFIC, TRAFFIC_FEED, Table

_ARROW_TYPES = {
    "STRING": pa.string(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "BOOLEAN": pa.bool_(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "DECIMAL(10,2)": pa.decimal128(10, 2),
    "DECIMAL(8,2)": pa.decimal128(8, 2),
    "DECIMAL(5,2)": pa.decimal128(5, 2),
}


def create_arrow_table(table: Table, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Missing fields are null; dates, times and decimals may be strings."""
    types = table.without_limits().types
    records = [
        row if isinstance(row, dict) else dict(zip(types, row, strict=False))
        for row in rows
    ]
    columns = {
        name: [_cast_value(record.get(name), dtype) for record in records]
        for name, dtype in types.items()
    }
    return pa.table(
        columns, pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in types.items())
    )


def _cast_value(value, dtype: str):
    if value is not None and dtype.startswith("DECIMAL"):
        return Decimal(str(value))
    if isinstance(value, str) and dtype == "DATE":
        return dt.date.fromisoformat(value)
    if isinstance(value, str) and dtype == "TIMESTAMP_NTZ":
        return dt.datetime.fromisoformat(
            value if "-" in value else f"1970-01-01 {value}"
        )
    return value


def create_df(
    spark: SparkSession, table: Table, rows: Iterable[tuple | dict]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table, rows), table.schema)


def create_traffic_df(spark: SparkSession, rows: Iterable[tuple | dict]) -> DataFrame:
    return create_df(spark, BRONZE_TRAFFIC, rows)


def create_routes_df(spark: SparkSession, rows: Iterable[tuple | dict]) -> DataFrame:
    return create_df(spark, BRONZE_ROUTES, rows)


def create_feed_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a feed DataFrame from raw string fields, assigning sequence numbers and arrival times in input order."""
    start = dt.datetime(2024, 2, 1)
    return create_df(
        spark,
        TRAFFIC_FEED,
        [(n, start + dt.timedelta(seconds=n), *row) for n, row in enumerate(rows, 1)],
    )


def write_tables(data_dir: Path, **rows_by_table: Iterable[tuple | dict]) -> str:
    """Write all input tables as Parquet and return the directory path. Unspecified tables are empty."""
    for name, table in INPUT_TABLES.items():
        pq.write_table(
            create_arrow_table(table, rows_by_table.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def get_file_mtimes(directory: str | Path) -> dict[str, int]:
    """Return the modification time of every file under a directory, for asserting that nothing was rewritten."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def disable_broadcast_joins(spark: SparkSession):
    """Return a context manager that disables automatic broadcast joins."""
    return settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    long_metadata_conf = settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}
    )
    with long_metadata_conf, redirect_stdout(StringIO()) as plan:
        df.explain()
    return plan.getvalue()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, converting dates, times and decimals to strings."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.select(columns) if columns else table
    return sorted(
        zip(*map(_to_python_values, table.columns), strict=True), key=_sort_key
    )


def _to_python_values(column: pa.ChunkedArray) -> list:
    if pa.types.is_temporal(column.type) or pa.types.is_decimal(column.type):
        return [
            text and text.removesuffix(".000000")
            for text in column.cast(pa.string()).to_pylist()
        ]
    return column.to_pylist()


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        (value is not None, value) if not isinstance(value, float) else (True, 0)
        for value in row
    ]
    return non_float_key, [value for value in row if isinstance(value, float)]


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in INPUT_TABLES:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(conn.sql(query))


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats with a tolerance."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
