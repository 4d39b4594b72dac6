"""Helpers for creating and appending to typed Spark catalog tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lanewise.folders import Folder
from lanewise.schemas import Table
from lanewise.sinks.files import write_parquet


def identifier(*parts: str) -> str:
    """Build a quoted Spark SQL identifier, such as schema.table, from its parts."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def sql_literal(value: str | None) -> str:
    """Return ``value`` as an escaped Spark SQL string literal, or NULL for None."""
    return (
        "NULL"
        if value is None
        else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )


def ensure_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    """Create a schema at ``location`` if it does not exist."""
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {identifier(namespace)} {_location_clause(spark, location)}"
    )


def ensure_table(
    spark: SparkSession,
    namespace: str,
    table: Table,
    location: str,
    *,
    partitioned_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> str:
    """Create an external table at ``location`` if missing, preserving existing data, and return its qualified name."""
    table_name = identifier(namespace, table.name)
    columns = ", ".join(
        f"{identifier(column)} {sql_type}"
        for column, sql_type in table.stored_types.items()
    )
    partition_clause = (
        f"PARTITIONED BY ({', '.join(map(identifier, partitioned_by))})"
        if partitioned_by
        else ""
    )
    storage_clause = (
        f"USING {file_format} {partition_clause} {_location_clause(spark, location)}"
    )
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table_name} ({columns}) {storage_clause}")
    return table_name


def append_by_name(df: DataFrame, table_name: str) -> None:
    """Append to a catalog table. ``insertInto`` resolves columns by position, so they are reordered to match first."""
    df.select(*df.sparkSession.table(table_name).columns).write.insertInto(table_name)


def bulk_append(
    df: DataFrame, staging_path: str, namespace: str, table: Table, location: str
) -> int:
    """Stage ``df`` as Parquet, append the staged files to a table, and return the table's row count.

    The schema (at ``location``) and the table are created if missing. Rows are not deduplicated,
    so loading the same data twice creates duplicates.
    """
    spark = df.sparkSession
    write_parquet(df, staging_path)
    ensure_namespace(spark, namespace, location)
    table_name = ensure_table(spark, namespace, table, f"{location}/{table.name}")
    append_by_name(spark.read.schema(df.schema).parquet(staging_path), table_name)
    return spark.table(table_name).count()


def _location_clause(spark: SparkSession, location: str) -> str:
    # Use a full URI: the catalog would resolve a relative path against its own directory, unlike the writers.
    return f"LOCATION {sql_literal(Folder(spark, location).uri())}"
