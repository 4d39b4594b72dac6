"""Batch and streaming readers for folders of CSV files with headers."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.folders import Folder
from lanewise.operators.rows import apply_types, empty_dataframe, union_all
from lanewise.schemas import Table
from lanewise.sources.file_streams import file_stream

# RFC 4180 with whitespace preserved. By default, Spark escapes with a backslash and trims on write.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Marker indicating that the files in a folder are correctly quoted.
WELL_FORMED = "_WELL_FORMED"

_TEXT_LINES = Table("lines", {"value": "STRING"})


def read_csv_text(
    spark: SparkSession,
    paths: str | Sequence[str],
    table: Table,
    *metadata: str,
    multiline: bool = False,
) -> DataFrame:
    """Read all files under ``paths`` as strings, mapping fields to the table's columns by position.

    Partition discovery is disabled. If Spark treated ``date=...`` as a partition, it would expect no
    date column in the files and shift every field by one.

    Lines end in LF or CRLF. By default each line is one record, except for a file's first line and lines with
    only spaces. This keeps large files splittable and limits an unbalanced quote to one record. ``multiline``
    allows quoted line breaks in files known to be well formed; it is implied for paths marked WELL_FORMED.

    ``metadata`` lists Spark file metadata fields, such as ``file_path``, to add as columns.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    multiline_paths = [
        path
        for path in paths
        if multiline or (Folder(spark, path) / WELL_FORMED).exists()
    ]
    dfs = []
    if multiline_paths:
        reader = spark.read.schema(table.as_text().schema).options(
            **CSV_DIALECT, multiLine=True
        )
        dfs.append(
            reader.csv(multiline_paths, recursiveFileLookup=True).select(
                "*", *_metadata_columns(metadata)
            )
        )
    if single_line_paths := sorted(set(paths) - set(multiline_paths)):
        dfs.append(
            _parse_csv_lines(
                spark.read.text(single_line_paths, recursiveFileLookup=True),
                table,
                *metadata,
            )
        )
    if dfs:
        return union_all(dfs)
    return empty_dataframe(
        spark, table.as_text().with_columns(**dict.fromkeys(metadata, "STRING"))
    )


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    table: Table,
    *,
    strict: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Like :func:`read_csv_text`, but cast the columns to the table's declared types."""
    return apply_types(
        read_csv_text(spark, paths, table, multiline=multiline), table, strict=strict
    )


def read_partitioned_csv(
    spark: SparkSession, root: str, table: Table, *, multiline: bool = False
) -> DataFrame:
    """Read CSV as strings, taking the date from the ``date=...`` path. Date filters use partition pruning."""
    reader = spark.read.schema(table.as_text().schema).options(
        **CSV_DIALECT, multiLine=multiline
    )
    return reader.csv(root).select(*table.columns)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with column names from the header and inferred types. For exploration only."""
    return spark.read.options(**CSV_DIALECT, inferSchema=True).csv(path)


def stream_csv_text(
    spark: SparkSession, root: str, table: Table, *, multiline: bool = False
) -> DataFrame:
    """Like :func:`read_csv_text`, but as a stream that processes each new file once."""
    if not multiline:
        return _parse_csv_lines(
            file_stream(spark, _TEXT_LINES).text(root, recursiveFileLookup=True), table
        )
    reader = file_stream(spark, table.as_text()).options(**CSV_DIALECT, multiLine=True)
    return reader.csv(root, recursiveFileLookup=True)


def _metadata_columns(names: Sequence[str]) -> list[str]:
    return [f"_metadata.{name}" for name in names]


def _parse_csv_lines(lines_df: DataFrame, table: Table, *metadata: str) -> DataFrame:
    """Parse a text file scan as CSV. Spark's CSV reader would treat a record as the header if line 1 is blank."""
    flagged_df = lines_df.select(
        "value", _is_first_line().alias("is_header"), *_metadata_columns(metadata)
    )
    records_df = flagged_df.filter(~F.col("is_header") & (F.trim("value") != ""))
    options = {
        name: str(value).lower()
        for name, value in CSV_DIALECT.items()
        if name != "header"
    }
    parsed_df = records_df.withColumn(
        "record", F.from_csv("value", table.as_text().schema, options)
    )
    return parsed_df.select("record.*", *metadata)


def _is_first_line() -> Column:
    """Flag the first line of each file. Must be evaluated directly on the file scan.

    No built-in function can access the previous row without a shuffle, so this uses an Arrow UDF. It receives
    one integer per line instead of the text: the path hash for a file's first block, and 0 for other blocks.
    """

    @F.arrow_udf("boolean")
    def is_file_start(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes = np.zeros(1, np.int64)
        for batch in batches:
            hashes = np.concatenate((hashes[-1:], batch.to_numpy()))
            yield pa.array((hashes[1:] != hashes[:-1]) & (hashes[1:] != 0))

    path_hash = F.when(
        F.col("_metadata.file_block_start") == 0,
        F.xxhash64("_metadata.file_path").bitwiseOR(1),
    )
    return is_file_start.asNondeterministic()(path_hash.otherwise(0))
