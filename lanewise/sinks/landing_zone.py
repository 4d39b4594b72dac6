"""Landing zone for raw feed rows: CSV files with headers, in one write-once partition per day."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewise.folders import Folder, StagingFolder
from lanewise.operators.lookup import Lookup
from lanewise.operators.rows import with_iso_dates
from lanewise.schemas import FEED_FIELDS, FEED_HEADER, LANDED_TRAFFIC
from lanewise.session import checkpoint, scratch_dir
from lanewise.sinks.files import rebalance_by_day, write_csv
from lanewise.sources.csv_files import WELL_FORMED, read_csv_text

# Completion marker for a staging folder. Spark's own _SUCCESS marker can be disabled.
_COMPLETE = "_COMPLETE"


class LandingZone:
    """``date=YYYY-MM-DD`` partitions whose files store all ten feed fields as strings. Days are ISO date strings.

    New partitions are staged in a hidden folder and renamed into place when complete, so readers
    never see a partial write. Concurrent writers are not supported.

    Partitions written by this class may contain quoted line breaks and are marked as well formed.
    Those written by other tools may have unreliable quoting and are parsed as one record per line.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = Folder(spark, path)
        self._staging = self.root / "_staging"

    @classmethod
    def restored(cls, lines_df: DataFrame, path: str | None = None) -> LandingZone:
        """Rebuild a landing zone from a ``schemas.LANDED_LINES`` table, in a scratch folder by default.

        Line content is preserved but file boundaries are not: each input task writes one file per day.
        """
        zone = cls(
            lines_df.sparkSession, path or scratch_dir(lines_df.sparkSession, "landing")
        )
        # Replace the original headers with blank lines so that a header-only day still gets a partition.
        line = F.when(F.col("line_no") == 1, "")
        chunks_df = lines_df.withColumns(
            {
                "date": F.col("folder_date"),
                "piece": F.spark_partition_id(),
                "line": line.otherwise(F.col("line")),
            }
        )
        is_first = (
            F.row_number().over(
                Window.partitionBy("date", "piece").orderBy("file_id", "line_no")
            )
            == 1
        )
        csv_df = chunks_df.withColumn(
            "line", F.concat_ws("\n", F.when(is_first, FEED_HEADER), "line")
        )
        sorted_df = csv_df.sortWithinPartitions(
            "date", "piece", "file_id", "line_no"
        ).select("date", "piece", "line")
        sorted_df.write.partitionBy("date", "piece").option(
            "maxRecordsPerFile", 0
        ).text(zone.root.path)
        return zone

    def folder(self, day: str) -> Folder:
        return self.root / f"date={day}"

    def days(self) -> list[str]:
        """Return the landed days, meaning those whose partition contains data."""
        return [
            day
            for day in self.root.partition_values("date")
            if self.folder(day).holds_data()
        ]

    def land(
        self, feed: DataFrame, *, rebalance: bool = True, day: str | None = None
    ) -> list[str]:
        """Write each day in ``feed`` that has not been landed yet, and return the days written.

        Dates are normalised to yyyy-MM-dd and rows without a date are dropped; other values are unchanged.
        Pass ``rebalance=False`` to avoid a shuffle when all rows have the same date. If the feed is known
        to contain a single day, pass it as ``day`` to skip reading the feed when that day is already landed.
        """
        for interrupted_write in self._staging.entries():
            self._move_in(self._staging / interrupted_write)
        landed_days = self.days()
        if day in landed_days:
            return []
        new_df = with_iso_dates(feed.select(*FEED_FIELDS)).filter(
            ~F.col("date").isin(landed_days)
        )
        if rebalance:
            new_df = rebalance_by_day(new_df)
        staging = StagingFolder(self._staging)
        # Spark omits the partition column from the data files, so partition by a copy of it.
        write_csv(new_df.withColumn("day", F.col("date")), staging.path, "day")
        (staging / _COMPLETE).create()
        written_days = self._move_in(staging)
        staging.remove()
        return written_days

    def read(self, days: Iterable[str] | None = None) -> DataFrame:
        """Read the given landed days (all by default) as string columns."""
        paths = [
            self.folder(day).path for day in (self.days() if days is None else days)
        ]
        return read_csv_text(self.spark, paths, LANDED_TRAFFIC)

    def count_rows(self, days: Iterable[str]) -> DataFrame:
        """Return (date, count) for each non-empty day in ``days``, taking the date from the path, not the rows."""
        df = read_csv_text(
            self.spark,
            [self.folder(day).path for day in days],
            LANDED_TRAFFIC,
            "file_path",
        )
        return (
            df.select(_parse_partition_date(F.col("file_path")).alias("date"))
            .groupBy("date")
            .count()
        )

    def lines(self) -> DataFrame:
        """Return all landed files as a ``schemas.LANDED_LINES`` table; ``file_id`` is a hash of the file path.

        Lines are numbered per file block, so no file has to be processed by a single task.
        """
        raw_df = self.spark.read.text(self.root.path, recursiveFileLookup=True)
        with_metadata_df = raw_df.select(
            "value", "_metadata.file_path", "_metadata.file_block_start"
        )
        # Checkpoint because the ids depend on the input splits, which can differ between scans.
        lines_df = checkpoint(
            with_metadata_df.withColumn("id", F.monotonically_increasing_id())
        )
        block_keys = ["file_path", "file_block_start"]
        blocks_df = lines_df.groupBy(*block_keys).agg(
            F.max("id").alias("last_id"), F.count("*").alias("lines")
        )
        last_line_no = F.sum("lines").over(
            Window.partitionBy("file_path").orderBy("file_block_start")
        )
        offsets = Lookup(
            blocks_df.select(
                *block_keys, (last_line_no - F.col("last_id")).alias("offset")
            ),
            block_keys,
        )
        return offsets.join(lines_df).select(
            F.xxhash64("file_path").alias("file_id"),
            _parse_partition_date(F.col("file_path")).alias("folder_date"),
            (F.col("id") + F.col("offset")).alias("line_no"),
            F.col("value").alias("line"),
        )

    def _move_in(self, staging: Folder) -> list[str]:
        """Move the partitions of a completed staging folder into the landing zone and return their days."""
        if not (staging / _COMPLETE).exists():
            return []
        days = staging.partition_values("day")
        for day in days:
            source = staging / f"day={day}"
            target = self.folder(day)
            if not target.exists():
                (source / WELL_FORMED).create()
                source.move_to(target)
                continue
            # Object stores rename file by file, so an interruption can leave a partition partially moved.
            (target / WELL_FORMED).create()
            for name in source.entries().keys() - target.entries().keys():
                (source / name).move_to(target / name)
        return days


def _parse_partition_date(file: Column) -> Column:
    return F.regexp_extract(file, ".*/date=([^/]+)/", 1).try_cast("date")
