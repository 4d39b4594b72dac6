"""Traffic history as plain date-partitioned Parquet, for tools that cannot read the layer format."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.operators.rows import conform_to_schema
from lanewise.operators.summaries import control_totals
from lanewise.schemas import BRONZE_TRAFFIC
from lanewise.sinks.files import rebalance_by_day, write_parquet


@dataclass(frozen=True)
class PartitionedHistory:
    """A Parquet dataset with all traffic columns, stored in evenly sized files under ``date=YYYY-MM-DD``.

    Readings with a null date are stored in a separate partition.
    """

    spark: SparkSession
    path: str

    def replace(self, traffic: DataFrame) -> None:
        """Overwrite the entire dataset with ``traffic``."""
        write_parquet(
            rebalance_by_day(conform_to_schema(traffic, BRONZE_TRAFFIC)),
            self.path,
            "date",
        )

    def replace_days(self, traffic: DataFrame) -> None:
        """Overwrite only the date partitions present in ``traffic``."""
        writer = rebalance_by_day(
            conform_to_schema(traffic, BRONZE_TRAFFIC)
        ).write.partitionBy("date")
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, mode="overwrite"
        )

    def read(self) -> DataFrame:
        return (
            self.spark.read.schema(BRONZE_TRAFFIC.schema)
            .parquet(self.path)
            .select(*BRONZE_TRAFFIC.columns)
        )

    def read_day(self, day: dt.date) -> DataFrame:
        """Read one day's readings, using partition pruning to skip all other days."""
        return self.read().filter(F.col("date") == day.isoformat())

    def day_totals(self) -> DataFrame:
        """Return the control totals and file count for each date partition."""
        file_totals = control_totals(
            self.read().withColumn("file", F.col("_metadata.file_name")), "date", "file"
        )
        return file_totals.groupBy("date").agg(
            F.sum("row_count").alias("row_count"),
            F.sum("duration_sum").alias("duration_sum"),
            F.sum("distance_sum").cast("decimal(20,2)").alias("distance_sum"),
            F.count("*").alias("file_count"),
        )
