"""Parse the feed and quarantine malformed rows, whose invalid values bronze would silently set to null."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.functions.text import empty_to_null
from lanewise.operators.rows import apply_types
from lanewise.schemas import BRONZE_TRAFFIC, FEED_FIELDS, LANDED_TRAFFIC, Table
from lanewise.sinks.files import write_parquet

log = logging.getLogger(__name__)

TYPED, QUARANTINE = "typed", "quarantine"

_VALIDATED_FEED = Table(
    "screened_feed",
    {"line_id": "BIGINT", **BRONZE_TRAFFIC.types, "bad_fields": "STRING"},
    internal={"text": f"STRUCT<{LANDED_TRAFFIC.schema}>", "table": "STRING"},
)


@dataclass(frozen=True)
class ValidatedFeed:
    """Valid and quarantined feed rows, stored as Parquet in ``table=typed`` and ``table=quarantine`` under ``path``.

    Both tables are partitions of a single write, so the feed is read and parsed once, with no shuffle.
    """

    spark: SparkSession
    path: str

    def replace(self, feed: DataFrame, *, strict: bool = False) -> dict[str, int]:
        """Split the feed into valid and quarantined rows, overwrite both tables and return their row counts.

        A row is quarantined if any non-empty field fails to parse. With ``strict``, an invalid date or time
        fails the job instead.
        """
        typed_df = apply_types(
            feed.withColumn("text", F.struct(*FEED_FIELDS)), strict=strict
        )
        bad_fields = (
            F.when((F.col("text")[name] != "") & F.col(name).isNull(), name)
            for name in FEED_FIELDS
        )
        validated_df = typed_df.withColumn(
            "bad_fields", empty_to_null(F.concat_ws(",", *bad_fields))
        )
        is_malformed = F.col("bad_fields").isNotNull()
        output_df = validated_df.withColumns(
            {
                "text": F.when(is_malformed, F.col("text")),
                "table": F.when(is_malformed, QUARANTINE).otherwise(TYPED),
            }
        )
        write_parquet(
            output_df.select(*_VALIDATED_FEED.stored_types), self.path, "table"
        )
        counts = {
            TYPED: 0,
            QUARANTINE: 0,
            **dict(self._stored().groupBy("table").count().collect()),
        }
        log.info("screened rows: %s", counts)
        return counts

    def typed(self) -> DataFrame:
        """Return the valid rows, in which every field either parsed or was empty."""
        return (
            self._stored()
            .filter(F.col("table") == TYPED)
            .select("line_id", *FEED_FIELDS)
        )

    def quarantine(self) -> DataFrame:
        """Return the quarantined rows with their raw values and the invalid field names in ``bad_fields``."""
        return (
            self._stored()
            .filter(F.col("table") == QUARANTINE)
            .select("line_id", "text.*", "bad_fields")
        )

    def all_rows(self) -> DataFrame:
        """Return typed rows from both tables; unparseable fields are null and listed in ``bad_fields``."""
        return self._stored().select(*_VALIDATED_FEED.columns)

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(_VALIDATED_FEED.schema).parquet(self.path)
