"""Data quality checks for route codes and labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions.text import trim_and_upper
from lanewise.operators.rows import union_all
from lanewise.schemas import SILVER_ROUTES


def check_column_lengths(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report the maximum length and violation count for each length-limited column in the given tables."""
    reports = []
    for table_name, df in tables.items():
        checks = [
            F.struct(
                F.lit(column).alias("column_name"),
                F.lit(limit).alias("max_allowed"),
                F.max(F.length(column)).alias("longest"),
                F.count_if(F.length(column) > limit).alias("too_long"),
            )
            for column, limit in SILVER_ROUTES.limits.items()
            if column in df.columns
        ]
        results = df.agg(F.array(*checks).alias("checks"))
        reports.append(
            results.select(F.lit(table_name).alias("table_name"), F.inline("checks"))
        )
    return union_all(reports)


def route_code_audit(traffic: DataFrame, routes: DataFrame) -> DataFrame:
    """Report the status of each code in either table and the extra summary records caused by its join fan-out."""
    traffic_counts = traffic.groupBy("route_code").agg(F.count("*").alias("readings"))
    route_counts = routes.groupBy("route_code").agg(
        F.count("*").alias("listings"), F.count_distinct("label_full").alias("names")
    )
    totals = (
        F.zeroifnull(F.sum(name)).alias(name)
        for name in ("readings", "listings", "names")
    )
    status = (
        F.when(F.col("route_code").isNull(), "no_code")
        .when(F.col("listings") == 0, "unknown")
        .when(F.col("listings") > 1, "repeated")
        .when(F.col("readings") == 0, "unused")
        .otherwise("ok")
    )
    surplus_records = F.when(
        status == "repeated", F.col("readings") * (F.col("listings") - 1)
    ).otherwise(0)
    code_stats = (
        union_all([traffic_counts, route_counts]).groupBy("route_code").agg(*totals)
    )
    return code_stats.withColumns(
        {"status": status, "surplus_records": surplus_records}
    )


def suggest_route_matches(traffic: DataFrame, routes: DataFrame) -> DataFrame:
    """Match each unknown code to all known codes within edit distance 1, ignoring case and padding.

    Two codes are within one edit if and only if substituting or inserting a wildcard in each can produce
    the same pattern. Using those patterns as the join key avoids a cross join.
    """
    known = routes.select("route_code").distinct()
    unknown = (
        traffic.groupBy("route_code")
        .agg(F.count("*").alias("readings"))
        .join(known, "route_code", "left_anti")
    )
    candidates = _wildcard_patterns(unknown, "unknown_code").join(
        _wildcard_patterns(known, "listed_code"), "pattern"
    )
    # Pattern hashes can collide, so verify the distance. levenshtein returns -1 above the threshold.
    distance = F.levenshtein(
        trim_and_upper("unknown_code"), trim_and_upper("listed_code"), 1
    )
    pairs = (
        candidates.drop("pattern")
        .distinct()
        .select("unknown_code", "listed_code", distance.alias("edits"), "readings")
    )
    return pairs.filter(F.col("edits") >= 0)


def _wildcard_patterns(codes: DataFrame, code_column: str) -> DataFrame:
    code, pos = F.col("plain"), F.col("cut")
    positions = (
        codes.withColumn("plain", trim_and_upper("route_code"))
        .filter(code != "")
        .withColumn("cut", F.explode(F.sequence(F.lit(0), F.length(code))))
    )
    insertion, substitution = (
        F.xxhash64(pos, F.left(code, pos), F.substr(code, pos + 1 + skip))
        for skip in (0, 1)
    )
    patterns = positions.withColumn(
        "pattern", F.explode(F.array(insertion, substitution))
    )
    return patterns.drop("plain", "cut").withColumnRenamed("route_code", code_column)
