"""Mix sources to target weights with Pareto order sampling (Rosén, 1997), using only DataFrame functions.

Each source is first replicated in full as many times as fits within its target. The remainder is sampled:
each document has an inclusion probability and is ranked by the odds of a uniform random number divided
by its inclusion odds. The sample size is measured in words, so documents are selected in rank order until
their word count is closest to the remainder. This yields one cutoff rank per source, which is applied
map-side: no text is shuffled as long as the per-source table is small enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.llm.corpus import document_key, text_or_empty, split_words
from lanewise.operators.lookup import Lookup
from lanewise.operators.rows import unique_column_name
from lanewise.session import checkpoint, shuffle_partitions

Weights = Mapping[str | None, float] | Sequence[float]


def allocate_copies(
    docs: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_copies: int = 3,
    preference: Callable[[Column], Column] = F.log1p,
    seed: int = 0,
) -> DataFrame:
    """Add ``size`` (word count), ``source_size``, ``target``, ``copies`` and ``taken`` (copies times size).

    A budget of ``total_share`` times the corpus word count is split across sources by ``weights``: either a
    mapping, where missing sources get weight 0, or a sequence cycled over the sources in code point order,
    nulls last. Each target is capped at ``max_copies`` times the source size, and the excess is redistributed
    to the other sources. A source's selected word count differs from its target by at most half the size of
    its largest document. Inclusion probabilities are proportional to ``preference(size)``, which by default
    favours full documents over stubs.

    A null source is treated as a separate source. Null and empty texts have size 0 and are only included in
    whole copies. Sampling is deterministic given ``seed``, the id and the text. Duplicate rows each count;
    they have the same rank and are sampled together, like one larger document. Long texts are never
    truncated. Existing output columns are overwritten, and an empty corpus returns no rows.
    """
    size = F.size(split_words(text_or_empty())).cast("long")
    uniform = _uniform_draw(seed)
    # Wrap the source in a struct to make the join key null-safe.
    stratum = F.struct(F.col("source").cast("string").alias("source"))
    doc_sizes = checkpoint(
        docs.select(
            stratum.alias("stratum"), size.alias("size"), uniform.alias("uniform")
        )
    )
    doc_weight = preference(F.col("size"))
    source_stats = doc_sizes.groupBy("stratum").agg(
        F.sum("size").alias("source_size"),
        F.sum(F.col("size") * doc_weight).alias("preferred_size"),
    )
    quotas = Lookup(
        _compute_quotas(
            _compute_targets(source_stats, weights, total_share, max_copies)
        ),
        ["stratum"],
    )
    ranked = quotas.join(doc_sizes).withColumn(
        "rank", _pareto_rank(F.col("uniform"), F.col("scale") * doc_weight)
    )
    plans = quotas.table.join(_compute_cutoff_ranks(ranked), "stratum", "left")

    join_key = unique_column_name(docs, "_stratum")
    plan_name = unique_column_name(docs, "_plan")
    plan_lookup = Lookup(
        plans.select(F.col("stratum").alias(join_key), F.struct("*").alias(plan_name)),
        [join_key],
    )
    joined = plan_lookup.join(docs.withColumn(join_key, stratum)).withColumn(
        "size", size
    )
    plan = F.col(plan_name)
    is_sampled = _pareto_rank(uniform, plan["scale"] * doc_weight) <= plan["cut_off"]
    copies = plan["whole_copies"] + F.when(is_sampled, 1).otherwise(0)
    allocated = joined.withColumns(
        {"source_size": plan["source_size"], "target": plan["target"], "copies": copies}
    )
    return allocated.withColumn("taken", F.col("copies") * F.col("size")).drop(
        join_key, plan_name
    )


def mix_sources(docs: DataFrame, weights: Weights, **options) -> DataFrame:
    """Repeat each row by its copy count from ``allocate_copies``, leaving all columns unchanged."""
    packed = docs.select("doc_id", "text", "source", F.struct("*").alias("row"))
    allocated = allocate_copies(packed, weights, **options)
    return allocated.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    ).select("row.*")


def _uniform_draw(seed: int) -> Column:
    """Return a deterministic uniform value in the open interval (0, 1) for each document."""
    return (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), document_key()), 12) + 0.5
    ) / float(1 << 52)


def _pareto_rank(uniform: Column, probability: Column) -> Column:
    """Return the ratio of random odds to inclusion odds: 0 if inclusion is certain, null if it is impossible."""
    odds_against = F.greatest(1 - probability, F.lit(0.0)) / probability
    return F.when(probability > 0, uniform / (1 - uniform) * odds_against)


def _source_weight(weights: Weights) -> Column:
    source = F.col("stratum.source")
    if not isinstance(weights, Mapping):
        source_index = F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return F.lit([float(weight) for weight in weights])[source_index % len(weights)]
    by_name = {
        name: float(weight) for name, weight in weights.items() if name is not None
    }
    weight_map = F.create_map(
        *(F.lit(part) for entry in by_name.items() for part in entry)
    ).cast("map<string, double>")
    return F.when(source.isNull(), float(weights.get(None, 0))).otherwise(
        F.zeroifnull(weight_map[source])
    )


def _compute_targets(
    source_stats: DataFrame, weights: Weights, total_share: float, max_copies: int
) -> DataFrame:
    """Compute targets by water-filling: each source gets its weight times a common level, up to its cap.

    Expects one row per source. Sources reach their caps in order of cap / weight. Each source gives a
    candidate level by assuming that only the preceding sources are capped. No candidate exceeds the true
    level, so their maximum is the solution.
    """
    weight = F.col("weight")
    cap = F.col("source_size").cast("double") * max_copies
    global_window = Window.partitionBy()
    cap_window = Window.orderBy(F.try_divide(cap, weight).asc_nulls_last(), "stratum")
    capped_size = F.zeroifnull(
        F.sum(cap).over(cap_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    capped_weight = F.zeroifnull(
        F.sum(weight).over(cap_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    remaining_budget = (
        total_share * F.sum("source_size").over(global_window) - capped_size
    )
    level = F.when(
        weight > 0,
        F.try_divide(
            remaining_budget, F.sum(weight).over(global_window) - capped_weight
        ),
    )
    levels = source_stats.withColumn("weight", _source_weight(weights)).withColumn(
        "level", level
    )
    return levels.withColumn(
        "target",
        F.least(cap, weight * F.zeroifnull(F.max("level").over(global_window))),
    )


def _compute_quotas(targets: DataFrame) -> DataFrame:
    """Compute whole copies, the words left to sample, and the ``scale`` from preferences to probabilities."""
    whole_copies = F.zeroifnull(F.floor(F.try_divide("target", "source_size"))).cast(
        "int"
    )
    remainder = F.col("target") - whole_copies * F.col("source_size")
    scale = F.try_divide(remainder, "preferred_size")
    quota_columns = (
        whole_copies.alias("whole_copies"),
        remainder.alias("remainder"),
        scale.alias("scale"),
    )
    return targets.select("stratum", "source_size", "target", *quota_columns)


def _compute_cutoff_ranks(ranked: DataFrame) -> DataFrame:
    """Return each source's cutoff: the highest rank with at least half its words within the remainder.

    Ranks are evenly range-partitioned, so a large source spans many tasks. The per-partition totals then
    give each partition its starting offset in the cumulative word count.
    """
    eligible = ranked.filter(F.col("rank").isNotNull())
    rank_sizes = eligible.groupBy("stratum", "remainder", "rank").agg(
        F.sum("size").alias("size")
    )
    partitioned = rank_sizes.repartitionByRange(
        shuffle_partitions(ranked.sparkSession), "stratum", "rank"
    )
    ranges = checkpoint(partitioned.withColumn("range", F.spark_partition_id()))
    totals = ranges.groupBy("stratum", "range").agg(F.sum("size").alias("size"))
    offset = F.sum("size").over(Window.partitionBy("stratum").orderBy("range")) - F.col(
        "size"
    )
    with_offsets = Lookup(
        totals.select("stratum", "range", offset.alias("before")), ["stratum", "range"]
    ).join(ranges)
    running_total = F.sum("size").over(
        Window.partitionBy("stratum", "range").orderBy("rank")
    )
    candidates = with_offsets.filter(F.col("before") <= F.col("remainder"))
    midpoints = candidates.withColumn(
        "midpoint", F.col("before") + running_total - F.col("size") / 2
    )
    sampled = midpoints.filter(F.col("midpoint") <= F.col("remainder"))
    return sampled.groupBy("stratum").agg(F.max("rank").alias("cut_off"))
