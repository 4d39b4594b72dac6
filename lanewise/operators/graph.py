"""Connected components and shortest paths over (origin, destination) edges, implemented as iterative joins.

Both run to convergence and checkpoint every iteration, so losing an executor costs only one iteration.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.operators.lookup import Lookup, SparseLookup
from lanewise.operators.rows import filter_not_null, union_all
from lanewise.session import checkpoint, checkpoint_with_metrics, checkpoints_as_tables

# Compact the accumulated paths into a single table after this many iterations have appended to them.
_PASSES_PER_MERGE = 8
# Extra relaxation steps per iteration when the edges are small enough to broadcast, and so cheap to join.
_EXTRA_STEPS = 3


def connected_components(links: DataFrame) -> DataFrame:
    """Return one (place, component) row per vertex, where ``component`` is a representative vertex.

    Each iteration contracts every vertex into its lowest-hash neighbour, itself included. This shrinks
    the graph by a constant factor regardless of topology, so even a long chain converges quickly.
    """
    with checkpoints_as_tables(links.sparkSession):
        return _merge_neighbours(links)


def _merge_neighbours(links: DataFrame) -> DataFrame:
    edges, num_remaining = _to_undirected(
        links.select("origin", "destination").toDF("component", "other")
    )
    assignments = edges.select(
        F.col("component").alias("place"), "component"
    ).distinct()
    for seed in count():
        if not num_remaining:
            break
        candidates = edges.select(
            "component", F.explode(F.array("component", "other")).alias("choice")
        )
        merges = Lookup(
            candidates.groupBy("component").agg(
                F.min_by("choice", F.xxhash64(F.lit(seed), "choice")).alias("merged")
            ),
            ["component"],
        )
        assignments = merges.join(assignments, "left").select(
            "place", F.coalesce("merged", "component").alias("component")
        )
        if not merges.is_small:
            assignments = checkpoint(assignments)
        edges = edges.filter(F.col("component") < F.col("other"))
        for _endpoint in range(2):
            edges = merges.join(edges).select(
                F.col("other").alias("component"), F.col("merged").alias("other")
            )
        edges, num_remaining = _to_undirected(
            edges.filter(F.col("component") != F.col("other"))
        )
    return assignments


def _to_undirected(edges: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct edges in both directions, and the count of those that are not self-loops."""
    reversed_edge = F.struct(
        F.col("other").alias("component"), F.col("component").alias("other")
    )
    undirected = edges.select(
        F.inline(F.array(F.struct("component", "other"), reversed_edge))
    ).distinct()
    return checkpoint_with_metrics(
        undirected, F.count_if(F.col("component") != F.col("other"))
    )


def shortest_paths(links: DataFrame, sources: DataFrame) -> DataFrame:
    """Return (place, cost, links) for each vertex reachable from ``sources`` over directed edges of positive ``cost``.

    The ``links`` column is the lowest edge count among the minimum-cost paths. Shortcuts are added first, so
    a chain of length n takes O(log n) iterations. Each iteration checkpoints only its frontier of candidate
    paths, and shuffles edges and known paths only for the vertices that it reaches.
    """
    with checkpoints_as_tables(links.sparkSession):
        return _compute_shortest_paths(_with_shortcuts(links), sources)


def _compute_shortest_paths(hops: DataFrame, sources: DataFrame) -> DataFrame:
    outgoing = Lookup(hops.withColumnRenamed("origin", "place"), ["place"])
    empty_path = F.struct(F.lit(0).cast("long").alias("cost"), F.lit(0).alias("links"))
    frontier = SparseLookup(
        sources.select("place", empty_path.alias("way")).distinct(), ["place"]
    )
    known_paths = [frontier.table.limit(0)]
    while frontier.count:
        revisited = frontier.join(
            union_all(known_paths).withColumnRenamed("way", "known_way")
        )
        unimproved = revisited.filter(F.col("known_way") <= F.col("way")).select(
            "place"
        )
        candidates = [
            _relax_edges(
                frontier.join(outgoing.table).join(unimproved, "place", "left_anti")
            )
        ]
        for _step in range(_EXTRA_STEPS if outgoing.is_small else 0):
            candidates.append(_relax_edges(outgoing.join(candidates[-1])))
        known_paths.append(frontier.table)
        if len(known_paths) > _PASSES_PER_MERGE:
            known_paths = [checkpoint(_min_cost_paths(known_paths))]
        frontier = SparseLookup(_min_cost_paths(candidates), ["place"])
    return _min_cost_paths(known_paths).select("place", "way.cost", "way.links")


def _relax_edges(paths_with_edges: DataFrame) -> DataFrame:
    extended_path = F.struct(
        *(
            (F.col(f"way.{name}") + F.col(name)).alias(name)
            for name in ("cost", "links")
        )
    )
    return paths_with_edges.groupBy(F.col("destination").alias("place")).agg(
        F.min(extended_path).alias("way")
    )


def _min_cost_paths(paths: list[DataFrame]) -> DataFrame:
    return union_all(paths).groupBy("place").agg(F.min("way").alias("way"))


def _with_shortcuts(links: DataFrame) -> DataFrame:
    """Return (origin, destination, cost, links) edges plus shortcuts over 2, 4, 8 ... edges of non-branching chains.

    A hop's first vertex after its origin is ``second``; ``following`` is its only continuation without backtracking.
    Consecutive hops are combined into one of twice the length (path doubling), unless they share the same
    ``least`` (minimum origin along the hop). That indicates a cycle, which no shortest path contains.
    """
    edges = links.filter(F.col("origin") != F.col("destination")).groupBy(
        "origin", "destination"
    )
    edges = edges.agg(F.min("cost").cast("long").alias("cost"), F.lit(1).alias("links"))
    out_degrees = edges.groupBy("origin").agg(
        F.count("*"), F.min("destination"), F.max("destination")
    )
    low_degree = out_degrees.toDF("destination", "exits", "low", "high").filter(
        F.col("exits") <= 2
    )
    successors = F.array_except(F.array("low", "high"), F.array("origin"))
    chain_cols = (
        F.col("destination").alias("second"),
        F.when(F.size(successors) == 1, successors[0]).alias("following"),
    )
    hops = edges.join(low_degree, "destination", "left").select(
        *edges.columns, *chain_cols, F.col("origin").alias("least")
    )
    hops, num_extendable = checkpoint_with_metrics(hops, F.count("following"))
    levels = [hops]
    while num_extendable:
        next_hops = hops.select("origin", "second", F.struct("*")).toDF(
            "via", "then", "next"
        )
        join_condition = (F.col("destination") == F.col("via")) & (
            F.col("following") == F.col("then")
        )
        sums = (
            (F.col(name) + F.col(f"next.{name}")).alias(name)
            for name in ("cost", "links")
        )
        min_origin = F.least("least", "next.least").alias("least")
        doubled = (
            filter_not_null(hops, "following")
            .join(next_hops, join_condition)
            .filter(F.col("least") != F.col("next.least"))
        )
        doubled = doubled.select(
            "origin", "next.destination", *sums, "second", "next.following", min_origin
        )
        hops, num_extendable = checkpoint_with_metrics(doubled, F.count("following"))
        levels.append(hops)
    return union_all(levels).select(*edges.columns)
