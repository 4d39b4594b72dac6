"""Connected components of a document graph, computed by repeatedly contracting shards of bounded size."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.llm.tasks import map_rows
from lanewise.operators.lookup import Lookup, store

EDGES_PER_SHARD = 250_000


def components(
    edges_df: DataFrame, edges_per_shard: int = EDGES_PER_SHARD, seed: int = 0
) -> Lookup:
    """Return a (node, component) lookup for all endpoints of the (node, other) edges; ``component`` is a member node.

    Edges are hash-partitioned evenly into shards, regardless of node degree. Each shard computes its local
    components, and every node takes the lowest of its local roots in a random ordering. Edges that remain between
    contracted nodes are processed recursively. Each pass is checkpointed and shrinks the graph by a constant factor.
    """
    edges_df, n_edges, _ = store(edges_df)
    n_shards = max(math.ceil(n_edges / edges_per_shard), 1)
    shard = F.pmod(F.xxhash64("node", "other"), F.lit(n_shards)).alias("shard")
    sort_keys = (
        F.xxhash64(F.lit(seed), endpoint).alias(f"{endpoint}_order")
        for endpoint in ("node", "other")
    )
    sharded_df = (
        edges_df.select(shard, "node", "other", *sort_keys)
        .repartition("shard")
        .sortWithinPartitions("shard")
    )
    node_type = edges_df.schema["node"].dataType.simpleString()
    local_roots_df = map_rows(
        sharded_df,
        _merge_shards,
        f"node {node_type}, component {node_type}, position long",
    )
    if n_shards == 1:
        return Lookup(local_roots_df.drop("position"), ["node"])
    root_lookup = Lookup(
        local_roots_df.groupBy("node").agg(
            F.min_by("component", "position").alias("component")
        ),
        ["node"],
    )
    for _endpoint in range(2):
        edges_df = root_lookup.join(edges_df).select(
            F.col("other").alias("node"), F.col("component").alias("other")
        )
    contracted_df = edges_df.filter(F.col("node") != F.col("other"))
    contracted_df = contracted_df.select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("other"),
    )
    component_lookup = components(contracted_df.distinct(), edges_per_shard, seed + 1)
    labels_df = component_lookup.join(root_lookup.table.toDF("member", "node"), "left")
    return Lookup(
        labels_df.select("member", F.coalesce("component", "node")).toDF(
            "node", "component"
        ),
        ["node"],
    )


def label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each of the ``n_nodes`` nodes with the lowest node index in its connected component."""
    roots = np.arange(n_nodes)
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _merge_shards(rows: Iterator[tuple]) -> Iterator[tuple]:
    for _shard, edges in groupby(rows, itemgetter(0)):
        endpoints = [
            endpoint
            for _, src, dst, src_key, dst_key in edges
            for endpoint in ((src_key, src), (dst_key, dst))
        ]
        nodes = sorted(set(endpoints))
        node_to_index = {node: index for index, node in enumerate(nodes)}
        endpoint_indices = np.array([node_to_index[endpoint] for endpoint in endpoints])
        roots = label_components(
            len(nodes), endpoint_indices[::2], endpoint_indices[1::2]
        )
        for (_, node), root in zip(nodes, roots.tolist(), strict=True):
            sort_key, component = nodes[root]
            yield node, component, sort_key
