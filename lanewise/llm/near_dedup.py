"""Near-duplicate detection with min-max hashing (Ji et al., 2013), verifying every edge on full shingle sets.

1. Each permutation yields both the minimum and the maximum of a set, halving the hashing cost of MinHash.
   Minima and maxima go into separate LSH bands. Their matches are slightly negatively correlated, so the
   false negative rate is no higher than with independent permutations.
2. Documents with identical shingle sets collapse into one *node*. Nodes that share a bucket join a candidate
   group (the ``site`` column) identified by a pivot: the lowest neighbour of the bucket's lowest node. The
   buckets of a duplicate cluster have few pivots, so its shingle sets are shuffled only a few times.
3. Each candidate group is split into blocks of bounded size that all include the pivot. One matrix product
   gives a block's intersection sizes, and only a spanning forest of its edges is emitted. This handles very
   large clusters of near duplicates in linear time.
4. In a group with several blocks, nodes outside the largest component may still have cross-block edges.
   Those with too many unique shingles provably cannot, and are pruned. The rest are compared with all other
   nodes in the group, block by block. This step is quadratic, but it is evenly distributed and misses no edges.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.llm.arrays import index_range
from lanewise.llm.components import components, label_components
from lanewise.llm.corpus import (
    KEY_TYPE,
    build_sparse_lookup,
    min_key,
    select_keyed_texts,
    keep_group_representatives,
    join_results,
)
from lanewise.llm.tasks import map_rows
from lanewise.operators.lookup import Lookup, SparseLookup, store
from lanewise.session import checkpoint

# A node takes up one slot in a block per this many shingles.
_SHINGLES_PER_PLACE = 2048
_SHINGLE_HASH_BATCH_SIZE = 2048
_MATRIX_CELLS = 1 << 22
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class MinMaxHashing:
    """Min-max hashing settings. Documents match if their Jaccard similarity is at least ``percent`` percent.

    Similarity is computed over shingles of ``shingle_words`` words. The number of bands, each with
    ``band_rows`` values, is chosen to keep the false negative rate at the threshold below ``miss_rate``.
    ``block_size`` bounds memory per task and does not affect results.
    """

    percent: int = 80
    shingle_words: int = 5
    band_rows: int = 6
    miss_rate: float = 1e-6
    block_size: int = 256
    seed: int = 0

    @property
    def bands(self) -> int:
        band_miss_rate = 1 - (self.percent / 100) ** self.band_rows
        return (
            2 * math.ceil(math.log(self.miss_rate) / math.log(band_miss_rate) / 2)
            if band_miss_rate
            else 2
        )

    @property
    def permutations(self) -> int:
        return self.bands * self.band_rows // 2


DEFAULT_HASHING = MinMaxHashing()


def mark_near_duplicates(
    docs: DataFrame, hashing: MinMaxHashing = DEFAULT_HASHING
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the smallest id in the connected component) and ``kept``.

    Text is split on ASCII whitespace, with A to Z lowercased. A text shorter than the shingle width forms a
    single shingle. Null, empty and blank texts have no shingles, match nothing and are kept. Null ids sort
    last, and ties on id are broken by a hash of the text. Duplicate rows get the same result. Long texts are
    not truncated. Existing output columns are overwritten, and an empty corpus returns no rows.
    """
    grouped = _find_duplicate_groups(docs, hashing)
    is_representative = F.col("key") == F.col("keeper")
    columns = (
        "n_shingles",
        F.col("keeper.doc_id").alias("component_id"),
        is_representative.alias("kept"),
    )
    return join_results(docs, grouped.select("key", *columns))


def drop_near_duplicates(
    docs: DataFrame, hashing: MinMaxHashing = DEFAULT_HASHING
) -> DataFrame:
    """Return the rows that ``mark_near_duplicates`` keeps, with columns unchanged. Duplicate rows appear once."""
    return keep_group_representatives(
        docs, store(_find_duplicate_groups(docs, hashing)).rows
    )


def hash_shingles(text: bytes, width: int) -> np.ndarray:
    """Return the distinct 64-bit shingle hashes of a UTF-8 text, in ascending order."""
    words = text.lower().split()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    n_shingles = max(len(words) - width + 1, 1)
    shingles = word_hashes[:n_shingles]
    for offset in range(1, min(width, len(words))):
        shingles = (shingles ^ (shingles >> 29)) * _ODD_MULTIPLIER + word_hashes[
            offset : offset + n_shingles
        ]
    shingles = np.sort(shingles.view(np.int64))
    return np.concatenate((shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]))


class MinMaxSigner:
    """Computes min-max signatures using permutations ``a * x + b`` of the shingles' upper 32 bits."""

    def __init__(self, hashing: MinMaxHashing):
        rng = np.random.default_rng(hashing.seed)
        self._factors, self._offsets = rng.integers(
            1 << 32, size=(2, hashing.permutations, 1), dtype=np.uint32
        )
        self._factors |= 1
        self._band_factors = (
            rng.integers(
                1 << 64, size=(hashing.bands, hashing.band_rows), dtype=np.uint64
            )
            | 1
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return all minima, then all maxima. The match rate of two signatures estimates Jaccard similarity."""
        values = (shingles >> 32).astype(np.uint32)
        minima = np.uint32(0xFFFFFFFF)
        maxima = np.uint32(0)
        for start in range(0, len(values), _SHINGLE_HASH_BATCH_SIZE):
            permuted = self._factors * values[start : start + _SHINGLE_HASH_BATCH_SIZE]
            permuted += self._offsets
            minima = np.minimum(minima, permuted.min(axis=1))
            maxima = np.maximum(maxima, permuted.max(axis=1))
        return np.concatenate((minima, maxima))

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Return one LSH bucket hash per band of the signature."""
        bands = self.signature(shingles).reshape(self._band_factors.shape)
        return (bands * self._band_factors).sum(axis=1).view(np.int64)


def _find_duplicate_groups(docs: DataFrame, hashing: MinMaxHashing) -> DataFrame:
    """Return (key, n_rows, n_shingles, keeper) per document, where ``keeper`` is its group's representative."""
    texts = select_keyed_texts(docs).withColumn("text", F.col("text").cast("binary"))
    schema = f"key {KEY_TYPE}, node binary, n_shingles long, buckets array<long>"
    signatures = checkpoint(
        map_rows(texts, partial(_compute_signatures, hashing=hashing), schema)
    )
    members = store(_build_candidate_groups(signatures)).rows
    # Pick one representative document for each node that shares a bucket with another node.
    candidates = Lookup(members.select("node").distinct(), ["node"]).join(
        signatures.select("key", "node"), "left_semi"
    )
    representatives = build_sparse_lookup(
        candidates.groupBy("node").agg(min_key().alias("key"))
    )
    node_texts = representatives.join(texts).select("node", "text").distinct()
    shingle_sets = map_rows(
        node_texts,
        partial(_compute_shingle_sets, width=hashing.shingle_words),
        "node binary, shingles array<long>",
    )
    component_lookup = _build_component_lookup(
        members, Lookup(shingle_sets, ["node"], salted=False), hashing
    )

    documents = signatures.groupBy("key", "node", "n_shingles").agg(
        F.count("*").alias("n_rows")
    )
    labelled = _with_components(documents, component_lookup)
    groups = labelled.groupBy("component").agg(
        min_key().alias("keeper"), F.count("component").alias("size")
    )
    grouped = Lookup(groups.filter(F.col("size") > 1).drop("size"), ["component"]).join(
        labelled.drop("node"), "left"
    )
    return grouped.select(
        "key", "n_rows", "n_shingles", F.coalesce("keeper", "key").alias("keeper")
    )


def _with_components(rows: DataFrame, component_lookup: Lookup) -> DataFrame:
    return store(
        component_lookup.join(rows, "left").withColumn(
            "component", F.coalesce("component", "node")
        )
    ).rows


def _compute_signatures(
    rows: Iterator[tuple], hashing: MinMaxHashing
) -> Iterator[tuple]:
    signer = MinMaxSigner(hashing)
    for key, text in rows:
        if len(shingles := hash_shingles(text, hashing.shingle_words)):
            yield key, xxhash.xxh3_128_digest(shingles), len(shingles), signer.buckets(
                shingles
            )
        else:
            yield key, None, 0, None


def _compute_shingle_sets(rows: Iterator[tuple], width: int) -> Iterator[tuple]:
    return ((node, hash_shingles(text, width)) for node, text in rows)


def _candidate_group_id(node_col: str) -> Column:
    """Return the id of the candidate group with this node as its pivot. A hash collision only merges two groups."""
    return F.xxhash64(node_col)


def _build_candidate_groups(signatures: DataFrame) -> DataFrame:
    """Return the distinct (site, node, n_shingles) rows for all buckets with more than one node."""
    entries = signatures.select(
        "node", "n_shingles", F.explode("buckets").alias("bucket")
    )
    own_group_id = _candidate_group_id("node")
    buckets = entries.groupBy("bucket").agg(
        F.min(own_group_id).alias("site"), F.max(own_group_id).alias("last")
    )
    shared_buckets = SparseLookup(
        buckets.filter(F.col("site") != F.col("last")).drop("last"), ["bucket"]
    )
    members = store(
        shared_buckets.join(entries).select("site", "node", "n_shingles").distinct()
    ).rows
    # If a node is the minimum of a bucket, its own group has the highest id of all the groups it belongs to.
    # Merge that whole group into the one with the lowest id.
    pivots = members.groupBy(own_group_id.alias("own")).agg(
        F.min("site").alias("pivot"), F.max("site").alias("site")
    )
    merges = pivots.filter(
        (F.col("site") == F.col("own")) & (F.col("pivot") < F.col("own"))
    ).drop("own")
    merged = Lookup(merges, ["site"]).join(members, "left")
    return merged.select(
        F.coalesce("pivot", "site").alias("site"), "node", "n_shingles"
    ).distinct()


def _build_component_lookup(
    members: DataFrame, shingle_sets: Lookup, hashing: MinMaxHashing
) -> Lookup:
    """Build a (node, component) lookup for nodes with at least one edge."""
    # Cap the slots per node so that a few nodes always fit in one block, regardless of text length.
    slots = F.least(
        F.ceil(F.col("n_shingles") / _SHINGLES_PER_PLACE),
        F.lit(max(hashing.block_size // 4, 1)),
    )
    members = members.select(
        "site", "node", (slots / hashing.block_size).alias("share")
    )
    block_counts = members.groupBy("site").agg(
        F.ceil(F.sum("share")).cast("int").alias("blocks")
    )
    large_groups = Lookup(block_counts.filter(F.col("blocks") > 1), ["site"])

    n_blocks = F.coalesce("blocks", F.lit(1))
    block_ids = F.when(
        F.col("site") == _candidate_group_id("node"), index_range(n_blocks)
    ).otherwise(F.array(_assign_block(n_blocks)))
    block_tiles = large_groups.join(members, "left").select(
        "site", "node", F.explode(block_ids).alias("tile")
    )
    component_lookup = components(
        _find_edges_within_tiles(block_tiles, shingle_sets, hashing.percent)
    )
    if not large_groups.count:
        return component_lookup
    candidates = large_groups.join(members, "left_semi")
    candidate_sets = SparseLookup(
        candidates.select("node").distinct(), ["node"], salted=False
    ).join(shingle_sets.table, "left_semi")
    shingle_sets = Lookup(candidate_sets, ["node"], salted=False)
    cross_tiles = _build_cross_component_tiles(
        _prune_candidates(candidates, shingle_sets, hashing.percent), component_lookup
    )
    cross_edges = _find_edges_within_tiles(cross_tiles, shingle_sets, hashing.percent)
    return components(component_lookup.table.toDF("node", "other").union(cross_edges))


def _assign_block(n_blocks: Column) -> Column:
    return F.pmod(F.hash("node", "site"), n_blocks)


def _prune_candidates(
    candidates: DataFrame, shingle_sets: Lookup, percent: int
) -> DataFrame:
    """Drop candidates that share too few shingles with all other ``shingle_sets`` combined to reach ``percent``."""
    keyed_sets = shingle_sets.table.select(
        _candidate_group_id("node").alias("owner"), "shingles"
    )
    shingles = keyed_sets.select(
        "owner",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    counts = shingles.groupBy("shingle").agg(
        F.count("*").alias("n"), *(F.min(c).alias(c) for c in ("owner", "size"))
    )
    unique_counts = counts.filter(F.col("n") == 1).groupBy("owner", "size").count()
    below_threshold = unique_counts.filter(
        100 * (F.col("size") - F.col("count")) < percent * F.col("size").cast("long")
    )
    return Lookup(below_threshold.select("owner"), ["owner"]).join(
        candidates.withColumn("owner", _candidate_group_id("node")), "left_anti"
    )


def _build_cross_component_tiles(
    candidates: DataFrame, component_lookup: Lookup
) -> DataFrame:
    """Build tiles covering every node pair in a candidate group, except pairs within its largest component.

    Nodes outside that component fill the first ``loose_blocks`` blocks, and nodes inside it fill the remaining
    ``settled_blocks``. Each tile pairs one of the former with any later block.
    """
    candidates = _with_components(candidates, component_lookup)
    component_sizes = candidates.groupBy("site", "component").agg(
        F.sum("share").alias("share")
    )
    layouts = component_sizes.groupBy("site").agg(
        F.count("*").alias("components"),
        F.max_by("component", F.struct("share", "component")).alias("largest"),
        F.ceil(F.sum("share") - F.max("share")).cast("int").alias("loose_blocks"),
        F.ceil(F.max("share")).cast("int").alias("settled_blocks"),
    )
    n_outside = F.col("loose_blocks")
    n_inside = F.col("settled_blocks")
    in_largest = F.col("component") == F.col("largest")
    partners = F.explode(
        index_range(F.when(in_largest, n_outside).otherwise(n_outside + n_inside))
    )
    paired = (
        Lookup(layouts.filter(F.col("components") > 1), ["site"])
        .join(candidates)
        .withColumn("partner", partners)
    )
    block = F.when(in_largest, n_outside + _assign_block(n_inside)).otherwise(
        _assign_block(n_outside)
    )
    tile = F.least(block, "partner").cast("long") * (n_outside + n_inside) + F.greatest(
        block, "partner"
    )
    return paired.select("site", "node", tile.alias("tile"))


def _find_edges_within_tiles(
    tiles: DataFrame, shingle_sets: Lookup, percent: int
) -> DataFrame:
    with_shingles = shingle_sets.join(tiles).select("site", "tile", "node", "shingles")
    # Tile sizes are skewed. Range partitioning balances them; hashing could send several full tiles to one task.
    partitioned = with_shingles.repartitionByRange("site", "tile").sortWithinPartitions(
        "site", "tile", "node"
    )
    return map_rows(
        partitioned,
        partial(_find_spanning_edges, percent=percent),
        "node binary, other binary",
    )


def _find_spanning_edges(rows: Iterator[tuple], percent: int) -> Iterator[tuple]:
    for _tile, members in groupby(rows, itemgetter(0, 1)):
        _, _, nodes, sets = zip(*members, strict=True)
        sizes = np.array([len(shingles) for shingles in sets])
        intersections = _compute_intersection_sizes(sets)
        is_similar = 100 * intersections >= percent * (
            sizes[:, None] + sizes - intersections
        )
        for index, root in enumerate(
            label_components(len(nodes), *np.nonzero(is_similar)).tolist()
        ):
            if root != index:
                yield nodes[index], nodes[root]


def _compute_intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes from the incidence matrix of shared shingles (valid off the diagonal)."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    set_ids = np.repeat(np.arange(len(sets)), [len(hashes) for hashes in sets])[order]
    equals_previous = np.concatenate(([False], shingles[1:] == shingles[:-1], [False]))
    is_shared = equals_previous[:-1] | equals_previous[1:]
    set_ids = set_ids[is_shared]
    columns = np.cumsum(~equals_previous[:-1][is_shared]) - 1
    intersections = np.zeros((len(sets), len(sets)), np.int64)
    batch_size = max(_MATRIX_CELLS // len(sets), 1)
    n_columns = int(columns[-1]) + 1 if len(columns) else 0
    for offset in range(0, n_columns, batch_size):
        start, end = np.searchsorted(columns, (offset, offset + batch_size))
        matrix = np.zeros((len(sets), min(batch_size, n_columns - offset)), np.float32)
        matrix[set_ids[start:end], columns[start:end] - offset] = 1
        intersections += (matrix @ matrix.T).astype(np.int64)
    return intersections
