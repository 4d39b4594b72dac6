"""Exact deduplication using composable polynomial fingerprints, verified chunk by chunk.

A text's fingerprint is the sum of ``byte[i] * base**i`` modulo a prime. The fingerprint of a concatenation
``a + b`` is therefore ``fingerprint(a) + fingerprint(b) * base**len(a)``. This lets the chunks of a
large text be hashed by different tasks, shifted by their byte offsets, and summed.

Texts with the same length and fingerprint are then compared by aggregating the distinct chunks at each
position. Map-side aggregation reduces any number of copies to one per task before the
shuffle. A group whose chunks differ at any position is a hash collision, and is rehashed with another base.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.llm.arrays import index_range, let
from lanewise.llm.corpus import (
    KEY_TYPE,
    build_sparse_lookup,
    min_key,
    select_keyed_texts,
    keep_group_representatives,
    join_results,
)
from lanewise.llm.tasks import map_rows
from lanewise.operators.lookup import Lookup, SparseLookup
from lanewise.operators.rows import union_all
from lanewise.session import checkpoint

CHUNK_BYTES = 1 << 16
PRIME = (1 << 61) - 1

# Up to this size, the dot product of a chunk's bytes with the 32-bit halves of the powers fits in 64 bits.
_MAX_CHUNK_BYTES = 1 << 24
_GROUP_COLUMNS = ["n_bytes", "fingerprint"]


def normalise_spaces(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to one space. The pattern skips single spaces."""
    return F.regexp_replace(text, r"\s(?:\s++|(?<! ))", " ")


def mark_exact_duplicates(
    docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, prime: int = PRIME
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept``, grouping texts that are equal after whitespace normalisation.

    Each group keeps the document with the smallest id; nulls sort last, and ties are
    broken by text hash. Null and empty texts form one group. ``group_size`` counts rows, and
    duplicate rows get the same result. Texts are compared in full, regardless of length. Output columns
    replace existing columns of the same name, and an empty corpus returns no rows.
    """

    def derive_columns(member: Column) -> dict[str, Column]:
        return {
            "keep_id": F.coalesce(member["keep_id"], F.col("doc_id")),
            "group_size": F.coalesce(member["group_size"], F.lit(1)),
            "kept": F.coalesce(member["kept"], F.lit(True)),
        }

    members_df = _find_duplicate_members(select_keyed_texts(docs), chunk_bytes, prime)
    is_representative = F.col("key") == F.col("keeper")
    results_df = members_df.select(
        "key",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        is_representative.alias("kept"),
    )
    return join_results(docs, results_df, derive_columns, SparseLookup)


def drop_exact_duplicates(
    docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, prime: int = PRIME
) -> DataFrame:
    """Return one row per document kept by ``mark_exact_duplicates``, with all columns unchanged."""
    return keep_group_representatives(
        docs, _find_duplicate_members(select_keyed_texts(docs), chunk_bytes, prime)
    )


def compute_fingerprints(
    texts_df: DataFrame, base: int, chunk_bytes: int = CHUNK_BYTES, prime: int = PRIME
) -> DataFrame:
    """Return (key, n_rows, n_bytes, fingerprint) per normalised text. ``chunk_bytes`` does not affect the result."""
    if not 0 < chunk_bytes <= _MAX_CHUNK_BYTES:
        raise ValueError(f"chunk_bytes must be from 1 to {_MAX_CHUNK_BYTES}")
    is_large = F.octet_length("text") > chunk_bytes
    repartitioned_df = _split_into_chunks(
        texts_df.filter(is_large), ["key"], chunk_bytes
    ).repartition("key", "chunk_no")
    chunks_df = _split_into_chunks(
        texts_df.filter(~is_large), ["key"], chunk_bytes
    ).union(repartitioned_df)
    schema = f"key {KEY_TYPE}, chunk_no int, n_bytes long, term long"
    terms_df = map_rows(
        chunks_df,
        partial(_hash_chunks, base=base, chunk_bytes=chunk_bytes, prime=prime),
        schema,
    )
    totals_df = terms_df.groupBy("key").agg(
        F.count_if(F.col("chunk_no") == 0).alias("n_rows"),
        F.sum("n_bytes").alias("n_bytes"),
        F.sum(F.col("term").cast("decimal(38, 0)")).alias("terms"),
    )
    # Each duplicate row contributes the same terms, so divide the totals by the row count.
    fingerprint_expr = f"terms % (n_rows * {prime}BD) div n_rows AS fingerprint"
    return totals_df.selectExpr(
        "key", "n_rows", "n_bytes div n_rows AS n_bytes", fingerprint_expr
    )


def _find_duplicate_members(
    texts_df: DataFrame, chunk_bytes: int, prime: int
) -> DataFrame:
    """Return (key, n_rows, keeper, group_size) for every document whose text appears in more than one row."""
    verified_dfs = []
    for attempt in count():
        fingerprints_df = checkpoint(
            compute_fingerprints(
                texts_df, random.Random(attempt).randrange(2, prime), chunk_bytes, prime
            )
        )
        groups_df = fingerprints_df.groupBy(*_GROUP_COLUMNS).agg(
            min_key().alias("keeper"), F.sum("n_rows").alias("group_size")
        )
        member_lookup = build_sparse_lookup(
            Lookup(groups_df.filter(F.col("group_size") > 1), _GROUP_COLUMNS).join(
                fingerprints_df
            )
        )
        candidates_df = member_lookup.join(texts_df)
        collision_lookup = Lookup(
            _find_hash_collisions(candidates_df, chunk_bytes), _GROUP_COLUMNS
        )
        if not collision_lookup.count:
            return union_all([*verified_dfs, member_lookup.table]).drop(*_GROUP_COLUMNS)
        verified_dfs.append(collision_lookup.join(member_lookup.table, "left_anti"))
        texts_df = checkpoint(
            collision_lookup.join(candidates_df, "left_semi").select("key", "text")
        )


def _find_hash_collisions(candidates_df: DataFrame, chunk_bytes: int) -> DataFrame:
    counts_df = (
        _split_into_chunks(candidates_df, _GROUP_COLUMNS, chunk_bytes)
        .distinct()
        .groupBy(*_GROUP_COLUMNS, "chunk_no")
        .count()
    )
    return counts_df.filter(F.col("count") > 1).select(*_GROUP_COLUMNS).distinct()


def _split_into_chunks(
    texts_df: DataFrame, passthrough_columns: list[str], chunk_bytes: int
) -> DataFrame:
    """Explode each normalised text's UTF-8 bytes into (chunk_no, chunk) rows. An empty text has one empty chunk."""

    def split_bytes(data: Column) -> Column:
        indices = index_range(
            F.greatest(F.ceil(F.octet_length(data) / chunk_bytes), F.lit(1))
        )
        return F.transform(
            indices,
            lambda index: F.substring(data, index * chunk_bytes + 1, chunk_bytes),
        )

    chunks = let(normalise_spaces(F.col("text")).cast("binary"), split_bytes)
    return texts_df.select(
        *passthrough_columns, F.posexplode(chunks).alias("chunk_no", "chunk")
    )


def _hash_chunks(
    chunks: Iterator[tuple], base: int, chunk_bytes: int, prime: int
) -> Iterator[tuple]:
    """Yield each chunk's polynomial hash, multiplied by ``base`` to the power of its byte offset."""
    powers, low, high = [1], np.ones(1, np.uint64), np.zeros(1, np.uint64)
    for key, chunk_no, chunk in chunks:
        while len(powers) < len(chunk):
            multiplier = powers[-1] * base
            powers += [power * multiplier % prime for power in powers]
            high, low = np.divmod(np.array(powers, np.uint64), np.uint64(1 << 32))
        values = np.frombuffer(chunk, np.uint8).astype(np.uint64)
        chunk_hash = (int(values @ high[: len(chunk)]) << 32) + int(
            values @ low[: len(chunk)]
        )
        yield key, chunk_no, len(chunk), chunk_hash * pow(
            base, chunk_no * chunk_bytes, prime
        ) % prime
