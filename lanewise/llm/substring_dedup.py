"""Exact substring deduplication: remove every long repeated passage using sharded suffix arrays.

A *window* is any ``min_bytes`` consecutive bytes of a text. Sharding co-locates identical windows:

1. A window's *anchor* (minimizer) is the minimum hash of its fixed-length substrings. Identical windows have
   the same anchor, and adjacent windows usually share one, so a text reduces to a short list of *runs* of windows.
2. A run with a unique anchor contains no duplicates, so its bytes are never shuffled. Other runs are assigned
   to the shard of one occurrence of their anchor, so that duplicates are shuffled as long contiguous segments.
3. A suffix array is built for each shard. Adjacent suffixes with a common prefix of ``min_bytes`` are duplicates.
4. A skewed anchor with more runs than fit in a shard is split across several. Each forwards one occurrence of
   every distinct window to the next pass, which hashes longer substrings to distinguish more windows.

Hashes are used only for partitioning. Window equality is always checked on the actual bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, count, groupby, pairwise
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.llm.arrays import index_range, let, total
from lanewise.llm.corpus import (
    KEY_TYPE,
    build_sparse_lookup,
    select_keyed_texts,
    text_or_empty,
    join_results,
)
from lanewise.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from lanewise.llm.tasks import map_rows
from lanewise.operators.lookup import Lookup, SparseLookup
from lanewise.operators.rows import union_all
from lanewise.session import checkpoint, checkpoint_with_metrics

MIN_BYTES = 400
RUNS_PER_SHARD = 512

# Low-frequency anchors are sharded by text block. The product of these two values bounds the size of such a shard.
_FEW_RUNS = 32
_BLOCK_BYTES = 4096
# Small shards are batched into one suffix array of roughly this many bytes.
_BYTES_PER_ARRAY = 1 << 20
_WINDOW_HASH_BATCH_SIZE = 1 << 16
# Each pass divides the number of candidate anchors per window by this factor.
_NARROWING_FACTOR = 8
_SEPARATOR = b"\xff"
_ODD_FACTORS = tuple(
    np.random.default_rng(0).integers(1 << 64, size=64, dtype=np.uint64) | 1
)


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = MIN_BYTES, runs_per_shard: int = RUNS_PER_SHARD
) -> DataFrame:
    """Deduplicate passages, adding ``removed_spans``, ``n_bytes``, ``n_removed``, ``kept_bytes`` and ``kept_text``.

    A UTF-8 byte is removed if it is in a window of ``min_bytes`` bytes that also occurs at another position, in
    any text. All occurrences are removed, so no tie-breaking is needed. ``removed_spans`` holds the merged
    (start, end) spans, with exclusive ends. Removal can split a character, which ``kept_text`` shows as U+FFFD.

    Null and empty texts have zero bytes. Duplicate rows match each other, so their text is removed if it is
    long enough, regardless of id. Long texts are distributed across many shards. Existing columns with the same
    names as the output columns are overwritten, and an empty corpus returns no rows. ``runs_per_shard`` bounds
    per-task memory and does not affect the results.
    """
    if min_bytes < 1 or runs_per_shard < 2:
        raise ValueError("min_bytes must be at least 1, and runs_per_shard at least 2")

    def build_output_columns(result: Column) -> dict[str, Column]:
        spans = F.coalesce(result["spans"], F.array())
        remaining_text = F.when(result.isNull(), text_or_empty()).otherwise(
            _remove_spans(text_or_empty(), spans)
        )
        return {
            "removed_spans": spans,
            "n_bytes": F.octet_length(text_or_empty()).cast("long"),
            "n_removed": total(
                F.transform(spans, lambda span: span["end"] - span["start"])
            ),
            "kept_bytes": remaining_text.cast("binary"),
            "kept_text": F.make_valid_utf8(remaining_text),
        }

    texts = select_keyed_texts(docs).withColumn("text", F.col("text").cast("binary"))
    return join_results(
        docs,
        _merge_spans(_find_repeated_spans(texts, min_bytes, runs_per_shard)),
        build_output_columns,
        SparseLookup,
    )


def _find_repeated_spans(
    texts: DataFrame, min_bytes: int, runs_per_shard: int
) -> DataFrame:
    """Return possibly overlapping (key, start, end) rows that cover exactly the bytes of duplicate windows."""
    choices = min_bytes - max(min_bytes // 3, 1) + 1
    segments = _build_initial_segments(texts, min_bytes, choices, runs_per_shard)
    spans_by_pass = []
    for pass_number in count(1):
        choices = max(choices // _NARROWING_FACTOR, 1)
        partitioned = segments.select(
            "shard", "is_split", "key", "start", "data"
        ).repartition("shard")
        search = partial(_search_shards, min_bytes=min_bytes, next_choices=choices)
        schema = f"key {KEY_TYPE}, start int, end int, anchor long, data binary"
        results = map_rows(
            partitioned.sortWithinPartitions("shard", "key", "start"), search, schema
        )
        results, n_pending_runs = checkpoint_with_metrics(results, F.count("anchor"))
        spans_by_pass.append(
            results.filter(F.col("anchor").isNull()).select("key", "start", "end")
        )
        if not n_pending_runs:
            return union_all(spans_by_pass)
        runs = results.filter(F.col("anchor").isNotNull())
        segments = _assign_shards(runs, Lookup, 0, runs_per_shard, pass_number)


def _build_initial_segments(
    texts: DataFrame, min_bytes: int, choices: int, runs_per_shard: int
) -> DataFrame:
    """Return the bytes of all runs with a non-unique anchor, merging adjacent runs in the same shard into segments."""
    schema = f"key {KEY_TYPE}, anchor array<long>, start array<int>, stop array<int>"
    anchored = checkpoint(
        map_rows(
            texts, partial(_anchor_texts, min_bytes=min_bytes, choices=choices), schema
        )
    )
    runs = anchored.select("key", F.inline(F.arrays_zip("anchor", "start", "stop")))
    sharded_runs = _assign_shards(
        runs, SparseLookup, min(_FEW_RUNS, runs_per_shard), runs_per_shard, 0
    )
    run = F.struct("start", "stop", "shard", "is_split", "may_join")
    segments_by_key = sharded_runs.groupBy("key").agg(
        let(F.sort_array(F.collect_set(run)), _merge_adjacent_runs).alias("stretches")
    )

    def extract_segments(text: Column) -> Column:
        def attach_data(segment: Column) -> Column:
            length = segment["stop"] - segment["start"] + min_bytes - 1
            return segment.withField(
                "data", F.substring(text, segment["start"] + 1, length)
            )

        return F.transform("stretches", attach_data)

    return (
        build_sparse_lookup(segments_by_key)
        .join(texts)
        .select("key", F.inline(let(F.col("text"), extract_segments)))
    )


def _assign_shards(
    runs: DataFrame,
    lookup_cls: type[Lookup],
    rare_threshold: int,
    runs_per_shard: int,
    seed: int,
) -> DataFrame:
    """Return runs with a non-unique anchor, adding ``shard`` and ``is_split`` (the anchor is salted across shards)."""
    block_hash = F.xxhash64("key", F.floor(F.col("start") / _BLOCK_BYTES))
    anchor_stats = runs.groupBy("anchor").agg(
        F.count("*").alias("n_runs"), F.min(block_hash).alias("block")
    )
    n_runs = F.col("n_runs")
    salted_shard = F.xxhash64(
        "anchor",
        F.pmod(F.hash(F.lit(seed), "key", "start"), F.ceil(n_runs / runs_per_shard)),
    )
    shard_cols = {
        "shard": F.when(n_runs <= rare_threshold, F.col("block")).otherwise(
            salted_shard
        ),
        "is_split": n_runs > runs_per_shard,
        "may_join": n_runs <= rare_threshold,
    }
    return (
        lookup_cls(anchor_stats.filter(n_runs > 1), ["anchor"])
        .join(runs)
        .withColumns(shard_cols)
    )


def _merge_adjacent_runs(runs: Column) -> Column:
    """Merge a text's sorted runs where they are adjacent and share both a block and a shard."""

    def can_merge(run: Column, next_run: Column) -> Column:
        same_block = F.floor(run["start"] / _BLOCK_BYTES) == F.floor(
            next_run["start"] / _BLOCK_BYTES
        )
        adjacent_in_shard = (run["stop"] == next_run["start"]) & (
            run["shard"] == next_run["shard"]
        )
        return F.coalesce(
            run["may_join"] & adjacent_in_shard & same_block, F.lit(False)
        )

    first_runs = F.filter(
        runs, lambda run, index: ~can_merge(F.get(runs, index - 1), run)
    )
    last_runs = F.filter(
        runs, lambda run, index: ~can_merge(run, F.get(runs, index + 1))
    )
    return F.zip_with(
        first_runs,
        last_runs,
        lambda first, last: first.withField("stop", last["stop"]).dropFields(
            "may_join"
        ),
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans, returning one sorted array per key."""
    window_spec = Window.partitionBy("key").orderBy("start", "end")
    max_prev_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.distinct().withColumn(
        "opens", F.coalesce(F.col("start") > max_prev_end, F.lit(True))
    )
    numbered = flagged.withColumn("number", F.count_if("opens").over(window_spec))
    merged = numbered.groupBy("key", "number").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Concatenate the bytes outside the spans into a string, which may be invalid UTF-8."""

    def extract_gaps(data: Column) -> Column:
        def extract_gap(index: Column) -> Column:
            start = F.zeroifnull(F.get(spans, index - 1)["end"])
            end = F.coalesce(F.get(spans, index)["start"], F.octet_length(data))
            return F.substring(data, start + 1, end - start).cast("string")

        return F.transform(index_range(F.size(spans) + 1), extract_gap)

    return F.concat_ws("", let(text.cast("binary"), extract_gaps))


def _anchor_texts(
    rows: Iterator[tuple], min_bytes: int, choices: int
) -> Iterator[tuple]:
    for key, text in rows:
        for offset in range(0, len(text) - min_bytes + 1, _WINDOW_HASH_BATCH_SIZE):
            anchors, bounds = _find_anchor_runs(
                text[offset : offset + _WINDOW_HASH_BATCH_SIZE + min_bytes - 1],
                min_bytes,
                choices,
            )
            bounds = (bounds + offset).astype(np.int32)
            yield key, anchors, bounds[:-1], bounds[1:]


def _find_anchor_runs(
    data: bytes, min_bytes: int, choices: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor of each run of windows in ``data``, and the run boundaries as window indices.

    A run can contain two identical windows only if its anchor slides out of the window while another
    occurrence remains inside. The run is split where this first happens, so that the anchor counts as
    non-unique, and then at intervals to limit the run length.
    """
    hashes = _hash_substrings(data, min_bytes - choices + 1)
    min_hashes = _widen_windows(hashes, 1, choices, np.minimum)
    is_boundary = min_hashes[1:] != min_hashes[:-1]
    if len(
        tie_positions := np.flatnonzero(
            (hashes[: len(is_boundary)] == min_hashes[:-1]) & ~is_boundary
        )
    ):
        is_first = (np.diff(tie_positions // choices) != 0) | (
            np.diff(min_hashes[tie_positions]) != 0
        )
        is_boundary[tie_positions[0]] = is_boundary[tie_positions[1:][is_first]] = True
    bounds = np.concatenate(([0], np.flatnonzero(is_boundary) + 1, [len(min_hashes)]))
    return min_hashes[bounds[:-1]].view(np.int64), bounds


def _hash_substrings(data: bytes, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes by combining overlapping machine words."""

    def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        # With the same factor at every step, texts that differ only in the order of their words could collide.
        return left * next(factors) + right

    word_size = 8 if length >= 8 else 1
    factors = iter(_ODD_FACTORS)
    word_hashes = np.ndarray(
        len(data) - word_size + 1, f"<u{word_size}", data, strides=(1,)
    ) * next(factors)
    return _widen_windows(
        word_hashes ^ (word_hashes >> 29), word_size, length, combine_hashes
    )


def _widen_windows(
    values: np.ndarray, current_width: int, width: int, combine: Callable
) -> np.ndarray:
    """Extend sliding-window aggregates from ``current_width`` to ``width`` positions by repeated doubling."""
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


@dataclass
class _Segment:
    """Consecutive windows of one text, with the number of identical segments in the same shard."""

    key: dict
    start: int
    data: bytes
    is_split: bool
    copies: int = 0

    def span(self, start: int, end: int) -> tuple:
        return self.key, self.start + start, self.start + end, None, None


def _search_shards(
    rows: Iterator[tuple], min_bytes: int, next_choices: int
) -> Iterator[tuple]:
    """Yield duplicate spans (null anchor) and the runs of split anchors for the next pass (non-null anchor).

    Identical segments are added to the suffix array once, with their count. A shard that contains only
    duplicated segments and no split anchors skips the suffix array search.
    """
    batch: list[_Segment] = []
    batch_bytes = 0
    for _shard, shard_rows in groupby(rows, itemgetter(0)):
        unique_segments: dict[bytes, _Segment] = {}
        for _, is_split, key, start, data in shard_rows:
            segment = unique_segments.setdefault(
                data, _Segment(key, start, data, is_split)
            )
            segment.copies += 1
            if segment.copies > 1:
                yield key, start, start + len(data), None, None
        if any(
            segment.is_split or segment.copies == 1
            for segment in unique_segments.values()
        ):
            batch += unique_segments.values()
            batch_bytes += sum(map(len, unique_segments))
        else:
            yield from (
                segment.span(0, len(data)) for data, segment in unique_segments.items()
            )
        if batch_bytes >= _BYTES_PER_ARRAY:
            yield from _search_segments(batch, min_bytes, next_choices)
            batch, batch_bytes = [], 0
    if batch:
        yield from _search_segments(batch, min_bytes, next_choices)


def _search_segments(
    segments: list[_Segment], min_bytes: int, next_choices: int
) -> Iterator[tuple]:
    concatenated = np.frombuffer(
        _SEPARATOR.join(segment.data for segment in segments), np.uint8
    )
    text = np.append(concatenated.astype(np.uint16) + 1, np.uint16(0))
    offsets = accumulate((len(segment.data) + 1 for segment in segments), initial=0)
    window_slices = [
        slice(offset, next_offset - min_bytes)
        for offset, next_offset in pairwise(offsets)
    ]
    copy_counts = np.zeros(len(text), np.int32)
    for window_slice, segment in zip(window_slices, segments, strict=True):
        copy_counts[window_slice] = segment.copies
    is_duplicate, is_representative = _compare_windows(text, copy_counts, min_bytes)
    for window_slice, segment in zip(window_slices, segments, strict=True):
        for low, high in _true_ranges(is_duplicate[window_slice]):
            yield segment.span(low, high + min_bytes - 1)
        for low, high in (
            _true_ranges(is_representative[window_slice]) if segment.is_split else ()
        ):
            anchors, bounds = _find_anchor_runs(
                segment.data[low : high + min_bytes - 1], min_bytes, next_choices
            )
            for anchor, (start, stop) in zip(
                anchors.tolist(), pairwise((bounds + low).tolist()), strict=True
            ):
                yield segment.key, segment.start + start, None, anchor, segment.data[
                    start : stop + min_bytes - 1
                ]


def _compare_windows(
    text: np.ndarray, copy_counts: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks over start positions: duplicate windows, and one representative of each distinct window.

    ``copy_counts`` is 0 at positions too close to the end of a segment for a window to start.
    """
    suffix_array = build_suffix_array(text)
    group_ids = np.cumsum(
        (compute_permuted_lcp(text, suffix_array) < min_bytes)[suffix_array],
        dtype=np.int32,
    )
    is_window = (copy_counts > 0)[suffix_array]
    starts = suffix_array[is_window]
    group_ids = group_ids[is_window]
    matches_previous = np.concatenate(
        ([False], group_ids[1:] == group_ids[:-1], [False])
    )
    is_duplicate = copy_counts > 1
    is_representative = np.zeros(len(text), bool)
    is_duplicate[starts[matches_previous[:-1] | matches_previous[1:]]] = True
    is_representative[starts[~matches_previous[:-1]]] = True
    return is_duplicate, is_representative


def _true_ranges(mask: np.ndarray) -> list[list[int]]:
    padded = np.concatenate(([False], mask, [False]))
    return np.flatnonzero(padded[1:] != padded[:-1]).reshape(-1, 2).tolist()
