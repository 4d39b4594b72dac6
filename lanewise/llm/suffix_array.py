"""Suffix array construction for a shard using SA-IS (Nong, Zhang and Chan, 2009), and its permuted LCP array."""

from __future__ import annotations

import numpy as np

_MAX_COMPARISON_BATCH_SIZE = 256
_MIN_VECTORIZED_SIZE = 128


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order. ``text`` must end with a unique 0 sentinel.

    A suffix is *S-type* if it sorts before the next suffix and *L-type* otherwise. An S-type suffix preceded
    by an L-type suffix is *leftmost S-type* (LMS). Sorting the LMS suffixes induces the order of all others.
    To sort them, rank the LMS substrings by induced sorting, then recurse on the reduced text of ranks.
    """
    counts = np.bincount(text)
    if len(counts) == len(text) and counts.all():
        suffix_array = np.empty(len(text), np.int32)
        suffix_array[text] = np.arange(len(text), dtype=np.int32)
        return suffix_array
    is_s_type = _classify_suffixes(text)
    is_lms = np.concatenate(([False], is_s_type[1:] & ~is_s_type[:-1]))
    lms_starts = np.flatnonzero(is_lms).astype(np.int32)
    initial_order = _induced_sort(
        text, counts, is_s_type, lms_starts[np.argsort(text[lms_starts], kind="stable")]
    )
    ranks = _rank_substrings(text, lms_starts, initial_order[is_lms[initial_order]])
    return _induced_sort(text, counts, is_s_type, lms_starts[build_suffix_array(ranks)])


def compute_permuted_lcp(text: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return, in text order, each suffix's longest common prefix length with its predecessor in ``suffix_array``.

    If both suffixes are preceded by the same symbol, the value is one less than at the previous position
    (Kärkkäinen, Manzini and Puglisi, 2009). Only the remaining positions need explicit comparison.
    """
    predecessors = np.empty_like(suffix_array)
    predecessors[suffix_array] = np.roll(suffix_array, 1)
    positions = np.flatnonzero(np.roll(text, 1) != text[predecessors - 1])
    padded = np.concatenate((text, np.zeros(_MAX_COMPARISON_BATCH_SIZE, text.dtype)))
    match_ends = np.zeros_like(suffix_array)
    offset = 0
    width = 8
    match_ends[-1] = len(text) - 1
    while len(positions):
        windows = np.lib.stride_tricks.sliding_window_view(padded[offset:], width)
        mismatches = windows[positions] != windows[predecessors[positions]]
        first_mismatch = mismatches.argmax(axis=1)
        match_ends[positions] = positions + offset + first_mismatch
        positions = positions[(first_mismatch == 0) & ~mismatches[:, 0]]
        offset = offset + width
        width = min(2 * width, _MAX_COMPARISON_BATCH_SIZE)
    return np.maximum.accumulate(match_ends) - np.arange(
        len(text), dtype=suffix_array.dtype
    )


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes. A run of equal symbols is classified by the symbol that follows it."""
    run_ends = np.flatnonzero(text[1:] != text[:-1])
    return np.append(
        np.repeat(text[run_ends] < text[run_ends + 1], np.diff(run_ends, prepend=-1)),
        True,
    )


def _induced_sort(
    text: np.ndarray, counts: np.ndarray, is_s_type: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Place the sorted LMS suffixes at their bucket ends, then induce the L-type and S-type suffixes in turn."""
    bucket_ends = np.cumsum(counts)
    s_type_counts = np.bincount(text[is_s_type], minlength=len(counts))
    section_sizes = np.column_stack((counts - s_type_counts, s_type_counts)).ravel()
    is_s_slot = np.repeat(np.tile([False, True], len(counts)), section_sizes)
    order = np.zeros(len(text), np.int32)
    lms_ends = np.cumsum(np.bincount(text[sorted_lms], minlength=len(counts)))
    order[(bucket_ends - lms_ends)[text[sorted_lms]] + np.arange(len(sorted_lms))] = (
        sorted_lms
    )
    _induce_pass(text, order, ~is_s_slot, bucket_ends - counts, ~is_s_type)
    order = order[::-1].copy()
    _induce_pass(
        text,
        order,
        np.append(is_s_slot[:0:-1], False),
        len(text) - bucket_ends,
        is_s_type,
    )
    return order[::-1].copy()


def _induce_pass(
    text: np.ndarray,
    order: np.ndarray,
    is_empty: np.ndarray,
    heads: np.ndarray,
    type_mask: np.ndarray,
) -> None:
    """Scan ``order`` once, placing each suffix's predecessor at its bucket head if ``type_mask`` selects it.

    Entries before the next empty slot are already final, so they are processed in one vectorized step.
    When that range is short, as in a run of one symbol, a scalar loop over the next few slots is faster.
    """
    empty_flags = bytearray(is_empty)
    is_empty = np.frombuffer(empty_flags, np.uint8)
    offsets = np.arange(len(text))
    induce_mask = np.concatenate(([False], type_mask[:-1]))
    text_view, order_view, heads_view, induce_view = map(
        memoryview, (text, order, heads, induce_mask)
    )
    start = 0
    while (end := empty_flags.find(1, start)) >= 0:
        if end - start < _MIN_VECTORIZED_SIZE:
            end = start + _MIN_VECTORIZED_SIZE
            for suffix in order_view[start:end]:
                if induce_view[suffix]:
                    symbol = text_view[suffix - 1]
                    slot = heads_view[symbol]
                    order_view[slot], empty_flags[slot], heads_view[symbol] = (
                        suffix - 1,
                        0,
                        slot + 1,
                    )
        else:
            scanned = order[start:end]
            induced = scanned.compress(induce_mask.take(scanned)) - 1
            symbols = text.take(induced)
            bucket_order = symbols.argsort(kind="stable")
            symbols = symbols.take(bucket_order)
            bounds = np.concatenate(
                ([True], symbols[1:] != symbols[:-1], [True])
            ).nonzero()[0]
            buckets = symbols.take(bounds[:-1])
            sizes = bounds[1:] - bounds[:-1]
            slots = (heads.take(buckets) - bounds[:-1]).repeat(sizes) + offsets[
                : len(symbols)
            ]
            order[slots], is_empty[slots] = induced.take(bucket_order), 0
            heads[buckets] += sizes
        start = end


def _rank_substrings(
    text: np.ndarray, lms_starts: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Return the ranks of the LMS substrings in text order. Each spans one LMS position to the next."""
    lms_indices = np.empty(len(text), np.int32)
    lms_indices[lms_starts] = np.arange(len(lms_starts), dtype=np.int32)
    lms_indices = lms_indices[sorted_lms]
    lengths = np.diff(lms_starts, append=lms_starts[-1])[lms_indices] + 1
    is_new_rank = lengths != np.roll(lengths, 1)
    is_new_rank[0] = True
    if len(ties := np.flatnonzero(~is_new_rank)):
        sizes = lengths[ties]
        starts = np.cumsum(sizes, dtype=np.int32) - sizes
        offsets = np.arange(starts[-1] + sizes[-1], dtype=np.int32)
        current, previous = (
            text[np.repeat(sorted_lms[idx] - starts, sizes) + offsets]
            for idx in (ties, ties - 1)
        )
        is_new_rank[ties] = np.logical_or.reduceat(current != previous, starts)
    # Use the smallest dtype, since numpy radix-sorts narrow integers.
    ranks = np.empty(len(lms_starts), np.min_scalar_type(is_new_rank.sum()))
    ranks[lms_indices] = np.cumsum(is_new_rank) - 1
    return ranks
