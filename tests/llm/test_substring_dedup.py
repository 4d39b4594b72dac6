from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lanewise.llm import queries
from lanewise.llm.substring_dedup import remove_repeated_passages
from lanewise.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from tests.llm.support import (
    collect_by_id,
    create_corpus_df,
    edited,
    generate_text,
    sha256,
    read_texts,
)
from tests.support import collect_sorted_rows, disable_broadcast_joins


def brute_force_substring_dedup(
    texts: dict[int, str], width: int
) -> dict[int, tuple[list, bytes]]:
    """Return each text's removed spans and remaining bytes by counting every window of `width` bytes."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    counts = Counter(
        text[start : start + width]
        for text in encoded.values()
        for start in range(len(text) - width + 1)
    )
    results = {}
    for doc_id, text in encoded.items():
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - width + 1):
            if counts[text[start : start + width]] > 1:
                duplicate_mask[start : start + width] = b"x" * width
        kept_bytes = bytes(
            byte
            for byte, is_duplicate in zip(text, duplicate_mask, strict=True)
            if not is_duplicate
        )
        results[doc_id] = (
            [match.span() for match in re.finditer(b"x+", duplicate_mask)],
            kept_bytes,
        )
    return results


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(1, 3), max_size=5).map(lambda part: part * 3), max_size=12
    ),
    st.integers(1, 30),
)
def test_suffix_array_and_lcp_match_naive_sort(parts, repeats):
    symbols = [symbol for part in parts for symbol in part] * (
        repeats if len(parts) < 4 else 1
    ) + [0]
    text = np.array(symbols, np.uint16)
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    suffix_array = build_suffix_array(text)
    assert suffix_array.tolist() == expected
    expected_lcp = [
        len(commonprefix([symbols[a:], symbols[b:]]))
        for a, b in zip(expected, expected[1:], strict=False)
    ]
    assert compute_permuted_lcp(text, suffix_array)[suffix_array].tolist() == [
        0,
        *expected_lcp,
    ]


def test_report_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    texts = read_texts(data_dir)
    expected = {
        doc_id: (
            len(texts[doc_id].encode()),
            len(texts[doc_id].encode()) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes),
        )
        for doc_id, (spans, kept_bytes) in brute_force_substring_dedup(
            texts, 400
        ).items()
    }
    with disable_broadcast_joins(spark):
        actual = collect_by_id(
            queries.repeated_passages(spark, data_dir),
            "n_bytes",
            "n_removed",
            "n_spans",
            "kept_sha256",
        )
    assert actual == expected


def test_min_length_is_exact_and_matches_may_overlap_but_not_cross_document_boundaries(
    spark,
):
    letters = "".join(random.Random(0).choices("abcdefghijklmnopqrstuvwxyz", k=1300))
    at_threshold = letters[:400]
    too_short = letters[400:799]
    split_text = letters[800:]
    texts = [
        f"1{at_threshold}2",
        f"3{at_threshold}4",
        f"5{too_short}6",
        f"7{too_short}8",
        split_text,
        split_text[:250],
        split_text[250:],
    ]
    texts += [
        "x" * 400,
        "y" * 401,
        "ab" * 200 + "a",
        "cd" * 201,
        "z" * 200_000,
        None,
        "",
    ]
    actual = collect_by_id(
        remove_repeated_passages(create_corpus_df(spark, texts)), "n_removed"
    )
    assert [actual[doc_id][0] for doc_id in range(14)] == [
        400,
        400,
        0,
        0,
        0,
        0,
        0,
        0,
        401,
        0,
        402,
        200_000,
        0,
        0,
    ]


@pytest.mark.parametrize("width", [12, 100])
def test_no_matches_are_lost_when_anchors_are_split_across_shards(spark, width):
    passage = generate_text("passage", 30)
    rng = random.Random(width)
    texts = [
        f"{generate_text(i % 50, 9)} {passage} {generate_text(-i % 70, 9)}"
        for i in range(80)
    ]
    texts += [edited(generate_text("base"), 2, seed) for seed in range(30)]
    texts += [
        "".join(rng.choices("aé", [9, 1], k=rng.randrange(300))) for _ in range(30)
    ]
    actual = collect_by_id(
        remove_repeated_passages(create_corpus_df(spark, texts), width, 8),
        "removed_spans",
        "kept_bytes",
    )
    assert actual == brute_force_substring_dedup(dict(enumerate(texts)), width)


def test_distinguishes_windows_that_differ_only_in_character_positions(spark):
    position_pairs = combinations(range(0, 128, 8), 2)
    texts = [
        "".join("x" if position in pair else " " for position in range(128))
        for pair in position_pairs
    ]
    assert set(
        collect_sorted_rows(
            remove_repeated_passages(create_corpus_df(spark, texts), 128, 4),
            "n_removed",
        )
    ) == {(0,)}


def test_duplicate_rows_count_as_repeats_and_split_utf8_characters_are_replaced(spark):
    docs = create_corpus_df(
        spark,
        [
            (1, "twice over"),
            (1, "twice over"),
            (None, "abcdefé"),
            (None, "abcdefè"),
            (1, "other"),
        ],
    )
    assert collect_sorted_rows(
        remove_repeated_passages(docs, 6), "doc_id", "kept_bytes", "kept_text"
    ) == [
        (None, b"\xa8", "\N{REPLACEMENT CHARACTER}"),
        (None, b"\xa9", "\N{REPLACEMENT CHARACTER}"),
        *[(1, b"", "")] * 2,
        (1, b"other", "other"),
    ]
