from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from lanewise.llm import queries
from lanewise.llm.components import components
from lanewise.llm.near_dedup import (
    MinMaxHashing,
    MinMaxSigner,
    drop_near_duplicates,
    mark_near_duplicates,
    hash_shingles,
)
from tests.llm.support import (
    collect_by_id,
    create_corpus_df,
    edited,
    generate_text,
    read_texts,
)
from tests.support import collect_sorted_rows, disable_broadcast_joins

RESULT_COLUMNS = ("n_shingles", "component_id", "kept")


def brute_force_near_dedup(texts: dict[int, str], percent: int) -> dict[int, tuple]:
    """Cluster texts by the exact pairwise Jaccard similarity of their shingle sets."""
    shingles, inverted_index, clusters = {}, defaultdict(list), {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        } - {()}
        clusters[doc_id] = {doc_id}
        for other_id, n_shared in Counter(
            other_id
            for shingle in shingles[doc_id]
            for other_id in inverted_index[shingle]
        ).items():
            if 100 * n_shared >= percent * (
                len(shingles[doc_id]) + len(shingles[other_id]) - n_shared
            ):
                merged = clusters[doc_id] | clusters[other_id]
                clusters |= dict.fromkeys(merged, merged)
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    return {
        doc_id: (len(shingles[doc_id]), min(cluster), doc_id == min(cluster))
        for doc_id, cluster in clusters.items()
    }


def test_report_matches_brute_force(spark, sample_dir):
    assert collect_by_id(
        queries.near_duplicates(spark, sample_dir), *RESULT_COLUMNS
    ) == brute_force_near_dedup(read_texts(sample_dir), 85)


def test_threshold_is_inclusive_and_short_texts_form_one_shingle(spark):
    words = generate_text("threshold", 24).split()
    other_words = generate_text("below", 23).split()
    texts = [
        " ".join(part) for part in (words, words[:21], other_words, other_words[:20])
    ]
    texts += ["One Two", "one\ttwo ", "two one", "É", "é", None, "", " \n"]
    actual = collect_by_id(
        mark_near_duplicates(create_corpus_df(spark, texts), MinMaxHashing(percent=85)),
        "n_shingles",
        "component_id",
    )
    assert [actual[doc_id] for doc_id in range(len(texts))] == [
        *[(20, 0), (17, 0), (19, 2), (16, 3)],
        *[(1, 4), (1, 4), (1, 6), (1, 7), (1, 8)],
        *[(0, 9), (0, 10), (0, 11)],
    ]


def test_no_edges_are_lost_when_groups_far_exceed_block_size(spark):
    base_text = generate_text("base", 200)
    passage = generate_text("passage", 120)
    variants = [edited(base_text, 1 + seed % 9, seed) for seed in range(90)]
    shared_passage_texts = [
        f"{passage} {generate_text(seed, 25)}" for seed in range(60)
    ]
    near_duplicates = [
        edited(text, 1, text) for text in (variants + shared_passage_texts)[::4]
    ]
    texts = dict(
        enumerate(
            [*variants, *shared_passage_texts, *near_duplicates, *[base_text] * 30]
        )
    )
    with disable_broadcast_joins(spark):
        actual = collect_by_id(
            mark_near_duplicates(
                create_corpus_df(spark, texts.items()), MinMaxHashing(block_size=4)
            ),
            *RESULT_COLUMNS,
        )
    assert actual == brute_force_near_dedup(texts, 80)


def test_null_ids_sort_last_and_duplicate_rows_are_kept_once(spark):
    text = generate_text("repeated", 200)
    docs = create_corpus_df(
        spark,
        [
            (None, text),
            *[(5, edited(text, 1, 0))] * 2,
            (None, generate_text("alone")),
            (6, None),
            (7, None),
        ],
    )
    marked_rows = collect_sorted_rows(
        mark_near_duplicates(docs), "doc_id", "component_id", "kept"
    )
    assert marked_rows == [
        (None, None, True),
        (None, 5, False),
        (5, 5, True),
        (5, 5, True),
        (6, 6, True),
        (7, 7, True),
    ]
    assert collect_sorted_rows(drop_near_duplicates(docs), "doc_id") == [
        (None,),
        (5,),
        (6,),
        (7,),
    ]


def test_signature_similarity_is_unbiased_with_half_the_variance_per_permutation():
    hashing = MinMaxHashing()
    signer, estimates = MinMaxSigner(hashing), []
    for seed in range(600):
        words = [f"{seed}.{i}".encode() for i in range(40)]
        signature_a, signature_b = (
            signer.signature(hash_shingles(b" ".join(part), 1))
            for part in (words[:30], words[10:])
        )
        estimates.append(np.mean(signature_a == signature_b))
    assert len(signature_a) == 2 * hashing.permutations
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.005)
    assert np.var(estimates) < 0.6 * 0.25 / hashing.permutations


def test_connected_components_are_exact_for_chain_and_star_graphs_across_shards(spark):
    chain = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((1000, 1000 + spoke) for spoke in range(1, 200)),
        (2000, 2001),
    ]
    nodes_by_component = defaultdict(set)
    for node, component in components(
        spark.createDataFrame(edges, "node long, other long"), 40
    ).table.collect():
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        set(chain),
        set(range(1000, 1200)),
        {2000, 2001},
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())
