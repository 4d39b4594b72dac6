from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from lanewise.llm import queries
from lanewise.llm.mixing import allocate_copies, mix_sources
from tests.llm.support import collect_by_id, create_corpus_df, read_texts, split_words
from tests.support import collect_sorted_rows, settings, disable_broadcast_joins


def create_sized_corpus(spark, sizes_by_source: dict[str | None, list[int]]):
    rows = [
        ("w " * size, source)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    return create_corpus_df(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)])


def test_each_source_is_within_half_a_document_of_target_regardless_of_partitioning(
    spark, sample_dir
):
    actual = collect_by_id(queries.source_mix(spark, sample_dir))
    texts = read_texts(sample_dir)
    assert {doc_id: row.size for doc_id, row in actual.items()} == {
        doc_id: len(split_words(text)) for doc_id, text in texts.items()
    }
    rows_by_source = defaultdict(list)
    for row in actual.values():
        rows_by_source[row.source].append(row)
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted(rows_by_source))}
    for source, rows in rows_by_source.items():
        target = (
            sum(row.size for row in actual.values())
            * weights[source]
            / sum(weights.values())
        )
        assert (rows[0].source_size, rows[0].target) == (
            sum(row.size for row in rows),
            pytest.approx(target),
        )
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )
        assert {row.copies - math.floor(target / row.source_size) for row in rows} <= {
            0,
            1,
        }
    with disable_broadcast_joins(spark), settings(
        spark, {"spark.sql.shuffle.partitions": "13"}
    ):
        assert collect_by_id(queries.source_mix(spark, sample_dir)) == actual


def test_excess_from_capped_sources_is_redistributed_iteratively(spark):
    # The weights are Z=1, a=2, b=3, c=1 and null=2. Only b and c exceed their caps at first, then null does too.
    docs = create_sized_corpus(
        spark, {"a": [100] * 5, "Z": [100] * 4, None: [90], "b": [10], "c": [0]}
    )
    targets = collect_sorted_rows(
        allocate_copies(docs, (1, 2, 3)).groupBy("source", "target").sum("taken")
    )
    assert targets == [
        (None, 270, 270),
        ("Z", pytest.approx(700 / 3), 200),
        ("a", pytest.approx(1400 / 3), 500),
        ("b", 30, 30),
        ("c", 0, 0),
    ]


def test_documents_are_sampled_in_proportion_to_preference(spark):
    docs = create_sized_corpus(spark, {"a": [1] * 3000 + [3] * 3000 + [30] * 10})
    allocated_df = allocate_copies(
        docs, {"a": 1}, total_share=0.5, preference=lambda size: size
    )
    small_rate, medium_rate, large_rate = (
        rate
        for _, rate in collect_sorted_rows(allocated_df.groupBy("size").avg("copies"))
    )
    assert (small_rate, medium_rate, large_rate) == (
        pytest.approx(0.195, abs=0.03),
        pytest.approx(0.585, abs=0.03),
        1,
    )


def test_mix_upsamples_rows_and_excludes_unweighted_sources(spark):
    rows = [
        *[(1, "a b", "kept")] * 2,
        (None, "c d", None),
        (2, "e f g h i j", "unlisted"),
        (3, None, None),
    ]
    mixed_df = mix_sources(create_corpus_df(spark, rows), {"kept": 2, None: 1})
    assert Counter(collect_sorted_rows(mixed_df)) == {
        rows[0]: 4,
        rows[2]: 2,
        rows[4]: 2,
    }
