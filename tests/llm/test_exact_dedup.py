from __future__ import annotations

import duckdb
import pyarrow as pa
import pytest

from lanewise.definitions import get_sql_definition
from lanewise.llm import queries
from lanewise.llm.corpus import select_keyed_texts
from lanewise.llm.exact_dedup import (
    PRIME,
    drop_exact_duplicates,
    compute_fingerprints,
    mark_exact_duplicates,
)
from tests.llm.support import collect_by_id, create_corpus_df, generate_text
from tests.support import (
    assert_results_equal,
    collect_sorted_rows,
    disable_broadcast_joins,
)


def test_report_matches_sql_definition(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
        expected = pa.table(conn.sql(get_sql_definition(queries.exact_duplicates)))
    with disable_broadcast_joins(spark):
        assert_results_equal(queries.exact_duplicates(spark, sample_dir), expected)


def test_normalizes_only_ascii_whitespace_runs(spark):
    texts = [
        "a b",
        "a\tb",
        "a \x0b\x0c\r\n b",
        " a b",
        "A b",
        "a\N{NO-BREAK SPACE}b",
        None,
        "",
        " ",
        "\n\n",
        "a b\0",
    ]
    actual = collect_by_id(
        mark_exact_duplicates(create_corpus_df(spark, texts)), "keep_id", "group_size"
    )
    assert [actual[doc_id] for doc_id in range(len(texts))] == [
        *[(0, 3)] * 3,
        *[(3, 1), (4, 1), (5, 1)],
        *[(6, 2)] * 2,
        *[(8, 2)] * 2,
        (10, 1),
    ]


@pytest.mark.parametrize("chunk_bytes", [1, 7, 4096])
def test_combined_chunk_hashes_match_full_text_hash(spark, chunk_bytes):
    text = generate_text("whole")
    base = 0x1234_5678_9ABC_DEF
    expected = (
        sum(byte * base**position for position, byte in enumerate(text.encode()))
        % PRIME
    )
    fingerprints_df = compute_fingerprints(
        select_keyed_texts(create_corpus_df(spark, [(1, text)] * 3)), base, chunk_bytes
    )
    assert collect_sorted_rows(fingerprints_df, "n_rows", "n_bytes", "fingerprint") == [
        (3, len(text.encode()), expected)
    ]


def test_fingerprint_collisions_are_resolved_by_comparing_text(spark):
    texts = [f"the same opening {doc_id % 40:04}" for doc_id in range(100)]
    actual = collect_by_id(
        mark_exact_duplicates(create_corpus_df(spark, texts), chunk_bytes=8, prime=31),
        "keep_id",
    )
    assert actual == {doc_id: (doc_id % 40,) for doc_id in range(100)}


def test_null_ids_sort_last_and_duplicate_rows_are_kept_once(spark):
    docs = create_corpus_df(
        spark,
        [
            (None, "a"),
            (7, "a"),
            (7, "a"),
            (None, "b"),
            (None, "c"),
            (8, "d e"),
            (8, "d  e"),
        ],
    )
    marked_rows = collect_sorted_rows(
        mark_exact_duplicates(docs), "doc_id", "keep_id", "group_size", "kept"
    )
    assert marked_rows == [
        *[(None, None, 1, True)] * 2,
        (None, 7, 3, False),
        *[(7, 7, 3, True)] * 2,
        *[(8, 8, 2, False), (8, 8, 2, True)],
    ]
    assert collect_sorted_rows(drop_exact_duplicates(docs), "doc_id") == [
        (None,),
        (None,),
        (7,),
        (8,),
    ]
