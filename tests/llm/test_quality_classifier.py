from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lanewise.llm import queries
from lanewise.llm.attention import GatedAttention
from lanewise.llm.quality_classifier import (
    FEATURES,
    PASSAGE_WORDS,
    load_quality_model,
    save_quality_model,
    score_quality,
    train_quality_model,
)
from tests.llm.support import (
    collect_by_id,
    create_corpus_df,
    generate_text,
    read_texts,
    write_corpus,
)
from tests.support import collect_sorted_rows


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


def test_classifies_held_out_documents_accurately_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    held_out_ids = {
        doc_id
        for doc_id in read_texts(sample_dir)
        if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    actual = collect_by_id(queries.quality_scores(spark, sample_dir))
    assert {doc_id for doc_id, row in actual.items() if row.held_out} == held_out_ids
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in actual.values()
    )
    for quality in (0, 1):
        class_doc_ids = [
            row["doc_id"]
            for row in labels
            if row["doc_id"] in held_out_ids and row["quality"] == quality
        ]
        assert (
            np.mean([actual[doc_id].predicted == quality for doc_id in class_doc_ids])
            > 0.9
        )

    flipped_labels = [
        row | {"quality": row["quality"] ^ (row["doc_id"] in held_out_ids)}
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    assert (
        collect_by_id(
            queries.quality_scores(
                spark, write_corpus(tmp_path, read_texts(sample_dir).items())
            )
        )
        == actual
    )


def test_attention_learns_to_locate_single_low_quality_passage_in_long_text(spark):
    def build_document(doc_id: int, n_passages: int) -> str:
        passages = [
            generate_text((doc_id, position), PASSAGE_WORDS)
            for position in range(n_passages)
        ]
        if doc_id % 2:
            passages[doc_id % n_passages] = passages[doc_id % n_passages].upper()
        return " ".join(passages)

    train_df = create_corpus_df(
        spark, [build_document(doc_id, 3 + doc_id % 11) for doc_id in range(200)]
    )
    model = train_quality_model(
        train_df,
        create_labels_df(spark, [(i, 1 - i % 2) for i in range(200)]),
        steps=400,
    )
    predictions = collect_by_id(
        score_quality(
            create_corpus_df(
                spark, [(i, build_document(i, 41)) for i in range(200, 220)]
            ),
            model,
        )
    )
    assert all(
        (row.score < 0.5) == doc_id % 2 and row.n_passages == 41
        for doc_id, row in predictions.items()
    )
    assert all(
        row.key_passage == doc_id % 41
        for doc_id, row in predictions.items()
        if doc_id % 2
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = GatedAttention(
        *(rng.normal(size=param.shape) for param in GatedAttention.untrained(4, 3, 2))
    )
    instances = rng.normal(size=(7, 4))
    starts = np.array([0, 1, 4])
    labels = np.array([1, 0, 0.5])

    def compute_loss(weights: GatedAttention) -> float:
        scores = weights.forward(instances, starts).scores
        return -np.mean(labels * np.log(scores) + (1 - labels) * np.log(1 - scores))

    for name, gradient in network.gradient(instances, starts, labels)._asdict().items():
        delta = 1e-6 * rng.normal(size=gradient.shape)
        weights_plus, weights_minus = (
            network._replace(**{name: getattr(network, name) + sign * delta})
            for sign in (1, -1)
        )
        assert (
            compute_loss(weights_plus) - compute_loss(weights_minus)
        ) / 2 == pytest.approx(np.sum(gradient * delta), rel=1e-4)


def test_scores_default_to_half_without_usable_labels_within_passage_limit(spark):
    docs = create_corpus_df(
        spark,
        [
            (1, generate_text(1)),
            (None, generate_text(2)),
            (2, None),
            (3, generate_text(3, 500)),
        ],
    )
    labels_df = create_labels_df(spark, [(1, None), (None, 1), (99, 1), (3, 1)])
    scored_df = score_quality(
        docs, train_quality_model(docs, labels_df, max_passages=7)
    )
    assert collect_sorted_rows(scored_df, "score") == [(0.5,)] * 4


def test_conflicting_labels_are_averaged_and_duplicate_rows_count_once(spark):
    docs = create_corpus_df(
        spark, [(1, generate_text(1))] * 3 + [(2, generate_text(1))]
    )
    model = train_quality_model(
        docs, create_labels_df(spark, [(1, 1), (1, 0), (2, 0)]), steps=300
    )
    assert (
        collect_sorted_rows(score_quality(docs, model), "score")
        == [(pytest.approx(0.25, abs=0.03),)] * 4
    )


def test_saved_model_round_trips_and_cannot_be_overwritten(spark, tmp_path):
    rng = np.random.default_rng(0)
    untrained_model = GatedAttention.untrained(FEATURES)
    model = GatedAttention(*(rng.normal(size=param.shape) for param in untrained_model))
    save_quality_model(spark, model, f"{tmp_path}/model")
    with pytest.raises(FileExistsError):
        save_quality_model(spark, untrained_model, f"{tmp_path}/model")
    docs = create_corpus_df(spark, [generate_text(1), generate_text(2, 500), None])
    loaded_model = load_quality_model(spark, f"{tmp_path}/model")
    assert collect_by_id(score_quality(docs, loaded_model)) == collect_by_id(
        score_quality(docs, model)
    )
