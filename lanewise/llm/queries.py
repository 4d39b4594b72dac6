"""Ready-made reports over a folder that holds ``documents.parquet`` and, for the classifier, ``labels.parquet``.

Each applies one operator to all documents and returns one row per document. Long outputs are reported
as SHA-256 digests, so that two runs can be compared without storing the corpus again.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.llm import (
    bpe,
    exact_dedup,
    line_dedup,
    mixing,
    near_dedup,
    personal_data,
    quality_classifier,
    quality_rules,
    substring_dedup,
)
from lanewise.llm.corpus import read_table, text_or_empty

MIN_QUALITY_SCORE = 0.7
SOURCE_WEIGHTS = (1, 2, 3)
VOCABULARY_FILE = "word_bpe_49k.json"


def load_default_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the vocabulary from ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable."""
    return bpe.Vocabulary.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / VOCABULARY_FILE
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster at 85 percent shingle similarity, and whether it is kept."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    marked = near_dedup.mark_near_duplicates(docs, near_dedup.MinMaxHashing(percent=85))
    return marked.select("doc_id", "n_shingles", "component_id", "kept")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and a digest of the base recognizers' PII spans, plus all spans formatted as ``kind:start:end``."""

    def filter_spans(*recognizer_names: str) -> Column:
        return F.filter(
            "personal_data", lambda span: span["recognizer"].isin(*recognizer_names)
        )

    def format_spans(spans: Column | str) -> Column:
        parts = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(parts, ",")

    base_names = [recognizer.name for recognizer in personal_data.BASE_RECOGNIZERS]
    return personal_data.find_personal_data(read_table(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(name)).cast("long").alias(f"n_{name}")
            for name in base_names
        ),
        F.sha2(format_spans(filter_spans(*base_names)), 256).alias("base_sha256"),
        format_spans("personal_data").alias("spans"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group after whitespace normalisation, and which member is kept."""
    digest = F.sha2(exact_dedup.normalise_spaces(text_or_empty()), 256)
    marked = exact_dedup.mark_exact_duplicates(
        read_table(spark, data_dir).select("doc_id", "text")
    )
    return marked.select(
        "doc_id", "keep_id", "group_size", "kept", digest.alias("text_sha256")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many bytes of each document are in duplicated 400-byte passages, and a digest of the remainder."""
    deduplicated = substring_dedup.remove_repeated_passages(
        read_table(spark, data_dir).select("doc_id", "text")
    )
    n_spans = F.size("removed_spans").cast("long")
    digest = F.sha2("kept_bytes", 256)
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans.alias("n_spans"),
        digest.alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's predicted quality. A quarter of the ids are ``held_out`` from the training labels."""
    docs = read_table(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", F.col("quality").alias("label"))
    )
    scored = quality_classifier.score_quality(
        docs, quality_classifier.train_quality_model(docs, labels)
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "key_passage",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, its failed rules, and whether its source is rejected."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    result_cols = (
        "base_failed",
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )
    evaluated = quality_rules.apply_quality_rules(
        read_table(spark, data_dir).select("doc_id", "text", "source")
    )
    return evaluated.select(
        "doc_id", *metric_cols, *result_cols, "host_failure_rate", "host_rejected"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words taken from each document, with source weights cycling through 1, 2, 3 in order."""
    allocated = mixing.allocate_copies(
        read_table(spark, data_dir).select("doc_id", "text", "source"), SOURCE_WEIGHTS
    )
    return allocated.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines whose template recurs across documents, and report the cleaned text and dropped line count."""
    cleaned = line_dedup.drop_template_lines(
        read_table(spark, data_dir).select("doc_id", "text")
    )
    n_dropped = F.size("dropped_lines").cast("long")
    return cleaned.select(
        "doc_id",
        "n_lines",
        n_dropped.alias("n_dropped"),
        F.col("kept_text").alias("text"),
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count, with digests of its token ids and decoded text."""
    encoded = bpe.encode(
        read_table(spark, data_dir),
        load_default_vocabulary(tokenizer_dir),
        packed=True,
        with_decoded=True,
    )
    digests = (
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
    return encoded.select("doc_id", "n_tokens", *digests)
