"""Test all operators and pipeline stages on nulls, duplicates, huge texts, column name conflicts and empty input."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import corpus_pipeline
from lanewise.llm import bpe
from lanewise.llm.exact_dedup import mark_exact_duplicates
from lanewise.llm.line_dedup import drop_template_lines
from lanewise.llm.mixing import allocate_copies
from lanewise.llm.near_dedup import mark_near_duplicates
from lanewise.llm.personal_data import find_personal_data, redact_personal_data
from lanewise.llm.quality_classifier import score_quality, train_quality_model
from lanewise.llm.quality_rules import apply_quality_rules
from lanewise.llm.queries import load_default_vocabulary
from lanewise.llm.secret_scan import (
    SecretFilter,
    find_secret_candidates,
    redact_secrets,
    scan_secrets,
    train_secret_filter,
)
from lanewise.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import generate_text, write_corpus
from tests.support import get_physical_plan, collect_sorted_rows

# The passwords are fake test values.
HUGE_TEXT = f"{generate_text('huge', 150_000)} pwd=made-up"
EDGE_CASE_ROWS = [
    (1, None, None),
    (2, ""),
    (3, " \n"),
    (4, HUGE_TEXT),
    (5, HUGE_TEXT + " more"),
    (None, generate_text(6)),
    (None, generate_text(7), None),
]
EDGE_CASE_ROWS += [(8, generate_text(8))] * 3 + [
    (9, generate_text(8)),
    (9, generate_text(9)),
    (10, "secret: invented"),
]

CONFLICTING_COLUMNS = "key kept size count score n_words copies row rank host node _key _result _salt _ways _word _bits _plan a.b"


def classify(docs: DataFrame) -> DataFrame:
    labels_df = docs.select("doc_id", (F.col("doc_id") % 2).alias("label"))
    return score_quality(docs, train_quality_model(docs, labels_df, steps=2))


def scan(docs: DataFrame) -> DataFrame:
    candidates_df = find_secret_candidates(docs).withColumn(
        "is_secret", F.col("doc_id") < 9
    )
    return scan_secrets(docs, train_secret_filter(candidates_df, trees=2))


OPERATORS = {
    "near_dedup": mark_near_duplicates,
    "personal_data": find_personal_data,
    "personal_data_redaction": redact_personal_data,
    "secret_redaction": partial(redact_secrets, secret_filter=SecretFilter()),
    "exact_dedup": mark_exact_duplicates,
    "substring_dedup": remove_repeated_passages,
    "quality_classifier": classify,
    "quality_rules": apply_quality_rules,
    "mixing": partial(allocate_copies, weights=(1, 2, 3)),
    "line_dedup": drop_template_lines,
    "bpe": lambda docs: bpe.encode(docs, load_default_vocabulary()),
}
STAGES = {
    f"{name}_stage": lambda docs, stage=stage: stage(docs.sparkSession, docs, "")
    for name, stage in corpus_pipeline.STAGES
}
STEPS = OPERATORS | STAGES | {"secret_scan": scan}


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory) -> dict[str, DataFrame]:
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS.split(), F.lit("mine")) | {
        "tags": F.create_map(F.lit("k"), F.col("source"))
    }
    data_dirs = {
        name: write_corpus(tmp_path_factory.mktemp(name), rows)
        for name, rows in (("odd", EDGE_CASE_ROWS), ("empty", []))
    }
    return {
        name: session.read.parquet(data_dir).withColumns(extra_columns)
        for name, data_dir in data_dirs.items()
    }


@pytest.fixture(scope="module")
def outcomes(inputs):
    """Run every step on every input concurrently and return futures of (DataFrame, Arrow table) pairs."""

    def run_step(step, docs: DataFrame):
        result_df = step(docs)
        return result_df, result_df.toArrow()

    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            (name, dataset): pool.submit(run_step, STEPS[name], inputs[dataset])
            for name in STEPS
            for dataset in inputs
        }


@pytest.mark.parametrize("name", STEPS)
def test_empty_corpus_returns_no_rows_with_same_schema(outcomes, name):
    (empty_df, empty_table), (edge_case_df, _) = (
        outcomes[name, "empty"].result(),
        outcomes[name, "odd"].result(),
    )
    assert (empty_table.num_rows, empty_df.dtypes) == (0, edge_case_df.dtypes)


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_rows_and_overwrites_only_its_output_columns(
    inputs, outcomes, name
):
    _, result = outcomes[name, "odd"].result()
    output_columns = {"kept", "size", "score", "n_words", "copies"}
    assert collect_sorted_rows(
        result, "doc_id", "text", "source"
    ) == collect_sorted_rows(inputs["odd"], "doc_id", "text", "source")
    assert result.column_names[: len(inputs["odd"].columns)] == inputs["odd"].columns
    assert len(set(result.column_names)) == result.num_columns
    assert all(
        set(result[column].to_pylist()) == {"mine"}
        for column in set(CONFLICTING_COLUMNS.split()) - output_columns
    )


@pytest.mark.parametrize("name", list(STAGES)[:-1])
def test_stage_preserves_schema_and_passthrough_columns(inputs, outcomes, name):
    result_df, result = outcomes[name, "odd"].result()
    assert result_df.dtypes == inputs["odd"].dtypes
    assert all(
        set(result[column].to_pylist()) == {"mine"}
        for column in CONFLICTING_COLUMNS.split()
    )


def test_huge_texts_are_not_truncated(outcomes):
    def get_huge_doc_values(name: str, column: str) -> list:
        _, result = outcomes[name, "odd"].result()
        return [
            value
            for doc_id, value in collect_sorted_rows(result, "doc_id", column)
            if doc_id in (4, 5)
        ]

    assert get_huge_doc_values("secret_scan", "end") == [len(HUGE_TEXT)] * 2
    assert get_huge_doc_values("exact_dedup", "keep_id") == [4, 5]
    assert get_huge_doc_values("near_dedup", "component_id") == [4, 4]
    assert get_huge_doc_values("substring_dedup", "kept_text") == ["", " more"]
    assert (
        get_huge_doc_values("quality_rules", "n_words")
        == get_huge_doc_values("mixing", "size")
        == [150_001, 150_002]
    )


@pytest.mark.parametrize(
    "name",
    [
        "personal_data",
        "personal_data_redaction",
        "quality_rules",
        "mixing",
        "line_dedup",
    ],
)
def test_native_operators_avoid_python_udfs_and_cross_joins(outcomes, name):
    plan = get_physical_plan(outcomes[name, "odd"].result()[0])
    assert not [
        node
        for node in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
        if node in plan
    ]
