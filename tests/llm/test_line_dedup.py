from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from lanewise.llm import queries
from lanewise.llm.line_dedup import DEFAULT_TREE, TemplateTree, drop_template_lines
from tests.llm.support import (
    collect_by_id,
    create_corpus_df,
    edited,
    generate_text,
    read_texts,
    split_words,
)
from tests.support import collect_sorted_rows, disable_broadcast_joins


def brute_force_line_dedup(
    texts: dict[int, str], tree: TemplateTree = DEFAULT_TREE
) -> dict[int, str]:
    """Remove template lines, trying every intersection of a leaf's lines as a template without using field counts."""

    def matches_template(fields: frozenset, template: frozenset) -> bool:
        is_similar = len(template) >= max(
            tree.min_constant_fields, tree.similarity * len(fields)
        )
        return template == fields or (is_similar and template < fields)

    leaves = defaultdict(lambda: defaultdict(set))
    for text in texts.values():
        for line in text.split("\n"):
            tokens = [
                None if re.search("[0-9]", token) else token
                for token in split_words(line)
            ]
            if fields := frozenset(
                (position, token) for position, token in enumerate(tokens) if token
            ):
                leaves[len(tokens), *tokens[: tree.depth]][fields].add((text, line))

    dropped_lines = set()
    for leaf in leaves.values():
        templates = set()
        for fields in leaf:
            templates |= {
                fields,
                *(
                    fields & other
                    for other in templates
                    if matches_template(fields, fields & other)
                ),
            }
        for template in templates:
            matches = [
                entry
                for fields, entries in leaf.items()
                if matches_template(fields, template)
                for entry in entries
            ]
            if len({text for text, _ in matches}) >= tree.min_documents:
                dropped_lines |= {line for _, line in matches}
    return {
        doc_id: "\n".join(
            line for line in text.split("\n") if line not in dropped_lines
        )
        for doc_id, text in texts.items()
    }


def test_report_matches_brute_force(spark, sample_dir):
    texts = read_texts(sample_dir)
    with disable_broadcast_joins(spark):
        actual = collect_by_id(queries.boilerplate_lines(spark, sample_dir))
    assert (
        {doc_id: row.text for doc_id, row in actual.items()}
        == brute_force_line_dedup(texts)
        != texts
    )


def test_drops_templates_with_variable_fields_and_keeps_other_lines(spark):
    def build_page_lines(doc_id: int) -> list[str]:
        return [
            f"Posted by {generate_text(('name', doc_id), 1)} in {generate_text(('topic', doc_id), 1)} with no comments",
            f"Posted by {generate_text(doc_id, 6)}",
            "",
            f"{doc_id} {doc_id}%",
            f"Page {doc_id}  of 12",
            f"{generate_text('licence', 30)} {generate_text(('owner', doc_id), 1)} {generate_text('terms', 30)}",
            "Seen in four pages only" if doc_id < 4 else generate_text(-doc_id),
        ]

    actual = collect_by_id(
        drop_template_lines(
            create_corpus_df(
                spark, ["\n".join(build_page_lines(doc_id)) for doc_id in range(5)]
            )
        )
    )
    for doc_id, row in actual.items():
        assert (row.n_lines, row.dropped_lines) == (7, [0, 4, 5])
        assert row.kept_text.split("\n") == [
            build_page_lines(doc_id)[line_index] for line_index in (1, 2, 3, 6)
        ]


def test_long_lines_are_compared_token_by_token(spark):
    def build_line(kind: str, doc_id: int, variable_positions: range) -> str:
        words = enumerate(generate_text(kind, 60).split())
        return " ".join(
            generate_text((doc_id, i), 1) if i in variable_positions else word
            for i, word in words
        )

    # The cases have 55, 36 and 35 constant tokens out of 60; the similarity threshold requires 36.
    cases = {
        "few names": range(7, 60, 11),
        "just alike": range(2, 50, 2),
        "unlike": range(2, 52, 2),
    }
    pages = [
        "\n".join(
            build_line(kind, doc_id, positions) for kind, positions in cases.items()
        )
        for doc_id in range(5)
    ]
    actual = collect_by_id(drop_template_lines(create_corpus_df(spark, pages)))
    assert [row.dropped_lines for row in actual.values()] == [[0, 1]] * 5


def generate_bylines(count: int, choices: int) -> list[str]:
    """Generate bylines from one template, sampling the name and topic from `choices` values each."""
    names, topics = (
        [generate_text((kind, i), 1) for i in range(choices)]
        for kind in ("name", "topic")
    )
    choose = random.Random(0).choice
    return [
        f"Posted by {choose(names)} in {choose(topics)} with no comments"
        for _ in range(count)
    ]


def get_retained_lines(spark, lines: list[str]) -> list[str]:
    """Return the lines retained after deduplication when each is the first line of a distinct document."""
    docs = create_corpus_df(
        spark, [f"{line}\n{doc_id}" for doc_id, line in enumerate(lines)]
    )
    dropped_by_id = collect_by_id(drop_template_lines(docs), "dropped_lines")
    return [
        line for doc_id, line in enumerate(lines) if dropped_by_id[doc_id] != ([0],)
    ]


@pytest.mark.parametrize("documents", [500, 5_000, 20_000])
def test_detects_template_with_recurring_variable_values(spark, documents):
    assert len(get_retained_lines(spark, generate_bylines(documents, 1_000))) == 0


def test_detects_rare_template_in_same_leaf_as_common_template(spark):
    names = [generate_text(("name", i), 1) for i in range(20)]
    rare_lines = [f"Posted by {name} on behalf of the editors" for name in names[:5]]
    dissimilar_lines = [
        f"Posted by {name} {generate_text(seed, 5)}"
        for seed, name in enumerate(names * 10)
    ]
    assert (
        get_retained_lines(
            spark, [*generate_bylines(500, 20), *rare_lines, *dissimilar_lines]
        )
        == dissimilar_lines
    )


def test_line_matches_template_rarer_than_its_variable_value(spark):
    names = [generate_text(("name", 0), 1), *generate_text("guests", 5).split()]
    rare_lines = [f"Posted by {name} on behalf of the editors" for name in names]
    assert get_retained_lines(spark, [*generate_bylines(500, 20), *rare_lines]) == []


def test_matches_brute_force_when_variable_positions_differ(spark):
    rng = random.Random(0)
    words = [*generate_text("few", 3).split(), "7"]
    lines = [edited(generate_text(i % 6, 30), 2 + i % 5, i) for i in range(90)]
    lines += [" ".join(["See", "also", *rng.choices(words, k=9)]) for _ in range(150)]
    texts = {doc_id: "\n".join(lines[doc_id::120]) for doc_id in range(120)}
    actual = collect_by_id(drop_template_lines(create_corpus_df(spark, texts.values())))
    assert {
        doc_id: row.kept_text for doc_id, row in actual.items()
    } == brute_force_line_dedup(texts)
    assert 0 < sum(len(row.dropped_lines) for row in actual.values()) < len(lines)


def test_duplicate_documents_and_repeats_within_a_document_count_once(spark):
    rows = [
        *((doc_id, "reprinted\narticle") for doc_id in range(3)),
        (3, "chorus\nchorus"),
        (4, None),
    ]
    rows += [(None, "menu\nfirst"), (None, "menu\nfirst"), (None, "menu")]
    cleaned_df = drop_template_lines(
        create_corpus_df(spark, rows), TemplateTree(min_documents=2)
    )
    assert collect_sorted_rows(cleaned_df, "doc_id", "kept_text") == [
        (None, ""),
        *[(None, "first")] * 2,
        *rows[:4],
        (4, ""),
    ]
