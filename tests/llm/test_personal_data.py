"""All addresses, accounts and numbers in these tests are synthetic or published test values."""

from __future__ import annotations

import random
import re

from lanewise.llm import queries
from lanewise.llm.personal_data import find_personal_data, redact_personal_data
from tests.llm.support import (
    collect_by_id,
    create_corpus_df,
    generate_text,
    sha256,
    read_texts,
    write_corpus,
)


def extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def is_card(match: str) -> bool:
    digits = extract_digits(match)[::-1]
    return (
        14 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: all(int(octet) <= 255 for octet in match.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def find_reference_spans(text: str) -> list[str]:
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, is_valid)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return [formatted_span for _, _, formatted_span in sorted(matches)]


def detect_spans(spark, texts: list[str]) -> list[list[tuple]]:
    rows = collect_by_id(find_personal_data(create_corpus_df(spark, texts)))
    return [
        [
            (span.kind, text[span.start : span.end], span.score)
            for span in rows[doc_id].personal_data
        ]
        for doc_id, text in enumerate(texts)
    ]


def test_report_matches_reference_regexes_on_sample_and_random_texts(
    spark, sample_dir, tmp_path
):
    fragments = [
        "a@b.co",
        "x_y",
        "@",
        ".",
        "..",
        "-",
        " ",
        "+",
        "(",
        ")",
        "1",
        "0007",
        "256",
        "10.0.0.1",
        "é",
        "😀",
        "\n",
    ]
    fragments += [
        "4111 1111 1111 1111",
        "378282246310005",
        "+1 (202) 555-0100",
        "version ",
        "99999999999",
    ]
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(fragments, k=rng.choice([3, 30, 3000]))) for _ in range(200)
    ]
    data_dir = write_corpus(
        tmp_path, [*read_texts(sample_dir).values(), *random_texts, None, ""]
    )
    actual = collect_by_id(queries.personal_data_report(spark, data_dir))
    for doc_id, text in read_texts(data_dir).items():
        row, spans = actual[doc_id], find_reference_spans(text)
        assert row.base_sha256 == sha256(",".join(spans)), text
        assert [row[f"n_{kind}"] for kind in REFERENCE_RULES] == [
            ",".join(spans).count(kind) for kind in REFERENCE_RULES
        ]
        assert [span for span in row.spans.split(",") if span in spans] == spans


def test_checksums_accept_valid_and_reject_invalid_matches(spark):
    texts = [
        "😀 4111-1111-1111-1111",
        "4111-1111-1111-1112",
        "GB82 WEST 1234 5698 7654 32 OK",
        "GB83WEST12345698765432",
    ]
    texts += [
        "routing 011000015",
        "routing 011000016",
        "2001:db8::8a2e:370",
        "at 12:30:45 std::dec",
        generate_text("clean"),
    ]
    assert detect_spans(spark, texts) == [
        *([("card", "4111-1111-1111-1111", 0.8)], []),
        *([("iban", "GB82 WEST 1234 5698 7654 32", 0.9)], []),
        *([("routing", "011000015", 0.65)], []),
        *([("ip", "2001:db8::8a2e:370", 0.6)], [], []),
    ]


def test_context_words_adjust_score(spark):
    texts = [
        "SSN: 123-45-6789",
        "item 123-45-6789",
        f"SSN {'.' * 40} 123-45-6789",
        "Call (202) 555-0100 now",
    ]
    texts += [
        "10.1.2.3",
        "10.1.2.3 is the server",
        "version 10.1.2.3",
        "call +1 202 555-0100",
    ]
    assert detect_spans(spark, texts) == [
        *([("ssn", "123-45-6789", 0.75)], [], [], [("phone", "(202) 555-0100", 0.65)]),
        *([("ip", "10.1.2.3", score)] for score in (0.75, 1.0, 0.55)),
        [("phone", "+1 202 555-0100", 1.0)],
    ]


def test_handles_long_character_runs_and_many_spans(spark):
    texts = [
        "1" * 300_000,
        "a" * 300_000 + " @",
        "a@b" + ".c" * 100_000,
        "é a@b.co" * 50_000,
    ]
    actual = detect_spans(spark, texts)
    assert [len(spans) for spans in actual] == [0, 0, 1, 50_000]
    assert set(actual[3]) == {("email", "a@b.co", 0.9)}


def test_redaction_replaces_only_validated_spans(spark):
    texts = [
        "😀 a@b.co paid with 4111-1111-1111-1111, not 4111-1111-1111-1112",
        "me@10.0.0.1",
        generate_text("clean"),
        None,
    ]
    actual = collect_by_id(redact_personal_data(create_corpus_df(spark, texts)))
    expected = [
        "😀 <EMAIL> paid with <CARD>, not 4111-1111-1111-1112",
        "<EMAIL>",
        generate_text("clean"),
        "",
    ]
    assert [actual[doc_id].redacted_text for doc_id in range(len(texts))] == expected
