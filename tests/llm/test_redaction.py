from __future__ import annotations

import random

from pyspark.sql import functions as F

from lanewise.llm.redaction import redact_spans
from tests.llm.support import collect_by_id

SCHEMA = "doc_id long, text string, spans array<struct<start: long, end: long, kind: string>>"


def brute_force_redact(text: str, spans: list[tuple]) -> str:
    segments, max_end = [], 0
    for start, end, kind in spans:
        if start >= max_end:
            segments += [text[max_end:start], f"<{kind.upper()}>"]
        max_end = max(max_end, end)
    return "".join(segments) + text[max_end:]


def test_redaction_matches_brute_force_for_nested_adjacent_and_many_spans(spark):
    rng = random.Random(0)
    cases = [
        ("", []),
        ("é😀" * 100_000, [(start, start + 1, "a") for start in range(0, 200_000, 4)]),
    ]
    for _ in range(300):
        spans = [
            (*sorted(rng.sample(range(13), 2)), rng.choice("ab"))
            for _ in range(rng.randrange(5))
        ]
        cases.append(
            ("".join(rng.choices("x é😀\n\0\ufeff\ufffe", k=12)), sorted(spans))
        )
    docs = spark.createDataFrame(
        [(doc_id, *case) for doc_id, case in enumerate(cases)], SCHEMA
    )
    actual = collect_by_id(
        docs.withColumn("text", redact_spans(F.col("text"), F.col("spans"))), "text"
    )
    assert actual == {
        doc_id: (brute_force_redact(*case),) for doc_id, case in enumerate(cases)
    }
