from __future__ import annotations

from collections import Counter

import corpus_pipeline
from tests.llm.support import edited, generate_text, write_corpus


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_rows = [
        (doc_id, generate_text(doc_id, 200), "a" if doc_id < 8 else "b")
        for doc_id in range(12)
    ]
    rows_to_drop = [
        (20, "too short", "b"),
        (21, generate_text("junk").replace(" ", " ### "), "b"),
        (22, clean_rows[8][1].replace(" ", "\n"), "b"),
        (23, edited(clean_rows[9][1], 2, "near copy"), "b"),
        (24, None, None),
        clean_rows[10],
    ]
    rows = corpus_pipeline.run(
        spark, write_corpus(tmp_path, clean_rows + rows_to_drop)
    ).collect()
    # The target mix allocates one third of the 2,400 words to source a and two thirds to source b.
    assert Counter(row.doc_id for row in rows if row.source == "b") == dict.fromkeys(
        range(8, 12), 2
    )
    assert len({row.doc_id for row in rows if row.source == "a"}) == 4 == len(rows) - 8
    for row in rows:
        assert row.n_tokens == len(row.token_ids) == len(row.decoded.split(" "))
        assert row.decoded.count("</w>") == 200


def test_returns_no_rows_when_all_documents_are_low_quality(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, ["junk", None])).isEmpty()
