"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession

SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("text", pa.string()), ("source", pa.string())]
)

_SYLLABLES = [
    consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiouéö"
]


def generate_text(seed: object, num_words: int = 60) -> str:
    """Generate random pseudo-words, so that texts with different seeds share no passages."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def edited(text: str, num_edits: int, seed: object) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced by new ones."""
    words = text.split()
    for index in random.Random(str(seed)).sample(range(len(words)), num_edits):
        words[index] = generate_text((seed, index), 2).replace(" ", "")
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def _to_arrow_table(rows: Iterable[tuple | str | None]) -> pa.Table:
    records = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, (*row, "web"), strict=False)) for row in records],
        SCHEMA,
    )


def create_corpus_df(
    spark: SparkSession, rows: Iterable[tuple | str | None]
) -> DataFrame:
    """Create a corpus DataFrame from (doc_id, text[, source]) tuples, or from plain texts with IDs starting at 0."""
    return spark.createDataFrame(_to_arrow_table(rows))


def write_corpus(output_dir: Path, rows: Iterable[tuple | str | None]) -> str:
    pq.write_table(_to_arrow_table(rows), output_dir / "documents.parquet")
    return str(output_dir)


def read_texts(data_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return {
        row["doc_id"]: row["text"] or ""
        for row in table.select(["doc_id", "text"]).to_pylist()
    }


def collect_by_id(df: DataFrame, *columns: str) -> dict[int, Row | tuple]:
    """Collect rows, or tuples of the given columns, into a dict keyed by ``doc_id``. Assert that IDs are unique."""
    rows = df.select("doc_id", *columns).collect() if columns else df.collect()
    rows_by_id = {row.doc_id: tuple(row)[1:] if columns else row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
