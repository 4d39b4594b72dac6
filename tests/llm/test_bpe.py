from __future__ import annotations

import os
import struct
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lanewise.llm import bpe, queries
from tests.llm.support import (
    collect_by_id,
    create_corpus_df,
    sha256,
    read_texts,
    write_corpus,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "It's 2024: they'RE ''s here!?'ll",
    "ΟΔΥΣΣΕΥΣ İstanbul Straße ẞ ǅ e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT} 한국어 日本語 👩‍👩‍👧 ½",
    "a\N{NO-BREAK SPACE}b\x1cc\x85d\N{ZERO WIDTH SPACE}e\0f\N{LINE SEPARATOR}g",
    "x<|endoftext|>y <|startoftext|><|endoftext|> <|ENDOFTEXT|> </w>",
    "a" * 50_000 + " " + "!" * 20_001 + " " + "ha" * 10_000,
]


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return queries.load_default_vocabulary()


@pytest.fixture(scope="module")
def encoder(vocabulary) -> bpe.TextEncoder:
    return bpe.TextEncoder(vocabulary)


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"]) / queries.VOCABULARY_FILE)
    )


def encode_with_reference(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def pack_token_ids(token_ids: list[int]) -> bytes:
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def test_token_digests_match_reference_tokenizer(spark, sample_dir, tmp_path, library):
    texts = [*read_texts(sample_dir).values(), *EDGE_CASE_TEXTS]
    actual = collect_by_id(queries.token_digests(spark, write_corpus(tmp_path, texts)))
    for doc_id, text in enumerate(texts):
        token_ids = encode_with_reference(library, text)
        decoded = library.decode(token_ids, skip_special_tokens=False)
        assert tuple(actual[doc_id]) == (
            doc_id,
            len(token_ids),
            sha256(pack_token_ids(token_ids)),
            sha256(decoded),
        )


@settings(max_examples=1500, deadline=None, database=None)
@given(st.text() | st.text("aehlnost'!.é ", max_size=60))
def test_encode_matches_reference_for_arbitrary_text(encoder, library, text):
    assert encoder.encode(text.encode()) == pack_token_ids(
        encode_with_reference(library, text)
    )


def test_encode_matches_reference_for_all_tokens_and_latin_characters(
    encoder, library, vocabulary
):
    words = [
        token.removesuffix("</w>") + suffix
        for token in vocabulary.tokens
        for suffix in ("", "s")
    ]
    text = " ".join(
        [
            *words,
            *(
                f"a{chr(code_point)}b {chr(code_point) * 2}!"
                for code_point in range(0x300)
            ),
        ]
    )
    assert encoder.encode(text.encode()) == pack_token_ids(
        encode_with_reference(library, text)
    )


@pytest.mark.parametrize("is_packed", [False, True])
def test_decodes_token_ids_in_separate_step(spark, vocabulary, is_packed):
    encoded_df = bpe.encode(
        create_corpus_df(spark, ["Hello,  World", None]), vocabulary, is_packed
    )
    assert collect_by_id(bpe.decode(encoded_df, vocabulary), "n_tokens", "decoded") == {
        0: (3, "hello</w> ,</w> world</w>"),
        1: (0, ""),
    }


def test_decode_skips_null_and_unknown_ids(spark, vocabulary):
    df = spark.createDataFrame(
        [(0, None), (1, [-1, 518, None, 99_999, 49_407])],
        "doc_id long, token_ids array<int>",
    )
    assert collect_by_id(bpe.decode(df, vocabulary), "decoded") == {
        0: ("",),
        1: ("the</w> <|endoftext|>",),
    }


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="word ends"):
        bpe.Vocabulary.from_file(
            Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json"
        )
