"""Backtracking byte-pair encoding (BPE), and decoding with an offset table.

A token sequence is the BPE of its text if and only if every adjacent pair is compatible: encoding the
pair's concatenated text gives the same two tokens. The encoder therefore never applies merges. It takes the
longest token matched by an Aho-Corasick automaton, tries shorter ones if that is incompatible with the previous
token, and backtracks if none fits. Each position is ruled out at most once, so encoding runs in linear time.
"""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path

import ahocorasick
import numpy as np
import regex
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from lanewise.llm.corpus import text_or_empty
from lanewise.llm.tasks import map_values

# Size at which a task's word cache or token-pair cache is cleared: about 100 MB each.
_MAX_CACHE_ENTRIES = 690_000
_MAX_CACHED_WORD_LENGTH = 64

# Byte-level vocabularies map these bytes to themselves, and the others to characters starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Tokens are stored internally as one character per byte. This offset marks the last byte of a word.
_WORD_END = 0x100
# The UTF-8 bytes of the Latin characters below U+0240, which are already NFC in every version of Unicode.
_LATIN_BYTES = bytes(range(0xC9))

_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary with an end-of-word suffix, for NFC, lowercased text with whitespace removed."""

    tokens: list[str]
    merges: list[tuple[int, int, int]]
    special_ids: dict[str, int]
    word_end: str

    @classmethod
    def from_file(cls, path: str | Path) -> Vocabulary:
        """Load a ``tokenizers`` JSON file. Only the process that plans the job needs access to it."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        pre_tokenizers = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
        if (
            not model.get("end_of_word_suffix")
            or (spec["normalizer"] or {}).get("normalizers") != _NORMALIZERS
            or [step.get("pattern", step["type"]) for step in pre_tokenizers]
            != [{"Regex": _SPLIT_PATTERN}, "ByteLevel"]
            or not all(
                re.fullmatch(r"[<\[]\S+", token["content"])
                for token in spec["added_tokens"]
            )
        ):
            raise ValueError(
                f"{path} is not a lower-casing byte-level BPE with word ends"
            )
        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        token_to_id = model["vocab"] | special_ids
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [
            (token_to_id[left], token_to_id[right], token_to_id[left + right])
            for left, right in pairs
        ]
        return cls(
            sorted(token_to_id, key=token_to_id.get),
            merges,
            special_ids,
            model["end_of_word_suffix"],
        )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    packed: bool = False,
    with_decoded: bool = False,
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``, matching the ``tokenizers`` library with no special tokens inserted.

    ``token_ids`` is an array, or a binary of little-endian 32-bit integers if ``packed``. ``with_decoded``
    adds the output of ``decode`` in the same pass. Special tokens that appear literally in a text map to their ids.
    Null, empty and blank texts have no tokens, and no text is truncated. Rows are encoded independently,
    regardless of id and without a shuffle. Output columns replace existing columns of the same name, and an
    empty corpus returns no rows.
    """
    fields = {
        "token_ids": "binary" if packed else "array<int>",
        "n_tokens": "long",
        "decoded": "string",
    }
    if not with_decoded:
        del fields["decoded"]
    encode_fn = partial(
        _encode_texts, vocabulary=vocabulary, packed=packed, with_decoded=with_decoded
    )
    encoded = map_values(
        text_or_empty().cast("binary"),
        encode_fn,
        ", ".join(map(" ".join, fields.items())),
    )
    return docs.withColumns({name: encoded[name] for name in fields})


def decode(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``: the space-separated token strings for ``token_ids``, which may be packed or an array.

    Null and empty ``token_ids`` decode to an empty string. Null and out-of-vocabulary ids are skipped.
    """
    is_packed = isinstance(rows.schema["token_ids"].dataType, BinaryType)
    ids = (
        F.coalesce("token_ids", F.lit(b""))
        if is_packed
        else F.array_compact("token_ids")
    )
    return rows.withColumn(
        "decoded",
        map_values(ids, partial(_decode_ids, vocabulary=vocabulary), "string"),
    )


def _encode_texts(
    texts: Iterator[bytes], vocabulary: Vocabulary, packed: bool, with_decoded: bool
) -> Iterator[tuple]:
    if (first := next(texts, None)) is None:
        return
    encoder = TextEncoder(vocabulary)
    decoder = OffsetTable(vocabulary)
    for text in chain([first], texts):
        encoded = encoder.encode(text)
        ids = np.frombuffer(encoded, "<i4")
        result = (encoded if packed else ids, len(ids))
        yield (*result, decoder.decode(ids)) if with_decoded else result
    encoder.forget()


def _decode_ids(
    rows: Iterator[bytes | np.ndarray], vocabulary: Vocabulary
) -> Iterator[bytes]:
    decoder = OffsetTable(vocabulary)
    for row in rows:
        ids = np.frombuffer(row, "<i4") if isinstance(row, bytes) else row
        yield decoder.decode(ids[(ids >= 0) & (ids < len(vocabulary.tokens))])


class OffsetTable:
    """Decodes token ids using a single buffer of space-terminated token strings and their start offsets."""

    def __init__(self, vocabulary: Vocabulary):
        token_bytes = [f"{token} ".encode() for token in vocabulary.tokens]
        self._buffer = np.frombuffer(b"".join(token_bytes), np.uint8)
        self._offsets = np.cumsum([0, *map(len, token_bytes)])

    def decode(self, ids: np.ndarray, block_size: int = 1 << 16) -> bytes:
        return b"".join(
            self._gather(ids[start : start + block_size])
            for start in range(0, len(ids), block_size)
        )[:-1]

    def _gather(self, ids: np.ndarray) -> bytes:
        ends = self._offsets[ids + 1]
        lengths = ends - self._offsets[ids]
        output_ends = np.cumsum(lengths)
        return self._buffer.take(
            np.repeat(ends - output_ends, lengths) + np.arange(output_ends[-1])
        ).tobytes()


class _BoundedCache(dict):
    """A cache that computes missing values on demand and is cleared when full."""

    def __init__(self, compute: Callable):
        super().__init__()
        self._compute = compute

    def __missing__(self, key):
        value = self._compute(key)
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        if len(key) <= _MAX_CACHED_WORD_LENGTH:
            self[key] = value
        return value


class BacktrackingEncoder:
    """Encodes the bytes of a single word as token ids."""

    def __init__(self, vocabulary: Vocabulary):
        token_to_id = {
            token: token_id for token_id, token in enumerate(vocabulary.tokens)
        }
        non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
        alphabet = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
            chr(0x100 + n): b for n, b in enumerate(non_printable)
        }
        symbols = {token_to_id[char]: chr(byte) for char, byte in alphabet.items()}
        symbols |= {
            token_to_id[char + vocabulary.word_end]: chr(_WORD_END + byte)
            for char, byte in alphabet.items()
        }

        self._pair_ranks = {
            (left, right): rank
            for rank, (left, right, _) in enumerate(vocabulary.merges)
        }
        self._origins = dict.fromkeys(symbols, (-1, None, None))
        for rank, (left, right, token) in enumerate(vocabulary.merges):
            # Skip unreachable merges, which are always pre-empted by an earlier merge.
            if (
                left in symbols
                and right in symbols
                and self._stay_apart((left, right), rank)
            ):
                symbols[token], self._origins[token] = symbols[left] + symbols[right], (
                    rank,
                    left,
                    right,
                )
        self.compatible = _BoundedCache(
            partial(self._stay_apart, until=len(vocabulary.merges))
        )

        # A match is (token, length, the match of its longest proper prefix). The automaton scans in reverse,
        # so all tokens that start at the same position are reported together, longest first.
        self._automaton = ahocorasick.Automaton()
        matches: dict[str, tuple | None] = {"": None}
        for token, text in sorted(symbols.items(), key=lambda entry: len(entry[1])):
            prefix = text[:-1]
            while prefix not in matches:
                prefix = prefix[:-1]
            matches[text] = (token, len(text), matches[prefix])
            self._automaton.add_word(text[::-1], matches[text])
        self._automaton.make_automaton()

    def encode(self, word: bytes) -> list[int]:
        reversed_word = chr(_WORD_END + word[-1]) + word[-2::-1].decode("latin-1")
        # Positions are byte offsets from the end of the word.
        longest_matches = dict(reversed([*self._automaton.iter(reversed_word)]))
        compatible = self.compatible
        stack = []
        failed_positions = set()
        position = len(word) - 1
        match = longest_matches[position]
        while True:
            while match is None:
                failed_positions.add(position)
                _token, length, match = stack.pop()
                position += length
            token, length, prefix_match = match
            if position - length in failed_positions or (
                stack and not compatible[stack[-1][0], token]
            ):
                match = prefix_match
                continue
            stack.append(match)
            position -= length
            if position < 0:
                return [match[0] for match in stack]
            match = longest_matches[position]

    def _stay_apart(self, pair: tuple[int, int], until: int) -> bool:
        """Return True if no merge ranked below ``until`` crosses the boundary of two tokens as they are built.

        Undoes their merges in reverse order, checking the two subtokens at the boundary at each step.
        """
        left, right = pair
        while self._pair_ranks.get((left, right), until) >= until:
            left_rank, _, inner_left = self._origins[left]
            right_rank, inner_right, _ = self._origins[right]
            if left_rank > right_rank:
                left, until = inner_left, left_rank
            elif right_rank >= 0:
                # Merges of equal rank are applied left to right.
                right, until = inner_right, right_rank + 1
            else:
                return True
        return False


class TextEncoder:
    """Encodes UTF-8 text as packed token ids. Tokens never span whitespace, so results are cached per word."""

    def __init__(self, vocabulary: Vocabulary):
        self._backtracker = BacktrackingEncoder(vocabulary)
        self._special_ids = vocabulary.special_ids
        special_tokens = sorted(vocabulary.special_ids, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self._latin_pieces = regex.compile(_SPLIT_PATTERN).findall
        # Preprocess non-Latin text with the library that built the vocabulary, to use the same Unicode tables.
        normalizers = tokenizers.normalizers
        self._normalizer = normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()]
        )
        self._splitter = tokenizers.pre_tokenizers.Split(
            tokenizers.Regex(_SPLIT_PATTERN), "removed", invert=True
        )
        self._words = _BoundedCache(self._encode_word)

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self._words.__getitem__, text.split()))

    def forget(self) -> None:
        """Clear the caches to free memory, since the worker process outlives the task."""
        self._words.clear()
        self._backtracker.compatible.clear()

    def _encode_word(self, word: bytes) -> bytes:
        if word.isalpha():
            return (
                self._encode_piece(word)
                if word.islower()
                else self._words[word.lower()]
            )
        if word[:-1].isalpha() and word.isascii():
            return self._words[word[:-1]] + self._words[word[-1:]]
        text = word.decode(errors="replace")
        if text in self._special_ids:
            return struct.pack("<I", self._special_ids[text])
        if len(parts := self._specials.split(text)) > 1:
            return b"".join(self._words[part.encode()] for part in parts if part)
        if word.translate(None, _LATIN_BYTES):
            pieces = self._splitter.pre_tokenize_str(
                self._normalizer.normalize_str(text)
            )
            return b"".join(self._encode_piece(piece.encode()) for piece, _ in pieces)
        lowered = text.lower()
        if (
            pieces := [lowered] if lowered.isalpha() else self._latin_pieces(lowered)
        ) == [text]:
            return self._encode_piece(word)
        return b"".join([self._words[piece.encode()] for piece in pieces])

    def _encode_piece(self, piece: bytes) -> bytes:
        ids = self._backtracker.encode(piece)
        return struct.pack(f"<{len(ids)}I", *ids)
