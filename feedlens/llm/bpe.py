"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

import base64
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.tasks import (
    to_list_array,
    prepare_session,
    text_or_empty,
    with_struct_fields,
)

# Pre-tokenization pattern used by the public byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Characters that always end a SPLIT_PATTERN match, regardless of later text: the last one before
# whitespace, and a digit or a Latin, kana or Han letter before punctuation.
SAFE_BOUNDARY = r"\P{White_Space}(?=\p{White_Space})|[0-9A-Za-zぁ-ゖ一-龥](?=\p{P})"
_NO_SPLIT_PATTERN = r"(?s).+"


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a BPE rank file and its pre-tokenization settings.

    Text is encoded in chunks that end at the first ``boundary`` match after ``chunk_chars``
    characters. No match of ``pattern`` may cross or look past a boundary, so that chunking yields
    the same token ids as encoding the whole text.
    """

    ranks: bytes = field(repr=False)
    pattern: str = SPLIT_PATTERN
    boundary: str = SAFE_BOUNDARY
    chunk_chars: int = 1 << 15

    @classmethod
    def load(cls, rank_file: str, **options) -> "Vocabulary":
        """Read a file of base64 tokens and their ranks. The file is only needed on the driver."""
        return cls(Path(rank_file).read_bytes(), **options)

    def encode(self, text: str) -> np.ndarray:
        """Encode a single text into token ids."""
        id_arrays = [np.empty(0, np.uint32)]
        for chunk in self._chunks(text):
            if len(chunk) <= 2 * self.chunk_chars:
                id_arrays.append(self._ids(chunk, self.pattern))
            else:
                # tiktoken's regex engine overflows its stack on very long runs of one character class.
                matches = regex.findall(self.pattern, chunk)
                id_arrays.extend(
                    self._ids(match, _NO_SPLIT_PATTERN) for match in matches
                )
        return np.concatenate(id_arrays)

    def decode(self, ids: list[int]) -> bytes | None:
        """Decode token ids into bytes, or return None if any id is out of vocabulary."""
        try:
            return _build_encoding(self.ranks, self.pattern).decode_bytes(ids)
        except (KeyError, OverflowError):
            return None

    def _chunks(self, text: str) -> Iterator[str]:
        start = 0
        while len(text) - start > self.chunk_chars:
            boundary_match = regex.search(
                self.boundary, text, pos=start + self.chunk_chars - 1
            )
            if boundary_match is None:
                break
            yield text[start : boundary_match.end()]
            start = boundary_match.end()
        yield text[start:]

    def _ids(self, text: str, pattern: str) -> np.ndarray:
        return _build_encoding(self.ranks, pattern).encode_to_numpy(
            text, disallowed_special=()
        )


@lru_cache(maxsize=2)
def _build_encoding(ranks: bytes, pattern: str) -> tiktoken.Encoding:
    entries = (line.split() for line in ranks.splitlines() if line.strip())
    rank_by_token = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        "local", pat_str=pattern, mergeable_ranks=rank_by_token, special_tokens={}
    )


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add or replace the ``ids`` column with the token ids of each full text.

    Null or empty text yields an empty array, and special tokens are encoded as ordinary text. Rows
    are encoded independently without a shuffle, so duplicates are preserved and empty input gives
    empty output.
    """
    prepare_session(docs.sparkSession)

    @F.arrow_udf("ids ARRAY<INT>")
    def encode(texts: pa.Array) -> pa.Array:
        ids = to_list_array(
            [vocabulary.encode(text) for text in texts.to_pylist()], np.int32
        )
        return pa.StructArray.from_arrays([ids], ["ids"])

    return with_struct_fields(docs, encode(text_or_empty(text_col)))


def decode_ids(
    df: DataFrame, vocabulary: Vocabulary, ids_col: str = "ids"
) -> DataFrame:
    """Add or replace the ``decoded`` column with the raw bytes of each token id array.

    The bytes are exact even if an array starts or ends mid-character. The result is null if the
    array is null or contains a null or unknown id.
    """
    prepare_session(df.sparkSession)

    @F.arrow_udf("decoded BINARY")
    def decode(id_arrays: pa.Array) -> pa.Array:
        decoded = [
            (
                vocabulary.decode(ids.values.to_numpy().tolist())
                if ids.is_valid and not ids.values.null_count
                else None
            )
            for ids in id_arrays
        ]
        return pa.StructArray.from_arrays([pa.array(decoded, pa.binary())], ["decoded"])

    return with_struct_fields(df, decode(ids_col))
