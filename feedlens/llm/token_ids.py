"""Tokenization with a ``tokenizers`` file, caching the token ids of each distinct word."""

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

_MEMORY_BYTES = 24 << 20
_WORDS_PER_PHRASE = 64
_TEXTS_PER_CALL = 64
_ID_LISTS = pa.list_(pa.uint32())

# Lookup table of UTF-8 lead bytes that cannot start a whitespace character.
_STARTS_WORD = np.arange(256) > 0x20
_STARTS_WORD[[0xC2, 0xE1, 0xE2, 0xE3]] = False


class WordEncoder:
    """Caching encoder that returns the same ids as tokenizing full texts, without special tokens.

    A byte-level tokenizer always splits before a space or newline that is followed by a visible
    character. Texts are split at those boundaries, and each word's ids are stored in a bounded
    cache. Other tokenizer types receive the full text. Special-token strings in the input are
    encoded as ordinary text.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core, so extra threads would only add contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = True
        self._splits_at_words = _splits_at_words(json.loads(tokenizer_json))
        vocabulary = self._tokenizer.get_vocab()
        self.id_count = max(vocabulary.values()) + 1
        self._token_bytes = np.zeros(self.id_count, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], _ID_LISTS)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text. The input must not contain nulls."""
        if self._splits_at_words:
            words, word_offsets = _split_words(texts.cast(pa.large_string()))
            dict_encoded = words.dictionary_encode()
            ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
            token_offsets = ids.offsets.to_numpy()[word_offsets]
        else:
            ids = self._tokenize(texts)
            token_offsets = ids.offsets.to_numpy()
        return np.split(ids.values.to_numpy(), token_offsets)[1:-1]

    def _look_up(self, words: pa.LargeStringArray) -> pa.ListArray:
        # Evict the newer half of the cache, since the words seen first tend to be the most frequent.
        while self._words.nbytes + self._ids.nbytes > _MEMORY_BYTES:
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        is_new = cache_indices < 0
        if is_new.any():
            new_words = words.filter(is_new)
            cache_indices[is_new] = len(self._words) + np.arange(len(new_words))
            self._ids = pa.concat_arrays([self._ids, self._tokenize_words(new_words)])
            self._words = pa.concat_arrays([self._words, new_words])
        return self._ids.take(cache_indices)

    def _tokenize_words(self, words: pa.LargeStringArray) -> pa.ListArray:
        """Tokenize words as phrases to cut overhead, then split the ids per word by byte length."""
        data, offsets = _to_buffers(words)
        is_boundary = ~_word_start_mask(data, offsets)[offsets]
        is_boundary[::_WORDS_PER_PHRASE] = True
        ids = self._tokenize(_from_buffers(data, offsets[is_boundary])).values
        token_ends = np.cumsum(self._token_bytes[ids.to_numpy()])
        token_offsets = np.searchsorted(token_ends, offsets - offsets[0], "right")
        return pa.ListArray.from_arrays(token_offsets.astype(np.int32), ids)

    def _tokenize(self, texts: pa.Array) -> pa.ListArray:
        chunks = [pa.array([], _ID_LISTS)]
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts[start : start + _TEXTS_PER_CALL].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            chunks.append(pa.array([encoding.ids for encoding in encodings], _ID_LISTS))
        return pa.concat_arrays(chunks)


def _splits_at_words(config: dict) -> bool:
    """Check that only the byte-level regex splits text and that tokens map exactly to its bytes."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and config.get("normalizer") is None
        and all(token["special"] for token in config.get("added_tokens", []))
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
    )


def _split_words(texts: pa.LargeStringArray) -> tuple[pa.LargeStringArray, np.ndarray]:
    """Return a flat array of the words in all texts, and each text's offsets into that array."""
    data, text_offsets = _to_buffers(texts)
    is_boundary = _word_start_mask(data, text_offsets)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return _from_buffers(data, boundaries), np.searchsorted(boundaries, text_offsets)


def _word_start_mask(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Flag the byte offsets, 0 through ``len(data)``, where a space or newline precedes a word."""
    is_start = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    is_start[spaces] = _STARTS_WORD[data[spaces + 1]]
    # Exclude the last byte of each string, since the byte after it belongs to the next string.
    is_start[offsets[offsets > 0] - 1] = False
    return is_start


def _to_buffers(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offset buffers of a string array as NumPy arrays."""
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data_buffer, np.uint8, offsets[-1]), offsets


def _from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.LargeStringArray:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, *map(pa.py_buffer, (offsets, data))
    )


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """Return the encoder for a tokenizer's JSON, cached across all tasks of a Python worker."""
    return WordEncoder(tokenizer_json)
