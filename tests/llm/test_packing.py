"""Tests that packing includes each token once, fills sequences and groups similar documents."""

from collections import defaultdict
from itertools import pairwise, product
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedlens.llm import queries
from feedlens.llm.hilbert import hilbert_keys
from feedlens.llm.packing import assemble_sequences, pack_documents
from feedlens.llm.queries import PACKING_TOKENIZER, get_tokenizer_path
from feedlens.llm.token_ids import WordEncoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.support.frames import assert_rows_equal


def _make_reference_encoder(tokenizer_name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def _make_word_encoder(tokenizer_name):
    return WordEncoder(
        Path(get_tokenizer_path(tokenizer_name)).read_text(encoding="utf-8")
    )


@pytest.fixture(scope="module")
def ids_of():
    return _make_reference_encoder(PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def encoder():
    return _make_word_encoder(PACKING_TOKENIZER)


@pytest.mark.parametrize("dimensions, bits", [(2, 5), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[keys.argsort()], axis=0)).sum(axis=1) == 1).all()


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.text("ab1's.  \n\t\x1c\x85\xa0  　é€漢😀"), max_size=5))
def test_word_encoder_matches_reference_tokenizer(encoder, ids_of, texts):
    encoded_texts = encoder.encode(pa.array(["skipped text", *texts])[1:])
    assert [ids.tolist() for ids in encoded_texts] == [ids_of(text) for text in texts]


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "word_bpe_49k.json"])
def test_word_encoder_matches_each_tokenizer_under_cache_eviction(monkeypatch, name):
    monkeypatch.setattr("feedlens.llm.token_ids._MEMORY_BYTES", 2000)
    encoder = _make_word_encoder(name)
    reference_encoder = _make_reference_encoder(name)
    for text in [*EDGE_CASE_TEXTS[1:], *(generate_text(n % 3, 200) for n in range(6))]:
        assert encoder.encode(pa.array([text]))[0].tolist() == reference_encoder(text)


def test_packs_sample_contiguously_by_similarity(spark, sample_dir, ids_of):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text", "lang")
    tokens_by_doc = {
        doc_id: np.array([*ids_of(text), 0], "<u4") for doc_id, text, _ in rows
    }
    segments = (
        queries.packing(spark, sample_dir).orderBy("sequence_id", "offset").collect()
    )
    position, packed_counts = 0, defaultdict(int)
    for segment in segments:
        assert (segment.sequence_id, segment.offset) == divmod(position, 1024)
        assert 0 < segment.length <= 1024 - segment.offset
        assert (segment.start, segment.doc_tokens) == (
            packed_counts[segment.doc_id],
            len(tokens_by_doc[segment.doc_id]),
        )
        assert segment.ids_crc32 == crc32(
            tokens_by_doc[segment.doc_id][segment.start :][: segment.length]
        )
        position += segment.length
        packed_counts[segment.doc_id] += segment.length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in tokens_by_doc.items()}
    assert all(a.curve_key <= b.curve_key for a, b in pairwise(segments))

    languages = {doc_id: lang for doc_id, _, lang in rows}
    hilbert_match_rate, baseline_match_rate = (
        np.mean([languages[a] == languages[b] for a, b in pairwise(order)])
        for order in (packed_counts, sorted(packed_counts))
    )
    assert hilbert_match_rate >= 0.8 and baseline_match_rate <= 0.5


def test_sequences_include_all_edge_case_rows(spark, ids_of):
    docs_df = add_conflicting_columns(
        documents(spark, make_edge_case_rows()), "ids", "row", "offset", "id"
    )
    segments_df = pack_documents(
        docs_df, get_tokenizer_path(PACKING_TOKENIZER), 500, separator_id=70_000
    )
    sequences = sorted(
        assemble_sequences(segments_df, 500, padding_id=70_001).collect()
    )
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    assert {len(row.ids) for row in sequences} == {4 * 500}
    assert {(row.tokens, row.offsets[0]) for row in sequences[:-1]} == {(500, 0)}
    token_stream = np.frombuffer(b"".join(row.ids for row in sequences), "<u4")
    *encoded_texts, padding = np.split(
        token_stream, np.flatnonzero(token_stream == 70_000) + 1
    )
    assert padding.tolist() == [70_001] * (500 - sequences[-1].tokens)
    first_segments = (
        segments_df.filter("start = 0").orderBy("sequence_id", "offset").collect()
    )
    assert_rows_equal(
        [
            (segment.doc_id, ids[:-1].tolist())
            for segment, ids in zip(first_segments, encoded_texts, strict=True)
        ],
        [(doc_id, ids_of(text)) for doc_id, text in make_edge_case_rows()],
    )


def test_empty_input_returns_no_segments(spark):
    assert_rows_equal(
        pack_documents(documents(spark, []), get_tokenizer_path(PACKING_TOKENIZER)), []
    )


@pytest.mark.parametrize(
    "texts", [["\n\n", "1"], ["qzx\n", "\n", "xzq"], ["qxz\n\n", "", "zxq"]]
)
def test_trailing_whitespace_does_not_leak_into_next_text(encoder, ids_of, texts):
    encoded_texts = encoder.encode(pa.array(texts))
    assert [ids.tolist() for ids in encoded_texts] == [ids_of(text) for text in texts]
