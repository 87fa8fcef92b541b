"""Test that BPE token ids match tiktoken on unchunked text and decode to the original bytes."""

import base64
from dataclasses import replace
from hashlib import sha256

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from feedlens.llm import queries
from feedlens.llm.bpe import SPLIT_PATTERN, Vocabulary, decode_ids, encode_texts
from feedlens.llm.queries import MULTILINGUAL_RANKS, get_tokenizer_path
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.support.frames import assert_rows_equal, get_physical_plan


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(get_tokenizer_path(MULTILINGUAL_RANKS))


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    entries = map(bytes.split, vocabulary.ranks.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    encoder = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoder.encode_ordinary(text or "")


def test_round_trip_is_lossless_on_sample_data(spark, sample_dir, ids_of):
    expected = []
    for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text"):
        ids = ids_of(text)
        digests = (
            sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    result = queries.bpe_round_trip(spark, sample_dir)
    assert get_physical_plan(result).count(
        "encode("
    ) == 1 and "Exchange" not in get_physical_plan(result)
    assert_rows_equal(result, expected)


@settings(deadline=None, database=None, max_examples=500)
@given(st.text("abl12's.,  \n\r\t\x1c\x85\xa0　é漢。か😀"), st.integers(1, 6))
def test_token_ids_are_independent_of_chunk_size(vocabulary, ids_of, text, chunk_chars):
    assert replace(vocabulary, chunk_chars=chunk_chars).encode(text).tolist() == ids_of(
        text
    )


@pytest.mark.parametrize("unit", [" ", "x", "7", "\n", "漢"])
def test_encodes_long_run_without_chunk_boundary(vocabulary, ids_of, unit):
    text = f"a {unit * 70_000} b"
    assert vocabulary.encode(text).tolist() == ids_of(text)


def test_round_trips_run_exceeding_tiktoken_regex_limit(vocabulary):
    text = f"a{' ' * 1_200_000}b"
    assert vocabulary.decode(vocabulary.encode(text).tolist()) == text.encode()


def test_handles_edge_case_rows_and_conflicting_columns(spark, vocabulary, ids_of):
    docs = add_conflicting_columns(
        documents(spark, make_edge_case_rows()), "ids", "decoded"
    )
    result = decode_ids(encode_texts(docs, vocabulary), vocabulary)
    expected = [
        (doc_id, text, "mine", ids_of(text), (text or "").encode())
        for doc_id, text in make_edge_case_rows()
    ]
    assert_rows_equal(result, expected)
    assert_rows_equal(
        decode_ids(encode_texts(documents(spark, []), vocabulary), vocabulary), []
    )


def test_decodes_partial_characters_to_raw_bytes_and_invalid_ids_to_null(
    spark, vocabulary
):
    first, *rest = vocabulary.encode("𒀱").tolist()
    id_lists = [[first], rest, [], None, [first, None], [10**9], [-1]]
    df = spark.createDataFrame(list(enumerate(id_lists)), "n INT, ids ARRAY<INT>")
    head, tail, *others = (
        row.decoded for row in sorted(decode_ids(df, vocabulary).collect())
    )
    assert head and tail and head + tail == "𒀱".encode()
    assert others == [b"", None, None, None, None]
