"""Tests for language identification, evaluated on held-out documents."""

import zlib
from itertools import combinations

import numpy as np
import pytest

from feedlens.llm import language, queries
from feedlens.llm.language import (
    LanguageModel,
    build_codewords,
    fit_language_model,
    identify_languages,
)
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.support.frames import assert_rows_equal, make_df, collect_rows

ALPHABETS = {"aa": "abcdefgh", "bb": "ijklmnop", "cc": "абвгдежз", "dd": "qrstuvwx"}
LABELLED_SCHEMA = "text STRING, lang STRING"
TRAINING_ROWS = [
    (generate_text(n, 40, alphabet), lang)
    for lang, alphabet in ALPHABETS.items()
    for n in range(30)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, "zz"), ("123", "zz"), (generate_text(0, 40, "yz"), None)]
    return fit_language_model(
        make_df(spark, LABELLED_SCHEMA, TRAINING_ROWS + invalid_rows)
    )


def test_accuracy_on_held_out_documents(spark, sample_dir):
    true_labels = dict(read_sample_rows(sample_dir, "documents", "doc_id", "lang"))
    rows = queries.language_id(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.98
    )
    assert np.mean([row.rejected for row in rows]) <= 0.02


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (n, generate_text(n, 20), "xx" if zlib.crc32(b"%d" % n) % 5 else "hidden")
        for n in range(40)
    ]
    docs_df = make_df(
        spark, f"doc_id BIGINT, {LABELLED_SCHEMA}", [*rows, (None, "abc", "hidden")]
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    predictions_df = queries.language_id(spark, str(tmp_path)).select(
        "lang_pred", "score"
    )
    assert_rows_equal(predictions_df, [("xx", 1.0)] * 41)


@pytest.mark.parametrize("languages, correctable", [(4, 1), (6, 7), (7, 5), (40, 8)])
def test_decode_corrects_bit_errors(languages, correctable):
    codewords = build_codewords(languages)
    assert min((a != b).sum() for a, b in combinations(codewords, 2)) > 2 * correctable
    uniform_model = LanguageModel(
        (), codewords, np.full(codewords.shape, 1 / codewords.shape[1]), None
    )
    for lang_idx, margins in enumerate(3 * codewords):
        margins[:correctable] *= -1
        assert uniform_model.decode(margins).argmax() == lang_idx


def test_decode_downweights_unreliable_bits():
    codewords = np.array([[1, 1], [-1, -1]])
    margins = np.array([2.0, -3.0])
    for weights, expected_idx in [([0.5, 0.5], 1), ([0.9, 0.1], 0)]:
        weighted_model = LanguageModel((), codewords, np.array([weights] * 2), None)
        assert weighted_model.decode(margins).argmax() == expected_idx


def test_unknown_scripts_and_mixed_languages_are_ambiguous(spark, model):
    mixed_rows = [
        (n, f"{generate_text(7, n)} {generate_text(7, 400 - n, ALPHABETS['bb'])}")
        for n in range(401)
    ]
    predictions_df = identify_languages(
        documents(spark, [(-1, "漢字かな"), *mixed_rows]), model
    )
    rows_by_id = {row.doc_id: row for row in predictions_df.collect()}
    assert rows_by_id[-1].ambiguous and rows_by_id[-1].rejected
    assert any(rows_by_id[n].ambiguous for n in range(150, 250))
    assert [
        rows_by_id[n].lang_pred for n in (0, 400) if not rows_by_id[n].rejected
    ] == ["bb", "aa"]


def test_prediction_uses_full_text(spark, model):
    text = f"{generate_text(1, 60_000)} {generate_text(2, 600_000, ALPHABETS['cc'])}"
    assert (
        identify_languages(documents(spark, [(1, text)]), model).first().lang_pred
        == "cc"
    )


def test_ngram_profile_is_independent_of_chunk_size(monkeypatch):
    unchunked_profile = language.ngram_profile(generate_text(1, 500))
    monkeypatch.setattr(language, "_CHARS_AT_A_TIME", 97)
    np.testing.assert_allclose(
        language.ngram_profile(generate_text(1, 500)), unchunked_profile
    )


def test_ngram_profile_ignores_case_digits_and_punctuation(monkeypatch):
    monkeypatch.setattr(language, "_CHARS_AT_A_TIME", 5)
    noisy_text = generate_text(1, 50).upper().replace(" ", "!!! 12345678 ")
    np.testing.assert_allclose(
        *map(language.ngram_profile, (noisy_text, generate_text(1, 50)))
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    assert model.languages == tuple(ALPHABETS)
    predictions_df = identify_languages(
        add_conflicting_columns(
            documents(spark, make_edge_case_rows()), "score", "lang"
        ),
        model,
    )
    assert predictions_df.columns[2:] == [
        "lang",
        "a.b c",
        "lang_pred",
        "score",
        "ambiguous",
        "rejected",
    ]
    rows = collect_rows(predictions_df)
    assert_rows_equal([row[:2] for row in rows], make_edge_case_rows())
    for _, text, _, _, *prediction in rows:
        if any(map(str.isalpha, text or "")):
            assert prediction[0] in ALPHABETS
        else:
            assert prediction == ["und", 0, False, True]


def test_model_is_invariant_to_duplicates_and_partitioning(spark, model):
    duplicated_df = make_df(
        spark, LABELLED_SCHEMA, TRAINING_ROWS[::-1] + TRAINING_ROWS[:1] * 100
    ).repartition(5)
    retrained_model = fit_language_model(
        add_conflicting_columns(duplicated_df, "draw", "label")
    )
    np.testing.assert_array_equal(retrained_model.weights, model.weights)


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert_rows_equal(identify_languages(documents(spark, []), model), [])
    empty_model = fit_language_model(make_df(spark, LABELLED_SCHEMA, []))
    predictions_df = identify_languages(
        documents(spark, [(1, "abc"), (2, "1")]), empty_model
    )
    assert_rows_equal(
        predictions_df.drop("text"),
        [(1, "und", 0.0, False, False), (2, "und", 0.0, False, True)],
    )
