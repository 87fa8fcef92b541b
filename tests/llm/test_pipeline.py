"""Tests for each stage of the corpus pipeline, using synthetic documents."""

import runpy

import corpus_pipeline
from tests.llm.support import (
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.support.frames import assert_rows_equal, make_df, collect_rows

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)


def _collect_stage_outputs(spark, docs_df, output_dir):
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        input_df = add_conflicting_columns(
            docs_df, "rejected", "removed_lines", "key", "ids"
        )
        stage(spark, input_df, str(output_dir)).write.parquet(f"{output_dir}/{name}")
        docs_df = spark.read.parquet(f"{output_dir}/{name}")
        stage_outputs.append(docs_df)
    return stage_outputs


def test_each_stage_produces_expected_output(spark, tmp_path):
    alphabets = {"aa": "abcdefgh", "bb": "ijklmnop"}
    texts = {
        n: generate_text(n, 600, alphabets["aa" if n % 2 else "bb"])
        for n in range(1000, 1020)
    }
    clean_rows = [
        (n, text, "aa" if n % 2 else "bb", "s", len(text)) for n, text in texts.items()
    ]
    injected_texts = {
        2001: texts[1001],
        2002: f"{generate_text(50, 30)}\n{texts[1003]}",
        2003: texts[1005] + " abc",
        2004: "漢字かな",
    }
    edge_case_rows = [
        row for row in make_edge_case_rows() if row[0] not in range(4, 11)
    ] + list(injected_texts.items())
    rows = clean_rows + [(n, text, None, None, None) for n, text in edge_case_rows]
    docs_df = make_df(spark, DOCUMENT_SCHEMA, rows)
    lang_filtered_df, line_deduped_df, doc_deduped_df, segments_df = (
        _collect_stage_outputs(spark, docs_df, tmp_path)
    )
    assert (
        lang_filtered_df.dtypes
        == line_deduped_df.dtypes
        == doc_deduped_df.dtypes
        == docs_df.dtypes
    )

    rows = [
        row for row in rows if row[0] not in (0, 1, 2, 3, 2004) and row[1] is not None
    ]
    assert_rows_equal(lang_filtered_df, rows)
    rows = [row for row in rows if row[0] not in (2001, 2002, 2**62)]
    rows.append((2002, generate_text(50, 30), None, None, len(generate_text(50, 30))))
    assert_rows_equal(line_deduped_df, rows)
    rows = {row for row in rows if row[0] != 2003}
    assert_rows_equal(doc_deduped_df, rows)
    assert_rows_equal(
        segments_df.filter("start = 0").select("doc_id"), [row[:1] for row in rows]
    )


def test_line_dedup_stage_removes_short_boilerplate(spark, tmp_path):
    def make_rows(texts):
        return [(n, text, "en", "s", len(text)) for n, text in enumerate(texts)]

    texts = [f"head {n}\nSubscribe to our mailing list.\ntail {n}" for n in range(300)]
    docs_df = make_df(spark, DOCUMENT_SCHEMA, make_rows(texts))
    expected = make_rows([texts[0], *(f"head {n}\ntail {n}" for n in range(1, 300))])
    assert_rows_equal(
        corpus_pipeline.delete_repeated_lines(spark, docs_df, str(tmp_path)), expected
    )


def test_retains_most_sample_documents_without_duplicates(spark, sample_dir):
    texts = dict(read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    segments_df = corpus_pipeline.run(spark, sample_dir)
    retained_texts = [
        texts[doc_id]
        for (doc_id,) in collect_rows(segments_df.filter("start = 0").select("doc_id"))
    ]
    assert (
        len(retained_texts)
        == len(set(retained_texts))
        >= 0.9 * len(set(texts.values()))
    )


def test_cli_writes_padded_sequences(spark, tmp_path, monkeypatch):
    docs_df = make_df(spark, DOCUMENT_SCHEMA, [(1, "hello world", "en", "s", 11)])
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(
        "sys.argv", ["", "--data", str(tmp_path), "--output", f"{tmp_path}/out"]
    )
    runpy.run_path(corpus_pipeline.__file__, run_name="__main__")
    sequences_df = spark.read.parquet(f"{tmp_path}/out")
    assert_rows_equal(
        sequences_df.selectExpr("sequence_id", "tokens", "length(ids)"),
        [(0, 3, 4 * 1024)],
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    make_df(spark, DOCUMENT_SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows_equal(corpus_pipeline.run(spark, str(tmp_path)), [])
