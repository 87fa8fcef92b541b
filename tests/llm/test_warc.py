"""WARC round-trip tests. All pages, forged records and corrupt records are synthetic."""

import gzip
import hashlib
import io
from pathlib import Path

import pytest

from feedlens.llm import queries, queries_sql
from feedlens.llm.warc_format import parse_records, plain_record_end, serialize_record
from feedlens.llm.warc_reader import read_warc
from feedlens.llm.warc_writer import write_warc
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    query_sample_table,
    add_conflicting_columns,
)
from tests.support.frames import assert_rows_equal, make_df

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"
CHUNKED_HEADER = b"Transfer-Encoding: chunked"
DECHUNKED_BODY = b"one\r\n0\r\n\r\ntwo"


def _make_resource_record(page_id, block):
    return serialize_record({"WARC-Type": "resource", "WARC-Page-ID": page_id}, block)


def _make_uncompressed_gzip_member(record):
    """Build an uncompressed gzip member so that magic bytes in its payload stay visible."""
    return gzip.compress(record, 0)


def test_sample_round_trip_matches_reference_sql(spark, sample_dir):
    expected = query_sample_table(queries_sql.ARCHIVED_PAGES, sample_dir, "pages")
    assert_rows_equal(queries.warc_round_trip(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "suffix, wrap", [("warc", bytes), ("warc.gz", _make_uncompressed_gzip_member)]
)
def test_rejects_records_embedded_in_payloads(spark, tmp_path, suffix, wrap):
    forged = wrap(_make_resource_record(-1, b"forged"))
    # In the third block, the forged and enclosing records end together, so a real record follows.
    blocks = [
        forged * 12,
        b"WARC/1.1\r\n\x1f\x8b\x08",
        forged[:-4],
        b"",
        b"x" * 900 + forged,
    ] * 3
    records = [
        wrap(_make_resource_record(page_id, block))
        for page_id, block in enumerate(blocks)
    ]
    (tmp_path / f"a b%.{suffix}").write_bytes(b"".join(records))
    expected = [
        (n, sum(map(len, records[:n])), block) for n, block in enumerate(blocks)
    ]
    for split_bytes in (173, 1 << 20):
        actual_df = read_warc(spark, str(tmp_path), split_bytes)
        assert_rows_equal(actual_df.select("page_id", "offset", "payload"), expected)


@pytest.mark.parametrize(
    "suffix, wrap", [("warc", bytes), ("warc.gz", _make_uncompressed_gzip_member)]
)
def test_reads_headers_of_any_length(spark, tmp_path, suffix, wrap):
    extra_headers = [
        {},
        {f"X-Note-{n}": n for n in range(1000)},
        {"X-Note": "a\r\n " * 1000 + "b"},
        {},
    ]
    records = [
        serialize_record(headers | {"WARC-Page-ID": n}, b"body")
        for n, headers in enumerate(extra_headers)
    ]
    (tmp_path / f"long.{suffix}").write_bytes(b"".join(map(wrap, records)))
    actual_df = read_warc(spark, str(tmp_path), 1 << 13).select("page_id", "payload")
    assert_rows_equal(actual_df, [(n, b"body") for n in range(len(extra_headers))])


def test_rejects_version_in_header_value_without_advancing_stream():
    record = serialize_record({f"X-Note-{n}": "WARC/1.1" for n in range(1000)}, b"")
    stream = io.BytesIO(record)
    assert plain_record_end(stream, len(record)) == len(record)
    version_offset = stream.seek(record.index(b"WARC/1.1", 1))
    assert (
        plain_record_end(stream, len(record)) is None
        and stream.tell() == version_offset
    )


@pytest.mark.parametrize("split_bytes", [50, 1 << 20])
def test_reports_truncated_records_and_junk_bytes_as_damaged(
    spark, tmp_path, split_bytes
):
    record = _make_resource_record(1, b"whole")
    member = gzip.compress(record)
    files = {
        "cut.warc": record + record[:-9],
        "cut.warc.gz": member + member[:-9],
        "gap.warc": record + b"junk" + record,
        "junk.warc": b"junk" + record,
        "one-member.warc.gz": gzip.compress(record * 2),
        "empty.warc": b"",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    actual_df = read_warc(spark, str(tmp_path), split_bytes)
    assert_rows_equal(
        actual_df.selectExpr("substring_index(path, '/', -1)", "offset", "record_type"),
        [
            *(
                (name, 0, "resource")
                for name in ("cut.warc", "cut.warc.gz", "gap.warc")
            ),
            *[("one-member.warc.gz", 0, "resource")] * 2,
            ("cut.warc", len(record), "damaged"),
            ("cut.warc.gz", len(member), "damaged"),
            ("gap.warc", len(record), "damaged"),
            ("junk.warc", 0, "damaged"),
        ],
    )


@pytest.mark.parametrize("gzip_level", [None, 6])
def test_round_trip_preserves_payloads(spark, tmp_path, gzip_level):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 400_000),
        "\r\n\r\n" + _make_resource_record(-1, b"forged").decode(),
    ]
    rows = [
        (n, f"http://example.org/é {n}\r\nWARC-Type: x", text)
        for n, text in enumerate(texts)
    ]
    files = write_warc(
        make_df(spark, PAGE_SCHEMA, rows), str(tmp_path), gzip_level=gzip_level
    ).collect()
    assert sum(file.records for file in files) == len(rows)
    for file in files:
        content = Path(file.path.removeprefix("file:")).read_bytes()
        assert len(content) == file.bytes
        assert (gzip.decompress(content) if gzip_level else content).startswith(
            b"WARC/1.1\r\n"
        )
    assert_rows_equal(
        read_warc(spark, str(tmp_path), 1 << 18).select("page_id", "url", "payload"),
        [
            (
                n,
                f"http://example.org/é%20{n}%0D%0AWARC-Type:%20x",
                (text or "").encode(),
            )
            for n, text in enumerate(texts)
        ],
    )
    with pytest.raises(FileExistsError):
        write_warc(make_df(spark, PAGE_SCHEMA, rows), str(tmp_path))


def test_strips_crlf_and_lf_http_headers_and_ignores_failed_task_files(spark, tmp_path):
    body = b"one\r\n\r\ntwo\n\nthree"
    headers = [
        b"HTTP/1.0 200 OK%sServer: x%s%s" % (eol, eol, eol) for eol in (b"\r\n", b"\n")
    ]
    blocks = [header + body for header in headers] + [b"HTTP/1.0 204 No Content"]
    content = b"".join(
        serialize_record(
            {"WARC-Page-ID": page_id, "Content-Type": "application/http"}, block
        )
        for page_id, block in enumerate(blocks)
    )
    for name in ("part-000000.warc", ".part-000000.warc.7.open"):
        (tmp_path / name).write_bytes(content)
    actual_df = read_warc(spark, str(tmp_path)).select("page_id", "payload")
    assert_rows_equal(actual_df, [(0, body), (1, body), (2, b"")])


@pytest.mark.parametrize(
    "header, body, payload",
    [
        (
            CHUNKED_HEADER,
            b"3\r\none\r\nA;x=y\r\n\r\n0\r\n\r\ntwo\r\n0\r\nTrailer: z\r\n\r\n",
            DECHUNKED_BODY,
        ),
        (CHUNKED_HEADER.upper(), b"d\n%s\n0\n\n" % DECHUNKED_BODY, DECHUNKED_BODY),
        (CHUNKED_HEADER, b"0\r\n\r\n", b""),
        (CHUNKED_HEADER, b"stored without its chunks", None),
        (CHUNKED_HEADER, b"3\r\none\r\nffffffffffffffffff\r\ncut short", None),
        (CHUNKED_HEADER, b"0\r\nis the first line", None),
        (b"X-Original-" + CHUNKED_HEADER, b"3\r\none\r\n0\r\n\r\n", None),
    ],
)
def test_decodes_valid_chunked_bodies_and_leaves_others_unchanged(
    header, body, payload
):
    block = b"HTTP/1.1 200 OK\r\n%s\r\n\r\n%s" % (header, body)
    ((_, actual),) = parse_records(
        serialize_record({"Content-Type": "application/http"}, block)
    )
    assert actual == (body if payload is None else payload)


def test_round_trip_handles_revisits_nulls_duplicates_and_column_conflicts(
    spark, tmp_path
):
    long_text, short_text = "é" * 50, "x" * 99
    rows = [(3, "u", long_text)] * 2 + [(n, None, long_text) for n in (None, 9, 4)]
    rows += [
        (1, "u", short_text),
        (2, "", short_text),
        (5, "u", None),
        (5, "u", None),
        (None, None, ""),
    ]
    pages_df = add_conflicting_columns(
        make_df(spark, PAGE_SCHEMA, rows), "payload", "digest", "name", "record_type"
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")

    def get_size_and_digest(text):
        return len(text.encode()), hashlib.sha256(text.encode()).hexdigest()

    expected = [(3, *get_size_and_digest(long_text), "response", None)]
    expected += [
        (n, *get_size_and_digest(long_text), "revisit", 3) for n in (3, None, 9, 4)
    ]
    expected += [
        (n, *get_size_and_digest(short_text), "response", None) for n in (1, 2)
    ]
    expected += [(n, *get_size_and_digest(""), "response", None) for n in (5, 5, None)]
    assert_rows_equal(queries.warc_round_trip(spark, str(tmp_path)), expected)


def test_empty_table_produces_empty_archive(spark, tmp_path):
    assert_rows_equal(
        write_warc(make_df(spark, PAGE_SCHEMA, []), f"{tmp_path}/archive"), []
    )
    assert_rows_equal(read_warc(spark, f"{tmp_path}/archive"), [])
