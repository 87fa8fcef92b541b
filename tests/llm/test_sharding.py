"""Tests that shards are contiguous, balanced and assigned without Python UDFs."""

from collections import Counter
from zlib import crc32

import pytest

from feedlens.llm import queries, queries_sql
from feedlens.llm.prefix_sums import sort_into_slices
from feedlens.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    read_sample_rows,
    query_sample_table,
    add_conflicting_columns,
)
from tests.support.frames import assert_rows_equal, get_physical_plan, settings


@pytest.fixture(autouse=True)
def many_slices(spark):
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(spark, no_coalesce_conf | {"spark.sql.shuffle.partitions": "11"}):
        yield


def test_sample_shards_match_reference_sql_and_are_balanced(spark, sample_dir):
    result_df = queries.sharding(spark, sample_dir)
    expected = query_sample_table(queries_sql.SHARD_PLACEMENT, sample_dir, "documents")
    assert_rows_equal(result_df.select("doc_id", "size", "shard", "slot"), expected)
    sample_rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    checksum_rows = [
        (doc_id, crc32(text.encode()), "bytes", None) for doc_id, text in sample_rows
    ]
    assert_rows_equal(
        result_df.select("doc_id", "text_crc32", "law", "grown_shard"), checksum_rows
    )
    assert not any(
        operator in get_physical_plan(result_df)
        for operator in ("Python", "Arrow", "Exchange hash")
    )

    shard_sizes = Counter()
    for _, size, shard, _ in expected:
        shard_sizes[shard] += size
    max_doc_size = max(size for _, size, _, _ in expected)
    assert all(
        abs(shard_sizes[shard] - shard_sizes.total() / 16) <= max_doc_size
        for shard in range(16)
    )


@pytest.mark.parametrize("shards", [1, 5, 1000])
def test_handles_edge_case_rows_and_conflicting_columns(spark, shards):
    docs_df = add_conflicting_columns(
        documents(spark, make_edge_case_rows()), "size", "slot", "slice", "doc", "id"
    )
    sharded_df = assign_shards(docs_df, shards)
    assert sharded_df.columns[2:] == [
        "slice",
        "doc",
        "id",
        "a.b c",
        "size",
        "shard",
        "slot",
    ]
    rows = sharded_df.orderBy("shard", "slot").collect()
    assert_rows_equal(
        [row[:3] for row in rows], [(*row, "mine") for row in make_edge_case_rows()]
    )
    doc_ids = [row.doc_id for row in rows]
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id or 0))
    prefix_sum = 0
    total_size = sum(row.size for row in rows)
    shard_row_counts = Counter()
    for row in rows:
        assert row.size == len((row.text or "").encode()) + 1
        assert row.shard == (2 * prefix_sum + row.size) * shards // (2 * total_size)
        assert row.slot == shard_row_counts[row.shard]
        prefix_sum += row.size
        shard_row_counts[row.shard] += 1


def test_distributes_duplicate_rows_across_slices_and_shards(spark, tmp_path):
    docs_df = spark.range(0, 800, numPartitions=8).selectExpr(
        "7L AS doc_id", "'same' AS text"
    )
    assert sort_into_slices(docs_df, ["doc_id"]).select("slice").distinct().count() >= 4
    write_shards(assign_shards(docs_df, 4), f"{tmp_path}/shards")
    for shard in range(4):
        shard_df = spark.read.parquet(f"{tmp_path}/shards/shard={shard}")
        assert_rows_equal(shard_df, [(7, "same", 5, slot) for slot in range(200)])


def test_empty_input_returns_no_shards(spark):
    assert_rows_equal(assign_shards(documents(spark, [])), [])
