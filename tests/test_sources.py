"""Tests for persistent tables, scratch tables, dump files and topics."""

import gzip
import os
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from feedlens.operators.posts import decode_messages, to_messages
from feedlens.sources.dumps import read_lines
from feedlens.sources.files import exists
from feedlens.sources.inputs import read_files
from feedlens.sources.scratch import (
    ScratchTable,
    materialize,
    create_scratch_dir,
    scratch_scope,
)
from feedlens.sources.tables import KeyedTable, Table
from feedlens.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
    to_kafka_records,
)
from tests.support.frames import assert_rows_equal, at, make_df, settings

SCHEMA = "key STRING, value BIGINT"


@pytest.mark.parametrize("partition_by", [None, "key"])
def test_table_writes_are_idempotent_per_label(spark, tmp_path, partition_by):
    def open_table():
        return Table(spark, str(tmp_path), SCHEMA, partition_by)

    assert_rows_equal(open_table().read(), [])
    open_table().append(make_df(spark, SCHEMA, []), "nothing")
    assert_rows_equal(open_table().read(), [])
    for _ in range(2):
        open_table().append(
            make_df(spark, SCHEMA, [("a", 1), ("a", 1), (None, 2)]), "first_batch"
        )
    open_table().compact()
    open_table().append(make_df(spark, SCHEMA, [("b", 3)]), "first_batch")
    assert_rows_equal(open_table().read(), [("a", 1), ("a", 1), (None, 2)])

    open_table().replace(open_table().read().filter("value = 2"))
    assert_rows_equal(open_table().read(), [(None, 2)])
    assert len(open_table().superseded()) == 3


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA)
    table.replace(make_df(spark, SCHEMA, [("a", 1)]))
    failing_df = spark.range(100).selectExpr(
        "if(id < 99, 'b', raise_error('stopped'))", "id"
    )
    failing_df = failing_df.toDF("key", "value")
    with pytest.raises(Exception, match="stopped"):
        table.replace(failing_df, "second")
    assert_rows_equal(Table(spark, str(tmp_path), SCHEMA).read(), [("a", 1)])

    table.replace(make_df(spark, SCHEMA, [("b", 2)]), "second")
    assert_rows_equal(Table(spark, str(tmp_path), SCHEMA).read(), [("b", 2)])


def test_rejects_label_with_path_traversal(spark, tmp_path):
    with pytest.raises(ValueError, match="label"):
        Table(spark, str(tmp_path), SCHEMA).append(
            make_df(spark, SCHEMA, []), "../elsewhere"
        )


def test_upserts_replace_all_rows_of_a_key_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], merge_after=3)
    expected = {}
    for step, keys in enumerate(["abc", "a", "bd", "ab", "e", "ae", "c"]):
        updates = {
            key: [(key, 10 * step + i) for i in range(1 + step % 2)] for key in keys
        }
        table.upsert(make_df(spark, SCHEMA, sum(updates.values(), [])), f"step{step}")
        expected |= updates
        assert_rows_equal(table.read(), sum(expected.values(), []))
        assert_rows_equal(
            table.matching(make_df(spark, "key STRING", "aaz")), expected["a"]
        )


def test_small_upserts_and_lookups_avoid_full_rewrite_and_scan(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        table.load(spark.range(50_000).selectExpr("string(id) AS key", "-1L AS value"))
    base_files = set(table.read().inputFiles())
    for step in range(40):
        table.upsert(make_df(spark, SCHEMA, [(str(step % 25), step)]), f"step{step}")

    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    current_files = set(table.read().inputFiles())
    assert base_files < current_files and len(current_files - base_files) < 16
    assert spark.read.parquet(*current_files - base_files).count() <= 40
    matched_df = table.matching(
        make_df(spark, "key STRING", [("3",), ("20",), ("777",), ("none",)])
    )
    assert_rows_equal(matched_df, [("3", 28), ("20", 20), ("777", -1)])
    assert (
        len(base_files) == 16
        and len(base_files.intersection(matched_df.inputFiles())) <= 4
    )
    assert_rows_equal(table.matching(make_df(spark, "key STRING", [])), [])
    assert table.read().count() == 50_000


def test_appends_are_compacted_and_labels_preserved(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA, partition_by="key", merge_after=3)
    rows = [("ab"[step % 2], step) for step in range(13)]
    for step, row in [*enumerate(rows)] * 2:
        table.append(make_df(spark, SCHEMA, [row]), f"step{step}")
    assert_rows_equal(table.read(), rows)
    assert_rows_equal(table.written_by("step4"), [rows[4]])
    assert len(os.listdir(tmp_path)) - len(table.superseded()) <= 3


def test_reader_sees_new_writes_after_refresh(spark, tmp_path):
    writer, reader = (
        Table(spark, str(tmp_path), SCHEMA, merge_after=4) for _ in range(2)
    )
    for step in range(11):
        writer.append(make_df(spark, SCHEMA, [("a", step)]), f"step{step}")
        if step in (0, 1, 6, 10):
            reader.refresh()
            reader.refresh()
            assert_rows_equal(reader.read(), [("a", i) for i in range(step + 1)])


def test_scratch_table_uses_checkpoint_dir_and_deletes_only_its_own_files(
    spark, tmp_path
):
    (tmp_path / "someone-elses").mkdir()
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with settings(spark, allow_core_confs), settings(
        spark, {"spark.checkpoint.dir": str(tmp_path)}
    ):
        table = ScratchTable(spark)
        df = table.write(spark.range(3))
        df = table.write(df.selectExpr("id + 1 AS id"), total=F.sum("id"))
    assert table.metrics == {"total": 6}
    assert_rows_equal(df, [(1,), (2,), (3,)])
    assert len(os.listdir(tmp_path)) == 2
    table.discard()
    assert os.listdir(tmp_path) == ["someone-elses"]


def test_scratch_scope_deletes_only_tables_created_inside_it(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_files = materialize(outer_df).inputFiles()
        assert all(exists(spark, file) for file in scoped_files)
    assert not any(exists(spark, file) for file in scoped_files)
    assert outer_df.count() == 3


def test_create_scratch_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_lines_are_numbered_across_splits_and_files(spark, tmp_path):
    lines = [f"line {i}" if i % 7 else "" for i in range(3000)]
    (tmp_path / "a.json").write_text("\n".join(lines[:200]) + "\n")
    (tmp_path / "b.json").write_text("\n".join(lines[200:2900]))
    (tmp_path / "c.json.gz").write_bytes(
        gzip.compress("\n".join(lines[2900:]).encode())
    )
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "3000",
        "spark.sql.files.openCostInBytes": "1",
    }
    with settings(spark, small_split_conf):
        assert_rows_equal(read_lines(spark, str(tmp_path)), enumerate(lines, 1))


def test_no_lines_are_lost_when_parallelism_changes(spark, tmp_path):
    lines = [f"line {i}" for i in range(5000)]
    (tmp_path / "dump.json").write_text("\n".join(lines))
    parallelism_key = "spark.sql.leafNodeDefaultParallelism"
    with settings(
        spark, {"spark.sql.files.openCostInBytes": "1", parallelism_key: "4"}
    ):
        lines_df = read_lines(spark, str(tmp_path))
        with settings(spark, {parallelism_key: "3"}):
            assert_rows_equal(lines_df, enumerate(lines, 1))


@pytest.mark.parametrize("fmt", ["json", "orc"])
def test_read_files_supports_json_and_orc(spark, world, tmp_path, fmt):
    make_df(spark, "accounts", world["accounts"]).write.format(fmt).save(
        f"{tmp_path}/accounts"
    )
    assert_rows_equal(
        read_files(spark, f"{tmp_path}/accounts", "accounts", fmt), world["accounts"]
    )


@pytest.fixture
def messages(spark):
    texts = ["hé #a", "", None]
    rows = [
        (post_id, "a", None, text, "2024-01-01T00:00:00Z")
        for post_id, text in enumerate(texts)
    ]
    return to_messages(make_df(spark, "posts", rows))


def test_folder_topic_publish_is_idempotent(spark, messages, tmp_path):
    topic = FolderTopic(str(tmp_path))
    for _ in range(2):
        topic.publish(messages, "first")
    expected = [(0, at(), "hé #a"), (1, at(), ""), (2, at(), None)]
    assert_rows_equal(decode_messages(topic.read(spark)), expected)


def test_kafka_payload_contains_only_post_text(messages):
    records_df = to_kafka_records(messages)
    assert records_df.schema.simpleString() == (
        "struct<topic:string,partition:int,key:binary,value:binary>"
    )
    assert_rows_equal(
        records_df,
        [("tweets", 0, None, value) for value in ("hé #a".encode(), b"", None)],
    )
    consumed_df = records_df.withColumns({"offset": F.lit(5), "timestamp": F.lit(at())})
    decoded_df = decode_messages(from_kafka_records(consumed_df))
    assert_rows_equal(decoded_df, [(5, at(), text) for text in ("hé #a", "", None)])


def test_open_topic_parses_uris():
    assert open_topic("kafka://a:9092,b:9092") == KafkaTopic("a:9092,b:9092", "tweets")
    assert open_topic("kafka://a:9092/other") == KafkaTopic("a:9092", "other")
    assert open_topic("hdfs:///topics/posts/") == FolderTopic("hdfs:///topics/posts")
