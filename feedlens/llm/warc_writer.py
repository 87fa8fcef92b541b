"""Write pages to WARC files, deduplicating repeated payloads."""

import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.tasks import prepare_session
from feedlens.llm.warc_format import (
    GZIP_WINDOW,
    resolve_file_system,
    escape_header_url,
    serialize_record,
)
from feedlens.scaling.joins import join_lookup
from feedlens.scaling.ordering import get_first_per_key
from feedlens.sources.files import resolve_hadoop_path
from feedlens.sources.scratch import materialize

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_PLACEHOLDER_URL = "about:blank"


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 100,
    gzip_level: int | None = 1,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write ``(page_id, url, html)`` rows as WARC and return ``(path, records, bytes)`` per file.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id gets a
    response record and the others get revisit records that refer to it. Shorter payloads are always
    written as responses. Each record is a separate gzip member, or uncompressed if ``gzip_level``
    is None. ``output_dir`` must be new or empty.

    Payloads are never truncated, and null html becomes an empty payload. A null or empty URL
    becomes ``about:blank``. A null id sorts last and is omitted from its record. Ties on id are
    broken by URL, and duplicate rows each get a record. Other columns are ignored; empty input
    produces no files.

    Writes are idempotent: a task renames its temporary file only once it is complete, and a retry
    uses the same final name, so readers see every record exactly once.
    """
    spark = prepare_session(pages.sparkSession)
    fs, output_path = resolve_hadoop_path(spark, output_dir)
    if fs.exists(output_path) and len(fs.listStatus(output_path)):
        raise FileExistsError(f"{output_dir} is not empty")
    fs.mkdirs(output_path)
    output_uri = fs.makeQualified(output_path).toString()
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    namespace = uuid.uuid4()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _serialize_record(row, warc_date, namespace)
            for batch in batches
            for row in batch.to_pylist()
        )
        if first_record := next(records, None):
            yield _write_file(chain([first_record], records), output_uri, gzip_level)

    captures = _build_captures(pages, min_revisit_bytes)
    return materialize(
        captures.mapInArrow(
            write_partition, "path STRING, records BIGINT, bytes BIGINT"
        )
    )


def _build_captures(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Build one row per record with a unique ``name``, which for originals is the payload digest.

    Duplicate payloads are dropped before the only payload shuffle, so hot keys add little cost.
    """
    hashed_pages = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "make_valid_utf8(url) AS url",
        "binary(coalesce(string(html), '')) AS payload",
    ).withColumns({"digest": F.sha2("payload", 256), "size": F.length("payload")})
    should_deduplicate = F.col("size") >= min_revisit_bytes
    sort_order = [F.asc_nulls_last("page_id"), "url"]
    originals = get_first_per_key(
        hashed_pages.filter(should_deduplicate), ["digest"], sort_order
    )

    short_payload = F.when(~should_deduplicate, F.col("payload"))
    row_id = F.monotonically_increasing_id().cast("string")
    indexed_pages = materialize(
        hashed_pages.withColumns({"payload": short_payload, "name": row_id})
    )
    first_per_digest = get_first_per_key(
        indexed_pages.filter(should_deduplicate), ["digest"], [*sort_order, "name"]
    )
    revisits = join_lookup(
        indexed_pages,
        first_per_digest.selectExpr("digest", "name AS first_name"),
        "digest",
    )
    return (
        originals.withColumn("name", F.col("digest"))
        .unionByName(revisits.filter("name != first_name").drop("first_name"))
        .unionByName(indexed_pages.filter(~should_deduplicate))
    )


def _serialize_record(capture: dict, warc_date: str, namespace: uuid.UUID) -> bytes:
    is_revisit = capture["payload"] is None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{uuid.uuid5(namespace, capture['name']).urn}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": escape_header_url(capture["url"] or _PLACEHOLDER_URL),
        "WARC-Page-ID": capture["page_id"],
        "WARC-Payload-Digest": f"sha256:{capture['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = f"<{uuid.uuid5(namespace, capture['digest']).urn}>"
    return serialize_record(
        fields, _HTTP_HEAD % capture["size"] + (capture["payload"] or b"")
    )


def _write_file(
    records: Iterator[bytes], output_dir: str, gzip_level: int | None
) -> pa.RecordBatch:
    task_context = TaskContext.get()
    filename = f"part-{task_context.partitionId():06d}.warc{'' if gzip_level is None else '.gz'}"
    fs, output_path = resolve_file_system(output_dir)
    temp_path = f"{output_path}/.{filename}.{task_context.taskAttemptId()}.open"
    record_count = bytes_written = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as output:
        for record in records:
            if gzip_level is not None:
                record = zlib.compress(record, gzip_level, GZIP_WINDOW)
            bytes_written += output.write(record)
            record_count += 1
    fs.move(temp_path, f"{output_path}/{filename}")
    return pa.record_batch(
        {
            "path": [f"{output_dir}/{filename}"],
            "records": [record_count],
            "bytes": [bytes_written],
        }
    )
