"""Read WARC files in parallel splits, validating every record boundary.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload, so it
only emits candidates, each with the offset at which the next record would start. The valid records
are those reachable from offset 0. Pointer jumping finds them in a logarithmic number of steps:
locally within each split, and with joins across splits.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from feedlens.llm import warc_format
from feedlens.llm.tasks import prepare_session
from feedlens.scaling.joins import join_lookup
from feedlens.session import get_shuffle_partitions
from feedlens.sources.scratch import ScratchTable, materialize

DAMAGED = "damaged"

_BATCH_BYTES = 2 << 20
_HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "date": "warc-date",
    "url": "warc-target-uri",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
_RECORDS_SCHEMA = pa.schema(
    {"path": pa.string(), "offset": pa.int64(), "page_id": pa.string()}
    | dict.fromkeys(_HEADER_COLUMNS, pa.string())
    | {"payload": pa.binary()}
)
_CANDIDATES_SCHEMA = pa.schema(
    {"path": pa.string(), "size": pa.int64(), "start": pa.int64(), "end": pa.int64()}
    | dict.fromkeys(["offsets", "successors", "exits"], pa.list_(pa.int64()))
)


def read_warc(spark: SparkSession, path: str, split_bytes: int = 4 << 20) -> DataFrame:
    """Read the records of the ``.warc`` and ``.warc.gz`` files at ``path``.

    Each row has the file's ``path``, the record's ``offset``, its ``page_id``, ``record_type``,
    ``record_id``, ``date``, ``url``, ``refers_to`` and ``payload_digest`` (null if missing from the
    header), and its ``payload``, which for HTTP is the dechunked body. A record may span multiple
    splits.

    If a file's record chain is broken, one row of type ``damaged`` reports the offset; nothing
    after it can be validated. Empty files and folders produce no rows. Payloads are not shuffled.
    """
    files = (
        prepare_session(spark)
        .read.format("binaryFile")
        .load(path, pathGlobFilter="*.{warc,warc.gz}")
    )
    num_partitions = get_shuffle_partitions(spark)
    start_expr = f"explode(sequence(0L, length - 1, {split_bytes}L)) AS start"
    splits = (
        files.where("length > 0")
        .selectExpr("path", "length AS size", start_expr)
        .withColumn("end", F.least("size", F.col("start") + split_bytes))
        .repartition(num_partitions, "path", "start")
    )
    candidates = materialize(
        splits.mapInArrow(_find_candidates, from_arrow_schema(_CANDIDATES_SCHEMA))
    )
    entry_offsets = _resolve_entry_offsets(candidates).withColumn(
        "start", F.expr(f"entry - entry % {split_bytes}")
    )
    verified_splits = candidates.drop("exits").join(entry_offsets, ["path", "start"])
    # These rows are small but each triggers heavy I/O, so their partitions must not be coalesced.
    repartitioned = verified_splits.repartition(num_partitions, "path", "entry")
    records = repartitioned.mapInArrow(
        _read_records, from_arrow_schema(_RECORDS_SCHEMA)
    )
    return records.withColumn("page_id", F.col("page_id").try_cast("long"))


def _resolve_entry_offsets(candidates: DataFrame) -> DataFrame:
    """Return ``(path, entry)``: the offset where the record chain enters each split it reaches."""
    hops = candidates.selectExpr(
        "path", "size", "end", "inline(arrays_zip(offsets, exits)) AS (entry, exit)"
    ).selectExpr("path", "entry", "if(exit >= end AND exit < size, exit, NULL) AS exit")
    file_starts = candidates.where("start = 0").selectExpr("path", "start AS entry")
    candidate_entries = file_starts.union(
        hops.select("path", "exit").dropna().distinct()
    )
    hops = hops.join(candidate_entries, ["path", "entry"], "left_semi").withColumns(
        {"target": F.col("exit"), "is_reached": F.col("entry") == 0}
    )
    scratch_table = ScratchTable(candidates.sparkSession)
    while True:
        # After n iterations, a target is 2**n hops ahead and a file's first 2**n hops are reached.
        hops = scratch_table.write(
            hops, unfinished=F.expr("count_if(entry = 0 AND target IS NOT NULL)")
        )
        reached = hops.where("is_reached")
        if not scratch_table.metrics["unfinished"]:
            return file_starts.union(reached.select("path", "exit").dropna())
        newly_reached = reached.selectExpr(
            "path", "target AS entry", "true AS is_new"
        ).dropna()
        next_targets = hops.selectExpr("path", "entry AS target", "target AS beyond")
        hops = join_lookup(hops, next_targets, ["path", "target"], "left")
        hops = hops.join(newly_reached, ["path", "entry"], "left").selectExpr(
            "path",
            "entry",
            "exit",
            "beyond AS target",
            "is_reached OR is_new IS NOT NULL AS is_reached",
        )


def _find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each split's candidate offsets, their successors, and where chains exit or break."""
    for split in (row for batch in batches for row in batch.to_pylist()):
        if split["path"].endswith(".gz"):
            magic = warc_format.GZIP_MAGIC
            find_record_end = warc_format.gzip_record_end
        else:
            magic = warc_format.PLAIN_MAGIC
            find_record_end = warc_format.plain_record_end
        offset_pairs = []
        with warc_format.open_archive(split["path"]) as stream:
            stream.seek(split["start"])
            content = stream.read(split["end"] - split["start"] + len(magic) - 1)
            for match in re.finditer(re.escape(magic), content):
                offset = stream.seek(split["start"] + match.start())
                if successor := find_record_end(stream, split["size"]):
                    offset_pairs.append((offset, successor))
        offsets, successors = np.array(offset_pairs, np.int64).reshape(-1, 2).T.copy()
        *_, chain_ends = _build_jump_tables(offsets, successors)
        candidates = {
            "offsets": offsets,
            "successors": successors,
            "exits": successors[chain_ends],
        }
        yield pa.RecordBatch.from_pylist([split | candidates], _CANDIDATES_SCHEMA)


def _build_jump_tables(
    offsets: np.ndarray, successors: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield jump tables for 1, 2, 4, ... records ahead, capped at each chain's end in the split."""
    has_local_successor = np.isin(successors, offsets)
    pointers = np.where(
        has_local_successor,
        np.searchsorted(offsets, successors),
        np.arange(len(offsets)),
    )
    for _ in range(len(offsets).bit_length() + 1):
        yield pointers
        pointers = pointers[pointers]


def _read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for split in (row for batch in batches for row in batch.to_pylist()):
        rows, buffered_bytes = [], 0
        for row in _iter_split_records(split):
            rows.append(row | {"path": split["path"]})
            buffered_bytes += len(row.get("payload", b""))
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)


def _iter_split_records(split: dict) -> Iterator[dict]:
    """Yield the records of a split that are reachable from its verified entry offset."""
    offsets, successors = (
        np.array(split[name], np.int64) for name in ("offsets", "successors")
    )
    is_reached = offsets == split["entry"]
    for pointers in _build_jump_tables(offsets, successors):
        is_reached[pointers[is_reached]] = True
    with warc_format.open_archive(split["path"]) as stream:
        offset = stream.seek(split["entry"])
        for successor in successors[is_reached].tolist():
            for record in warc_format.parse_records(stream.read(successor - offset)):
                yield _record_to_row(record, offset)
            offset = successor
    if offset < split["end"]:
        yield _record_to_row(None, offset)


def _record_to_row(record: tuple[dict[str, str], bytes] | None, offset: int) -> dict:
    if record is None:
        return {"offset": offset, "record_type": DAMAGED}
    fields, payload = record
    header = {column: fields.get(name) for column, name in _HEADER_COLUMNS.items()}
    return header | {
        "offset": offset,
        "page_id": fields.get("warc-page-id"),
        "payload": payload,
    }
