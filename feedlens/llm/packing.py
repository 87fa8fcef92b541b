"""Pack documents into training sequences, keeping similar documents adjacent.

Each document's hashed token counts are randomly projected to a low-dimensional space. Sorting the
points along a Hilbert curve gives a locality-preserving order, and the resulting token stream is
split into fixed-length sequences.
"""

from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.hilbert import hilbert_keys
from feedlens.llm.prefix_sums import sort_into_slices, with_prefix_sums
from feedlens.llm.tasks import prepare_session, text_or_empty
from feedlens.llm.token_ids import word_encoder
from feedlens.sources.scratch import materialize

_BUCKET_BITS = 11
_GOLDEN_RATIO = np.uint32(0x9E3779B1)
_PIECE_FIELDS = ("start", "length", "doc_tokens", "sequence_id", "offset")


def pack_documents(
    docs_df: DataFrame,
    tokenizer_path: str,
    sequence_length: int = 1024,
    separator_id: int = 0,
    dimensions: int = 6,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack documents into sequences and return one row per document chunk.

    Each document is encoded as its token ids followed by ``separator_id``, ``doc_tokens`` tokens
    in total. A chunk has the document's id and ``curve_key``, its ``start`` and ``length`` in the
    document, its ``sequence_id`` and ``offset`` in that sequence, and its token ``ids`` as
    little-endian 32-bit integers. Only the last sequence needs padding.

    Null or empty text encodes to just the separator, and long text spans as many sequences as
    needed. Every row is packed, including duplicates and rows with a null id. Ties on ``curve_key``
    are broken by id and text hash. Other columns are ignored, and empty input produces no chunks.

    Text is tokenized once. Only keys and lengths are sorted; the token ids are shuffled once, to
    join them with their positions.
    """
    if sequence_length < 1 or not 2 <= dimensions <= 63:
        raise ValueError(
            "sequence_length must be positive, and dimensions from 2 to 63"
        )
    prepare_session(docs_df.sparkSession)
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    @F.arrow_udf("curve_key BIGINT, doc_tokens BIGINT, ids BINARY")
    def tokenize(texts: pa.Array) -> pa.Array:
        encoder = word_encoder(tokenizer_json)
        encoded_docs = encoder.encode(texts)
        storage_dtype = (
            "<u2" if max(encoder.id_count - 1, separator_id) < 1 << 16 else "<u4"
        )
        separator = np.array([separator_id], storage_dtype).tobytes()
        fields = {
            "curve_key": compute_curve_keys(encoded_docs, dimensions, seed),
            "doc_tokens": [len(ids) + 1 for ids in encoded_docs],
            "ids": [
                ids.astype(storage_dtype).tobytes() + separator for ids in encoded_docs
            ],
        }
        # The worker is reused by other stages, and Arrow would otherwise retain freed memory.
        pa.default_memory_pool().release_unused()
        return pa.record_batch(fields).to_struct_array()

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_pieces(batch, sequence_length) for batch in batches)

    tokenized_df = materialize(
        docs_df.select(
            F.col(id_col).alias("id"),
            F.xxhash64(text_col).alias("content"),
            tokenize(text_or_empty(text_col)).alias("tokens"),
        ).select(
            "id", "content", "tokens.*", F.monotonically_increasing_id().alias("row")
        )
    )
    sorted_df = sort_into_slices(
        tokenized_df.drop("ids"), ["curve_key", "id", "content"]
    )
    positions_df = with_prefix_sums(sorted_df, "doc_tokens").select("row", "before")
    positioned_docs_df = tokenized_df.join(positions_df, "row").drop("row", "content")
    chunk_fields_ddl = ", ".join(f"{name} BIGINT" for name in _PIECE_FIELDS)
    schema = f"{positioned_docs_df.select('id', 'curve_key').schema.toDDL()}, {chunk_fields_ddl}, ids BINARY"
    return positioned_docs_df.mapInArrow(split_documents, schema).withColumnRenamed(
        "id", id_col
    )


def compute_curve_keys(
    encoded_docs: Sequence[np.ndarray], dimensions: int, seed: int
) -> np.ndarray:
    """Compute the Hilbert curve key for each array of token ids."""
    projection = np.random.default_rng(seed).standard_normal(
        (dimensions, 1 << _BUCKET_BITS)
    )
    points = np.zeros((len(encoded_docs), dimensions))
    for point, ids in zip(points, encoded_docs, strict=True):
        buckets = (ids * _GOLDEN_RATIO) >> (32 - _BUCKET_BITS)
        counts = np.bincount(buckets, minlength=1 << _BUCKET_BITS)
        point[:] = projection @ np.sqrt(counts / max(len(ids), 1))
    # A projected unit vector has standard normal coordinates, so this logistic approximation of
    # the normal CDF makes them roughly uniform.
    uniform_coords = 1 / (1 + np.exp(-1.7 * points))
    bits = 63 // dimensions
    return hilbert_keys(np.rint(uniform_coords * ((1 << bits) - 1)), bits)


def _pieces(batch: pa.RecordBatch, sequence_length: int) -> pa.RecordBatch:
    """Split documents at sequence boundaries, using ``before`` as their token stream offset."""
    doc_indices = []
    chunk_metadata = []
    chunk_bytes = []
    for doc_index, document in enumerate(
        batch.select(["before", "doc_tokens", "ids"]).to_pylist()
    ):
        stream_offset, doc_tokens, token_bytes = document.values()
        ids = np.frombuffer(token_bytes, f"<u{len(token_bytes) // doc_tokens}").astype(
            "<u4"
        )
        start = 0
        while start < len(ids):
            sequence_id, offset = divmod(stream_offset + start, sequence_length)
            chunk = ids[start : start + sequence_length - offset]
            doc_indices.append(doc_index)
            chunk_metadata.append((start, len(chunk), len(ids), sequence_id, offset))
            chunk_bytes.append(chunk.tobytes())
            start += len(chunk)
    doc_keys = batch.select(["id", "curve_key"]).take(doc_indices)
    columns = [
        *doc_keys.columns,
        *map(pa.array, zip(*chunk_metadata, strict=True)),
        pa.array(chunk_bytes),
    ]
    return pa.record_batch(columns, [*doc_keys.schema.names, *_PIECE_FIELDS, "ids"])


def assemble_sequences(
    chunks_df: DataFrame, sequence_length: int = 1024, padding_id: int = 0
) -> DataFrame:
    """Assemble chunks into padded ``(sequence_id, ids, tokens, offsets)`` rows for a data loader.

    ``tokens`` is the token count excluding padding, and ``offsets`` lists where each chunk starts.
    """
    sequences_df = chunks_df.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
        F.sum("length").alias("tokens"),
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_ids = F.rpad(
        concatenated_ids, 4 * sequence_length, F.lit(padding_id.to_bytes(4, "little"))
    )
    return sequences_df.select(
        "sequence_id",
        padded_ids.alias("ids"),
        "tokens",
        F.col("pieces.offset").alias("offsets"),
    )
