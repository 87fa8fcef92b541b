"""Near-duplicate detection using SimHash fingerprints of word shingles."""

import re
from itertools import chain, islice, repeat, tee

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from feedlens.llm.anchors import find_spanning_links
from feedlens.llm.components import label_connected_components
from feedlens.llm.tasks import (
    make_batched_udf,
    document_key,
    prepare_session,
    text_bytes,
)
from feedlens.scaling.joins import join_lookup
from feedlens.scaling.ordering import get_first_per_key
from feedlens.sources.scratch import materialize

_SEED = 42
_SHINGLES_PER_BATCH = (1 << 16) - 1
# Match about 1 MB of whole words, so a long text is never split into words all at once.
_TEXT_CHUNK_PATTERN = re.compile(rb".{1,1000000}\S*", re.DOTALL)


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and A-Z is lowercased. Repeated shingles count every time.
    Text shorter than one shingle is treated as a single shingle, and text with no words returns 0.
    """
    words = chain.from_iterable(
        chunk[0].lower().split() for chunk in _TEXT_CHUNK_PATTERN.finditer(text or b"")
    )
    first_shingle = list(islice(words, shingle_words))
    streams = tee(chain(first_shingle, words), len(first_shingle))
    shifted = (islice(stream, offset, None) for offset, stream in enumerate(streams))
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted, strict=False)), repeat(_SEED)
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while (batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)).size:
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += batch.size
    return np.packbits(2 * bit_counts > num_shingles).view(np.int64).item()


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``fingerprint`` and ``component_id`` of every row.

    Two documents are linked if the Hamming distance between their fingerprints is at most
    ``max_distance``. Each connected component is identified by its smallest id. Text is never
    truncated, and the search finds every link.

    Null and empty texts have fingerprint 0 and are linked like any other. Duplicate rows are
    preserved. Rows with a null id are also linked but never supply the ``component_id``, which is
    null if all ids in the component are null. Other columns are ignored. Empty input returns no
    rows.
    """
    members = _cluster_by_fingerprint(
        docs, shingle_words, max_distance, id_col, text_col
    )
    component_ids = members.groupBy("label").agg(F.min("key.id").alias("component_id"))
    return join_lookup(members, component_ids, "label").select(
        F.col("key.id").alias(id_col), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per component of :func:`find_near_duplicates`.

    The row with the smallest id is kept. Null ids sort last, and ties on id are broken by a hash of
    the text. Among rows with the same id and text, the choice is arbitrary.
    """
    members = _cluster_by_fingerprint(
        docs, shingle_words, max_distance, id_col, text_col
    )
    representatives = get_first_per_key(
        members, ["label"], [F.asc_nulls_last("key.id"), "key.content"]
    )
    keyed_docs = docs.select(
        document_key(id_col, text_col).alias("key"), F.struct("*").alias("doc")
    )
    unique_docs = get_first_per_key(keyed_docs, ["key"], ["key"])
    return unique_docs.join(representatives.select("key"), "key", "left_semi").select(
        "doc.*"
    )


def _cluster_by_fingerprint(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> DataFrame:
    """Return ``(key, fingerprint, label)`` per row, searching only distinct fingerprints."""
    if shingle_words < 1:
        raise ValueError("a shingle must have at least one word")
    prepare_session(docs.sparkSession)
    fingerprint_udf = make_batched_udf(
        lambda text: fingerprint(text, shingle_words), "BIGINT"
    )
    fingerprints = materialize(
        docs.select(
            document_key(id_col, text_col).alias("key"),
            fingerprint_udf(text_bytes(text_col)).alias("fingerprint"),
        )
    )
    edges = find_spanning_links(
        materialize(fingerprints.select("fingerprint").distinct()), max_distance
    )
    labels = label_connected_components(edges).toDF("fingerprint", "label")
    return materialize(
        join_lookup(fingerprints, labels, "fingerprint", "left").selectExpr(
            "key", "fingerprint", "coalesce(label, fingerprint) AS label"
        )
    )
