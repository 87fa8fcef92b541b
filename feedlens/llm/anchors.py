"""Hamming-distance similarity join on 64-bit fingerprints, using the anchor points algorithm.

Anchors are the codewords of a covering code, so every value has a *home* anchor within the covering
radius. Each value is replicated to probe every anchor within that radius plus the threshold. By the
triangle inequality this includes the home anchor of every neighbor, so comparing an anchor's probes
with its assigned values misses no pair (Afrati et al., "Fuzzy joins using MapReduce", 2012).

A code over all 64 bits would need a very high replication factor. The code is therefore applied to
each half, with the threshold split between them: fingerprints within 4 bits are within 2 in the
lower half or within 1 in the upper. That gives 188 probes per value on average, over 2**28 anchors.
A pair would match at both home anchors, so only probes at or above a value's home anchor are
shuffled.
"""

from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.tasks import make_batched_udf
from feedlens.scaling.joins import join_lookup
from feedlens.session import get_shuffle_partitions
from feedlens.sources.scratch import materialize

MAX_DISTANCE = 7

# A Hamming code: a word's syndrome is the XOR of the positions of its set bits, and anchors have
# syndrome 0. Flipping the bit indexed by the syndrome turns any word into an anchor.
_HALF_BITS = 32
_COVERING_RADIUS = 1
_PARITY_MASKS = [
    sum(1 << pos for pos in range(_HALF_BITS) if pos >> bit & 1) for bit in range(5)
]
_HOME_ANCHOR_SQL = "if(syndrome = 0, word, word ^ shiftleft(1L, int(syndrome)))"
# A tile id packs the 33-bit anchor above a 30-bit tile index.
_FIRST_TILE_SQL = "shiftleft(anchor, 30)"


def find_spanning_links(
    fingerprints: DataFrame, max_distance: int, tile_size: int = 1024
) -> DataFrame:
    """Return edges ``(a, b)`` with the same components as all pairs within ``max_distance`` bits.

    The ``fingerprint`` column must hold distinct values. To handle skew, the values of a hot anchor
    are split into tiles of about ``tile_size``, each with its own shuffle key. A probe gets one
    edge per connected component it matches in a tile, rather than one per matching member.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    spark = fingerprints.sparkSession
    tiles = materialize(
        _build_anchor_tiles(_split_fingerprints(fingerprints), max_distance, tile_size)
    )
    # Safe to broadcast: the size depends only on the distance (6,018 rows at 4, 82,898 at most).
    probe_masks = F.broadcast(spark.createDataFrame(build_anchor_probes(max_distance)))
    # Repartition before the join, which fans each small input row out into many probes.
    halves = _split_fingerprints(
        fingerprints.repartition(get_shuffle_partitions(spark), "fingerprint")
    )
    probes = (
        halves.join(probe_masks, ["half", "syndrome"])
        .filter(f"word ^ flips >= {_HOME_ANCHOR_SQL}")
        .selectExpr("word ^ flips AS anchor", "fingerprint")
    )
    # Materialize so that Spark has the size statistics to choose a broadcast join.
    hot_anchors = materialize(
        tiles.filter("tiles > 1").select("anchor", "tiles").distinct()
    )
    tile_ids_sql = (
        f"sequence({_FIRST_TILE_SQL}, {_FIRST_TILE_SQL} + coalesce(tiles, 1) - 1)"
    )
    tile_probes = join_lookup(probes, hot_anchors, "anchor", "left").selectExpr(
        f"explode({tile_ids_sql}) AS tile", "fingerprint"
    )
    is_match_sql = f"bit_count(r ^ fingerprint) <= {max_distance}"
    matches_sql = f"zip_with(residents, leaders, (r, leader) -> if({is_match_sql}, leader, fingerprint))"
    return join_lookup(tile_probes, tiles, "tile").selectExpr(
        "fingerprint AS a",
        f"explode(array_except({matches_sql}, array(fingerprint))) AS b",
    )


def build_anchor_probes(max_distance: int) -> pa.Table:
    """Return ``(half, syndrome, flips)``: XOR masks mapping a word to each anchor it must probe."""
    thresholds = (max_distance // 2, (max_distance - 1) // 2)
    probe_masks = [
        {
            "half": half,
            "syndrome": reduce(xor, bits, 0),
            "flips": sum(1 << bit for bit in bits),
        }
        for half, threshold in enumerate(thresholds)
        for num_flips in range(_COVERING_RADIUS + threshold + 1)
        for bits in combinations(range(_HALF_BITS), num_flips)
    ]
    return pa.Table.from_pylist(probe_masks)


def _split_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Return ``(fingerprint, half, word, syndrome)``. Bit 32 of ``word`` flags the upper half."""
    lower_sql = f"fingerprint & {(1 << _HALF_BITS) - 1}"
    upper_sql = f"shiftrightunsigned(fingerprint, {_HALF_BITS}) | {1 << _HALF_BITS}"
    parity_terms = (
        f"bit_count(word & {mask}L) % 2 * {1 << bit}L"
        for bit, mask in enumerate(_PARITY_MASKS)
    )
    return fingerprints.selectExpr(
        "fingerprint", f"stack(2, 0L, {lower_sql}, 1L, {upper_sql}) AS (half, word)"
    ).withColumn("syndrome", F.expr(" + ".join(parity_terms)))


def _build_anchor_tiles(
    halves: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Group fingerprints by home anchor and split each group into tiles.

    Returns ``(anchor, tiles, tile, residents, leaders)``, where ``residents`` holds the tile's
    fingerprints and ``leaders`` holds the component representative of each.
    """
    assignments = halves.selectExpr(f"{_HOME_ANCHOR_SQL} AS anchor", "fingerprint")
    tile_sql = f"{_FIRST_TILE_SQL} + pmod(xxhash64(fingerprint), tiles) AS tile"
    tile_counts = assignments.groupBy("anchor").agg(
        F.ceil(F.count("*") / tile_size).alias("tiles")
    )
    representatives_udf = make_batched_udf(
        lambda members: _find_representatives(members, max_distance), "ARRAY<BIGINT>"
    )
    return (
        join_lookup(assignments, tile_counts, "anchor")
        .groupBy("anchor", "tiles", F.expr(tile_sql))
        .agg(F.sort_array(F.collect_list("fingerprint")).alias("residents"))
        .withColumn("leaders", representatives_udf("residents"))
    )


def _find_representatives(members: list[int], max_distance: int) -> list[int]:
    """Map each tile member to the first member of its connected component within the tile."""
    if len(members) == 1:
        return members
    values = np.array(members, np.int64)
    adjacency = (
        np.bitwise_count((values[:, None] ^ values).view(np.uint64)) <= max_distance
    )
    labels = np.arange(len(values))
    while True:
        min_labels = np.where(adjacency, labels, len(values)).min(axis=1)
        if np.array_equal(min_labels, labels):
            return values[labels].tolist()
        labels = min_labels[min_labels]
