"""Tests for SimHash near-duplicate grouping against brute-force fingerprints and edges."""

import random
import re
from collections import defaultdict
from functools import reduce
from operator import xor

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from feedlens.llm import queries
from feedlens.llm.anchors import build_anchor_probes, find_spanning_links
from feedlens.llm.components import label_connected_components
from feedlens.llm.simhash import drop_near_duplicates, fingerprint, find_near_duplicates
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.support.frames import assert_rows_equal, make_df, collect_rows


def _compute_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = np.array(
        [xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def _find_connected_components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in component_by_node[a]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node |= dict.fromkeys(merged, merged)
    return component_by_node


def _find_pairs_within_distance(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def _compute_expected_rows(rows):
    doc_fingerprints = [(doc_id, _compute_simhash(text)) for doc_id, text in rows]
    fingerprints = {fp for _, fp in doc_fingerprints}
    components = _find_connected_components(
        fingerprints, _find_pairs_within_distance(fingerprints, 4)
    )
    member_ids = defaultdict(set)
    for doc_id, fp in doc_fingerprints:
        member_ids[components[fp]] |= {doc_id} - {None}
    return [
        (doc_id, f"{fp:016x}", min(member_ids[components[fp]], default=None))
        for doc_id, fp in doc_fingerprints
    ]


def test_sample_matches_brute_force(spark, sample_dir):
    expected = _compute_expected_rows(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})
    assert_rows_equal(queries.simhash_groups(spark, sample_dir), expected)


def test_handles_edge_case_rows_and_conflicting_columns(spark, tmp_path):
    rows = [*make_edge_case_rows(), (99, generate_text(1, 70_000).upper() + " more")]
    docs_df = add_conflicting_columns(
        documents(spark, rows), "fingerprint", "key", "label", "doc"
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows_equal(
        queries.simhash_groups(spark, str(tmp_path)), _compute_expected_rows(rows)
    )

    deduped_df = drop_near_duplicates(docs_df)
    dropped_rows = {
        (1, ""),
        (2, " \t\r\n"),
        (None, None),
        (100, generate_text(1, 70_000)),
        (2**62, generate_text(2, 30)),
    }
    assert deduped_df.columns == docs_df.columns
    assert_rows_equal(deduped_df.select("doc_id", "text"), set(rows) - dropped_rows)


def test_fingerprints_large_text_without_truncation():
    text = generate_text(1, 400_000)
    assert fingerprint(text.encode(), 4) % 2**64 == _compute_simhash(text)


def test_empty_input_returns_no_groups(spark):
    assert_rows_equal(find_near_duplicates(documents(spark, [])), [])


def test_probes_map_to_anchors_and_cover_every_syndrome_within_one_bit():
    covered_syndromes = []
    for probe in build_anchor_probes(4).to_pylist():
        flipped_bits = [bit for bit in range(32) if probe["flips"] >> bit & 1]
        assert reduce(xor, flipped_bits, probe["syndrome"]) == 0
        covered_syndromes += [(probe["half"], probe["syndrome"])] * (
            len(flipped_bits) <= 1
        )
    assert set(covered_syndromes) == {
        (half, syndrome) for half in (0, 1) for syndrome in range(32)
    }


@pytest.mark.parametrize(
    "distance, tile_size", [(0, 8), (3, 1024), (4, 1024), (4, 8), (5, 8)]
)
def test_spanning_edges_yield_same_components_as_brute_force(
    spark, distance, tile_size
):
    rng = random.Random(distance)

    def flip_random_bits(value, num_bits, positions):
        return reduce(xor, (1 << bit for bit in rng.sample(positions, num_bits)), value)

    fingerprints = set()
    # Generate isolated pairs covering every split of the differing bits between the 32-bit halves.
    for low_flips, high_flips in [(a, b) for a in range(7) for b in range(7 - a)] * 6:
        fp = rng.getrandbits(64)
        fingerprints |= {
            fp,
            flip_random_bits(
                flip_random_bits(fp, low_flips, range(32)), high_flips, range(32, 64)
            ),
        }
    cluster_center = rng.getrandbits(64)
    fingerprints |= {
        flip_random_bits(cluster_center, rng.randrange(1, 7), range(32, 64))
        for _ in range(200)
    }
    signed_fps = np.array(list(fingerprints), np.uint64).view(np.int64).tolist()
    fingerprints_df = make_df(spark, "fingerprint BIGINT", [(fp,) for fp in signed_fps])
    edges = collect_rows(find_spanning_links(fingerprints_df, distance, tile_size))
    assert _find_connected_components(signed_fps, edges) == _find_connected_components(
        signed_fps, _find_pairs_within_distance(signed_fps, distance)
    )


def test_connected_components_of_chain_star_and_loops(spark):
    edges = [(n, n + 1) for n in range(100)] + [(500, n) for n in range(400, 700)]
    edges += [(-1, -2), (-2, -1), (-1, -2), (900, 900)]
    nodes_by_label = defaultdict(set)
    for node, label in collect_rows(
        label_connected_components(make_df(spark, "a BIGINT, b BIGINT", edges))
    ):
        nodes_by_label[label].add(node)
    assert all(label in nodes for label, nodes in nodes_by_label.items())
    assert sorted(nodes_by_label.values(), key=min) == [
        {-1, -2},
        set(range(101)),
        set(range(400, 700)),
    ]
