"""Tests for the suffix array and line deduplication against brute-force references."""

import random
from collections import defaultdict
from itertools import count, pairwise
from os.path import commonprefix

import pytest

from feedlens.llm import queries, suffix_array
from feedlens.llm.line_dedup import dedup_lines
from feedlens.sources.scratch import materialize
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.support.frames import (
    assert_rows_equal,
    make_df,
    get_physical_plan,
    collect_rows,
    settings,
)


def _deduplicate_brute_force(rows, min_bytes, min_lines):
    """Deduplicate each distinct row's text by comparing every line with all earlier occurrences."""
    suffixes_by_line, results = defaultdict(list), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        lines = (text or "").encode().split(b"\n")
        nonblank_indices = [
            line_idx for line_idx, line in enumerate(lines) if line.strip()
        ]
        stripped_lines, removed_indices = [
            lines[line_idx].strip() for line_idx in nonblank_indices
        ], set()
        for pos, line in enumerate(stripped_lines):
            matches = (
                commonprefix([stripped_lines[pos:], suffix])
                for suffix in suffixes_by_line[line]
            )
            longest_match = max(matches, key=len, default=[])
            if (
                longest_match
                and len(longest_match) >= min_lines
                and sum(map(len, longest_match)) >= min_bytes
            ):
                removed_indices.update(
                    range(
                        nonblank_indices[pos],
                        nonblank_indices[pos + len(longest_match) - 1] + 1,
                    )
                )
            suffixes_by_line[line].append(stripped_lines[pos:])
        retained_lines = [
            line
            for line_idx, line in enumerate(lines)
            if line_idx not in removed_indices
        ]
        results[doc_id, text] = (
            text and b"\n".join(retained_lines).decode(),
            len(removed_indices),
        )
    return [(row[0], *results[row]) for row in rows]


def test_sample_matches_brute_force(spark, sample_dir):
    expected = _deduplicate_brute_force(
        read_sample_rows(sample_dir, "documents", "doc_id", "text"), 0, 1
    )
    assert 0 < sum(num_removed > 0 for *_, num_removed in expected) < len(expected)
    assert_rows_equal(
        queries.line_dedup(spark, sample_dir).drop("removed_spans"), expected
    )


def test_suffix_order_lcp_array_and_longest_previous_matches(spark):
    rng, sentinels = random.Random(0), count(10)
    sequences = [
        rng.choices([0, 1, 2], [6, 3, 1], k=rng.randrange(1, 25)) for _ in range(25)
    ]
    sequences += [
        [0] * 21,
        [0, 1] * 9,
        sequences[0],
        sequences[1] + [2],
        sequences[1][3:] + [1],
    ]
    rows, suffix_by_pos = [], {}
    for seq_idx, symbols in enumerate(sequences):
        for offset, symbol in enumerate([*symbols, next(sentinels)]):
            suffix_by_pos[len(rows)] = tuple(symbols[offset:])
            rows.append((seq_idx // 2, len(rows), symbol))
    first_pos_by_suffix = {
        suffix: pos for pos, suffix in reversed(suffix_by_pos.items()) if suffix
    }

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        symbols = make_df(spark, "seq BIGINT, pos BIGINT, symbol BIGINT", rows)
        suffix_keys = suffix_array.build_suffix_keys(symbols)
        suffix_array_df = suffix_array.build_suffix_array(suffix_keys)
        lcp_df = materialize(suffix_array.build_lcp_array(suffix_array_df, suffix_keys))
    assert sorted(collect_rows(lcp_df)) == [
        (
            rank,
            first_pos_by_suffix[suffix],
            len(suffix),
            len(commonprefix([prev_suffix, suffix])),
        )
        for rank, (prev_suffix, suffix) in enumerate(
            pairwise([(), *sorted(first_pos_by_suffix)])
        )
    ]
    expected_matches = [
        (
            pos,
            max(
                (
                    len(commonprefix([suffix, suffix_by_pos[prev_pos]]))
                    for prev_pos in range(pos)
                ),
                default=0,
            ),
        )
        for suffix, pos in first_pos_by_suffix.items()
    ]
    for block_size in (2, 13, 1000):
        assert_rows_equal(
            suffix_array.find_longest_previous_matches(lcp_df, block_size),
            expected_matches,
        )


@pytest.mark.parametrize("min_bytes, min_lines", [(12, 1), (0, 3)])
def test_handles_edge_case_rows_and_conflicting_columns(spark, min_bytes, min_lines):
    rng = random.Random(min_lines)
    lines = ["}", " }\r", "é = 1", "a long line of boilerplate", "", "  "]
    rows = [
        (n, "\n".join(rng.choices(lines, k=rng.randrange(12)))) for n in range(200, 260)
    ]
    rows += [
        *make_edge_case_rows(),
        (300, generate_text(1, 70_000)),
        (301, generate_text(9, 3000).replace(" ", " x\n")),
    ]
    docs_df = add_conflicting_columns(
        documents(spark, rows), "removed_lines", "key", "runs", "doc", "change"
    )
    result_df = dedup_lines(docs_df, min_bytes, min_lines)
    assert result_df.columns[2:] == [
        "key",
        "runs",
        "doc",
        "change",
        "a.b c",
        *result_df.columns[-2:],
    ]
    expected = _deduplicate_brute_force(rows, min_bytes, min_lines)
    assert_rows_equal(result_df.select("doc_id", "text", "removed_lines"), expected)


@pytest.mark.parametrize("line", ["Subscribe to our mailing list.", "}"])
def test_keeps_only_first_occurrence_of_frequent_short_line(spark, line):
    # The pages and their boilerplate are synthetic.
    rows = [(n, f"head {n}\n{line}\ntail {n}") for n in range(300)]
    expected = [(*rows[0], 0)] + [(n, f"head {n}\ntail {n}", 1) for n in range(1, 300)]
    assert_rows_equal(
        dedup_lines(documents(spark, rows)).drop("removed_spans"), expected
    )


def test_line_below_min_bytes_is_removed_only_within_duplicate_block(spark):
    block = f"{generate_text(1, 10)}\n\n}}"
    rows = [(3, block), (2, f"own\n{block}\nend\n}}"), (1, f"first\n{block}")]
    assert_rows_equal(
        dedup_lines(documents(spark, rows), min_bytes=40).selectExpr(
            "doc_id", "text", "removed_spans.first_line", "removed_spans.last_line"
        ),
        [
            (1, f"first\n{block}", [], []),
            (2, "own\nend\n}", [1], [3]),
            (3, "", [0], [2]),
        ],
    )


def test_downstream_filter_does_not_reevaluate_udf(spark):
    filtered_df = dedup_lines(documents(spark, [(1, "a\na")])).filter(
        "removed_lines > 0"
    )
    assert get_physical_plan(filtered_df).count("EvalPython") == 1


@pytest.mark.parametrize("rows", [[], [(1, "nothing\nrepeats"), (2, None)]])
def test_input_without_duplicates_is_unchanged(spark, rows):
    assert_rows_equal(
        dedup_lines(documents(spark, rows)), [(*row, 0, []) for row in rows]
    )
