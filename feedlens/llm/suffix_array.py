"""Distributed suffix array construction and repeat detection over many sequences.

The input has one ``(seq, pos, symbol)`` row per symbol. Positions are unique, consecutive within a
sequence, and determine which of two occurrences is earlier. A symbol that occurs only once cannot
be part of a repeat, so it terminates the preceding suffixes just like the end of a sequence.

No step requires a task to hold more than one sequence or one block of the array.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.scaling.joins import join_lookup
from feedlens.scaling.ordering import get_first_per_key, with_row_index
from feedlens.sources.scratch import ScratchTable, materialize

_SUFFIX_COLUMNS = ["seq", "pos", "length", "previous", "key"]
_BLOCKS_PER_MERGE = 64


def find_repeated_runs(symbols: DataFrame, block_size: int = 1 << 16) -> DataFrame:
    """Return ``(seq, pos, length)`` for each maximal run that also starts at an earlier position."""
    suffixes = build_suffix_keys(symbols)
    matches = find_longest_previous_matches(
        build_lcp_array(build_suffix_array(suffixes), suffixes), block_size
    )
    # A suffix with no suffix array entry is an exact duplicate of an earlier one.
    match_spans = suffixes.join(matches, "pos", "left").selectExpr(
        "seq", "pos", "pos + coalesce(match, length) AS end"
    )
    previous_end = F.lag("end", default=0).over(
        Window.partitionBy("seq").orderBy("pos")
    )
    return (
        match_spans.filter("end > pos")
        .withColumn("covered", previous_end)
        .filter("end > covered")
        .selectExpr("seq", "pos", "end - pos AS length")
    )


def build_suffix_keys(symbols: DataFrame) -> DataFrame:
    """Return every suffix with its ``length``, ``previous`` symbol and sort ``key``.

    Keys are built by prefix doubling: element k ranks the first 2**k symbols and is computed by
    sorting the ranks of the two halves. A key is final once it is unique or covers its suffix.
    Sequences whose keys are all final are excluded from later iterations, shrinking the input.
    """
    seq_window = Window.partitionBy("seq").orderBy("pos")
    df, prefix_length = _init_suffix_keys(symbols), 1
    scratch_tables, finished = [], []
    while True:
        is_tied = F.expr(f"is_shared AND length > {prefix_length}")
        df = df.select(
            *_SUFFIX_COLUMNS,
            F.when(is_tied, F.lead("key", prefix_length).over(seq_window)).alias(
                "tail"
            ),
        )
        df = df.withColumn(
            "is_busy", F.count("tail").over(Window.partitionBy("seq")) > 0
        )
        scratch_tables.append(ScratchTable(symbols.sparkSession))
        df = scratch_tables[-1].write(df, tied=F.count("tail"))
        finished.append(df.filter("NOT is_busy").select(_SUFFIX_COLUMNS))
        if not scratch_tables[-1].metrics["tied"]:
            break
        active = df.filter("is_busy").withColumn("head", F.element_at("key", -1))
        ranks = _rank_values(
            active.filter("tail IS NOT NULL").groupBy("head", "tail").count()
        )
        df = join_lookup(active, ranks, ["head", "tail"], "left").withColumn(
            "key", F.expr("if(rank IS NULL, key, array_append(key, rank))")
        )
        prefix_length *= 2
    suffixes = materialize(reduce(DataFrame.union, finished))
    for table in scratch_tables:
        table.discard()
    return suffixes


def _rank_values(counts: DataFrame) -> DataFrame:
    """Assign an order-preserving ``rank`` to distinct values and flag those that repeat."""
    value_cols = counts.drop("count").columns
    return counts.orderBy(*value_cols).select(
        *value_cols,
        F.monotonically_increasing_id().alias("rank"),
        F.expr("count > 1 AS is_shared"),
    )


def _init_suffix_keys(symbols: DataFrame) -> DataFrame:
    ranks = _rank_values(symbols.groupBy("symbol").count().filter("count > 1"))
    row_number = F.row_number().over(Window.partitionBy("seq").orderBy("pos"))
    ranked = join_lookup(symbols, ranks, "symbol").withColumn(
        "stretch", F.col("pos") - row_number
    )
    run_window = Window.partitionBy("seq", "stretch")
    return ranked.withColumns(
        {
            "length": F.max("pos").over(run_window) - F.col("pos") + 1,
            "previous": F.lag("rank").over(run_window.orderBy("pos")),
            "key": F.array("rank"),
        }
    )


def build_suffix_array(suffixes: DataFrame) -> DataFrame:
    """Keep the first occurrence of each distinct suffix and add its sorted index as ``entry``."""
    return with_row_index(
        get_first_per_key(suffixes, ["key"], ["pos"]), ["key"], "entry"
    )


def build_lcp_array(entries: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Compute the longest common prefix (LCP) length of each entry and its predecessor.

    Returns ``(entry, pos, length, lcp)``. The two keys bound the LCP within a factor of two, and
    the symbols in that range are compared. If both suffixes are preceded by the same symbol, their
    match ends where the longer pair's does and no comparison is needed. This keeps the total at
    n log n comparisons (Kärkkäinen et al., 2009).
    """
    predecessors = entries.select(
        F.expr("entry + 1 AS entry"), F.struct(*_SUFFIX_COLUMNS).alias("other")
    )
    matching_levels_expr = (
        "size(filter(key, (rank, level) -> rank = get(other.key, level)))"
    )
    pairs = materialize(
        entries.join(predecessors, "entry", "left")
        .withColumn("bound", F.expr(f"shiftleft(1L, {matching_levels_expr})"))
        .selectExpr(
            "entry",
            "seq",
            "pos",
            "length",
            "other.pos AS other_pos",
            "least(bound div 2, length, other.length) AS low",
            "least(bound - 1, length, other.length) AS high",
            "coalesce(previous = other.previous, false) AS is_inherited",
        )
    )
    probes = (
        pairs.filter("low < high AND NOT is_inherited")
        .selectExpr("pos", "other_pos", "explode(sequence(low, high - 1)) AS step")
        .selectExpr("pos", "step", "pos + step AS here", "other_pos + step AS there")
    )
    symbols = suffixes.selectExpr("pos", "key[0]")
    probes = join_lookup(probes, symbols.toDF("here", "own"), "here")
    probes = join_lookup(probes, symbols.toDF("there", "theirs"), "there")
    mismatches = (
        probes.filter("own != theirs")
        .groupBy("pos")
        .agg(F.min("step").alias("mismatch"))
    )
    match_end = F.expr(
        "if(low < high AND is_inherited, NULL, pos + coalesce(mismatch, high))"
    )
    match_end = F.last(match_end, ignorenulls=True).over(
        Window.partitionBy("seq").orderBy("pos")
    )
    return pairs.join(mismatches, "pos", "left").select(
        "entry", "pos", "length", (match_end - F.col("pos")).alias("lcp")
    )


def find_longest_previous_matches(lcp_array: DataFrame, block_size: int) -> DataFrame:
    """Return ``(pos, match)``: the length of each entry's longest prefix that also occurs earlier.

    This is the depth of the deepest LCP interval in which the entry is not the earliest. Intervals
    are traversed block by block. When an interval crosses a block boundary, only its earliest entry
    is unresolved, and that entry is carried over to another pass with larger blocks.
    """
    df = lcp_array.selectExpr(
        "entry", "pos", "lcp AS above", "length AS below", "0L AS match"
    )
    columns = df.columns
    schema = ", ".join(f"{name} BIGINT" for name in columns) + ", is_open BOOLEAN"
    resolved = []
    while True:
        blocks = df.withColumn("block", F.expr(f"entry div {block_size}")).groupBy(
            "block"
        )
        table = ScratchTable(lcp_array.sparkSession)
        df = table.write(blocks.applyInArrow(_walk_block, schema), last=F.max("entry"))
        if (table.metrics["last"] or 0) < block_size:
            return reduce(DataFrame.union, resolved, df).select("pos", "match")
        resolved.append(df.filter("NOT is_open"))
        df = df.filter("is_open").select(columns)
        block_size *= _BLOCKS_PER_MERGE


def _walk_block(block: pa.Table) -> pa.Table:
    """Update match lengths within one block and flag unresolved entries as ``is_open``.

    The LCP of adjacent rows is the minimum of the first's ``below`` and the second's ``above``.
    """
    block = block.drop_columns("block").sort_by("entry")
    columns = {name: block[name].to_numpy().copy() for name in block.column_names}
    above, below = columns["above"], columns["below"]
    lcps = np.concatenate([above[:1], np.minimum(below[:-1], above[1:]), below[-1:]])
    depths = _compute_interval_depths(columns["pos"].tolist(), lcps[1:-1].tolist())
    columns["match"] = np.maximum(columns["match"], depths)
    prefix_min = np.minimum.accumulate(lcps[:-1])
    suffix_min = np.minimum.accumulate(lcps[:0:-1])[::-1]
    columns["is_open"] = columns["match"] < np.maximum(prefix_min, suffix_min)
    open_indices = np.flatnonzero(columns["is_open"])
    open_lcps = np.minimum.reduceat(lcps, np.concatenate([[0], open_indices + 1]))
    above[open_indices], below[open_indices] = open_lcps[:-1], open_lcps[1:]
    return pa.table(columns)


def _compute_interval_depths(positions: list[int], lcps: list[int]) -> list[int]:
    """Merge LCP intervals bottom-up, assigning the depth of each merge to the later occurrence."""
    depths = [0] * len(positions)
    stack: list[tuple[int, int]] = []
    for row, next_lcp in enumerate([*lcps, 0]):
        earliest = row
        while stack and stack[-1][0] >= next_lcp:
            depth, other = stack.pop()
            if positions[other] < positions[earliest]:
                earliest, other = other, earliest
            depths[other] = depth
        stack.append((next_lcp, earliest))
    return depths
