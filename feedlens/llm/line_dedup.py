"""Line-level deduplication: remove runs of lines that appear earlier in the corpus."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from feedlens.functions.columns import with_pushdown_barrier
from feedlens.llm.suffix_array import find_repeated_runs
from feedlens.llm.tasks import (
    make_batched_udf,
    document_key,
    prepare_session,
    text_bytes,
)
from feedlens.scaling.joins import join_lookup
from feedlens.scaling.ordering import get_first_per_key
from feedlens.sources.scratch import materialize

_SPANS_TYPE = "ARRAY<STRUCT<first_line: INT, last_line: INT>>"


def dedup_lines(
    docs_df: DataFrame,
    min_bytes: int = 0,
    min_lines: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove duplicate runs of lines from each document's text, keeping every row.

    A run of any length is removed if the same lines also start earlier in the same document or in
    one with a smaller id. The first occurrence of a line is always kept. Whole lines of any length
    are compared by 128-bit hash after stripping surrounding ASCII whitespace. Blank lines are
    ignored when matching and removed only if they fall inside a removed run.

    For source code, set ``min_lines`` or ``min_bytes`` to keep maximal repeated runs that fall
    below either threshold. A closing brace is then removed as part of a duplicate block but kept
    elsewhere. By default all duplicate runs are removed.

    Adds or replaces ``removed_lines`` (the number of lines removed) and ``removed_spans`` (their
    zero-based ranges). Null and empty text is unchanged, and fully duplicated text becomes empty.
    Null ids sort last, and ties on id are broken by text hash. Rows with the same id and text are
    treated as one document and get the same result. Empty input produces empty output.
    """
    prepare_session(docs_df.sparkSession)
    keyed_df = docs_df.drop("removed_lines", "removed_spans").select(
        document_key(id_col, text_col).alias("key"), F.struct("*").alias("doc")
    )
    text = F.col("doc")[text_col]
    digests = make_batched_udf(_hash_lines, "ARRAY<BINARY>")(text_bytes(text))
    runs_df = _find_runs_by_document(keyed_df.select("key", digests.alias("digests")))
    delete_runs_udf = make_batched_udf(
        lambda content, runs: _delete_runs(content, runs, min_bytes, min_lines),
        f"text BINARY, lines INT, spans {_SPANS_TYPE}",
    )
    change = with_pushdown_barrier(
        delete_runs_udf(F.when(F.isnotnull("runs"), text_bytes(text)), "runs")
    )
    changes_df = join_lookup(keyed_df, runs_df, "key", "left").select(
        "doc", change.alias("change")
    )
    new_text = F.coalesce(F.col("change.text").cast("string"), text)
    return changes_df.select(
        F.col("doc").withField(text_col, new_text).alias("doc"),
        F.coalesce("change.lines", F.lit(0)).alias("removed_lines"),
        F.coalesce("change.spans", F.array().cast(_SPANS_TYPE)).alias("removed_spans"),
    ).select("doc.*", "removed_lines", "removed_spans")


def _find_runs_by_document(docs_df: DataFrame) -> DataFrame:
    """Return ``(key, runs)``, with each repeated run as a half-open range of non-blank lines."""
    lines_df = materialize(
        get_first_per_key(docs_df, ["key"], ["key"])
        .orderBy(F.asc_nulls_last("key.id"), "key.content")
        .select("key", F.posexplode("digests").alias("line", "symbol"))
        .withColumn("pos", F.monotonically_increasing_id())
    )
    runs_df = find_repeated_runs(
        lines_df.selectExpr("pos - line AS seq", "pos", "symbol")
    )
    runs_agg = F.expr(
        "sort_array(collect_list(array(pos - seq, pos - seq + length))) AS runs"
    )
    keys_df = lines_df.filter("line = 0").selectExpr("pos AS seq", "key")
    return materialize(
        runs_df.groupBy("seq").agg(runs_agg).join(keys_df, "seq").drop("seq")
    )


def _hash_lines(text: bytes | None) -> list[bytes]:
    lines = map(bytes.strip, (text or b"").split(b"\n"))
    return [xxh3_128_digest(line) for line in lines if line]


def _delete_runs(
    text: bytes | None, runs: list[list[int]] | None, min_bytes: int, min_lines: int
) -> dict | None:
    """Remove runs that meet both size thresholds from the text. Return None if none qualify."""
    if runs is None:
        return None
    lines = text.split(b"\n")
    line_sizes = [len(line.strip()) for line in lines]
    nonblank_indices = [index for index, size in enumerate(line_sizes) if size]
    byte_offsets = [0, *accumulate(filter(None, line_sizes))]
    spans: list[tuple[int, int]] = []
    for start, end in runs:
        if (
            end - start >= min_lines
            and byte_offsets[end] - byte_offsets[start] >= min_bytes
        ):
            first = nonblank_indices[start]
            if spans and first <= spans[-1][1] + 1:
                first = spans.pop()[0]
            spans.append((first, nonblank_indices[end - 1]))
    if not spans:
        return None
    retained_lines, next_line = [], 0
    for first, last in spans:
        retained_lines += lines[next_line:first]
        next_line = last + 1
    retained_lines += lines[next_line:]
    return {
        "text": b"\n".join(retained_lines),
        "lines": len(lines) - len(retained_lines),
        "spans": spans,
    }
