"""Helpers and edge-case data for testing the training-data operators. All texts are synthetic."""

import random

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "12345 !!! 6.7",
    "one",
    "Two Words",
    "a  b c  d\x0be\x0cf \x85g\x1ch  ",
    "it's they'RE 'll  '",
    "İstanbul ÄÖÜ ß naïve é",
    "漢字。かな、한글 😀👩‍👩‍👧",
    "nul\x00inside <|endoftext|> too",
]


def generate_text(seed, n_words, alphabet="abcdefgh"):
    """Generate random words from ``alphabet``. Each alphabet simulates a different language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def make_edge_case_rows():
    """Return ``(doc_id, text)`` with nulls, a very long text, and duplicate texts, rows and ids."""
    rows = list(enumerate(EDGE_CASE_TEXTS))
    rows += [
        (100, generate_text(1, 70_000)),
        (-5, generate_text(2, 30)),
        (2**62, generate_text(2, 30)),
    ]
    rows += [
        (None, generate_text(3, 20)),
        (None, None),
        (101, generate_text(4, 20)),
        (101, generate_text(5, 20)),
    ]
    return rows + [(102, generate_text(6, 25))] * 3


def documents(spark, rows):
    """Create a DataFrame from ``(doc_id, text)`` tuples."""
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
    }
    return spark.createDataFrame(pa.table(columns))


def add_conflicting_columns(df, *names):
    """Add string columns whose names collide with an operator's, plus one that needs quoting."""
    return df.select("*", *(F.lit("mine").alias(name) for name in (*names, "a.b c")))


def read_sample_rows(sample_dir, table, *columns):
    """Read the given columns of a sample table as tuples, without Spark."""
    arrow_table = pq.read_table(f"{sample_dir}/{table}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def query_sample_table(sql, sample_dir, table):
    """Run a DuckDB query against one sample table and return the rows."""
    with duckdb.connect() as connection:
        connection.register(table, pq.read_table(f"{sample_dir}/{table}.parquet"))
        return connection.execute(sql).fetchall()


def make_edge_case_vectors():
    """Return ``(vec_id, vector)`` rows with random, identical (one third) and invalid vectors."""
    rng = np.random.default_rng(0)
    rows = list(enumerate(rng.normal(size=(200, 5)).tolist()))
    rows += [(vec_id, [0.5, -1.0, 0.25, 2.0, 1.0]) for vec_id in range(200, 301)]
    rows += [(400, None), (500, [1.0, None, 0.0, 0.0, 0.0]), (600, [float("nan")] * 5)]
    rows += [(700, [float("-inf"), 0.0, 0.0, 0.0, 0.0]), (800, [0.0] * 5), (900, [])]
    return rows + [(None, [1.0] * 5), (-100, [3.0, -0.001]), rows[7], rows[100]]
