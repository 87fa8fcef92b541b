"""Helpers for building small DataFrames and comparing results."""

import importlib
import importlib.util
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa

from feedlens.plans.catalog import get_all_queries
from feedlens.sources.schemas import INPUT_TABLES

START = datetime(2024, 1, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "ARRAY<STRING>": pa.list_(pa.string()),
    "ARRAY<DOUBLE>": pa.list_(pa.float64()),
}


def at(minutes=0, seconds=0):
    """Return the timestamp at the given offset from 2024-01-01 00:00 UTC."""
    return START + timedelta(minutes=minutes, seconds=seconds)


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples. ``schema`` is a DDL string or an input table name."""
    columns = [column.split() for column in INPUT_TABLES.get(schema, schema).split(",")]
    return pa.table(
        {
            name: pa.array([row[index] for row in rows], _ARROW_TYPES[data_type])
            for index, (name, data_type) in enumerate(columns)
        }
    )


def make_df(spark, schema, rows):
    """Build a DataFrame from tuples."""
    return spark.createDataFrame(make_arrow_table(schema, list(rows)))


def _normalize_value(value):
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, float):
        return float(f"{value:.11g}")
    if isinstance(value, datetime):
        return (
            value.replace(tzinfo=UTC) if value.tzinfo is None else value.astimezone(UTC)
        )
    return value


def collect_rows(result):
    """Collect DataFrame or list rows as tuples, converting lists to tuples and times to UTC."""
    if hasattr(result, "toArrow"):
        result = zip(
            *(column.to_pylist() for column in result.toArrow().columns), strict=True
        )
    return [_normalize_value(row) for row in result]


def assert_rows_equal(actual, expected):
    """Assert that both inputs have the same rows, counting duplicates and ignoring order."""
    actual = Counter(collect_rows(actual))
    expected = Counter(collect_rows(expected))
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected[:5]}, missing: {missing[:5]}"


def get_reference_sql(query_name):
    """Return the DuckDB reference SQL for a catalog query, or None if it has none."""
    module_name = f"{get_all_queries()[query_name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query_name.upper(), None)


def run_sql(sql, data_dir):
    """Run DuckDB SQL on the input tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
        cursor = connection.execute(sql)
        return [column[0] for column in cursor.description], collect_rows(
            cursor.fetchall()
        )


def assert_matches_sql(df, sql, data_dir):
    """Assert that the SQL result is non-empty and that ``df`` has the same columns and rows."""
    columns, rows = run_sql(sql, data_dir)
    assert rows, "the input does not exercise this query"
    assert df.columns == columns
    assert_rows_equal(df, rows)


def get_physical_plan(df):
    """Return the physical plan as a string. After an action, this is the final adaptive plan."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, overrides):
    """Override Spark session settings for the duration of the block."""
    previous = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
