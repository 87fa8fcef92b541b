"""Helpers for running catalog queries concurrently.

On small tables, query time is dominated by planning, which uses only one core.
"""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import NamedTuple
from unittest.mock import patch

from pyspark.sql import DataFrameWriter

from feedlens.plans.catalog import get_all_queries
from tests.support.frames import get_physical_plan, collect_rows

_MAX_CONCURRENT_QUERIES = 4


class InputTables(NamedTuple):
    """A directory of input tables and the Spark session used to query them."""

    spark: object
    folder: str


class QueryResult(NamedTuple):
    """A query's columns, rows and final physical plan."""

    columns: list[str]
    rows: list[tuple]
    plan: str


def _run_query(name, tables):
    result_df = get_all_queries()[name](*tables)
    return QueryResult(
        result_df.columns, collect_rows(result_df), get_physical_plan(result_df)
    )


@contextmanager
def writes_without(forbidden_operators):
    """Fail any write of a stored or intermediate table whose plan contains a forbidden operator."""
    original_write = DataFrameWriter.parquet

    def checked_write(writer, *args, **kwargs):
        plan = get_physical_plan(writer._df)
        assert not any(operator in plan for operator in forbidden_operators), plan
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", checked_write):
        yield


@contextmanager
def side_by_side(query_names, tables):
    """Run the queries concurrently and yield a function that waits for a result by query name."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_QUERIES) as pool:
        futures = {name: pool.submit(_run_query, name, tables) for name in query_names}
        yield lambda name: (
            _run_query(name, tables)
            if futures[name].cancel()
            else futures[name].result()
        )
        pool.shutdown(cancel_futures=True)
