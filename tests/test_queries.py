"""Tests for the catalog queries, compared against reference SQL in DuckDB where available."""

import pytest

from feedlens.plans.catalog import get_all_queries
from feedlens.sources.scratch import materialize
from tests.support.frames import assert_rows_equal, run_sql, get_reference_sql
from tests.support.runs import InputTables, side_by_side, writes_without
from tests.support.world import write_tables

QUERIES_WITH_REFERENCE_SQL = [
    name for name in get_all_queries() if get_reference_sql(name)
]
ITERATIVE_AND_ML_QUERIES = sorted(
    set(get_all_queries()) - set(QUERIES_WITH_REFERENCE_SQL) - {"service_replay"}
)
SLOW_PLAN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.fixture(scope="class")
def result_of(tables):
    with writes_without(SLOW_PLAN_OPERATORS), side_by_side(
        QUERIES_WITH_REFERENCE_SQL, tables
    ) as get_result:
        yield get_result


class TestQueriesWithReferenceSql:
    @pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
    def test_query_matches_reference_sql(self, tables, result_of, name):
        expected_columns, expected_rows = run_sql(
            get_reference_sql(name), tables.folder
        )
        assert expected_rows, "the input does not exercise this query"
        result = result_of(name)
        assert result.columns == expected_columns
        assert_rows_equal(result.rows, expected_rows)
        for slow_operator in SLOW_PLAN_OPERATORS:
            assert slow_operator not in result.plan


def test_detects_slow_operator_in_intermediate_write(spark):
    with writes_without(SLOW_PLAN_OPERATORS), pytest.raises(
        AssertionError, match="NestedLoopJoin"
    ):
        materialize(spark.range(2).crossJoin(spark.range(2).toDF("other")))


def test_iterative_and_ml_queries_handle_empty_tables(spark, tmp_path):
    with side_by_side(
        ITERATIVE_AND_ML_QUERIES, InputTables(spark, write_tables({}, tmp_path))
    ) as get_result:
        assert [
            name for name in ITERATIVE_AND_ML_QUERIES if get_result(name).rows
        ] == []
