"""Shared helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def with_pushdown_barrier(column: Column) -> Column:
    """Block predicate pushdown so that downstream filters don't re-evaluate the expression.

    Spark pushes a filter on a derived column below its projection by inlining the expression,
    which repeats expensive parsing. Filters on a generator's output are not pushed down. Use this
    only as a top-level column expression, at most once per projection.
    """
    return F.explode(F.array(column))


def coalesce_to_empty_array(names: ColumnOrName) -> Column:
    """Replace a null string array with an empty array."""
    return F.coalesce(names, F.array().cast("array<string>"))


def distinct_names(names: ColumnOrName) -> Column:
    """Remove nulls and duplicates from an array, preserving first-occurrence order."""
    return F.array_compact(F.array_distinct(names))
