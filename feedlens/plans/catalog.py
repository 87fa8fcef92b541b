"""Catalog of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from feedlens.plans import (
    accounts,
    feeds,
    follows,
    graph,
    hashtags,
    learning,
    loading,
    posts,
    service,
    streams,
    trends,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    trends,
    hashtags,
    posts,
    feeds,
    follows,
    accounts,
    loading,
    service,
    streams,
    graph,
    learning,
)


def get_all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
