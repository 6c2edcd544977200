"""Look up predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from cardsieve.plans import (
    browsing,
    estimates,
    evaluation,
    features,
    patterns,
    profiling,
    scoring,
    streams,
    training,
    upkeep,
    uploads,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    uploads,
    upkeep,
    browsing,
    profiling,
    features,
    scoring,
    evaluation,
    training,
    patterns,
    estimates,
    streams,
)


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in a query module, keyed by name."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function) and inspect.getmodule(function) is module
        if not name.startswith("_")
    }


def all_queries() -> dict[str, Query]:
    """Return all predefined queries, keyed by name."""
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in get_module_queries(module).items()
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the equivalent DuckDB SQL for a query, or ``None`` if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
