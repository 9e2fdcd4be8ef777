"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sessionscore.plans import (
    alerts,
    gold,
    history,
    live,
    models,
    outcomes,
    retention,
    scoring,
    traffic,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    history,
    models,
    scoring,
    live,
    alerts,
    upkeep,
    retention,
    gold,
    outcomes,
    traffic,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def equivalent_sql(query_name: str) -> str | None:
    """Return the equivalent DuckDB SQL for a query, or None if it has no SQL equivalent."""
    return getattr(
        inspect.getmodule(QUERIES[query_name]), f"{query_name.upper()}_SQL", None
    )
