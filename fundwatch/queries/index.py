"""Look up the built-in queries and their SQL equivalents by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fundwatch.queries import (
    books,
    directory,
    estimates,
    holdings,
    jobs,
    monitoring,
    performance,
    positions,
    quality,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    jobs,
    monitoring,
    directory,
    positions,
    performance,
    quality,
    books,
    holdings,
    estimates,
)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the topic modules, keyed by name."""
    return {
        name: function
        for module in TOPICS
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_query_sql(query: Query) -> str | None:
    """Return the query's ``..._SQL`` constant, or None if it has no SQL equivalent."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
