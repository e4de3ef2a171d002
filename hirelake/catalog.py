"""Registry of named queries: functions that take `(spark, data_dir)` and return a DataFrame."""

import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("hirelake.plans", "hirelake.streaming", "hirelake.models")

_queries: dict[str, Query] = {}


def named_query(query: Query) -> Query:
    """Register a query for the CLI under its function name and return it unchanged."""
    _queries[query.__name__] = query
    return query


def get_named_queries() -> dict[str, Query]:
    """Discover and return all named queries, sorted by name."""
    for package in _PACKAGES:
        for module in pkgutil.walk_packages(
            import_module(package).__path__, f"{package}."
        ):
            import_module(module.name)
    return dict(sorted(_queries.items()))
