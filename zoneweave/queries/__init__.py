"""Named queries: functions that take ``(spark, data_dir)`` and compute one DataFrame from the inputs.

A ``<NAME>_SQL`` constant next to a query is its reference implementation in plain DuckDB SQL, not
optimized for scale. It serves as the query's specification, and the tests validate the query against it.

Queries that write output use a scratch folder scoped to the application's lifetime. To persist that
output, use the jobs in ``zoneweave.plans`` and the tables in ``zoneweave.streaming``.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


class NamedQuery(NamedTuple):
    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None


def discover_queries() -> dict[str, NamedQuery]:
    """Return all queries in this package, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__):
        module = importlib.import_module(f"{__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            has_query_signature = list(inspect.signature(function).parameters) == [
                "spark",
                "data_dir",
            ]
            if has_query_signature and not name.startswith("_"):
                queries[name] = NamedQuery(
                    function, getattr(module, f"{name.upper()}_SQL", None)
                )
    return queries
