"""Query discovery and lookup by name for the CLI."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

import lapsewatch.queries

Query = Callable[[SparkSession, str], DataFrame]
_SUPPORTING_MODULES = ("catalog", "inputs", "shared_sql")


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(lapsewatch.queries.__path__):
        if module_info.name in _SUPPORTING_MODULES:
            continue
        module = importlib.import_module(
            f"{lapsewatch.queries.__name__}.{module_info.name}"
        )
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = function
    return queries


def get_reference_sql(query: Query) -> str | None:
    """Return the query's DuckDB reference SQL, or None if it has no SQL equivalent."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
