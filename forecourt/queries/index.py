"""Discovery of the built-in queries and their reference SQL."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from forecourt import queries

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return this package's functions whose parameters start with ``spark, folder``, by name."""
    modules = pkgutil.iter_modules(queries.__path__, prefix=f"{queries.__name__}.")
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        )
        if function.__module__ == module.name
        and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the query's DuckDB reference SQL, or None if it has no single correct result."""
    return getattr(
        import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )
