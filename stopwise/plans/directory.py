"""Discovery of the built-in queries by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from stopwise import plans

Queries = dict[str, Callable[..., DataFrame]]


def discover_queries() -> Queries:
    """Return the queries of every subpackage, keyed by name."""
    queries: Queries = {}
    for module_info in pkgutil.iter_modules(plans.__path__):
        if module_info.ispkg:
            queries |= queries_of(
                importlib.import_module(f"{plans.__name__}.{module_info.name}.queries")
            )
    return queries


def queries_of(module: ModuleType) -> Queries:
    """Return the public functions defined in ``module``."""
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: func
        for name, func in functions
        if func.__module__ == module.__name__ and not name.startswith("_")
    }
