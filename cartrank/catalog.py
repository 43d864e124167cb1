"""Discovery of runnable queries by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from cartrank import plans, streaming

Query = Callable[..., DataFrame]

# Excluded from discovery: these modules load tables for the queries.
_SUPPORT_MODULES = {"datasets", "study"}


def all_queries() -> dict[str, Query]:
    """Return the public ``plans`` and ``streaming`` functions whose first parameters are ``(spark, data_dir)``."""
    queries = {}
    for package in (plans, streaming):
        for name in {
            module.name for module in pkgutil.iter_modules(package.__path__)
        } - _SUPPORT_MODULES:
            module = importlib.import_module(f"{package.__name__}.{name}")
            for function in vars(module).values():
                if (
                    inspect.isfunction(function)
                    and function.__module__ == module.__name__
                    and _is_query_function(function)
                ):
                    queries[function.__name__] = function
    return dict(sorted(queries.items()))


def _is_query_function(function: Callable) -> bool:
    leading_params = list(inspect.signature(function).parameters)[:2]
    return leading_params == ["spark", "data_dir"] and not function.__name__.startswith(
        "_"
    )


def get_query_summary(query: Query) -> str:
    return inspect.getdoc(query).splitlines()[0]
