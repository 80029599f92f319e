"""Registry of predefined queries, keyed by name."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_QUERY_MODULES = "reports loads intake history maintenance volume activity models streams sketches".split()

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        importlib.import_module(f"subtrail.plans.{module_name}")
        for module_name in _QUERY_MODULES
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def get_equivalent_sql(name: str) -> str | None:
    """Return the SQL equivalent of the named query, or ``None`` if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
