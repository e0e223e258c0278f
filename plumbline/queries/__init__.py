"""Predefined queries over a warehouse or a folder of input tables. Each takes `(spark, data_dir)`.

Queries that run a job use a new warehouse in the shared scratch space. Where a result can be expressed in SQL,
a `<NAME>_SQL` constant next to the query provides a DuckDB reference implementation, written for clarity rather
than scale. The tests compare the two.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
    ]
    functions = [
        member
        for module in modules
        for member in inspect.getmembers(module, inspect.isfunction)
    ]
    return {
        name: function
        for name, function in sorted(functions, key=lambda member: member[0])
        if not name.startswith("_")
        and inspect.getfullargspec(function).args == ["spark", "data_dir"]
    }


def get_reference_sql(query: Query) -> str | None:
    """Return a query's reference SQL, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
