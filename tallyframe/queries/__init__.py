"""Predefined queries over a data folder. Each is a function of ``(spark, data_dir)``.

Queries that write results also accept ``output``, which defaults to a new folder under
``spark.checkpoint.dir``. Where a result can be expressed in SQL, ``sql/<function name>.sql``
provides an independent DuckDB reference implementation that the tests compare against.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyframe.errors import InputError

Query = Callable[[SparkSession, str], DataFrame]


def list_queries() -> dict[str, Query]:
    """Return all query functions in this package, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__):
        if not module_info.ispkg and not module_info.name.startswith("_"):
            module = importlib.import_module(f"{__name__}.{module_info.name}")
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module.__name__ and not name.startswith("_"):
                    queries[name] = function
    return queries


def get_query(name: str) -> Query:
    """Look up a query by name, raising ``InputError`` with the available names if not found."""
    queries = list_queries()
    if name not in queries:
        raise InputError(
            f"Unknown query {name}; choose from {', '.join(sorted(queries))}"
        )
    return queries[name]
