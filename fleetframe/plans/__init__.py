"""Predefined queries over a directory of fleet tables.

Each query is a function of ``(spark, data_dir)`` that returns a DataFrame and demonstrates an
operator or job with specific settings. Queries that write output do so under
``spark.checkpoint.dir``. If a query can be expressed in SQL, a DuckDB file with the same name is
stored alongside it, and the tests check that both return the same result.
"""

from __future__ import annotations

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Return all predefined queries, keyed by name."""
    modules = [
        import_module(f"{__name__}.{subpackage.name}.queries")
        for subpackage in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def load_equivalent_sql(query: Query) -> str | None:
    """Load the DuckDB SQL equivalent of ``query``, or return None if there is none.

    Each ``${name}`` placeholder in the file expands to the SQL of that predefined query.
    """
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    if not path.exists():
        return None
    template = path.read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)}",
        lambda match: f"({load_equivalent_sql(get_all_queries()[match[1]])})",
        template,
    )
