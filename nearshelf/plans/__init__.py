"""Predefined queries over the shop's tables, each a function of ``(spark, data_dir)``.

Each query applies the library's operators and jobs to the tables in ``data_dir`` with the shop's
standard parameters. Intermediate output is written to a scratch directory; to keep it, call the
underlying job with your own directory. Where a result can be expressed in SQL, the constant after
the query holds the equivalent DuckDB SQL, and the tests compare the two.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    "steps",
    "quality",
    "serving",
    "variants",
    "graph",
    "learning",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the topic modules, keyed by name."""
    modules = (importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
