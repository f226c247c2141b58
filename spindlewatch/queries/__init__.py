"""Predefined queries over a directory of Parquet tables.

Each query takes a SparkSession and the directory, ``sf_dir``, and returns a DataFrame. Input tables
are never modified: stores, models and reports are written to new directories under
``spark.checkpoint.dir``.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

MODULES = (
    "recordings",
    "signals",
    "loads",
    "analysis",
    "detection",
    "pictures",
    "streams",
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries in this package, keyed by function name."""
    modules = [importlib.import_module(f"{__name__}.{name}") for name in MODULES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "sf_dir" in inspect.signature(function).parameters
    }
