"""Predefined queries over a directory of ``<table>.parquet`` tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. The input is never modified:
queries that write use a new directory under ``spark.checkpoint.dir`` and read their result back
from it. To run the underlying jobs against explicit locations, see :mod:`cinelake.cli`.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "ingest",
    "cleaning",
    "warehouse",
    "search",
    "profiles",
    "operations",
    "crawls",
    "catalog",
    "suggestions",
    "predictions",
)


def all_queries() -> dict[str, Query]:
    """Return the public query functions defined in the ``AREAS`` modules, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{area}") for area in AREAS]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
