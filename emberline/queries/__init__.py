"""Predefined queries over a data directory.

Each query is a function of ``(spark, data_dir)`` that runs one job or analysis with its standard
settings on the directory's Parquet tables and returns the result. Jobs that write files use a new
directory under ``spark.checkpoint.dir``.

``sql/`` holds the brute-force DuckDB reference implementations the queries are tested against.
"""

from __future__ import annotations

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

_SQL = files(__name__) / "sql"


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of this package's public modules, keyed by query name."""
    module_names = (
        info.name
        for info in pkgutil.iter_modules(__path__)
        if not info.name.startswith("_")
    )
    return {
        name: function
        for module in (import_module(f"{__name__}.{name}") for name in module_names)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def has_reference_sql(name: str) -> bool:
    """Return whether ``sql/`` contains reference SQL for the named query."""
    return (_SQL / f"{name}.sql").is_file()


def load_reference_sql(name: str) -> str:
    """Load the named DuckDB query, expanding ``{{part}}`` placeholders from ``sql/shared``."""
    template = (_SQL / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{load_reference_sql(f'shared/{match[1]}')})",
        template,
    )
