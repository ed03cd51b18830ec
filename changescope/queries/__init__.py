"""Predefined queries. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

A query whose result depends on a threshold also takes ``settings``.

Queries never write to the input directory. Those that run a job use a new directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession


def catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries by name: the public functions in this package that take ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in pkgutil.iter_modules(__path__)
        for name, function in inspect.getmembers(
            import_module(f"{__name__}.{module.name}"), inspect.isfunction
        )
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def equivalent_sql(name: str) -> str:
    """Load a query's independent DuckDB SQL implementation over the input tables, used as a reference in tests.

    In files under ``sql/``, ``{{other}}`` is a placeholder for the statement in ``other.sql``.
    """
    return expand_sql(
        (files(__name__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
    )


def expand_sql(statement: str) -> str:
    """Replace each ``{{name}}`` placeholder with that query's SQL in parentheses."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{equivalent_sql(match[1])})", statement
    )
