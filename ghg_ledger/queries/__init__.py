"""Jobs and reports exposed as functions of ``(spark, data_dir)`` over a Parquet extract of the tables.

The extract is read-only: queries that write data use a sandbox warehouse
in the cluster's shared directory.

Queries expressible in plain SQL have a DuckDB equivalent in an adjacent file of the same name.
Tests compare each query's result with that of its SQL file; ``${name}`` in a file includes another SQL file.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path
from string import Template

from pyspark.sql import DataFrame, SparkSession

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("**/*.sql")}


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of this package's subpackages, keyed by name."""
    subpackages = [
        importlib.import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
        if module.ispkg
    ]
    return {
        name: function
        for module in subpackages
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def load_equivalent_sql(name: str) -> str:
    """Load the named SQL file, recursively expanding references to other SQL files."""
    template = Template(_SQL_FILES[name].read_text(encoding="utf-8"))
    return template.substitute(
        {
            include: load_equivalent_sql(include)
            for include in template.get_identifiers()
        }
    )


def has_equivalent_sql(name: str) -> bool:
    """Return whether a SQL file with this name exists."""
    return name in _SQL_FILES
