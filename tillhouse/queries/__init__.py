"""Predefined queries: functions that take a SparkSession and ``sf_dir``, the directory of raw source files.

Each applies an operator to raw tables or runs a job in scratch space, and returns a DataFrame. Where
the result can be expressed in plain SQL, a constant next to the function holds a DuckDB reference query,
written for clarity rather than speed, and the tests compare the two.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

# Default business date for queries that take a run date.
RUN_DATE = date(2025, 6, 30)


def find_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions in this package, keyed by name."""
    modules = [
        importlib.import_module(module_info.name)
        for module_info in pkgutil.iter_modules(__path__, f"{__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and "sf_dir" in inspect.signature(function).parameters
    }
