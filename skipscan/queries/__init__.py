"""Predefined queries for a metering database, which also serve as usage examples for the library.

Each is a function of ``(spark, data_dir)``, where ``data_dir`` contains the Parquet tables described in ``tables.py``.
Output directories and tables are written to scratch space. Where a result can be expressed in SQL, a constant next to
the function holds the equivalent DuckDB query, and the tests compare the two.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from skipscan.errors import DumpError


def find_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """Look up a query by its ``module.function`` name, such as ``intervals.interval_profile``."""
    module, _, function = name.partition(".")
    try:
        return getattr(import_module(f"{__name__}.{module}"), function)
    except (AttributeError, ModuleNotFoundError) as error:
        raise DumpError(
            f"there is no query {name!r}; name it as module.function"
        ) from error
