"""Dump the distinct tuples of selected columns from very large tables using Spark.

This module exports the API for standard dumps. See the subpackages for planning, maintenance and streaming.
"""

from skipscan.errors import DumpError
from skipscan.jobs.chunked import Pace
from skipscan.jobs.source import TableSource
from skipscan.jobs.steps import (
    run_add_column,
    run_chain,
    run_dump,
    run_fetch_rows,
    run_first_column,
)
from skipscan.operators.chunks import Chunking
from skipscan.operators.distinct import add_column, dump_columns, first_column
from skipscan.sources.credentials import Credentials
from skipscan.sources.jsonl import Dump

__all__ = [
    "Chunking",
    "Credentials",
    "Dump",
    "DumpError",
    "Pace",
    "TableSource",
    "add_column",
    "dump_columns",
    "first_column",
    "run_add_column",
    "run_chain",
    "run_dump",
    "run_fetch_rows",
    "run_first_column",
]
