"""Helpers for passing small lists of settings and results between Python and Spark."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of strings, numbers and booleans that can be evaluated without a Python worker."""
    row_type = StructType.fromDDL(schema)
    rows_json = json.dumps([dict(zip(row_type.names, row)) for row in rows])
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(rows_json), ArrayType(row_type)))
    )


def iter_batches(items: Iterable, batch_size: int) -> Iterator[list]:
    """Yield lists of ``batch_size`` items; the last may be shorter. Only one batch is held in memory at a time."""
    items = iter(items)
    while batch := list(islice(items, batch_size)):
        yield batch
