"""Utilities for running this package's Python functions on Spark executors."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator
from pathlib import Path
from zipfile import ZipFile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, inline
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_type

from skipscan.functions.columns import cols
from skipscan.sources.scratch import get_application_folder

Batches = Iterator[pa.RecordBatch]


def with_computed_columns(
    df: DataFrame, schema: str, compute: Callable[..., tuple], *inputs: Column
) -> DataFrame:
    """Add or replace the columns in ``schema`` by applying ``compute`` to each row's inputs.

    Only the input columns are sent to Python, in Arrow batches. The ``inline`` generator prevents the optimizer from
    evaluating the UDF a second time when its result is filtered.
    """
    _ship_library(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(output_schema)

    @arrow_udf(output_schema)
    def compute_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [compute(*(value.as_py() for value in row)) for row in zip(*columns)],
            arrow_type,
        )

    output_names = {name.lower() for name in output_schema.names}
    passthrough_columns = cols(
        name for name in df.columns if name.lower() not in output_names
    )
    return df.select(*passthrough_columns, inline(array(compute_batch(*inputs))))


def map_batches(
    df: DataFrame, schema: str | StructType, transform: Callable[[Batches], Batches]
) -> DataFrame:
    """Apply ``transform`` to the Arrow batches of each partition."""
    _ship_library(df.sparkSession)

    def transform_partition(batches: Batches) -> Batches:
        yield from transform(batches)
        # Python workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(transform_partition, schema)


def _ship_library(spark: SparkSession) -> None:
    """Make the library importable on executors, once per application.

    If the library is running from a zip, it is assumed to be distributed already.
    """
    package = Path(__file__).parents[1]
    archive = get_application_folder(spark) / "skipscan-sources.zip"
    if package.is_dir() and not any(
        name.endswith(archive.name) for name in spark.sparkContext.listFiles
    ):
        buffer = io.BytesIO()
        with ZipFile(buffer, "w", strict_timestamps=False) as zip_file:
            for source in package.rglob("*.py"):
                zip_file.write(source, source.relative_to(package.parent))
        archive.write_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(archive.uri)
