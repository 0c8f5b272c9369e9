"""Working space for intermediate results, in the shared folder that ``spark.checkpoint.dir`` names.

Each application makes a subfolder of its own there, which goes away when the application ends.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from skipscan.errors import DumpError
from skipscan.sources.files import NO_SUCCESS_MARKER_OPTIONS, Location

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], str] = {}
_scope: ContextVar[Location | None] = ContextVar("scratch_scope", default=None)


def scratch_folder(spark: SparkSession, label: str) -> Location:
    """Return a unique scratch path that every executor can access."""
    return (_scope.get() or get_application_folder(spark)).new_child(label)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data written inside the block on exit. DataFrames that read it must not outlive the block."""
    with get_application_folder(spark).temporary_child("job") as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to Parquet and read them back, which truncates lineage and survives executor loss."""
    path = scratch_folder(rows.sparkSession, "rows").path
    rows.write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_parts(
    rows: DataFrame, partition_expr: Column, n_partitions: int
) -> list[DataFrame]:
    """Like :func:`materialize`, but partitioned. Return one DataFrame per partition ID in ``range(n_partitions)``."""
    folder = scratch_folder(rows.sparkSession, "parts")
    rows.withColumn("_part", partition_expr).write.options(
        **NO_SUCCESS_MARKER_OPTIONS
    ).partitionBy("_part").parquet(folder.path)
    partitioned_df = rows.sparkSession.read.schema(
        StructType([*rows.schema]).add("_part", "long")
    ).parquet(folder.path)
    return [
        partitioned_df.where(partitioned_df["_part"] == i).drop("_part")
        for i in range(n_partitions)
    ]


def get_application_folder(spark: SparkSession) -> Location:
    """Return the application's scratch folder, for data that must last until the application exits."""
    scratch_root = _get_scratch_root(spark)
    key = (spark.sparkContext.applicationId, scratch_root)
    if key not in _application_folders:
        _application_folders[key] = (
            Location(spark, scratch_root)
            .new_child("skipscan", remove_at_exit=True)
            .path
        )
    return Location(spark, _application_folders[key])


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise DumpError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return "file:" + Path(tempfile.gettempdir()).as_posix()
