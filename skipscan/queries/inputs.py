"""Helpers that turn the metering tables into job inputs: table sources and folders of text files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract, sha2
from pyspark.sql.types import LongType, StringType, StructType, TimestampNTZType

from skipscan.functions.json_decode import LineFormat
from skipscan.functions.literals import range_index
from skipscan.functions.times import WHOLE_SECONDS_PATTERN
from skipscan.jobs.source import TableSource
from skipscan.queries.tables import read_table
from skipscan.sources.files import NO_SUCCESS_MARKER_OPTIONS, encode_folder_name
from skipscan.sources.jsonl import FOLDER_ID_COLUMN, write_subfolders
from skipscan.sources.scratch import scratch_folder

MEASUREMENT_KEY_SCHEMA = (
    StructType()
    .add("device_id", LongType())
    .add("channel", LongType())
    .add("measured_at", TimestampNTZType())
)
ARCHIVE_FORMAT = LineFormat(
    MEASUREMENT_KEY_SCHEMA,
    optional=["measured_at"],
    time_spelling=WHOLE_SECONDS_PATTERN,
)


def load_indexed_source(
    spark: SparkSession, data_dir: str, table_name: str
) -> TableSource:
    """Load a table together with its index metadata."""
    return TableSource(
        table_name,
        read_table(spark, data_dir, table_name),
        read_table(spark, data_dir, "source_indexes"),
    )


def new_scratch_path(spark: SparkSession, label: str) -> str:
    return scratch_folder(spark, label).path


def restore_key_folder(spark: SparkSession, data_dir: str, folder: str) -> str:
    """Restore one folder of ``key_lines`` as text files."""
    lines_df = read_table(spark, data_dir, "key_lines").where(col("folder") == folder)
    return unpack_lines(
        lines_df,
        subfolder=regexp_extract("file_name", "(.*)/", 1),
        file=col("file_name"),
    )


def unpack_lines(lines_df: DataFrame, **partition_columns: Column) -> str:
    """Write each ``line`` unchanged to a new folder, partitioned by the hash of each of ``partition_columns``."""
    path = new_scratch_path(lines_df.sparkSession, "lines")
    output_df = lines_df.select(
        "line",
        *(sha2(column, 224).alias(name) for name, column in partition_columns.items()),
    )
    output_df.write.options(**NO_SUCCESS_MARKER_OPTIONS).partitionBy(
        *partition_columns
    ).text(path)
    return path


def unpack_chunks(lines_df: DataFrame) -> str:
    """Write each ``line`` unchanged to a new folder, using the bare ``chunk_dir`` value as its subfolder name."""
    chunk_names = sorted(
        name for (name,) in lines_df.select("chunk_dir").distinct().collect()
    )
    root = scratch_folder(lines_df.sparkSession, "chunks")
    output_df = lines_df.withColumn(
        FOLDER_ID_COLUMN, range_index(col("chunk_dir"), chunk_names, StringType())
    )
    write_subfolders(
        output_df,
        root,
        dict(enumerate(encode_folder_name(name, root) for name in chunk_names)),
        col("line"),
    )
    return root.path
