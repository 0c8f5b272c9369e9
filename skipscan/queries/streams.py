"""Streaming dump queries that replay a table's rows as a file stream over several micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from skipscan.functions.columns import select_fields
from skipscan.queries.inputs import restore_key_folder, new_scratch_path
from skipscan.queries.shared_sql import TYPED_KEY_LINES_SQL
from skipscan.queries.tables import (
    MEASUREMENT_KEY_COLUMNS,
    CHANNEL_KEY_COLUMNS,
    read_table,
)
from skipscan.sources.jsonl import read_jsonl, read_lines
from skipscan.streaming.dumps import start_add_column, start_dump
from skipscan.streaming.marks import start_key_marks
from skipscan.streaming.runner import read_line_stream, read_table_stream


def stream_first_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream deduplicated alarm fingerprints to a folder, appending each one when it is first seen."""
    alarms = read_table(spark, data_dir, "alarms").select("fingerprint")
    output_dir = new_scratch_path(spark, "fingerprints")
    start_dump(
        _write_and_stream(alarms, new_scratch_path(spark, "inbox"), batches=3),
        ["fingerprint"],
        output_dir,
    ).awaitTermination()
    return read_lines(spark, output_dir).select("line")


STREAM_FIRST_COLUMN_SQL = """
    SELECT DISTINCT '{"fingerprint":' || fingerprint || '}' AS line FROM alarms WHERE fingerprint IS NOT NULL
"""


def stream_dump_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a dump of the measurement timestamps after June 2024, restarting the query halfway through."""
    readings = read_table(spark, data_dir, "readings")
    input_dir = new_scratch_path(spark, "inbox")
    output_dir = new_scratch_path(spark, "moments")
    for batch_df in _split_into_two_batches(readings):
        stream_df = _write_and_stream(
            batch_df.select(MEASUREMENT_KEY_COLUMNS), input_dir
        )
        start_dump(
            stream_df, MEASUREMENT_KEY_COLUMNS, output_dir, ["measured_at > 2024-07-01"]
        ).awaitTermination()
    return read_jsonl(
        spark, output_dir, select_fields(readings.schema, MEASUREMENT_KEY_COLUMNS)
    )


STREAM_DUMP_RESTART_SQL = """
    SELECT DISTINCT device_id, channel, measured_at FROM readings
    WHERE device_id IS NOT NULL AND channel IS NOT NULL AND measured_at > '2024-07-01'
"""


def stream_add_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``is_estimated`` to the keys with a channel below 8 as the key files arrive."""
    readings = read_table(spark, data_dir, "readings")
    input_dir = restore_key_folder(spark, data_dir, "channels")
    output_dir = new_scratch_path(spark, "flags")
    lines = read_line_stream(
        spark, input_dir, _files_per_batch(read_lines(spark, input_dir), batches=2)
    )
    quarantine_dir = new_scratch_path(spark, "quarantine")
    query = start_add_column(
        lines,
        readings,
        CHANNEL_KEY_COLUMNS,
        "is_estimated",
        output_dir,
        quarantine_dir,
        ["channel < 8"],
    )
    query.awaitTermination()
    return read_jsonl(
        spark,
        output_dir,
        select_fields(readings.schema, [*CHANNEL_KEY_COLUMNS, "is_estimated"]),
    )


STREAM_ADD_COLUMN_SQL = f"""
    SELECT found.* FROM ({TYPED_KEY_LINES_SQL})
    JOIN (SELECT DISTINCT device_id, channel, is_estimated FROM readings) AS found USING (device_id, channel)
    WHERE folder = 'channels' AND channel < 8
"""


def stream_key_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of each key's latest timestamp, highest reading id and row count, restarting halfway through."""
    input_dir = new_scratch_path(spark, "inbox")
    table_dir = new_scratch_path(spark, "marks")
    for batch_df in _split_into_two_batches(
        read_table(spark, data_dir, "readings").select(
            "reading_id", *MEASUREMENT_KEY_COLUMNS
        )
    ):
        query, table = start_key_marks(
            _write_and_stream(batch_df, input_dir),
            CHANNEL_KEY_COLUMNS,
            "measured_at",
            "reading_id",
            table_dir,
        )
        query.awaitTermination()
    return table.read().withColumnRenamed("last_id", "last_reading_id")


STREAM_KEY_MARKS_SQL = """
    SELECT device_id, channel, max(measured_at) AS mark_at, max(reading_id) AS last_reading_id, count(*) AS n_rows
    FROM readings WHERE device_id IS NOT NULL AND channel IS NOT NULL GROUP BY ALL
"""


def _split_into_two_batches(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the readings in two by id hash rather than by time, so the batches have late data and overlapping keys."""
    in_first_batch = xxhash64("reading_id") < 0
    return readings.where(in_first_batch), readings.where(~in_first_batch)


def _write_and_stream(df: DataFrame, input_dir: str, batches: int = 1) -> DataFrame:
    """Append ``df`` to ``input_dir`` as Parquet and return a stream that reads it in about ``batches`` batches."""
    spark = df.sparkSession
    partitioned_df = (
        df.repartition(batches * spark.sparkContext.defaultParallelism)
        if batches > 1
        else df
    )
    partitioned_df.write.mode("append").parquet(input_dir)
    input_df = spark.read.schema(df.schema).parquet(input_dir)
    return read_table_stream(
        spark, input_dir, df.schema, _files_per_batch(input_df, batches)
    )


def _files_per_batch(input_df: DataFrame, batches: int) -> int:
    return max(1, -(-len(input_df.inputFiles()) // batches))
