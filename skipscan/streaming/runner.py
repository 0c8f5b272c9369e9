"""Start streaming queries that write each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from skipscan.sources.files import (
    Location,
    claim_output_folder,
    is_finished,
    require_absent,
    write_once,
)
from skipscan.sources.jsonl import READ_OPTIONS, stage_jsonl, with_source_file
from skipscan.sources.scratch import scratch_scope

_PROGRESS_DIR = "_progress"
# State is never evicted, so store it on disk rather than on the heap, unless the session is configured otherwise.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_table_stream(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream rows from the Parquet files that land in a folder."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def read_line_stream(
    spark: SparkSession, path: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream lines from the text files that land in a folder or its subfolders."""
    return with_source_file(
        spark.readStream.options(
            **READ_OPTIONS, maxFilesPerTrigger=files_per_batch
        ).text(path)
    )


def claim_stream_output(output: Location, stream_config: Mapping[str, object]) -> None:
    """Claim an output folder, which must be new or belong to a stream with an identical configuration."""
    if not (output / _PROGRESS_DIR).exists():
        require_absent(output)
    claim_output_folder(output / _PROGRESS_DIR, stream_config, resume=True)


def start(
    stream_df: DataFrame,
    output: Location,
    write_batch: Callable[[DataFrame, int], None],
    is_committed: Callable[[int], bool],
    interval: str | None,
) -> StreamingQuery:
    """Run ``write_batch`` every ``interval`` or, if none is given, until all available data has been processed.

    The checkpoint is stored in the output folder, so restarting with that folder resumes where the stream stopped.
    Spark may replay the last batch on restart, so ``is_committed`` is checked before each write.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_committed(batch_id):
            # The output already exists, but the batch must still be evaluated to update the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", (output / _PROGRESS_DIR).path
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with _use_rocksdb_state_store(stream_df.sparkSession):
        return writer.foreachBatch(process_batch).start()


def start_append_stream(
    stream_df: DataFrame,
    output: Location,
    interval: str | None,
    transform_batch: Callable[
        [DataFrame, int], DataFrame
    ] = lambda batch_df, batch_id: batch_df,
) -> StreamingQuery:
    """Apply ``transform_batch`` to each micro-batch and write the result to its own subfolder as JSON Lines."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(output.spark):
            write_once(
                batch_folder(output, batch_id),
                partial(stage_jsonl, transform_batch(batch_df, batch_id)),
            )

    return start(
        stream_df,
        output,
        append_batch,
        lambda batch_id: is_finished(batch_folder(output, batch_id)),
        interval,
    )


def batch_folder(output: Location, batch_id: int) -> Location:
    return output / f"batch-{batch_id:010d}"


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the RocksDB defaults. They are only needed at startup, when a query copies the session conf."""
    unset_keys = [
        key for key in _STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
