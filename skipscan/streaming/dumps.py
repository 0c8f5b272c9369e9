"""Streaming versions of the dump steps. Late rows are never dropped, and output is exactly-once across restarts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import java_method, lit, xxhash64
from pyspark.sql.streaming import StreamingQuery

from skipscan.functions.columns import cols
from skipscan.functions.filters import Filters, validate_filters
from skipscan.operators.distinct import add_column, dump_columns, get_reachable_tuples
from skipscan.operators.key_list import require_new_columns
from skipscan.sources.files import Location
from skipscan.sources.key_files import build_key_format, get_valid_records
from skipscan.sources.scratch import materialize
from skipscan.streaming.runner import (
    batch_folder,
    claim_stream_output,
    start_append_stream,
)


def start_dump(
    stream_df: DataFrame,
    columns: Sequence[str],
    output_dir: str,
    filters: Filters = (),
    interval: str | None = None,
) -> StreamingQuery:
    """Deduplicate a stream, appending each tuple when first seen. With one column, this is the first dump step.

    A tuple is new if it has appeared in only one micro-batch. Unlike ``dropDuplicates``, the aggregation that checks
    this combines duplicates before the shuffle, so a hot key does not send all its rows to one task.
    """
    filters = validate_filters(filters, stream_df.schema)
    output = Location(stream_df.sparkSession, output_dir)
    tuples_df = get_reachable_tuples(stream_df, columns, filters)
    claim_stream_output(
        output, {"columns": list(columns), "filters": sorted(map(str, filters))}
    )
    # A scalar subquery runs once per micro-batch, so this random value identifies it without relying on the clock.
    batch_token = xxhash64(java_method(lit("java.util.UUID"), lit("randomUUID")))
    new_tuples_df = (
        tuples_df.withColumn(
            "_batch",
            stream_df.sparkSession.range(0, 1, 1, 1).select(batch_token).scalar(),
        )
        .groupBy(cols(columns))
        .agg((F.min("_batch") == F.max("_batch")).alias("_is_new"))
        .where("_is_new")
        .drop("_is_new")
    )
    return start_append_stream(new_tuples_df, output, interval)


def start_add_column(
    lines_df: DataFrame,
    source_df: DataFrame,
    key_columns: Sequence[str],
    new_column: str,
    output_dir: str,
    quarantine_dir: str,
    filters: Filters = (),
    interval: str | None = None,
) -> StreamingQuery:
    """Add a source column to a stream of key lines, so a step can start while the upstream step is still writing.

    The source is deduplicated once, when the stream starts. The result is materialized in key order, so each
    micro-batch can skip files outside its key range.
    """
    spark = source_df.sparkSession
    line_format = build_key_format(source_df.schema, key_columns)
    require_new_columns(key_columns, [new_column])
    filters, output = validate_filters(filters, line_format.schema), Location(
        spark, output_dir
    )
    tuples_df = dump_columns(source_df, [*key_columns, new_column], filters)
    claim_stream_output(
        output, {"columns": tuples_df.columns, "filters": sorted(map(str, filters))}
    )
    lookup_df = materialize(tuples_df.orderBy(cols(tuples_df.columns)))

    def enrich_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
        quarantine = batch_folder(Location(spark, quarantine_dir), batch_id)
        keys_df = get_valid_records(batch_df, line_format, quarantine.path).select(
            "record.*"
        )
        return add_column(keys_df, lookup_df, new_column, filters=filters)

    return start_append_stream(lines_df, output, interval, enrich_batch)
