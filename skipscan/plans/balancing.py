"""Key ranges balanced by row count, for skewed or sparse keys where equal-width ranges would leave most tasks idle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    collect_list,
    count,
    element_at,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import LongType

from skipscan.errors import DumpError
from skipscan.functions.columns import col, int_div
from skipscan.functions.literals import array_literal, range_index
from skipscan.operators.ordering import with_prefix_sum
from skipscan.plans.intervals import count_rows_by_key
from skipscan.sources.scratch import materialize

# Each chunk-packing pass covers the keys of this many rows, and therefore at most this many keys.
PACKING_WINDOW = 1_000_000


def balanced_intervals(df: DataFrame, column: str, num_parts: int) -> DataFrame:
    """Return up to ``num_parts`` ranges of similar row count. Keys are never split, so a hot key leaves ID gaps."""
    counts_df, total_rows = with_prefix_sum(
        count_rows_by_key(df, column), "key", "n_rows", "before"
    )
    interval_id = int_div(
        F.col("before").cast("decimal(20,0)") * num_parts, max(1, total_rows)
    )
    return counts_df.groupBy(interval_id.alias("interval_id")).agg(
        *key_range_aggregates("key"), F.sum("n_rows").alias("n_rows")
    )


def key_range_aggregates(key_column: str) -> list[Column]:
    """Return the min, max and count aggregates for a range of distinct keys."""
    return [
        F.min(col(key_column)).alias("first_key"),
        F.max(col(key_column)).alias("last_key"),
        count("*").alias("n_keys"),
    ]


def pack_chunks(
    lines_df: DataFrame, column: str, num_parts: int, window_size: int = PACKING_WINDOW
) -> DataFrame:
    """Greedily pack keys in ascending order into chunks of at most ``1 / num_parts`` of all lines, rounded up.

    A key that exceeds this limit gets its own chunk. There are at most ``2 * num_parts`` chunks.
    """
    validate_num_parts(num_parts)
    counts_df, total_rows = with_prefix_sum(
        count_rows_by_key(lines_df, column), "key", "n_rows", "before"
    )
    counts_df = materialize(
        counts_df.withColumn("after", F.col("before") + F.col("n_rows"))
    )
    offsets = _find_chunk_offsets(
        counts_df, total_rows, -(-total_rows // num_parts), window_size
    )
    chunk_id = range_index(F.col("before"), offsets, LongType()).cast("long")
    return counts_df.groupBy(chunk_id.alias("chunk_id")).agg(
        *key_range_aggregates("key"), F.sum("n_rows").alias("n_lines")
    )


def _find_chunk_offsets(
    counts_df: DataFrame, total_rows: int, max_chunk_rows: int, window_size: int
) -> list[int]:
    """Return the row offset at which each chunk starts.

    Each offset depends on the previous one, but the prefix sums show where to look for it. Each pass therefore skips
    to where the current chunk overflows and reads just one window of the materialized, sorted key counts from there.
    """

    def append_offset_on_overflow(acc: Column, key_span: Column) -> Column:
        chunk_start = element_at(acc, -1)
        overflows = (key_span["before"] > chunk_start) & (
            key_span["after"] - chunk_start > max_chunk_rows
        )
        return when(overflows, array_append(acc, key_span["before"])).otherwise(acc)

    offsets, cursor = [0], max_chunk_rows
    while cursor < total_rows:
        window_df = counts_df.where(
            (F.col("after") > cursor) & (F.col("before") < cursor + window_size)
        )
        sorted_spans = sort_array(collect_list(struct("before", "after")))
        offsets_expr = aggregate(
            sorted_spans,
            array_literal(offsets[-1:], LongType()),
            append_offset_on_overflow,
        )
        window_offsets, window_end = window_df.agg(offsets_expr, F.max("after")).first()
        offsets += window_offsets[1:]
        cursor = max(window_end, offsets[-1] + max_chunk_rows)
    return offsets


def validate_num_parts(num_parts: int) -> None:
    if num_parts < 1:
        raise DumpError("the number of parts must be at least 1")
