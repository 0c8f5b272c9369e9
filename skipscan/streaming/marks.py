"""Maintain a table of per-key high-water marks from a stream, so later dumps can resume from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from skipscan.functions.columns import all_not_null, col, cols
from skipscan.sources.stored import KeyedTable
from skipscan.streaming.runner import claim_stream_output, start


def start_key_marks(
    stream_df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    id_column: str,
    table_dir: str,
    interval: str | None = None,
) -> tuple[StreamingQuery, KeyedTable]:
    """Track each key's latest timestamp (``mark_at``), highest ID (``last_id``) and row count (``n_rows``) in a table.

    Each micro-batch upserts only the keys it changed and uses its batch ID as the commit ID, so a batch replayed
    after a failure is not counted twice.
    """
    grouped = stream_df.where(all_not_null(keys)).groupBy(cols(keys))
    marks_df = grouped.agg(
        F.max(col(time_column)).alias("mark_at"),
        F.max(col(id_column)).alias("last_id"),
        count("*").alias("n_rows"),
    )
    table = KeyedTable(stream_df.sparkSession, table_dir, marks_df.schema, keys)
    claim_stream_output(
        table.folder,
        {"keys": list(keys), "time_column": time_column, "id_column": id_column},
    )
    return (
        start(marks_df, table.folder, table.commit, table.has_commit, interval),
        table,
    )
