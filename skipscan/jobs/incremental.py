"""Incrementally update a stored table from extracts that may overlap, arrive out of order or be replayed.

A merge reads only the affected month partitions, compares rows in one shuffle, and writes only the changes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, row_number, xxhash64

from skipscan.functions.columns import cols, select_columns
from skipscan.operators.compare import reconcile
from skipscan.operators.joins import fits_broadcast
from skipscan.sources.stored import MONTH_COLUMN, KeyedTable, StoredTable, month_number

_HASH_ROW_BYTES = 16


def merge_new_tuples(
    table: StoredTable,
    extract_df: DataFrame,
    metadata: Mapping[str, object] | None = None,
) -> None:
    """Insert the extract's distinct tuples that are not already in the table, using null-safe equality.

    ``metadata`` supplies constant values for the remaining columns of the inserted rows, such as the load number.
    """
    incoming_df = table.typed(extract_df)
    existing_df = select_columns(
        get_merge_candidates(table, incoming_df), incoming_df.columns
    )
    new_df = reconcile(existing_df, incoming_df).where(col("finding") == "missing")
    table.commit(
        new_df.withColumns(
            {name: lit(value) for name, value in (metadata or {}).items()}
        )
    )


def upsert_latest(
    table: KeyedTable, extract_df: DataFrame, version_columns: Sequence[str]
) -> None:
    """Upsert the latest row per key by ``version_columns``, unless the table has the same or a newer version."""
    incoming_df = table.typed(extract_df).withColumn("_stored", lit(False))
    existing_df = select_columns(
        get_merge_candidates(table, select_columns(incoming_df, table.keys)),
        [*table.keys, *version_columns],
    )
    combined_df = incoming_df.unionByName(
        existing_df.withColumn("_stored", lit(True)), allowMissingColumns=True
    )
    # Spark keeps only each task's latest row per key before the shuffle, so hot keys do not cause skew. Leading with
    # the key hash lets most sort comparisons finish on the first column.
    key_window = Window.partitionBy(F.hash(*cols(table.keys)), *cols(table.keys))
    latest_first = key_window.orderBy(
        [column.desc() for column in cols([*version_columns, "_stored"])]
    )
    ranked_df = combined_df.withColumn("_age", row_number().over(latest_first))
    table.commit(ranked_df.where((col("_age") == 1) & ~col("_stored")))


def get_merge_candidates(table: StoredTable, keys_df: DataFrame) -> DataFrame:
    """Return a superset of the stored rows matching ``keys_df``, which must include the table's time column.

    A few late-arriving rows can touch every month partition. Keys for the months with the fewest incoming rows are
    broadcast, up to the session's threshold, so unmatched rows in those months are dropped before the shuffle.
    """
    if table.is_empty():
        return table.read()
    month = month_number(keys_df.schema, table.time_column).alias("_month")
    broadcast_months = []
    full_scan_months = []
    n_bytes = 0
    for month_id, n_rows in sorted(
        keys_df.groupBy(month).count().collect(), key=lambda row: row["count"]
    ):
        n_bytes += n_rows * _HASH_ROW_BYTES
        (
            broadcast_months
            if fits_broadcast(keys_df.sparkSession, n_bytes)
            else full_scan_months
        ).append(month_id)
    existing_df = table.versions()
    candidates_df = existing_df.where(col(MONTH_COLUMN).isin(full_scan_months))
    if broadcast_months:
        key_hash = xxhash64(*cols(keys_df.columns)).alias("_hash")
        late_keys_df = broadcast(
            keys_df.where(month.isin(broadcast_months)).select(key_hash)
        )
        matched_df = (
            existing_df.where(col(MONTH_COLUMN).isin(broadcast_months))
            .select("*", key_hash)
            .join(late_keys_df, "_hash", "left_semi")
        )
        candidates_df = candidates_df.unionByName(matched_df.drop("_hash"))
    return candidates_df.drop(MONTH_COLUMN)
