"""Look up a key list in a source table to fetch matching rows or find unmatched keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from skipscan.functions.columns import all_not_null, cols, select_columns
from skipscan.functions.filters import Filters, apply_filters
from skipscan.operators.joins import lookup_join, prefilter_by_keys
from skipscan.sources.scratch import materialize


def fetch_rows(
    source_df: DataFrame,
    keys_df: DataFrame,
    columns: Sequence[str],
    filters: Filters = (),
) -> DataFrame:
    """Select ``columns`` from the source rows that pass the filters and match a key. Duplicate keys are ignored."""
    filtered_df = select_columns(
        apply_filters(source_df, filters), [*keys_df.columns, *columns]
    )
    return lookup_join(
        filtered_df, keys_df.distinct(), keys_df.columns, "left_semi"
    ).select(cols(columns))


def find_unmatched_keys(keys_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Return the distinct keys that match no source row, which a dump would silently drop.

    ``n_listed`` is the key's row count in ``keys_df``. ``unknown_column`` is the first column, from left to right, at
    which the key prefix has no match in the source; it is null if the key contains a null.
    """
    key_columns = keys_df.columns
    source_keys_df = materialize(
        prefilter_by_keys(
            select_columns(source_df, key_columns),
            select_columns(keys_df, key_columns[:1]),
        ).distinct()
    )
    counts_df = keys_df.groupBy(cols(key_columns)).agg(count("*").alias("n_listed"))
    unmatched_df = counts_df.join(source_keys_df, key_columns, "left_anti").withColumn(
        "unknown_column", lit(key_columns[-1])
    )
    for prefix_len in range(len(key_columns) - 1, 0, -1):
        prefixes_df = (
            source_keys_df.select(cols(key_columns[:prefix_len]))
            .distinct()
            .withColumn("_known", lit(True))
        )
        first_mismatch = when(col("_known"), col("unknown_column")).otherwise(
            key_columns[prefix_len - 1]
        )
        unmatched_df = lookup_join(
            unmatched_df, prefixes_df, key_columns[:prefix_len], "left"
        )
        unmatched_df = unmatched_df.withColumn("unknown_column", first_mismatch).drop(
            "_known"
        )
    return unmatched_df.withColumn(
        "unknown_column", when(all_not_null(key_columns), col("unknown_column"))
    )
