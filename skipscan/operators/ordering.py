"""Global ranks and prefix sums over more keys than a single task could sort.

The keys are range-partitioned and materialized, so the partitions stay stable across retries. Only one total per
partition is collected; a row's global position is its partition's offset plus its position within the partition.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    get,
    monotonically_increasing_id,
    spark_partition_id,
)
from pyspark.sql.types import LongType

from skipscan.functions.columns import col
from skipscan.functions.literals import array_literal
from skipscan.sources.scratch import materialize


def with_rank(
    df: DataFrame, key_column: str, output_column: str
) -> tuple[DataFrame, int]:
    """Add each row's zero-based rank by ``key_column``, which must be unique. Also return the row count."""
    sorted_df = _range_partition_and_sort(df, key_column)
    partition_stats = sorted(
        sorted_df.groupBy("_slice")
        .agg(count("*").alias("size"), F.min("_serial").alias("base"))
        .collect()
    )
    *offsets, total = accumulate(
        (stats["size"] for stats in partition_stats), initial=0
    )
    partition_offsets = {
        stats["_slice"]: offset - stats["base"]
        for stats, offset in zip(partition_stats, offsets)
    }
    return (
        sorted_df.withColumn(
            output_column, F.col("_serial") + _lookup_by_partition(partition_offsets)
        ).drop("_slice", "_serial"),
        total,
    )


def with_prefix_sum(
    df: DataFrame, key_column: str, weight_column: str, output_column: str
) -> tuple[DataFrame, int]:
    """Add the exclusive prefix sum of ``weight_column``, ordered by a unique ``key_column``. Also return the total."""
    sorted_df = _range_partition_and_sort(df, key_column)
    partition_stats = sorted(
        sorted_df.groupBy("_slice")
        .agg(F.sum(col(weight_column)).alias("size"))
        .collect()
    )
    *offsets, total = accumulate(
        (stats["size"] for stats in partition_stats), initial=0
    )
    partition_offsets = {
        stats["_slice"]: offset for stats, offset in zip(partition_stats, offsets)
    }
    cumulative_window = (
        Window.partitionBy("_slice")
        .orderBy("_serial")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_prefix_sum = F.sum(col(weight_column)).over(cumulative_window) - col(
        weight_column
    )
    return (
        sorted_df.withColumn(
            output_column, local_prefix_sum + _lookup_by_partition(partition_offsets)
        ).drop("_slice", "_serial"),
        total,
    )


def _range_partition_and_sort(df: DataFrame, key_column: str) -> DataFrame:
    """Sort and materialize, adding ``_slice`` (partition ID, in key order) and ``_serial`` (consecutive within it)."""
    position_columns = {
        "_slice": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    return materialize(df.orderBy(col(key_column)).withColumns(position_columns))


def _lookup_by_partition(values: dict[int, int]) -> Column:
    lookup_table = [
        values.get(partition_id, 0)
        for partition_id in range(max(values, default=0) + 1)
    ]
    return get(array_literal(lookup_table, LongType()), F.col("_slice"))
