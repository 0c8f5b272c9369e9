"""Find the gaps in a key range that a range scan can skip."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, desc, get, lead, row_number, when
from pyspark.sql.types import LongType

from skipscan.functions.columns import col, with_columns_evaluated_once
from skipscan.functions.literals import array_literal, range_index
from skipscan.operators.joins import get_shuffle_partitions
from skipscan.plans.estimates import estimate_split_points

_BUCKETS_PER_TASK = 4


def find_widest_gaps(df: DataFrame, column: str, limit: int) -> DataFrame:
    """Return the ``limit`` widest gaps between adjacent values of an integer key, breaking ties by the lower key."""
    pairs_df = pair_adjacent_keys(df, column).toDF("after_key", "before_key")
    lower_key = F.col("after_key")
    upper_key = F.col("before_key")
    widest_first = [desc("n_missing"), asc("after_key")]
    return (
        pairs_df.where(when(upper_key > lower_key, upper_key - 1 > lower_key))
        .withColumn(
            "n_missing",
            (upper_key.cast("decimal(20,0)") - lower_key - 1).cast("decimal(20,0)"),
        )
        .orderBy(widest_first)
        .limit(limit)
        .select(row_number().over(Window.orderBy(widest_first)).alias("gap_rank"), "*")
    )


def pair_adjacent_keys(df: DataFrame, column: str) -> DataFrame:
    """Pair each ``key`` with its ``next_key`` in ascending order, in one shuffle. A duplicate key may pair with itself.

    Keys are bucketed at estimated quantiles. Every split point is itself a key, so it is the successor of the last key
    in the previous bucket. A key frequent enough to skew a bucket is always a split point, and only one row per split
    point is shuffled.
    """
    keys_df = df.select(col(column).cast("long").alias("key")).where(
        F.col("key").isNotNull()
    )
    n_buckets = _BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    bucket_starts = [
        -(2**63),
        *sorted(
            {
                row.split_at
                for row in estimate_split_points(keys_df, "key", n_buckets).collect()
            }
        ),
    ]
    start, next_start = (
        get(array_literal(bucket_starts, LongType()), F.col("slice") + offset)
        for offset in (0, 1)
    )

    bucketed_df = with_columns_evaluated_once(
        keys_df, {"slice": range_index(F.col("key"), bucket_starts, LongType())}
    )
    interior_keys_df = bucketed_df.where(
        (F.col("slice") == 0) | (F.col("key") != start)
    )
    split_points_df = df.sparkSession.range(1, len(bucket_starts), 1, 1).select(
        F.col("id").cast("int").alias("slice")
    )
    next_in_bucket = lead("key").over(Window.partitionBy("slice").orderBy("key"))
    combined_df = interior_keys_df.unionByName(split_points_df.withColumn("key", start))
    return combined_df.select(
        "key", coalesce(next_in_bucket, next_start).alias("next_key")
    )
