"""Compute scan ranges by recursively bisecting oversized key ranges."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    col,
    count,
    count_if,
    element_at,
    get,
    inline,
    lit,
    posexplode,
    shiftright,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import LongType

from skipscan.functions.literals import array_literal, range_index
from skipscan.plans.balancing import key_range_aggregates, validate_num_parts
from skipscan.plans.intervals import count_rows_by_key
from skipscan.sources.scratch import materialize

BISECTIONS_PER_PASS = 16


def split_heavy_ranges(
    df: DataFrame,
    column: str,
    num_parts: int,
    levels_per_pass: int = BISECTIONS_PER_PASS,
) -> DataFrame:
    """Bisect an integer key range until each subrange holds a single key or at most ``1 / num_parts`` of the rows.

    Each pass evaluates ``levels_per_pass`` levels at once. Only keys in ranges that are still oversized enter the next.
    """
    validate_num_parts(num_parts)
    counts_df = materialize(
        count_rows_by_key(df, column).withColumn("key", col("key").cast("long"))
    )
    min_key, max_key, n_keys, total_rows = counts_df.agg(
        *key_range_aggregates("key"), zeroifnull(F.sum("n_rows"))
    ).first()
    max_range_rows = -(-total_rows // num_parts)
    keys_df = counts_df.withColumns(
        {
            "range_first": lit(min_key).cast("long"),
            "range_last": lit(max_key).cast("long"),
        }
    )
    if n_keys <= 1 or total_rows <= max_range_rows:
        full_range = keys_df.groupBy("range_first", "range_last", lit(0).alias("depth"))
        return full_range.agg(
            count("*").alias("n_keys"), F.sum("n_rows").alias("n_rows")
        )

    is_oversized = (col("n_rows") > max_range_rows) & (col("n_keys") > 1)
    leaf_dfs = []
    for depth in range(0, (max_key - min_key).bit_length(), levels_per_pass):
        subranges_df = materialize(
            _bisect_heavy_ranges(keys_df, depth, levels_per_pass, is_oversized)
        )
        leaf_dfs.append(subranges_df.where(~is_oversized))
        pending_df = subranges_df.where(
            is_oversized & (col("depth") == depth + levels_per_pass)
        )
        # Ranges at the same depth are disjoint, so fewer than ``num_parts`` of them can exceed the row limit.
        pending_ranges = sorted(
            pending_df.select("range_first", "range_last").collect()
        )
        if not pending_ranges:
            break
        keys_df = _assign_keys_to_ranges(counts_df, pending_ranges)
    return reduce(DataFrame.union, leaf_dfs)


def _bisect_heavy_ranges(
    keys_df: DataFrame, depth: int, levels: int, is_oversized: Column
) -> DataFrame:
    """Return the non-empty halves of every oversized range in the next ``levels`` levels.

    All ancestors of an oversized range are also oversized, so every level can be evaluated at once.
    """

    def append_child_range(acc: Column, _: Column) -> Column:
        first = element_at(acc, -1)["range_first"]
        last = element_at(acc, -1)["range_last"]
        midpoint = _midpoint(first, last)
        child_range = when(
            col("key") <= midpoint, _range_struct(first, midpoint)
        ).otherwise(_range_struct(midpoint + 1, last))
        return array_append(acc, child_range)

    first = col("range_first")
    last = col("range_last")
    midpoint = _midpoint(first, last)
    initial_path = array(_range_struct(first, last)).cast(
        "array<struct<range_first:bigint,range_last:bigint>>"
    )
    path = aggregate(array_repeat(lit(0), levels - 1), initial_path, append_child_range)
    in_lower_half = col("key") <= midpoint
    lower_half = struct(first, midpoint, col("low_keys"), col("low_rows"))
    upper_half = struct(
        midpoint + 1,
        last,
        col("n_keys") - col("low_keys"),
        col("n_rows") - col("low_rows"),
    )
    half_schema = (
        "struct<range_first:bigint,range_last:bigint,n_keys:bigint,n_rows:bigint>"
    )
    return (
        keys_df.select("key", "n_rows", posexplode(path).alias("level", "range"))
        .select("key", "n_rows", "level", "range.*")
        .groupBy("level", first, last)
        .agg(
            count("*").alias("n_keys"),
            F.sum("n_rows").alias("n_rows"),
            count_if(in_lower_half).alias("low_keys"),
            F.sum(when(in_lower_half, col("n_rows")).otherwise(0)).alias("low_rows"),
        )
        .where(is_oversized)
        .select(
            "level",
            inline(array(lower_half.cast(half_schema), upper_half.cast(half_schema))),
        )
        .where(col("n_keys") > 0)
        .select(
            first, last, (col("level") + depth + 1).alias("depth"), "n_keys", "n_rows"
        )
    )


def _assign_keys_to_ranges(
    counts_df: DataFrame, ranges: list[tuple[int, int]]
) -> DataFrame:
    lower_bounds, upper_bounds = zip(*ranges)
    assigned_df = counts_df.withColumn(
        "number", range_index(col("key"), lower_bounds, LongType())
    )
    bounds = {"range_first": lower_bounds, "range_last": upper_bounds}
    assigned_df = assigned_df.withColumns(
        {
            name: get(array_literal(values, LongType()), "number")
            for name, values in bounds.items()
        }
    )
    return assigned_df.where(col("key").between(col("range_first"), col("range_last")))


def _range_struct(first: Column, last: Column) -> Column:
    return struct(first.alias("range_first"), last.alias("range_last"))


def _midpoint(first: Column, last: Column) -> Column:
    """Return the mean of two 64-bit integers, rounded down, without overflow."""
    return first.bitwiseAND(last) + shiftright(first.bitwiseXOR(last), 1)
