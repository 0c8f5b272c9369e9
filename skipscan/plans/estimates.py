"""Sizes estimated from fixed-size sketches: the source is scanned, but its rows are never shuffled."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType

from skipscan.errors import DumpError
from skipscan.functions.columns import (
    all_not_null,
    col,
    cols,
    approx_top_k,
    select_fields,
)
from skipscan.functions.literals import array_literal
from skipscan.functions.times import month_start
from skipscan.operators.distinct import is_reachable
from skipscan.plans.intervals import PositionCodec

# HyperLogLog with 2^15 registers has a standard error of 0.6%.
_HLL_LG_CONFIG_K = 15
# A KLL sketch of this size has a rank error of at most about 0.02%.
_QUANTILE_SKETCH_SIZE = 16_384
# Smaller shares would be indistinguishable from the error of the frequent-items sketch.
_MIN_HOT_KEY_SHARE = 0.001


def estimate_step_sizes(source_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate the line count (``est_lines``) for each step of a dump of ``columns``, in a single scan."""
    steps = []
    for step_no, name in enumerate(select_fields(source_df.schema, columns).names, 1):
        prefix = columns[:step_no]
        sketch = _hll_sketch_agg(prefix, is_reachable(prefix))
        est_lines = hll_sketch_estimate(sketch).alias("est_lines")
        steps.append(
            struct(
                lit(step_no).alias("step_no"), lit(name).alias("column_name"), est_lines
            )
        )
    return source_df.agg(array(*steps).alias("steps")).select(inline("steps"))


def build_monthly_key_sketches(
    source_df: DataFrame, key_columns: Sequence[str], time_column: str
) -> DataFrame:
    """Build one HLL ``sketch`` of the keys per ``month_start``. Sketches of new rows can be appended incrementally."""
    return (
        source_df.where(all_not_null([*key_columns, time_column]))
        .groupBy(month_start(col(time_column)).alias("month_start"))
        .agg(_hll_sketch_agg(key_columns, lit(True)).alias("sketch"))
    )


def estimate_growth(sketches_df: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct key counts from the monthly sketches alone."""
    # The unpartitioned window holds only one row per calendar month, regardless of the source size.
    cumulative_window = Window.orderBy("month_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    monthly_df = sketches_df.groupBy("month_start").agg(
        hll_union_agg("sketch").alias("sketch")
    )
    return monthly_df.select(
        "month_start",
        hll_sketch_estimate("sketch").alias("est_month_keys"),
        hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
            "est_total_keys"
        ),
    )


def estimate_split_points(
    source_df: DataFrame, column: str, num_parts: int
) -> DataFrame:
    """Estimate the ``num_parts - 1`` ascending quantiles that split a column into ranges of similar row count."""
    codec = PositionCodec.of(source_df.schema, column)
    sketch = kll_sketch_agg_bigint(
        codec.position(col(column)).cast("long"), _QUANTILE_SKETCH_SIZE
    )
    ranks = array_literal(
        [split_no / num_parts for split_no in range(1, num_parts)], DoubleType()
    )
    positions = when(
        F.col("n_rows") > 0, kll_sketch_get_quantile_bigint("sketch", ranks)
    )
    return (
        source_df.agg(sketch.alias("sketch"), count(col(column)).alias("n_rows"))
        .select(posexplode(positions))
        .select(
            (F.col("pos") + 1).alias("split_no"),
            codec.value(F.col("col")).alias("split_at"),
        )
    )


def find_hot_keys(source_df: DataFrame, column: str, share: float) -> DataFrame:
    """Find the values that account for more than ``share`` of the non-null rows, with ``est_rows``, in a single scan.

    There are no false negatives, but values just below the threshold may also be reported.
    """
    if not _MIN_HOT_KEY_SHARE <= share <= 1:
        raise DumpError(f"the share must lie between {_MIN_HOT_KEY_SHARE} and 1")
    summary_df = source_df.where(col(column).isNotNull()).agg(
        approx_top_k(col(column), math.ceil(2 / share)).alias("frequent"),
        count("*").alias("n_rows"),
    )
    hot_keys_df = summary_df.select(inline("frequent"), "n_rows").where(
        F.col("count") > share * F.col("n_rows")
    )
    return hot_keys_df.select(
        F.col("item").alias(column), F.col("count").alias("est_rows")
    )


def _hll_sketch_agg(columns: Sequence[str], predicate: Column) -> Column:
    return hll_sketch_agg(when(predicate, xxhash64(*cols(columns))), _HLL_LG_CONFIG_K)
