"""Dump validation: diffs between dumps, reconciliation against the source, and integrity checks.

Dumps are compared as sets of tuples with null-safe equality. Both sides go through a single aggregation on all
columns, so duplicates are combined before the shuffle and there is no key skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_if, lit, when

from skipscan.functions.columns import col, cols, full_match
from skipscan.functions.filters import Filters
from skipscan.functions.json_decode import LineFormat, decode_lines, is_valid_record
from skipscan.functions.times import from_utc_ntz, truncate_to_second, to_utc_ntz
from skipscan.functions.types import TIMESTAMP_TYPES
from skipscan.operators.distinct import get_reachable_tuples


def decode_valid_tuples(lines: DataFrame, line_format: LineFormat) -> DataFrame:
    """Decode lines into typed columns, skipping lines that do not match the format."""
    return (
        decode_lines(lines.select("line"), line_format)
        .where(is_valid_record())
        .select("record.*")
    )


def get_expected_tuples(
    source: DataFrame,
    columns: Sequence[str],
    filters: Filters = (),
    whole_seconds: bool = False,
) -> DataFrame:
    """Return the tuples that a dump with these arguments should contain. Deduplication is left to the comparison."""
    tuples = get_reachable_tuples(source, columns, filters)
    time_types = {
        field.name: field.dataType
        for field in tuples.schema
        if isinstance(field.dataType, TIMESTAMP_TYPES)
    }
    truncated = {
        name: from_utc_ntz(truncate_to_second(to_utc_ntz(col(name), dtype)), dtype)
        for name, dtype in time_types.items()
    }
    return tuples.withColumns(truncated) if whole_seconds else tuples


def reconcile(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Return the symmetric difference, with ``finding`` as ``missing`` (expected only) or ``surplus`` (actual only)."""
    finding = when(F.col("_in_left"), "surplus").otherwise("missing")
    unmatched = _flag_membership(actual, expected).where(
        F.col("_in_left") != F.col("_in_right")
    )
    return unmatched.select(*cols(actual.columns), finding.alias("finding"))


def diff_counts(
    old_df: DataFrame, new_df: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Count the added, removed and unchanged tuples between two dumps, grouped by ``group_columns``."""
    in_old = F.col("_in_left")
    in_new = F.col("_in_right")
    return (
        _flag_membership(old_df, new_df)
        .groupBy(cols(group_columns))
        .agg(
            count_if(~in_old).alias("n_added"),
            count_if(~in_new).alias("n_removed"),
            count_if(in_old & in_new).alias("n_kept"),
        )
    )


def audit_chunks(
    lines: DataFrame, line_format: LineFormat, sort_column: str
) -> DataFrame:
    """Run integrity checks on ``(run_name, chunk_dir, line)`` rows and return one row per chunk folder.

    Reports the total, malformed and duplicate line counts, the folder's key range, whether that range starts at or
    before an earlier folder's last key (``overlaps_earlier``), and whether the preceding chunk number is missing
    (``follows_gap``).
    """
    record = F.col("record")
    occurrences = F.col("count")
    chunk_stats = (
        decode_lines(lines.select("run_name", "chunk_dir", "line"), line_format)
        .groupBy("run_name", "chunk_dir", "record")
        .count()
        .groupBy("run_name", "chunk_dir")
        .agg(
            F.sum(occurrences).alias("n_lines"),
            F.sum(when(record.isNull(), occurrences).otherwise(0)).alias("n_bad"),
            F.sum(when(record.isNull(), 0).otherwise(occurrences - 1)).alias(
                "n_repeats"
            ),
            F.min(record[sort_column]).alias("first_key"),
            F.max(record[sort_column]).alias("last_key"),
        )
    )
    # These windows operate on one summary row per folder, not on individual lines.
    run_window = Window.partitionBy("run_name")
    prev_max_key = F.max("last_key").over(
        run_window.orderBy("chunk_dir").rowsBetween(Window.unboundedPreceding, -1)
    )
    chunk_id = when(
        full_match(F.col("chunk_dir"), "[0-9]+"),
        F.col("chunk_dir").try_cast("decimal(37,0)"),
    )
    prev_chunk_id = F.max(chunk_id).over(
        run_window.orderBy(chunk_id).rangeBetween(Window.unboundedPreceding, -1)
    )
    flags = {
        "overlaps_earlier": F.col("first_key") <= prev_max_key,
        "follows_gap": chunk_id - coalesce(prev_chunk_id, lit(-1)) > 1,
    }
    return chunk_stats.withColumns(
        {name: coalesce(flag, lit(False)) for name, flag in flags.items()}
    )


def _flag_membership(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return each distinct tuple from either side, with ``_in_left`` and ``_in_right`` flags."""
    combined = left.withColumn("_left", lit(True)).unionByName(
        right.withColumn("_left", lit(False))
    )
    return combined.groupBy(cols(left.columns)).agg(
        F.max("_left").alias("_in_left"), (~F.min("_left")).alias("_in_right")
    )
