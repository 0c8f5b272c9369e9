"""Operators for building a dump, either step by step or in a single call.

A dump starts with the distinct values of its first column and joins in the others one at a time. Null join keys never
match, so the first column is never null and only the last column of a multi-column dump is nullable.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    lit,
    rtrim,
    shiftrightunsigned,
    translate,
    xxhash64,
)

from skipscan.errors import InvalidColumnError
from skipscan.functions.columns import (
    all_not_null,
    col,
    cols,
    select_columns,
    get_column_type,
)
from skipscan.functions.filters import Filters, apply_filters, validate_filters
from skipscan.functions.times import truncate_to_second, format_timestamp, to_utc_ntz
from skipscan.operators.key_list import KeyList, require_new_columns


def first_column(source: DataFrame, column: str, filters: Filters = ()) -> DataFrame:
    """Return the distinct non-null values of a column."""
    return dump_columns(source, [column], filters)


def add_column(
    keys: DataFrame, source: DataFrame, *new_columns: str, filters: Filters = ()
) -> DataFrame:
    """Join each row of ``keys`` to its distinct ``new_columns`` values in the source, including nulls.

    All columns of ``keys`` form the join key. Duplicate keys produce duplicate rows, and unmatched keys are dropped.
    Filters may only reference key columns and apply to both the source scan and the keys. Multiple new columns are
    added together as one tuple, so any of them may be null.
    """
    require_new_columns(keys.columns, new_columns)
    filters = validate_filters(filters, keys.schema)
    filtered_source = apply_filters(
        select_columns(source, [*keys.columns, *new_columns]), filters
    )
    return KeyList.of(apply_filters(keys, filters)).widened(
        filtered_source, new_columns
    )


def add_columns_sequentially(
    keys: DataFrame, source: DataFrame, new_columns: Sequence[str]
) -> DataFrame:
    """Add columns in a single pass over the source, equivalent to calling :func:`add_column` for each one."""
    return add_column(keys, source.where(all_not_null(new_columns[:-1])), *new_columns)


def dump_columns(
    source: DataFrame, columns: Sequence[str], filters: Filters = ()
) -> DataFrame:
    """Build a dump in one scan and one shuffle, equivalent to adding the columns one at a time.

    Filters may reference any source column.
    """
    return get_reachable_tuples(source, columns, filters).distinct()


def get_reachable_tuples(
    source: DataFrame, columns: Sequence[str], filters: Filters = ()
) -> DataFrame:
    """Return the tuples of :func:`dump_columns`, one per source row, for callers that do their own deduplication."""
    validate_column_list(columns)
    return select_columns(apply_filters(source, filters), columns).where(
        is_reachable(columns)
    )


def dump_values(
    source: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Dump the distinct key and value tuples. Keys are non-null, but any of the ``values`` columns may be null."""
    validate_column_list([*keys, *values])
    return select_columns(source, [*keys, *values]).where(all_not_null(keys)).distinct()


def validate_column_list(columns: Sequence[str]) -> None:
    if not columns or len(set(columns)) < len(columns):
        raise InvalidColumnError(
            f"a dump needs one or more columns, each named once, not {list(columns)}"
        )


def is_reachable(columns: Sequence[str]) -> Column:
    """Return a predicate for the source rows included in a dump of these columns, in this order."""
    return all_not_null(columns[:-1] or columns)


def dump_whole_seconds(
    source: DataFrame, keys: Sequence[str], time_column: str
) -> DataFrame:
    """Dump a trailing timestamp column as ``second_text``, with the distinct timestamp count per second, ``n_times``.

    Timestamps are truncated before the final deduplication, since truncating only on output would duplicate lines.
    """
    truncated_time = truncate_to_second(
        to_utc_ntz(col(time_column), get_column_type(source.schema, time_column))
    )
    return (
        dump_columns(source, [*keys, time_column])
        .groupBy(*cols(keys), truncated_time.alias("_second"))
        .agg(count("*").alias("n_times"))
        .select(
            *cols(keys),
            format_timestamp(F.col("_second")).alias("second_text"),
            "n_times",
        )
    )


def dump_case_insensitive(
    source: DataFrame, keys: Sequence[str], text_column: str
) -> DataFrame:
    """Dump a trailing text column, emulating a collation that ignores ASCII case and trailing spaces.

    Returns the normalised text (``folded``), its lexicographically smallest variant under the original column name,
    and the number of variants (``n_spellings``).
    """
    text = col(text_column)
    normalised_text = translate(
        rtrim(text), string.ascii_uppercase, string.ascii_lowercase
    )
    return (
        dump_columns(source, [*keys, text_column])
        .groupBy(*cols(keys), normalised_text.alias("folded"))
        .agg(F.min(text).alias(text_column), count(text).alias("n_spellings"))
    )


def dump_sample(
    source: DataFrame, columns: Sequence[str], fraction: float, seed: int = 0
) -> DataFrame:
    """Sample about ``fraction`` of the first column's values and dump all their tuples.

    Sampling depends only on a hash of the value and the seed, so it is stable across reruns and new rows. A larger
    fraction yields a superset of a smaller one.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("fraction must lie between 0 and 1")
    sample_hash = shiftrightunsigned(xxhash64(col(columns[0]), lit(seed)), 11)
    return dump_columns(
        select_columns(source, columns).where(sample_hash < int(fraction * 2**53)),
        columns,
    )
