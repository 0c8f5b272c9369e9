"""Helpers for naming, validating and combining columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, call_function, inline, lit, struct
from pyspark.sql.types import DataType, StructField, StructType

from skipscan.errors import InvalidColumnError

_MAX_TRACKED_ITEMS = 10_000


def col(name: str) -> Column:
    """Return a column reference, quoting the name so that it may contain dots, spaces or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def cols(names: Iterable[str]) -> list[Column]:
    return [col(name) for name in names]


def select_fields(schema: StructType, names: Iterable[str]) -> StructType:
    """Return a schema of the named fields in the given order. Unlike in Spark, matching is case-sensitive."""
    names = list(dict.fromkeys(names))
    unknown_names = [name for name in names if name not in schema.names]
    if unknown_names:
        raise InvalidColumnError(
            f"unknown columns {unknown_names}; there are {schema.names}"
        )
    return StructType([StructField(name, schema[name].dataType) for name in names])


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select columns by exact name."""
    return df.select(cols(select_fields(df.schema, names).names))


def make_unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def get_column_type(schema: StructType, name: str) -> DataType:
    return select_fields(schema, [name])[0].dataType


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, list(conditions) or [lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, list(conditions) or [lit(False)])


def full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def all_not_null(names: Iterable[str]) -> Column:
    """Return a condition that is true when all the columns are non-null. Unlike ``dropna``, this keeps NaN."""
    return all_of(col(name).isNotNull() for name in names)


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division; ``/`` would cast to double and lose precision."""
    return call_function("div", dividend, lit(divisor))


def approx_top_k(column: Column, k: int) -> Column:
    """Estimate the ``k`` most frequent items using a sketch, as ``(item, count)`` pairs in descending count order.

    Counts are never underestimated, and are overestimated by at most about 0.02% of the total row count.
    """
    return call_function(
        "approx_top_k", column, lit(k), lit(max(k, _MAX_TRACKED_ITEMS))
    )


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns that are evaluated once per row, no matter how many downstream filters reference them.

    The optimizer inlines a regular projection into every predicate that uses it, but a generator acts as a barrier.
    """
    fields = [expression.alias(name) for name, expression in columns.items()]
    return df.select("*", inline(array(struct(*fields))))
