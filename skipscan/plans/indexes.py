"""Index metadata and the index prefix rule.

Index metadata has one row per index position: ``table_name``, ``key_name``, ``seq_in_index`` and ``column_name``, which
is null where the position is an expression. It may contain duplicate rows.

The *index prefix rule* prevents a dump from causing full table scans: a column may be added only if some index starts
with exactly the *held* columns (those already in the dump), in any order, followed by that column.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_position,
    col,
    collect_set,
    count,
    get,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from skipscan.errors import NoMatchingIndexError
from skipscan.functions.columns import with_columns_evaluated_once


@dataclass(frozen=True)
class Index:
    """An index on the source table, with its column names keyed by position in ascending order."""

    name: str
    positions: dict[int, str | None]

    @property
    def columns(self) -> list[str | None]:
        return list(self.positions.values())

    def allows(self, held_columns: Collection[str], new_column: str) -> bool:
        """Return whether the index starts with exactly ``held_columns``, in any order, followed by ``new_column``."""
        *prefix, next_column = (
            self.positions.get(position) for position in range(1, len(held_columns) + 2)
        )
        return set(prefix) == set(held_columns) and next_column == new_column


def get_table_indexes(index_metadata: DataFrame, table_name: str) -> list[Index]:
    """Return a table's indexes, sorted by name. Safe to collect, as the metadata does not grow with the row count."""
    entries = index_metadata.where(col("table_name") == table_name).select(
        "key_name", "seq_in_index", "column_name"
    )
    positions = defaultdict(dict)
    for name, position, column in entries.collect():
        positions[name][position] = column
    return [
        Index(name, dict(sorted(positions[name].items()))) for name in sorted(positions)
    ]


def require_index(
    indexes: Iterable[Index], held_columns: Collection[str], new_column: str
) -> None:
    """Raise ``NoMatchingIndexError`` if no index supports adding ``new_column`` to ``held_columns``."""
    if not any(index.allows(held_columns, new_column) for index in indexes):
        requirement = (
            f"starts with {sorted(held_columns)} and continues"
            if held_columns
            else "starts"
        )
        raise NoMatchingIndexError(f"no index {requirement} with {new_column!r}")


def require_index_prefix(indexes: Iterable[Index], columns: Collection[str]) -> None:
    """Raise ``NoMatchingIndexError`` if no index starts with the lookup columns, in any order."""
    if not any(
        {index.positions.get(i + 1) for i in range(len(columns))} == set(columns)
        for index in indexes
    ):
        raise NoMatchingIndexError(f"no index starts with {sorted(columns)}")


def list_indexes(index_metadata: DataFrame) -> DataFrame:
    """Return each index with its comma-separated ``column_list``, where ``?`` represents an expression."""
    return _group_by_index(index_metadata).select(
        "table_name",
        "key_name",
        array_join("positions.column_name", ",", "?").alias("column_list"),
        size("positions").alias("n_columns"),
    )


def get_usable_index_prefixes(index_metadata: DataFrame) -> DataFrame:
    """Return each index's usable prefix as ``names``: the columns before its first expression or missing position."""
    names = transform(
        "positions",
        lambda entry, i: when(entry["seq_in_index"] == i + 1, entry["column_name"]),
    )
    is_unusable = array_append(transform("names", lambda name: name.isNull()), True)
    usable_prefix = F.slice(
        "names", 1, array_position(is_unusable, True).cast("int") - 1
    )
    indexes = _group_by_index(
        index_metadata.where(col("seq_in_index") >= 1)
    ).withColumn("names", names)
    prefixes = with_columns_evaluated_once(indexes, {"walkable": usable_prefix})
    return prefixes.select(
        "table_name", "key_name", col("walkable").alias("names")
    ).where(size("names") > 0)


def get_allowed_steps(index_metadata: DataFrame) -> DataFrame:
    """Return every step that the index prefix rule allows, as the ``held`` columns and the ``new_column`` to add.

    ``held`` is sorted so that it can be used as an order-independent join key.
    """
    steps = get_usable_index_prefixes(index_metadata).select(
        "*", posexplode("names").alias("n_held", "new_column")
    )
    held_columns = sort_array(F.slice("names", 1, col("n_held")))
    return steps.select(
        "table_name", "key_name", held_columns.alias("held"), "new_column"
    )


def leading_columns(index_metadata: DataFrame) -> DataFrame:
    """Return the columns a dump can start from, with the number of indexes each leads and the maximum prefix length."""
    return (
        get_usable_index_prefixes(index_metadata)
        .groupBy("table_name", get("names", 0).alias("column_name"))
        .agg(
            count("*").cast("int").alias("n_indexes"),
            F.max(size("names")).alias("max_depth"),
        )
    )


def _group_by_index(index_metadata: DataFrame) -> DataFrame:
    """Aggregate each index's sorted, distinct ``positions``. The array size is bounded by the index's column count."""
    positions = sort_array(collect_set(struct("seq_in_index", "column_name")))
    return index_metadata.groupBy("table_name", "key_name").agg(
        positions.alias("positions")
    )
