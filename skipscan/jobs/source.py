"""The source table interface used by dump jobs. For SQL database tables, see ``database_source``."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skipscan.functions.columns import select_fields
from skipscan.functions.filters import Filter, apply_filters
from skipscan.operators.chunks import ChunkPlan
from skipscan.operators.distinct import first_column
from skipscan.operators.key_list import KeyList
from skipscan.plans.indexes import Index, get_table_indexes


@dataclass(frozen=True)
class LookupRequest:
    """A key lookup against the source table for one pass of a step.

    Attributes:
        is_complete: whether ``keys`` includes every source key in its range that passes the filters.
        every_row: whether to keep rows that are duplicates on the key columns and new columns.
    """

    keys: KeyList
    new_columns: Sequence[str]
    filters: Sequence[Filter]
    plan: ChunkPlan
    is_complete: bool = False
    every_row: bool = False


class Source(Protocol):
    """A table that dump jobs can read. ``chunks_per_pass`` is its default batch size; None means a single pass."""

    name: str
    spark: SparkSession
    schema: StructType
    indexes: list[Index]
    chunks_per_pass: int | None

    def check_held(self, key_columns: Sequence[str]) -> None:
        """Raise an error if the columns cannot be used as lookup keys."""

    def distinct_values(
        self, column: str, filters: Sequence[Filter], intervals: int
    ) -> DataFrame:
        """Return a column's distinct non-null values after filtering. ``intervals`` affects only the scan plan."""

    def rows_for(self, request: LookupRequest) -> DataFrame:
        """Return filtered rows with the key columns and new columns: a superset of the rows matching the keys."""


@dataclass(frozen=True)
class TableSource:
    """A table that Spark scans directly. Without an index ``listing``, the index check must be disabled.

    Defaults to a single pass, because each pass is a full scan unless the files are ordered by the sort column.
    """

    name: str
    rows: DataFrame
    listing: DataFrame | None = None
    chunks_per_pass: int | None = None

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    @property
    def schema(self) -> StructType:
        return self.rows.schema

    @cached_property
    def indexes(self) -> list[Index]:
        return (
            [] if self.listing is None else get_table_indexes(self.listing, self.name)
        )

    def check_held(self, key_columns: Sequence[str]) -> None:
        select_fields(self.schema, key_columns)

    def distinct_values(
        self, column: str, filters: Sequence[Filter], intervals: int
    ) -> DataFrame:
        """Return the distinct values. ``intervals`` is ignored because file splits already partition the scan."""
        return first_column(self.rows, column, filters)

    def rows_for(self, request: LookupRequest) -> DataFrame:
        return apply_filters(self.rows, request.filters)
