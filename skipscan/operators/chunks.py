"""Range-partition a column's sorted distinct values into chunks, the unit for writing and resuming a dump."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, lpad
from pyspark.sql.types import AtomicType, DataType

from skipscan.errors import InvalidColumnError, DumpError
from skipscan.functions.columns import col, int_div, get_column_type
from skipscan.functions.literals import in_range, range_index
from skipscan.operators.distinct import first_column
from skipscan.operators.key_list import KeyList
from skipscan.operators.ordering import with_rank


@dataclass(frozen=True)
class Chunking:
    """Chunk sizing: ``every`` distinct values per chunk, or ``ceil(n_keys / count)`` if ``count`` is set."""

    every: int = 100_000
    count: int | None = None

    def __post_init__(self) -> None:
        if self.every < 1 or (self.count is not None and self.count < 1):
            raise DumpError("the size and the number of chunks must be at least 1")

    def size_for(self, n_keys: int) -> int:
        return self.every if self.count is None else max(1, -(-n_keys // self.count))

    def chunks_for(self, n_keys: int) -> int:
        """Return the number of chunks. No chunk is empty, and only the last may be smaller than the others."""
        return -(-n_keys // self.size_for(n_keys))


def with_chunk_id(
    keys: DataFrame, column: str, chunking: Chunking
) -> tuple[DataFrame, int]:
    """Add ``chunk_id`` and return the result with its row count. Values in ``column`` must be unique."""
    ranked, n_keys = with_rank(keys, column, "chunk_id")
    return (
        ranked.withColumn(
            "chunk_id", int_div(F.col("chunk_id"), chunking.size_for(n_keys))
        ),
        n_keys,
    )


def assign_key_chunks(df: DataFrame, column: str, chunking: Chunking) -> DataFrame:
    """Return each distinct non-null value with its ``chunk_id`` and chunk folder name, ``chunk_dir``."""
    keys, n_keys = with_chunk_id(first_column(df, column), column, chunking)
    width = _get_chunk_name_width(chunking.chunks_for(n_keys))
    return keys.withColumn(
        "chunk_dir", lpad(F.col("chunk_id").cast("string"), width, "0")
    )


@dataclass(frozen=True)
class ChunkPlan:
    """The minimum and maximum sort key of each chunk, used to assign rows to chunks without a join.

    There is one entry per output folder, and each chunk has at most ``chunk_size`` values.
    """

    column: str
    data_type: DataType
    chunk_size: int
    bounds: list[tuple]

    @classmethod
    def of(cls, df: DataFrame, column: str, chunking: Chunking) -> ChunkPlan:
        """Build a plan that splits a column's distinct non-null values into chunks."""
        data_type = get_column_type(df.schema, column)
        if not isinstance(data_type, AtomicType):
            raise InvalidColumnError(
                f"cannot cut chunks by {column!r}, which holds lists, maps or records"
            )
        keys, n_keys = with_chunk_id(
            first_column(df, column).toDF("key"), "key", chunking
        )
        chunks = sorted(
            keys.groupBy("chunk_id").agg(F.min("key"), F.max("key")).collect()
        )
        return cls(
            column,
            data_type,
            chunking.size_for(n_keys),
            [(first, last) for _, first, last in chunks],
        )

    @classmethod
    def of_keys(
        cls, key_lists: Sequence[KeyList], column: str, chunking: Chunking
    ) -> ChunkPlan:
        """Like :meth:`of`, but skip the sort for a single key list whose statistics show that it fits in one chunk."""
        keys, *other_lists = key_lists
        if (
            not other_lists
            and chunking.chunks_for(keys.n_keys) == 1
            and column in keys.extremes
        ):
            return cls(
                column,
                get_column_type(keys.rows.schema, column),
                keys.n_keys,
                [keys.extremes[column]],
            )
        return cls.of(
            reduce(
                DataFrame.union,
                (key_list.rows.select(col(column)) for key_list in key_lists),
            ),
            column,
            chunking,
        )

    @property
    def folder_names(self) -> list[str]:
        """Chunk ids, zero-padded so that lexicographic order matches key order."""
        width = _get_chunk_name_width(len(self.bounds))
        return [str(chunk_id).zfill(width) for chunk_id in range(len(self.bounds))]

    def chunk_id(self) -> Column:
        return range_index(
            col(self.column), [first for first, _ in self.bounds], self.data_type
        )

    def spanning(self, first_chunk: int, last_chunk: int) -> Column:
        """Return a filter for the rows in an inclusive range of chunks, suitable for predicate pushdown."""
        if (first_chunk, last_chunk) == (0, len(self.bounds) - 1):
            return lit(True)
        return in_range(
            col(self.column),
            self.bounds[first_chunk][0],
            self.bounds[last_chunk][1],
            self.data_type,
        )


def _get_chunk_name_width(n_chunks: int) -> int:
    return len(str(max(0, n_chunks - 1)))
