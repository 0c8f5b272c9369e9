"""A list of keys prepared for lookups against a source table."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_xor,
    count,
    explode,
    least,
    lit,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, StringType

from skipscan.errors import InvalidColumnError
from skipscan.functions.columns import all_of, col, cols, select_columns
from skipscan.functions.literals import array_literal, in_range
from skipscan.functions.types import RANGE_TYPES
from skipscan.operators.joins import (
    KeyDistribution,
    distinct_join,
    lookup_join,
    get_shuffle_partitions,
    total_bytes,
)
from skipscan.sources.scratch import materialize

LISTED_COUNT_COLUMN = "_listed"

_COPIES_PER_PIECE = 1_000


@dataclass(frozen=True)
class KeyList:
    """Deduplicated keys with their occurrence counts, so that duplicates add no cost to a join.

    Statistics are collected when the list is materialized. Its size determines the join strategy, and each column's
    min and max (``extremes``) are used to prune the source scan.
    """

    rows: DataFrame
    n_keys: int
    n_bytes: int
    most_listed: int
    checksum: int
    extremes: Mapping[str, tuple]

    @classmethod
    def of(cls, keys_df: DataFrame, is_distinct: bool = False) -> KeyList:
        """Materialize the count per key and collect statistics. Every column of ``keys_df`` is part of the key."""
        if is_distinct:
            counts_df = materialize(
                keys_df.withColumn(LISTED_COUNT_COLUMN, lit(1).cast("long"))
            )
        else:
            counts_df = materialize(
                keys_df.groupBy(cols(keys_df.columns)).agg(
                    count("*").alias(LISTED_COUNT_COLUMN)
                )
            )
        atomic_columns = [
            field.name
            for field in keys_df.schema
            if isinstance(field.dataType, AtomicType)
        ]
        n_keys, n_bytes, max_count, checksum, *bounds = counts_df.agg(
            count("*"),
            total_bytes(counts_df.schema),
            F.max(LISTED_COUNT_COLUMN),
            bit_xor(xxhash64(*cols(sorted(counts_df.columns)))),
            *(array(F.min(column), F.max(column)) for column in cols(atomic_columns)),
        ).first()
        return cls(
            counts_df,
            n_keys,
            n_bytes,
            max_count or 0,
            checksum or 0,
            dict(zip(atomic_columns, map(tuple, bounds))),
        )

    @classmethod
    def by_shape(
        cls,
        keys_df: DataFrame,
        optional_columns: Sequence[str],
        is_distinct: bool = False,
    ) -> list[KeyList]:
        """Return one list per null pattern in ``optional_columns`` (at least one), each without its null columns."""
        if not optional_columns:
            return [cls.of(keys_df, is_distinct)]
        null_columns = array_compact(
            array(*(when(col(name).isNull(), name) for name in optional_columns))
        )
        null_patterns = sorted(
            names for (names,) in keys_df.select(null_columns).distinct().collect()
        ) or [list(optional_columns)]
        group_dfs = (
            keys_df.where(null_columns == array_literal(names, StringType())).drop(
                *names
            )
            for names in null_patterns
        )
        return [cls.of(group_df, is_distinct) for group_df in group_dfs]

    @property
    def columns(self) -> list[str]:
        return self.rows.columns[:-1]

    def where(self, condition: Column) -> KeyList:
        """Filter the keys. The full list's statistics are kept, as they remain valid bounds."""
        return replace(self, rows=self.rows.where(condition))

    def matches(
        self,
        source_df: DataFrame,
        new_columns: Sequence[str],
        spread: Callable[[], KeyDistribution] | None = None,
    ) -> DataFrame:
        """Return the distinct (key, new columns) tuples of matching source rows, with each key's occurrence count."""
        candidates_df = self._candidates(source_df, new_columns)
        return distinct_join(
            candidates_df,
            self.rows,
            self.columns,
            lookup_bytes=self.n_bytes,
            spread=spread,
        )

    def widened(
        self,
        source_df: DataFrame,
        new_columns: Sequence[str],
        keep_duplicates: bool = False,
        spread: Callable[[], KeyDistribution] | None = None,
    ) -> DataFrame:
        """Return each match once per occurrence of its key, deduplicating source rows unless ``keep_duplicates``."""
        if keep_duplicates:
            matched_df = lookup_join(
                self._candidates(source_df, new_columns), self.rows, self.columns
            )
        else:
            matched_df = self.matches(source_df, new_columns, spread)
        n_copies = F.col(LISTED_COUNT_COLUMN)
        if self.most_listed > _COPIES_PER_PIECE:
            # Split large counts into batches and repartition, so that no single task explodes all copies of a hot key.
            batches_df = matched_df.withColumn(
                LISTED_COUNT_COLUMN,
                explode(sequence(n_copies, lit(1), lit(-_COPIES_PER_PIECE))),
            )
            matched_df = batches_df.repartition(
                get_shuffle_partitions(source_df.sparkSession),
                *cols(batches_df.columns),
            )
            n_copies = least(n_copies, lit(_COPIES_PER_PIECE))
        if self.most_listed > 1:
            matched_df = matched_df.withColumn(
                LISTED_COUNT_COLUMN, explode(sequence(lit(1), n_copies))
            )
        return matched_df.drop(LISTED_COUNT_COLUMN)

    def _candidates(
        self, source_df: DataFrame, new_columns: Sequence[str]
    ) -> DataFrame:
        require_new_columns(self.columns, new_columns)
        return select_columns(source_df, [*self.columns, *new_columns]).where(
            self._within_extremes()
        )

    def _within_extremes(self) -> Column:
        types = {name: self.rows.schema[name].dataType for name in self.extremes}
        range_columns = (
            name
            for name, data_type in types.items()
            if isinstance(data_type, RANGE_TYPES)
        )
        return all_of(
            in_range(col(name), *self.extremes[name], types[name])
            for name in range_columns
        )


def require_new_columns(
    existing_columns: Sequence[str], new_columns: Sequence[str]
) -> None:
    for name in new_columns:
        if name in existing_columns:
            raise InvalidColumnError(f"column {name!r} is held already")
