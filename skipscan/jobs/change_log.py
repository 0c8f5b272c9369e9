"""Incrementally update a stored dump from a change log of inserts and deletes.

Tuples are reference counted because each must remain until its last source row is deleted. The counts are stored in an
append-only ledger: the initial snapshot, then one commit per batch with per-row increments and decrements. That commit
also records the current state of each affected row, so a batch is atomic, idempotent and writes only affected rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    count,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    when,
)
from pyspark.sql.types import StructType

from skipscan.functions.columns import col, cols, select_fields, get_column_type
from skipscan.operators.distinct import is_reachable, get_reachable_tuples
from skipscan.operators.joins import lookup_join
from skipscan.sources.scratch import materialize, scratch_scope
from skipscan.sources.stored import StoredTable

INSERT, DELETE = "insert", "delete"


class RefCountedDump:
    """The distinct ``columns`` of a table's initial snapshot, with a change log applied on top.

    Each change has an ``action``, the table's unique ``id_column``, the row's values (for inserts), and the
    ``log_order`` columns that define its position in the log. Batches must deliver each row's changes in that order.
    """

    def __init__(
        self,
        path: str,
        table: DataFrame,
        id_column: str,
        columns: Sequence[str],
        log_order: StructType,
    ):
        self.table = table
        self.id_column = id_column
        self.columns = list(columns)
        self.order = log_order.names
        schema = (
            StructType()
            .add("tuple", select_fields(table.schema, columns))
            .add("n_rows", "long")
            .add("id", get_column_type(table.schema, id_column))
            .add("applied_up_to", log_order)
        )
        self._ledger = StoredTable(table.sparkSession, path, schema)

    def start(self) -> None:
        """Initialize the ledger with the snapshot's tuple counts if it is empty."""
        if self._ledger.is_empty():
            tuples_df = get_reachable_tuples(self.table, self.columns)
            counts_df = tuples_df.groupBy(cols(self.columns)).agg(
                count("*").alias("_n")
            )
            null_columns = (lit(None).alias(name) for name in ("id", "applied_up_to"))
            self._ledger.commit(
                counts_df.select(
                    self._tuple().alias("tuple"),
                    F.col("_n").alias("n_rows"),
                    *null_columns,
                )
            )

    def apply(self, changes_df: DataFrame) -> None:
        """Apply a batch, ignoring inserts of existing IDs, deletes of missing IDs, other actions and stale changes."""
        position = struct(*cols(self.order)).alias("position")
        changes_df = changes_df.where(F.col("action").isin(INSERT, DELETE))
        changes_df = changes_df.select(
            col(self.id_column).alias("id"),
            position,
            "action",
            self._tuple().alias("inserted"),
        )
        with scratch_scope(self.table.sparkSession):
            state_df = self._ledger.read().where(F.col("id").isNotNull()).groupBy("id")
            state_df = state_df.agg(
                F.max("applied_up_to").alias("mark"),
                max_by("tuple", "applied_up_to").alias("logged"),
            )
            pending_df = materialize(
                lookup_join(changes_df, state_df, ["id"], "left").where(
                    "mark IS NULL OR position > mark"
                )
            )
            if not pending_df.isEmpty():
                self._ledger.commit(self._postings(pending_df))

    def read(self) -> DataFrame:
        """Return the distinct tuples of the current rows, each with its reference count ``n_rows``."""
        deltas_df = (
            self._ledger.read()
            .where("n_rows != 0")
            .select("tuple.*", F.col("n_rows").alias("_n"))
        )
        totals_df = (
            deltas_df.where(is_reachable(self.columns))
            .groupBy(cols(self.columns))
            .agg(F.sum("_n").alias("n_rows"))
        )
        return totals_df.where("n_rows > 0")

    def _tuple(self) -> Column:
        return struct(*cols(self.columns)).cast(
            select_fields(self.table.schema, self.columns)
        )

    def _postings(self, pending_df: DataFrame) -> DataFrame:
        """Build the ledger entries for a batch. Only each row's last delete and first subsequent insert matter."""
        last_delete = F.max(when(F.col("action") == DELETE, F.col("position"))).alias(
            "deleted_at"
        )
        state_df = pending_df.groupBy("id", "mark", "logged").agg(
            last_delete, F.max("position").alias("applied_up_to")
        )
        state_df = materialize(state_df)
        inserts_df = lookup_join(
            pending_df.where(F.col("action") == INSERT),
            state_df.select("id", "deleted_at"),
            ["id"],
        )
        inserts_df = inserts_df.where("deleted_at IS NULL OR position > deleted_at")
        inserts_df = inserts_df.groupBy("id").agg(
            min_by("inserted", "position").alias("inserted")
        )
        snapshot_df = self.table.select(
            col(self.id_column).alias("id"), self._tuple().alias("original")
        )
        snapshot_df = lookup_join(
            snapshot_df,
            state_df.where("mark IS NULL").select("id"),
            ["id"],
            "left_semi",
        )
        joined_df = state_df.join(snapshot_df.hint("merge"), "id", "left").join(
            inserts_df.hint("merge"), "id", "left"
        )

        # A null struct means the row was deleted or never existed.
        before = coalesce("logged", "original")
        is_retained = before.isNotNull() & F.col("deleted_at").isNull()
        after = when(is_retained, before).otherwise(F.col("inserted"))
        increment = struct(
            after,
            (~is_retained & after.isNotNull()).cast("long"),
            "id",
            "applied_up_to",
        )
        decrement = struct(before, lit(-1), lit(None), lit(None))
        increment, decrement = (
            delta.cast(self._ledger.schema) for delta in (increment, decrement)
        )
        return joined_df.select(
            inline(
                array_compact(
                    array(increment, when(before.isNotNull() & ~is_retained, decrement))
                )
            )
        )
