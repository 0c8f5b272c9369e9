"""Parquet tables that are updated by appending numbered, immutable commits.

Each load is incremental and atomic, and never deletes data from earlier commits. Tables are partitioned as
``commit_no=N/stored_month=YYYYMM/``, so a load reads only the months that it affects.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, month, year, zeroifnull
from pyspark.sql.types import StructType

from skipscan.errors import InvalidColumnError, OutputExistsError
from skipscan.functions.columns import col, cols, select_columns, get_column_type
from skipscan.functions.times import to_utc_ntz
from skipscan.sources.files import (
    NO_SUCCESS_MARKER_OPTIONS,
    Location,
    finished_note,
    repartition_by_folder,
    is_finished,
    publish,
    archive_folder,
)

MONTH_COLUMN = "stored_month"

_COMMIT_COLUMN = "commit_no"
_SALT_BUCKETS_PER_MONTH = 16


def month_number(schema: StructType, time_column: str | None) -> Column:
    """Return the UTC month as a ``YYYYMM`` integer, or 0 if the time is null or there is no time column."""
    if time_column is None:
        return lit(0)
    utc_date = to_utc_ntz(col(time_column), get_column_type(schema, time_column)).cast(
        "date"
    )
    return zeroifnull(year(utc_date) * 100 + month(utc_date))


def stage_parquet(df: DataFrame, path: str, time_column: str | None) -> None:
    """Write evenly sized Parquet files partitioned by month, without marking the folder as complete."""
    output_df = df.withColumn(MONTH_COLUMN, month_number(df.schema, time_column))
    if time_column is not None:
        output_df = repartition_by_folder(
            output_df, MONTH_COLUMN, _SALT_BUCKETS_PER_MONTH
        )
    output_df.write.options(**NO_SUCCESS_MARKER_OPTIONS).partitionBy(
        MONTH_COLUMN
    ).parquet(path)


class StoredTable:
    """An append-only table whose rows are the union of all its commits."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        time_column: str | None = None,
    ):
        self.folder = Location(spark, path)
        self.schema = schema
        self.time_column = time_column

    def read(self) -> DataFrame:
        return self._rows_of(self._live_commits()).select(cols(self.schema.names))

    def versions(self) -> DataFrame:
        """Return all row versions in the live commits, including superseded ones, with their ``MONTH_COLUMN``."""
        return self._rows_of(self._live_commits()).drop(_COMMIT_COLUMN)

    def typed(self, df: DataFrame) -> DataFrame:
        """Select the table columns present in ``df``, ordered and cast to match the table schema."""
        return df.select(
            [
                col(field.name).cast(field.dataType)
                for field in self.schema
                if field.name in df.columns
            ]
        )

    def is_empty(self) -> bool:
        return not self._live_commits()

    def has_commit(self, commit_id: int) -> bool:
        return is_finished(self._commit_folder(commit_id))

    def commit(self, df: DataFrame, commit_id: int | None = None) -> None:
        """Append rows as the next commit, or under the given unused ``commit_id``. Empty input is a no-op."""
        self._write(df, commit_id, is_snapshot=False)

    def _write(self, df: DataFrame, commit_id: int | None, is_snapshot: bool) -> None:
        if commit_id is None:
            commit_id = max(self._live_commits(), default=-1) + 1
        if self.has_commit(commit_id):
            raise OutputExistsError(f"{self.folder} has a commit {commit_id} already")
        with self.folder.temporary_child("_writing") as staging:
            stage_parquet(
                self.typed(select_columns(df, self.schema.names)),
                staging.path,
                self.time_column,
            )
            if staging.subfolders():
                archive_folder(self._commit_folder(commit_id))
                publish(
                    staging,
                    self._commit_folder(commit_id),
                    {"is_snapshot": is_snapshot},
                )

    def _commit_folder(self, commit_id: int) -> Location:
        return self.folder / f"{_COMMIT_COLUMN}={commit_id}"

    def _live_commits(self) -> list[int]:
        """Return the completed commit IDs, newest first, back to and including the latest snapshot."""
        live_commits = []
        for commit_id in sorted(
            (int(name.partition("=")[2]) for name in self.folder.subfolders()),
            reverse=True,
        ):
            metadata = finished_note(self._commit_folder(commit_id))
            if metadata is not None:
                live_commits.append(commit_id)
                if metadata.get("is_snapshot"):
                    break
        return live_commits

    def _rows_of(self, commit_ids: Sequence[int]) -> DataFrame:
        schema = (
            StructType([*self.schema.fields])
            .add(_COMMIT_COLUMN, "long")
            .add(MONTH_COLUMN, "integer")
        )
        paths = [self._commit_folder(commit_id).path for commit_id in commit_ids]
        reader = self.folder.spark.read.schema(schema)
        return (
            reader.option("basePath", self.folder.path).parquet(*paths)
            if paths
            else reader.parquet().limit(0)
        )


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key, taken from the latest commit that contains the key.

    Every ``snapshot_every``-th commit is a full snapshot, which limits how many commits a reader has to merge. Commits
    before the latest snapshot are no longer read, and can be expired by the storage retention policy.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        time_column: str | None = None,
        snapshot_every: int = 16,
    ):
        if time_column is not None and time_column not in keys:
            raise InvalidColumnError(
                "the time column must be part of the key, so that a key never changes its month"
            )
        super().__init__(spark, path, schema, time_column)
        self.keys = list(keys)
        self.values = [name for name in schema.names if name not in keys]
        self.snapshot_every = snapshot_every

    def read(self) -> DataFrame:
        live_commits = self._live_commits()
        return (
            self._latest(self._rows_of(live_commits))
            if len(live_commits) > 1
            else super().read()
        )

    def commit(self, df: DataFrame, commit_id: int | None = None) -> None:
        """Upsert ``df``, which must contain one row per key."""
        live_commits = self._live_commits()
        is_snapshot = len(live_commits) >= self.snapshot_every
        if is_snapshot:
            updates_df = self.typed(df).withColumn(
                _COMMIT_COLUMN, lit(live_commits[0] + 1)
            )
            df = self._latest(
                self._rows_of(live_commits).drop(MONTH_COLUMN).unionByName(updates_df)
            )
        self._write(df, commit_id, is_snapshot)

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        latest_values = [
            max_by(col(name), _COMMIT_COLUMN).alias(name) for name in self.values
        ]
        return (
            versions_df.groupBy(cols(self.keys))
            .agg(*latest_values)
            .select(cols(self.schema.names))
        )
