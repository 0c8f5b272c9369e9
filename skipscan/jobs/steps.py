"""Dump jobs: list a first column's distinct values, add a column, fetch full rows, or run all steps in one call.

Every job validates its arguments before writing. The output folder must not exist unless the job is resuming its own
earlier run.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cache, reduce
from itertools import chain
from operator import xor

from pyspark.sql import Column, DataFrame

from skipscan.errors import InvalidColumnError, DumpError
from skipscan.functions.columns import all_not_null, select_fields
from skipscan.functions.filters import (
    Filter,
    Filters,
    apply_filters,
    validate_filters,
    build_filter_condition,
)
from skipscan.jobs.chunked import Pace, get_completed_chunks, write_chunks
from skipscan.jobs.database_source import DatabaseSource
from skipscan.jobs.source import LookupRequest, Source, TableSource
from skipscan.operators.chunks import Chunking, ChunkPlan
from skipscan.operators.distinct import dump_columns, validate_column_list
from skipscan.operators.joins import KeyDistribution, measure_key_distributions
from skipscan.operators.key_list import KeyList, require_new_columns
from skipscan.plans.indexes import require_index, require_index_prefix
from skipscan.plans.intervals import DEFAULT_INTERVALS, PositionCodec
from skipscan.sources.files import (
    Location,
    claim_output_folder,
    is_finished,
    require_absent,
    archive_folder,
)
from skipscan.sources.jsonl import Dump, write_jsonl
from skipscan.sources.key_files import KeyFolder
from skipscan.sources.scratch import materialize, scratch_scope

PIN_FILE = "_pin.txt"


def run_first_column(
    source: Source,
    column: str,
    output_dir: str,
    *,
    filters: Filters = (),
    force_index: bool = True,
    intervals: int = DEFAULT_INTERVALS,
    whole_seconds: bool = False,
) -> Dump:
    """Write one record per distinct non-null value of a column.

    Args:
        filters: conditions on the column that a value must meet.
        force_index: fail unless the column is the leading column of an index.
        intervals: the approximate number of key ranges to split a database scan into.
        whole_seconds: truncate fractional seconds in the output. Later steps reject such records as keys.
    """
    filters = validate_filters(filters, select_fields(source.schema, [column]))
    _validate_step(source, [], [column], force_index)
    require_absent(Location(source.spark, output_dir))
    with scratch_scope(source.spark):
        values_df = source.distinct_values(column, filters, intervals)
        return write_jsonl(values_df, output_dir, whole_seconds, is_distinct=True)


def run_add_column(
    source: Source,
    input_dir: str,
    new_column: str,
    output_dir: str,
    *,
    held: Sequence[str] | None = None,
    optional_keys: Sequence[str] = (),
    filters: Filters = (),
    value_filters: Filters = (),
    sort_column: str | None = None,
    chunking: Chunking = Chunking(),
    force_index: bool = True,
    quarantine_dir: str | None = None,
    whole_seconds: bool = False,
    pace: Pace = Pace(),
) -> Dump:
    """Join each key record to its distinct ``new_column`` values in the source and write the result in chunk folders.

    Args:
        input_dir: the folder of key records, with or without subfolders; usually the previous run's output.
        held: the required key columns. Defaults to the previous run's columns, or those that all records agree on.
        optional_keys: additional key columns. Each record is matched on, and written with, the ones it contains.
        filters: conditions on key columns that a key must meet.
        value_filters: conditions on the new column that a value must meet.
        sort_column: the required key column that defines chunk boundaries; may be omitted if there is only one.
        force_index: fail unless an index starts with the key columns followed by the new column.
        quarantine_dir: a new folder for invalid key records. Without it they fail the run, except that records with
            a null key are skipped, since any step can produce them.
        whole_seconds: truncate fractional seconds in the output. Later steps reject such records as keys.
    """
    keys = KeyFolder.open(source.spark, input_dir, source.schema, held, optional_keys)
    step = _Step(
        source,
        keys,
        [new_column],
        filters,
        value_filters,
        sort_column,
        chunking,
        force_index,
    )
    return step.write(output_dir, pace, quarantine_dir, whole_seconds)


def run_fetch_rows(
    source: Source,
    input_dir: str,
    columns: Sequence[str],
    output_dir: str,
    *,
    held: Sequence[str] | None = None,
    filters: Filters = (),
    sort_column: str | None = None,
    chunking: Chunking = Chunking(),
    force_index: bool = True,
    quarantine_dir: str | None = None,
    pace: Pace = Pace(),
) -> Dump:
    """Like :func:`run_add_column`, but write one record with the additional ``columns`` per matching source row.

    Duplicate rows are preserved. The index check only requires an index that starts with the key columns.
    """
    validate_column_list(columns)
    keys = KeyFolder.open(source.spark, input_dir, source.schema, held)
    step = _Step(
        source,
        keys,
        columns,
        filters,
        (),
        sort_column,
        chunking,
        force_index,
        every_row=True,
    )
    return step.write(output_dir, pace, quarantine_dir)


def run_chain(
    source: Source,
    columns: Sequence[str],
    output_dir: str,
    *,
    filters: Filters = (),
    chunking: Chunking = Chunking(),
    force_index: bool = True,
    intervals: int = DEFAULT_INTERVALS,
    pin: str | None = None,
    pace: Pace = Pace(),
) -> Dump:
    """Dump the columns one step at a time, into ``step-1``, ``step-2`` and so on under ``output_dir``.

    Each step reads its keys from the previous step's output and is chunked by the first column. A filter applies from
    the step that adds its column onward, so no step writes records that the next would drop. Resuming keeps completed
    steps and chunks. ``pin`` names an increasing database column used as a high-water mark to exclude rows inserted
    after the first attempt began. Returns the output of the last step that was started.
    """
    validate_column_list(columns)
    filters = validate_filters(filters, select_fields(source.schema, columns))
    for position, column in enumerate(columns):
        _validate_step(source, columns[:position], [column], force_index)
    if pin and not (
        isinstance(source, DatabaseSource) and PositionCodec.of(source.schema, pin)
    ):
        raise DumpError(
            "only a database can be pinned; Parquet files do not change under a run"
        )
    root = Location(source.spark, output_dir)
    claim_output_folder(
        root,
        {
            **_describe_run(source.name, columns, filters),
            "chunking": vars(chunking),
            "pin": pin,
        },
        pace.resume,
    )
    source = source.pinned(pin, root / PIN_FILE) if pin else source
    prior_attempts = (
        get_completed_chunks(get_step_folder(root, number + 1)).values()
        for number in range(1, len(columns))
    )
    pace = replace(
        pace, attempt=max(chain.from_iterable(prior_attempts), default=0) + 1
    )
    get_distributions = cache(
        lambda: _measure_chain_distributions(source.rows, columns, filters)
    )

    def run_step(position: int, folder: Location) -> None:
        key_columns = columns[:position]
        column = columns[position]
        value_filters = _get_filters_for_columns([column], filters)
        if key_columns:
            keys = KeyFolder.open(
                source.spark,
                get_step_folder(root, position).path,
                source.schema,
                key_columns,
            )
            distribution_fn = (
                (lambda: get_distributions()[position - 1])
                if isinstance(source, TableSource)
                else None
            )
            step = _Step(
                source,
                keys,
                [column],
                _get_filters_for_columns(key_columns, filters),
                value_filters,
                key_columns[0],
                chunking,
                force_index,
            )
            replace(step, is_complete=True, spread=distribution_fn).write(
                folder.path, pace
            )
        else:
            archive_folder(folder)
            run_first_column(
                source,
                column,
                folder.path,
                filters=value_filters,
                force_index=force_index,
                intervals=intervals,
            )

    for position in range(len(columns)):
        dump = Dump(
            get_step_folder(root, position + 1),
            select_fields(source.schema, columns[: position + 1]),
        )
        if not is_finished(dump.folder):
            run_step(position, dump.folder)
        if not is_finished(dump.folder):
            break
    return dump


def get_step_folder(root: Location, step_number: int) -> Location:
    """Return the output folder of a chain step. Step numbers start at 1."""
    return root / f"step-{step_number}"


def run_dump(
    table: DataFrame,
    columns: Sequence[str],
    output_dir: str,
    *,
    filters: Filters = (),
    chunking: Chunking = Chunking(),
    whole_seconds: bool = False,
    pace: Pace = Pace(),
) -> Dump:
    """Write the final output of :func:`run_chain` in a single scan. Preferred for tables that Spark reads directly."""
    filters = validate_filters(filters, table.schema)
    tuples_df = dump_columns(table, columns, filters)
    folder = Location(table.sparkSession, output_dir)
    dump = Dump(
        folder,
        select_fields(table.schema, columns),
        is_distinct=not whole_seconds,
        whole_seconds=whole_seconds,
    )
    if not pace.resume:
        require_absent(folder)
    with scratch_scope(table.sparkSession):
        materialized_df = materialize(tuples_df)
        plan = ChunkPlan.of(materialized_df, columns[0], chunking)
        write_chunks(
            materialized_df.where,
            plan,
            dump,
            _describe_run(None, columns, filters),
            pace,
        )
    return dump


@dataclass(frozen=True)
class _Step:
    """A step that looks up a folder of keys in the source; see :func:`run_add_column` and :class:`LookupRequest`."""

    source: Source
    keys: KeyFolder
    new_columns: Sequence[str]
    filters: Filters
    value_filters: Filters
    sort_column: str | None
    chunking: Chunking
    force_index: bool
    every_row: bool = False
    is_complete: bool = False
    spread: Callable[[], KeyDistribution] | None = None

    def write(
        self,
        output_dir: str,
        pace: Pace,
        quarantine_dir: str | None = None,
        whole_seconds: bool = False,
    ) -> Dump:
        source, keys = self.source, self.keys
        require_new_columns(keys.columns, self.new_columns)
        _validate_step(
            source,
            keys.required,
            self.new_columns,
            self.force_index and not keys.optional,
            self.every_row,
        )
        filters = validate_filters(
            self.filters, select_fields(source.schema, keys.columns)
        )
        value_filters = validate_filters(
            self.value_filters, select_fields(source.schema, self.new_columns)
        )
        sort_column = _resolve_sort_column(keys.required, self.sort_column)
        if not pace.resume:
            for path in filter(None, [output_dir, quarantine_dir]):
                require_absent(Location(source.spark, path))

        with scratch_scope(source.spark):
            valid_keys_df = apply_filters(
                keys.rows(quarantine_dir).where(all_not_null(keys.required)), filters
            )
            key_lists = KeyList.by_shape(valid_keys_df, keys.optional, keys.is_distinct)
            for key_list in key_lists:
                _validate_step(
                    source,
                    key_list.columns,
                    self.new_columns,
                    self.force_index,
                    self.every_row,
                )
            plan = ChunkPlan.of_keys(key_lists, sort_column, self.chunking)

            def get_records_in_range(in_range: Column) -> DataFrame:
                dfs = (
                    self._lines(key_list, [*filters, *value_filters], plan, in_range)
                    for key_list in key_lists
                )
                return reduce(
                    lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
                )

            key_columns = [
                name
                for name in keys.columns
                if any(name in key_list.columns for key_list in key_lists)
            ]
            may_have_duplicates = (
                self.every_row
                or whole_seconds
                or any(key_list.most_listed > 1 for key_list in key_lists)
            )
            schema = select_fields(source.schema, [*key_columns, *self.new_columns])
            optional_keys = key_columns[len(keys.required) :]
            dump = Dump(
                Location(source.spark, output_dir),
                schema,
                not may_have_duplicates,
                whole_seconds,
                optional_keys,
            )
            checksum = reduce(xor, (key_list.checksum for key_list in key_lists))
            description = {
                **_describe_run(source.name, schema.names, value_filters),
                "keys": checksum,
            }
            pace = replace(
                pace, chunks_per_pass=pace.chunks_per_pass or source.chunks_per_pass
            )
            write_chunks(
                get_records_in_range,
                plan,
                dump,
                {**description, "every_row": self.every_row},
                pace,
            )
        return dump

    def _lines(
        self,
        key_list: KeyList,
        filters: Sequence[Filter],
        plan: ChunkPlan,
        in_range: Column,
    ) -> DataFrame:
        keys_in_range = key_list.where(in_range)
        filters = _get_filters_for_columns(
            [*key_list.columns, *self.new_columns], filters
        )
        source_df = self.source.rows_for(
            LookupRequest(
                keys_in_range,
                self.new_columns,
                filters,
                plan,
                self.is_complete,
                self.every_row,
            )
        )
        return keys_in_range.widened(
            source_df.where(in_range), self.new_columns, self.every_row, self.spread
        )


def _validate_step(
    source: Source,
    held: Sequence[str],
    new_columns: Sequence[str],
    force_index: bool,
    every_row: bool = False,
) -> None:
    require_new_columns(held, new_columns)
    select_fields(source.schema, new_columns)
    source.check_held(held)
    if force_index and every_row:
        require_index_prefix(source.indexes, held)
    elif force_index:
        require_index(source.indexes, held, *new_columns)


def _measure_chain_distributions(
    table: DataFrame, columns: Sequence[str], filters: Sequence[Filter]
) -> list[KeyDistribution]:
    """Measure the join key distribution of every step after the first in a single scan."""
    joins = []
    for n_key_columns in range(1, len(columns)):
        key_columns = columns[:n_key_columns]
        output_columns = columns[: n_key_columns + 1]
        joins.append(
            (
                key_columns,
                output_columns,
                all_not_null(key_columns)
                & build_filter_condition(
                    _get_filters_for_columns(output_columns, filters), table.schema
                ),
            )
        )
    return measure_key_distributions(table, joins)


def _get_filters_for_columns(
    columns: Sequence[str], filters: Sequence[Filter]
) -> list[Filter]:
    return [predicate for predicate in filters if predicate.column in columns]


def _resolve_sort_column(held: Sequence[str], sort_column: str | None) -> str:
    if sort_column is None and len(held) == 1:
        return held[0]
    if sort_column not in held:
        raise InvalidColumnError(
            f"name one of the held columns {list(held)} as the sort column"
        )
    return sort_column


def _describe_run(
    table_name: str | None, columns: Sequence[str], filters: Filters
) -> dict[str, object]:
    return {
        "table": table_name,
        "columns": list(columns),
        "filters": sorted(map(str, filters)),
    }
