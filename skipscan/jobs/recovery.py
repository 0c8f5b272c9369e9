"""Add a column to a dump whose timestamps were truncated to whole seconds and no longer match the source rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from skipscan.errors import InvalidColumnError
from skipscan.functions.columns import (
    col,
    select_columns,
    select_fields,
    make_unique_column_name,
)
from skipscan.functions.times import (
    WHOLE_SECONDS_PATTERN,
    from_utc_ntz,
    truncate_to_second,
    to_utc_ntz,
)
from skipscan.functions.types import TIMESTAMP_TYPES
from skipscan.jobs.chunked import write_chunks
from skipscan.operators.chunks import Chunking, ChunkPlan
from skipscan.operators.key_list import KeyList, require_new_columns
from skipscan.sources.files import Location, require_absent
from skipscan.sources.jsonl import Dump, read_lines, write_jsonl
from skipscan.sources.key_files import build_key_format, get_valid_records
from skipscan.sources.scratch import materialize, scratch_scope


def add_column_to_truncated_keys(
    table: DataFrame,
    input_dir: str,
    held: Sequence[str],
    new_column: str,
    output_dir: str,
    *,
    quarantine_dir: str,
    unmatched_dir: str,
    chunking: Chunking = Chunking(),
) -> Dump:
    """Join truncated keys to the table at second precision, adding a column and restoring the exact timestamps.

    Keys are deduplicated because truncation creates duplicates. Chunks are split on the first ``held`` column, which
    must not be a timestamp. Invalid lines and null keys go to ``quarantine_dir``, unmatched keys to ``unmatched_dir``.
    """
    spark = table.sparkSession
    schema = select_fields(table.schema, [*held, new_column])
    require_new_columns(held, [new_column])
    timestamp_columns = {
        name: schema[name].dataType
        for name in held
        if isinstance(schema[name].dataType, TIMESTAMP_TYPES)
    }
    if not timestamp_columns or held[0] in timestamp_columns:
        raise InvalidColumnError(
            f"the held columns {list(held)} must include a time, but not as their first"
        )
    for path in (output_dir, quarantine_dir, unmatched_dir):
        require_absent(Location(spark, path))

    exact_aliases = {
        name: make_unique_column_name(table, f"_exact_{name}")
        for name in timestamp_columns
    }
    truncated_columns = {
        name: from_utc_ntz(
            truncate_to_second(to_utc_ntz(col(name), data_type)), data_type
        )
        for name, data_type in timestamp_columns.items()
    }
    truncated_df = table.withColumns(
        {exact_aliases[name]: col(name) for name in timestamp_columns}
    ).withColumns(truncated_columns)
    line_format = replace(
        build_key_format(schema, held), time_spelling=WHOLE_SECONDS_PATTERN
    )
    dump = Dump(Location(spark, output_dir), schema, is_distinct=True)
    with scratch_scope(spark):
        valid_df = get_valid_records(
            read_lines(spark, input_dir), line_format, quarantine_dir
        ).select("record.*")
        keys = KeyList.of(valid_df.distinct(), is_distinct=True)
        matched_df = materialize(
            keys.widened(truncated_df, [*exact_aliases.values(), new_column])
        )
        matched_keys_df = select_columns(matched_df, held).distinct().hint("merge")
        write_jsonl(
            select_columns(keys.rows, held).join(
                matched_keys_df, list(held), "left_anti"
            ),
            unmatched_dir,
            whole_seconds=True,
        )
        tuples_df = select_columns(
            matched_df.withColumns(
                {name: col(exact_aliases[name]) for name in timestamp_columns}
            ),
            schema.names,
        )
        write_chunks(
            tuples_df.where,
            ChunkPlan.of_keys([keys], held[0], chunking),
            dump,
            {"widened": input_dir},
        )
    return dump
