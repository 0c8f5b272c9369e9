"""Dump jobs that select their columns from index metadata."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count_if, inline, lit, struct, zeroifnull

from skipscan.functions.columns import col, select_fields
from skipscan.jobs.source import TableSource
from skipscan.operators.distinct import dump_values, first_column
from skipscan.plans.indexes import Index
from skipscan.sources.files import Location, encode_folder_name, require_absent
from skipscan.sources.jsonl import Dump, read_lines, write_dumps_concurrently
from skipscan.sources.small_tables import create_small_df


def dump_leading_columns(sources: Sequence[TableSource], output_dir: str) -> DataFrame:
    """Dump each leading index column's distinct values to ``<table>.<column>``, ready for more columns to be added.

    Returns one row per column with the number of lines written (``n_values``) and null rows skipped (``n_null_rows``).
    """
    root = Location(sources[0].spark, output_dir)
    require_absent(root)
    values_by_folder = {}
    reports = [
        create_small_df(
            root.spark,
            [],
            "chunk_dir string, table_name string, column_name string, n_null_rows long",
        )
    ]
    for source in sources:
        column_stats = []
        for name in sorted(
            {index.positions.get(1) for index in source.indexes}
            & set(source.schema.names)
        ):
            subfolder = f"{encode_folder_name(source.name, root)}.{encode_folder_name(name, root)}"
            values_by_folder[subfolder] = first_column(source.rows, name)
            column_stats.append(
                struct(
                    *map(lit, (subfolder, source.name, name)),
                    count_if(col(name).isNull()),
                )
            )
        if column_stats:
            reports.append(
                source.rows.agg(array(*column_stats).alias("entries")).select(
                    inline("entries")
                )
            )
    write_dumps_concurrently(values_by_folder, root)

    line_counts_df = read_lines(root.spark, root.path).groupBy("chunk_dir").count()
    report_df = reduce(DataFrame.union, reports).join(
        line_counts_df, "chunk_dir", "left"
    )
    return report_df.select(
        "table_name",
        "column_name",
        zeroifnull("count").alias("n_values"),
        "n_null_rows",
    )


def dump_indexes(
    source: TableSource, output_dir: str, columns: Sequence[str] | None = None
) -> Dump:
    """Dump the tuples of each index that uses only the given columns to a subfolder named after the index.

    All steps of an index traversal run as a single aggregation, so no intermediate output is written.
    """
    schema = select_fields(source.schema, columns or source.schema.names)
    eligible_indexes = (
        index for index in source.indexes if set(index.columns) <= set(schema.names)
    )
    root = Location(source.spark, output_dir)
    require_absent(root)
    write_dumps_concurrently(
        {
            encode_folder_name(index.name, root): _get_index_tuples(source.rows, index)
            for index in eligible_indexes
        },
        root,
    )
    return Dump(root, schema)


def _get_index_tuples(df: DataFrame, index: Index) -> DataFrame:
    """Return the tuples for the last step of the index traversal. Duplicate index columns are included once."""
    prefix_columns = list(dict.fromkeys(index.columns[:-1] or index.columns))
    return dump_values(
        df,
        prefix_columns,
        [name for name in index.columns[-1:] if name not in prefix_columns],
    )
