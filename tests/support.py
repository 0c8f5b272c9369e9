"""Helpers for building small tables and for comparing results with plain Python values and with SQL."""

import io
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema


def write_parquet(path, rows, schema):
    """Write tuples to one Parquet file; ``schema`` is a Spark DDL string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row, strict=True)) for row in rows],
            arrow_schema,
        ),
        path,
    )


def write_lines(path, *lines):
    """Write a text file and return its parent folder."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path.parent)


def read_part_lines(folder):
    """Return the sorted lines of the part files in a folder, ignoring subfolders."""
    return sorted(
        line
        for file in Path(folder).glob("part-*")
        for line in file.read_text().splitlines()
    )


def read_chunk_lines(folder):
    """Return the sorted lines of each non-hidden subfolder, keyed by subfolder name."""
    return {
        chunk.name: read_part_lines(chunk)
        for chunk in sorted(Path(folder).glob("[!_.]*/"))
    }


def snapshot_files(folder):
    """Map every file under a folder to its bytes, so tests can assert that nothing changed."""
    return {
        file: file.read_bytes() for file in Path(folder).rglob("*") if file.is_file()
    }


def to_multiset(rows):
    """Convert a DataFrame or an iterable of tuples to a multiset in which NaN equals NaN."""
    if hasattr(rows, "toArrow"):
        rows = zip(*(column.to_pylist() for column in rows.toArrow().columns))
    return Counter(_to_hashable(row) for row in rows)


def _to_hashable(value):
    if isinstance(value, dict):
        return _to_hashable(list(value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_to_hashable, value))
    return "NaN" if value != value else value


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@contextmanager
def tables_in(data_dir):
    """Yield a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        yield connection


def run_sql(data_dir, sql):
    with tables_in(data_dir) as connection:
        return connection.execute(sql).fetchall()


def assert_matches_sql(result_df, data_dir, sql):
    """Assert that the DataFrame and the SQL result have the same columns and rows (duplicates included), in any order."""
    with tables_in(data_dir) as connection:
        expected = connection.sql(sql)
        assert sorted(expected.columns) == sorted(result_df.columns)
        actual_rows = to_multiset(result_df)
        expected_rows = to_multiset(expected.select(*result_df.columns).fetchall())
    assert (
        actual_rows == expected_rows
    ), f"surplus {list(actual_rows - expected_rows)[:5]!s:.1000}, missing {list(expected_rows - actual_rows)[:5]!s:.1000}"


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
