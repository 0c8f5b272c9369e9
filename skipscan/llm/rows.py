"""Column expressions for document DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from skipscan.functions.columns import cols


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def text_bytes(column: str = "text") -> Column:
    """Cast the text to binary, treating null as empty. Unlike a string, binary can carry invalid UTF-8 to Python."""
    return text_or_empty(column).cast("binary")


def document_key() -> Column:
    """Build a join key that distinguishes documents even with null or duplicate ids. It sorts by id, nulls last."""
    doc_id = col("doc_id")
    return struct(
        doc_id.isNull().alias("lacks_id"),
        doc_id.alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def pack_row(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions with temporary columns. Unpack with ``row.*``."""
    return docs.select(struct(*cols(docs.columns)).alias("row"), *extra_columns)
