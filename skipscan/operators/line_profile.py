"""Profile raw JSON Lines files using every line rather than just the first.

The input has one row per physical line: ``line_id``, ``folder``, ``file_name`` and ``line``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, col, count, min_by, size, when

from skipscan.functions.json_decode import (
    explode_members,
    text_value,
    value_kind,
    with_member_names,
)
from skipscan.functions.times import parse_timestamp
from skipscan.operators.joins import lookup_join
from skipscan.sources.scratch import materialize


def detect_times(lines_df: DataFrame) -> DataFrame:
    """Return every top-level string value, with its parsed UTC ``time_value`` if it is a full ISO date or timestamp."""
    may_contain_string = col("line").rlike(r':\s*+"')
    return (
        explode_members(lines_df.where(may_contain_string))
        .select(
            "line_id",
            col("name").alias("member_name"),
            text_value(col("raw")).alias("text_value"),
        )
        .where(col("text_value").isNotNull())
        .withColumn("time_value", parse_timestamp(col("text_value")))
    )


def profile_member_types(lines_df: DataFrame) -> DataFrame:
    """Return the occurrence count and first line ID for each folder, JSON member and value type."""
    return (
        explode_members(lines_df)
        .groupBy(
            "folder",
            col("name").alias("member_name"),
            value_kind(col("raw")).alias("value_kind"),
        )
        .agg(count("*").alias("n_lines"), F.min("line_id").alias("first_line_id"))
    )


def detect_schema_drift(lines_df: DataFrame) -> DataFrame:
    """Per file, count malformed lines and lines with missing or extra columns relative to the folder's first record."""
    schemas_df = materialize(
        with_member_names(lines_df)
        .groupBy("folder", "file_name", "names")
        .agg(count("*").alias("n_lines"), F.min("line_id").alias("first_line_id"))
    )
    valid_df = schemas_df.where(col("names").isNotNull())
    expected_df = valid_df.groupBy("folder").agg(
        min_by("names", "first_line_id").alias("expected")
    )

    def count_lines_where(condition: Column) -> Column:
        return F.sum(when(condition, col("n_lines")).otherwise(0))

    return (
        lookup_join(schemas_df, expected_df, ["folder"], "left")
        .groupBy("folder", "file_name")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            count_lines_where(col("names").isNull()).alias("n_unreadable"),
            count_lines_where(size(array_except("expected", "names")) > 0).alias(
                "n_lacking"
            ),
            count_lines_where(size(array_except("names", "expected")) > 0).alias(
                "n_surplus"
            ),
        )
    )
