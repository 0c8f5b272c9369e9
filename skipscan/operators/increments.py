"""Incremental dumps from event-time high-water marks, and metrics for the late-arriving data they would miss."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, datediff

from skipscan.functions.columns import all_not_null, col, cols, select_columns
from skipscan.functions.times import truncate_to_second
from skipscan.operators.joins import distinct_join
from skipscan.sources.scratch import materialize


def get_high_water_marks(
    previous_dump: DataFrame, keys: Sequence[str], time_column: str
) -> DataFrame:
    """Return the latest dumped timestamp for each key as ``mark_at``."""
    return previous_dump.groupBy(cols(keys)).agg(
        F.max(col(time_column)).alias("mark_at")
    )


def dump_after_high_water_marks(
    source: DataFrame,
    high_water_marks: DataFrame,
    keys: Sequence[str],
    time_column: str,
    whole_seconds: bool = False,
) -> DataFrame:
    """Return the distinct key and timestamp tuples after their key's ``mark_at``, or whose key has no high-water mark.

    Set ``whole_seconds`` if the marks come from lines without fractional seconds. Timestamps in the same second as
    the mark are then treated as already dumped.
    """
    tuples = select_columns(source, [*keys, time_column]).where(
        all_not_null([*keys, time_column])
    )
    event_time = (
        truncate_to_second(col(time_column)) if whole_seconds else col(time_column)
    )
    joined = distinct_join(
        tuples,
        materialize(select_columns(high_water_marks, [*keys, "mark_at"]).distinct()),
        keys,
        "left",
    )
    return joined.where(F.col("mark_at").isNull() | (event_time > F.col("mark_at")))


def count_late_arrivals(
    source: DataFrame,
    keys: Sequence[str],
    event_time: str,
    arrival_time: str,
    look_back_days: int,
) -> DataFrame:
    """Count, per ``event_day``, the tuples that first arrived after that day and those beyond the look-back window."""
    dedup_columns = [*keys, event_time]
    event_day = col(event_time).cast("date")
    lag_days = datediff(F.col("_first_arrival").cast("date"), event_day)
    return (
        source.where(all_not_null(dedup_columns))
        .groupBy(cols(dedup_columns))
        .agg(F.min(col(arrival_time)).alias("_first_arrival"))
        .groupBy(event_day.alias("event_day"))
        .agg(
            count("*").alias("n_tuples"),
            count_if(lag_days > 0).alias("n_missed"),
            count_if(lag_days > look_back_days).alias("n_missed_after_look_back"),
            F.max(lag_days).alias("max_lag_days"),
        )
    )
