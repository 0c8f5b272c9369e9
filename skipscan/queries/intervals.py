"""Queries that partition a key range into intervals for a parallel scan."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from skipscan.plans import balancing, estimates, gaps, halving, intervals
from skipscan.queries.tables import read_table


def _split_sql(table: str, key_expr: str, target_intervals: int) -> str:
    """Build the CTEs ``split`` (lo, hi, step) and ``intervals`` (start, key count and row counts per interval)."""
    return f"""
    WITH loads AS (SELECT ({key_expr})::HUGEINT AS key, count(*) AS n FROM {table} WHERE {key_expr} IS NOT NULL GROUP BY 1),
    split AS (SELECT min(key) AS lo, max(key) AS hi, greatest(1, (hi - lo + {target_intervals - 1}) // {target_intervals}) AS step
              FROM loads),
    intervals AS (
        SELECT interval_id, lo + interval_id * step AS start, step, hi, count(n) AS n_keys,
               coalesce(sum(n), 0)::BIGINT AS n_rows, coalesce(max(n), 0) AS max_key_rows
        FROM (SELECT *, unnest(range(((hi - lo) // step + 1)::BIGINT)) AS interval_id FROM split)
        LEFT JOIN (SELECT ((key - lo) // step)::BIGINT AS interval_id, n FROM loads, split) USING (interval_id)
        GROUP BY ALL)"""


def column_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate split column's range, with the step and interval count for the default target."""
    columns_by_table = {
        "readings": ["reading_id", "device_id", "channel"],
        "devices": ["account_id"],
        "alarms": ["fingerprint"],
    }
    ranges_by_table = {
        name: intervals.column_ranges(
            read_table(spark, data_dir, name), columns_by_table[name]
        )
        for name in columns_by_table
    }
    return reduce(
        DataFrame.union,
        (
            df.select(lit(name).alias("table_name"), "*")
            for name, df in ranges_by_table.items()
        ),
    )


COLUMN_RANGES_SQL = """
    WITH extremes (table_name, column_name, min_value, max_value) AS (
        SELECT 'readings', 'reading_id', min(reading_id), max(reading_id) FROM readings
        UNION ALL SELECT 'readings', 'device_id', min(device_id), max(device_id) FROM readings
        UNION ALL SELECT 'readings', 'channel', min(channel), max(channel) FROM readings
        UNION ALL SELECT 'devices', 'account_id', min(account_id), max(account_id) FROM devices
        UNION ALL SELECT 'alarms', 'fingerprint', min(fingerprint), max(fingerprint) FROM alarms)
    SELECT *, CASE WHEN min_value = max_value THEN 1
                   ELSE ((max_value::HUGEINT - min_value + 999999) // 1000000)::BIGINT END AS step,
           coalesce((max_value::HUGEINT - min_value) // step + 1, 0)::BIGINT AS n_intervals
    FROM extremes
"""


def range_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the reading ID range into about 1,000 equal-width, half-open intervals."""
    interval_spec = intervals.IntervalSpec.of(
        read_table(spark, data_dir, "readings"), "reading_id", 1_000
    )
    return interval_spec.intervals(spark).select(
        "interval_id", "range_start", "range_end"
    )


RANGE_INTERVALS_SQL = f"""{_split_sql("readings", "reading_id", 1_000)}
    SELECT interval_id, start::BIGINT AS range_start, (start + step)::DECIMAL(20, 0) AS range_end
    FROM intervals
"""


def interval_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile key and row skew across 100 equal-width intervals of meter IDs."""
    stats_df = intervals.compute_interval_stats(
        read_table(spark, data_dir, "readings"), "device_id", 100
    )
    return stats_df.select(
        "interval_id", "range_start", "n_keys", "n_rows", "max_key_rows"
    )


INTERVAL_PROFILE_SQL = f"""{_split_sql("readings", "device_id", 100)}
    SELECT interval_id, start::BIGINT AS range_start, n_keys, n_rows, max_key_rows FROM intervals
"""


def hash_key_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scan intervals with key and row counts for the alarm fingerprint, which spans the full 64-bit range."""
    stats_df = intervals.compute_interval_stats(
        read_table(spark, data_dir, "alarms"), "fingerprint", 250
    )
    return stats_df.select(
        "interval_id", "range_start", "range_last", "n_keys", "n_rows"
    )


HASH_KEY_INTERVALS_SQL = f"""{_split_sql("alarms", "fingerprint", 250)}
    SELECT interval_id, start::BIGINT AS range_start, least(start + step - 1, hi)::BIGINT AS range_last, n_keys, n_rows
    FROM intervals
"""


def time_key_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scan intervals with key and row counts for the alarm timestamp ``raised_at``."""
    stats_df = intervals.compute_interval_stats(
        read_table(spark, data_dir, "alarms"), "raised_at", 500
    )
    return stats_df.select(
        "interval_id", "range_start", "range_end", "n_keys", "n_rows"
    )


TIME_KEY_INTERVALS_SQL = f"""{_split_sql("alarms", "epoch_us(raised_at)", 500)}
    SELECT interval_id, make_timestamp(start::BIGINT) AS range_start,
           make_timestamp((start + step)::BIGINT) AS range_end, n_keys, n_rows
    FROM intervals
"""


def intervals_for_time_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the reading ID intervals that must be scanned to find measurements from May 2024."""
    readings_df = read_table(spark, data_dir, "readings")
    return intervals.intervals_to_scan(
        readings_df,
        "reading_id",
        1_000,
        "measured_at",
        start=datetime(2024, 5, 1),
        end=datetime(2024, 6, 1),
    )


INTERVALS_FOR_TIME_FILTER_SQL = f"""{_split_sql("readings", "reading_id", 1_000)}
    SELECT ((reading_id - lo) // step)::BIGINT AS interval_id, count(*) AS n_rows,
           min(measured_at) AS min_time, max(measured_at) AS max_time,
           coalesce(max_time >= '2024-05-01' AND min_time < '2024-06-01', false) AS must_scan,
           count(*) FILTER (measured_at >= '2024-05-01' AND measured_at < '2024-06-01') AS n_passing
    FROM readings, split GROUP BY 1
"""


def balanced_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split meter IDs into at most 64 ranges with roughly equal reading counts."""
    return balancing.balanced_intervals(
        read_table(spark, data_dir, "readings"), "device_id", 64
    )


BALANCED_INTERVALS_SQL = """
    SELECT interval_id, min(device_id) AS first_key, max(device_id) AS last_key, count(*) AS n_keys,
           sum(n)::BIGINT AS n_rows
    FROM (SELECT *, (64 * (sum(n) OVER (ORDER BY device_id) - n) // sum(n) OVER ())::BIGINT AS interval_id
          FROM (SELECT device_id, count(*) AS n FROM readings WHERE device_id IS NOT NULL GROUP BY 1))
    GROUP BY interval_id
"""


def split_heavy_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bisect meter ID ranges until each contains a single meter or at most 1/200 of the readings."""
    return halving.split_heavy_ranges(
        read_table(spark, data_dir, "readings"), "device_id", 200
    )


SPLIT_HEAVY_INTERVALS_SQL = """
    WITH RECURSIVE loads AS (SELECT device_id, count(*) AS n FROM readings WHERE device_id IS NOT NULL GROUP BY 1),
    budget AS (SELECT (sum(n) + 199) // 200 AS most FROM loads),
    ranges AS (
        SELECT min(device_id)::HUGEINT AS a, max(device_id)::HUGEINT AS b, 0 AS depth,
               count(*) AS n_keys, sum(n) AS n_rows
        FROM loads HAVING count(*) > 0
        UNION ALL
        SELECT CASE WHEN device_id <= a + (b - a) // 2 THEN a ELSE a + (b - a) // 2 + 1 END,
               CASE WHEN device_id <= a + (b - a) // 2 THEN a + (b - a) // 2 ELSE b END, depth + 1, count(*), sum(n)
        FROM ranges JOIN loads ON device_id BETWEEN a AND b, budget
        WHERE n_rows > most AND n_keys > 1 GROUP BY 1, 2, 3)
    SELECT a::BIGINT AS range_first, b::BIGINT AS range_last, depth, n_keys, n_rows::BIGINT AS n_rows
    FROM ranges, budget WHERE n_rows <= most OR n_keys = 1
"""


def widest_key_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 widest gaps in the reading IDs, which a range scan can skip."""
    return gaps.find_widest_gaps(
        read_table(spark, data_dir, "readings"), "reading_id", 100
    )


WIDEST_KEY_GAPS_SQL = """
    SELECT (row_number() OVER (ORDER BY n_missing DESC, after_key))::INT AS gap_rank, *
    FROM (SELECT reading_id AS after_key, lead(reading_id) OVER (ORDER BY reading_id) AS before_key,
                 (before_key::HUGEINT - after_key - 1)::DECIMAL(20, 0) AS n_missing
          FROM readings)
    WHERE n_missing > 0 QUALIFY gap_rank <= 100
"""


def approx_split_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 99 ``measured_at`` percentiles that split the readings into 100 ranges of roughly equal size."""
    return estimates.estimate_split_points(
        read_table(spark, data_dir, "readings"), "measured_at", 100
    )
