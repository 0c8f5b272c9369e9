"""Queries that incrementally update dumps and stored tables between full runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skipscan.functions.columns import all_not_null, select_fields
from skipscan.functions.filters import apply_filters
from skipscan.jobs.change_log import RefCountedDump
from skipscan.jobs.incremental import merge_new_tuples, upsert_latest
from skipscan.operators import increments
from skipscan.operators.compare import decode_valid_tuples
from skipscan.queries.inputs import ARCHIVE_FORMAT, new_scratch_path
from skipscan.queries.shared_sql import TYPED_ARCHIVE_LINES_SQL
from skipscan.queries.tables import (
    MEASUREMENT_KEY_COLUMNS,
    CHANNEL_KEY_COLUMNS,
    read_table,
)
from skipscan.sources.stored import KeyedTable, StoredTable


def incremental_dump_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge three overlapping loads into a stored dump, replaying the last, and record which load added each tuple."""
    readings_df = read_table(spark, data_dir, "readings").where(
        all_not_null(CHANNEL_KEY_COLUMNS)
    )
    filters_by_load = {
        1: ["received_at < 2024-07-01"],
        2: ["received_at >= 2024-06-24", "received_at < 2024-10-01"],
        3: ["received_at >= 2024-09-24"],
    }
    schema = select_fields(readings_df.schema, MEASUREMENT_KEY_COLUMNS).add(
        "load_no", "integer"
    )
    table = StoredTable(
        spark, new_scratch_path(spark, "moments"), schema, time_column="measured_at"
    )
    for load_no in (1, 2, 3, 3):
        batch_df = apply_filters(readings_df, filters_by_load[load_no]).select(
            MEASUREMENT_KEY_COLUMNS
        )
        merge_new_tuples(table, batch_df, {"load_no": load_no})
    return table.read()


INCREMENTAL_DUMP_MERGE_SQL = """
    SELECT device_id, channel, measured_at,
           min(CASE WHEN received_at < '2024-07-01' THEN 1 WHEN received_at < '2024-10-01' THEN 2 ELSE 3 END) AS load_no
    FROM readings WHERE device_id IS NOT NULL AND channel IS NOT NULL GROUP BY ALL
"""


def upsert_latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert three batches into a stored table and replay the second, keeping the latest value per measurement."""
    readings_df = read_table(spark, data_dir, "readings").where(
        all_not_null(MEASUREMENT_KEY_COLUMNS)
    )
    early_filters = ["received_at < 2024-05-01"]
    middle_filters = ["received_at >= 2024-05-01", "received_at < 2024-09-01"]
    late_filters = ["received_at >= 2024-09-01"]
    schema = select_fields(
        readings_df.schema,
        [*MEASUREMENT_KEY_COLUMNS, "reading_id", "reading_value", "received_at"],
    )
    table = KeyedTable(
        spark,
        new_scratch_path(spark, "latest"),
        schema,
        MEASUREMENT_KEY_COLUMNS,
        time_column="measured_at",
    )
    for batch_filters in (early_filters, middle_filters, late_filters, middle_filters):
        upsert_latest(
            table,
            apply_filters(readings_df, batch_filters),
            ["received_at", "reading_id"],
        )
    return table.read()


UPSERT_LATEST_VALUES_SQL = """
    SELECT device_id, channel, measured_at, reading_id, reading_value, received_at FROM readings
    WHERE device_id IS NOT NULL AND channel IS NOT NULL AND measured_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY device_id, channel, measured_at
                               ORDER BY received_at DESC, reading_id DESC) = 1
"""


def apply_change_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist a dump of the readings, then apply change log inserts and deletes in three batches, replaying the last."""
    readings_df = read_table(spark, data_dir, "readings")
    changes_df = read_table(spark, data_dir, "reading_changes")
    order_schema = select_fields(changes_df.schema, ["changed_at", "change_id"])
    dump = RefCountedDump(
        new_scratch_path(spark, "moments"),
        readings_df,
        "reading_id",
        MEASUREMENT_KEY_COLUMNS,
        order_schema,
    )
    dump.start()
    early_filters = ["changed_at < 2025-01-16"]
    middle_filters = ["changed_at >= 2025-01-16", "changed_at < 2025-01-18"]
    late_filters = ["changed_at >= 2025-01-18"]
    for batch_filters in (early_filters, middle_filters, late_filters, late_filters):
        dump.apply(apply_filters(changes_df, batch_filters))
    return dump.read()


APPLY_CHANGE_LOG_JOB_SQL = """
    WITH writes AS (
        SELECT reading_id, device_id, channel, measured_at, action,
               row_number() OVER (ORDER BY changed_at, change_id) AS place
        FROM reading_changes
        UNION ALL SELECT reading_id, device_id, channel, measured_at, 'insert', 0 FROM readings),
    undeleted AS (
        FROM writes QUALIFY place > coalesce(max(place) FILTER (action = 'delete') OVER (PARTITION BY reading_id), -1)),
    live AS (FROM undeleted WHERE action = 'insert' QUALIFY place = min(place) OVER (PARTITION BY reading_id))
    SELECT device_id, channel, measured_at, count(*) AS n_rows FROM live
    WHERE device_id IS NOT NULL AND channel IS NOT NULL GROUP BY ALL
"""


def dump_since_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measurement timestamps after each key's high-water mark in the archived dumps."""
    archived_df = decode_valid_tuples(
        read_table(spark, data_dir, "archive_lines"), ARCHIVE_FORMAT
    )
    high_water_marks_df = increments.get_high_water_marks(
        archived_df, CHANNEL_KEY_COLUMNS, "measured_at"
    )
    readings_df = read_table(spark, data_dir, "readings")
    return increments.dump_after_high_water_marks(
        readings_df,
        high_water_marks_df,
        CHANNEL_KEY_COLUMNS,
        "measured_at",
        whole_seconds=True,
    )


DUMP_SINCE_MARKS_SQL = f"""
    WITH marks AS (SELECT device_id, channel, max(measured_at) AS mark_at
                   FROM ({TYPED_ARCHIVE_LINES_SQL}) WHERE is_sound GROUP BY ALL)
    SELECT DISTINCT r.device_id, r.channel, measured_at, mark_at
    FROM readings AS r LEFT JOIN marks USING (device_id, channel)
    WHERE r.device_id IS NOT NULL AND r.channel IS NOT NULL AND measured_at IS NOT NULL
      AND (mark_at IS NULL OR date_trunc('second', measured_at) > mark_at)
"""


def late_rows_missed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late arrivals a nightly dump would miss per measurement day, with and without a 7-day lookback."""
    readings_df = read_table(spark, data_dir, "readings")
    late_counts_df = increments.count_late_arrivals(
        readings_df, CHANNEL_KEY_COLUMNS, "measured_at", "received_at", look_back_days=7
    )
    return late_counts_df.withColumnsRenamed(
        {"event_day": "measured_on", "n_missed_after_look_back": "n_missed_after_week"}
    )


LATE_ROWS_MISSED_SQL = """
    SELECT measured_on, count(*) AS n_tuples, count(*) FILTER (lag >= 1) AS n_missed,
           count(*) FILTER (lag > 7) AS n_missed_after_week, max(lag)::INT AS max_lag_days
    FROM (SELECT measured_at::DATE AS measured_on, min(received_at)::DATE - measured_on AS lag FROM readings
          WHERE device_id IS NOT NULL AND channel IS NOT NULL AND measured_at IS NOT NULL
          GROUP BY device_id, channel, measured_at)
    GROUP BY measured_on
"""
