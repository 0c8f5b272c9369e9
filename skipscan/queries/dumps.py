"""Table-to-table dump and key lookup queries that need no intermediate dump folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from skipscan.operators import distinct, lookups
from skipscan.operators.prefilter import KeyBloomFilter
from skipscan.queries.inputs import new_scratch_path
from skipscan.queries.tables import CHANNEL_KEY_COLUMNS, SERIES_COLUMNS, read_table


def dump_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct billing tuples for Q2 2024 in a single step."""
    return distinct.dump_columns(
        read_table(spark, data_dir, "readings"),
        ["device_id", "billed_on", "is_estimated", "charge"],
        ["billed_on >= 2024-04-01", "billed_on < 2024-07-01"],
    )


DUMP_COLUMNS_SQL = """
    SELECT DISTINCT device_id, billed_on, is_estimated, charge FROM readings
    WHERE device_id IS NOT NULL AND is_estimated IS NOT NULL AND billed_on >= '2024-04-01' AND billed_on < '2024-07-01'
"""


def first_column_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct timestamps at which alarms were raised."""
    return distinct.first_column(read_table(spark, data_dir, "alarms"), "raised_at")


FIRST_COLUMN_TIMESTAMP_SQL = (
    "SELECT DISTINCT raised_at FROM alarms WHERE raised_at IS NOT NULL"
)


def add_column_key_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each requested key to its distinct quality values, preserving duplicate keys."""
    keys_df = read_table(spark, data_dir, "wanted_keys").select(CHANNEL_KEY_COLUMNS)
    return distinct.add_column(
        keys_df, read_table(spark, data_dir, "readings"), "quality"
    )


ADD_COLUMN_KEY_TABLE_SQL = """
    SELECT device_id, channel, quality
    FROM wanted_keys JOIN (SELECT DISTINCT device_id, channel, quality FROM readings) USING (device_id, channel)
"""


def add_column_from_other_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select older, high-power meters from ``devices``, then add alarm code and severity from ``alarms``."""
    devices_df = read_table(spark, data_dir, "devices")
    keys_df = distinct.dump_columns(
        devices_df, ["device_id"], ["installed_on < 2023-01-01", "rated_kw >= 11.5"]
    )
    return distinct.add_columns_sequentially(
        keys_df, read_table(spark, data_dir, "alarms"), ["alarm_code", "severity"]
    )


ADD_COLUMN_FROM_OTHER_TABLE_SQL = """
    SELECT DISTINCT device_id, alarm_code, severity FROM alarms JOIN devices USING (device_id)
    WHERE installed_on < '2023-01-01' AND rated_kw >= 11.5 AND alarm_code IS NOT NULL
"""


def dump_whole_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format measurement timestamps at second precision and count the distinct timestamps per key and second."""
    seconds_df = distinct.dump_whole_seconds(
        read_table(spark, data_dir, "readings"), CHANNEL_KEY_COLUMNS, "measured_at"
    )
    return seconds_df.withColumnRenamed("second_text", "measured_text")


DUMP_WHOLE_SECONDS_SQL = """
    SELECT device_id, channel, strftime(measured_at, '%Y-%m-%dT%H:%M:%S') AS measured_text, count(*) AS n_times
    FROM (SELECT DISTINCT device_id, channel, measured_at FROM readings)
    WHERE device_id IS NOT NULL AND channel IS NOT NULL GROUP BY ALL
"""


def dump_text_ignoring_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each meter's alarm codes as a case-insensitive PAD SPACE collation would."""
    codes_df = distinct.dump_case_insensitive(
        read_table(spark, data_dir, "alarms"), ["device_id"], "alarm_code"
    )
    return codes_df.withColumnRenamed("folded", "code_key")


DUMP_TEXT_IGNORING_CASE_SQL = """
    SELECT device_id,
           translate(rtrim(alarm_code, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS code_key,
           min(alarm_code) AS alarm_code, count(DISTINCT alarm_code) AS n_spellings
    FROM alarms WHERE device_id IS NOT NULL GROUP BY 1, 2
"""


def sample_keys_trial_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all channels for a deterministic 10% sample of meters, to test a dump before the full run."""
    return distinct.dump_sample(
        read_table(spark, data_dir, "readings"), CHANNEL_KEY_COLUMNS, fraction=0.1
    )


def fetch_rows_for_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the readings received after June 2024 for the requested keys, including unindexed columns."""
    keys_df = read_table(spark, data_dir, "wanted_keys").select(CHANNEL_KEY_COLUMNS)
    columns = ["reading_id", *SERIES_COLUMNS, "note"]
    return lookups.fetch_rows(
        read_table(spark, data_dir, "readings"),
        keys_df,
        columns,
        ["received_at > 2024-07-01"],
    )


FETCH_ROWS_FOR_KEYS_SQL = """
    SELECT reading_id, device_id, channel, measured_at, reading_value, note
    FROM readings SEMI JOIN wanted_keys USING (device_id, channel) WHERE received_at > '2024-07-01'
"""


def unmatched_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested keys that match no readings, with the reason for each."""
    keys_df = read_table(spark, data_dir, "wanted_keys").select(CHANNEL_KEY_COLUMNS)
    unknown_column = col("unknown_column")
    reason = (
        when(unknown_column == "device_id", "no_device")
        .when(unknown_column == "channel", "no_channel")
        .otherwise("null_key")
    )
    unmatched_df = lookups.find_unmatched_keys(
        keys_df, read_table(spark, data_dir, "readings")
    )
    return unmatched_df.select(*CHANNEL_KEY_COLUMNS, reason.alias("reason"), "n_listed")


UNMATCHED_KEYS_SQL = """
    SELECT device_id, channel,
           CASE WHEN device_id IS NULL OR channel IS NULL THEN 'null_key'
                WHEN device_id IN (SELECT device_id FROM readings) THEN 'no_channel' ELSE 'no_device' END AS reason,
           count(*) AS n_listed
    FROM wanted_keys ANTI JOIN readings USING (device_id, channel) GROUP BY 1, 2, 3
"""


def approx_key_prefilter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per key that passes a persisted Bloom filter of the requested keys. May include false positives."""
    bloom_filter = KeyBloomFilter.build(
        read_table(spark, data_dir, "wanted_keys").select(CHANNEL_KEY_COLUMNS),
        new_scratch_path(spark, "key-filter"),
    )
    return bloom_filter.narrow(
        read_table(spark, data_dir, "readings")
        .groupBy(CHANNEL_KEY_COLUMNS)
        .agg(count("*").alias("n_rows"))
    )
