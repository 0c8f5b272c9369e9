"""Queries that parse submitted filter expressions and apply saved or free-form filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skipscan.jobs.extracts import count_saved_filter_matches, run_saved_extracts
from skipscan.plans.requests import parse_request_filters
from skipscan.queries.inputs import new_scratch_path
from skipscan.queries.tables import CHANNEL_KEY_COLUMNS, read_table
from skipscan.sources.files import decode_folder_column

_LITERAL_VALUES_SQL = r"""
    CASE WHEN regexp_full_match(spelled, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?') THEN spelled::DOUBLE END AS number_value,
    CASE WHEN regexp_full_match(spelled, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
          AND NOT starts_with(spelled, '0000') THEN TRY_CAST(spelled AS TIMESTAMP) END AS time_value"""


def parse_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each submitted filter into a column, operator and typed literal, or report why it is invalid."""
    return parse_request_filters(read_table(spark, data_dir, "dump_requests"))


PARSE_FILTERS_SQL = f"""
    WITH texts AS (SELECT request_id, held_columns, unnest(filters) AS text, generate_subscripts(filters, 1) AS position
                   FROM dump_requests),
    parts AS (SELECT *, list_filter(['>=', '<=', '==', '>', '<'], lambda sign: contains(text, sign))[1] AS op,
                     string_split(text, op) AS sides, trim(sides[1], ' ' || chr(9)) AS subject,
                     trim(sides[2], ' ' || chr(9)) AS spelled, {_LITERAL_VALUES_SQL}
              FROM texts),
    judged AS (SELECT *, CASE WHEN op IS NULL THEN 'no_operator' WHEN len(sides) > 2 THEN 'repeated_operator'
                              WHEN number_value IS NULL AND time_value IS NULL THEN 'bad_literal'
                              WHEN list_contains(held_columns, subject) THEN 'ok' ELSE 'unknown_column' END AS status
               FROM parts)
    SELECT request_id, position::INT AS filter_no, status,
           CASE WHEN status = 'ok' THEN subject END AS subject, CASE WHEN status = 'ok' THEN op END AS op,
           CASE WHEN status = 'ok' THEN number_value END AS number_value,
           CASE WHEN status = 'ok' THEN time_value END AS time_value
    FROM judged
"""

# CTEs for the valid saved filters and every matching (filter, reading) pair.
_PASSING_READINGS_SQL = f"""
    WITH parts AS (
        SELECT *, TRY_CAST(spelled AS DECIMAL(36, 12)) AS exact_value, {_LITERAL_VALUES_SQL}
        FROM (SELECT *, unnest(regexp_extract(filter_text, '^ *([a-z_]+) *(>=|<=|==|>|<) *(.*?) *$',
                                              ['subject', 'op', 'spelled'])) FROM saved_filters)),
    valid AS (
        SELECT * FROM parts
        WHERE number_value IS NOT NULL AND subject IN ('reading_id', 'device_id', 'channel', 'reading_value', 'charge')
           OR time_value IS NOT NULL AND subject IN ('measured_at', 'billed_on', 'received_at')),
    compared AS (
        SELECT filter_id, extract_name, op, reading_id, device_id, channel,
               CASE subject WHEN 'reading_id' THEN reading_id - exact_value
                    WHEN 'device_id' THEN device_id - exact_value
                    WHEN 'channel' THEN channel - exact_value WHEN 'reading_value' THEN reading_value - number_value
                    WHEN 'charge' THEN charge - exact_value
                    WHEN 'measured_at' THEN epoch_us(measured_at) - epoch_us(time_value)
                    WHEN 'received_at' THEN epoch_us(received_at) - epoch_us(time_value)
                    WHEN 'billed_on' THEN epoch_us(billed_on::TIMESTAMP) - epoch_us(time_value) END AS excess
        FROM valid, readings),
    passing AS (
        SELECT * FROM compared
        WHERE NOT isnan(excess)
          AND CASE op WHEN '>=' THEN excess >= 0 WHEN '<=' THEN excess <= 0 WHEN '==' THEN excess = 0
                      WHEN '>' THEN excess > 0 ELSE excess < 0 END)"""


def saved_filter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings and distinct meters that match each saved filter."""
    filters_df = read_table(spark, data_dir, "saved_filters")
    readings_df = read_table(spark, data_dir, "readings")
    return count_saved_filter_matches(
        filters_df, readings_df, "device_id"
    ).withColumnRenamed("n_keys", "n_devices")


SAVED_FILTER_COUNTS_SQL = f"""{_PASSING_READINGS_SQL}
    SELECT filter_id, valid.op IS NOT NULL AS is_valid,
           CASE WHEN is_valid THEN coalesce(n_passing, 0) END AS n_rows,
           CASE WHEN is_valid THEN coalesce(n_keys, 0) END AS n_devices
    FROM saved_filters LEFT JOIN valid USING (filter_id)
    LEFT JOIN (SELECT filter_id, count(*) AS n_passing, count(DISTINCT device_id) AS n_keys
               FROM passing GROUP BY filter_id) USING (filter_id)
"""


def saved_extracts_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each saved extract's keys to its own folder, skipping extracts with any invalid filter."""
    return _dump_extract_keys(spark, data_dir, "saved_filters", free_form=False)


SAVED_EXTRACTS_DUMP_SQL = f"""{_PASSING_READINGS_SQL}
    SELECT DISTINCT extract_name, device_id, channel
    FROM (SELECT extract_name, reading_id, device_id, channel, count(*) AS n_filters FROM passing GROUP BY ALL)
    JOIN (SELECT extract_name, count(*) AS n_filters FROM saved_filters GROUP BY ALL) USING (extract_name, n_filters)
    WHERE device_id IS NOT NULL
"""


def free_form_date_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the keys of every extract whose free-form dates parse unambiguously."""
    return _dump_extract_keys(spark, data_dir, "date_filters", free_form=True)


def _dump_extract_keys(
    spark: SparkSession, data_dir: str, filter_table: str, free_form: bool
) -> DataFrame:
    filters_df = read_table(spark, data_dir, filter_table)
    readings_df = read_table(spark, data_dir, "readings")
    dump = run_saved_extracts(
        filters_df,
        readings_df,
        CHANNEL_KEY_COLUMNS,
        new_scratch_path(spark, "extracts"),
        free_form,
    ).dump
    return dump.rows("subfolder").select(
        decode_folder_column(col("subfolder"), dump.folder).alias("extract_name"),
        *CHANNEL_KEY_COLUMNS,
    )
