"""JSON Lines queries: byte-exact encoding, lossless round trips and validation of external files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from skipscan.functions.json_decode import LineFormat, decode_lines
from skipscan.functions.json_encode import encode_json_line
from skipscan.operators import line_profile
from skipscan.operators.distinct import dump_values
from skipscan.queries.inputs import MEASUREMENT_KEY_SCHEMA, new_scratch_path
from skipscan.queries.shared_sql import (
    JSON_OBJECT_SQL,
    KEY_MEMBERS_SQL,
    TYPED_KEY_LINES_SQL,
)
from skipscan.queries.tables import read_table
from skipscan.sources.jsonl import write_jsonl
from skipscan.sources.key_files import handle_rejected_lines


def encode_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each alarm as a JSON line with second-precision timestamps, byte-identical to legacy dumps."""
    columns = [
        "alarm_code",
        "device_id",
        "fingerprint",
        "message",
        "raised_at",
        "severity",
    ]
    alarms = read_table(spark, data_dir, "alarms").select(columns)
    return alarms.select(
        encode_json_line(alarms.schema, whole_seconds=True).alias("line")
    )


ENCODE_JSON_LINES_SQL = r"""
    WITH texts AS (SELECT DISTINCT unnest([alarm_code, message]) AS text FROM alarms),
    escaped AS (
        SELECT text, '"' || array_to_string(list_transform(regexp_extract_all(text, '(?s).'), lambda c: CASE
            WHEN c IN ('"', '\') THEN '\' || c
            WHEN unicode(c) BETWEEN 32 AND 126 THEN c
            WHEN unicode(c) IN (8, 9, 10, 12, 13) THEN '\' || 'btn.fr'[unicode(c) - 7]
            WHEN unicode(c) < 65536 THEN printf('\u%04x', unicode(c))
            ELSE printf('\u%04x\u%04x', 55232 + (unicode(c) >> 10), 56320 + (unicode(c) & 1023))
            END), '') || '"' AS json
        FROM texts)
    SELECT '{"alarm_code":' || coalesce(code.json, 'null') || ',"device_id":' || coalesce(device_id::VARCHAR, 'null')
        || ',"fingerprint":' || coalesce(fingerprint::VARCHAR, 'null') || ',"message":' || coalesce(said.json, 'null')
        || ',"raised_at":' || coalesce('"' || strftime(raised_at, '%Y-%m-%dT%H:%M:%S') || '"', 'null')
        || ',"severity":' || coalesce(severity::VARCHAR, 'null') || '}' AS line
    FROM alarms LEFT JOIN escaped AS code ON code.text = alarm_code LEFT JOIN escaped AS said ON said.text = message
"""


def json_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all readings as JSON Lines and read them back."""
    return write_jsonl(
        read_table(spark, data_dir, "readings"), new_scratch_path(spark, "export")
    ).rows()


JSON_ROUND_TRIP_SQL = "SELECT * FROM readings"


def add_column_nested_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each meter's distinct alarm origins and tag lists as nested JSON and read them back."""
    distinct_values = dump_values(
        read_table(spark, data_dir, "alarms"), ["device_id"], ["origin", "tags"]
    )
    return write_jsonl(distinct_values, new_scratch_path(spark, "origins")).rows()


ADD_COLUMN_NESTED_VALUE_SQL = (
    "SELECT DISTINCT device_id, origin, tags FROM alarms WHERE device_id IS NOT NULL"
)


def parse_key_lines(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse each line into a typed key or a rejection reason. Quarantine rejected lines, or fail if ``strict``."""
    folder = col("folder")
    lines = read_table(spark, data_dir, "key_lines").withColumn(
        "file", concat_ws("/", folder, "file_name")
    )
    required_when = {
        "channel": folder.isin("channels", "moments"),
        "measured_at": folder == "moments",
    }
    decoded = decode_lines(
        lines, LineFormat(MEASUREMENT_KEY_SCHEMA), required_when
    ).drop("folder", "file_name")
    quarantine_dir = None if strict else new_scratch_path(spark, "quarantine")
    return handle_rejected_lines(decoded, quarantine_dir).select(
        "line_id", "status", "record.*"
    )


PARSE_KEY_LINES_SQL = f"""
    WITH lines AS (
        SELECT *, ['device_id', 'channel', 'measured_at']
                  [1:CASE folder WHEN 'moments' THEN 3 WHEN 'channels' THEN 2 ELSE 1 END] AS needed
        FROM ({TYPED_KEY_LINES_SQL})),
    judged AS (
        SELECT *, CASE WHEN trim(line, ' ') = '' THEN 'blank'
                       WHEN ({JSON_OBJECT_SQL}) IS NULL THEN 'not_object'
                       WHEN NOT list_has_all(filled, needed) THEN 'missing_key'
                       WHEN device_id IS NULL OR len(needed) > 1 AND channel IS NULL
                            OR len(needed) > 2 AND measured_at IS NULL THEN 'bad_type' ELSE 'ok' END AS status
        FROM lines)
    SELECT line_id, status, CASE WHEN status = 'ok' THEN device_id END AS device_id,
           CASE WHEN status = 'ok' AND len(needed) > 1 THEN channel END AS channel,
           CASE WHEN status = 'ok' AND len(needed) > 2 THEN measured_at END AS measured_at
    FROM judged
"""


def detect_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each top-level string in the key files, with its parsed value if it is an ISO timestamp."""
    return line_profile.detect_times(read_table(spark, data_dir, "key_lines"))


DETECT_TIMESTAMPS_SQL = f"""
    SELECT line_id, name AS member_name, text AS text_value, time_value FROM ({KEY_MEMBERS_SQL}) WHERE text IS NOT NULL
"""


def infer_line_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the JSON fields and their value types for each key folder."""
    return line_profile.profile_member_types(read_table(spark, data_dir, "key_lines"))


INFER_LINE_SCHEMA_SQL = f"""
    SELECT folder, name AS member_name,
           CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(type)
                WHEN regexp_full_match(raw, '-?[0-9]+') THEN 'integer' ELSE 'float' END AS value_kind,
           count(*) AS n_lines, min(line_id) AS first_line_id
    FROM key_lines JOIN ({KEY_MEMBERS_SQL}) USING (line_id) GROUP BY ALL
"""


def line_column_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each key file whose columns differ from those of the folder's first record."""
    return line_profile.detect_schema_drift(read_table(spark, data_dir, "key_lines"))


LINE_COLUMN_DRIFT_SQL = f"""
    WITH lines AS (SELECT *, json_keys({JSON_OBJECT_SQL}) AS names FROM key_lines),
    firsts AS (SELECT folder, arg_min(names, line_id) AS expected FROM lines WHERE names IS NOT NULL GROUP BY folder)
    SELECT folder, file_name, count(*) AS n_lines, count(*) - count(names) AS n_unreadable,
           count(*) FILTER (NOT list_has_all(names, expected)) AS n_lacking,
           count(*) FILTER (NOT list_has_all(expected, names)) AS n_surplus
    FROM lines LEFT JOIN firsts USING (folder) GROUP BY ALL
"""
