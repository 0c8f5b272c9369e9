"""Queries that run the dump jobs. Each writes its output folders and returns the data read back from them."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skipscan.errors import NoMatchingIndexError
from skipscan.functions.columns import select_fields
from skipscan.jobs.catalogue import dump_leading_columns, dump_indexes
from skipscan.jobs.source import TableSource
from skipscan.jobs.steps import run_add_column, run_chain, run_dump, run_first_column
from skipscan.operators.chunks import Chunking
from skipscan.queries.inputs import (
    load_indexed_source,
    restore_key_folder,
    new_scratch_path,
    unpack_lines,
)
from skipscan.queries.shared_sql import (
    CHUNK_DIR_SQL,
    KEY_MEMBERS_SQL,
    MOMENT_LINE_SQL,
    TYPED_KEY_LINES_SQL,
    cells_sql,
)
from skipscan.queries.tables import (
    MEASUREMENT_KEY_COLUMNS,
    CHANNEL_KEY_COLUMNS,
    SERIES_COLUMNS,
    read_table,
)
from skipscan.sources.files import decode_folder_column
from skipscan.sources.jsonl import read_jsonl

log = logging.getLogger(__name__)


def first_column_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the distinct IDs of meters that have readings to a new folder."""
    dump = run_first_column(
        load_indexed_source(spark, data_dir, "readings"),
        "device_id",
        new_scratch_path(spark, "devices"),
    )
    return dump.lines().select("line")


FIRST_COLUMN_JOB_SQL = """
    SELECT DISTINCT '{"device_id":' || device_id || '}' AS line FROM readings WHERE device_id IS NOT NULL
"""


def add_column_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the meter key files to each meter's distinct channels."""
    dump = run_add_column(
        load_indexed_source(spark, data_dir, "readings"),
        restore_key_folder(spark, data_dir, "devices"),
        "channel",
        new_scratch_path(spark, "channels"),
        held=["device_id"],
        quarantine_dir=new_scratch_path(spark, "quarantine"),
    )
    return dump.lines().select("chunk_dir", "line")


ADD_COLUMN_JOB_SQL = f"""
    WITH keys AS (SELECT device_id FROM ({TYPED_KEY_LINES_SQL}) WHERE folder = 'devices' AND device_id IS NOT NULL),
    numbered AS (SELECT device_id, (row_number() OVER (ORDER BY device_id) - 1) // 100000 AS chunk_id
                 FROM (SELECT DISTINCT device_id FROM keys)),
    chunks AS (SELECT device_id, {CHUNK_DIR_SQL} AS chunk_dir FROM numbered)
    SELECT chunk_dir,
           '{{"channel":' || coalesce(channel::VARCHAR, 'null') || ',"device_id":' || device_id || '}}' AS line
    FROM keys JOIN chunks USING (device_id) JOIN (SELECT DISTINCT device_id, channel FROM readings) USING (device_id)
"""


def add_column_filtered_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the key files for channels 1 to 4 to their measurement timestamps, at second precision in 12 chunks."""
    dump = run_add_column(
        load_indexed_source(spark, data_dir, "readings"),
        restore_key_folder(spark, data_dir, "channels"),
        "measured_at",
        new_scratch_path(spark, "moments"),
        held=CHANNEL_KEY_COLUMNS,
        filters=["channel >= 1", "channel <= 4"],
        sort_column="device_id",
        chunking=Chunking(count=12),
        quarantine_dir=new_scratch_path(spark, "quarantine"),
        whole_seconds=True,
    )
    return dump.lines().select("chunk_dir", "line")


ADD_COLUMN_FILTERED_JOB_SQL = f"""
    WITH keys AS (SELECT device_id, channel FROM ({TYPED_KEY_LINES_SQL})
                  WHERE folder = 'channels' AND device_id IS NOT NULL AND channel BETWEEN 1 AND 4),
    numbered AS (SELECT device_id,
                        (row_number() OVER (ORDER BY device_id) - 1) // ((count(*) OVER () + 11) // 12) AS chunk_id
                 FROM (SELECT DISTINCT device_id FROM keys)),
    chunks AS (SELECT device_id, {CHUNK_DIR_SQL} AS chunk_dir FROM numbered)
    SELECT chunk_dir, {MOMENT_LINE_SQL} AS line
    FROM keys JOIN chunks USING (device_id)
    JOIN (SELECT DISTINCT device_id, channel, measured_at FROM readings) USING (device_id, channel)
"""


def add_column_time_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join key files containing ISO timestamps to their reading values, from July 2024 onward."""
    dump = run_add_column(
        load_indexed_source(spark, data_dir, "readings"),
        restore_key_folder(spark, data_dir, "moments"),
        "reading_value",
        new_scratch_path(spark, "values"),
        held=MEASUREMENT_KEY_COLUMNS,
        filters=["measured_at >= 2024-07-01"],
        sort_column="measured_at",
        quarantine_dir=new_scratch_path(spark, "quarantine"),
    )
    return dump.rows()


ADD_COLUMN_TIME_KEY_JOB_SQL = f"""
    SELECT found.* FROM ({TYPED_KEY_LINES_SQL})
    JOIN (SELECT DISTINCT device_id, channel, measured_at, reading_value FROM readings) AS found
    USING (device_id, channel, measured_at)
    WHERE folder = 'moments' AND measured_at >= '2024-07-01'
"""


def add_column_mixed_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join all key files to their quality values in one run, using the key columns in each line as its join keys."""
    source = TableSource("readings", read_table(spark, data_dir, "readings"))
    dump = run_add_column(
        source,
        unpack_lines(
            read_table(spark, data_dir, "key_lines"),
            folder=col("folder"),
            file=col("file_name"),
        ),
        "quality",
        new_scratch_path(spark, "qualities"),
        held=["device_id"],
        optional_keys=["channel", "measured_at"],
        force_index=False,
        quarantine_dir=new_scratch_path(spark, "quarantine"),
    )
    return read_jsonl(
        spark,
        dump.folder.path,
        select_fields(source.schema, [*MEASUREMENT_KEY_COLUMNS, "quality"]),
    )


ADD_COLUMN_MIXED_KEYS_JOB_SQL = f"""
    WITH named AS (SELECT line_id, list(name) AS names FROM ({KEY_MEMBERS_SQL}) GROUP BY line_id),
    keys AS (SELECT line_id, device_id, channel, measured_at FROM ({TYPED_KEY_LINES_SQL}) JOIN named USING (line_id)
             WHERE (channel IS NOT NULL OR 'channel' NOT IN names)
               AND (measured_at IS NOT NULL OR 'measured_at' NOT IN names))
    SELECT device_id, channel::INT AS channel, measured_at, quality
    FROM (SELECT DISTINCT keys.*, quality FROM keys JOIN readings AS r ON r.device_id = keys.device_id
          WHERE (keys.channel IS NULL OR r.channel = keys.channel)
            AND (keys.measured_at IS NULL OR r.measured_at = keys.measured_at))
"""


def chained_dump_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump values measured after September 2024 via a composite index, since no index starts with ``measured_at``."""
    source = load_indexed_source(spark, data_dir, "readings")
    return run_chain(
        source,
        SERIES_COLUMNS,
        new_scratch_path(spark, "series"),
        filters=["measured_at > 2024-10-01"],
    ).rows()


CHAINED_DUMP_JOB_SQL = """
    SELECT DISTINCT device_id, channel, measured_at, reading_value FROM readings
    WHERE device_id IS NOT NULL AND channel IS NOT NULL AND measured_at > '2024-10-01'
"""


def direct_dump_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump values received after September 2024 into 16 chunks in one scan, since no index supports the filter."""
    dump = run_dump(
        read_table(spark, data_dir, "readings"),
        SERIES_COLUMNS,
        new_scratch_path(spark, "series"),
        filters=["received_at > 2024-10-01"],
        chunking=Chunking(count=16),
    )
    return dump.rows("chunk_dir")


DIRECT_DUMP_JOB_SQL = f"""
    WITH tuples AS (
        SELECT DISTINCT device_id, channel, measured_at, reading_value FROM readings
        WHERE device_id IS NOT NULL AND channel IS NOT NULL AND measured_at IS NOT NULL AND received_at > '2024-10-01'),
    numbered AS (SELECT device_id,
                        (row_number() OVER (ORDER BY device_id) - 1) // ((count(*) OVER () + 15) // 16) AS chunk_id
                 FROM (SELECT DISTINCT device_id FROM tuples))
    SELECT tuples.*, {CHUNK_DIR_SQL} AS chunk_dir FROM tuples JOIN numbered USING (device_id)
"""


def unindexed_dump_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump the meters billed on each day, retrying without the index check if no index matches the column order."""
    source = load_indexed_source(spark, data_dir, "readings")
    columns = ["billed_on", "device_id"]
    output_dir = new_scratch_path(spark, "billing-days")
    try:
        return run_chain(source, columns, output_dir).rows()
    except NoMatchingIndexError as exc:
        log.info("%s; going on without the index rule", exc)
        return run_chain(source, columns, output_dir, force_index=False).rows()


UNINDEXED_DUMP_JOB_SQL = (
    "SELECT DISTINCT billed_on, device_id FROM readings WHERE billed_on IS NOT NULL"
)


def add_column_text_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump accounts by model and firmware, preserving date-like strings through the intermediate files."""
    source = TableSource("devices", read_table(spark, data_dir, "devices"))
    return run_chain(
        source,
        ["model", "firmware", "account_id"],
        new_scratch_path(spark, "models"),
        force_index=False,
    ).rows()


ADD_COLUMN_TEXT_KEY_SQL = """
    SELECT DISTINCT model, firmware, account_id FROM devices WHERE model IS NOT NULL AND firmware IS NOT NULL
"""


def filter_large_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump the alarm codes for fingerprints above 2^53, where doubles lose integer precision."""
    source = TableSource("alarms", read_table(spark, data_dir, "alarms"))
    keys_dir = new_scratch_path(spark, "fingerprints")
    output_dir = new_scratch_path(spark, "codes")
    run_first_column(source, "fingerprint", keys_dir, force_index=False)
    filters = ["fingerprint > 9007199254740992"]
    return run_add_column(
        source, keys_dir, "alarm_code", output_dir, filters=filters, force_index=False
    ).rows()


FILTER_LARGE_INTEGER_SQL = "SELECT DISTINCT fingerprint, alarm_code FROM alarms WHERE fingerprint > 9007199254740992"


def enumerate_leading_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start a full database dump by writing one folder per leading index column."""
    sources = [
        load_indexed_source(spark, data_dir, name)
        for name in ("readings", "devices", "alarms")
    ]
    return dump_leading_columns(sources, new_scratch_path(spark, "leading-columns"))


ENUMERATE_LEADING_COLUMNS_SQL = f"""
    WITH cells AS (SELECT 'readings' AS table_name, * FROM ({cells_sql("readings")})
                   UNION ALL SELECT 'devices', * FROM ({cells_sql("devices")})
                   UNION ALL SELECT 'alarms', * FROM ({cells_sql("alarms")}))
    SELECT table_name, column_name, count(DISTINCT cell) AS n_values, count(row_no) - count(cell) AS n_null_rows
    FROM cells SEMI JOIN (SELECT * FROM source_indexes WHERE seq_in_index = 1) USING (table_name, column_name)
    GROUP BY ALL
"""


def walk_all_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump the distinct key tuples of each index on ``alarms``."""
    columns = ["fingerprint", "raised_at", "device_id", "alarm_code", "severity"]
    dump = dump_indexes(
        load_indexed_source(spark, data_dir, "alarms"),
        new_scratch_path(spark, "indexes"),
        columns,
    )
    return dump.rows("subfolder").select(
        decode_folder_column(col("subfolder"), dump.folder).alias("key_name"), *columns
    )


WALK_ALL_INDEXES_SQL = """
    WITH walks AS (
        SELECT key_name, list(column_name ORDER BY seq_in_index) AS names, names[1:greatest(1, len(names) - 1)] AS held
        FROM source_indexes WHERE table_name = 'alarms' GROUP BY key_name
        HAVING bool_and(column_name IN ('fingerprint', 'raised_at', 'device_id', 'alarm_code', 'severity')))
    SELECT DISTINCT key_name,
           CASE WHEN 'fingerprint' IN names THEN fingerprint END AS fingerprint,
           CASE WHEN 'raised_at' IN names THEN raised_at END AS raised_at,
           CASE WHEN 'device_id' IN names THEN device_id END AS device_id,
           CASE WHEN 'alarm_code' IN names THEN alarm_code END AS alarm_code,
           CASE WHEN 'severity' IN names THEN severity END AS severity
    FROM walks JOIN alarms AS a
      ON (a.fingerprint IS NOT NULL OR 'fingerprint' NOT IN held)
     AND (a.raised_at IS NOT NULL OR 'raised_at' NOT IN held)
     AND (a.device_id IS NOT NULL OR 'device_id' NOT IN held)
     AND (a.alarm_code IS NOT NULL OR 'alarm_code' NOT IN held)
     AND (a.severity IS NOT NULL OR 'severity' NOT IN held)
"""
