"""Tables of the metering database. Schemas are explicit, so reading a table triggers no schema inference job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_INDEX_LISTING_SCHEMA = "table_name string, key_name string, seq_in_index int, column_name string, non_unique int"

SCHEMAS = {
    # Source tables to dump. All timestamps are in UTC.
    "readings": """
        reading_id bigint, device_id bigint, channel int, measured_at timestamp_ntz, reading_value double,
        quality string, is_estimated boolean, charge decimal(12,4), billed_on date, received_at timestamp_ntz,
        frame binary, note string""",
    "devices": """
        device_id bigint, account_id bigint, site_no int, model string, firmware string, channel_count int,
        rated_kw decimal(8,2), installed_on date, is_active boolean""",
    "alarms": """
        fingerprint bigint, raised_at timestamp_ntz, device_id bigint, alarm_code string, severity int,
        message string, tags array<string>, origin struct<gateway:string,slot:int>""",
    # Change log (CDC) of writes made since the snapshot in the readings table.
    "reading_changes": """
        change_id bigint, changed_at timestamp_ntz, action string, reading_id bigint, device_id bigint, channel int,
        measured_at timestamp_ntz, reading_value double""",
    # Index metadata for the three source tables and for a fleet of other databases.
    "source_indexes": _INDEX_LISTING_SCHEMA,
    "fleet_indexes": f"{_INDEX_LISTING_SCHEMA}, cardinality bigint",
    # Key files, a typed key list, and the lines of earlier dumps.
    "key_lines": "line_id bigint, folder string, file_name string, line string",
    "wanted_keys": "device_id bigint, channel int",
    "archive_lines": "line_id bigint, run_name string, chunk_dir string, line string",
    # User-submitted dump requests and filters.
    "dump_requests": """
        request_id bigint, table_name string, held_columns array<string>, new_column string, sort_column string,
        force_index boolean, checkpoint_every int, filters array<string>, output_dir string,
        requested_at timestamp_ntz""",
    "saved_filters": "filter_id bigint, extract_name string, filter_text string",
    "date_filters": "filter_id bigint, extract_name string, filter_text string",
}

# Column prefixes of the main index on the readings table.
CHANNEL_KEY_COLUMNS = ["device_id", "channel"]
MEASUREMENT_KEY_COLUMNS = [*CHANNEL_KEY_COLUMNS, "measured_at"]
SERIES_COLUMNS = [*MEASUREMENT_KEY_COLUMNS, "reading_value"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table stored in ``data_dir`` as ``<name>.parquet``, which may be a file or a folder."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
