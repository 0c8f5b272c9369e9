"""Queries that count, estimate or predict the sizes of a dump's steps and chunks."""

from __future__ import annotations

from datetime import datetime
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skipscan.operators import chunks
from skipscan.operators.distinct import dump_columns
from skipscan.plans import balancing, estimates, models, sizes
from skipscan.queries.inputs import load_indexed_source, new_scratch_path
from skipscan.queries.shared_sql import CHUNK_DIR_SQL, cells_sql
from skipscan.queries.tables import (
    MEASUREMENT_KEY_COLUMNS,
    CHANNEL_KEY_COLUMNS,
    SERIES_COLUMNS,
    read_table,
)
from skipscan.sources.scratch import get_application_folder, materialize

# The number of distinct timestamps per (device_id, channel) key, counting null as one value.
_FANOUTS_SQL = """
    SELECT device_id, channel, count(*) AS fanout FROM (SELECT DISTINCT device_id, channel, measured_at FROM readings)
    WHERE device_id IS NOT NULL AND channel IS NOT NULL GROUP BY ALL"""


def key_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the distinct measurement timestamps to chunks of 1,000."""
    return chunks.assign_key_chunks(
        read_table(spark, data_dir, "readings"),
        "measured_at",
        chunks.Chunking(every=1_000),
    )


KEY_CHUNKS_SQL = f"""
    SELECT *, {CHUNK_DIR_SQL} AS chunk_dir
    FROM (SELECT measured_at, (row_number() OVER (ORDER BY measured_at) - 1) // 1000 AS chunk_id
          FROM (SELECT DISTINCT measured_at FROM readings WHERE measured_at IS NOT NULL))
"""


def chunk_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the chunks of 25 meters that adding ``measured_at`` to the requested keys would write."""
    keys = read_table(spark, data_dir, "wanted_keys").select(CHANNEL_KEY_COLUMNS)
    readings = read_table(spark, data_dir, "readings")
    return sizes.preview_chunks(
        keys, readings, "measured_at", "device_id", chunks.Chunking(every=25)
    )


CHUNK_PLAN_SQL = f"""
    SELECT chunk_id, min(device_id) AS first_key, max(device_id) AS last_key, count(DISTINCT device_id) AS n_keys,
           count(*) AS n_input_rows, coalesce(sum(fanout), 0)::BIGINT AS n_output_lines
    FROM (SELECT *, (dense_rank() OVER (ORDER BY device_id) - 1) // 25 AS chunk_id
          FROM wanted_keys WHERE device_id IS NOT NULL)
    LEFT JOIN ({_FANOUTS_SQL}) USING (device_id, channel) GROUP BY chunk_id
"""


def pack_chunks_by_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack meters into chunks that each hold about 1/40 of the lines in a dump of measurement timestamps."""
    return balancing.pack_chunks(
        dump_columns(read_table(spark, data_dir, "readings"), MEASUREMENT_KEY_COLUMNS),
        "device_id",
        40,
    )


PACK_CHUNKS_BY_LINES_SQL = f"""
    WITH RECURSIVE weights AS MATERIALIZED (
        SELECT device_id, sum(fanout) AS weight, sum(weight) OVER (ORDER BY device_id) AS upto,
               (sum(weight) OVER () + 39) // 40 AS budget
        FROM ({_FANOUTS_SQL}) GROUP BY device_id),
    starts AS (
        SELECT 0::BIGINT AS chunk_id, 0::HUGEINT AS start
        UNION ALL
        SELECT chunk_id + 1, min(upto - weight)
        FROM starts JOIN weights ON upto - weight > start AND upto - start > budget GROUP BY chunk_id)
    SELECT chunk_id, min(device_id) AS first_key, max(device_id) AS last_key, count(*) AS n_keys,
           sum(weight)::BIGINT AS n_lines
    FROM weights ASOF JOIN starts ON upto > start GROUP BY chunk_id
"""


def lookup_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of measurement timestamps per key and identify the keys likely to cause stragglers."""
    return sizes.compute_fanout_histogram(
        read_table(spark, data_dir, "readings"), CHANNEL_KEY_COLUMNS, "measured_at"
    )


LOOKUP_FANOUT_SQL = f"""
    SELECT (2 ** floor(log2(fanout)))::BIGINT AS size_class, count(*) AS n_keys, sum(fanout)::BIGINT AS n_lines,
           max(fanout) AS max_fanout, first(device_id ORDER BY fanout DESC, device_id, channel) AS device_id,
           first(channel ORDER BY fanout DESC, device_id, channel) AS channel
    FROM ({_FANOUTS_SQL}) GROUP BY 1
"""


def index_step_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the output lines and dropped rows at each step of each index on the readings table."""
    source = load_indexed_source(spark, data_dir, "readings")
    return sizes.index_step_sizes(source.rows, source.indexes)


INDEX_STEP_SIZES_SQL = f"""
    WITH cells AS ({cells_sql("readings")}),
    listed AS (SELECT * FROM source_indexes WHERE table_name = 'readings'),
    prefixes AS (
        SELECT step.key_name, step.seq_in_index, part.seq_in_index AS position, part.column_name,
               count(*) OVER (PARTITION BY step.key_name, step.seq_in_index) AS width
        FROM listed AS step
        JOIN listed AS part ON part.key_name = step.key_name AND part.seq_in_index <= step.seq_in_index),
    tuples AS (
        SELECT key_name, seq_in_index, row_no, list(cell ORDER BY position) AS tuple,
               bool_and(cell IS NOT NULL OR position = seq_in_index AND width > 1) AS reachable
        FROM prefixes JOIN cells USING (column_name)
        GROUP BY key_name, seq_in_index, width, row_no HAVING count(*) = width)
    SELECT key_name, seq_in_index, count(DISTINCT tuple) FILTER (reachable) AS n_lines,
           count(row_no) FILTER (NOT reachable) AS n_rows_lost
    FROM tuples GROUP BY ALL
"""


def cheapest_column_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose the order of five readings columns that minimizes each intermediate key set of an unindexed dump."""
    candidates = ["billed_on", "channel", "device_id", "is_estimated", "quality"]
    return sizes.choose_column_order(
        read_table(spark, data_dir, "readings"), candidates
    )


def approx_step_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of lines written by each step of a dump of meter, channel, timestamp and value."""
    return estimates.estimate_step_sizes(
        read_table(spark, data_dir, "readings"), SERIES_COLUMNS
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the meters with more than 1% of the readings. These hot keys need a dedicated scan or chunk."""
    return estimates.find_hot_keys(
        read_table(spark, data_dir, "readings"), "device_id", share=0.01
    )


def approx_dump_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the new and cumulative key counts per month from persisted monthly sketches."""
    path = new_scratch_path(spark, "sketches")
    sketches = estimates.build_monthly_key_sketches(
        read_table(spark, data_dir, "readings"), CHANNEL_KEY_COLUMNS, "received_at"
    )
    sketches.write.parquet(path)
    return estimates.estimate_growth(spark.read.schema(sketches.schema).parquet(path))


def learn_id_from_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear model per month from insert time to reading id, with the error margin for a safe id range."""
    readings = read_table(spark, data_dir, "readings")
    return models.fit_id_by_time_models(readings, "reading_id", "received_at").drop(
        "last_id"
    )


def fetch_by_learned_ids(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Fetch readings received from mid-May to mid-August 2024, using id ranges predicted by monthly linear models.

    The first call fits the models and saves them in ``models_dir`` or, if omitted, for the application's lifetime.
    """
    readings = read_table(spark, data_dir, "readings")
    table_digest = sha256(data_dir.encode()).hexdigest()
    models_dir = (
        models_dir or (get_application_folder(spark) / f"id-lines-{table_digest}").path
    )
    id_models = models.load_or_fit_id_models(
        readings, "reading_id", "received_at", models_dir
    )
    time_range = datetime(2024, 5, 15), datetime(2024, 8, 15)
    matched_readings = models.scan_time_window(
        readings, id_models, "reading_id", "received_at", *time_range
    )
    return matched_readings.select("reading_id", *SERIES_COLUMNS, "received_at")


FETCH_BY_LEARNED_IDS_SQL = """
    SELECT reading_id, device_id, channel, measured_at, reading_value, received_at FROM readings
    WHERE received_at >= '2024-05-15' AND received_at < '2024-08-15'
"""


def learn_key_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted reading counts for held-out meters (id divisible by 5), training on the rest."""
    devices = read_table(spark, data_dir, "devices")
    readings = read_table(spark, data_dir, "readings")
    feature_columns = ["model", "channel_count", "installed_on", "is_active"]
    row_counts = materialize(
        models.with_actual_row_counts(
            devices.select("device_id", *feature_columns), readings, "device_id"
        )
    )
    is_held_out = col("device_id") % 5 == 0
    model = models.RowCountModel.fit(row_counts.where(~is_held_out), feature_columns)
    return model.predict(row_counts.where(is_held_out)).select(
        "device_id", "actual_rows", "predicted_rows"
    )
