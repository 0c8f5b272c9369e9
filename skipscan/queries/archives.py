"""Queries that audit, diff, reconcile, compact, repair and load archived dumps containing corrupt data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skipscan.jobs import maintenance
from skipscan.jobs.recovery import add_column_to_truncated_keys
from skipscan.operators import compare
from skipscan.operators.chunks import Chunking
from skipscan.queries.inputs import (
    ARCHIVE_FORMAT,
    new_scratch_path,
    unpack_chunks,
    unpack_lines,
)
from skipscan.queries.shared_sql import (
    CHUNK_DIR_SQL,
    MOMENT_LINE_SQL,
    TYPED_ARCHIVE_LINES_SQL,
)
from skipscan.queries.tables import MEASUREMENT_KEY_COLUMNS, read_table
from skipscan.sources.files import Location, decode_folder_column

# CTEs for the February dump's archived lines and expected tuples.
_FEBRUARY_SQL = f"""
    WITH lines AS (SELECT * FROM ({TYPED_ARCHIVE_LINES_SQL}) WHERE run_name = 'february'),
    expected AS (SELECT DISTINCT device_id, channel::BIGINT AS channel, date_trunc('second', measured_at) AS measured_at
                 FROM readings WHERE received_at < '2024-03-01' AND device_id IS NOT NULL AND channel IS NOT NULL)"""


def audit_chunk_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report malformed lines, duplicates, key range overlaps and numbering gaps for each archived chunk directory."""
    return compare.audit_chunks(
        read_table(spark, data_dir, "archive_lines"), ARCHIVE_FORMAT, "device_id"
    )


AUDIT_CHUNK_FOLDERS_SQL = f"""
    WITH folders AS (
        SELECT run_name, chunk_dir, count(*) AS n_lines, count(*) FILTER (NOT is_sound) AS n_bad,
               n_lines - n_bad - count(DISTINCT (device_id, channel, measured_at)) FILTER (is_sound) AS n_repeats,
               min(device_id) FILTER (is_sound) AS first_key, max(device_id) FILTER (is_sound) AS last_key,
               CASE WHEN regexp_full_match(chunk_dir, '[0-9]+') THEN chunk_dir::HUGEINT END AS number
        FROM ({TYPED_ARCHIVE_LINES_SQL}) GROUP BY run_name, chunk_dir)
    SELECT * EXCLUDE number,
           EXISTS (FROM folders AS o WHERE o.run_name = f.run_name AND o.chunk_dir < f.chunk_dir
                                       AND f.first_key <= o.last_key) AS overlaps_earlier,
           coalesce(number > 0, false) AND NOT EXISTS (
               FROM folders AS o WHERE o.run_name = f.run_name AND o.number = f.number - 1) AS follows_gap
    FROM folders AS f
"""


def diff_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the added, removed and unchanged tuples per meter between the January and February dumps."""
    old_df, new_df = (
        _read_archived_tuples(spark, data_dir, run_name)
        for run_name in ("january", "february")
    )
    return compare.diff_counts(old_df, new_df, ["device_id"])


DIFF_DUMPS_SQL = f"""
    SELECT device_id, count(*) FILTER (NOT older) AS n_added, count(*) FILTER (NOT newer) AS n_removed,
           count(*) FILTER (older AND newer) AS n_kept
    FROM (SELECT device_id, bool_or(run_name = 'january') AS older, bool_or(run_name = 'february') AS newer
          FROM ({TYPED_ARCHIVE_LINES_SQL}) WHERE is_sound GROUP BY device_id, channel, measured_at)
    WHERE older OR newer GROUP BY device_id
"""


def reconcile_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the February dump's missing and surplus tuples, compared with the readings received before March."""
    return compare.reconcile(
        _read_archived_tuples(spark, data_dir, "february"),
        _get_expected_february_tuples(spark, data_dir),
    )


RECONCILE_DUMP_SQL = f"""{_FEBRUARY_SQL},
    dumped AS (SELECT device_id, channel, measured_at FROM lines WHERE is_sound)
    SELECT *, 'missing' AS finding FROM (FROM expected EXCEPT FROM dumped)
    UNION ALL SELECT *, 'surplus' FROM (FROM dumped EXCEPT FROM expected)
"""


def compact_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all archived dumps into one deduplicated dump, repartitioned into 16 chunks."""
    lines = read_table(spark, data_dir, "archive_lines")
    dump = maintenance.compact_dumps(
        spark,
        [unpack_lines(lines, run=col("run_name"), chunk=col("chunk_dir"))],
        new_scratch_path(spark, "compacted"),
        ARCHIVE_FORMAT,
        "device_id",
        Chunking(count=16),
        quarantine_dir=new_scratch_path(spark, "quarantine"),
    )
    return dump.lines().select("line", "chunk_dir")


COMPACT_DUMPS_SQL = f"""
    WITH tuples AS (SELECT DISTINCT device_id, channel, measured_at FROM ({TYPED_ARCHIVE_LINES_SQL}) WHERE is_sound),
    numbered AS (SELECT device_id,
                        (row_number() OVER (ORDER BY device_id) - 1) // ((count(*) OVER () + 15) // 16) AS chunk_id
                 FROM (SELECT DISTINCT device_id FROM tuples))
    SELECT {MOMENT_LINE_SQL} AS line, {CHUNK_DIR_SQL} AS chunk_dir FROM tuples JOIN numbered USING (device_id)
"""


def repair_dump_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the February dump's chunks that differ from the readings, and return a report covering all chunks."""
    dump_dir = _unpack_february_chunks(spark, data_dir)
    expected_df = _get_expected_february_tuples(spark, data_dir)
    report = maintenance.repair_dump(dump_dir, expected_df, ARCHIVE_FORMAT, "device_id")
    return report.withColumn(
        "chunk_dir", decode_folder_column(col("chunk_dir"), Location(spark, dump_dir))
    )


REPAIR_DUMP_CHUNKS_SQL = f"""{_FEBRUARY_SQL},
    folders AS (SELECT chunk_dir, count(*) AS n_before, bool_and(is_sound) AS all_sound,
                       min(device_id) FILTER (is_sound) AS start
                FROM lines GROUP BY chunk_dir HAVING start IS NOT NULL),
    owners AS (SELECT start, min(chunk_dir) AS chunk_dir FROM folders GROUP BY start),
    wanted AS (SELECT coalesce(chunk_dir, (SELECT arg_min(chunk_dir, start) FROM owners)) AS chunk_dir, expected.*
               FROM expected ASOF LEFT JOIN owners ON device_id >= start),
    present AS (SELECT chunk_dir, device_id, channel, measured_at FROM lines WHERE is_sound),
    differing AS (SELECT DISTINCT chunk_dir, true AS differs
                  FROM ((FROM wanted EXCEPT FROM present) UNION ALL (FROM present EXCEPT FROM wanted)))
    SELECT chunk_dir, NOT all_sound OR differs IS NOT NULL AS is_rewritten, n_before,
           CASE WHEN is_rewritten THEN coalesce(n_wanted, 0) ELSE n_before END AS n_after
    FROM folders LEFT JOIN differing USING (chunk_dir)
    LEFT JOIN (SELECT chunk_dir, count(*) AS n_wanted FROM wanted GROUP BY 1) USING (chunk_dir)
"""


def load_dump_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the February dump into a typed table partitioned by month. The load runs twice to show it is idempotent."""
    dump_dir = _unpack_february_chunks(spark, data_dir)
    table_dir = new_scratch_path(spark, "table")
    for _ in range(2):
        table = maintenance.load_dump(
            spark, dump_dir, table_dir, "february", ARCHIVE_FORMAT, "measured_at"
        )
    return table.select(
        decode_folder_column(col("chunk_dir"), Location(spark, dump_dir)).alias(
            "chunk_dir"
        ),
        *MEASUREMENT_KEY_COLUMNS,
    )


LOAD_DUMP_TABLE_SQL = f"{_FEBRUARY_SQL} SELECT chunk_dir, device_id, channel, measured_at FROM lines WHERE is_sound"


def widen_archived_dump_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``reading_value`` to the February dump, restoring full precision to timestamps truncated to seconds."""
    dump = add_column_to_truncated_keys(
        read_table(spark, data_dir, "readings"),
        _unpack_february_chunks(spark, data_dir),
        MEASUREMENT_KEY_COLUMNS,
        "reading_value",
        new_scratch_path(spark, "series"),
        quarantine_dir=new_scratch_path(spark, "quarantine"),
        unmatched_dir=new_scratch_path(spark, "unmatched"),
    )
    return dump.rows()


WIDEN_ARCHIVED_DUMP_JOB_SQL = f"""{_FEBRUARY_SQL}
    SELECT DISTINCT r.device_id, r.channel, r.measured_at, reading_value
    FROM readings AS r JOIN lines AS l
      ON (r.device_id, r.channel, date_trunc('second', r.measured_at)) = (l.device_id, l.channel, l.measured_at)
    WHERE is_sound AND l.measured_at IS NOT NULL
"""


def _read_archived_tuples(
    spark: SparkSession, data_dir: str, run_name: str
) -> DataFrame:
    lines = read_table(spark, data_dir, "archive_lines").where(
        col("run_name") == run_name
    )
    return compare.decode_valid_tuples(lines, ARCHIVE_FORMAT)


def _unpack_february_chunks(spark: SparkSession, data_dir: str) -> str:
    return unpack_chunks(
        read_table(spark, data_dir, "archive_lines").where(
            col("run_name") == "february"
        )
    )


def _get_expected_february_tuples(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = read_table(spark, data_dir, "readings")
    return compare.get_expected_tuples(
        readings,
        MEASUREMENT_KEY_COLUMNS,
        ["received_at < 2024-03-01"],
        whole_seconds=True,
    )
