"""Queries over a database fleet's index metadata and queued dump requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skipscan.plans import indexes, requests
from skipscan.queries.tables import read_table

# CTEs for each reachable index position with its column prefix, and each request with its set of existing key columns.
_STEPS_AND_REQUESTS_SQL = """
    WITH steps AS (
        SELECT *, list_sort(names[1:seq_in_index - 1]) AS held
        FROM (SELECT *, list(column_name) OVER (PARTITION BY table_name, key_name ORDER BY seq_in_index) AS names
              FROM (SELECT DISTINCT table_name, key_name, seq_in_index, column_name FROM fleet_indexes
                    WHERE column_name IS NOT NULL AND seq_in_index >= 1))
        WHERE len(names) = seq_in_index),
    asked AS (SELECT *, list_sort(list_distinct(coalesce(held_columns, []))) AS held FROM dump_requests)"""


def list_indexes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each index with its ordered columns, to help choose one for a dump. Writes nothing."""
    return indexes.list_indexes(read_table(spark, data_dir, "fleet_indexes"))


LIST_INDEXES_JOB_SQL = """
    SELECT table_name, key_name, string_agg(coalesce(column_name, '?'), ',' ORDER BY seq_in_index) AS column_list,
           count(*)::INT AS n_columns
    FROM (SELECT DISTINCT table_name, key_name, seq_in_index, column_name FROM fleet_indexes) GROUP BY ALL
"""


def leading_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's leading index columns, where a dump can start, with their maximum index prefix length."""
    return indexes.leading_columns(read_table(spark, data_dir, "fleet_indexes"))


LEADING_COLUMNS_SQL = f"""{_STEPS_AND_REQUESTS_SQL}
    SELECT table_name, names[1] AS column_name, count(DISTINCT key_name)::INT AS n_indexes,
           max(seq_in_index) AS max_depth
    FROM steps GROUP BY 1, 2
"""


def next_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns each request can add next while still matching an index prefix."""
    return requests.next_columns(*_read_requests_and_indexes(spark, data_dir))


NEXT_COLUMNS_SQL = f"""{_STEPS_AND_REQUESTS_SQL}
    SELECT request_id, column_name AS next_column, count(*)::INT AS n_indexes, min(key_name) AS first_index
    FROM asked JOIN steps USING (table_name, held) GROUP BY ALL
"""


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each request for a matching index, a valid sort column and an unused output folder."""
    return requests.validate(*_read_requests_and_indexes(spark, data_dir))


VALIDATE_REQUESTS_SQL = f"""{_STEPS_AND_REQUESTS_SQL}
    SELECT request_id, coalesce(n_indexes, 0)::INT AS n_fitting,
           new_column IS NOT NULL AND NOT list_contains(held, new_column)
               AND (n_fitting > 0 OR NOT coalesce(force_index, true)) AS index_ok,
           CASE WHEN list_contains(held, sort_column) THEN sort_column
                WHEN sort_column IS NULL AND len(held) = 1 THEN held[1] END AS sort_on,
           request_id = min(request_id) OVER (PARTITION BY output_dir) AS folder_free,
           index_ok AND folder_free AND (len(held) = 0 OR sort_on IS NOT NULL) AS accepted
    FROM asked LEFT JOIN (SELECT table_name, held, column_name AS new_column, count(*) AS n_indexes
                          FROM steps GROUP BY ALL) USING (table_name, held, new_column)
"""


def missing_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing indexes that submitted requests need, with the number of requests each would serve."""
    return requests.missing_indexes(*_read_requests_and_indexes(spark, data_dir))


MISSING_INDEXES_SQL = f"""{_STEPS_AND_REQUESTS_SQL}
    SELECT table_name, array_to_string(list_append(held, new_column), ',') AS column_list,
           count(*) FILTER (coalesce(force_index, true)) AS n_refused, count(*) FILTER (NOT force_index) AS n_unindexed,
           min(request_id) AS first_request_id
    FROM asked ANTI JOIN (SELECT *, column_name AS new_column FROM steps) USING (table_name, held, new_column)
    WHERE new_column IS NOT NULL AND NOT list_contains(held, new_column)
      AND table_name IN (SELECT table_name FROM fleet_indexes)
    GROUP BY table_name, held, new_column
"""


def plan_dump_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest index prefix that covers each request's columns, and count the extra columns it includes."""
    return requests.find_shortest_routes(*_read_requests_and_indexes(spark, data_dir))


PLAN_DUMP_ROUTES_SQL = f"""{_STEPS_AND_REQUESTS_SQL}
    SELECT request_id, key_name, seq_in_index AS n_steps, array_to_string(names, ',') AS route,
           (seq_in_index - len(wanted))::INT AS n_extra
    FROM (SELECT *, list_distinct(list_append(held, new_column)) AS wanted FROM asked) AS request
    LEFT JOIN steps ON steps.table_name = request.table_name AND len(wanted) > 0 AND list_has_all(names, wanted)
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY seq_in_index, key_name) = 1
"""


def _read_requests_and_indexes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "dump_requests"), read_table(
        spark, data_dir, "fleet_indexes"
    )
