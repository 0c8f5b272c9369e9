"""SQL fragments shared by the reference queries that define expected results in several modules."""

_CLOCK = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_ISO_TIME = (
    rf"\d{{4}}-\d\d-\d\d([T ]{_CLOCK}(\.\d{{1,6}})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?"
)

# A row's line if it is a JSON object, else null. DuckDB alone would also accept trailing commas, NaN and Infinity.
JSON_OBJECT_SQL = r"""
    CASE WHEN NOT json_valid(line) THEN NULL
         WHEN regexp_matches(regexp_replace(line, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[]}]|nan|inf') THEN NULL
         WHEN json_type(line) = 'OBJECT' THEN line END"""


def _members_sql(table: str) -> str:
    return f"""
        SELECT line_id, member.key AS name, member.type AS type, CAST(member.value AS VARCHAR) AS raw,
               CASE WHEN member.type = 'VARCHAR' THEN member.value ->> '$' END AS text
        FROM (SELECT line_id, {JSON_OBJECT_SQL} AS doc FROM {table}), json_each(doc) AS member
        QUALIFY member.id = max(member.id) OVER (PARTITION BY line_id, member.key)"""


def _integer_sql(name: str) -> str:
    return f"max(TRY_CAST(raw AS BIGINT)) FILTER (name = '{name}' AND regexp_full_match(raw, '-?[0-9]+')) AS {name}"


# The top-level fields of key lines that are JSON objects, with ISO timestamp strings parsed into time_value.
KEY_MEMBERS_SQL = rf"""
    SELECT *, CASE WHEN NOT starts_with(text, '0000') AND regexp_full_match(text, '{_ISO_TIME}')
              THEN TRY_CAST(regexp_replace(text, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
                   - CASE WHEN regexp_matches(text, '[+-]\d\d:\d\d$')
                          THEN to_minutes(CAST(text[-6] || '1' AS INT) * (text[-5:-4]::INT * 60 + text[-2:]::INT))
                          ELSE INTERVAL 0 MINUTE END
              END AS time_value
    FROM ({_members_sql("key_lines")})"""

# Each key line with its typed fields. A field is null if it is missing or has the wrong type.
TYPED_KEY_LINES_SQL = f"""
    SELECT line_id, folder, line, {_integer_sql("device_id")}, {_integer_sql("channel")},
           max(time_value) FILTER (name = 'measured_at') AS measured_at,
           coalesce(list(name) FILTER (type <> 'NULL'), []) AS filled
    FROM key_lines LEFT JOIN ({KEY_MEMBERS_SQL}) USING (line_id)
    GROUP BY line_id, folder, line"""

# Each archived line with its typed fields and a validity flag.
TYPED_ARCHIVE_LINES_SQL = rf"""
    SELECT *, device_id IS NOT NULL AND channel IS NOT NULL AND (measured_at IS NOT NULL OR NOT has_time) AS is_sound
    FROM (
        SELECT line_id, run_name, chunk_dir, {_integer_sql("device_id")}, {_integer_sql("channel")},
               max(TRY_CAST(text AS TIMESTAMP)) FILTER (name = 'measured_at' AND NOT starts_with(text, '0000')
                   AND regexp_full_match(text, '\d{{4}}-\d\d-\d\dT{_CLOCK}')) AS measured_at,
               count(*) FILTER (name = 'measured_at' AND type <> 'NULL') > 0 AS has_time
        FROM archive_lines LEFT JOIN ({_members_sql("archive_lines")}) USING (line_id)
        GROUP BY line_id, run_name, chunk_dir)"""

# The JSON line for a row's channel, device_id and measured_at, with the timestamp truncated to seconds.
MOMENT_LINE_SQL = """
    '{"channel":' || channel || ',"device_id":' || device_id || ',"measured_at":'
    || coalesce('"' || strftime(measured_at, '%Y-%m-%dT%H:%M:%S') || '"', 'null') || '}'"""

# A row's chunk_id, zero-padded to the width of the largest chunk_id.
CHUNK_DIR_SQL = (
    "lpad(chunk_id::VARCHAR, length((max(chunk_id) OVER ())::VARCHAR)::INT, '0')"
)


def cells_sql(table: str) -> str:
    """Build SQL to unpivot a table to ``row_no``, ``column_name`` and text ``cell``, plus a name-only row per column."""
    source = (
        "(SELECT * REPLACE (reading_value + 0.0 AS reading_value) FROM readings)"
        if table == "readings"
        else table
    )
    return f"""
        SELECT * FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM {source})
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
        UNION ALL SELECT NULL, column_name, NULL FROM (DESCRIBE {table})"""
