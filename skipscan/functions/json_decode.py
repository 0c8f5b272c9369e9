"""Strict parsing of JSON lines that may be malformed or come from external sources.

``from_json`` alone is too permissive to validate keys: it reads ``7`` and ``"7"`` as the same string, ignores trailing
content after the first value, and silently skips some errors. To work around this:

* a marker is inserted after the opening quote of every key and string value, so a *raw value* retains its JSON type;
* the line is wrapped in an array before an unmarked sentinel, which is reached only if the line is exactly one value;
* the array is parsed inside a struct whose corrupt-record field captures any skipped errors.

Most lines are *simple JSON*: compact, with only the expected fields, in sorted order and with simple values. These take
a fast path that matches them with a single regex and extracts their raw values without invoking the JSON parser.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    map_contains_key,
    map_keys,
    posexplode,
    regexp_replace,
    replace,
    reverse,
    rtrim,
    size,
    sort_array,
    struct,
    substr,
    substring_index,
    transform,
    trim,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from skipscan.functions.columns import any_of, full_match, with_columns_evaluated_once
from skipscan.functions.times import (
    DATE_PATTERN,
    ISO_TIMESTAMP_PATTERN,
    from_utc_ntz,
    parse_timestamp,
)
from skipscan.functions.types import FLOAT_TYPES, TIMESTAMP_TYPES

OK = "ok"
NULL_KEY = "null_key"

_STRING_MARKER = "s"
_SENTINEL = "end"
_STRING = r'"((?:[^"\\]++|\\.)*+"?)'
_SIMPLE_VALUE = r'(?:-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?|"[\w .:+-]++"|true|false)'
_MEMBER_END = r'(?:,(?=")|(?=\}))'
_NO_LIMIT = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNumLen": _NO_LIMIT,
    "maxNestingDepth": _NO_LIMIT,
    "columnNameOfCorruptRecord": "corrupt",
}
_RAW_MAP_TYPE = MapType(StringType(), StringType())


@dataclass(frozen=True)
class LineFormat:
    """Expected format of a JSON line. Fields not in ``schema`` are ignored; duplicate keys use the last value."""

    schema: StructType
    optional: Collection[str] = ()
    time_spelling: str = ISO_TIMESTAMP_PATTERN


def decode_lines(
    lines_df: DataFrame,
    line_format: LineFormat,
    field_conditions: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Parse the ``line`` column, adding a ``status`` and a typed ``record`` that is null unless the status is ``ok``.

    The error statuses, in order of precedence, are ``blank``, ``not_object``, ``missing_key`` and ``bad_type``.
    A field listed in ``field_conditions`` is read only from rows that satisfy its condition.
    """
    schema = line_format.schema
    raw = {name: col("_object")[_STRING_MARKER + name] for name in schema.names}
    is_missing = {name: value.isNull() for name, value in raw.items()}
    for name, condition in (field_conditions or {}).items():
        raw[name], is_missing[name] = (
            when(condition, raw[name]),
            condition & is_missing[name],
        )

    typed_values = [
        _cast_raw_value(raw[field.name], field, line_format.time_spelling).alias(
            field.name
        )
        for field in schema
    ]
    record = col("record")
    status = (
        when(
            col("_object").isNull(),
            when(trim("line") == "", "blank").otherwise("not_object"),
        )
        .when(
            any_of(
                is_missing[name] for name in raw if name not in line_format.optional
            ),
            "missing_key",
        )
        .when(
            any_of(raw[name].isNotNull() & record[name].isNull() for name in raw),
            "bad_type",
        )
        .otherwise(OK)
    )
    typed_df = with_columns_evaluated_once(
        _with_raw_record(lines_df, schema.names), {"record": struct(*typed_values)}
    )
    return (
        typed_df.withColumn("status", status)
        .withColumn("record", when(is_valid_record(), record))
        .drop("_object")
    )


def is_valid_record() -> Column:
    """Return a condition that is true for rows that :func:`decode_lines` decoded successfully."""
    return col("status") == OK


def flag_null_keys(decoded_df: DataFrame, names: Collection[str]) -> DataFrame:
    """Set the status to ``null_key`` for decoded lines in which an optional field is present but null."""
    may_have_null = is_valid_record() & col("line").contains("null")
    parsed_df = with_columns_evaluated_once(
        decoded_df,
        {"_parsed": when(may_have_null, _parse_with_sentinel(_RAW_MAP_TYPE))},
    )
    raw_map = _unwrap_sentinel(col("_parsed"))
    has_null = any_of(
        map_contains_key(raw_map, _STRING_MARKER + name) & col("record")[name].isNull()
        for name in names
    )
    return parsed_df.withColumn(
        "status", when(has_null, NULL_KEY).otherwise(col("status"))
    ).drop("_parsed")


def with_member_names(lines_df: DataFrame) -> DataFrame:
    """Add ``names``: the sorted, distinct top-level keys of each ``line``, or null if it is not a JSON object."""
    names = transform(sort_array(array_distinct(map_keys("_object"))), text_value)
    return _with_raw_map(lines_df).withColumn("names", names).drop("_object")


def explode_members(lines_df: DataFrame) -> DataFrame:
    """Explode each ``line`` that is a JSON object into one row per top-level field, adding ``name`` and ``raw``.

    Duplicate keys keep only their last value. Decode ``raw`` with :func:`value_kind` and :func:`text_value`.
    """
    names = map_keys("_object")
    reversed_names = when(size(array_distinct(names)) < size(names), reverse(names))
    last_position = size("_last_first") - array_position("_last_first", col("name"))
    return (
        with_columns_evaluated_once(
            _with_raw_map(lines_df), {"_last_first": reversed_names}
        )
        .select("*", posexplode("_object").alias("_position", "name", "raw"))
        .where(col("_last_first").isNull() | (col("_position") == last_position))
        .withColumn("name", text_value(col("name")))
        .drop("_object", "_last_first", "_position")
    )


def value_kind(raw: Column) -> Column:
    """Return the JSON type: ``null``, ``string``, ``boolean``, ``array``, ``object``, ``integer`` (any size) or ``float``."""
    return (
        when(raw.isNull(), "null")
        .when(raw.startswith(_STRING_MARKER), "string")
        .when(raw.isin("true", "false"), "boolean")
        .when(raw.startswith("["), "array")
        .when(raw.startswith("{"), "object")
        .when(full_match(raw, "-?[0-9]+"), "integer")
        .otherwise("float")
    )


def text_value(raw: Column) -> Column:
    """Return the decoded text of a JSON string, or null for any other JSON type."""
    return when(raw.startswith(_STRING_MARKER), substr(raw, lit(2)))


def _with_raw_map(lines_df: DataFrame) -> DataFrame:
    """Add ``_object``: a map of marker-prefixed keys to raw values, or null unless the line is exactly one JSON object."""
    parsed_df = with_columns_evaluated_once(
        lines_df, {"_parsed": _parse_with_sentinel(_RAW_MAP_TYPE)}
    )
    return parsed_df.withColumn("_object", _unwrap_sentinel(col("_parsed"))).drop(
        "_parsed"
    )


def _with_raw_record(lines_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Like :func:`_with_raw_map`, but extract only the given fields so that simple JSON lines can skip the parser."""
    raw_names = [*(_STRING_MARKER + name for name in names), _SENTINEL]
    raw_schema = StructType([StructField(name, StringType()) for name in raw_names])
    fast_path_record = when(
        _is_simple_json(names),
        struct(*map(_extract_raw_value, names), lit(None)).cast(raw_schema),
    )
    return (
        lines_df.withColumn("_plain", fast_path_record)
        .withColumn(
            "_parsed", when(col("_plain").isNull(), _parse_with_sentinel(raw_schema))
        )
        .withColumn("_object", coalesce("_plain", _unwrap_sentinel(col("_parsed"))))
        .drop("_plain", "_parsed")
    )


def _is_simple_json(names: Sequence[str]) -> Column:
    if not all(re.fullmatch(r"\w+", name, re.ASCII) for name in names):
        return lit(False)
    fields_pattern = "".join(
        f'(?:"{name}":{_SIMPLE_VALUE}{_MEMBER_END})?+' for name in sorted(names)
    )
    return full_match(col("line"), rf"\{{{fields_pattern}\}}")


def _extract_raw_value(name: str) -> Column:
    """Extract a field's raw value from a simple JSON line. Assumes values contain no commas, braces or embedded quotes."""
    line, field_prefix = col("line"), f'"{name}":'
    value = substring_index(substring_index(line, field_prefix, -1), ",", 1)
    return when(
        line.contains(field_prefix),
        replace(rtrim(value, lit('"}')), lit('"'), lit(_STRING_MARKER)),
    )


def _parse_with_sentinel(object_type: DataType) -> Column:
    marked_line = regexp_replace("line", _STRING, f'"{_STRING_MARKER}$1')
    wrapped_json = concat(
        lit('{"pair":['), marked_line, lit(f',{{"{_SENTINEL}":0}}]}}')
    )
    return from_json(
        wrapped_json,
        StructType().add("pair", ArrayType(object_type)).add("corrupt", "string"),
        _STRICT_JSON_OPTIONS,
    )


def _unwrap_sentinel(parsed: Column) -> Column:
    is_single_value = get(parsed["pair"], 1)[_SENTINEL].isNotNull()
    return when(parsed["corrupt"].isNull() & is_single_value, get(parsed["pair"], 0))


def _cast_raw_value(raw: Column, field: StructField, timestamp_pattern: str) -> Column:
    """Cast a raw value to the field's type, returning null on a type mismatch or if the value is not representable."""
    data_type = field.dataType
    if isinstance(data_type, IntegralType):
        return raw.try_cast(data_type)
    if isinstance(data_type, TIMESTAMP_TYPES):
        return from_utc_ntz(
            parse_timestamp(text_value(raw), timestamp_pattern), data_type
        )
    if isinstance(data_type, DateType):
        return parse_timestamp(text_value(raw), DATE_PATTERN).cast("date")
    if isinstance(data_type, StringType):
        return text_value(raw)
    if isinstance(data_type, BooleanType):
        return when(raw.isin("true", "false"), raw == "true")
    if isinstance(data_type, FLOAT_TYPES):
        is_non_finite = text_value(raw).isin("NaN", "Infinity", "-Infinity")
        return when(is_non_finite, text_value(raw)).otherwise(raw).try_cast(data_type)
    # Raw decimals have only double precision and raw nested values contain markers, so parse these from the original line.
    value = from_json("line", StructType([field]), {"timeZone": "UTC"})[field.name]
    if isinstance(data_type, DecimalType):
        return when(
            value.cast("string").cast("double") == raw.try_cast("double"), value
        )
    return when(raw.isNotNull(), value)
