"""JSON Lines encoding for dumps: one compact, ASCII-only JSON object per row, with sorted keys and explicit nulls.

The encoding is deterministic, so dumps can be compared, deduplicated and checksummed as plain text.
"""

from __future__ import annotations

import json
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    format_string,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    substr,
    substring,
    substring_index,
    to_json,
    transform,
    translate,
    when,
)
from pyspark.sql.types import BooleanType, DataType, DateType, StringType, StructType

from skipscan.functions.columns import col
from skipscan.functions.times import format_timestamp, to_utc_ntz
from skipscan.functions.types import EXACT_NUMBER_TYPES, FLOAT_TYPES, TIMESTAMP_TYPES

_NEEDS_ESCAPE = r'[^ -~]|["\\]'
_SECONDS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"


def encode_json_line(
    schema: StructType, whole_seconds: bool = False, optional: Collection[str] = ()
) -> Column:
    """Encode the columns in ``schema`` as a JSON line, omitting ``optional`` columns that are null.

    Timestamps keep their fractional seconds unless ``whole_seconds`` is set.
    """
    fields = []
    for name in sorted(schema.names):
        value = _encode_json_value(col(name), schema[name].dataType, whole_seconds)
        value = value if name in optional else coalesce(value, lit("null"))
        fields.append(concat(lit(f"{json.dumps(name)}:"), value))
    if optional:
        return concat(lit("{"), concat_ws(",", *fields), lit("}"))
    # The optimizer flattens these nested calls into a single concat.
    return concat(
        lit("{"),
        *fields[:1],
        *(concat(lit(","), field) for field in fields[1:]),
        lit("}"),
    )


def _encode_json_value(
    value: Column, data_type: DataType, whole_seconds: bool
) -> Column:
    if isinstance(data_type, (*EXACT_NUMBER_TYPES, BooleanType)):
        return value.cast("string")
    if isinstance(data_type, FLOAT_TYPES):
        return _format_float(value.cast("string"))
    if isinstance(data_type, DateType):
        return _quote(value.cast("string"))
    if isinstance(data_type, TIMESTAMP_TYPES):
        return _quote(format_timestamp(to_utc_ntz(value, data_type), whole_seconds))
    if isinstance(data_type, StringType):
        return when(
            value.rlike(_NEEDS_ESCAPE), _to_ascii_json(value, whole_seconds)
        ).otherwise(_quote(value))
    return when(value.isNotNull(), _to_ascii_json(value, whole_seconds))


def _quote(text: Column) -> Column:
    return concat(lit('"'), text, lit('"'))


def _format_float(text: Column) -> Column:
    """Reformat JVM float strings such as ``1.0E7`` and ``1.0E-7`` as ``10000000.0`` and ``1e-07``.

    NaN and infinite values are quoted because JSON cannot represent them as numbers.
    """
    exponent = substring_index(text, "E", -1).cast("int")
    positional = regexp_replace(
        text.cast("decimal(38,22)").cast("string"), r"(?<=[0-9])0+\z", ""
    )
    mantissa = regexp_replace(substring_index(text, "E", 1), r"\.0\z", "")
    scientific = concat(mantissa, format_string("e%+03d", exponent))
    return (
        when(
            text.contains("E"),
            when(exponent.between(-4, 15), positional).otherwise(scientific),
        )
        .when(text.isin("NaN", "Infinity", "-Infinity"), _quote(text))
        .otherwise(text)
    )


def _to_ascii_json(value: Column, whole_seconds: bool) -> Column:
    """Encode a string, binary, array, map or struct as JSON, with ``\\uxxxx`` escapes outside printable ASCII."""
    timestamp_format = _SECONDS_FORMAT if whole_seconds else _SECONDS_FORMAT + ".SSSSSS"
    options = {
        "writeNonAsciiCharacterAsCodePoint": "true",
        "ignoreNullFields": "false",
        "timestampNTZFormat": timestamp_format,
        "timestampFormat": timestamp_format,
        "timeZone": "UTC",
    }
    text = regexp_extract(to_json(array(value), options), r"\[(.*)\]", 1)
    # Spark leaves DEL unescaped and writes uppercase hex digits. While lowercasing them, use a newline (which never
    # appears in the JSON) as a placeholder for each escaped backslash, so "\\u" is not mistaken for a Unicode escape.
    text = replace(replace(text, lit("\\\\"), lit("\n")), lit("\x7f"), lit("\\u007f"))
    parts = transform(
        split(text, r"\\u"),
        lambda part, i: when(i > 0, _lowercase_hex_escape(part)).otherwise(part),
    )
    return replace(array_join(parts, "\\u"), lit("\n"), lit("\\\\"))


def _lowercase_hex_escape(part: Column) -> Column:
    return concat(
        translate(substring(part, 1, 4), "ABCDEF", "abcdef"), substr(part, lit(5))
    )
