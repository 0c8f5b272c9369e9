"""Helpers for UTC timestamps stored as ``timestamp_ntz``.

``date_format``, ``date_trunc`` and ``unix_micros`` convert these values through the session time zone, shifting them
by an hour if they fall in a daylight saving gap. The expressions here are independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    left,
    length,
    lit,
    pmod,
    replace,
    substring,
    substring_index,
    timestamp_micros,
    trunc,
    unix_micros,
    when,
)
from pyspark.sql.types import DataType, TimestampType

from skipscan.functions.columns import int_div, full_match

_TIME_OF_DAY_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-](?:[01][0-9]|2[0-3]):[0-5][0-9])"

# Timestamp formats, as regexes that behave the same in Java and Python. Calendar dates are validated separately.
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
WHOLE_SECONDS_PATTERN = rf"{DATE_PATTERN}T{_TIME_OF_DAY_PATTERN}"
DATE_OR_DATETIME_PATTERN = rf"{DATE_PATTERN}(?:[T ]{_TIME_OF_DAY_PATTERN})?"
ISO_TIMESTAMP_PATTERN = rf"{DATE_PATTERN}(?:[T ]{_TIME_OF_DAY_PATTERN}(?:\.[0-9]{{1,6}})?{_UTC_OFFSET_PATTERN}?)?"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def to_micros(time: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return int_div(time - expr(_EPOCH), expr(_MICROSECOND))


def from_micros(micros: Column) -> Column:
    return expr(_EPOCH) + expr(_MICROSECOND) * micros


def to_utc_ntz(time: Column, data_type: DataType) -> Column:
    """Convert a column of either timestamp type to ``timestamp_ntz`` in UTC."""
    return (
        from_micros(unix_micros(time)) if isinstance(data_type, TimestampType) else time
    )


def from_utc_ntz(time: Column, data_type: DataType) -> Column:
    """Convert a UTC ``timestamp_ntz`` back to ``data_type``. The inverse of :func:`to_utc_ntz`."""
    return (
        timestamp_micros(to_micros(time))
        if isinstance(data_type, TimestampType)
        else time
    )


def truncate_to_second(time: Column) -> Column:
    return time - expr(_MICROSECOND) * pmod(to_micros(time), lit(1_000_000))


def month_start(time: Column) -> Column:
    return trunc(time.cast("date"), "month")


def format_timestamp(time: Column, whole_seconds: bool = False) -> Column:
    """Format as ``YYYY-MM-DDTHH:MM:SS``, including any fractional seconds unless ``whole_seconds`` is set."""
    text = replace(time.cast("string"), lit(" "), lit("T"))
    return substring_index(text, ".", 1) if whole_seconds else text


def parse_timestamp(text: Column, pattern: str = ISO_TIMESTAMP_PATTERN) -> Column:
    """Parse a string as a UTC timestamp. Return null if it does not fully match ``pattern`` or the date is invalid."""
    time = text.try_cast("timestamp_ntz")
    if _UTC_OFFSET_PATTERN in pattern:
        offset = substring(text, -6, 6)
        local_time = left(text, length(text) - 6).try_cast("timestamp_ntz")
        has_offset = (
            offset.startswith("+") | offset.startswith("-")
        ) & offset.contains(":")
        time = when(
            has_offset, local_time - offset.cast("interval hour to minute")
        ).otherwise(time)
    return when(full_match(text, pattern), time)
