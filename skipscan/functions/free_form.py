"""Parse free-form filters such as ``billed_on >= 3 March 2024``, ``measured_at == June 2024`` or ``charge > .5``.

A full date is interpreted as midnight, as in strict filters. A year or month covers the whole period, so
``<= June 2024`` includes June 30 and ``> 2024`` starts in 2025. Parsing is deterministic: filters that would depend on
the current date or system time zone are rejected. Years must therefore have four digits, and a time requires a date.
"""

from __future__ import annotations

import re
from datetime import datetime, timedelta, timezone
from decimal import Decimal, InvalidOperation

from pyspark.sql.types import StructType

from skipscan.errors import InvalidFilterError
from skipscan.functions.filters import Filter, parse_filter, split_filter
from skipscan.functions.times import DATE_OR_DATETIME_PATTERN
from skipscan.functions.types import DATETIME_TYPES

try:
    from dateutil import parser as date_parser
except ImportError:
    date_parser = None

# Parse with two defaults that differ in date and hour; any component that differs in the results was not specified.
_DEFAULT_DATETIMES = (datetime(2000, 1, 1), datetime(2004, 3, 20, 1))
# Numeric year-month and month-year formats, which a generic parser would misread as a decimal or a full date.
_YEAR_AND_MONTH = re.compile(r"([0-9]{4})(?:[-./ ]([0-9]{1,2})|([0-9]{2}))")
_MONTH_AND_YEAR = re.compile(r"([0-9]{1,2})[-./ ]([0-9]{4})")


def parse_free_form_filters(
    expression: str | None, schema: StructType, day_first: bool = False
) -> list[Filter]:
    """Parse a free-form expression into one or two equivalent strict filters.

    With ``day_first``, ``03/04/2024`` is parsed as April 3 instead of March 4.
    """
    column, op, literal_text = split_filter(expression)
    if column not in schema.names:
        raise InvalidFilterError(
            f"cannot filter on {column!r}; the columns at hand are {schema.names}"
        )
    if not isinstance(schema[column].dataType, DATETIME_TYPES):
        return [Filter(column, op, _number(literal_text))]
    if re.fullmatch(DATE_OR_DATETIME_PATTERN, literal_text):
        return [parse_filter(expression)]
    start, end = _parse_period(literal_text, day_first)
    if end is None:
        return [Filter(column, op, start)]
    lower = {">=": start, "==": start, ">": end}.get(op)
    upper = {"<=": end, "==": end, "<": start}.get(op)
    return [
        Filter(column, bound_op, bound)
        for bound_op, bound in ((">=", lower), ("<", upper))
        if bound
    ]


def _number(text: str) -> Decimal:
    try:
        number = Decimal(text)
    except InvalidOperation:
        number = Decimal("NaN")
    if number.is_nan():
        raise InvalidFilterError(f"{text!r} is not a number")
    return number


def _parse_period(text: str, day_first: bool) -> tuple[datetime, datetime | None]:
    """Parse a date string into a UTC start and exclusive end. The end is None unless the input is a month or year."""
    if date_parser is None:
        raise InvalidFilterError("free-form dates need the python-dateutil package")
    day_first = day_first and not text[:4].isdigit()
    try:
        if match := _YEAR_AND_MONTH.fullmatch(text):
            return _month(int(match[1]), int(match[2] or match[3]))
        if match := _MONTH_AND_YEAR.fullmatch(text):
            return _month(int(match[2]), int(match[1]))
        start, alt_start = (
            date_parser.parse(
                text, default=d, dayfirst=day_first, tzinfos=_resolve_timezone
            )
            for d in _DEFAULT_DATETIMES
        )
        has_month = start.month == alt_start.month
        has_day = start.day == alt_start.day
        if start.year != alt_start.year or not re.search(
            rf"(?<![0-9]){start.year:04d}", text
        ):
            raise ValueError("it names no year in four digits")
        if has_month and has_day:
            return _to_naive_utc(start), None
        has_weekday = [start.day, alt_start.day] != [
            default.day for default in _DEFAULT_DATETIMES
        ]
        if (
            has_weekday
            or start.hour == alt_start.hour
            or len(re.findall("[0-9]+", text)) > 1
        ):
            raise ValueError(
                "it says more than a month or a year, but names no whole date"
            )
        if has_month:
            return _month(start.year, start.month)
        return datetime(start.year, 1, 1), datetime(start.year + 1, 1, 1)
    except (ValueError, OverflowError) as error:
        raise InvalidFilterError(f"cannot read {text!r} as a date: {error}") from error


def _month(year: int, month: int) -> tuple[datetime, datetime]:
    return datetime(year, month, 1), datetime(year + month // 12, month % 12 + 1, 1)


def _resolve_timezone(name: str | None, offset: int | None) -> timezone:
    if name and offset is None:
        raise ValueError(f"the zone name {name} is ambiguous; give an offset")
    return timezone(timedelta(seconds=offset or 0))


def _to_naive_utc(timestamp: datetime) -> datetime:
    return (timestamp - (timestamp.utcoffset() or timedelta())).replace(tzinfo=None)
