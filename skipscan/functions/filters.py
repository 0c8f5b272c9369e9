"""Filters of the form ``column OP literal``, such as ``channel >= 1`` or ``measured_at < 2024-07-01``.

A filter becomes a plain comparison in its column's own type, so it is exact and is pushed down to the scan. Null and
NaN pass no filter, and a date means midnight UTC.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime, timezone
from decimal import ROUND_CEILING, ROUND_FLOOR, Decimal, localcontext

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnan, lit
from pyspark.sql.types import (
    ByteType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    NumericType,
    ShortType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from skipscan.errors import InvalidFilterError
from skipscan.functions.columns import all_of, col
from skipscan.functions.literals import literal
from skipscan.functions.times import DATE_OR_DATETIME_PATTERN
from skipscan.functions.types import DATETIME_TYPES, FLOAT_TYPES

# Comparison operators, in the order the parser tries them.
OPERATORS = {
    ">=": operator.ge,
    "<=": operator.le,
    "==": operator.eq,
    ">": operator.gt,
    "<": operator.lt,
}
NUMBER = r"[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
PADDING = " \t"

_INTEGER_BITS = {ByteType: 8, ShortType: 16, IntegerType: 32, LongType: 64}
# Far beyond the range and precision of any column type, but still representable as a Decimal.
_MAX_EXPONENT = 10**9


@dataclass(frozen=True)
class Filter:
    """A predicate that compares a column with a number or a UTC timestamp."""

    column: str
    op: str
    value: Decimal | datetime

    def __str__(self) -> str:
        return f"{self.column} {self.op} {self.value}"

    def column_type(self, schema: StructType) -> DataType:
        """Return the column's type. Raise ``InvalidFilterError`` if it is missing or not comparable with the value."""
        if self.column not in schema.names:
            raise InvalidFilterError(
                f"cannot filter on {self.column!r}; the columns at hand are {schema.names}"
            )
        data_type = schema[self.column].dataType
        if not isinstance(
            data_type,
            DATETIME_TYPES if isinstance(self.value, datetime) else NumericType,
        ):
            raise InvalidFilterError(
                f"cannot compare {self.column!r}, of type {data_type.simpleString()}, with {self.value}"
            )
        return data_type

    def condition(self, schema: StructType) -> Column:
        """Build the filter condition for a DataFrame with the given schema."""
        data_type = self.column_type(schema)
        column = col(self.column)
        compare = OPERATORS[self.op]
        if isinstance(data_type, TimestampType):
            return compare(
                column, literal(self.value.replace(tzinfo=timezone.utc), data_type)
            )
        if isinstance(data_type, DATETIME_TYPES):
            return compare(
                column.cast("timestamp_ntz"), literal(self.value, TimestampNTZType())
            )
        if isinstance(data_type, FLOAT_TYPES):
            number = float(self.value)
            # Parquet filters distinguish -0.0 from 0.0 and would drop matching rows; adding zero prevents pushdown.
            return compare(column if number else column + 0.0, number) & ~isnan(column)
        bounds = self.limits(data_type)
        if bounds is None:
            return lit(False)
        return all_of(
            OPERATORS[op](column, literal(bound, data_type))
            for op, bound in bounds.items()
        )

    def limits(self, data_type: DataType) -> dict[str, object] | None:
        """Return the inclusive ``>=`` and ``<=`` bounds as values of ``data_type``, or None if no value can match.

        For integers and decimals the bounds are equivalent to the filter: ``n > 3.5`` becomes ``n >= 4``. For dates and
        timestamps they may include a boundary value that the filter excludes.
        """
        if isinstance(self.value, datetime):
            lower = upper = (
                self.value.date() if isinstance(data_type, DateType) else self.value
            )
        else:
            lower, upper = _get_matching_range(self.op, self.value, data_type)
        if lower > upper:
            return None
        return {
            ">": {">=": lower},
            "<": {"<=": upper},
            "=": {">=": lower, "<=": upper},
        }[self.op[0]]


Filters = Iterable[str | Filter]


def validate_filters(filters: Filters, schema: StructType) -> list[Filter]:
    """Parse any string filters and validate all filters against the schema."""
    predicates = [
        item if isinstance(item, Filter) else parse_filter(item) for item in filters
    ]
    for predicate in predicates:
        predicate.column_type(schema)
    return predicates


def build_filter_condition(filters: Filters, schema: StructType) -> Column:
    """Combine the filters into a single condition with AND."""
    return all_of(
        predicate.condition(schema) for predicate in validate_filters(filters, schema)
    )


def apply_filters(df: DataFrame, filters: Filters) -> DataFrame:
    """Return the rows that match all filters."""
    filters = list(filters)
    return df.where(build_filter_condition(filters, df.schema)) if filters else df


def parse_filter(expression: str | None, padding: str = PADDING) -> Filter:
    """Parse a filter whose literal is a number, or ``YYYY-MM-DD`` with an optional ``HH:MM:SS``."""
    column, op, literal_text = split_filter(expression, padding)
    if re.fullmatch(NUMBER, literal_text):
        mantissa, _, exponent = literal_text.lower().partition("e")
        exponent = max(-_MAX_EXPONENT, min(_MAX_EXPONENT, Decimal(exponent or 0)))
        return Filter(column, op, Decimal(f"{mantissa}e{exponent}"))
    if re.fullmatch(DATE_OR_DATETIME_PATTERN, literal_text):
        try:
            return Filter(column, op, datetime.fromisoformat(literal_text))
        except ValueError as error:
            raise InvalidFilterError(
                f"filter {expression!r} names a day that does not exist"
            ) from error
    raise InvalidFilterError(
        f"filter {expression!r} must end in one number or one time"
    )


def split_filter(
    expression: str | None, padding: str = PADDING
) -> tuple[str, str, str]:
    """Split a filter expression into its column name, operator and literal."""
    op = next((op for op in OPERATORS if op in (expression or "")), None)
    if op is None:
        raise InvalidFilterError(
            f"filter {expression!r} has none of the operators {', '.join(OPERATORS)}"
        )
    column, _, literal_text = expression.partition(op)
    return column.strip(padding), op, literal_text.strip(padding)


def _get_matching_range(
    op: str, number: Decimal, data_type: DataType
) -> tuple[int, int] | tuple[Decimal, Decimal]:
    """Return the inclusive range of matching values of an integer or decimal type; lower > upper if none match."""
    with localcontext(prec=80):
        if isinstance(data_type, DecimalType):
            step = Decimal(1).scaleb(-data_type.scale)
            type_max = step * (10**data_type.precision - 1)
            type_min, python_type = -type_max, Decimal
        else:
            step, type_max = Decimal(1), Decimal(
                2 ** (_INTEGER_BITS[type(data_type)] - 1) - 1
            )
            type_min, python_type = -type_max - 1, int
        number = max(type_min - step, min(type_max + step, number))
        floor = number.quantize(step, ROUND_FLOOR)
        ceiling = number.quantize(step, ROUND_CEILING)
        lower = max(
            type_min,
            {">=": ceiling, "==": ceiling, ">": floor + step}.get(op, type_min),
        )
        upper = min(
            type_max, {"<=": floor, "==": floor, "<": ceiling - step}.get(op, type_max)
        )
    return python_type(lower), python_type(upper)
