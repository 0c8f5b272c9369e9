"""Typed literals and binary search over literal arrays."""

from __future__ import annotations

import base64
import json
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, from_json, get, lit, when
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    IntegerType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from skipscan.functions.types import FLOAT_TYPES


def array_literal(values: Sequence, data_type: DataType) -> Column:
    """Build an array literal of any length from a single JSON string, avoiding one expression per value."""

    def serialize(value: object) -> str:
        if isinstance(value, (bytes, bytearray)):
            return base64.b64encode(value).decode()
        if isinstance(value, datetime) and isinstance(data_type, TimestampType):
            return value.astimezone(timezone.utc).isoformat()
        return str(value)

    return from_json(
        lit(json.dumps(list(values), default=serialize)), ArrayType(data_type)
    )


def literal(value: object, data_type: DataType) -> Column:
    """Build a literal of a column's exact type, so comparisons need no cast and can be pushed down to the scan."""
    if value is not None and isinstance(
        data_type, (NumericType, DateType, TimestampNTZType)
    ):
        return lit(str(value)).cast(data_type.simpleString())
    return array_literal([value], data_type)[0]


def in_range(
    value: Column, lower: object, upper: object, data_type: DataType
) -> Column:
    """Check whether ``value`` is between ``lower`` and ``upper``, inclusive."""
    if isinstance(data_type, FLOAT_TYPES):
        value += 0  # Prevent predicate pushdown: Parquet orders -0.0 and NaN differently from Spark.
    return value.between(literal(lower, data_type), literal(upper, data_type))


def range_index(value: Column, lower_bounds: Sequence, data_type: DataType) -> Column:
    """Return the index of the last bound <= ``value`` in the ascending ``lower_bounds``, or 0 if there is none.

    Binary search assigns rows to key ranges in logarithmic time; a range join would compare each row with each range.
    """
    if len(lower_bounds) <= 1:
        return lit(0)
    bounds = array_literal(lower_bounds, data_type)
    strides = [
        1 << power for power in reversed(range((len(lower_bounds) - 1).bit_length()))
    ]
    return aggregate(
        array_literal(strides, IntegerType()),
        lit(0),
        lambda index, stride: when(
            get(bounds, index + stride) <= value, index + stride
        ).otherwise(index),
    )
