"""Groups of Spark data types that the library handles the same way."""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

FLOAT_TYPES = (DoubleType, FloatType)
EXACT_NUMBER_TYPES = (IntegralType, DecimalType)
TIMESTAMP_TYPES = (TimestampNTZType, TimestampType)
DATETIME_TYPES = (DateType, *TIMESTAMP_TYPES)

# Every file format and database orders these types as Spark does, so range predicates are safe to push down.
RANGE_TYPES = (*EXACT_NUMBER_TYPES, *DATETIME_TYPES)
