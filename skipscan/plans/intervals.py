"""Split a key range into equal-width scan intervals and compute statistics for each.

Integers, decimals, dates and timestamps are all encoded as integer *positions* (units, days or microseconds) before
splitting. The arithmetic stays exact even when the width of a range exceeds 64 bits.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    count_if,
    date_from_unix_date,
    inline,
    least,
    lit,
    struct,
    timestamp_micros,
    unix_date,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from skipscan.errors import InvalidColumnError, DumpError
from skipscan.functions.columns import col, int_div, get_column_type
from skipscan.functions.filters import Filter, build_filter_condition
from skipscan.functions.times import from_micros, to_micros

DEFAULT_INTERVALS = 1_000_000

_MAX_LONG = 2**63 - 1
# Enough digits for an unsigned 64-bit key, which JDBC reads as a decimal, and one more for differences.
_MAX_DIGITS = 20
_WIDE_DECIMAL_TYPE = f"decimal({_MAX_DIGITS + 1},0)"


@dataclass(frozen=True)
class PositionCodec:
    """Converts between a data type's values and integer positions. Integer values map to themselves."""

    position: Callable[[Column], Column]
    value: Callable[[Column], Column]
    is_integral: bool = False

    @classmethod
    def find(cls, data_type: DataType) -> PositionCodec | None:
        """Return the codec for a type, or None for strings, floats and other types that cannot be split evenly."""
        if isinstance(data_type, IntegralType):
            return cls(
                lambda value: value.cast("long"),
                lambda position: position.cast("long"),
                is_integral=True,
            )
        if isinstance(data_type, DateType):
            return cls(
                unix_date, lambda position: date_from_unix_date(position.cast("int"))
            )
        if isinstance(data_type, TimestampNTZType):
            return cls(to_micros, lambda position: from_micros(position.cast("long")))
        if isinstance(data_type, TimestampType):
            return cls(
                unix_micros, lambda position: timestamp_micros(position.cast("long"))
            )
        if isinstance(data_type, DecimalType) and data_type.precision <= _MAX_DIGITS:
            scale = data_type.scale
            return cls(
                lambda value: (value * _decimal_literal(10**scale)).cast(
                    _WIDE_DECIMAL_TYPE
                ),
                # Multiplication could lose precision, so rescale through a string in scientific notation.
                lambda position: concat(position, lit(f"e-{scale}")).cast(
                    DecimalType(_MAX_DIGITS + 1, scale)
                ),
            )
        return None

    @classmethod
    def of(cls, schema: StructType, column: str) -> PositionCodec:
        codec = cls.find(get_column_type(schema, column))
        if codec is None:
            raise InvalidColumnError(
                f"cannot cut {column!r}, of type {schema[column].dataType.simpleString()}, into ranges"
            )
        return codec


@dataclass(frozen=True)
class IntervalSpec:
    """Half-open intervals of width ``step`` that start at ``lo`` and cover the range through ``hi`` inclusive."""

    axis: PositionCodec
    lo: int
    hi: int
    step: int

    @classmethod
    def of(cls, df: DataFrame, column: str, target_intervals: int) -> IntervalSpec:
        """Split a column's range into about ``target_intervals`` intervals, or none if it has no non-null values."""
        if target_intervals < 1:
            raise DumpError("the target number of intervals must be at least 1")
        codec = PositionCodec.of(df.schema, column)
        lo, hi = df.agg(
            codec.position(F.min(col(column))), codec.position(F.max(col(column)))
        ).first()
        if lo is None:
            return cls(codec, 0, -1, 1)
        lo, hi = int(lo), int(hi)
        return cls(codec, lo, hi, max(1, -((lo - hi) // target_intervals)))

    @property
    def count(self) -> int:
        return (self.hi - self.lo) // self.step + 1

    def interval_of(self, value: Column) -> Column:
        """Return the ID of the interval containing a value. Decimals are used only where 64 bits would overflow."""
        position = self.axis.position(value)
        if max(abs(self.lo), abs(self.hi), self.hi - self.lo) <= _MAX_LONG:
            return int_div(position.cast("long") - self.lo, self.step)
        return int_div(
            position.cast(_WIDE_DECIMAL_TYPE) - _decimal_literal(self.lo),
            _decimal_literal(self.step),
        )

    def bounds(self, interval_id: Column) -> list[Column]:
        """Return an interval's ``range_start``, inclusive ``range_last`` (at most ``hi``) and exclusive ``range_end``.

        For integer keys, ``range_end`` is a decimal because the last interval's end may overflow a 64-bit integer.
        """
        step = _decimal_literal(self.step)
        decode = self.axis.value
        start = interval_id * step + _decimal_literal(self.lo)
        last = decode(least(start + step - 1, _decimal_literal(self.hi)))
        end = (
            (start + step).cast(DecimalType(_MAX_DIGITS))
            if self.axis.is_integral
            else decode(start + step)
        )
        return [
            decode(start).alias("range_start"),
            last.alias("range_last"),
            end.alias("range_end"),
        ]

    def intervals(self, spark: SparkSession) -> DataFrame:
        return spark.range(self.count).select(
            F.col("id").alias("interval_id"), *self.bounds(F.col("id"))
        )


def column_ranges(
    df: DataFrame, columns: Sequence[str], target_intervals: int = DEFAULT_INTERVALS
) -> DataFrame:
    """Compute the min, max, interval width and interval count of each integer column in a single scan."""
    min_max_structs = [
        struct(
            lit(name).alias("column_name"),
            F.min(col(name)).cast("long").alias("min_value"),
            F.max(col(name)).cast("long").alias("max_value"),
        )
        for name in columns
    ]
    width = F.col("max_value").cast(_WIDE_DECIMAL_TYPE) - F.col("min_value")
    return (
        df.agg(array(*min_max_structs).alias("extremes"))
        .select(inline("extremes"))
        .withColumn(
            "step",
            when(width == 0, 1).otherwise(
                int_div(width + (target_intervals - 1), target_intervals)
            ),
        )
        .withColumn("n_intervals", zeroifnull(int_div(width, F.col("step")) + 1))
    )


def count_rows_by_key(df: DataFrame, column: str) -> DataFrame:
    """Return ``n_rows`` per non-null ``key``. Partial aggregation before the shuffle avoids skew from hot keys."""
    keys = df.select(col(column).alias("key")).where(F.col("key").isNotNull())
    return keys.groupBy("key").agg(F.count("*").alias("n_rows"))


def compute_interval_stats(
    df: DataFrame, column: str, target_intervals: int
) -> DataFrame:
    """Compute the bounds, ``n_keys``, ``n_rows`` and ``max_key_rows`` of every interval, including empty ones."""
    spec = IntervalSpec.of(df, column, target_intervals)
    key_counts = count_rows_by_key(df, column).select(
        spec.interval_of(F.col("key")).alias("interval_id"), "n_rows"
    )
    placeholders = df.sparkSession.range(spec.count).select("id", lit(0))
    return (
        key_counts.union(placeholders)
        .groupBy("interval_id")
        .agg(
            count_if(F.col("n_rows") > 0).alias("n_keys"),
            F.sum("n_rows").alias("n_rows"),
            F.max("n_rows").alias("max_key_rows"),
        )
        .select("*", *spec.bounds(F.col("interval_id")))
    )


def intervals_to_scan(
    df: DataFrame,
    key: str,
    target_intervals: int,
    time_column: str,
    start: datetime,
    end: datetime,
) -> DataFrame:
    """Return each non-empty key interval's min and max time, and whether it must be scanned for ``[start, end)``.

    ``n_passing`` is the number of rows in the interval that fall within that time window.
    """
    in_window = build_filter_condition(
        [Filter(time_column, ">=", start), Filter(time_column, "<", end)], df.schema
    )
    zone_map = (
        df.where(col(key).isNotNull())
        .groupBy(
            IntervalSpec.of(df, key, target_intervals)
            .interval_of(col(key))
            .alias("interval_id")
        )
        .agg(
            F.count("*").alias("n_rows"),
            F.min(col(time_column)).alias("min_time"),
            F.max(col(time_column)).alias("max_time"),
            count_if(in_window).alias("n_passing"),
        )
    )
    overlaps = build_filter_condition(
        [Filter("max_time", ">=", start), Filter("min_time", "<", end)], zone_map.schema
    )
    must_scan = coalesce(overlaps, lit(False)).alias("must_scan")
    return zone_map.select(
        "interval_id", "n_rows", "min_time", "max_time", must_scan, "n_passing"
    )


def _decimal_literal(number: int) -> Column:
    return lit(Decimal(number))
