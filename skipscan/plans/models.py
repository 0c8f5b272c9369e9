"""Regression models that compensate for a missing index by predicting ID ranges from time and row counts per key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, time, timedelta
from decimal import Decimal

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    avg,
    coalesce,
    concat,
    count,
    expm1,
    greatest,
    lit,
    log1p,
    log2,
    regr_slope,
    rint,
    shiftright,
    signum,
    trunc,
    unix_date,
    when,
    zeroifnull,
)
from pyspark.sql.types import NumericType

from skipscan.functions.columns import all_not_null, any_of, col, cols, select_fields
from skipscan.functions.filters import Filter, apply_filters, build_filter_condition
from skipscan.functions.times import month_start, to_micros
from skipscan.functions.types import DATETIME_TYPES
from skipscan.operators.joins import lookup_join
from skipscan.plans.intervals import count_rows_by_key
from skipscan.sources.files import NO_SUCCESS_MARKER_OPTIONS, Location, write_once
from skipscan.sources.scratch import materialize

# IDs above 2^53 lose precision as doubles, so predicted ranges are widened by this relative tolerance.
_FLOAT_TOLERANCE = 1e-15
_NUM_HASH_FEATURES = 512
# Regularize each attribute value's coefficient as if this many additional average keys had that value.
_RIDGE_PENALTY = 2.0


def fit_id_by_time_models(df: DataFrame, id_column: str, time_column: str) -> DataFrame:
    """Fit one least-squares model per month: ``id = intercept + slope * seconds since month start``.

    ``margin`` bounds every residual of the returned model, including rounding error, so a time filter can safely be
    converted to an ID range. ``last_id`` is the month's highest ID.
    """
    month = month_start(col(time_column))
    seconds = (to_micros(col(time_column)) - unix_date(month) * 86_400_000_000) / 1e6
    points = df.where(all_not_null([id_column, time_column]))
    points = points.select(
        month.alias("month_start"),
        seconds.alias("x"),
        col(id_column).cast("long").alias("id"),
    )
    # A double cannot represent a large ID exactly, so fit each 32-bit half and combine the slopes linearly.
    high = shiftright("id", 32).cast("double")
    low = F.col("id").bitwiseAND(2**32 - 1).cast("double")
    fitted_slope = regr_slope(high, "x") * 2.0**32 + regr_slope(low, "x")
    slope = when(F.min("x") < F.max("x"), fitted_slope).otherwise(0.0)
    min_id = F.min("id").cast("decimal(19,0)")
    mean_offset = (F.sum(F.col("id").cast("decimal(19,0)")) - min_id * count("*")).cast(
        "double"
    ) / count("*")
    intercept = min_id.cast("double") + (mean_offset - slope * avg("x"))
    coefficients = points.groupBy("month_start").agg(
        slope.alias("slope"), intercept.alias("intercept")
    )
    slope_term = F.col("slope") * F.col("x")
    error = F.abs(high * 2.0**32 - F.col("intercept") + low - slope_term)
    return (
        lookup_join(points, materialize(coefficients), ["month_start"])
        .groupBy("month_start")
        .agg(
            count("*").alias("n_rows"),
            any_value("slope").alias("slope"),
            any_value("intercept").alias("intercept"),
            (F.max(error + _FLOAT_TOLERANCE * (error + F.abs(slope_term))) + 1).alias(
                "margin"
            ),
            F.max("id").alias("last_id"),
        )
    )


def load_or_fit_id_models(
    df: DataFrame, id_column: str, time_column: str, path: str
) -> DataFrame:
    """Load the models at ``path``, fitting and saving them first if none exist. Existing models may be stale."""
    spark = df.sparkSession
    write_once(
        Location(spark, path),
        lambda staging_dir: fit_id_by_time_models(df, id_column, time_column)
        .write.options(**NO_SUCCESS_MARKER_OPTIONS)
        .parquet(staging_dir),
    )
    return spark.read.parquet(path)


def predict_id_ranges(
    models: DataFrame, start: datetime, end: datetime
) -> list[tuple[Decimal, Decimal]]:
    """Predict inclusive ID ranges for ``[start, end)``: one per month, plus one for IDs above the highest fitted ID."""
    monthly_models = sorted(models.collect())
    high_watermark = max(
        (Decimal(model.last_id) for model in monthly_models),
        default=Decimal("-Infinity"),
    )
    ranges = [(high_watermark + 1, Decimal("Infinity"))]
    for model in monthly_models:
        start_of_month = datetime.combine(model.month_start, time())
        overlap = max(start, start_of_month), min(
            end, (start_of_month + timedelta(days=31)).replace(day=1)
        )
        if overlap[0] < overlap[1]:
            ids = [
                model.intercept + model.slope * (ts - start_of_month).total_seconds()
                for ts in overlap
            ]
            margin = model.margin + _FLOAT_TOLERANCE * max(map(abs, ids))
            ranges.append((Decimal(min(ids) - margin), Decimal(max(ids) + margin)))
    return ranges


def scan_time_window(
    df: DataFrame,
    models: DataFrame,
    id_column: str,
    time_column: str,
    start: datetime,
    end: datetime,
) -> DataFrame:
    """Return the rows in the time window ``[start, end)``, scanning only the predicted ID ranges.

    Rows inserted after the models were fitted are included, provided that their IDs exceed all earlier IDs.
    """
    in_ranges = any_of(
        build_filter_condition(
            [Filter(id_column, ">=", min_id), Filter(id_column, "<=", max_id)],
            df.schema,
        )
        for min_id, max_id in predict_id_ranges(models, start, end)
    )
    return apply_filters(
        df.where(in_ranges),
        [Filter(time_column, ">=", start), Filter(time_column, "<", end)],
    )


def with_actual_row_counts(
    keys_df: DataFrame, source: DataFrame, key: str
) -> DataFrame:
    """Add ``actual_rows``, the source row count per key, to a DataFrame of unique keys."""
    row_counts = count_rows_by_key(source, key).toDF(key, "actual_rows")
    return keys_df.join(row_counts, [key], "left").withColumn(
        "actual_rows", zeroifnull("actual_rows")
    )


@dataclass(frozen=True)
class RowCountModel:
    """Predicts a key's row count by ridge regression on ``ln(1 + rows)``, with one multiplicative factor per attribute.

    Feature hashing into a fixed number of buckets keeps the model size independent of the data, and null or unseen
    values need no special handling.
    """

    attributes: Sequence[str]
    stages: PipelineModel | None

    @classmethod
    def fit(cls, labeled_df: DataFrame, attributes: Sequence[str]) -> RowCountModel:
        """Train on keys labeled with ``actual_rows``, reading them more than once. With no keys, predictions are 0."""
        features = _features(labeled_df, attributes)
        training_df = labeled_df.withColumns(features).select(
            *features, log1p("actual_rows").alias("_label")
        )
        n_keys = training_df.count()
        if n_keys == 0:
            return cls(attributes, None)
        hasher = FeatureHasher(
            inputCols=list(features),
            outputCol="_features",
            numFeatures=_NUM_HASH_FEATURES,
        )
        regression = LinearRegression(
            featuresCol="_features",
            labelCol="_label",
            predictionCol="_prediction",
            solver="normal",
            regParam=_RIDGE_PENALTY / n_keys,
            standardization=False,
        )
        return cls(attributes, Pipeline(stages=[hasher, regression]).fit(training_df))

    def predict(self, keys_df: DataFrame) -> DataFrame:
        """Add a non-negative ``predicted_rows`` column."""
        if self.stages is None:
            return keys_df.withColumn("predicted_rows", lit(0.0))
        scored_df = self.stages.transform(
            keys_df.withColumns(_features(keys_df, self.attributes))
        )
        predicted_rows = greatest(expm1("_prediction"), lit(0.0))
        return scored_df.select(
            *cols(keys_df.columns), predicted_rows.alias("predicted_rows")
        )


def _features(keys_df: DataFrame, attributes: Sequence[str]) -> dict[str, Column]:
    """Build a categorical feature per attribute, bucketing dates by quarter and numbers in log2 steps of 0.5."""
    features = {}
    for i, field in enumerate(select_fields(keys_df.schema, attributes)):
        value = col(field.name)
        if isinstance(field.dataType, DATETIME_TYPES):
            value = trunc(value.cast("date"), "quarter")
        elif isinstance(field.dataType, NumericType):
            value = signum(value) * rint(2 * log2(1 + F.abs(value.cast("double"))))
        features[f"_feature_{i}"] = coalesce(
            concat(lit("="), value.cast("string")), lit("unknown")
        )
    return features
