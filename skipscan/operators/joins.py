"""Join a very large, skewed table to a lookup table of unknown size.

The lookup is measured first. If it fits within the session's ``spark.sql.autoBroadcastJoinThreshold``, it is broadcast
and the large table is not shuffled. Otherwise both sides are shuffled and hot keys are salted.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    coalesce,
    explode,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    rand,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    IntegralType,
    LongType,
    StringType,
    StructType,
)

from skipscan.functions.columns import (
    col,
    cols,
    approx_top_k,
    select_fields,
    make_unique_column_name,
)
from skipscan.functions.literals import array_literal

# At most this many keys are salted. Any remaining skew is mild and is left to adaptive query execution (AQE).
MAX_SALTED_KEYS = 1_000

# A hot key is split into salt buckets of about a quarter of an average task's rows.
_SALTS_PER_TASK = 4
_SAMPLE_FRACTION = 0.05
_WORD_BYTES = 8
# Minimum ratio of distinct rows to total rows for the input to count as nearly unique.
_UNIQUE_RATIO_THRESHOLD = 0.7
# Target input size for a task that joins and deduplicates. Its memory usage is several times this.
_BYTES_PER_TASK = 32 * 2**20


@dataclass(frozen=True)
class KeyDistribution:
    """The distribution of rows over a join key. It affects only partitioning, never the join result.

    Attributes:
        salts: the number of salt buckets for each hot key's hash, proportional to the key's share of the rows.
        is_nearly_unique: whether duplicate rows are rare, and none is frequent enough to need salting.
        n_bytes: the estimated in-memory size of all rows.
    """

    salts: Mapping[int, int]
    is_nearly_unique: bool
    n_bytes: int


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join to a ``lookup_df`` with few rows per key.

    Either side may be evaluated twice, so materialize inputs that are expensive to compute.
    """
    if is_broadcastable(lookup_df):
        return df.join(broadcast(lookup_df), list(on), how)
    return salted_join(df, lookup_df, on, compute_salt_counts(df, on), how)


def distinct_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    lookup_bytes: int | None = None,
    spread: Callable[[], KeyDistribution] | None = None,
) -> DataFrame:
    """Join the distinct rows of ``df`` to a lookup with one row per key, as in :func:`lookup_join`.

    A broadcast join runs before deduplication, so the rows it drops are never shuffled. Without a broadcast, nearly
    unique rows are joined and deduplicated in a single shuffle; other inputs are deduplicated before the join. The
    lookup size and key distribution are measured here unless supplied through ``lookup_bytes`` and ``spread``.

    The single shuffle's partition count is derived from the measured sizes. AQE would use compressed sizes and give
    one task millions of narrow rows to sort and hash.
    """
    lookup_bytes = _measure_bytes(lookup_df) if lookup_bytes is None else lookup_bytes
    if is_broadcastable(lookup_df, lookup_bytes):
        return df.join(broadcast(lookup_df), list(on), how).distinct()
    stats = (
        spread()
        if spread
        else measure_key_distributions(df, [(on, df.columns, lit(True))])[0]
    )
    if stats.is_nearly_unique:
        n_tasks = _estimate_task_count(df.sparkSession, stats.n_bytes + lookup_bytes)
        salted_df, replicated_df, join_keys = _salt_join_inputs(
            df, _align_integer_key_types(df, lookup_df, on), on, stats.salts, lit(0)
        )
        deduped_df = salted_df.repartition(n_tasks, *cols(join_keys)).distinct()
        return deduped_df.join(replicated_df.hint("merge"), join_keys, how).drop(
            *join_keys[len(on) :]
        )
    return salted_join(df.distinct(), lookup_df, on, stats.salts, how)


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join to ``keys_df`` if it can be broadcast, else return all rows. A cheap filter before an aggregation."""
    return (
        df.join(broadcast(keys_df), keys_df.columns, "left_semi")
        if is_broadcastable(keys_df)
        else df
    )


def total_bytes(schema: StructType) -> Column:
    """Return an aggregate estimating in-memory size: one word per row and per field, plus variable-length data."""
    return zeroifnull(F.sum(_row_bytes(schema)))


def _row_bytes(schema: StructType) -> Column:
    row_bytes = lit(_WORD_BYTES * (1 + len(schema))).cast("long")
    for field in schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += zeroifnull(octet_length(col(field.name)) + _WORD_BYTES)
        elif not isinstance(field.dataType, AtomicType):
            row_bytes += 4 * zeroifnull(octet_length(col(field.name).cast("string")))
    return row_bytes


def _measure_bytes(df: DataFrame) -> int:
    return df.agg(total_bytes(df.schema)).first()[0]


def fits_broadcast(spark: SparkSession, n_bytes: int) -> bool:
    """Return whether ``n_bytes`` is within the session's broadcast threshold."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?[0-9]+)([kmgtp]?)b?", threshold).groups()
    return n_bytes <= int(number) * 1024 ** " kmgtp".index(unit)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _estimate_task_count(spark: SparkSession, n_bytes: int) -> int:
    """Return a task count high enough to bound the input size per task and keep the cores busy."""
    return max(
        -(-n_bytes // _BYTES_PER_TASK),
        min(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)),
    )


def compute_salt_counts(df: DataFrame, on: Sequence[str]) -> dict[int, int]:
    """Map each hot key's hash to a number of salt buckets proportional to its share of the rows.

    Key frequencies come from a sample, which is safe because they affect only partitioning, never the join result.
    """
    sample_df = df.select(xxhash64(*cols(on)).alias("hash")).sample(
        _SAMPLE_FRACTION, seed=1
    )
    top_keys, n_rows = sample_df.agg(
        approx_top_k(F.col("hash"), MAX_SALTED_KEYS), F.count("*")
    ).first()
    return _pieces(get_shuffle_partitions(df.sparkSession), top_keys, n_rows)


def measure_key_distributions(
    df: DataFrame, join_specs: Sequence[tuple[Sequence[str], Sequence[str], Column]]
) -> list[KeyDistribution]:
    """Measure the key distributions of several joins in one scan. Each spec is (join keys, columns, row predicate)."""
    agg_exprs = []
    for on, columns, predicate in join_specs:
        key_hash, row_hash = (
            when(predicate, xxhash64(*cols(names))) for names in (on, columns)
        )
        sampled_key_hash, sampled_row_hash = (
            when(F.col("_is_drawn"), expr) for expr in (key_hash, row_hash)
        )
        metrics = {
            "keys": approx_top_k(sampled_key_hash, MAX_SALTED_KEYS),
            "tuples": approx_top_k(sampled_row_hash, 2),
            "n_drawn": F.count(sampled_key_hash),
            "is_varied": approx_count_distinct(row_hash)
            >= _UNIQUE_RATIO_THRESHOLD * F.count(row_hash),
            "n_bytes": zeroifnull(
                F.sum(when(predicate, _row_bytes(select_fields(df.schema, columns))))
            ),
        }
        agg_exprs.append(struct(*(expr.alias(name) for name, expr in metrics.items())))
    spark = df.sparkSession
    flagged_df = df.withColumn("_is_drawn", rand(seed=1) < _SAMPLE_FRACTION)
    n_partitions = get_shuffle_partitions(spark)
    distributions = []
    for top_keys, top_rows, n_sampled, is_mostly_distinct, n_bytes in flagged_df.agg(
        *agg_exprs
    ).first():
        salt_counts = _pieces(
            max(n_partitions, _estimate_task_count(spark, n_bytes)), top_keys, n_sampled
        )
        distributions.append(
            KeyDistribution(
                salt_counts,
                is_mostly_distinct and not _pieces(n_partitions, top_rows, n_sampled),
                n_bytes,
            )
        )
    return distributions


def _pieces(
    n_tasks: int, frequent_items: Sequence[tuple[int | None, int]], n_rows: int
) -> dict[int, int]:
    n_buckets = _SALTS_PER_TASK * n_tasks
    salt_counts = {
        value: -(-count * n_buckets // n_rows)
        for value, count in frequent_items
        if value is not None
    }
    return {value: n_salts for value, n_salts in salt_counts.items() if n_salts > 1}


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_counts: Mapping[int, int],
    how: str = "inner",
) -> DataFrame:
    """Join with hot keys salted across tasks, replicating their lookup rows once per salt value.

    The merge hint prevents Spark from broadcasting a lookup that only looks small because it is compressed.
    """
    # Including the partition ID in the hash spreads even identical rows across salt buckets.
    salted_df, replicated_df, join_keys = _salt_join_inputs(
        df, lookup_df, on, salt_counts, spark_partition_id()
    )
    return salted_df.join(replicated_df.hint("merge"), join_keys, how).drop(
        *join_keys[len(on) :]
    )


def _salt_join_inputs(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_counts: Mapping[int, int],
    salt_seed: Column,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both sides and the join keys, with any salt last. Equal rows with the same ``salt_seed`` share a salt."""
    if not salt_counts:
        return df, lookup_df, list(on)
    # Cast both sides to the same types before hashing, because equal numbers of different widths hash differently.
    key_hash = xxhash64(
        *(col(name).try_cast(df.schema[name].dataType.simpleString()) for name in on)
    )
    hashes, counts = (
        array_literal(list(values), LongType())
        for values in (salt_counts.keys(), salt_counts.values())
    )
    n_salts = coalesce(map_from_arrays(hashes, counts)[key_hash], lit(1))
    hashable_columns = [
        field.name
        for field in df.schema
        if not re.search(r"map<|variant", field.dataType.simpleString())
    ]
    salt_column = make_unique_column_name(df, "_salt")
    salted_df = df.withColumn(
        salt_column, pmod(F.hash(salt_seed, *cols(hashable_columns)), n_salts)
    )
    replicated_df = lookup_df.withColumn(
        salt_column, explode(sequence(lit(0), n_salts - 1))
    )
    return salted_df, replicated_df, [*on, salt_column]


def _align_integer_key_types(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Cast the lookup's integer join keys to their types in ``df``, so the join does not reshuffle ``df``.

    A key that overflows becomes null; it could not have matched any row anyway.
    """
    for name in on:
        target_type = df.schema[name].dataType
        lookup_type = lookup_df.schema[name].dataType
        if (
            isinstance(target_type, IntegralType)
            and isinstance(lookup_type, IntegralType)
            and target_type != lookup_type
        ):
            lookup_df = lookup_df.withColumn(name, col(name).try_cast(target_type))
    return lookup_df


def is_broadcastable(lookup_df: DataFrame, n_bytes: int | None = None) -> bool:
    """Return whether the lookup is small enough to broadcast. Its size is measured unless ``n_bytes`` is given."""
    return fits_broadcast(
        lookup_df.sparkSession,
        _measure_bytes(lookup_df) if n_bytes is None else n_bytes,
    )
