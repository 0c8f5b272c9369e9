"""Hamming distance search over 64-bit fingerprints using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

If two fingerprints differ in at most ``d`` bits, one of their two segments differs in at most ``d // 2``. Each
fingerprint is therefore indexed in one table per segment and probes every value in a small Hamming ball around its own
segment. Candidates are verified on all 64 bits. Two 32-bit segments keep buckets small even for billions of
fingerprints.

Large numbers of near-duplicates can still produce oversized buckets. Instead of comparing all pairs in such a bucket,
it is split recursively on its remaining free bits, which bounds the number of candidates per probe.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bitwise_not,
    call_function,
    col,
    collect_list,
    exists,
    explode,
    inline,
    lit,
)
from pyspark.sql.types import StructType

from skipscan.functions.literals import array_literal
from skipscan.operators.joins import lookup_join, salted_join, compute_salt_counts
from skipscan.sources.scratch import materialize

# A bucket is keyed by the offset of its lowest free bit and the values of its fixed bits.
_BUCKET_COLUMNS = ["open_from", "fixed_bits"]


def find_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int, bucket_limit: int = 256
) -> DataFrame:
    """Return rows of a ``fingerprint`` and its ``matches``, an array of others within ``max_distance`` bits.

    The input's ``fingerprint`` column must hold distinct non-null longs. Every matching pair appears at least once, in
    either direction. ``bucket_limit`` controls when buckets are split and does not affect which pairs are found.
    """
    if max_distance < 0 or bucket_limit < 2:
        raise ValueError("max_distance must be at least 0, and bucket_limit at least 2")
    entries = fingerprints.select("fingerprint", lit(0).alias("open_from"))
    probes = entries.withColumn("sought", col("fingerprint"))
    match_dfs, width = [], 64
    while True:
        width //= 2
        entries = _bucket_by_segment(
            entries.withColumn("segment", explode(lit([0, 1]))), "fingerprint", width
        )
        probes = _bucket_by_segment(
            _expand_hamming_balls(probes, width, max_distance), "sought", width
        )
        if width == 32:
            # Distance is symmetric, so when a segment differs only the larger value needs to probe for the smaller.
            probes = probes.where(col("sought") <= col("fingerprint"))
        oversized_buckets = materialize(
            entries.groupBy(_BUCKET_COLUMNS)
            .count()
            .where(col("count") > bucket_limit)
            .drop("count")
        )
        if oversized_buckets.isEmpty():
            return reduce(
                DataFrame.union,
                [*match_dfs, _verify_candidates(probes, entries, max_distance)],
            )
        match_dfs.append(
            _verify_candidates(
                probes,
                lookup_join(entries, oversized_buckets, _BUCKET_COLUMNS, "left_anti"),
                max_distance,
            )
        )
        entries = materialize(
            lookup_join(entries, oversized_buckets, _BUCKET_COLUMNS, "left_semi")
        )
        probes = materialize(
            lookup_join(probes, oversized_buckets, _BUCKET_COLUMNS, "left_semi")
        )


def _expand_hamming_balls(
    probes: DataFrame, width: int, max_distance: int
) -> DataFrame:
    """Generate one probe per combination of bit flips within the search radius of either free segment.

    With a remaining distance of ``r`` bits, the first segment uses radius ``r // 2``. Any pair it misses differs by
    more than half of ``r`` in that segment, so radius ``(r - 1) // 2`` is enough for the second.
    """
    flips = [
        {
            "segment": segment,
            "mask": sum(1 << position for position in positions),
            "needs": 2 * radius + segment,
        }
        for segment in (0, 1)
        for radius in range((max_distance - segment) // 2 + 1)
        for positions in combinations(range(width), radius)
    ]
    probe_value = col("sought")
    flipped = probe_value.bitwiseXOR(
        _shift_left(col("mask"), col("open_from") + col("segment") * width)
    )
    return (
        probes.select(
            "*",
            inline(
                array_literal(
                    flips, StructType.fromDDL("segment int, mask long, needs int")
                )
            ),
        )
        .where(
            bit_count(probe_value.bitwiseXOR(col("fingerprint"))) + col("needs")
            <= max_distance
        )
        .select("fingerprint", "open_from", "segment", flipped.alias("sought"))
    )


def _bucket_by_segment(df: DataFrame, value_column: str, width: int) -> DataFrame:
    """Assign each row a bucket key that fixes its ``segment`` of the free bits and leaves the other segment free."""
    free_offset = col("open_from") + (1 - col("segment")) * width
    free_mask = _shift_left(lit((1 << width) - 1).cast("long"), free_offset)
    bucket_key = {
        "open_from": free_offset,
        "fixed_bits": col(value_column).bitwiseAND(bitwise_not(free_mask)),
    }
    return df.withColumns(bucket_key).drop("segment")


def _verify_candidates(
    probes: DataFrame, entries: DataFrame, max_distance: int
) -> DataFrame:
    def is_match(candidate: Column) -> Column:
        return bit_count(candidate.bitwiseXOR(col("fingerprint"))).between(
            1, max_distance
        )

    buckets = entries.groupBy(_BUCKET_COLUMNS).agg(
        collect_list("fingerprint").alias("members")
    )
    matched_df = salted_join(
        probes, buckets, _BUCKET_COLUMNS, compute_salt_counts(probes, _BUCKET_COLUMNS)
    ).where(exists("members", is_match))
    return matched_df.select(
        "fingerprint", F.filter("members", is_match).alias("matches")
    )


def _shift_left(value: Column, n_bits: Column) -> Column:
    return call_function("shiftleft", value, n_bits)
