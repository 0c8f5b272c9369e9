"""Tests for chunking, equal-width intervals and balanced ranges against brute-force reference implementations."""

import random
from bisect import bisect_right
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from itertools import pairwise

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import LongType

from skipscan.errors import InvalidColumnError
from skipscan.functions.literals import range_index
from skipscan.operators.chunks import Chunking, ChunkPlan, assign_key_chunks
from skipscan.plans.balancing import balanced_intervals, pack_chunks
from skipscan.plans.gaps import find_widest_gaps
from skipscan.plans.halving import split_heavy_ranges
from skipscan.plans.intervals import IntervalSpec, compute_interval_stats
from tests.odd_tables import HIGHEST, LOWEST
from tests.support import to_multiset, get_query_plan

_rng = random.Random(2)
KEY_SETS = {
    "single": [5, 5, 5],
    "extremes": [LOWEST, LOWEST + 1, -1, 0, 0, 0, HIGHEST - 1, HIGHEST],
    "skewed": [
        *[1_000] * 200,
        *(
            offset + _rng.randrange(90)
            for offset in (-500, 990, 10**12)
            for _ in range(130)
        ),
    ],
}
parametrize_key_sets = pytest.mark.parametrize("keys", KEY_SETS.values(), ids=KEY_SETS)


def summarize_key_ranges(groups):
    """Return the ID, min key, max key, distinct key count and row count for each group of keys."""
    return [
        (group_id, min(keys), max(keys), len(set(keys)), len(keys))
        for group_id, keys in groups
    ]


@pytest.mark.parametrize(
    ("n_keys", "chunking", "size"),
    [
        (0, Chunking(every=10), 10),
        (100, Chunking(every=10), 10),
        (101, Chunking(every=10), 10),
    ]
    + [(25, Chunking(count=12), 3)],
)
def test_chunks_are_full_ordered_and_non_empty(
    table, as_if_large, n_keys, chunking, size
):
    keys = [i**2 for i in range(n_keys)]
    df = table([None, *reversed(keys), *keys], "k long")
    width = len(str((n_keys - 1) // size))
    expected = [
        (key, rank // size, f"{rank // size:0{width}}") for rank, key in enumerate(keys)
    ]
    assert to_multiset(assign_key_chunks(df, "k", chunking)) == to_multiset(expected)

    plan = ChunkPlan.of(df, "k", chunking)
    assert plan.folder_names == sorted({name for _, _, name in expected})
    assert to_multiset(
        table(keys, "k long").select("k", plan.chunk_id())
    ) == to_multiset(row[:2] for row in expected)


def test_ranking_avoids_single_partition_shuffle(table, as_if_large):
    assert "Exchange" not in get_query_plan(
        assign_key_chunks(table(range(100), "k long"), "k", Chunking(every=10))
    )


@pytest.mark.parametrize("n_starts", [0, 1, 2, 3, 8, 9, 300])
def test_range_index_matches_binary_search(spark, n_starts):
    starts = list(range(0, 3 * n_starts, 3))
    indexed_df = spark.range(-2, 1_000).select(
        "id", range_index(col("id"), starts, LongType())
    )
    assert to_multiset(indexed_df) == to_multiset(
        (value, max(0, bisect_right(starts, value) - 1)) for value in range(-2, 1_000)
    )


@parametrize_key_sets
@pytest.mark.parametrize("target", [1, 7])
def test_equal_width_intervals_cover_every_key_once(table, keys, target):
    lo, hi = min(keys), max(keys)
    step = max(1, -(-(hi - lo) // target))
    expected = []
    for interval_id, start in enumerate(range(lo, hi + 1, step)):
        key_counts = Counter(key for key in keys if start <= key < start + step)
        stats = len(key_counts), key_counts.total(), max(key_counts.values(), default=0)
        expected.append(
            (interval_id, *stats, start, min(start + step - 1, hi), start + step)
        )
    assert to_multiset(
        compute_interval_stats(table([None, *keys], "k long"), "k", target)
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    ("data_type", "starts"),
    [
        ("date", [date(1969, 12, 30), date(1970, 1, 1), date(1970, 1, 3)]),
        (
            "timestamp_ntz",
            [
                datetime(2024, 3, 10, 1),
                datetime(2024, 3, 10, 2, 30),
                datetime(2024, 3, 10, 4),
            ],
        ),
        ("decimal(6,2)", [Decimal("-0.05"), Decimal("0.10"), Decimal("0.25")]),
        ("decimal(20,0)", [Decimal(1), Decimal(2**63), Decimal(2**64 - 1)]),
        ("decimal(20,20)", [Decimal("1e-20"), Decimal("4e-20"), Decimal("7e-20")]),
    ],
)
def test_temporal_and_decimal_keys_split_like_integers(spark, table, data_type, starts):
    spec = IntervalSpec.of(table([starts[0], starts[-1]], f"k {data_type}"), "k", 2)
    assert to_multiset(
        spec.intervals(spark).select("interval_id", "range_start")
    ) == to_multiset(enumerate(starts))
    assert to_multiset(
        table(starts, f"k {data_type}").select(spec.interval_of(col("k")), "k")
    ) == to_multiset(enumerate(starts))


def test_interval_spec_rejects_string_column(table):
    with pytest.raises(InvalidColumnError):
        IntervalSpec.of(table(["a"], "k string"), "k", 2)


@parametrize_key_sets
def test_balanced_intervals(table, as_if_large, keys):
    groups = {}
    for key in keys:
        groups.setdefault(
            8 * sum(other < key for other in keys) // len(keys), []
        ).append(key)
    assert to_multiset(
        balanced_intervals(table([None, *keys], "k long"), "k", 8)
    ) == to_multiset(summarize_key_ranges(groups.items()))


@parametrize_key_sets
@pytest.mark.parametrize("window", [1, 150, 10_000])
def test_packing_is_greedy_for_any_window_size(table, as_if_large, keys, window):
    target_rows, chunks = -(-len(keys) // 6), [[]]
    for key, row_count in sorted(Counter(keys).items()):
        if chunks[-1] and len(chunks[-1]) + row_count > target_rows:
            chunks.append([])
        chunks[-1] += [key] * row_count
    assert to_multiset(
        pack_chunks(table(keys, "k long"), "k", 6, window)
    ) == to_multiset(summarize_key_ranges(enumerate(chunks)))


@parametrize_key_sets
def test_heavy_ranges_are_bisected_to_target_size(table, keys):
    def bisect_range(lo, hi, depth):
        range_keys = [key for key in keys if lo <= key <= hi]
        if len(range_keys) > -(-len(keys) // 20) and len(set(range_keys)) > 1:
            mid = (lo + hi) // 2
            return bisect_range(lo, mid, depth + 1) + bisect_range(
                mid + 1, hi, depth + 1
            )
        return (
            [(lo, hi, depth, len(set(range_keys)), len(range_keys))]
            if range_keys
            else []
        )

    assert to_multiset(
        split_heavy_ranges(table([None, *keys], "k long"), "k", 20)
    ) == to_multiset(bisect_range(min(keys), max(keys), 0))


@parametrize_key_sets
def test_widest_gaps(table, as_if_large, keys):
    gaps = [
        (low, high, high - low - 1)
        for low, high in pairwise(sorted(set(keys)))
        if high - low > 1
    ]
    widest_gaps = sorted(gaps, key=lambda gap: (-gap[2], gap[0]))[:30]
    expected = [(rank, *gap) for rank, gap in enumerate(widest_gaps, 1)]
    assert to_multiset(
        find_widest_gaps(table([None, *keys], "k long"), "k", 30)
    ) == to_multiset(expected)


@pytest.mark.parametrize("last", [0, HIGHEST])
def test_gap_size_is_exact_beyond_int64_range(table, last):
    gaps_df = find_widest_gaps(table([LOWEST, LOWEST, last], "k long"), "k", 1)
    assert to_multiset(gaps_df) == to_multiset([(1, LOWEST, last, last - LOWEST - 1)])
