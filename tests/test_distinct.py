"""Tests for the DataFrame dump operators and their underlying joins."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, spark_partition_id, when

from skipscan.errors import InvalidColumnError, InvalidFilterError
from skipscan.operators.distinct import (
    add_column,
    add_columns_sequentially,
    dump_columns,
    first_column,
    dump_sample,
)
from skipscan.operators.increments import dump_after_high_water_marks
from skipscan.operators.joins import (
    distinct_join,
    fits_broadcast,
    lookup_join,
    compute_salt_counts,
)
from skipscan.operators.key_list import KeyList
from skipscan.operators.lookups import fetch_rows, find_unmatched_keys
from skipscan.operators.prefilter import KeyBloomFilter
from tests.support import to_multiset, get_query_plan, session_settings


@pytest.fixture(scope="module")
def triples():
    choice = random.Random(1).choice
    return [
        (
            choice([None, 1, 1, 2, 3]),
            choice([None, "a", "A", "a "]),
            choice([None, 0.5]),
        )
        for _ in range(99)
    ]


def test_chained_steps_match_single_distinct(table, triples, at_any_size):
    source_df = table(triples, "a long, b string, c double")
    expected = to_multiset({row for row in triples if None not in row[:2]})
    keys_df = first_column(source_df, "a")
    assert to_multiset(dump_columns(source_df, ["a", "b", "c"])) == expected
    assert (
        to_multiset(add_column(add_column(keys_df, source_df, "b"), source_df, "c"))
        == expected
    )
    assert (
        to_multiset(add_columns_sequentially(keys_df, source_df, ["b", "c"]))
        == expected
    )


def test_add_column_keeps_duplicate_keys_and_drops_unmatched_keys(table, at_any_size):
    source_df = table(
        [(1, "x"), (1, "x"), (1, None), (2, "y"), (3, "z"), (None, "n")],
        "k int, v string",
    )
    keys_df = table([1, 1, None, 2**40, *[2] * 2_500], "k long")
    assert to_multiset(add_column(keys_df, source_df, "v")) == Counter(
        {(1, "x"): 2, (1, None): 2, (2, "y"): 2_500}
    )


def test_signed_zero_and_nan_join_keys_are_normalized(table, at_any_size):
    source_df = table([(-0.0, 1), (0.0, 2), (float("nan"), 3)], "k double, v int")
    result_df = add_column(table([0.0, float("nan")], "k double"), source_df, "v")
    assert to_multiset(result_df) == to_multiset(
        [(0.0, 1), (0.0, 2), (float("nan"), 3)]
    )


def test_supports_special_characters_in_column_names(table):
    source_df = table([(1, 2), (1, 2)], "`a.b` int, `c ``d` int")
    assert to_multiset(
        add_column(
            first_column(source_df, "a.b"), source_df, "c `d", filters=["a.b >= 1"]
        )
    ) == to_multiset([(1, 2)])


def test_rejects_invalid_arguments(table):
    source_df = table([(1, 2)], "k int, v int")
    keys_df = table([1], "k int")
    for columns in ([], ["K"], ["k", "k"], ["k", "other"]):
        with pytest.raises(InvalidColumnError):
            dump_columns(source_df, columns)
    with pytest.raises(InvalidColumnError, match="held already"):
        add_column(keys_df, source_df, "k")
    with pytest.raises(InvalidFilterError):
        add_column(keys_df, source_df, "v", filters=["v > 1"])


def test_dump_prunes_columns_and_shuffles_once(table):
    plan = get_query_plan(
        dump_columns(
            table([], "a int, b int, c int, unused string"), ["a", "b"], ["c < 5"]
        )
    )
    assert plan.count(") Exchange") == 1
    assert "ReadSchema: struct<a:int,b:int,c:int>" in plan


def test_key_range_is_pushed_down_to_scan(table, at_any_size):
    plan = get_query_plan(
        add_column(table([5, 9], "k long"), table([(5, 1)], "k int, v int"), "v")
    )
    assert "GreaterThanOrEqual(k,5), LessThanOrEqual(k,9)" in plan


def test_keys_are_broadcast_only_within_threshold(spark, table):
    source_df = table([("a", 1)], "k string, v int")
    keys_df = table(["a", "long" * 1_000], "k string")
    for threshold, should_broadcast in (("3k", False), ("5kb", True)):
        with session_settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}
        ):
            assert (
                fits_broadcast(spark, KeyList.of(keys_df).n_bytes) == should_broadcast
            )
            assert to_multiset(add_column(keys_df, source_df, "v")) == to_multiset(
                [("a", 1)]
            )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(table, at_any_size, how):
    df = table([(key, n) for n in range(400) for key in (7, None, n)], "k int, n int")
    lookup_df = table(
        [(7, "a"), (7, "b"), (8, "c"), (None, "d"), (2**40, "e")], "k long, v string"
    )
    assert to_multiset(lookup_join(df, lookup_df, ["k"], how)) == to_multiset(
        df.join(lookup_df, ["k"], how)
    )


def test_lookup_join_spreads_hot_key_across_partitions(spark, as_if_large):
    df = spark.range(60_000).select(
        when(col("id") % 4 > 0, 0).otherwise(col("id")).alias("k"), "id"
    )
    joined_df = lookup_join(df, spark.range(60_000).toDF("k"), ["k"])
    rows_per_partition = [
        count for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_partition) == 60_000
    assert max(rows_per_partition) < 30_000


@pytest.mark.parametrize(
    ("value", "n_shuffles"), [("id", 2), ("id % 50", 3), ("if(id % 4 = 0, -1, id)", 3)]
)
def test_distinct_join_deduplicates_first_unless_rows_are_nearly_unique(
    spark, as_if_large, value, n_shuffles
):
    df = spark.range(40_000).selectExpr("if(id % 2 = 0, 0, id) AS k", f"{value} AS v")
    df = df.union(df.where("k = 1"))
    joined_df = distinct_join(df, spark.range(40_000).selectExpr("id + 0 AS k"), ["k"])
    assert get_query_plan(joined_df).count("hashpartitioning") == n_shuffles
    rows_with_partition_id = joined_df.select("k", "v", spark_partition_id()).collect()
    assert to_multiset(row[:2] for row in rows_with_partition_id) == to_multiset(
        df.distinct()
    )
    assert max(Counter(row[2] for row in rows_with_partition_id).values()) < 0.55 * len(
        rows_with_partition_id
    )


@pytest.mark.parametrize("key", ["id", "if(id % 2 = 0, 0, id)", "int(id)"])
def test_partition_size_is_bounded_for_highly_compressible_rows(spark, key):
    df = spark.range(100_000).selectExpr(
        f"{key} AS k", "lpad(string(id), 2000, '0') AS v"
    )
    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "2",
        },
    ):
        joined_df = distinct_join(
            df.union(df.where("k = 1")), spark.range(100_000).toDF("k"), ["k"]
        )
        bytes_per_partition = [
            size
            for _, size in joined_df.groupBy(spark_partition_id())
            .agg(F.sum(length("v")))
            .collect()
        ]
    assert sum(bytes_per_partition) == 100_000 * 2_000
    assert max(bytes_per_partition) < 64 * 2**20


def test_duplicate_high_water_marks_do_not_duplicate_rows(spark, table, at_any_size):
    source_df = spark.range(9_000).selectExpr("id AS k", "id AS at")
    high_water_marks_df = table([(5, 0)] * 2, "k long, mark_at long")
    assert to_multiset(
        dump_after_high_water_marks(source_df, high_water_marks_df, ["k"], "at").select(
            "k", "at"
        )
    ) == to_multiset(source_df)


def test_salt_counts_scale_with_key_frequency_and_shuffle_partitions(spark):
    id_col = col("id")
    key_col = when(id_col % 3 == 0, -1).when(id_col % 30 == 1, -2).otherwise(id_col)
    df = spark.range(400_000).select(key_col.alias("k"))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "300"}):
        assert sorted(compute_salt_counts(df, ["k"]).values()) == pytest.approx(
            [40, 400], rel=0.2
        )
    assert compute_salt_counts(spark.range(400_000), ["id"]) == {}


def test_fetch_rows_ignores_duplicate_keys(table, at_any_size):
    source_df = table(
        [(1, 10, "a"), (1, 20, "b"), (2, 30, "c"), (None, 40, "d")],
        "k int, n int, note string",
    )
    assert to_multiset(
        fetch_rows(source_df, table([1, 1, None], "k int"), ["note"], ["n > 10"])
    ) == to_multiset([("b",)])


def test_unmatched_keys_report_first_unmatched_column(table, at_any_size):
    source_df = table([(1, 1, 1), (2, None, 1)], "a int, b int, c int")
    keys_df = table(
        [(1, 1, 1), (1, 1, 2), (1, 1, 2), (2, 1, 1), (3, 1, 1), (1, None, 1)],
        "a int, b int, c int",
    )
    expected = [
        (1, 1, 2, 2, "c"),
        (2, 1, 1, 1, "b"),
        (3, 1, 1, 1, "a"),
        (1, None, 1, 1, None),
    ]
    assert to_multiset(find_unmatched_keys(keys_df, source_df)) == to_multiset(expected)


def test_sampling_is_deterministic_per_key(spark):
    def sample_keys(n_keys, fraction):
        return {
            key
            for (key,) in dump_sample(spark.range(n_keys), ["id"], fraction).collect()
        }

    sampled_keys = sample_keys(5_000, 0.1)
    assert abs(len(sampled_keys) - 500) < 100
    assert sampled_keys == {key for key in sample_keys(9_000, 0.1) if key < 5_000}
    assert sampled_keys < sample_keys(5_000, 0.2)


@pytest.mark.parametrize("max_task_bytes", [2**20, 0])
def test_saved_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, tmp_path, as_if_large, max_task_bytes
):
    KeyBloomFilter.build(spark.range(0, 40_000, 2), str(tmp_path / "filter"))
    candidates_df = spark.range(40_000).select(col("id").cast("int"))
    filtered_df = KeyBloomFilter.load(spark, str(tmp_path / "filter")).narrow(
        candidates_df, max_task_bytes
    )
    counts_by_parity = Counter(key % 2 for (key,) in filtered_df.collect())
    assert counts_by_parity[0] == 20_000
    assert counts_by_parity[1] < 200
    assert ("Join" in get_query_plan(filtered_df)) == (max_task_bytes == 0)
