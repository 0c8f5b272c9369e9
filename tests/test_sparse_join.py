"""Tests for ``sparse_join``, which prefilters unmatched rows before the shuffle, against a regular Spark join."""

import pytest
from pyspark.sql.functions import col, struct

from skipscan.operators import prefilter
from skipscan.operators.joins import salted_join
from skipscan.operators.prefilter import MAX_TASK_BYTES, sparse_join
from tests.support import to_multiset

N_ROWS = 4_000


@pytest.fixture(scope="module")
def rows(table):
    edge_case_rows = [(None, "no key"), (0, None), *[(50, "repeated")] * 20]
    return table(
        [*((key, f"row {key}") for key in range(N_ROWS)), *edge_case_rows],
        "key int, `a.text` string",
    )


@pytest.fixture(scope="module")
def lookup(table):
    return table(
        [(None, 0), (2**40, 1), *((key, key) for key in range(0, N_ROWS, 50))],
        "key long, found long",
    )


@pytest.mark.parametrize(
    ("how", "max_task_bytes"),
    [
        *((how, MAX_TASK_BYTES) for how in ("inner", "left", "left_semi", "left_anti")),
        ("left", 0),
    ],
)
def test_matches_regular_join(rows, lookup, as_if_large, how, max_task_bytes):
    actual_df = sparse_join(rows, lookup, ["key"], how, max_task_bytes)
    expected_df = rows.join(lookup, ["key"], how)
    assert (actual_df.columns, to_multiset(actual_df)) == (
        expected_df.columns,
        to_multiset(expected_df),
    )


def test_struct_join_key_with_null_field_matches(rows, lookup, as_if_large):
    rows, lookup = (
        df.withColumn("key", struct(col("key").cast("long").alias("id")))
        for df in (rows, lookup)
    )
    assert to_multiset(sparse_join(rows, lookup, ["key"], "left")) == to_multiset(
        rows.join(lookup, ["key"], "left")
    )


def test_anti_join_with_empty_lookup_keeps_all_rows(rows, lookup, as_if_large):
    assert to_multiset(
        sparse_join(rows, lookup.limit(0), ["key"], "left_anti")
    ) == to_multiset(rows)


def test_few_unmatched_rows_are_shuffled(rows, lookup, as_if_large, monkeypatch):
    shuffled_counts = []

    def salted_join_spy(df, *args):
        shuffled_counts.append(df.count())
        return salted_join(df, *args)

    monkeypatch.setattr(prefilter, "salted_join", salted_join_spy)
    sparse_join(rows, lookup, ["key"], "left_anti")
    assert (
        0
        <= sum(shuffled_counts) - rows.join(lookup, ["key"], "left_semi").count()
        < 0.02 * N_ROWS
    )
