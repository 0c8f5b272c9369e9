"""Tests for incremental merges and upserts into stored tables."""

from datetime import datetime
from itertools import permutations

import pytest
from pyspark.sql.types import StructType

from skipscan.jobs.incremental import (
    merge_new_tuples,
    get_merge_candidates,
    upsert_latest,
)
from skipscan.sources.stored import KeyedTable, StoredTable, stage_parquet
from tests.support import to_multiset, session_settings, snapshot_files

MAY = datetime(2024, 5, 31, 23, 59)
JUNE = datetime(2024, 6, 1)
VERSIONED_SCHEMA = "k int, t timestamp_ntz, version int, v string"
BATCHES = [
    [(1, MAY, 1, "first"), (1, MAY, 1, "first"), (2, JUNE, 5, "newest")],
    [(1, MAY, 2, None), (2, JUNE, 4, "late")],
]


def test_merge_inserts_only_new_rows_and_is_idempotent(
    spark, table, tmp_path, at_any_size
):
    target = StoredTable(
        spark,
        str(tmp_path),
        StructType.fromDDL("k int, t timestamp_ntz, load int"),
        "t",
    )
    merge_new_tuples(
        target,
        table([(1, MAY), (1, MAY), (1, None)], "k int, t timestamp_ntz"),
        {"load": 1},
    )
    first_batch_files = snapshot_files(tmp_path)
    second_batch_df = table([(1, MAY), (1, None), (1, JUNE)], "k int, t timestamp_ntz")
    merge_new_tuples(target, second_batch_df, {"load": 2})
    files_before_replay = snapshot_files(tmp_path)
    merge_new_tuples(target, second_batch_df, {"load": 3})

    assert to_multiset(target.read()) == to_multiset(
        [(1, MAY, 1), (1, None, 1), (1, JUNE, 2)]
    )
    assert first_batch_files.items() < files_before_replay.items()
    assert snapshot_files(tmp_path) == files_before_replay


@pytest.mark.parametrize("batches", list(permutations(BATCHES)))
def test_upsert_keeps_latest_version_regardless_of_batch_order(
    spark, table, tmp_path, batches
):
    target = KeyedTable(
        spark, str(tmp_path), StructType.fromDDL(VERSIONED_SCHEMA), ["k", "t"], "t"
    )
    for batch in batches:
        upsert_latest(target, table(batch, VERSIONED_SCHEMA), ["version"])
    files_before_replay = snapshot_files(tmp_path)
    upsert_latest(target, table(batches[0], VERSIONED_SCHEMA), ["version"])
    assert to_multiset(target.read()) == to_multiset(
        [(1, MAY, 2, None), (2, JUNE, 5, "newest")]
    )
    assert snapshot_files(tmp_path) == files_before_replay


@pytest.mark.parametrize(("limit", "n_rivals"), [("-1", 200), ("100", 101), ("1m", 51)])
def test_late_arriving_row_does_not_shuffle_entire_month_partition(
    spark, table, tmp_path, limit, n_rivals
):
    schema = "k int, t timestamp_ntz"
    target = StoredTable(spark, str(tmp_path), StructType.fromDDL(schema), "t")
    target.commit(
        table([(key, ts) for key in range(100) for ts in (MAY, JUNE, None)], schema)
    )
    keys = [(0, MAY), *((key, JUNE) for key in range(50))]
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        candidates = to_multiset(get_merge_candidates(target, table(keys, schema)))
    assert candidates.total() == n_rivals
    assert to_multiset(keys) <= candidates


def test_commit_without_marker_is_ignored(spark, table, tmp_path):
    target = StoredTable(spark, str(tmp_path), StructType.fromDDL("k int"))
    target.commit(table([1], "k int"))
    stage_parquet(table([2], "k int"), str(tmp_path / "commit_no=1"), None)
    assert to_multiset(target.read()) == to_multiset([(1,)])
    target.commit(table([3], "k int"))
    assert to_multiset(target.read()) == to_multiset([(1,), (3,)])


def test_read_skips_commits_before_latest_snapshot(spark, table, tmp_path):
    target = KeyedTable(
        spark,
        str(tmp_path),
        StructType.fromDDL("k int, v int"),
        ["k"],
        snapshot_every=2,
    )
    for commit_no in range(4):
        target.commit(table([(-1, commit_no), (commit_no, commit_no)], "k int, v int"))
    assert to_multiset(target.read()) == to_multiset(
        [(-1, 3), (0, 0), (1, 1), (2, 2), (3, 3)]
    )
    assert {file.split("/")[-3] for file in target.read().inputFiles()} == {
        "commit_no=2",
        "commit_no=3",
    }
