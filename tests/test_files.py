"""Tests for folder name encoding, atomic writes and scratch storage."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from skipscan.errors import DumpError
from skipscan.sources.files import (
    Location,
    decode_folder_column,
    encode_folder_name,
    write_once,
)
from skipscan.sources.jsonl import FOLDER_ID_COLUMN, Dump, stage_jsonl, write_subfolders
from skipscan.sources.scratch import materialize, scratch_folder, scratch_scope
from tests.support import to_multiset, snapshot_files, write_lines


def test_labels_round_trip_through_non_hidden_folder_names(table, tmp_path):
    labels = [
        "",
        "~",
        ".",
        "..",
        "_hidden",
        "a/b",
        "a b+c",
        "100%",
        "%2F",
        "é*[x]{y}?",
        "k=v",
        "a:b",
        "007",
    ]
    labels += ["ж" * 300, "ж" * 301, "_a" * 300]
    df = table(list(enumerate(labels)), f"{FOLDER_ID_COLUMN} int, label string")
    dump = Dump(Location(df.sparkSession, tmp_path), df.select("label").schema)
    write_subfolders(
        df,
        dump.folder,
        dict(enumerate(encode_folder_name(label, dump.folder) for label in labels)),
    )
    decoded_df = dump.rows("folder").select(
        "label", decode_folder_column(col("folder"), dump.folder)
    )
    assert to_multiset(decoded_df) == to_multiset(zip(labels, labels))


def test_failed_write_leaves_no_partial_output(spark, tmp_path):
    def write_then_fail(path):
        stage_jsonl(spark.range(3), path)
        assert snapshot_files(tmp_path)
        raise OSError("disk full")

    with pytest.raises(OSError, match="disk full"):
        write_once(Location(spark, tmp_path / "out"), write_then_fail)
    assert not list(tmp_path.iterdir())


def test_scratch_uses_checkpoint_dir_and_deletes_only_its_own_files(spark, tmp_path):
    write_lines(tmp_path / "another-application" / "file", "keep me")
    files_before = snapshot_files(tmp_path)
    stub_conf = SimpleNamespace(
        get=lambda name, default: {"spark.checkpoint.dir": str(tmp_path)}[name]
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(type(spark), "conf", stub_conf)
        patch.delitem(vars(spark), "conf", raising=False)
        with scratch_scope(spark):
            df = materialize(spark.range(5))
            assert all(str(tmp_path) in file for file in df.inputFiles())
            assert df.count() == 5
    assert snapshot_files(tmp_path) == files_before


def test_scratch_requires_checkpoint_dir_on_cluster():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    stub_session = SimpleNamespace(conf={}, sparkContext=stub_context)
    with pytest.raises(DumpError, match="spark.checkpoint.dir"):
        scratch_folder(stub_session, "rows")
