"""Tests for verifying, repairing, compacting and loading dumps. The corrupt data is synthetic."""

from datetime import datetime

import pytest
from pyspark.sql.types import StructType, TimestampNTZType

from skipscan.errors import DumpError, OutputExistsError
from skipscan.functions.json_decode import LineFormat
from skipscan.jobs.maintenance import compact_dumps, load_dump, repair_dump, verify_dump
from skipscan.operators.chunks import Chunking
from skipscan.sources.stored import MONTH_COLUMN
from tests.support import (
    to_multiset,
    read_chunk_lines,
    read_part_lines,
    snapshot_files,
    write_lines,
)

FORMAT = LineFormat(
    StructType().add("k", "long").add("t", TimestampNTZType()), optional=["t"]
)
MAY = datetime(2024, 5, 6)


def line(key):
    return f'{{"k":{key},"t":"2024-05-06T00:00:00"}}'


@pytest.fixture
def damaged(tmp_path):
    """Write a corrupt dump and return its path.

    Chunk ``00`` is valid apart from a duplicate, ``01`` has a truncated line, ``02`` is missing,
    ``03`` has an extra line, and ``04`` has only a blank line.
    """
    lines_by_chunk = {
        "00": [line(1), line(1), '{"k":2,"t":null}'],
        "01": [line(10), '{"k":1'],
        "03": [line(30), line(31)],
        "04": [""],
    }
    for name, lines in lines_by_chunk.items():
        write_lines(tmp_path / "dump" / name / "part-0", *lines)
    return tmp_path / "dump"


@pytest.fixture
def expected(table):
    return table(
        [(1, MAY), (2, None), (10, MAY), (20, MAY), (20, MAY), (30, MAY)],
        "k int, t timestamp_ntz",
    )


def test_repair_rewrites_only_mismatched_chunks_without_deleting_files(
    damaged, expected, at_any_size
):
    files_before = snapshot_files(damaged)
    valid_chunk_files = snapshot_files(damaged / "00")
    assert verify_dump(str(damaged), expected, FORMAT) == {
        "missing": 1,
        "surplus": 1,
        "unsound": 2,
    }

    report = repair_dump(str(damaged), expected, FORMAT, "k")
    assert to_multiset(report) == to_multiset(
        [("00", False, 3, 3), ("01", True, 2, 2), ("03", True, 2, 1)]
    )
    assert read_chunk_lines(damaged)["01"] == [line(10), line(20)]
    assert snapshot_files(damaged / "00") == valid_chunk_files
    assert set(files_before.values()) <= set(snapshot_files(damaged).values())
    assert not any(verify_dump(str(damaged), expected, FORMAT).values())

    repaired_files = snapshot_files(damaged)
    repair_dump(str(damaged), expected, FORMAT, "k")
    assert snapshot_files(damaged) == repaired_files


def test_repair_rejects_unchunked_dump(damaged, expected):
    write_lines(damaged / "part-0", line(5))
    files_before = snapshot_files(damaged)
    with pytest.raises(DumpError):
        repair_dump(str(damaged), expected, FORMAT, "k")
    assert snapshot_files(damaged) == files_before


def test_compaction_is_idempotent(spark, damaged, tmp_path):
    first_dir = str(tmp_path / "once")
    second_dir = str(tmp_path / "twice")
    compact_dumps(
        spark,
        [str(damaged)],
        first_dir,
        FORMAT,
        "k",
        Chunking(count=2),
        str(tmp_path / "quarantine"),
    )
    compact_dumps(spark, [first_dir], second_dir, FORMAT, "k", Chunking(count=2))
    assert read_chunk_lines(first_dir) == {
        "0": [line(1), line(10), '{"k":2,"t":null}'],
        "1": [line(30), line(31)],
    }
    assert read_chunk_lines(second_dir) == read_chunk_lines(first_dir)
    assert len(read_part_lines(tmp_path / "quarantine")) == 2
    with pytest.raises(OutputExistsError):
        compact_dumps(spark, [first_dir], second_dir, FORMAT, "k")


def test_load_is_idempotent_and_picks_up_repairs(spark, damaged, expected, tmp_path):
    def load():
        return load_dump(
            spark, str(damaged), str(tmp_path / "table"), "may", FORMAT, "t"
        )

    common_rows = [
        ("00", 1, 202405),
        ("00", 1, 202405),
        ("00", 2, 0),
        ("01", 10, 202405),
        ("03", 30, 202405),
    ]
    assert to_multiset(load().select("chunk_dir", "k", MONTH_COLUMN)) == to_multiset(
        [*common_rows, ("03", 31, 202405)]
    )
    assert (
        len(read_part_lines(tmp_path / "table" / "dump_name=may" / "_quarantine")) == 2
    )
    files_before = snapshot_files(tmp_path / "table")
    load()
    assert snapshot_files(tmp_path / "table") == files_before

    repair_dump(str(damaged), expected, FORMAT, "k")
    assert to_multiset(load().select("chunk_dir", "k", MONTH_COLUMN)) == to_multiset(
        [*common_rows, ("01", 20, 202405)]
    )
