"""Tests for streaming queries across stops, restarts and micro-batch replays."""

from datetime import datetime

import pytest
from pyspark.sql.types import StructType

from skipscan.sources.jsonl import read_lines
from skipscan.streaming.dumps import start_add_column, start_dump
from skipscan.streaming.marks import start_key_marks
from skipscan.streaming.runner import read_line_stream, read_table_stream
from tests.support import to_multiset, read_chunk_lines, write_lines, write_parquet

SCHEMA = "id long, k int, t timestamp_ntz"
EARLY = datetime(2000, 1, 1)
LATE = datetime(2024, 6, 1)
MICRO_BATCHES = [
    [(1, 1, LATE), (2, 1, LATE), (3, None, LATE)],
    [(4, 1, EARLY), (5, 2, None)],
    [(6, 1, LATE), (7, 2, None), (8, 1, EARLY), (9, 3, EARLY)],
]


def remove_last_checkpoint_commit(output):
    """Simulate a crash after a micro-batch is written but before it is committed to the checkpoint."""
    commits_dir = output / "_progress" / "commits"
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture(params=["stop", "crash"])
def arrivals(request, spark, tmp_path):
    """Yield a stream after writing each input file, simulating a clean stop or a crash between runs."""

    def generate_streams():
        (tmp_path / "inbox").mkdir()
        for batch_index, rows in enumerate(MICRO_BATCHES):
            write_parquet(tmp_path / "inbox" / f"{batch_index}.parquet", rows, SCHEMA)
            stream_df = read_table_stream(
                spark, str(tmp_path / "inbox"), StructType.fromDDL(SCHEMA)
            )
            yield stream_df
            if request.param == "crash" and batch_index == 1:
                remove_last_checkpoint_commit(tmp_path / "out")

    return generate_streams()


def test_dump_deduplicates_across_restarts(arrivals, tmp_path):
    for stream_df in arrivals:
        start_dump(
            stream_df, ["k", "t"], str(tmp_path / "out"), ["k < 3"]
        ).awaitTermination()
    assert list(read_chunk_lines(tmp_path / "out").values()) == [
        ['{"k":1,"t":"2024-06-01T00:00:00"}'],
        ['{"k":1,"t":"2000-01-01T00:00:00"}', '{"k":2,"t":null}'],
        [],
    ]


def test_key_marks_count_each_row_once_and_are_monotonic(arrivals, tmp_path):
    for stream_df in arrivals:
        query, marks = start_key_marks(
            stream_df, ["k"], "t", "id", str(tmp_path / "out")
        )
        query.awaitTermination()
    assert to_multiset(marks.read()) == to_multiset(
        [(1, LATE, 8, 5), (2, None, 7, 2), (3, EARLY, 9, 1)]
    )


def test_add_column_enriches_key_files_incrementally(spark, table, tmp_path):
    source = table([(1, "a"), (1, "a"), (2, None), (9, "z")], "k int, v string")
    input_dir, output_dir, quarantine_dir = (
        tmp_path / name for name in ("inbox", "out", "quarantine")
    )

    def run_query():
        lines_df = read_line_stream(spark, str(input_dir))
        start_add_column(
            lines_df,
            source,
            ["k"],
            "v",
            str(output_dir),
            str(quarantine_dir),
            ["k < 9"],
        ).awaitTermination()

    # The truncated JSON line is synthetic test data.
    write_lines(input_dir / "0" / "keys", '{"k":1}', '{"k":', '{"k":9}')
    run_query()
    remove_last_checkpoint_commit(output_dir)
    write_lines(input_dir / "1" / "keys", '{"k":1}', '{"k":2}')
    write_lines(input_dir / "_writing" / "keys", '{"k":2}')
    run_query()
    assert list(read_chunk_lines(output_dir).values()) == [
        ['{"k":1,"v":"a"}'],
        ['{"k":1,"v":"a"}', '{"k":2,"v":null}'],
    ]
    assert [len(lines) for lines in read_chunk_lines(quarantine_dir).values()] == [1, 0]


def test_running_stream_processes_new_files(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    stream_df = read_table_stream(
        spark, str(tmp_path / "inbox"), StructType.fromDDL(SCHEMA)
    )
    query = start_dump(
        stream_df, ["k"], str(tmp_path / "out"), interval="100 milliseconds"
    )
    try:
        for batch_index, rows in enumerate(MICRO_BATCHES):
            write_parquet(tmp_path / "delivery.parquet", rows, SCHEMA)
            (tmp_path / "delivery.parquet").rename(
                tmp_path / "inbox" / f"{batch_index}.parquet"
            )
            query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_multiset(
        read_lines(spark, str(tmp_path / "out")).select("line")
    ) == to_multiset(zip(['{"k":1}', '{"k":2}', '{"k":3}']))


def test_starting_stream_preserves_session_config(spark, tmp_path):
    original_conf = spark.conf.getAll
    (tmp_path / "inbox").mkdir()
    stream_df = read_table_stream(
        spark, str(tmp_path / "inbox"), StructType.fromDDL(SCHEMA)
    )
    start_dump(stream_df, ["k"], str(tmp_path / "out")).awaitTermination()
    assert spark.conf.getAll == original_conf
