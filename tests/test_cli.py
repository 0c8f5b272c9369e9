"""End-to-end tests for the CLI commands, from creating a dump to repairing it."""

import shlex
from datetime import date

import pytest

from skipscan.cli import EXIT_MISMATCH, EXIT_ERROR, main
from skipscan.queries.tables import SCHEMAS
from tests.support import (
    to_multiset,
    read_chunk_lines,
    read_part_lines,
    write_lines,
    write_parquet,
)

TABLE_ARGS = "--parquet {dir}/bills.parquet"
SOURCE_ARGS = TABLE_ARGS + " -t bills --index-listing {dir}/indexes.parquet"
JUNE_BATCHES = ['{"day":"2024-06-01","device":1}'], ['{"day":"2024-06-30","device":2}']


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``{dir}`` to a folder containing a bills table and its index listing."""
    bills = [
        (1, date(2024, 6, 1)),
        (1, date(2024, 6, 1)),
        (2, date(2024, 6, 30)),
        (2, date(2024, 7, 1)),
        (3, None),
    ]
    write_parquet(tmp_path / "bills.parquet", bills, "device long, day date")
    index_rows = [("bills", "ix", 2, "day", 1), ("bills", "ix", 1, "device", 1)]
    write_parquet(tmp_path / "indexes.parquet", index_rows, SCHEMAS["source_indexes"])
    return lambda *args: main(shlex.split(" ".join(args).format(dir=tmp_path)), spark)


def test_list_indexes(run, capsys):
    assert run("list-indexes", SOURCE_ARGS) == 0
    assert capsys.readouterr().out == "ix: device, day\n"


def test_first_column_then_add_column_with_resume(run, tmp_path):
    assert run("first-column", SOURCE_ARGS, "-i device -o {dir}/devices") == 0
    add_day_args = [
        "add-column",
        SOURCE_ARGS,
        "-i {dir}/devices -a day -f 'device < 3' --value-filter 'day == June 2024'",
    ]
    assert run(*add_day_args, "-e 1 -o {dir}/days --max-chunks 1") == 0
    assert read_chunk_lines(tmp_path / "days") == {"0": JUNE_BATCHES[0]}
    assert run(*add_day_args, "-e 1 -o {dir}/days --resume") == 0
    assert read_chunk_lines(tmp_path / "days") == {
        "0": JUNE_BATCHES[0],
        "1": JUNE_BATCHES[1],
    }


def test_fetch_rows_with_long_options(run, tmp_path):
    assert (
        run(
            "first-column",
            SOURCE_ARGS,
            "--index device --partitions 4 -o {dir}/devices",
        )
        == 0
    )
    assert (
        run(
            "fetch-rows",
            SOURCE_ARGS,
            "--input_directory {dir}/devices --columns day -f device==1 -o {dir}/rows",
        )
        == 0
    )
    assert read_chunk_lines(tmp_path / "rows") == {"0": JUNE_BATCHES[0] * 2}


def test_error_prints_one_line_and_sets_exit_code(run, capsys):
    assert run("first-column", SOURCE_ARGS, "-i day -o {dir}/days") == EXIT_ERROR
    assert capsys.readouterr().err == "skipscan: no index starts with 'day'\n"
    assert (
        run("first-column", SOURCE_ARGS, "-i day -o {dir}/days --no-force-index") == 0
    )


def test_dump_verify_and_repair(run, tmp_path, capsys):
    june_args = TABLE_ARGS + " -f 'day == June 2024'"
    assert run("dump", june_args, "--columns device day -e 1 -o {dir}/june") == 0
    assert run("verify", june_args, "-i {dir}/june") == 0
    write_lines(
        tmp_path / "june" / "1" / "part-stray", '{"day":'
    )  # Intentionally malformed record.
    capsys.readouterr()
    assert run("verify", june_args, "-i {dir}/june") == EXIT_MISMATCH
    assert run("repair", june_args, "-i {dir}/june") == 0
    assert (
        capsys.readouterr().out
        == "0 missing, 0 surplus, 1 unsound\n1: rewritten, 2 lines before and 1 after\n"
    )
    assert read_chunk_lines(tmp_path / "june") == {
        "0": JUNE_BATCHES[0],
        "1": JUNE_BATCHES[1],
    }


def test_compact_and_load_external_dump(spark, run, tmp_path):
    write_lines(tmp_path / "old" / "part-0", *JUNE_BATCHES[0], *JUNE_BATCHES[0])
    assert run("compact -i {dir}/old -o {dir}/new") == EXIT_ERROR
    assert (
        run("compact -i {dir}/old -o {dir}/new --schema 'device long, day date'") == 0
    )
    assert (
        run(
            "load -i {dir}/new --table-directory {dir}/table --name june --time-column day"
        )
        == 0
    )
    assert to_multiset(spark.read.parquet(str(tmp_path / "table"))) == to_multiset(
        [("0", 1, date(2024, 6, 1), "june", 202406)]
    )


def test_estimate(run, capsys):
    assert run("estimate", TABLE_ARGS, "--columns device day") == 0
    assert (
        capsys.readouterr().out
        == "step 1 (device): about 3 lines\nstep 2 (day): about 4 lines\n"
    )


def test_follow_resumes_only_its_own_output(run, tmp_path):
    follow_command = "follow --parquet {dir}/inbox --columns device"
    (tmp_path / "inbox").mkdir()
    for devices in ([1], [1, 2]):
        write_parquet(
            tmp_path / "inbox" / f"{len(devices)}.parquet", zip(devices), "device long"
        )
        assert run(follow_command, "-o {dir}/devices") == 0
    assert list(read_chunk_lines(tmp_path / "devices").values()) == [
        ['{"device":1}'],
        ['{"device":2}'],
    ]
    assert run(follow_command, "-o {dir}/devices -f 'device > 1'") == EXIT_ERROR
    assert run(follow_command, "-o {dir}/inbox") == EXIT_ERROR


def test_builtin_query(run, data_root, tmp_path):
    assert (
        run(
            "query intervals.column_ranges -o {dir}/ranges -d",
            str(data_root / "sf0.001"),
        )
        == 0
    )
    assert len(read_part_lines(tmp_path / "ranges")) == 5
    assert run("query intervals.unknown -d {dir}") == EXIT_ERROR
