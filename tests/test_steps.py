"""Tests for dump jobs: output layout, input validation and resuming. The malformed lines are synthetic."""

import json
from dataclasses import dataclass
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, substring_index, when

from skipscan.errors import (
    InvalidColumnError,
    InvalidFilterError,
    NoMatchingIndexError,
    OutputExistsError,
    IncompleteDumpError,
    InvalidLinesError,
)
from skipscan.functions.json_encode import encode_json_line
from skipscan.jobs.catalogue import dump_leading_columns
from skipscan.jobs.chunked import Pace, get_completed_chunks
from skipscan.jobs.extracts import (
    CONDITIONS_PER_SCAN,
    REJECTED_FILE,
    count_saved_filter_matches,
    run_saved_extracts,
)
from skipscan.jobs.recovery import add_column_to_truncated_keys
from skipscan.jobs.source import TableSource
from skipscan.jobs.steps import (
    run_add_column,
    run_chain,
    run_dump,
    run_fetch_rows,
    run_first_column,
)
from skipscan.operators.chunks import Chunking
from skipscan.plans.indexes import Index
from skipscan.sources.jsonl import Dump
from tests.support import (
    to_multiset,
    read_chunk_lines,
    read_part_lines,
    snapshot_files,
    write_lines,
)

NOON = datetime(2024, 5, 6, 12)
LATER = datetime(2024, 5, 6, 12, 0, 0, 250_000)
ROWS = [
    (1, 1, NOON),
    (1, 1, LATER),
    (1, 1, NOON),
    (1, None, NOON),
    (2, 5, None),
    (None, 1, NOON),
]
ROWS += [(device, 2, NOON) for device in range(3, 13)]
PAIRS = {row[:2] for row in ROWS if row[0] is not None}
LISTING_SCHEMA = (
    "table_name string, key_name string, seq_in_index int, column_name string"
)


@pytest.fixture(scope="module")
def source(table):
    listing = [
        ("t", "ix", 3, "at"),
        ("t", "ix", 1, "device"),
        ("t", "ix", 2, "channel"),
        ("t", "short", 1, "device"),
    ]
    listing = table([*listing, ("other", "ix", 1, "channel")], LISTING_SCHEMA)
    return TableSource(
        "t", table(ROWS, "device long, channel int, at timestamp_ntz"), listing
    )


@pytest.fixture(scope="module")
def devices_dir(source, tmp_path_factory):
    return run_first_column(
        source, "device", str(tmp_path_factory.mktemp("dump") / "devices")
    ).folder.path


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


@pytest.mark.parametrize(
    ("held", "new_column", "is_allowed"),
    [
        ([], "a", True),
        ([], "b", False),
        (["b", "a"], "c", True),
        (["a"], "c", False),
        (["A"], "b", False),
    ]
    + [
        (["a", "b", "c"], "e", False),
        (["a", "b", "c", "d"], "e", False),
        (["a", "b", "c", "e"], "f", False),
    ],
)
def test_index_requires_leftmost_prefix(held, new_column, is_allowed):
    assert (
        Index("ix", {1: "a", 2: "b", 3: "c", 4: None, 5: "e"}).allows(held, new_column)
        == is_allowed
    )


def test_first_column_writes_distinct_values(spark, devices_dir):
    assert read_part_lines(devices_dir) == sorted(
        f'{{"device":{device}}}' for device in range(1, 13)
    )
    assert (
        Dump.open(spark, devices_dir).schema.simpleString() == "struct<device:bigint>"
    )


def test_first_column_must_lead_an_index_unless_force_index_is_disabled(source, out):
    with pytest.raises(NoMatchingIndexError):
        run_first_column(source, "channel", str(out))
    assert not out.exists()
    assert to_multiset(
        run_first_column(source, "channel", str(out), force_index=False).rows()
    ) == to_multiset(zip([1, 2, 5]))


@pytest.mark.parametrize(
    "run",
    [
        lambda source, keys_path, out: run_first_column(source, "device", out),
        lambda source, keys_path, out: run_add_column(
            source, keys_path, "channel", out
        ),
        lambda source, keys_path, out: run_add_column(
            source, keys_path, "channel", out, pace=Pace(resume=True)
        ),
        lambda source, keys_path, out: run_chain(
            source, ["device"], out, pace=Pace(resume=True)
        ),
        lambda source, keys_path, out: run_dump(source.rows, ["device"], out),
    ],
)
def test_does_not_overwrite_unrelated_output_dir(source, devices_dir, out, run):
    write_lines(out / "precious.txt", "keep me")
    files_before = snapshot_files(out)
    with pytest.raises(OutputExistsError):
        run(source, devices_dir, str(out))
    assert snapshot_files(out) == files_before


def test_chunks_are_zero_padded_ordered_and_count_unmatched_keys(source, tmp_path, out):
    keys_path = write_lines(
        tmp_path / "keys" / "a.jsonl",
        *(f'{{"device":{key}}}' for key in [*range(10, -1, -1), 2]),
    )
    run_add_column(source, keys_path, "channel", str(out), chunking=Chunking(every=1))
    assert read_chunk_lines(out) == {
        "00": [],
        "01": ['{"channel":1,"device":1}', '{"channel":null,"device":1}'],
        "02": ['{"channel":5,"device":2}'] * 2,
        **{
            f"{device:02}": [f'{{"channel":2,"device":{device}}}']
            for device in range(3, 11)
        },
    }


def test_keys_are_partitioned_correctly_across_many_chunks(spark, out, as_if_large):
    run_dump(spark.range(200), ["id"], str(out), chunking=Chunking(every=5))
    actual = {
        int(name): {json.loads(line)["id"] for line in lines}
        for name, lines in read_chunk_lines(out).items()
    }
    assert actual == {
        chunk_id: set(range(5 * chunk_id, 5 * chunk_id + 5)) for chunk_id in range(40)
    }


@pytest.mark.parametrize(
    ("options", "refusal"),
    [
        ({"sort_column": None}, InvalidColumnError),
        ({"sort_column": "at"}, InvalidColumnError),
        ({"new_column": "channel"}, InvalidColumnError),
        ({"new_column": "At"}, InvalidColumnError),
        ({"held": ["device"]}, NoMatchingIndexError),
        ({"filters": ["at > 2024-01-01"]}, InvalidFilterError),
        ({"filters": ["channel = 1"]}, InvalidFilterError),
        ({"value_filters": ["channel > 1"]}, InvalidFilterError),
    ],
)
def test_invalid_options_fail_before_writing(source, tmp_path, out, options, refusal):
    keys_path = write_lines(tmp_path / "keys" / "a.jsonl", '{"channel":1,"device":1}')
    with pytest.raises(refusal):
        run_add_column(
            source,
            keys_path,
            output_dir=str(out),
            **{"new_column": "at", "sort_column": "device", **options},
        )
    assert not out.exists()


def test_invalid_lines_fail_run_unless_quarantined(spark, source, tmp_path, out):
    write_lines(tmp_path / "keys" / "0" / "a.jsonl", "channel,device", "")
    write_lines(
        tmp_path / "keys" / "1" / "b.jsonl",
        '{"channel":1,"device":1}',
        '{"channel":1,"device":"2"}',
    )
    keys_path = str(tmp_path / "keys")
    quarantine_dir = str(tmp_path / "quarantine")
    with pytest.raises(InvalidLinesError):
        run_add_column(source, keys_path, "at", str(out), sort_column="device")
    assert not out.exists()

    run_add_column(
        source,
        keys_path,
        "at",
        str(out),
        sort_column="device",
        quarantine_dir=quarantine_dir,
        whole_seconds=True,
    )
    assert read_chunk_lines(out) == {
        "0": ['{"at":"2024-05-06T12:00:00","channel":1,"device":1}'] * 2
    }
    rejected_df = spark.read.json(quarantine_dir).select(
        substring_index("file", "/", -2), "reason"
    )
    assert to_multiset(rejected_df) == to_multiset(
        [("0/a.jsonl", "not_object"), ("0/a.jsonl", "blank"), ("1/b.jsonl", "bad_type")]
    )


def test_null_key_is_skipped_without_quarantine(source, tmp_path, out):
    keys_path = write_lines(
        tmp_path / "keys" / "a.jsonl", '{"device":null}', '{"device":2}'
    )
    assert to_multiset(
        run_add_column(source, keys_path, "channel", str(out)).rows()
    ) == to_multiset([(2, 5)])


def test_glob_excludes_replaced_chunks(source, tmp_path, out):
    write_lines(tmp_path / "keys" / "0" / "part-0", '{"device":2}')
    write_lines(tmp_path / "keys" / "_replaced" / "0-old" / "part-0", '{"device":3}')
    assert to_multiset(
        run_add_column(source, f"{tmp_path}/keys/*", "channel", str(out)).rows()
    ) == to_multiset([(2, 5)])


def test_duplicates_propagate_across_steps(spark, source, devices_dir, tmp_path):
    keys_path = write_lines(
        tmp_path / "keys" / "a.jsonl", '{"device":2}', '{"device":2}'
    )
    duplicates_dir = run_add_column(
        source, keys_path, "channel", str(tmp_path / "twice")
    ).folder.path
    distinct_dir = run_add_column(
        source, devices_dir, "channel", str(tmp_path / "once"), filters=["device == 1"]
    ).folder.path
    assert [
        Dump.open(spark, path).is_distinct
        for path in (devices_dir, distinct_dir, duplicates_dir)
    ] == [True, True, False]

    extended_dump = run_add_column(
        source, duplicates_dir, "at", str(tmp_path / "times"), sort_column="device"
    )
    assert to_multiset(extended_dump.rows()) == to_multiset([(2, 5, None)] * 2)
    partial_key_dump = run_add_column(
        source, distinct_dir, "channel", str(tmp_path / "again"), held=["device"]
    )
    assert to_multiset(partial_key_dump.rows()) == to_multiset([(1, 1), (1, None)] * 2)


def test_chain_and_single_scan_write_the_same_lines(source, tmp_path, at_any_size):
    columns = ["device", "channel", "at"]
    filters = ["device < 5", "at > 2024-05-06 12:00:00"]
    chained_dump = run_chain(
        source,
        columns,
        str(tmp_path / "chain"),
        filters=filters,
        chunking=Chunking(every=2),
    )
    direct_dump = run_dump(
        source.rows, columns, str(tmp_path / "direct"), filters=filters
    )
    assert to_multiset(chained_dump.rows()) == to_multiset([(1, 1, LATER)])
    assert to_multiset(chained_dump.lines().select("line")) == to_multiset(
        direct_dump.lines().select("line")
    )


def test_chain_validates_all_steps_before_running(source, out):
    with pytest.raises(NoMatchingIndexError):
        run_chain(source, ["device", "at"], str(out))
    assert not out.exists()


def test_resume_keeps_completed_chunks_and_replaces_partial_chunk(
    source, devices_dir, out, at_any_size
):
    def run(**kwargs):
        return run_add_column(
            source,
            devices_dir,
            "channel",
            str(out),
            chunking=Chunking(every=3),
            pace=Pace(**kwargs),
        )

    run(max_chunks=2)
    completed_chunk_files = snapshot_files(out / "0") | snapshot_files(out / "1")
    write_lines(out / "2" / "part-0", '{"channel":2,"device":7}', '{"chan')
    with pytest.raises(IncompleteDumpError):
        run_add_column(
            source, str(out), "at", str(out.with_name("next")), sort_column="device"
        )

    dump = run(resume=True)
    assert to_multiset(dump.rows()) == to_multiset(PAIRS)
    assert get_completed_chunks(dump.folder) == {"0": 1, "1": 1, "2": 2, "3": 2}
    final_files = snapshot_files(out)
    assert completed_chunk_files.items() <= final_files.items()
    assert len(list(out.glob("_replaced/2-*/part-0"))) == 1
    run(resume=True)
    assert snapshot_files(out) == final_files


def test_resume_rejects_changed_keys_or_options(source, devices_dir, out):
    run_add_column(
        source,
        devices_dir,
        "channel",
        str(out),
        chunking=Chunking(every=6),
        pace=Pace(max_chunks=1),
    )
    for overrides in (
        {"filters": ["device > 1"]},
        {"value_filters": ["channel > 1"]},
        {"chunking": Chunking(every=5)},
    ):
        options = {
            "chunking": Chunking(every=6),
            "pace": Pace(resume=True),
            **overrides,
        }
        with pytest.raises(OutputExistsError):
            run_add_column(source, devices_dir, "channel", str(out), **options)


@dataclass(frozen=True)
class FailingSource(TableSource):
    """Table source that fails the Spark job when a lookup includes a device ID greater than 6."""

    def rows_for(self, lookup):
        should_fail = not lookup.keys.rows.where("device > 6").isEmpty()
        return (
            self.rows.where(raise_error("connection lost").isNull())
            if should_fail
            else self.rows
        )


def test_failed_chain_resumes_from_last_completed_pass(source, out):
    failing_source = FailingSource(
        source.name, source.rows, source.listing, chunks_per_pass=2
    )
    with pytest.raises(PySparkException, match="connection lost"):
        run_chain(
            failing_source, ["device", "channel"], str(out), chunking=Chunking(every=3)
        )
    files_before = snapshot_files(out)

    dump = run_chain(
        source,
        ["device", "channel"],
        str(out),
        chunking=Chunking(every=3),
        pace=Pace(resume=True),
    )
    assert to_multiset(dump.rows()) == to_multiset(PAIRS)
    assert get_completed_chunks(dump.folder) == {"0": 1, "1": 1, "2": 2, "3": 2}
    assert files_before.items() <= snapshot_files(out).items()


@pytest.mark.parametrize("is_chain", [False, True])
def test_chunk_failure_keeps_earlier_chunks_by_default(source, out, is_chain):
    def run(every=3, **kwargs):
        job, job_input = (run_chain, source) if is_chain else (run_dump, source.rows)
        return job(
            job_input,
            ["device", "channel"],
            str(out),
            chunking=Chunking(every=every),
            pace=Pace(**kwargs),
        )

    def failing_line(dump):
        return when(col("device") == 8, raise_error("disk full")).otherwise(
            encode_json_line(dump.schema)
        )

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="disk full"
    ):
        patch.setattr(Dump, "line", failing_line)
        run()
    with pytest.raises(OutputExistsError):
        run(every=4, resume=True)
    dump = run(resume=True)
    assert get_completed_chunks(dump.folder) == {"0": 1, "1": 1, "2": 2, "3": 2}
    assert to_multiset(dump.rows()) == to_multiset(PAIRS)


@pytest.mark.parametrize("order", [1, -1])
def test_mixed_key_columns_are_rejected_or_joined_per_line(
    source, tmp_path, out, order
):
    lines = [
        '{"device":2,"remark":"x"}',
        '{"channel":2,"device":3}',
        '{"channel":null,"device":1}',
    ][::order]
    keys_path = write_lines(tmp_path / "keys" / "a.jsonl", *lines)
    with pytest.raises(InvalidLinesError, match="--held"):
        run_add_column(
            source, keys_path, "at", str(out), sort_column="device", force_index=False
        )
    with pytest.raises(NoMatchingIndexError):
        run_add_column(source, keys_path, "at", str(out), optional_keys=["channel"])
    run_add_column(
        source, keys_path, "at", str(out), optional_keys=["channel"], force_index=False
    )
    assert read_chunk_lines(out) == {
        "0": [
            '{"at":"2024-05-06T12:00:00","channel":2,"device":3}',
            '{"at":null,"device":2}',
        ]
    }


def test_truncated_timestamp_keys_are_rejected_but_recoverable(source, tmp_path, out):
    truncated_dump = run_dump(
        source.rows,
        ["device", "at"],
        str(tmp_path / "cut"),
        filters=["device < 4"],
        whole_seconds=True,
    )
    with pytest.raises(InvalidLinesError, match="fractions"):
        run_add_column(
            source,
            truncated_dump.folder.path,
            "channel",
            str(out),
            sort_column="device",
            force_index=False,
        )
    dir_options = {
        name: str(tmp_path / name) for name in ("quarantine_dir", "unmatched_dir")
    }
    remaining_df = source.rows.where("device != 3")
    dump = add_column_to_truncated_keys(
        remaining_df,
        truncated_dump.folder.path,
        ["device", "at"],
        "channel",
        str(out),
        **dir_options,
    )
    assert to_multiset(dump.rows()) == to_multiset(
        [(1, NOON, 1), (1, LATER, 1), (1, NOON, None)]
    )
    assert read_part_lines(dir_options["unmatched_dir"]) == [
        '{"at":"2024-05-06T12:00:00","device":3}'
    ]


def test_fetch_rows_preserves_duplicates(source, devices_dir, out, at_any_size):
    dump = run_fetch_rows(
        source, devices_dir, ["at", "channel"], str(out), filters=["device <= 2"]
    )
    assert to_multiset(dump.rows()) == to_multiset(
        (device, at, channel) for device, channel, at in ROWS if device in (1, 2)
    )


def test_add_column_accepts_leading_column_dump(source, out):
    assert to_multiset(dump_leading_columns([source], str(out))) == to_multiset(
        [("t", "device", 12, 1)]
    )
    assert to_multiset(
        run_add_column(
            source, str(out / "t.device"), "channel", str(out / "pairs")
        ).rows()
    ) == to_multiset(PAIRS)


def test_rejected_extract_does_not_block_other_extracts(source, table, out):
    filter_rows = [
        (1, "a/b", "channel == 5"),
        (2, "empty", "device > 99"),
        (3, "bad", "device > 1"),
        (4, "bad", "x > 1"),
    ]
    saved_filters_df = table(
        filter_rows, "filter_id long, extract_name string, filter_text string"
    )
    extracts = run_saved_extracts(saved_filters_df, source.rows, ["device"], str(out))
    assert read_chunk_lines(out) == {"a%2Fb": ['{"device":2}'], "empty": []}
    assert list(extracts.refused) == ["bad"]
    assert json.loads((out / REJECTED_FILE).read_text()) == extracts.refused


def test_counts_saved_filter_matches_across_multiple_scans(source, table, monkeypatch):
    monkeypatch.setattr("skipscan.jobs.extracts.SCANS_PER_JOB", 1)
    limits = range(CONDITIONS_PER_SCAN + 5)
    filter_rows = [(limit, "all", f"device <= {limit}") for limit in limits]
    saved_filters_df = table(
        filter_rows, "filter_id long, extract_name string, filter_text string"
    )
    devices_by_limit = {
        limit: [row[0] for row in ROWS if row[0] is not None and row[0] <= limit]
        for limit in limits
    }
    expected = [
        (limit, True, len(devices), len(set(devices)))
        for limit, devices in devices_by_limit.items()
    ]
    assert to_multiset(
        count_saved_filter_matches(saved_filters_df, source.rows, "device")
    ) == to_multiset(expected)
