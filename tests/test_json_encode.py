"""The line format, checked byte for byte against Python's JSON writer, and read back without loss."""

import json
import random
import struct
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError

from skipscan.functions.json_encode import json_line
from skipscan.sources.jsonl import write_jsonl
from tests.odd_tables import FLOATS, TEXTS
from tests.support import bag, write_lines


def encoded(rows, **options):
    return sorted(
        line for (line,) in rows.select(json_line(rows.schema, **options)).collect()
    )


def dumped(records):
    return sorted(
        json.dumps(record, sort_keys=True, separators=(",", ":")) for record in records
    )


def test_texts_are_escaped_like_python_does(table):
    rng = random.Random(3)
    alphabet = [
        *map(chr, range(0x180)),
        *"\\u" * 60,
        *"ABCDEF" * 10,
        " ",
        "\uffff",
        "\U0001f525",
    ]
    texts = [
        *TEXTS,
        *("".join(rng.choices(alphabet, k=rng.randint(1, 12))) for _ in range(3_000)),
    ]
    assert encoded(table(texts, "text string")) == dumped(
        {"text": text} for text in texts
    )


def test_members_are_sorted_and_nulls_written(table):
    rows = table(
        [(1, None, True, -(2**63))], "b int, a string, Z boolean, `größe.x` long"
    )
    assert encoded(rows) == dumped(
        [{"b": 1, "a": None, "Z": True, "größe.x": -(2**63)}]
    )


def test_floats_are_spelled_like_python_does(table):
    values = [
        0.0,
        -0.0,
        0.1,
        1e-3,
        1e-4,
        1.5e-5,
        1e-7,
        1e7,
        123456789.25,
        1e15,
        1e16,
        3.4e38,
        -1e-300,
    ]
    assert encoded(table(values, "v double")) == dumped(
        {"v": value} for value in values
    )


def test_fractions_are_cut_and_never_carried(table):
    times = table(
        [datetime(1969, 12, 31, 23, 59, 59, 999_999), datetime(2024, 3, 10, 2, 30)],
        "t timestamp_ntz",
    )
    assert encoded(times) == [
        '{"t":"1969-12-31T23:59:59.999999"}',
        '{"t":"2024-03-10T02:30:00"}',
    ]
    assert encoded(times, whole_seconds=True) == [
        '{"t":"1969-12-31T23:59:59"}',
        '{"t":"2024-03-10T02:30:00"}',
    ]


def test_every_type_comes_back_unchanged(table, tmp_path):
    schema = """
        n long, d decimal(38,18), day date, t timestamp_ntz, z timestamp, b binary, f float,
        nested struct<times:array<timestamp_ntz>,text:string>, m map<string,int>"""
    first = datetime.min
    last = datetime.max
    instant = datetime(2024, 11, 3, 5, 30, tzinfo=timezone.utc)
    rows = [
        (
            2**63 - 1,
            Decimal("1e-18"),
            date.min,
            first,
            instant,
            b"",
            0.1,
            ([last, None], "é"),
            [("k", None)],
        ),
        (
            0,
            Decimal("9" * 20 + "." + "9" * 18),
            date.max,
            last,
            None,
            b"\x00\xff",
            float("-inf"),
            (None, None),
            [],
        ),
        (None,) * 9,
    ]
    source = table(rows, schema)
    assert bag(write_jsonl(source, str(tmp_path / "out")).rows()) == bag(source)


def test_any_double_comes_back_exactly(table, tmp_path):
    rng = random.Random(4)
    values = [
        *FLOATS,
        *struct.unpack("3000d", rng.randbytes(24_000)),
        *(rng.uniform(0, 1e16) for _ in range(500)),
    ]
    assert bag(
        write_jsonl(table(values, "v double"), str(tmp_path / "out")).rows()
    ) == bag(zip(values))


def test_a_bad_line_fails_the_read(table, tmp_path):
    dump = write_jsonl(table([1], "n long"), str(tmp_path / "out"))
    write_lines(
        tmp_path / "out" / "part-cut-off", '{"n":2'
    )  # Damage made up for the test.
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        dump.rows().collect()
