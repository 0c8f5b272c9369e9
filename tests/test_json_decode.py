"""Tests for strict JSON line decoding against Python's JSON parser. The malformed lines are synthetic."""

import json
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import LongType, StructField, StructType

from skipscan.functions.json_decode import (
    LineFormat,
    decode_lines,
    explode_members,
    text_value,
    value_kind,
    with_member_names,
)
from tests.odd_tables import EDGE_CASE_LINES
from tests.support import to_multiset

JSON_TYPE_NAMES = {
    type(None): "null",
    bool: "boolean",
    int: "integer",
    float: "float",
    str: "string",
    list: "array",
}
PAIR_FORMAT = LineFormat(StructType().add("device_id", "long").add("channel", "long"))


def parse_strict_json_object(line):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(line, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def get_expected_pair(line):
    members = parse_strict_json_object(line)
    if members is None:
        return "not_object" if line.strip(" ") else "blank", None
    values = members.get("device_id"), members.get("channel")
    if None in values:
        return "missing_key", None
    all_int64 = all(
        type(value) is int and -(2**63) <= value < 2**63 for value in values
    )
    return ("ok", values) if all_int64 else ("bad_type", None)


@pytest.fixture(scope="module")
def damaged_lines():
    """Return the edge-case lines plus thousands of fuzzed copies with up to three single-character edits each."""
    rng = random.Random(11)
    lines = {
        *EDGE_CASE_LINES,
        '{"channel":1,"device_id":7,"note":"' + 'é\\"' * 20_000 + '"}',
    }
    for line in rng.choices(
        [*EDGE_CASE_LINES, *['{"channel":10,"device_id":-75}'] * 50], k=8_000
    ):
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(line))
            line = (
                line[:pos]
                + rng.choice(["", *'{}[]",:\\ \t\r0-.es/é'])
                + line[pos + rng.randint(0, 1) :]
            )
        lines.add(line)
    return sorted(lines)


def test_status_and_values_match_strict_parser(table, damaged_lines):
    decoded_df = decode_lines(table(damaged_lines, "line string"), PAIR_FORMAT).select(
        "line", "status", "record"
    )
    assert to_multiset(decoded_df) == to_multiset(
        (line, *get_expected_pair(line)) for line in damaged_lines
    )


def test_members_match_strict_parser(table, damaged_lines):
    members_df = explode_members(table(damaged_lines, "line string"))
    expected = [
        (
            line,
            name,
            JSON_TYPE_NAMES.get(type(value), "object"),
            value if isinstance(value, str) else None,
        )
        for line in damaged_lines
        for name, value in (parse_strict_json_object(line) or {}).items()
    ]
    assert to_multiset(
        members_df.select(
            "line", "name", value_kind(col("raw")), text_value(col("raw"))
        )
    ) == to_multiset(expected)


def test_member_names_match_strict_parser(table, damaged_lines):
    parsed = {line: parse_strict_json_object(line) for line in damaged_lines}
    expected = [
        (line, None if members is None else sorted(members))
        for line, members in parsed.items()
    ]
    assert to_multiset(
        with_member_names(table(damaged_lines, "line string"))
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    ("data_type", "fitting", "unfitting"),
    [
        ("int", {"-7": -7}, ["2147483648", '"7"', "7.0", "true"]),
        (
            "string",
            {'"2021"': "2021", '"s"': "s", '":"': ":", '""': "", '"null"': "null"},
            ["7", "[]"],
        ),
        ("boolean", {"true": True, "false": False}, ['"true"', "1"]),
        ("double", {"1e-07": 1e-7, "3": 3.0, '"NaN"': float("nan")}, ['"1.5"', "true"]),
        ("decimal(12,4)", {"1.5000": Decimal("1.5")}, ["1.00001", "1e9", '"1.5"']),
        (
            "date",
            {'"2024-02-29"': date(2024, 2, 29)},
            ['"2023-02-29"', '"2024"', '"2024-02-29T00:00:00"'],
        ),
        (
            "timestamp_ntz",
            {'"2024-03-10T04:30:00.5+02:00"': datetime(2024, 3, 10, 2, 30, 0, 500_000)},
            ["1700000000"],
        ),
        ("array<string>", {'["a",null]': ["a", None]}, ['"a"']),
    ],
)
def test_value_must_match_column_type(table, data_type, fitting, unfitting):
    expected = [(f'{{"v":{text}}}', "ok", value) for text, value in fitting.items()]
    expected += [(f'{{"v":{text}}}', "bad_type", None) for text in unfitting]
    lines_df = table([line for line, _, _ in expected], "line string")
    decoded_df = decode_lines(
        lines_df, LineFormat(StructType.fromDDL(f"v {data_type}"))
    )
    assert to_multiset(decoded_df.select("line", "status", "record.v")) == to_multiset(
        expected
    )


def test_field_names_allow_special_characters(table):
    names = ["a.b", "größe", 'q"uote', "end"]
    schema = StructType([StructField(name, LongType()) for name in names])
    lines_df = table([json.dumps(dict(zip(names, range(4))))], "line string")
    assert to_multiset(
        decode_lines(lines_df, LineFormat(schema)).select("record.*")
    ) == to_multiset([(0, 1, 2, 3)])
