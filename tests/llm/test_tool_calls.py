"""Tests for linking, ordering, validating and serializing tool calls. All chat turns are synthetic."""

import json
import random

import pytest

from skipscan.llm import tool_calls
from skipscan.llm.json_values import (
    canonical_json,
    parse_strict_json,
    require_supported_schema,
    iter_schema_violations,
)
from skipscan.llm.tool_calls import CALL, RESULT, format_conversations

EVENT_SCHEMA = """conv_id long, turn long, role string, text string, call_id string, tool string, arguments string,
            depends_on array<string>, part string"""
WEATHER_TOOL_SCHEMA = {
    "type": "object",
    "properties": {
        "city": {"type": "string", "minLength": 1},
        "days": {"type": "integer", "maximum": 7},
        "units": {
            "type": "array",
            "items": {
                "anyOf": [{"enum": [1.0]}, {"type": "string", "pattern": "^[CF]$"}]
            },
        },
    },
    "required": ["city"],
    "additionalProperties": False,
}
TOOLS = {"weather": WEATHER_TOOL_SCHEMA, "clock": {}}


def make_message_event(conv_id, turn, role, text):
    return conv_id, turn, role, text, None, None, None, None, "ignored"


def make_call_event(
    conv_id, turn, call_id, *dependencies, tool="clock", arguments=None
):
    return (
        conv_id,
        turn,
        CALL,
        None,
        call_id,
        tool,
        arguments,
        list(dependencies),
        "ignored",
    )


def result(conv_id, turn, call_id, text="done"):
    return conv_id, turn, RESULT, text, call_id, None, None, None, "ignored"


def summarize_messages(rows):
    """Summarize a conversation's messages: calls as ``<id>?``, results as ``<id>!`` and others as their content."""
    messages = [
        message
        for row in sorted(rows)
        for message in json.loads(row.transcript)["messages"]
    ]
    suffixes = {CALL: "?", RESULT: "!"}
    return [
        (
            f"{message['id']}{suffixes[message['role']]}"
            if message["role"] in suffixes
            else message["content"]
        )
        for message in messages
    ]


@pytest.mark.parametrize(
    ("arguments", "found"),
    [
        ('{"city": "Ulm", "days": 7.0, "units": ["C", 1]}', []),
        ("[]", ["$: type"]),
        ('{"days": true}', ["$.city: required", "$.days: type"]),
        (
            '{"city": "", "days": 8, "x": 1}',
            ["$.city: minLength", "$.days: maximum", "$.x: not allowed"],
        ),
        (
            '{"city": "Ulm", "units": [true, "K"]}',
            ["$.units[0]: anyOf", "$.units[1]: anyOf"],
        ),
    ],
)
def test_validates_arguments_against_schema(arguments, found):
    assert (
        list(iter_schema_violations(parse_strict_json(arguments), WEATHER_TOOL_SCHEMA))
        == found
    )


def test_rejects_unsupported_schema_keyword():
    with pytest.raises(ValueError, match="oneOf"):
        require_supported_schema({"properties": {"a": {"oneOf": []}}})


def test_equal_values_have_same_canonical_json():
    json_strings = [
        '{"b": [1.0, -0.0, 1e2], "a": "\\u00e9"}',
        '{"a":"é","b":[1,0,100]}',
    ]
    assert {canonical_json(parse_strict_json(text)) for text in json_strings} == {
        json_strings[1]
    }


@pytest.mark.parametrize(
    "text", ["{", '{"a":1,"a":2}', "NaN", "1e999", '"\\ud800"', "[" * 10**5], ids=len
)
def test_rejects_json_without_canonical_form(text):
    with pytest.raises(ValueError):
        parse_strict_json(text)


def test_builds_transcripts_and_reports_validation_problems(table):
    long_text = "word " * 200_000
    weather_call = make_call_event(
        1, 1, "b", tool="weather", arguments='{"days": 2.0, "city": "Ulm"}'
    )
    events = [
        result(1, 3, "b"),
        weather_call,
        weather_call,
        make_message_event(1, 2, "assistant", "Sunny"),
        *[make_message_event(1, 0, "user", "Weather?")] * 2,
    ]
    events += [
        make_call_event(2, 0, "a", "b"),
        make_call_event(2, 0, "b", "a"),
        make_call_event(2, 0, "c", None),
        make_call_event(2, 0, "d", "b"),
    ]
    events += [
        make_call_event(3, 0, "a", "gone", "b"),
        make_call_event(3, 1, "b"),
        result(3, 1, "a"),
        result(3, 1, "b"),
        result(3, 2, "c"),
    ]
    events += [
        make_call_event(4, 0, "a", tool="other"),
        make_call_event(4, 1, "a", arguments="{"),
    ]
    events += [result(4, 1, "a"), result(4, 1, "a", "too")]
    events += [
        make_call_event(5, 0, None, tool="weather"),
        make_message_event(None, None, None, None),
        make_message_event(None, 0, "user", long_text),
    ]
    rows = {
        row.conv_id: row
        for row in format_conversations(table(events, EVENT_SCHEMA), TOOLS).collect()
    }
    assert rows[1].transcript == (
        '{"messages":[{"content":"Weather?","role":"user"},'
        '{"arguments":{"city":"Ulm","days":2},"content":"",'
        '"depends_on":[],"id":"b","name":"weather","role":"tool_call"},'
        '{"content":"done","id":"b","name":"weather","role":"tool"},{"content":"Sunny","role":"assistant"}]}'
    )
    assert (rows[1].part, rows[1].n_messages, rows[1].n_calls) == (0, 4, 1)
    assert {
        conv_id: (summarize_messages([row]), row.problems)
        for conv_id, row in rows.items()
    } == {
        1: (["Weather?", "b?", "b!", "Sunny"], []),
        2: (["c?", "a?", "b?", "d?"], ["cyclic_dependency", "missing_result"]),
        3: (
            ["a?", "a!", "b?", "b!", "c!"],
            ["forward_dependency", "orphan_result", "unknown_dependency"],
        ),
        4: (
            ["a?", "a?", "a!", "a!"],
            [
                "duplicate_call",
                "duplicate_result",
                "malformed_arguments",
                "unknown_tool",
            ],
        ),
        5: (["None?"], ["invalid_arguments $.city: required", "missing_id"]),
        None: ([long_text, ""], ["missing_role"]),
    }


def test_large_turn_is_topologically_sorted_and_split_into_parts(table, as_if_large):
    rng = random.Random(1)
    depths = {}
    events = [make_message_event(2, 0, "user", "short")]
    for call_id in map(str, rng.sample(range(1_000), 120)):
        candidates = [candidate for candidate, depth in depths.items() if depth < 3]
        dependencies = rng.sample(candidates, min(len(candidates), rng.randint(0, 2)))
        depths[call_id] = max(
            (depths[dependency] + 1 for dependency in dependencies), default=0
        )
        events += [
            result(1, rng.randint(0, 5), call_id),
            *[make_call_event(1, 0, call_id, *dependencies)] * 2,
        ]
    rows = format_conversations(
        table(events, EVENT_SCHEMA), TOOLS, max_messages=100
    ).collect()
    assert sorted(row[:3] for row in rows) == [
        (1, 0, 100),
        (1, 1, 100),
        (1, 2, 40),
        (2, 0, 1),
    ]
    expected = sorted(
        (depth, is_result, call_id)
        for call_id, depth in depths.items()
        for is_result in (0, 1)
    )
    actual = summarize_messages(row for row in rows if row.conv_id == 1)
    assert actual == [
        expected_id + "?!"[is_result] for _, is_result, expected_id in expected
    ]


def test_long_dependency_chain_does_not_run_a_spark_job_per_call(spark, table):
    call_ids = [f"{i:04d}" for i in reversed(range(2_000))]
    events = [
        make_call_event(1, 0, call_id, *call_ids[max(0, index - 1) : index])
        for index, call_id in enumerate(call_ids)
    ]
    tracker = spark.sparkContext.statusTracker()
    last_job_id = max(tracker.getJobIdsForGroup(), default=0)
    rows = format_conversations(
        table(events, EVENT_SCHEMA), TOOLS, max_messages=len(call_ids)
    ).collect()
    assert summarize_messages(rows) == [f"{call_id}?" for call_id in call_ids]
    assert 0 < max(tracker.getJobIdsForGroup()) - last_job_id < 100


def test_distributed_ordering_matches_in_memory_ordering(table, monkeypatch):
    graph = {"z": "", "y": "z", "x": "yz", "a": "b", "b": "ay", "c": "a", "d": "d"}
    events = [
        make_call_event(conv_id, 0, call_id, *dependencies)
        for conv_id in (1, 2)
        for call_id, dependencies in graph.items()
    ]
    monkeypatch.setattr(tool_calls, "_NEEDS_IN_MEMORY", sum(map(len, graph.values())))
    small_conv, large_conv = sorted(
        format_conversations(
            table([*events, make_call_event(2, 0, "w", "x")], EVENT_SCHEMA), TOOLS
        ).collect()
    )
    assert ["".join(summarize_messages([row])) for row in (small_conv, large_conv)] == [
        "z?y?x?a?b?c?d?",
        "z?y?x?w?a?b?c?d?",
    ]
    assert (
        small_conv.problems
        == large_conv.problems
        == ["cyclic_dependency", "missing_result"]
    )


def test_empty_input_returns_no_transcripts(table):
    assert format_conversations(table([], EVENT_SCHEMA), TOOLS).collect() == []
