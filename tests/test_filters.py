"""Tests for filter expressions: exact comparisons per column type, validation, and free-form date parsing."""

from datetime import date, datetime, time, timezone
from decimal import Decimal

import pytest
from pyspark.sql.functions import array
from pyspark.sql.types import StructType, TimestampNTZType

from skipscan.errors import InvalidFilterError
from skipscan.functions.filters import (
    OPERATORS,
    apply_filters,
    validate_filters,
    build_filter_condition,
    parse_filter,
)
from skipscan.functions.free_form import parse_free_form_filters
from skipscan.queries.filters import free_form_date_filter
from tests.support import assert_matches_sql, to_multiset, get_query_plan

SCHEMA = (
    StructType().add("n", "long").add("t", TimestampNTZType()).add("text", "string")
)


def assert_compares_like_python(
    table, data_type, values, literals, comparable=lambda value: value
):
    """Assert that every operator and literal combination matches Python's result; null and NaN never match.

    ``literals`` maps each literal's filter text to its Python value.
    """
    df = table([None, *values], f"v {data_type}")
    cases = [(op, literal) for op in OPERATORS for literal in literals]
    conditions = [
        build_filter_condition([f"v {op} {literal}"], df.schema).eqNullSafe(True)
        for op, literal in cases
    ]
    expected = [
        (
            value,
            [
                value is not None
                and OPERATORS[op](comparable(value), literals[literal])
                for op, literal in cases
            ],
        )
        for value in [None, *values]
    ]
    assert to_multiset(df.select("v", array(*conditions))) == to_multiset(expected)


@pytest.mark.parametrize(
    ("data_type", "values"),
    [
        ("long", [-(2**63), -4, -3, 0, 3, 4, 2**53, 2**53 + 1, 2**63 - 1]),
        ("tinyint", [-128, 0, 3, 127]),
        (
            "decimal(5,2)",
            [
                Decimal("-999.99"),
                Decimal("-3.50"),
                Decimal("0"),
                Decimal("3.50"),
                Decimal("999.99"),
            ],
        ),
    ],
)
def test_integers_and_decimals_compare_exactly(table, data_type, values):
    literals = [
        "3",
        "+3.5",
        "-3.5",
        "3.501",
        "1e-900",
        "9007199254740993",
        "9223372036854775807",
        "1e900",
        "-1E19",
    ]
    assert_compares_like_python(
        table, data_type, values, {text: Decimal(text) for text in literals}
    )


def test_double_literals_round_to_nearest_double(table):
    values = [-0.0, 0.1, 1e-7, float("inf"), float("nan")]
    assert_compares_like_python(
        table,
        "double",
        values,
        {text: float(text) for text in ["0", "0.1", "1e-7", "1e999"]},
    )


@pytest.mark.parametrize(
    ("data_type", "values", "comparable"),
    [
        (
            "date",
            [date(2024, 3, 9), date(2024, 3, 10), date(2024, 3, 11)],
            lambda day: datetime.combine(day, time()),
        ),
        (
            "timestamp_ntz",
            [datetime(2024, 3, 10), datetime(2024, 3, 10, 2, 30, 0, 1)],
            lambda ts: ts,
        ),
        (
            "timestamp",
            [datetime(2024, 3, 10, 2, 30, tzinfo=timezone.utc)],
            lambda ts: ts.replace(tzinfo=None),
        ),
    ],
)
def test_dates_compare_as_midnight_utc(table, data_type, values, comparable):
    literals = {
        text: datetime.fromisoformat(text)
        for text in ["2024-03-10", "2024-03-10 02:30:00"]
    }
    assert_compares_like_python(table, data_type, values, literals, comparable)


def test_filter_pushdown_keeps_negative_zero(table):
    assert apply_filters(table([-0.0], "v double"), ["v >= 0"]).count() == 1


def test_filters_are_pushed_down(table):
    df = table([], "n int, day date, t timestamp_ntz")
    plan = get_query_plan(
        apply_filters(df, ["n > 3.5", "day < 2024-07-01", "t >= 2024-07-01"])
    )
    assert "GreaterThanOrEqual(n,4)" in plan
    assert "LessThan(day,2024-07-01)" in plan
    assert "GreaterThanOrEqual(t,2024-07-01T00:00)" in plan


@pytest.mark.parametrize(
    "text",
    [
        None,
        "",
        "n",
        "n = 1",
        "n != 1",
        "n >= 1 >= 2",
        "1 < n < 4",
        "n > ",
        "n > x",
        "N > 1",
        "other > 1",
    ]
    + [
        "n > 2024-01-01",
        "t > 2024",
        "t > 2024-02-30",
        "t > 2024-01-01T24:00:00",
        "text == 1",
    ],
)
def test_rejects_malformed_or_schema_incompatible_filters(text):
    with pytest.raises(InvalidFilterError):
        validate_filters([text], SCHEMA)


@pytest.mark.parametrize(
    ("loose", "strict"),
    [
        ("t >= 3 March 2024", ["t >= 2024-03-03"]),
        ("t < Mar 3rd, 2024 5pm", ["t < 2024-03-03 17:00:00"]),
        ("t > 2024-03-03T10:00+02:00", ["t > 2024-03-03 08:00:00"]),
        ("t > 20240303", ["t > 2024-03-03"]),
        ("t > 03/04/2024", ["t > 2024-03-04"]),
        ("t == February 2024", ["t >= 2024-02-01", "t < 2024-03-01"]),
        ("t <= 2024-12", ["t < 2025-01-01"]),
        ("t > 2024", ["t >= 2025-01-01"]),
        ("t < 2024", ["t < 2024-01-01"]),
        *(
            (f"t == {june}", ["t >= 2024-06-01", "t < 2024-07-01"])
            for june in ("2024.06", "202406", "6/2024")
        ),
        ("t >= 201206", ["t >= 2012-06-01"]),
        ("n > .5", ["n > 0.5"]),
        ("n <= 1_000", ["n <= 1000"]),
    ],
)
def test_free_form_filters_parse_to_strict_equivalents(loose, strict):
    assert parse_free_form_filters(loose, SCHEMA) == [
        parse_filter(text) for text in strict
    ]


def test_day_first_does_not_affect_year_first_dates():
    assert parse_free_form_filters("t > 03/04/2024", SCHEMA, day_first=True) == [
        parse_filter("t > 2024-04-03")
    ]
    assert parse_free_form_filters("t > 2024/03/04", SCHEMA, day_first=True) == [
        parse_filter("t > 2024-03-04")
    ]


@pytest.mark.parametrize(
    "text",
    [
        "t > March 3",
        "t > 10:00",
        "t > soon",
        "t > 3 March 2024 10:00 CST",
        "n > nan",
        "t > 1/2/77",
        "t > 2024.13",
    ]
    + ["t == 2024 10:30", "t == June 2024 0:00", "t == Monday June 2024", None],
)
def test_free_form_rejects_ambiguous_or_invalid_values(text):
    with pytest.raises(InvalidFilterError):
        parse_free_form_filters(text, SCHEMA)


def test_extracts_with_free_form_dates(spark, data_dirs):
    sql = """
        SELECT DISTINCT extract_name, device_id, channel FROM readings
        JOIN (VALUES ('march', '2024-03-01', '2024-04-01'), ('from july', '2024-07-01', '2024-10-01 10:00:00'))
             AS windows(extract_name, since, until)
          ON measured_at >= since::TIMESTAMP AND measured_at < until::TIMESTAMP
        WHERE device_id IS NOT NULL"""
    assert_matches_sql(
        free_form_date_filter(spark, data_dirs["odd"]), data_dirs["odd"], sql
    )
    assert free_form_date_filter(spark, data_dirs["empty"]).isEmpty()
