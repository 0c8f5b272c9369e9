"""Tests for point-in-time URL blocklists, using small examples and a reference that replays the list per capture."""

import random
from datetime import date, datetime, timedelta, timezone

from pyspark.sql.functions import udf, when

from skipscan.llm import url_lists
from skipscan.llm.url_lists import ACTIONS, classify_captures
from tests.support import to_multiset, get_query_plan

CAPTURE_SCHEMA = "url string, fetched_at timestamp_ntz"
ENTRY_SCHEMA = "pattern string, action string, listed_at timestamp_ntz"
MARCH = datetime(2024, 3, 10, 2, 30)


def reference_block_status(url, fetched_at, entries):
    """Return whether the URL is blocked at fetch time, the matching pattern, and that entry's validity interval."""
    host, *path = url.removeprefix("https://").split("/")
    for labels in (host.split(".")[start:] for start in range(host.count(".") + 1)):
        for pattern in (
            "/".join([".".join(labels), *path[:depth]])
            for depth in range(len(path), -1, -1)
        ):
            history = [
                (listed_at, ACTIONS.index(action))
                for entry_pattern, action, listed_at in entries
                if entry_pattern == pattern
            ]
            valid_from, action_rank = max(
                (event for event in history if event[0] <= fetched_at),
                default=(None, ACTIONS.index("remove")),
            )
            if ACTIONS[action_rank] != "remove":
                return (
                    ACTIONS[action_rank] == "block",
                    pattern,
                    valid_from,
                    min((t for t, _ in history if t > fetched_at), default=None),
                )
    return False, None, None, None


def test_classifies_captures_using_blocklist_as_of_fetch_time(table, as_if_large):
    rng = random.Random(1)
    hosts = ["hot.example"] * 4 + [
        "a.hot.example",
        "b.a.hot.example",
        "shot.example",
        "example",
    ]
    timestamps = [
        MARCH + timedelta(microseconds=rng.randint(-9, 9) * 10 ** rng.randint(0, 15))
        for _ in range(150)
    ]

    def make_random_address():
        return rng.choice(hosts) + rng.choice(["", "", "/x", "/x/y", "/xy"])

    entries = [
        (make_random_address(), rng.choice(ACTIONS), rng.choice(timestamps))
        for _ in range(400)
    ]
    captures = [
        (
            f"https://{make_random_address()}",
            rng.choice([*timestamps, datetime.min, datetime.max]),
        )
        for _ in range(600)
    ]
    captures += captures[:1] * 300
    classified_df = classify_captures(
        table(captures, CAPTURE_SCHEMA), table(entries, ENTRY_SCHEMA)
    )
    assert to_multiset(classified_df) == to_multiset(
        (*capture, *reference_block_status(*capture, entries)) for capture in captures
    )
    assert not any(
        operator in get_query_plan(classified_df)
        for operator in ("Python", "Arrow", "NestedLoop", "Cartesian")
    )


def test_handles_url_variants_nulls_expiry_and_column_name_collisions(table):
    listed_date = date(2024, 3, 10)
    entries = [
        (pattern, "Block", listed_date)
        for pattern in ("http://BAD.example/", "ok.example/a b", "[::1]", "", None)
    ]
    entries += [
        ("ok.example", None, listed_date),
        ("ok.example", "ban", listed_date),
        ("ok.example", "block", None),
    ]
    blocked_urls = [
        "HTTPS://user:pw@WWW.Bad.Example.:8080/x?y#z",
        " bad.example",
        "//ok.example//a%20b/c",
    ]
    blocked_urls += [
        "http://[::1]:80",
        "http://" + "a." * 20_000 + "bad.example" + "/b" * 20_000,
    ]
    allowed_urls = [
        "http://bad.example@ok.example/",
        "http://ok.example/?bad.example",
        "ok.example/A b/%",
        "",
        "/",
        None,
    ]
    fetched_at = MARCH.replace(tzinfo=timezone.utc)
    rows = [
        (url, fetched_at, url in blocked_urls) for url in blocked_urls + allowed_urls
    ]
    rows += [
        ("bad.example", timestamp, False)
        for timestamp in (
            None,
            fetched_at - timedelta(hours=3),
            fetched_at + timedelta(days=1),
        )
    ]
    schema = (
        "url string, fetched_at timestamp, _capture boolean, Blocked string, grid int"
    )
    captures_df = table([(*row, "old", 1) for row in rows], schema)
    entries_df = table(entries, "pattern string, action string, listed_at date")
    classified_df = classify_captures(
        captures_df, entries_df, max_age=timedelta(days=1)
    ).select("url", "_capture", "blocked", "grid")
    assert to_multiset(classified_df) == to_multiset(
        (url, is_blocked, is_blocked, 1) for url, _, is_blocked in rows
    )


def test_expands_each_url_once_regardless_of_blocklist_size(
    spark, table, at_any_size, monkeypatch
):
    expansion_count = spark.sparkContext.accumulator(0)
    original_covering = url_lists._covering

    @udf("boolean")
    def count_expansion(labels):
        expansion_count.add(1)
        return True

    counting_udf = count_expansion.asNondeterministic()
    monkeypatch.setattr(
        url_lists,
        "_covering",
        lambda *depths: when(counting_udf("labels"), original_covering(*depths)),
    )
    urls = [f"http://www.a.example/x/{i}" for i in range(50)]
    captures_df = table([(url, MARCH) for url in urls], CAPTURE_SCHEMA)
    classified_df = classify_captures(
        captures_df, table([("a.example/x", "block", MARCH)], ENTRY_SCHEMA)
    )
    assert to_multiset(classified_df) == to_multiset(
        (url, MARCH, True, "a.example/x", MARCH, None) for url in urls
    )
    assert expansion_count.value == len(urls)


def test_empty_blocklist_blocks_nothing(table):
    classified_df = classify_captures(
        table([("http://a.example", MARCH)], CAPTURE_SCHEMA), table([], ENTRY_SCHEMA)
    )
    assert to_multiset(classified_df) == to_multiset(
        [("http://a.example", MARCH, False, None, None, None)]
    )


def test_empty_captures_table_returns_no_rows(table):
    assert (
        classify_captures(
            table([], CAPTURE_SCHEMA),
            table([("a.example", "block", MARCH)], ENTRY_SCHEMA),
        ).collect()
        == []
    )
