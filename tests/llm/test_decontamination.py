"""Tests for benchmark decontamination against brute-force and SQL reference implementations."""

from hypothesis import given
from hypothesis import strategies as st

from skipscan.llm import queries
from skipscan.llm.decontamination import Benchmark
from skipscan.llm.suffix_automaton import Pattern, SuffixAutomaton
from tests.llm.corpus import COLLIDING_VALUES, EDGE_CASE_TEXTS, make_prose, write_corpus
from tests.support import assert_matches_sql, to_multiset, get_query_plan

WORDS = st.lists(st.sampled_from("abc"), max_size=14)
NUMBER_WORDS_TEXT = "one two three four five six seven eight nine ten eleven twelve"
ITEMS = [
    (2, NUMBER_WORDS_TEXT),
    (10, f"zero {NUMBER_WORDS_TEXT}"),
    (10, "Short, É item"),
    (3, None),
    (4, "?!"),
    (5, "eleven"),
]
ITEM_SCHEMA = "item_id long, text string"


def get_ngrams(words, length):
    return {
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    }


@given(
    st.lists(st.tuples(WORDS, st.integers(1, 5)), max_size=4),
    st.lists(st.sampled_from("abcx"), max_size=30),
)
def test_automaton_finds_longest_matches_and_all_matching_windows(items, text):
    patterns = [
        Pattern(name, words, window) for name, (words, window) in enumerate(items)
    ]
    spans = [
        (start, end) for end in range(len(text) + 1) for start in reversed(range(end))
    ]
    matches = [
        (s, e, pattern)
        for s, e in spans
        for pattern in patterns
        if tuple(text[s:e]) in get_ngrams(pattern.words, e - s)
    ]
    automaton = SuffixAutomaton(patterns)
    assert {end: length for end, length, _ in automaton.longest_matches(text)} == {
        e: e - s for s, e, _ in matches
    }
    actual_windows = {
        (start, end, name)
        for start, end, names in automaton.windows_in(text)
        for name in names
    }
    assert actual_windows == {
        (start, end, pattern.name)
        for start, end, pattern in matches
        if end - start == pattern.window
    }


def test_benchmark_hits_match_sql_on_sample_corpus(spark, data_root):
    hits_df = queries.benchmark_hits(spark, str(data_root / "sf0.001"))
    assert_matches_sql(hits_df, data_root / "sf0.001", queries.BENCHMARK_HITS_SQL)
    assert "Exchange" not in get_query_plan(hits_df)


def test_benchmark_hits_match_sql_on_edge_cases(spark, tmp_path):
    nine_words = NUMBER_WORDS_TEXT.rsplit(" ", 3)[0]
    texts = [
        *EDGE_CASE_TEXTS,
        nine_words,
        NUMBER_WORDS_TEXT.upper().replace(" ", "_"),
        "a SHORT É item; short é item",
        "eleventh",
    ]
    rows = [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)]
    data_dir = write_corpus(tmp_path, documents=rows, benchmark=ITEMS * 2)
    assert_matches_sql(
        queries.benchmark_hits(spark, data_dir), data_dir, queries.BENCHMARK_HITS_SQL
    )


def test_batching_benchmark_items_does_not_change_hits(table, documents):
    docs_df = documents(
        [
            *EDGE_CASE_TEXTS,
            (None, f"zero {NUMBER_WORDS_TEXT} x short É item"),
            *[(7, f"x {NUMBER_WORDS_TEXT}")] * 2,
        ]
    )
    items_df = table(ITEMS, ITEM_SCHEMA)
    assert to_multiset(
        Benchmark(items_df, words_in_memory=3).find_in(docs_df)
    ) == to_multiset(Benchmark(items_df).find_in(docs_df))


def test_removing_spans_does_not_create_new_matches(table, documents):
    long_text = make_prose(1, 50_000)
    benchmark = Benchmark(
        table([(None, "a b c"), (1, "x y z w")], ITEM_SCHEMA), min_words=3
    )
    clean_rows = [(0, None), (1, ""), (2, long_text), (2, long_text)]
    docs_df = documents(
        [*clean_rows, (3, f"{long_text} a b (X, y-z) c!"), (4, "x y z w and more")]
    )
    assert to_multiset(benchmark.remove_from(docs_df)) == to_multiset(
        (*row, *COLLIDING_VALUES)
        for row in [*clean_rows, (3, f"{long_text} a b (…) c!")]
    )


def test_passage_meeting_min_coverage_is_a_hit(table, documents):
    benchmark = Benchmark(table([(1, "a b c d e f")], ITEM_SCHEMA), min_coverage=0.5)
    hits_df = benchmark.find_in(documents(["x c d e x", "a b x e f"]))
    assert to_multiset(hits_df.select("doc_id", "n_hit")) == to_multiset(
        [(0, 3), (1, 0)]
    )


def test_empty_benchmark_removes_no_documents(table, documents):
    assert Benchmark(table([], ITEM_SCHEMA)).remove_from(
        documents(EDGE_CASE_TEXTS)
    ).count() == len(EDGE_CASE_TEXTS)
