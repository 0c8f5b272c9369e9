"""Tests for templated line removal, using small examples and a brute-force reference implementation."""

import re
from collections import Counter, defaultdict

from skipscan.llm import queries
from skipscan.llm.line_templates import LineTemplates
from tests.llm.corpus import COLLIDING_VALUES, make_prose
from tests.support import to_multiset, run_sql

NAMES = ["Ada", "Bo", "Cy", "Di", "Ed"]


def run_template_removal(docs):
    """Yield the expected (doc_id, cleaned text, dropped line count) per document under the default settings."""

    def tokenize(line):
        return tuple(re.findall(r"[^\x20\x09-\x0D]+", line))

    def mask_numbers(line):
        tokens = tokenize(line)
        masked = ["<*>" if re.search("[0-9]", token) else token for token in tokens]
        return tuple(tokens if set(masked) == {"<*>"} else masked)

    def get_token_keys(tokens):
        return [
            (len(tokens), tokens[:2], position, token)
            for position, token in enumerate(tokens)
        ]

    def infer_template(tokens):
        threshold = sorted(key_counts[key] for key in get_token_keys(tokens))[
            max(0, len(tokens) - 2) // 2
        ]
        return tuple(
            key if 2 * key_counts[key] > threshold else None
            for key in get_token_keys(tokens)
        )

    masked_lines = {
        (doc_id, mask_numbers(line))
        for doc_id, text in docs
        for line in text.split("\n")
        if mask_numbers(line)
    }
    key_counts = Counter(
        key for _, tokens in masked_lines for key in get_token_keys(tokens)
    )
    docs_by_template = defaultdict(set)
    for doc_id, tokens in masked_lines:
        docs_by_template[infer_template(tokens)].add(doc_id)
    first_doc_by_line = {
        tokenize(line): doc_id
        for doc_id, text in sorted(docs, reverse=True)
        for line in text.split("\n")
    }
    for doc_id, text in docs:
        retained_lines = [
            line
            for line in text.split("\n")
            if not mask_numbers(line)
            or len(docs_by_template[infer_template(mask_numbers(line))]) < 5
        ]
        retained_lines = [
            line
            for line in retained_lines
            if len(tokenize(line)) < 10 or first_doc_by_line[tokenize(line)] == doc_id
        ]
        yield doc_id, "\n".join(retained_lines), text.count("\n") + 1 - len(
            retained_lines
        )


def make_posts():
    post_template = (
        "Posted by {} at 1{}:30 in News\n{}\n\n  All rights  reserved\r\n{} 7"
    )
    return [
        post_template.format(name, i, make_prose(i, 12), i)
        for i, name in enumerate(NAMES)
    ]


def test_template_removal_matches_reference_on_sample_corpus(spark, data_root):
    expected = list(
        run_template_removal(
            run_sql(data_root / "sf0.01", "SELECT doc_id, text FROM documents")
        )
    )
    assert to_multiset(
        queries.texts_without_templates(spark, str(data_root / "sf0.01"))
    ) == to_multiset(expected)
    assert any(n_dropped for *_, n_dropped in expected)


def test_replaces_variable_fields_with_wildcards(documents):
    templates_df = LineTemplates().recurring(documents(make_posts()))
    assert to_multiset(templates_df) == to_multiset(
        [("Posted by <*> at <*> in News", 5), ("All rights reserved", 5)]
    )


def test_drops_only_lines_repeated_across_documents(documents, as_if_large):
    long_text = "\n".join(make_prose(seed, 20 + seed % 300) for seed in range(600))
    unchanged_rows = [
        (10, None),
        (11, ""),
        (12, "echo\n" * 9),
        (13, "Posted by hand and never sent again"),
        (0, "same id"),
    ]
    unchanged_rows += [(14, "a repeated row")] * 6
    docs_df = documents(
        [
            *make_posts(),
            *unchanged_rows,
            (None, "All rights reserved"),
            (15, f"{long_text}\nAll rights reserved"),
        ]
    )
    expected = [
        (doc_id, f"{make_prose(doc_id, 12)}\n\n{doc_id} 7", 2) for doc_id in range(5)
    ]
    expected += [
        *((*row, 0) for row in unchanged_rows),
        (None, "", 1),
        (15, long_text, 1),
    ]
    assert to_multiset(LineTemplates().drop_from(docs_df)) == to_multiset(
        (*row[:2], *COLLIDING_VALUES, row[2]) for row in expected
    )


def test_keeps_infrequent_long_lines_only_in_first_document(documents, as_if_large):
    in_two_docs = make_prose("two", 60)
    in_three_docs = make_prose("three", 30)
    in_five_docs = make_prose("five", 40)
    shared_prefix = make_prose("one", 70)
    cases = [
        (7, f"before\n{in_two_docs}\nafter", "before\nafter", 1),
        (3, f"{in_two_docs}\nshort and shared", f"{in_two_docs}\nshort and shared", 0),
        (None, in_three_docs, "", 1),
        (
            9,
            f" {in_three_docs}\r\nshort and shared\n{in_three_docs}",
            "short and shared",
            2,
        ),
        *[(8, in_three_docs, in_three_docs, 0)] * 2,
        (
            10,
            f"{shared_prefix} 1\n{shared_prefix} 1",
            f"{shared_prefix} 1\n{shared_prefix} 1",
            0,
        ),
        (11, f"{shared_prefix} 2", f"{shared_prefix} 2", 0),
        *((doc_id, in_five_docs, "", 1) for doc_id in range(20, 25)),
    ]
    cleaned_df = LineTemplates().drop_from(documents([case[:2] for case in cases]))
    assert to_multiset(
        cleaned_df.select("doc_id", "text", "n_dropped_lines")
    ) == to_multiset((case[0], *case[2:]) for case in cases)
