"""Tests for SimHash fingerprints, Hamming distance search and connected components against brute-force references."""

import random
import re
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit
from xxhash import xxh64_intdigest

from skipscan.llm import queries
from skipscan.llm.components import find_connected_components
from skipscan.llm.hamming import find_similar_fingerprints
from skipscan.llm.simhash import SimHash, fingerprint
from tests.llm.corpus import COLLIDING_VALUES, EDGE_CASE_TEXTS, make_prose
from tests.support import to_multiset, run_sql


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(shingle_hash >> bit & 1 for shingle_hash in hashes) > len(hashes)
    )


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for src, dst in edges:
            changed |= component_ids[src] != component_ids[dst]
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return component_ids


@pytest.mark.parametrize(
    "text",
    [
        *EDGE_CASE_TEXTS,
        "a b c d",
        make_prose(1),
        pytest.param(make_prose(2, 70_000), id="very long"),
    ],
)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert fingerprint((text or "").encode(), 3) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize(("max_distance", "bucket_limit"), [(3, 12), (4, 256)])
def test_hamming_search_is_exact_with_skewed_buckets(table, max_distance, bucket_limit):
    rng, fingerprints = random.Random(1), {0, 2**64 - 1, 2**63, 2**63 - 1}
    for bit_positions in (
        range(64),
        range(26, 38),
        range(6),
        [0, 15, 16, 31, 32, 47, 48, 63],
    ):
        base_fingerprint = rng.getrandbits(64)
        fingerprints |= {
            base_fingerprint
            ^ sum(1 << bit for bit in rng.sample(bit_positions, rng.randint(0, 4)))
            for _ in range(90)
        }
    fingerprints = [value - (value >> 63 << 64) for value in fingerprints]
    rows = find_similar_fingerprints(
        table(fingerprints, "fingerprint long"), max_distance, bucket_limit
    ).collect()
    pairs = {
        frozenset((row.fingerprint, match)) for row in rows for match in row.matches
    }
    assert pairs == {
        frozenset(pair)
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    }
    assert max(len(row.matches) for row in rows) <= bucket_limit


def test_connected_components_handle_long_paths_stars_and_cycles(table, as_if_large):
    path = random.Random(2).sample(range(-20, 20), 40)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 160)),
        (900, 900),
        (901, 902),
        (902, 901),
    ]
    components_df = find_connected_components(
        table([(src, [dst]) for src, dst in edges], "node long, others array<long>")
    )
    component_ids = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert to_multiset(components_df) == to_multiset(
        pair for pair in component_ids.items() if pair[0] != pair[1]
    )


def test_simhash_groups_match_reference_on_sample_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    docs = run_sql(data_dir, "SELECT doc_id, text FROM documents")
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in docs}
    component_ids = reference_connected_components(
        fingerprints,
        [
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if hamming_distance(fingerprints[a], fingerprints[b]) <= 3
        ],
    )
    groups_df = queries.simhash_groups(spark, data_dir).select(
        "doc_id", "fingerprint", "component_id"
    )
    assert to_multiset(groups_df) == to_multiset(
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    )
    assert len(set(component_ids.values())) < len(component_ids)


def test_deduplicate_keeps_one_row_per_group_with_null_or_duplicate_ids(
    documents, as_if_large
):
    long_text = make_prose(1, 3_000)
    near_duplicate = long_text + " one more"
    assert (
        0
        < hamming_distance(
            reference_simhash(long_text), reference_simhash(near_duplicate)
        )
        <= 3
    )
    retained_rows = [
        (1, near_duplicate),
        (2, None),
        (3, make_prose(3)),
        (3, make_prose(4)),
        (None, make_prose(5)),
        (6, make_prose(6)),
    ]
    duplicate_rows = [
        (4, long_text),
        (None, long_text.upper()),
        (5, ""),
        (3, make_prose(3)),
        (None, make_prose(5)),
    ]
    docs_df = documents(
        [
            *duplicate_rows,
            *retained_rows,
            *((doc_id, make_prose(6)) for doc_id in range(7, 400)),
        ]
    )
    assert to_multiset(SimHash().deduplicate(docs_df)) == to_multiset(
        (*row, *COLLIDING_VALUES) for row in retained_rows
    )


def test_simhash_handles_invalid_utf8(spark):
    docs_df = spark.range(2).select(
        col("id").alias("doc_id"), lit(b"caf\xe9 au lait").cast("string").alias("text")
    )
    assert to_multiset(
        SimHash().groups(docs_df).select("component_id", "component_size")
    ) == to_multiset([(0, 2), (0, 2)])
