"""Shared utilities for the text classifiers: bounded training samples and n-gram feature hashing."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_contains,
    broadcast,
    col,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import LongType

from skipscan.functions.literals import array_literal
from skipscan.llm.rows import text_bytes, text_or_empty
from skipscan.llm.workers import with_computed_columns
from skipscan.sources.scratch import materialize

# 2^64 divided by the golden ratio, the standard constant for multiplicative (Fibonacci) hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SampleLimits:
    """Maximum rows and text bytes per label in a training sample, regardless of corpus size."""

    rows: int = 6_000
    text_bytes: int = 24 * 2**20


class Example(NamedTuple):
    """A labelled text represented as a sparse feature vector."""

    label: int
    buckets: np.ndarray
    values: np.ndarray


def sample_texts(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Return a stratified sample of up to ``max_rows`` documents per label, with their ``label`` and full ``text``.

    ``labels`` has ``doc_id`` and a low-cardinality ``label``. A hash of the two, returned as ``draw``, determines the
    selection and order. Label rows containing nulls are dropped and duplicates count once. If several documents share
    an id, the lexicographically smallest text is used.
    """
    sample_hash = shiftrightunsigned(xxhash64("doc_id", "label"), 1)
    hashed = labels.select("doc_id", "label", sample_hash.alias("draw")).dropna()
    sampled = hashed.limit(0)
    for label, n_rows in (
        hashed.groupBy("label").agg(approx_count_distinct("doc_id")).collect()
    ):
        # Prefilter the scan to the lowest hashes, keeping about twice the requested number of rows.
        is_candidate = col("draw") <= 2.0**63 * (2 * max_rows + 100) / n_rows
        sampled = sampled.union(
            hashed.where((col("label") == label) & is_candidate)
            .distinct()
            .sort("draw")
            .limit(max_rows)
        )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled), "doc_id"
    )
    return texts.groupBy("draw", "label").agg(F.min("text").alias("text"))


def collect_examples(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits,
    vectorize: Callable[[bytes], tuple[np.ndarray, np.ndarray]],
) -> list[Example]:
    """Vectorize a bounded sample on the executors and collect it in a deterministic pseudorandom order.

    Texts that would exceed the byte limit are skipped, never truncated.
    """
    sample = materialize(sample_texts(docs, labels, limits.rows))
    bytes_by_label, skipped_hashes = Counter(), []
    for sample_hash, label, n_bytes in sorted(
        sample.select("draw", "label", octet_length("text")).collect()
    ):
        if bytes_by_label[label] + n_bytes <= limits.text_bytes:
            bytes_by_label[label] += n_bytes
        else:
            skipped_hashes.append(sample_hash)
    capped_sample = sample.where(
        ~array_contains(array_literal(skipped_hashes, LongType()), col("draw"))
    )
    vectors = with_computed_columns(
        capped_sample,
        "buckets array<int>, values array<float>",
        vectorize,
        text_bytes(),
    )
    rows = zip(*vectors.select("draw", "label", "buckets", "values").toArrow().columns)
    return [
        Example(label.as_py(), buckets.values.to_numpy(), values.values.to_numpy())
        for _, label, buckets, values in sorted(rows, key=lambda row: row[0].as_py())
    ]


def hash_words(words: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, words), np.uint64)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def ngram_buckets(
    tokens: np.ndarray, ngram_size: int, seed: int, bits: int
) -> np.ndarray:
    """Hash each n-gram of ``tokens`` into one of ``2 ** bits`` buckets. Each ``seed`` gives a different hash."""
    n_grams = max(0, len(tokens) - ngram_size + 1)
    hashes = np.full(n_grams, seed << 32, np.uint64)
    for offset in range(ngram_size):
        hashes += tokens[offset : offset + n_grams]
        hashes *= _HASH_MULTIPLIER
    hashes >>= np.uint64(64 - bits)
    return hashes.view(np.int64)


def sigmoid(logit: np.ndarray | float) -> np.ndarray | float:
    return 0.5 + 0.5 * np.tanh(0.5 * logit)
