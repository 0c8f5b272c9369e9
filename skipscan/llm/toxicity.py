"""Toxicity classifier trained on confirmed toxic documents and unlabelled text, with no negative labels.

Unlabelled text is a mixture of toxic and clean text, so the risk on clean text can be estimated as the negative-class
loss on unlabelled text minus the prior-weighted negative-class loss on toxic text. This estimate is clipped at zero to
prevent overfitting (non-negative positive-unlabelled (PU) learning; Kiryo, Niu, du Plessis and Sugiyama, 2017).

The model is linear in hashed words and word prefixes. Weights are non-negative, so no word can offset another.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from xxhash import xxh64_digest, xxh64_intdigest

from skipscan.llm.rows import pack_row, text_bytes
from skipscan.llm.training import (
    Example,
    SampleLimits,
    code_points,
    collect_examples,
    ngram_buckets,
    sigmoid,
    hash_words,
)
from skipscan.llm.workers import Batches, map_batches, with_computed_columns

_WORD = re.compile(r"\w+")
_STEM_LENGTHS = (4, 5, 6)
_HASH_BITS = 22

# Length normalisation: divide counts by (1 + words / unit) ** power to downweight isolated words in long texts.
_LENGTH_UNIT = 40
_LENGTH_POWER = 0.75
# Sliding windows of this many words are also scored, so surrounding clean text cannot dilute a toxic passage.
_PASSAGE_WORDS = 500
# Short windows are scored without their highest-weighted word, so a single word cannot flag a long text.
_SHORT_PASSAGE_WORDS = 50

# Select a feature if a G-test associates it with the toxic examples and most texts containing it are likely toxic.
_MIN_G_STATISTIC = 6.0
_MIN_TOXIC_SHARE = 0.5

_STEPS = 400
_LEARNING_RATE = 0.1
_L2_PENALTY = 1e-5


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model with sorted feature ``buckets``, one weight per bucket, and a bias in log odds."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        toxic_ids: DataFrame,
        prior: float,
        limits: SampleLimits = SampleLimits(),
    ) -> ToxicityModel:
        """Train with the ``docs`` whose ``doc_id`` is in ``toxic_ids`` as positives and all ``docs`` as unlabelled.

        ``prior`` is the fraction of toxic documents in ``docs``. Feature selection uses document frequencies over all
        ``docs``; the weights are fitted on both sets downsampled to ``limits``. Null and unknown ids are ignored, and
        duplicate ids count once. If there are no toxic examples, the model predicts the prior for every text.
        """
        if not 0 <= prior <= 1:
            raise ValueError("the prior is a share between 0 and 1")
        labels = docs.select("doc_id", lit(0).alias("label")).union(
            toxic_ids.select("doc_id", lit(1))
        )
        examples = collect_examples(docs, labels, limits, _extract_features)
        toxic, unlabelled = (
            [example for example in examples if example.label == label]
            for label in (1, 0)
        )
        if not (toxic and unlabelled):
            with np.errstate(divide="ignore"):
                return cls(
                    np.empty(0, np.int32),
                    np.empty(0),
                    float(np.log(prior) - np.log1p(-prior)),
                )
        buckets = _select_features(toxic, docs, prior)
        *weights, bias = _minimise_risk(toxic, unlabelled, prior, buckets)
        return cls(buckets, np.array(weights), float(bias))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace a ``score`` column with values from 0 to 1, without a shuffle.

        The score depends only on the full, untruncated ``text``, so duplicate rows get the same score. Null or empty
        text gets the minimum possible score. Empty input produces empty output.
        """
        return with_computed_columns(
            docs, "score double", lambda text: (self.probability(text),), text_bytes()
        )

    def keep_clean(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score strictly below the threshold, with all columns unchanged."""
        return (
            self.score(pack_row(docs, "text"))
            .where(col("score") < threshold)
            .select("row.*")
        )

    def probability(self, text: bytes) -> float:
        """Return the toxicity probability of the full text or its most toxic passage, whichever is higher."""
        buckets, word_indices, n_words = _features(text)
        feature_indices, word_indices = _restrict_to_known_buckets(
            self.buckets, buckets, word_indices
        )
        word_weights = np.bincount(
            word_indices + 1, self.weights[feature_indices], n_words + 1
        )
        prefix_sums = np.cumsum(word_weights)
        max_passage_sum = (
            prefix_sums[_PASSAGE_WORDS:] - prefix_sums[:-_PASSAGE_WORDS]
        ).max(initial=0)
        raw_score = max(
            prefix_sums[-1] / _compute_length_norm(n_words),
            max_passage_sum / _compute_length_norm(_PASSAGE_WORDS),
        )
        if n_words > _SHORT_PASSAGE_WORDS:
            windows = np.lib.stride_tricks.sliding_window_view(
                word_weights[1:], _SHORT_PASSAGE_WORDS
            )
            raw_score = max(
                raw_score,
                (windows.sum(axis=1) - windows.max(axis=1)).max()
                / _compute_length_norm(_SHORT_PASSAGE_WORDS),
            )
        return float(sigmoid(self.bias + raw_score))


def _features(text: bytes) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the hash bucket of each word and word prefix, the index of its source word, and the word count."""
    words = _WORD.findall(text.decode(errors="replace").casefold())
    normalised_text = " ".join([*words, ""])
    characters = code_points(normalised_text)
    ends = np.flatnonzero(characters == ord(" "))
    lengths = np.diff(ends, prepend=-1) - 1
    buckets = [
        ngram_buckets(hash_words(normalised_text.encode().split()), 1, 0, _HASH_BITS)
    ]
    word_indices = [np.arange(len(words))]
    for stem_len in _STEM_LENGTHS:
        word_indices.append(np.flatnonzero(lengths > stem_len))
        buckets.append(
            ngram_buckets(characters, stem_len, stem_len, _HASH_BITS)[
                (ends - lengths)[word_indices[-1]]
            ]
        )
    return (
        np.concatenate(buckets, dtype=np.int32),
        np.concatenate(word_indices),
        len(words),
    )


def _compute_length_norm(n_words: int) -> float:
    return (1 + n_words / _LENGTH_UNIT) ** _LENGTH_POWER


def _extract_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the text's distinct buckets and their length-normalised counts."""
    buckets, _, n_words = _features(text)
    buckets, counts = np.unique(buckets, return_counts=True)
    return buckets, (counts / _compute_length_norm(n_words)).astype(np.float32)


def _restrict_to_known_buckets(
    known: np.ndarray, buckets: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Filter a sparse vector to the sorted ``known`` buckets and reindex it by position in ``known``."""
    indices = np.searchsorted(known, buckets)
    is_known = (
        known.take(indices, mode="clip") == buckets
        if len(known)
        else np.zeros(len(buckets), bool)
    )
    return indices[is_known], values[is_known]


def _select_features(
    toxic: Sequence[Example], docs: DataFrame, prior: float
) -> np.ndarray:
    """Select the features to fit. Texts are deduplicated so a heavily repeated one cannot make its words look toxic."""
    distinct_toxic = list(
        {
            xxh64_intdigest(example.buckets): example.buckets for example in toxic
        }.values()
    )
    candidates, toxic_counts = np.unique(
        np.concatenate(distinct_toxic), return_counts=True
    )
    corpus_counts, n_texts, n_features = compute_document_frequencies(docs, candidates)
    totals = np.array([[toxic_counts.sum()], [n_features]], float)
    observed = np.array([toxic_counts, corpus_counts])
    expected = observed.sum(axis=0) * totals / max(1, totals.sum())
    g_statistic = 2 * (
        observed * np.log(np.maximum(observed, 1) / np.maximum(expected, 1e-9))
    ).sum(axis=0)
    toxic_share = (
        prior
        * (toxic_counts / len(distinct_toxic))
        / (np.maximum(corpus_counts, 0.5) / n_texts)
    )
    return candidates[
        (g_statistic > _MIN_G_STATISTIC) & (toxic_share > _MIN_TOXIC_SHARE)
    ].astype(np.int32)


def compute_document_frequencies(
    docs: DataFrame, candidates: np.ndarray
) -> tuple[np.ndarray, int, int]:
    """Return each candidate's document frequency, the text count, and the sum of per-text distinct bucket counts.

    ``candidates`` must be sorted. All rows are scanned. Texts are deduplicated by bucket set, which shuffles each
    text's candidate indices in delta-encoded, compressed form.
    """
    n_counts = len(candidates) + 2

    def encode_features(text: bytes) -> tuple[bytes, int, bytes]:
        buckets, values = _extract_features(text)
        deltas = np.diff(
            _restrict_to_known_buckets(candidates, buckets, values)[0], prepend=0
        ).astype("<i4")
        return xxh64_digest(buckets), len(buckets), zlib.compress(deltas.tobytes(), 1)

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(n_counts, np.int64)
        for batch in batches:
            for deltas in batch["gaps"]:
                counts[
                    np.frombuffer(zlib.decompress(deltas.as_py()), "<i4").cumsum()
                ] += 1
            counts[-2:] += len(batch), batch["n_buckets"].to_numpy().sum()
        indices = np.flatnonzero(counts)
        yield pa.record_batch({"place": indices, "n": counts[indices]})

    encoded = with_computed_columns(
        docs.select("text"),
        "digest binary, n_buckets long, gaps binary",
        encode_features,
        text_bytes(),
    )
    partial_counts = map_batches(
        encoded.drop("text").distinct(), "place long, n long", count_partition
    )
    merged_counts = partial_counts.groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(n_counts, np.int64)
    totals[merged_counts["place"].to_numpy()] = merged_counts["n"].to_numpy()
    return totals[:-2], int(totals[-2]), int(totals[-1])


def _minimise_risk(
    toxic: Sequence[Example],
    unlabelled: Sequence[Example],
    prior: float,
    buckets: np.ndarray,
) -> np.ndarray:
    """Minimise the risk with Adam, clipping weights at zero. Return the bucket weights followed by the bias."""
    vectors = [
        _restrict_to_known_buckets(buckets, example.buckets, example.values)
        for example in (*toxic, *unlabelled)
    ]
    row_indices = np.repeat(
        np.arange(len(vectors)), [len(indices) for indices, _ in vectors]
    )
    col_indices, values = map(np.concatenate, zip(*vectors))
    params, first_moment, second_moment = np.zeros((3, len(buckets) + 1))
    for step in range(1, _STEPS + 1):
        logits = (
            np.bincount(row_indices, values * params[col_indices], len(vectors))
            + params[-1]
        )
        logit_grads = compute_risk_gradients(
            logits[: len(toxic)], logits[len(toxic) :], prior
        )
        weight_grads = (
            np.bincount(col_indices, values * logit_grads[row_indices], len(buckets))
            + _L2_PENALTY * params[:-1]
        )
        gradient = np.append(weight_grads, logit_grads.sum())
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        params -= (
            _LEARNING_RATE
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-5)
        )
        params[:-1] = np.maximum(params[:-1], 0)
    return params


def compute_risk_gradients(
    toxic_logits: np.ndarray, unlabelled_logits: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient of the non-negative PU risk with respect to each logit, using logistic loss.

    The risk is ``prior * loss(toxic as toxic) + max(0, loss(unlabelled as clean) - prior * loss(toxic as clean))``.
    """
    is_unclipped = (
        np.logaddexp(0, unlabelled_logits).mean()
        > prior * np.logaddexp(0, toxic_logits).mean()
    )
    toxic_grads = (
        prior
        * (sigmoid(toxic_logits) - 1 - is_unclipped * sigmoid(toxic_logits))
        / len(toxic_logits)
    )
    return np.concatenate(
        [
            toxic_grads,
            is_unclipped * sigmoid(unlabelled_logits) / len(unlabelled_logits),
        ]
    )
