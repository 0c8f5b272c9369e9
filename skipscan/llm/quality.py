"""Document quality filtering: two heuristic rules, then a calibrated classifier for the documents that pass them.

The classifier is a logistic regression on the relative frequencies of hashed word and character n-grams. Its margins
are calibrated to probabilities on held-out examples (Platt, 1999), so a fixed threshold is comparable across
training runs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skipscan.llm.rows import text_bytes
from skipscan.llm.training import (
    Example,
    SampleLimits,
    code_points,
    collect_examples,
    ngram_buckets,
    sigmoid,
    hash_words,
)
from skipscan.llm.workers import with_computed_columns

SYMBOLS = b"#*$%&|<>"
ASSESSMENT_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, quality_score double"""

_WHITE_SPACE = b" \t\n\v\f\r"
_WORD_NGRAM_ORDERS = (1, 2)
_CHAR_NGRAM_ORDERS = (2, 3, 4)
_HASH_BITS = 18

_EPOCHS = 4
_LEARNING_RATE = 1.0
# Every Nth example of each class is held out for calibration.
_CALIBRATION_STRIDE = 4


@dataclass(frozen=True)
class HeuristicRules:
    """Rules that reject documents with too few words or too high a percentage of words in repeated trigrams."""

    min_words: int = 50
    max_repeat_percent: int = 50

    def fails(self, n_words: int, n_repeat_words: int) -> bool:
        return (
            n_words < self.min_words
            or 100 * n_repeat_words > self.max_repeat_percent * n_words
        )


@dataclass(frozen=True)
class QualityModel:
    """Linear quality classifier with a weight per hash bucket and a bias, both scaled to give calibrated log odds."""

    weights: np.ndarray
    bias: float
    rules: HeuristicRules

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        rules: HeuristicRules = HeuristicRules(),
        limits: SampleLimits = SampleLimits(2_000),
    ) -> QualityModel:
        """Train on a sample, capped by ``limits``, of the documents whose ``quality`` in ``labels`` is 0 or 1.

        Other labels are ignored, as are examples that fail the heuristic rules. Both classes are sampled equally and
        then reweighted to match the full label distribution. If only one class remains, every text is scored with the
        smoothed class prior; if no examples remain, the score is 0.5.
        """

        def extract_features_if_valid(text: bytes) -> tuple[np.ndarray, np.ndarray]:
            words = text.split()
            return _extract_features(
                b""
                if rules.fails(len(words), _count_repeated_trigram_words(words))
                else text
            )

        labels = labels.select(
            "doc_id", col("quality").cast("int").alias("label")
        ).where("label IN (0, 1)")
        label_counts = dict(labels.groupBy("label").count().collect())
        examples = collect_examples(docs, labels, limits, extract_features_if_valid)
        sample_counts = np.bincount(
            [example.label for example in examples], minlength=2
        )
        class_weights = np.array(
            [label_counts.get(label, 0) for label in (0, 1)]
        ) / np.maximum(sample_counts, 1)

        train_set, calibration_set = _split_train_calibration(
            [example for example in examples if len(example.buckets)]
        )
        weights = _fit_weights(train_set)
        margins = np.array(
            [
                (weights[example.buckets] * example.values).sum()
                for example in calibration_set
            ]
        )
        slope, bias = fit_platt_scaling(
            margins,
            np.array([example.label for example in calibration_set], int),
            class_weights,
        )
        return cls((slope * weights).astype(np.float32), bias, rules)

    def assess(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add or replace the ``ASSESSMENT_SCHEMA`` columns in a single pass without a shuffle.

        A document is ``kept`` if it passes the heuristic rules and its ``quality_score`` is at least ``threshold``.
        All metrics use the full text and no other column, so duplicate rows get the same result. Null or empty text
        has no words and therefore fails the heuristic rules. Empty input produces empty output.
        """

        def assess_text(text: bytes) -> tuple:
            words = text.split()
            characters = code_points(text.decode(errors="replace"))
            lines = [line for line in text.split(b"\n") if line and not line.isspace()]
            n_repeat_words = _count_repeated_trigram_words(words)
            base_failed = self.rules.fails(len(words), n_repeat_words)
            margin = sum(
                float(self.weights[ngrams].sum()) / len(ngrams)
                for ngrams in _iter_ngram_buckets(words, characters)
            )
            score = float(sigmoid(self.bias + margin))
            return (
                len(words),
                len(characters) - _count_matching_bytes(text, _WHITE_SPACE),
                _count_matching_bytes(text, SYMBOLS),
                len(lines) - len(set(lines)),
                n_repeat_words,
                base_failed,
                not base_failed and score >= threshold,
                score,
            )

        return with_computed_columns(docs, ASSESSMENT_SCHEMA, assess_text, text_bytes())


def _count_matching_bytes(text: bytes, target_bytes: bytes) -> int:
    return len(text) - len(text.translate(None, target_bytes))


def _count_repeated_trigram_words(words: Sequence[bytes]) -> int:
    """Count the words covered by a repeated trigram. Uses integer word ids instead of hashes, so the count is exact."""
    if len(words) < 4:
        return 0
    word_ids = np.fromiter(map({}.setdefault, words, count()), np.int64, len(words))
    _, bigram_ids = np.unique(
        word_ids[:-2] * len(words) + word_ids[1:-1], return_inverse=True
    )
    _, trigram_ids, counts = np.unique(
        bigram_ids * len(words) + word_ids[2:], return_inverse=True, return_counts=True
    )
    return int(np.count_nonzero(np.convolve(counts[trigram_ids] > 1, [True] * 3)))


def _iter_ngram_buckets(
    words: Sequence[bytes], characters: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield an array of hash buckets for each n-gram kind and order, skipping orders longer than the text."""
    for kind, (units, orders) in enumerate(
        [(hash_words(words), _WORD_NGRAM_ORDERS), (characters, _CHAR_NGRAM_ORDERS)]
    ):
        yield from (
            ngram_buckets(units, order, kind, _HASH_BITS)
            for order in orders
            if len(units) >= order
        )


def _extract_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a sparse vector of hash buckets and their summed n-gram frequencies, normalised per kind and order."""
    ngram_groups = list(
        _iter_ngram_buckets(text.split(), code_points(text.decode(errors="replace")))
    )
    sizes = np.array([len(ngrams) for ngrams in ngram_groups], int)
    buckets, inverse = np.unique(
        np.concatenate([np.empty(0, int), *ngram_groups], dtype=np.int32),
        return_inverse=True,
    )
    return buckets, np.bincount(inverse, np.repeat(1 / sizes, sizes)).astype(np.float32)


def _split_train_calibration(
    examples: Sequence[Example],
) -> tuple[list[Example], list[Example]]:
    """Split into training and calibration sets. If either class is too small to split, use all examples for both."""
    train_set = []
    calibration_set = []
    class_counts = [0, 0]
    for example in examples:
        class_counts[example.label] += 1
        (
            train_set
            if class_counts[example.label] % _CALIBRATION_STRIDE
            else calibration_set
        ).append(example)
    return (
        (train_set, calibration_set)
        if min(class_counts) >= _CALIBRATION_STRIDE
        else (list(examples), list(examples))
    )


def _fit_weights(examples: Sequence[Example]) -> np.ndarray:
    """Fit logistic regression weights with AdaGrad. The bias is discarded because calibration fits a better one."""
    weights = np.zeros(1 << _HASH_BITS)
    grad_sq_sum = np.full(1 << _HASH_BITS, 1e-4)
    bias, bias_grad_sq_sum = 0.0, 1.0
    if len({example.label for example in examples}) < 2:
        return weights
    for label, buckets, values in list(examples) * _EPOCHS:
        error = sigmoid(bias + (weights[buckets] * values).sum()) - label
        gradient = error * values
        grad_sq_sum[buckets] += gradient**2
        weights[buckets] -= _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum[buckets])
        bias_grad_sq_sum += error**2
        bias -= _LEARNING_RATE * error / np.sqrt(bias_grad_sq_sum)
    return weights


def fit_platt_scaling(
    margins: np.ndarray, labels: np.ndarray, class_weights: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept mapping margins to log odds. Label smoothing keeps both finite on separable data."""
    class_counts = np.bincount(labels, minlength=2)
    if not class_counts.all():
        return 0.0, float(np.log((class_counts[1] + 1) / (class_counts[0] + 1)))
    smoothing = 1 / (class_counts[labels] + 2)
    pos_weights = class_weights[1] * np.where(labels, 1 - smoothing, smoothing)
    neg_weights = class_weights[0] * np.where(labels, smoothing, 1 - smoothing)
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefs = np.zeros(2)
    # The logistic loss has curvature at most 1/4, so steps using this fixed Hessian bound always reduce the loss.
    inv_hessian_bound = np.linalg.pinv(
        inputs.T * (pos_weights + neg_weights) @ inputs / 4
    )
    for _ in range(2_000):
        coefs -= (
            inv_hessian_bound
            @ inputs.T
            @ (sigmoid(inputs @ coefs) * (pos_weights + neg_weights) - pos_weights)
        )
    return float(coefs[0]), float(coefs[1])
