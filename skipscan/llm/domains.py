"""Soft domain memberships from a naive Bayes classifier over hashed words, in built-in expressions only."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    col,
    exp,
    explode,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    size,
    transform,
)
from pyspark.sql.types import DoubleType

from skipscan.functions.columns import (
    make_unique_column_name,
    with_columns_evaluated_once,
)
from skipscan.functions.literals import array_literal
from skipscan.llm.rows import text_or_empty
from skipscan.llm.training import sample_texts
from skipscan.sources.scratch import materialize

_N_BUCKETS = 8_192
# The words of a text are far from independent. It counts as this many at most, so that mixed texts stay mixed.
_INDEPENDENT_WORDS = 25


@dataclass(frozen=True)
class DomainModel:
    """For each of the ``domains``, the log probability of each hash bucket of words."""

    domains: Sequence[str]
    log_probabilities: Sequence[Sequence[float]]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        domains: Sequence[str],
        max_rows: int = 1_000,
    ) -> DomainModel:
        """Count the words of up to ``max_rows`` documents per domain, as ``labels`` (``doc_id``, ``domain``) has them.

        Null and unlisted labels are ignored. A domain without a labelled word is left out of the model.
        """
        labels = labels.select("doc_id", col("domain").cast("string").alias("label"))
        sample = sample_texts(
            docs, materialize(labels.where(col("label").isin(*domains))), max_rows
        )
        words = sample.select("label", explode(_word_buckets()).alias("bucket"))
        counts = defaultdict(lambda: [0.5] * _N_BUCKETS)
        for domain, bucket, count in words.groupBy("label", "bucket").count().collect():
            counts[domain][bucket] += count
        totals = {domain: sum(counts[domain]) for domain in domains if domain in counts}
        shares = [
            [math.log(count / total) for count in counts[domain]]
            for domain, total in totals.items()
        ]
        return cls(list(totals), shares)

    def with_memberships(self, docs: DataFrame) -> DataFrame:
        """Add ``n_tokens``, the words of the whole text, and ``memberships``, the posterior of each domain in turn.

        All domains are equally likely beforehand, and so they stay for a null or empty text. Columns of these two
        names are replaced.
        """
        buckets, scores = (
            make_unique_column_name(docs, name) for name in ("_buckets", "_scores")
        )
        n_tokens = size(buckets).cast("long")
        temper = _INDEPENDENT_WORDS / greatest(n_tokens, lit(_INDEPENDENT_WORDS))
        likelihoods = [
            temper * _sum_bucket_values(table, col(buckets))
            for table in self.log_probabilities
        ]
        odds = transform(scores, lambda score: exp(score - array_max(scores)))
        total = aggregate(odds, lit(0.0), lambda so_far, each: so_far + each)

        rows = docs.drop("n_tokens", "memberships")
        rows = with_columns_evaluated_once(rows, {buckets: _word_buckets()})
        rows = with_columns_evaluated_once(
            rows,
            {"n_tokens": n_tokens, scores: array(*likelihoods).cast("array<double>")},
        )
        rows = with_columns_evaluated_once(
            rows.drop(buckets),
            {"memberships": transform(odds, lambda each: each / total)},
        )
        return rows.drop(scores)


def _word_buckets() -> Column:
    """The hash bucket of each run of letters and digits in the text, whatever its case."""
    words = regexp_extract_all(lower(text_or_empty()), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return transform(words, lambda word: F.hash(word).bitwiseAND(_N_BUCKETS - 1))


def _sum_bucket_values(table: Sequence[float], buckets: Column) -> Column:
    values = array_literal([round(value, 3) for value in table], DoubleType())
    return aggregate(buckets, lit(0.0), lambda so_far, bucket: so_far + values[bucket])
