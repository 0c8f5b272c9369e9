"""Fit sampling rates that rebalance a corpus to target domain weights, given soft domain memberships.

Document ``d`` has ``n[d]`` tokens and membership ``p[d, k]`` in domain ``k``. At rates ``r``, the expected token count
of domain ``k`` is ``E[k] = sum(r[d] * n[d] * p[d, k])``. The rates minimise ``sum((E[k] - target[k]) ** 2 / supply[k])``
subject to ``0 <= r[d] <= max_rate``, where ``supply`` is the value of ``E`` when every rate is 1.

The solver is projected gradient descent. Measured per token, the gradient's Lipschitz constant is exactly 1, so the
step size needs no tuning, and hard (0 or 1) memberships converge in a single step. Each step is one aggregation that
returns one value per domain. Only built-in expressions are used, and document text is never shuffled.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    col,
    collect_set,
    explode,
    floor,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    xxhash64,
    zeroifnull,
    zip_with,
)
from pyspark.sql.types import ArrayType, DoubleType

from skipscan.functions.columns import with_columns_evaluated_once
from skipscan.functions.literals import array_literal
from skipscan.llm.domains import DomainModel
from skipscan.llm.rows import document_key, pack_row
from skipscan.sources.scratch import materialize

log = logging.getLogger(__name__)

# Checkpoint interval in steps. Between checkpoints, rates are recomputed by replaying the steps.
_STEPS_PER_TABLE = 16
# Log a warning if a domain misses its target by more than this fraction of the token budget.
_TARGET_TOLERANCE = 0.005


@dataclass(frozen=True)
class MixTargets:
    """Target domain mix: a budget of ``token_share`` times the corpus token count, split according to ``weights``.

    To preserve the proportions, the budget is capped so that the scarcest domain can fill its share at ``max_rate``.
    With a ``max_rate`` of 1, no document is oversampled. Gradient descent stops when no domain's expected token count
    changes by more than ``tolerance`` times the budget, or after ``max_steps``.
    """

    weights: Mapping[str, float]
    token_share: float = 1.0
    max_rate: float = 4.0
    tolerance: float = 1e-4
    max_steps: int = 200

    def __post_init__(self) -> None:
        if (
            min(self.weights.values(), default=0) < 0
            or min(sum(self.weights.values()), self.max_rate) <= 0
        ):
            raise ValueError(
                "weights must not be negative; their sum and max_rate must be positive"
            )
        if self.token_share <= 0:
            raise ValueError("token_share must be positive")


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, stored as gradient ``steps``, with ``target`` and ``expected`` token counts per domain."""

    model: DomainModel
    targets: MixTargets
    members: DataFrame
    steps: Sequence[Sequence[float]]
    target: Mapping[str, float]
    expected: Mapping[str, float]

    @classmethod
    def fit(cls, docs: DataFrame, model: DomainModel, targets: MixTargets) -> Mixture:
        """Fit rates to all rows of ``docs``; a repeated row counts as often as it is there.

        Weights are shared out among the domains that the model knows; if it knows none with a weight, all rates equal
        the token share. Targets that no rates can meet are approached as closely as possible. Null and empty texts
        have no tokens, so they move no total; they get the rate of a text that belongs to all domains alike. A text of
        any length counts in full, columns other than ``doc_id`` and ``text`` are not read, and no rows give no rates.

        A domain that is no text's main one does not lower the budget, or its absence would empty the mix. A lowered
        budget and a missed target are both logged as warnings.
        """
        keyed = docs.select(document_key().alias("doc"), "text")
        memberships = materialize(model.with_memberships(keyed).drop("text"))
        n_domains = len(model.domains)
        supply = _compute_expected_tokens(
            memberships.withColumn("rate", lit(1.0)), n_domains
        )
        weights = [targets.weights.get(domain, 0) for domain in model.domains]
        weights = weights if sum(weights) else supply
        budget = _compute_token_budget(
            targets, weights, supply, _find_dominant_domains(memberships)
        )
        target = [budget * weight / (sum(weights) or 1) for weight in weights]

        checkpoint = memberships.withColumn("rate", lit(_get_initial_rate(targets)))
        steps = []
        checkpoint_step = 0
        expected = [_get_initial_rate(targets) * tokens for tokens in supply]
        while budget and len(steps) < targets.max_steps:
            steps.append(
                [
                    (desired - current) / max(tokens, 1)
                    for desired, current, tokens in zip(target, expected, supply)
                ]
            )
            rates = _with_sampling_rate(
                checkpoint, col("rate"), steps[checkpoint_step:], targets.max_rate
            )
            previous, expected = expected, _compute_expected_tokens(rates, n_domains)
            if (
                max(abs(new - old) for new, old in zip(expected, previous))
                <= targets.tolerance * budget
            ):
                break
            if len(steps) - checkpoint_step == _STEPS_PER_TABLE:
                checkpoint = materialize(rates)
                checkpoint_step = len(steps)
        missed_target = any(
            abs(desired - current) > _TARGET_TOLERANCE * budget
            for desired, current in zip(target, expected)
        )
        log_fn = log.warning if missed_target else log.info
        log_fn(
            "after %d steps, %s expect %s tokens and were to get %s",
            len(steps),
            model.domains,
            expected,
            target,
        )
        return cls(
            model,
            targets,
            memberships,
            steps,
            dict(zip(model.domains, target)),
            dict(zip(model.domains, expected)),
        )

    def rates(self, seed: int = 0) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``memberships``, ``rate`` and the sampled ``copies`` for each fitted row.

        The number of copies is the integer part of the rate, plus one with probability equal to the fractional part.
        Sampling hashes the id, text and seed, so it is deterministic across retries and identical for duplicate rows.
        """
        return self._drawn(self.members, seed).select(
            "doc.doc_id", "n_tokens", "memberships", "rate", "copies"
        )

    def resample(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Emit each row ``copies`` times (see :meth:`rates`), keeping all columns. Also works on unseen rows."""
        with_copies = self._drawn(
            self.model.with_memberships(
                pack_row(docs, document_key().alias("doc"), "text")
            ),
            seed,
        )
        return with_copies.select(
            "row", explode(array_repeat(lit(0), "copies"))
        ).select("row.*")

    def _drawn(self, memberships: DataFrame, seed: int) -> DataFrame:
        rates = _with_sampling_rate(
            memberships,
            lit(_get_initial_rate(self.targets)),
            self.steps,
            self.targets.max_rate,
        )
        uniform = shiftrightunsigned(xxhash64("doc", lit(seed)), 24) / 2.0**40
        return rates.withColumn("copies", floor(col("rate") + uniform).cast("int"))


def _compute_token_budget(
    targets: MixTargets,
    weights: Sequence[float],
    supply: Sequence[float],
    dominant_domains: Sequence[int],
) -> float:
    """Return the largest token budget, up to the token share, for which every dominant domain can fill its quota."""
    requested = targets.token_share * sum(supply)
    limits = (
        targets.max_rate * supply[i] * sum(weights) / weights[i]
        for i in dominant_domains
        if weights[i]
    )
    budget = min([requested, *limits])
    if budget < (1 - targets.tolerance) * requested:
        log.warning(
            "the scarcest domain allows a mix of only %.0f of the %.0f tokens wanted",
            budget,
            requested,
        )
    return budget


def _find_dominant_domains(memberships: DataFrame) -> list[int]:
    """Return the indices of the domains that have the highest membership in at least one document with tokens."""
    domain_index = array_position("memberships", array_max("memberships")) - 1
    return (
        memberships.where(col("n_tokens") > 0).agg(collect_set(domain_index)).first()[0]
    )


def _get_initial_rate(targets: MixTargets) -> float:
    return float(min(targets.token_share, targets.max_rate))


def _with_sampling_rate(
    memberships: DataFrame,
    initial_rate: Column,
    steps: Sequence[Sequence[float]],
    max_rate: float,
) -> DataFrame:
    """Set ``rate`` by replaying ``steps``, weighting each step's per-domain deltas by the document's memberships."""

    def apply_step(rate: Column, step: Column) -> Column:
        deltas = zip_with(
            "memberships", step, lambda membership, delta: membership * delta
        )
        updated_rate = aggregate(deltas, rate, lambda acc, delta: acc + delta)
        return least(greatest(updated_rate, lit(0.0)), lit(float(max_rate)))

    rate = aggregate(
        array_literal(steps, ArrayType(DoubleType())), initial_rate, apply_step
    )
    return (
        with_columns_evaluated_once(memberships, {"next_rate": rate})
        .drop("rate")
        .withColumnRenamed("next_rate", "rate")
    )


def _compute_expected_tokens(rates: DataFrame, n_domains: int) -> list[float]:
    tokens = col("rate") * col("n_tokens")
    totals = (
        zeroifnull(F.sum(tokens * col("memberships")[domain]))
        for domain in range(n_domains)
    )
    return rates.agg(array(*totals).cast("array<double>")).first()[0]
