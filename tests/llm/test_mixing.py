"""Tests for domain memberships on held-out texts, and for mixing rates against projected gradient descent in NumPy."""

import numpy as np
import pytest

from skipscan.llm import queries
from skipscan.llm.domains import DomainModel
from skipscan.llm.mixing import MixTargets, Mixture
from tests.llm.corpus import COLLIDING_VALUES, EDGE_CASE_TEXTS, make_prose
from tests.support import to_multiset, get_query_plan, run_sql

LANGUAGES = ["en", "de", "fr"]


@pytest.fixture(scope="module")
def model(table, documents):
    docs_df = documents(
        [make_prose(seed, lang=LANGUAGES[seed % 3]) for seed in range(60)]
    )
    labels = [(seed, LANGUAGES[seed % 3]) for seed in range(60)] + [
        (0, None),
        (None, "en"),
        (1, "unlisted"),
    ]
    return DomainModel.fit(
        docs_df, table(labels, "doc_id long, domain string"), [*LANGUAGES, "absent"]
    )


def test_rates_match_projected_gradient_descent_and_meet_targets(model, documents):
    texts = [
        make_prose(seed, 1 + seed % 4, lang)
        for lang, count in zip(LANGUAGES, (150, 40, 20))
        for seed in range(count)
    ]
    bilingual_texts = [
        f"{make_prose(seed, 2)} {make_prose(seed, 2, 'fr')}" for seed in range(20)
    ]
    targets = MixTargets(
        {"en": 1, "de": 1, "fr": 2, "absent": 5}, token_share=0.8, max_rate=4
    )
    mixture = Mixture.fit(
        documents([*texts, *bilingual_texts, *EDGE_CASE_TEXTS]), model, targets
    )
    rows = mixture.rates().collect()
    memberships = np.array([row.memberships for row in rows])
    token_counts = np.array([row.n_tokens for row in rows])
    assert model.domains == LANGUAGES
    assert memberships.sum(axis=1) == pytest.approx(1)
    assert (memberships.max(axis=1)[token_counts > 0] < 0.9).any()

    target_tokens = 0.8 * token_counts.sum() * np.array([0.25, 0.25, 0.5])
    rates = np.full(len(rows), 0.8)
    for _ in mixture.steps:
        rates = np.clip(
            rates
            - memberships
            @ (
                (rates * token_counts @ memberships - target_tokens)
                / (token_counts @ memberships)
            ),
            0,
            4,
        )
    assert [row.rate for row in rows] == pytest.approx(rates)
    assert rates * token_counts @ memberships == pytest.approx(target_tokens, rel=1e-3)
    assert all(abs(row.copies - row.rate) < 1 for row in rows)
    assert sum(row.copies for row in rows) == pytest.approx(rates.sum(), rel=0.1)


def test_infeasible_targets_resample_at_clipped_rates(model, documents):
    german_rows = [
        (1, make_prose(1, lang="de")),
        (1, make_prose(1, lang="de")),
        (None, make_prose(2, lang="de")),
    ]
    docs_df = documents([(0, make_prose(0, 50_000)), *german_rows])
    mixture = Mixture.fit(docs_df, model, MixTargets({"de": 1}, max_rate=2))
    assert mixture.expected == pytest.approx({"en": 0, "de": 480, "fr": 0}, abs=1e-3)
    resampled_df = mixture.resample(docs_df)
    assert to_multiset(resampled_df) == to_multiset(
        (*row, *COLLIDING_VALUES) for row in german_rows * 2
    )
    assert not any(
        operator in get_query_plan(resampled_df)
        for operator in ("Exchange", "Python", "Arrow")
    )


def test_rates_default_to_token_share_without_labels_or_tokens(model, table, documents):
    blank_docs_df = documents([None, ""])
    targets = MixTargets({"en": 1}, token_share=0.5)
    untrained_model = DomainModel.fit(
        blank_docs_df, table([], "doc_id long, domain string"), ["en"]
    )
    for docs_df, domain_model in (
        (blank_docs_df, model),
        (documents(["a", "b c"]), untrained_model),
    ):
        assert to_multiset(
            Mixture.fit(docs_df, domain_model, targets).rates().select("rate")
        ) == to_multiset([(0.5,), (0.5,)])


@pytest.mark.parametrize(
    "settings", [{"weights": {}}, {"weights": {"a": 2, "b": -1}}, {"max_rate": 0}]
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        MixTargets(**{"weights": {"a": 1}, **settings})


def test_sample_corpus_meets_target_shares_by_ground_truth_language(spark, data_root):
    languages = dict(
        run_sql(data_root / "sf0.01", "SELECT doc_id, lang FROM documents")
    )
    rows = queries.mixing_rates(spark, str(data_root / "sf0.01")).collect()
    assert (
        np.mean([row[f"share_{languages[row.doc_id]}"] > 0.5 for row in rows]) >= 0.95
    )
    budget = queries.LANGUAGE_MIX.token_share * sum(row.n_tokens for row in rows)
    for language, weight in queries.LANGUAGE_MIX.weights.items():
        weighted_tokens = sum(
            row.rate * row.n_tokens for row in rows if languages[row.doc_id] == language
        )
        assert weighted_tokens / budget == pytest.approx(weight, abs=0.02)


@pytest.mark.parametrize(
    ("n_spanish", "budget"), [(18, 18 * 80 / 0.12), (0, 30 * 80 / 0.19)]
)
def test_meets_language_mix_when_a_third_of_tokens_are_duplicates(
    table, documents, caplog, n_spanish, budget
):
    weights = queries.LANGUAGE_MIX.weights
    labels = list(enumerate([*weights] * 20))
    train_df = documents([make_prose(seed, lang=lang) for seed, lang in labels])
    model = DomainModel.fit(
        train_df, table(labels, "doc_id long, domain string"), list(weights)
    )
    languages = ["en"] * (140 - n_spanish) + ["de", "fr"] * 30 + ["es"] * n_spanish
    texts = [make_prose(seed, lang=lang) for seed, lang in enumerate(languages)] + [
        make_prose("copied")
    ] * 100
    languages += ["en"] * 100
    rows = Mixture.fit(documents(texts), model, queries.LANGUAGE_MIX).rates().collect()
    for language in set(languages):
        weighted_tokens = sum(
            row.rate * row.n_tokens for row in rows if languages[row.doc_id] == language
        )
        assert weighted_tokens == pytest.approx(budget * weights[language], rel=1e-3)
    assert max(row.copies for row in rows) == 1
    assert "scarcest domain" in caplog.text
    assert ("were to get" in caplog.text) == (n_spanish == 0)
