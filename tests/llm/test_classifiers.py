"""Tests for the toxicity and quality classifiers and their components, including evaluation on held-out rows."""

import numpy as np
import pytest

from skipscan.llm import queries
from skipscan.llm.quality import QualityModel, fit_platt_scaling
from skipscan.llm.toxicity import ToxicityModel, compute_risk_gradients
from skipscan.llm.training import SampleLimits, collect_examples, sigmoid
from tests.llm.corpus import (
    INSULTS,
    EDGE_CASE_TEXTS,
    add_insults,
    make_prose,
    write_corpus,
)
from tests.support import assert_matches_sql, to_multiset, get_query_plan, run_sql


def make_junk_text(seed):
    return make_prose(seed).replace(" ", "## ")


def test_sampling_respects_limits_without_truncating_texts(table, documents):
    docs_df = documents(
        [
            *(f"{n:010}" for n in range(40)),
            "x" * 100,
            (None, "no id"),
            (0, "0000000000"),
        ]
    )
    labels_df = table(
        [(0, 0), (0, 0), (40, 0), (99, 0), (None, 0), *zip(range(40), [1] * 40)],
        "doc_id long, label int",
    )

    def featurize_length(text):
        return [len(text)], [1.0]

    for limits, n_expected in ((SampleLimits(5, 99), 5), (SampleLimits(30, 35), 3)):
        examples = collect_examples(docs_df, labels_df, limits, featurize_length)
        assert to_multiset(
            (example.label, example.buckets[0]) for example in examples
        ) == to_multiset([(0, 10), *[(1, 10)] * n_expected])


@pytest.mark.parametrize("toxic_logit", [0.0, 9.0])
def test_non_negative_risk_gradients_match_finite_differences(toxic_logit):
    def compute_risk(logits):
        negative_class_risk = (
            np.logaddexp(0, logits[3:]).mean()
            - 0.3 * np.logaddexp(0, logits[:3]).mean()
        )
        return 0.3 * np.logaddexp(0, -logits[:3]).mean() + max(0, negative_class_risk)

    logits = np.random.default_rng(1).normal(size=8) + np.repeat(
        [toxic_logit, 0], [3, 5]
    )
    numerical_gradients = [
        (compute_risk(logits + step) - compute_risk(logits - step)) / 2e-6
        for step in np.eye(8) * 1e-6
    ]
    assert compute_risk_gradients(logits[:3], logits[3:], 0.3) == pytest.approx(
        numerical_gradients, abs=1e-7
    )


def test_toxicity_model_learns_from_positive_and_unlabelled_examples(table, documents):
    texts = [
        make_prose(seed) if seed % 5 else add_insults(make_prose(seed), seed)
        for seed in range(600)
    ]
    positives_df = table([None, 9_999, 0, *range(0, 500, 10)], "doc_id long")
    model = ToxicityModel.fit(documents(texts[:500]), positives_df, prior=0.2)
    long_text = make_prose("long", 30_000)
    test_texts = [
        *texts[500:],
        f"{long_text} {add_insults(make_prose('ending', 400), 1)}",
        long_text,
        *EDGE_CASE_TEXTS,
    ]
    scored_df = model.score(documents(test_texts))
    scores = dict(scored_df.select("doc_id", "score").collect())
    assert [doc_id for doc_id in sorted(scores) if scores[doc_id] >= 0.7] == list(
        range(0, 101, 5)
    )
    assert (
        scores[test_texts.index(None)]
        == scores[test_texts.index("")]
        == min(scores.values())
    )
    assert "Exchange" not in get_query_plan(scored_df)


def test_clean_padding_does_not_hide_a_short_toxic_sentence(table, documents):
    texts = [
        make_prose(seed) if seed % 5 else add_insults(make_prose(seed), seed)
        for seed in range(500)
    ]
    model = ToxicityModel.fit(
        documents(texts), table(range(0, 500, 10), "doc_id long"), prior=0.2
    )
    sentence = " ".join(f"{make_prose(insult, 5)} {insult}" for insult in INSULTS)
    padding = make_prose("padding", 3_000)
    for text in (
        sentence,
        f"{sentence} {padding}",
        f"{padding} {sentence} {padding}",
        f"{padding} {sentence}",
    ):
        assert model.probability(text.encode()) >= queries.TOXICITY_THRESHOLD
    assert model.probability(padding.encode()) < queries.TOXICITY_THRESHOLD


@pytest.mark.parametrize(
    ("texts", "confirmed", "prior"),
    [([], [], 0.0), (["a"], [], 0.25), ([None], [7], 1.0)],
)
def test_toxicity_score_falls_back_to_prior_without_positive_examples(
    table, documents, texts, confirmed, prior
):
    model = ToxicityModel.fit(documents(texts), table(confirmed, "doc_id long"), prior)
    assert model.probability(b"anything") == pytest.approx(prior)


def test_feature_selection_uses_all_documents_regardless_of_sample_limits(
    table, documents
):
    texts = [
        make_prose(seed) if seed % 5 else add_insults(make_prose(seed), seed)
        for seed in range(500)
    ]
    positives_df = table(range(0, 100, 5), "doc_id long")
    full_model = ToxicityModel.fit(documents([*texts, None]), positives_df, 0.2)
    with_duplicates_df = documents([*texts, None, "", *[texts[0].upper()] * 2_000])
    sampled_model = ToxicityModel.fit(
        with_duplicates_df, positives_df, 0.2, SampleLimits(rows=20)
    )
    assert sampled_model.buckets.tolist() == full_model.buckets.tolist() != []


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, data_root
):
    labels = dict(run_sql(data_root / "sf0.1", "SELECT doc_id, toxic FROM labels"))
    rows = queries.toxicity_scores(spark, str(data_root / "sf0.1")).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    confusion_matrix = to_multiset(
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    )
    assert confusion_matrix[1, 1] >= 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]


def test_held_out_labels_do_not_leak_into_toxicity_model(spark, tmp_path_factory):
    docs = [
        (n, make_prose(n) if n % 4 else add_insults(make_prose(n), n), None, None, None)
        for n in range(120)
    ]
    held_out_ids = {
        doc_id
        for (doc_id,) in spark.range(120)
        .toDF("doc_id")
        .where(queries.is_held_out())
        .collect()
    }
    models = []
    for flipped_ids in (set(), held_out_ids):
        labels = [
            (n, None, int((n % 4 == 0) != (n in flipped_ids))) for n in range(120)
        ]
        data_dir = write_corpus(
            tmp_path_factory.mktemp("corpus"), documents=docs, labels=labels
        )
        models.append(queries.train_toxicity_model(spark, data_dir))
    assert models[0].weights.tolist() == models[1].weights.tolist() != []


def test_platt_scaling_recovers_true_coefficients_with_downsampled_negatives():
    rng = np.random.default_rng(1)
    margins = rng.normal(size=20_000)
    labels = (rng.random(20_000) < sigmoid(2 * margins - 1)).astype(int)
    is_sampled = (labels == 1) | (np.arange(20_000) % 3 == 0)
    assert fit_platt_scaling(
        margins[is_sampled], labels[is_sampled], np.array([3, 1])
    ) == pytest.approx((2, -1), abs=0.1)


def test_base_metrics_and_verdicts_for_edge_case_and_unlabelled_texts(spark, tmp_path):
    half_repeated = [
        " ".join(["a"] * 25 + [f"w{n}" for n in range(n_unique)])
        for n_unique in (25, 24)
    ]
    labelled_texts = [
        make_junk_text(seed) if seed % 4 == 0 else make_prose(seed)
        for seed in range(120)
    ]
    texts = [
        *labelled_texts,
        make_prose("new"),
        make_junk_text("new"),
        make_prose("long", 3_000, "de")[:-1],
        *half_repeated,
        *EDGE_CASE_TEXTS,
    ]
    labels = [(n, int(n % 4 > 0), None) for n in range(120)] + [
        (120, None, None),
        (121, 7, None),
        (999, 0, 0),
    ]
    docs = [(n, text, None, None, None) for n, text in enumerate(texts)]
    data_dir = write_corpus(tmp_path, documents=docs, labels=labels)
    result_df = queries.quality_verdicts(spark, data_dir)
    assert_matches_sql(
        result_df.drop("kept", "quality_score"),
        data_dir,
        queries.QUALITY_BASE_FIGURES_SQL,
    )
    rows = sorted(result_df.collect())
    assert [row.kept for row in rows[:122]] == [n % 4 > 0 for n in range(120)] + [
        True,
        False,
    ]
    assert not any(row.kept and row.base_failed for row in rows)


def test_quality_accuracy_and_brier_score_on_held_out_documents(spark, data_root):
    docs_df, labels_df = (
        queries.read_table(spark, str(data_root / "sf0.01"), name)
        for name in ("documents", "labels")
    )
    scored_df = QualityModel.fit(
        docs_df, labels_df.where(~queries.is_held_out())
    ).assess(docs_df)
    rows = (
        scored_df.join(labels_df.where(queries.is_held_out()), "doc_id")
        .where("NOT base_failed")
        .collect()
    )
    assert np.mean([row.kept == row.quality for row in rows]) >= 0.98
    assert np.mean([(row.quality_score - row.quality) ** 2 for row in rows]) <= 0.02


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(0, 1)], 2 / 3)])
def test_quality_model_falls_back_to_base_rules_when_a_class_is_missing(
    table, documents, labels, score
):
    long_text = " ".join(map(str, range(200_000)))
    docs_df = documents([make_prose(1), (0, make_prose(1)), (None, long_text), None])
    rows = (
        QualityModel.fit(docs_df, table(labels, "doc_id long, quality int"))
        .assess(docs_df)
        .drop("text")
        .collect()
    )
    assert to_multiset((row.n_words, row.kept) for row in rows) == to_multiset(
        [*[(80, True)] * 2, (200_000, True), (0, False)]
    )
    assert [row.quality_score for row in rows] == pytest.approx([score] * 4)
