"""Tests for each corpus pipeline stage on synthetic cases, and for all queries on empty tables."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from skipscan.llm import queries
from skipscan.llm.token_records import TokenRecords
from skipscan.sources.scratch import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, add_insults, make_prose, write_corpus

BENCHMARK_ITEM = "which of these ten words comes last in this very item"
LANGUAGES = ["en"] * 6 + ["de", "fr", "es"]


def test_each_stage_processes_previous_stage_output(spark, tmp_path, tokenizer_dir):
    clean_texts = {n: make_prose(n, lang=LANGUAGES[n % 9]) for n in range(450)}
    toxic_texts = {
        n: add_insults(make_prose(n, lang=LANGUAGES[n % 9]), n) for n in range(450, 540)
    }
    long_text = make_prose("long", 20_000)
    injected_texts = {
        600: clean_texts[1],
        601: long_text,
        602: f"{long_text} more",
        603: f"{make_prose(603)} {BENCHMARK_ITEM}?",
        604: BENCHMARK_ITEM,
    }
    texts = (
        clean_texts
        | toxic_texts
        | injected_texts
        | dict(enumerate(EDGE_CASE_TEXTS, 700))
    )
    rows = [
        (n, text, LANGUAGES[n % 9], None, text and len(text) or None)
        for n, text in texts.items()
    ]
    labels = [(n, 1, int(n in toxic_texts)) for n in range(0, 540, 2)]
    data_dir = write_corpus(
        tmp_path,
        documents=rows + rows[:3],
        labels=labels,
        benchmark=[(1, BENCHMARK_ITEM)],
    )

    docs_df = queries.read_table(spark, data_dir, "documents").withColumns(
        {"score": lit("s"), "rate": lit("r")}
    )
    input_dtypes, stage_outputs = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir))
        stage_outputs.append(sorted(docs_df.collect(), key=lambda row: row.doc_id))
    non_toxic_ids, deduplicated_ids, decontaminated_ids, resampled_ids, written_ids = (
        [row.doc_id for row in rows] for rows in stage_outputs
    )

    assert non_toxic_ids == sorted([0, 1, 2, *texts.keys() - toxic_texts.keys()])
    assert deduplicated_ids == sorted(set(non_toxic_ids) - {600, 602, 701, 702})
    assert decontaminated_ids == sorted(set(deduplicated_ids) - {604})
    (redacted_row,) = set(stage_outputs[2]) - set(stage_outputs[1])
    assert (redacted_row.text, redacted_row.n_chars) == (
        f"{make_prose(603)} …?",
        len(make_prose(603)) + 3,
    )
    assert set(stage_outputs[3]) < set(stage_outputs[2]) and len(
        set(resampled_ids)
    ) == len(resampled_ids)
    # German and French are scarcest relative to their targets, so they are kept in full.
    # Spanish has as many tokens but a smaller target share, so it is downsampled.
    assert {LANGUAGES[n % 9] for n in clean_texts.keys() - set(resampled_ids)} == {
        "en",
        "es",
    }
    assert sum(
        LANGUAGES[n % 9] == "es" for n in clean_texts.keys() & set(resampled_ids)
    ) == pytest.approx(50 * 12 / 19, abs=7)
    assert written_ids == resampled_ids


def test_pipeline_handles_empty_tables(spark, tmp_path, tokenizer_dir):
    result_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path), str(tmp_path / "records")
    )
    assert (result_df.columns, result_df.count()) == (
        ["doc_id", "start", "n_tokens", "ids_crc32"],
        0,
    )
    assert TokenRecords(spark, str(tmp_path / "records")).index().isEmpty()


@pytest.mark.parametrize(
    "query",
    [
        queries.mixing_rates,
        queries.page_texts,
        queries.quality_verdicts,
        queries.texts_without_templates,
    ],
    ids=lambda query: query.__name__,
)
def test_standalone_queries_handle_empty_tables(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []
