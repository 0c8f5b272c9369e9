"""Queries that apply the operators, with production settings, to the tables in a corpus directory.

Each query is a function of ``(spark, data_dir)``. Where a result can be expressed in SQL, a constant next to the
function holds the equivalent DuckDB query, and the tests compare the two.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    shiftright,
    size,
    zeroifnull,
)

from skipscan.llm.decontamination import Benchmark
from skipscan.llm.domains import DomainModel
from skipscan.llm.line_templates import LineTemplates
from skipscan.llm.main_text import extract_main_text
from skipscan.llm.mixing import MixTargets, Mixture
from skipscan.llm.quality import QualityModel
from skipscan.llm.simhash import SimHash
from skipscan.llm.token_records import TokenRecords
from skipscan.llm.toxicity import ToxicityModel
from skipscan.sources.scratch import scratch_folder

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    # Review labels (0 or 1) for a subset of the documents.
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

TOXICITY_THRESHOLD = 0.7
NEAR_DUPLICATES = SimHash(shingle_words=3, max_distance=3)
LANGUAGE_MIX = MixTargets(
    {"en": 0.5, "de": 0.19, "fr": 0.19, "es": 0.12}, token_share=0.7, max_rate=1.0
)
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, a file or directory expected to have at least the columns listed in ``SCHEMAS``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fit_language_mixture(
    spark: SparkSession, data_dir: str, docs: DataFrame
) -> Mixture:
    """Fit sampling rates that rebalance ``docs`` to ``LANGUAGE_MIX``.

    The language classifier is trained on documents labelled as high quality.
    """
    corpus = read_table(spark, data_dir, "documents")
    high_quality_ids = (
        read_table(spark, data_dir, "labels").where("quality = 1").select("doc_id")
    )
    labels = corpus.select("doc_id", col("lang").alias("domain")).join(
        high_quality_ids, "doc_id", "left_semi"
    )
    return Mixture.fit(
        docs, DomainModel.fit(corpus, labels, list(LANGUAGE_MIX.weights)), LANGUAGE_MIX
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, language memberships, sampling rate and sampled number of copies."""
    mixture = fit_language_mixture(
        spark, data_dir, read_table(spark, data_dir, "documents")
    )
    memberships = {
        domain: col("memberships")[i] for i, domain in enumerate(mixture.model.domains)
    }
    share_cols = (
        memberships.get(domain, lit(0.0)).alias(f"share_{domain}")
        for domain in LANGUAGE_MIX.weights
    )
    return mixture.rates().select("doc_id", "n_tokens", "rate", "copies", *share_cols)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint, along with the minimum id and size of its near-duplicate group."""
    groups = NEAR_DUPLICATES.groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from each page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def export_tokens(
    docs: DataFrame, path: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token records, read them back, and return each document's offset, token count and checksum.

    ``path`` defaults to a scratch directory and ``tokenizer_dir`` to ``$TOKENIZER_DIR``.
    """
    path = path or scratch_folder(docs.sparkSession, "tokens").path
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    records = TokenRecords.write(docs, path, tokenizer_path, END_OF_DOCUMENT_ID).read()
    n_tokens = shiftright(octet_length("ids").cast("long"), 2)
    return records.select(
        "doc_id", "start", n_tokens.alias("n_tokens"), crc32("ids").alias("ids_crc32")
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`export_tokens` on all documents and return its summary."""
    return export_tokens(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's heuristic metrics, calibrated quality score and ``kept`` flag."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return (
        QualityModel.fit(docs, read_table(spark, data_dir, "labels"))
        .assess(docs)
        .drop("text")
    )


QUALITY_BASE_FIGURES_SQL = r"""
    WITH texts AS (
        SELECT doc_id, text, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
               [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
        FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
    ), windows AS (
        SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
               unnest([words[start : start + 2] FOR start IN range(1, len(words) - 1)]) AS run
        FROM texts
    ), repeats AS (
        SELECT doc_id, count(DISTINCT place + step) AS n_repeats
        FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1), range(3) AS steps(step)
        GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n_repeats, 0) AS n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM texts LEFT JOIN repeats USING (doc_id)
"""


def texts_without_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template appears in five or more documents, and long lines seen in an earlier document."""
    return LineTemplates().drop_from(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def load_benchmark(spark: SparkSession, data_dir: str) -> Benchmark:
    """Load the benchmark. A hit is a match of ten consecutive words of an item, or of an entire shorter item."""
    return Benchmark(
        read_table(spark, data_dir, "benchmark"), min_words=10, min_coverage=1.0
    )


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words overlapping benchmark passages, and a digest of the matched item ids."""
    return (
        load_benchmark(spark, data_dir)
        .find_in(read_table(spark, data_dir, "documents"))
        .select(
            "doc_id",
            "n_words",
            "n_hit",
            size("item_ids").cast("long").alias("n_items"),
            sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
            (col("n_hit") > 0).alias("contaminated"),
        )
    )


BENCHMARK_HITS_SQL = r"""
    WITH texts AS (
        SELECT doc_id, item_id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
        FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
    ), item_windows AS (
        SELECT DISTINCT item_id, least(10, len(words)) AS width,
               unnest([words[start : start + 9] FOR start IN range(1, greatest(2, len(words) - 8))]) AS run
        FROM texts WHERE doc_id IS NULL AND len(words) > 0
    ), document_windows AS (
        SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS place,
               unnest([words[start : start + width - 1] FOR start IN range(1, len(words) - width + 2)]) AS run
        FROM texts, (SELECT DISTINCT width FROM item_windows) WHERE doc_id IS NOT NULL
    ), hits AS (
        SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
        FROM (
            SELECT doc_id, item_id, unnest(range(place, place + width)) AS word
            FROM document_windows JOIN item_windows USING (run)
        ) GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
           sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
    FROM texts LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
"""


def is_held_out() -> Column:
    """Return a predicate for the deterministic third of documents held out from toxicity model training."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a model on the confirmed toxic documents. Non-toxic labels are used only to estimate the class prior."""
    labels = read_table(spark, data_dir, "labels").where(
        ~is_held_out() & col("toxic").isin(0, 1)
    )
    (prior,) = labels.agg(zeroifnull(avg("toxic"))).first()
    docs = read_table(spark, data_dir, "documents").where(~is_held_out())
    return ToxicityModel.fit(docs, labels.where("toxic = 1"), prior)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label, and whether it was held out from training."""
    scored = train_toxicity_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
