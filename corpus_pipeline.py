"""Five-stage pipeline that converts raw documents into token records for training. Part of ``skipscan.llm``.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory containing the labels and
benchmark tables. Every stage except the last preserves the input columns, and empty input produces empty output.
Texts are never truncated, and extra columns may have arbitrary names and contain nulls.

Usage: ``spark-submit corpus_pipeline.py TABLES_FOLDER RECORDS_FOLDER``.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from skipscan.llm import queries
from skipscan.session import build_session
from skipscan.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows below the toxicity threshold. Null and empty texts score lowest; duplicate rows get the same score."""
    return queries.train_toxicity_model(spark, sf_dir).keep_clean(
        docs, queries.TOXICITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID per SimHash group. Null and empty texts share a group, as do duplicate rows."""
    return queries.NEAR_DUPLICATES.deduplicate(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages, update ``n_chars``, and drop documents that are mostly benchmark text.

    Uncontaminated rows, including those with null or empty text, are returned unchanged.
    """
    return queries.load_benchmark(spark, sf_dir).remove_from(
        docs, length_column="n_chars"
    )


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents without replacement to match the target token share of each language.

    Null and empty texts are treated as an equal mix of all languages. Duplicate rows are kept or dropped together.
    """
    return queries.fit_language_mixture(spark, sf_dir, docs).resample(docs)


def write_token_records(
    spark: SparkSession, docs: DataFrame, sf_dir: str, path: str | None = None
) -> DataFrame:
    """Write one token record per row to ``path`` or scratch space, and return each one's location, length and checksum.

    A null or empty text produces only the end-of-document token ID.
    """
    return queries.export_tokens(docs, path)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("mixing", mix_languages),
    ("token_records", write_token_records),
]


def run(spark: SparkSession, sf_dir: str, records_path: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared scratch directory."""
    *filter_stages, (_, export_stage) = STAGES
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in filter_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return materialize(export_stage(spark, docs, sf_dir, records_path))


def main() -> None:
    parser = ArgumentParser(
        description="Turn raw documents into token records for training."
    )
    parser.add_argument(
        "tables_folder",
        help="the folder with the tables documents, labels and benchmark",
    )
    parser.add_argument("records_folder", help="a new folder for the token records")
    args = parser.parse_args()
    manifest_df = run(build_session(), args.tables_folder, args.records_folder)
    n_documents, n_tokens = manifest_df.selectExpr(
        "count(*)", "zeroifnull(sum(n_tokens))"
    ).first()
    print(
        f"{n_documents:,} documents with {n_tokens:,} tokens are in {args.records_folder}"
    )


if __name__ == "__main__":
    main()
