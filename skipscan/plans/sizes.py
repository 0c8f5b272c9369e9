"""Compute the exact output size of dump steps without writing a dump."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from skipscan.functions.columns import col, cols, select_columns
from skipscan.operators.chunks import Chunking, with_chunk_id
from skipscan.operators.distinct import dump_columns, is_reachable
from skipscan.operators.joins import prefilter_by_keys
from skipscan.plans.balancing import key_range_aggregates
from skipscan.plans.indexes import Index
from skipscan.sources.scratch import materialize, scratch_scope
from skipscan.sources.small_tables import create_small_df


def index_step_sizes(source: DataFrame, indexes: Iterable[Index]) -> DataFrame:
    """For each index position, count its step's output lines and the cumulative rows dropped due to null keys.

    The source is scanned at most once per index, and a prefix shared by several indexes is counted once. Prefixes
    that reference a column missing from the source are skipped.
    """
    steps: dict[tuple[str, ...], list[tuple[str, int]]] = {}
    for index in indexes:
        for length, position in enumerate(index.positions, 1):
            prefix = tuple(index.columns[:length])
            if set(prefix) <= set(source.columns):
                steps.setdefault(prefix, []).append((index.name, position))

    size_dfs = [
        create_small_df(
            source.sparkSession,
            [],
            "key_name string, seq_in_index int, n_lines long, n_rows_lost long",
        )
    ]
    while steps:
        longest = max(steps, key=len)
        steps_by_length = {
            len(prefix): steps.pop(prefix)
            for prefix in list(steps)
            if prefix == longest[: len(prefix)]
        }
        row_structs = [
            struct(
                lit(name),
                lit(position),
                zeroifnull(f"_lines_{length}"),
                zeroifnull(f"_lost_{length}"),
            )
            for length in steps_by_length
            for name, position in steps_by_length[length]
        ]
        size_dfs.append(
            _compute_prefix_sizes(source, longest, steps_by_length).select(
                inline(array(*row_structs))
            )
        )
    return reduce(DataFrame.union, size_dfs)


def _compute_prefix_sizes(
    source: DataFrame, columns: Sequence[str], lengths: Iterable[int]
) -> DataFrame:
    """Return one row with ``_lines_N`` and ``_lost_N`` for each prefix length N, rolled up from longest to shortest."""
    rollup_df, sum_columns = source.withColumn("_rows", lit(1)), ["_rows"]
    for length in sorted(lengths, reverse=True):
        reachable = is_reachable(columns[:length])
        counts = {
            f"_lines_{length}": reachable.cast("int"),
            f"_lost_{length}": when(~reachable, F.col("_rows")),
        }
        grouped = rollup_df.groupBy(cols(dict.fromkeys(columns[:length])))
        rollup_df = grouped.agg(
            *(F.sum(name).alias(name) for name in sum_columns)
        ).withColumns(counts)
        sum_columns += counts
    return rollup_df.agg(*(F.sum(name).alias(name) for name in sum_columns))


def choose_column_order(source: DataFrame, candidates: Iterable[str]) -> DataFrame:
    """Order columns greedily to minimize the number of distinct tuples at each step, treating null as a value.

    The source is read once, and every step uses the distinct tuples of all candidates. Cardinality never decreases as
    columns are added, so a candidate is recounted only if its previous count is still the minimum. Ties are broken by
    column name.
    """
    counts = dict.fromkeys(sorted(candidates), 0)
    steps = []
    with scratch_scope(source.sparkSession):
        distinct_df = materialize(select_columns(source, counts).distinct())
        up_to_date = set()
        while counts:
            best_column = min(counts, key=counts.get)
            if best_column in up_to_date:
                steps.append((len(steps) + 1, best_column, counts.pop(best_column)))
                up_to_date.clear()
            else:
                candidate_df = select_columns(
                    distinct_df, [*(name for _, name, _ in steps), best_column]
                )
                counts[best_column] = (
                    candidate_df.distinct() if len(counts) > 1 else candidate_df
                ).count()
                up_to_date.add(best_column)
    return create_small_df(
        source.sparkSession, steps, "step_no int, column_name string, n_tuples bigint"
    )


def compute_fanout_histogram(
    source: DataFrame, keys: Sequence[str], new_column: str
) -> DataFrame:
    """Bucket keys by fan-out (output lines per key) in powers of two, reporting each bucket's highest-fan-out key."""
    fanouts = (
        dump_columns(source, [*keys, new_column])
        .groupBy(cols(keys))
        .agg(count("*").alias("_fanout"))
    )
    max_fanout_key = F.min(struct(-F.col("_fanout"), *cols(keys)))
    return fanouts.groupBy(
        expr("shiftleft(1L, length(bin(_fanout)) - 1)").alias("size_class")
    ).agg(
        count("*").alias("n_keys"),
        F.sum("_fanout").alias("n_lines"),
        F.max("_fanout").alias("max_fanout"),
        *(max_fanout_key[name].alias(name) for name in keys),
    )


def preview_chunks(
    keys_df: DataFrame,
    source: DataFrame,
    new_column: str,
    sort_column: str,
    chunking: Chunking,
) -> DataFrame:
    """Compute the key bounds, input row count and output line count that each chunk of an add-column run would have."""
    keys_df = keys_df.where(col(sort_column).isNotNull())
    columns = [*keys_df.columns, new_column]
    tuples = dump_columns(
        prefilter_by_keys(select_columns(source, columns), keys_df), columns
    )
    fanouts = tuples.groupBy(cols(keys_df.columns)).agg(count("*").alias("_fanout"))
    input_counts = keys_df.groupBy(cols(keys_df.columns)).agg(
        count("*").alias("_listed")
    )
    key_stats = input_counts.join(fanouts, keys_df.columns, "left").select(
        col(sort_column).alias("key"),
        F.col("_listed").alias("n_input_rows"),
        (F.col("_listed") * zeroifnull("_fanout")).alias("n_output_lines"),
    )
    sums = [F.sum(name).alias(name) for name in ("n_input_rows", "n_output_lines")]
    chunked_df, _ = with_chunk_id(key_stats.groupBy("key").agg(*sums), "key", chunking)
    return chunked_df.groupBy("chunk_id").agg(*key_range_aggregates("key"), *sums)
