"""Run user-defined filters saved in a table with ``filter_id``, ``extract_name`` and ``filter_text`` columns.

Saved filters are treated as configuration: they are compiled to native Spark predicates and batched to share scans.
"""

from __future__ import annotations

import json
import logging
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, posexplode, when, zeroifnull
from pyspark.sql.types import StructType

from skipscan.errors import InvalidFilterError
from skipscan.functions.columns import any_of, col, cols, select_fields
from skipscan.functions.filters import (
    Filter,
    validate_filters,
    build_filter_condition,
    parse_filter,
)
from skipscan.functions.free_form import parse_free_form_filters
from skipscan.operators.distinct import is_reachable
from skipscan.sources.files import Location, encode_folder_name, require_absent
from skipscan.sources.jsonl import FOLDER_ID_COLUMN, Dump, write_subfolders
from skipscan.sources.scratch import materialize
from skipscan.sources.small_tables import iter_batches, create_small_df

log = logging.getLogger(__name__)

# Spark stops using whole-stage code generation for a scan at roughly this many aggregates.
CONDITIONS_PER_SCAN = 64
# Longer filter lists are materialized in batches of this many scans to keep the query plan size bounded.
SCANS_PER_JOB = 8
REJECTED_FILE = "_refused.json"


@dataclass(frozen=True)
class ExtractResults:
    """The written extracts and the error message for each rejected extract."""

    dump: Dump
    refused: dict[str, str]


def count_saved_filter_matches(
    filters_df: DataFrame, source_df: DataFrame, key_column: str
) -> DataFrame:
    """Validate each filter against the source and, if valid, count matching rows (``n_rows``) and keys (``n_keys``)."""
    distinct_filters: dict[Filter, int] = {}
    id_pairs = []
    for row in _collect_saved_filters(filters_df):
        try:
            condition_id = distinct_filters.setdefault(
                _parse_saved_filter(row.filter_text, source_df.schema),
                len(distinct_filters),
            )
        except InvalidFilterError:
            condition_id = None
        id_pairs.append((row.filter_id, condition_id))
    conditions = (
        parsed_filter.condition(source_df.schema) for parsed_filter in distinct_filters
    )
    totals_df = _count_matching_groups(source_df, [key_column], conditions).groupBy(
        "_number"
    )
    totals_df = totals_df.agg(
        F.sum("_rows").alias("n_rows"), F.count(col(key_column)).alias("n_keys")
    )
    is_valid = F.col("_number").isNotNull()
    counts = [
        when(is_valid, zeroifnull(name)).alias(name) for name in ("n_rows", "n_keys")
    ]
    mapping_df = create_small_df(
        source_df.sparkSession, id_pairs, "filter_id long, _number int"
    )
    return mapping_df.join(totals_df, "_number", "left").select(
        "filter_id", is_valid.alias("is_valid"), *counts
    )


def run_saved_extracts(
    filters_df: DataFrame,
    source_df: DataFrame,
    columns: Sequence[str],
    output_dir: str,
    free_form: bool = False,
) -> ExtractResults:
    """For each extract, apply all of its filters and dump the columns to a subfolder named after it.

    An extract with an invalid filter is rejected and listed with its error in ``_refused.json``; the others still run.
    With ``free_form``, dates may use any common format or specify only a month or a year.
    """
    root = Location(source_df.sparkSession, output_dir)
    schema = select_fields(source_df.schema, columns)
    require_absent(root)
    filters_by_extract = defaultdict(list)
    rejected = {}
    for row in _collect_saved_filters(filters_df):
        try:
            text = row.filter_text
            parsed_filters = (
                parse_free_form_filters(text, source_df.schema)
                if free_form
                else [_parse_saved_filter(text, source_df.schema)]
            )
            filters_by_extract[row.extract_name] += validate_filters(
                parsed_filters, source_df.schema
            )
        except InvalidFilterError as error:
            rejected.setdefault(row.extract_name, str(error))
    (root / REJECTED_FILE).write_text(json.dumps(rejected, indent=2, sort_keys=True))
    if rejected:
        log.warning(
            "%d extracts are refused; see %s", len(rejected), root / REJECTED_FILE
        )

    valid_extracts = sorted(filters_by_extract.keys() - rejected.keys())
    conditions = (
        build_filter_condition(
            dict.fromkeys(filters_by_extract[name]), source_df.schema
        )
        for name in valid_extracts
    )
    groups_df = _count_matching_groups(
        source_df.where(is_reachable(columns)), columns, conditions
    )
    tuples_df = groups_df.select(
        *cols(columns), F.col("_number").alias(FOLDER_ID_COLUMN)
    )
    write_subfolders(
        tuples_df,
        root,
        {
            folder_id: encode_folder_name(name, root)
            for folder_id, name in enumerate(valid_extracts)
        },
    )
    return ExtractResults(Dump(root, schema).finish(), rejected)


def _collect_saved_filters(filters_df: DataFrame) -> list[Row]:
    selected_df = filters_df.select("filter_id", "extract_name", "filter_text")
    return sorted(selected_df.collect(), key=lambda row: row.filter_id)


def _parse_saved_filter(text: str | None, schema: StructType) -> Filter:
    """Parse a saved filter and validate it against the schema. Only spaces are allowed as padding around tokens."""
    (validated_filter,) = validate_filters([parse_filter(text, padding=" ")], schema)
    return validated_filter


def _count_matching_groups(
    source_df: DataFrame, columns: Sequence[str], conditions: Iterable[Column]
) -> DataFrame:
    """Count matching rows (``_rows``) per tuple of ``columns`` and condition (``_number``), omitting zero counts.

    Rows are aggregated before exploding by condition, so the shuffled row count does not multiply with the conditions.
    """

    def count_batch(offset: int, batch_conditions: Sequence[Column]) -> DataFrame:
        # Avoid count_if: it aliases each condition, and the optimizer infers a filter for every subset of the aliases.
        match_counts = array(
            *(F.count(when(condition, 1)) for condition in batch_conditions)
        )
        counts_df = (
            source_df.where(any_of(batch_conditions))
            .groupBy(cols(columns))
            .agg(match_counts.alias("_rows"))
        )
        counts_df = counts_df.select(
            *cols(columns), posexplode("_rows").alias("_number", "_rows")
        )
        return counts_df.where(F.col("_rows") > 0).withColumn(
            "_number", F.col("_number") + offset
        )

    scans = map(
        count_batch,
        count(step=CONDITIONS_PER_SCAN),
        iter_batches(conditions, CONDITIONS_PER_SCAN),
    )
    jobs = (
        reduce(DataFrame.union, batch) for batch in iter_batches(scans, SCANS_PER_JOB)
    )
    first_job = next(jobs, None) or count_batch(0, [lit(False)])
    return reduce(DataFrame.union, map(materialize, jobs), first_job)
