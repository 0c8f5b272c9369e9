"""Validate and route a queue of dump requests against the index metadata of multiple databases.

A request has a unique ``request_id`` and the arguments of one run: ``table_name``, ``held_columns``, ``new_column``,
``sort_column``, ``force_index``, ``filters`` and ``output_dir``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_position,
    btrim,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    left,
    length,
    lit,
    posexplode,
    position,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
    zeroifnull,
)

from skipscan.functions.columns import full_match, with_columns_evaluated_once
from skipscan.functions.filters import NUMBER, OPERATORS, PADDING
from skipscan.functions.times import DATE_OR_DATETIME_PATTERN, parse_timestamp
from skipscan.operators.joins import lookup_join
from skipscan.plans.indexes import get_allowed_steps, get_usable_index_prefixes
from skipscan.sources.scratch import materialize

_STEP_JOIN_KEYS = ["table_name", "held", "new_column"]


def parse_request_filters(requests: DataFrame) -> DataFrame:
    """Parse each filter into ``subject``, ``op`` and a typed literal. If it is invalid, ``status`` gives the reason."""
    text = col("text")
    op = col("op")
    raw_literal = col("spelled")
    filters = requests.select(
        "request_id", "held_columns", posexplode("filters").alias("position", "text")
    )
    filters = with_columns_evaluated_once(
        filters,
        {
            "op": coalesce(
                *(when(text.contains(symbol), symbol) for symbol in OPERATORS)
            )
        },
    )
    op_position = position(op, text)
    operands = {
        "subject": left(text, op_position - 1),
        "spelled": substr(text, op_position + length(op)),
    }
    typed_values = {
        "number_value": when(
            full_match(raw_literal, NUMBER), raw_literal.try_cast("double")
        ),
        "time_value": parse_timestamp(raw_literal, DATE_OR_DATETIME_PATTERN),
    }
    status = (
        when(op.isNull(), "no_operator")
        .when(raw_literal.contains(op), "repeated_operator")
        .when(col("number_value").isNull() & col("time_value").isNull(), "bad_literal")
        .when(array_contains("held_columns", col("subject")), "ok")
        .otherwise("unknown_column")
    )
    fields = [
        when(col("status") == "ok", col(name)).alias(name)
        for name in ("subject", "op", *typed_values)
    ]
    return (
        filters.withColumns(
            {name: btrim(operand, lit(PADDING)) for name, operand in operands.items()}
        )
        .withColumns(typed_values)
        .withColumn("status", status)
        .select(
            "request_id", (col("position") + 1).alias("filter_no"), "status", *fields
        )
    )


def next_columns(requests: DataFrame, index_metadata: DataFrame) -> DataFrame:
    """Return the columns each request may add, with the number of supporting indexes and the first one by name."""
    allowed_steps = _aggregate_allowed_steps(
        index_metadata, F.min("key_name").alias("first_index")
    )
    matched_df = lookup_join(
        _get_requested_steps(requests).drop("new_column"),
        allowed_steps,
        ["table_name", "held"],
    )
    return matched_df.select(
        "request_id", col("new_column").alias("next_column"), "n_indexes", "first_index"
    )


def validate(requests: DataFrame, index_metadata: DataFrame) -> DataFrame:
    """Check that each request meets the index prefix rule, has a sort column and is first to use its ``output_dir``."""
    joined_df = lookup_join(
        _get_requested_steps(requests, "sort_column", "force_index"),
        _aggregate_allowed_steps(index_metadata),
        _STEP_JOIN_KEYS,
        "left",
    )
    # Join back on request_id rather than output_dir to avoid skew when many requests share a directory.
    first_requests = requests.groupBy("output_dir").agg(
        F.min("request_id").alias("request_id")
    )
    first_requests = first_requests.select("request_id", lit(True).alias("is_first"))

    held_columns = col("held")
    sort_column = col("sort_column")
    default_sort = when(
        sort_column.isNull() & (size(held_columns) == 1), get(held_columns, 0)
    )
    checks_df = joined_df.join(first_requests, "request_id", "left").select(
        "request_id",
        zeroifnull("n_indexes").alias("n_fitting"),
        (
            _adds_new_column() & (col("n_indexes").isNotNull() | _skips_index_check())
        ).alias("index_ok"),
        when(array_contains(held_columns, sort_column), sort_column)
        .otherwise(default_sort)
        .alias("sort_on"),
        col("is_first").isNotNull().alias("folder_free"),
        "held",
    )
    can_sort = (size(held_columns) == 0) | col("sort_on").isNotNull()
    return checks_df.withColumn(
        "accepted", col("index_ok") & col("folder_free") & can_sort
    ).drop("held")


def missing_indexes(requests: DataFrame, index_metadata: DataFrame) -> DataFrame:
    """Suggest an index for each requested step that lacks one, for tables present in the index metadata.

    ``n_refused`` counts the requests rejected by the index prefix rule. ``n_unindexed`` counts those that disable the
    rule and therefore cause a full table scan.
    """
    requested_steps = _get_requested_steps(requests, "force_index").where(
        _adds_new_column()
    )
    request_counts = requested_steps.groupBy(_STEP_JOIN_KEYS).agg(
        count_if(~_skips_index_check()).alias("n_refused"),
        count_if(_skips_index_check()).alias("n_unindexed"),
        F.min("request_id").alias("first_request_id"),
    )
    unsupported_df = materialize(
        request_counts.join(
            get_allowed_steps(index_metadata).select(_STEP_JOIN_KEYS).distinct(),
            _STEP_JOIN_KEYS,
            "left_anti",
        )
    )
    missing_df = lookup_join(
        unsupported_df,
        index_metadata.select("table_name").distinct(),
        ["table_name"],
        "left_semi",
    )
    column_list = array_join(array_append("held", col("new_column")), ",").alias(
        "column_list"
    )
    return missing_df.select(
        "table_name", column_list, "n_refused", "n_unindexed", "first_request_id"
    )


def find_shortest_routes(requests: DataFrame, index_metadata: DataFrame) -> DataFrame:
    """Return the shortest index prefix that covers each request's columns, or nulls if there is none.

    Column sets are deduplicated per table, and each is joined only to the indexes containing its most selective column.
    """
    columns = _sorted_distinct_names(
        array_append(coalesce("held_columns", array()), col("new_column"))
    )
    column_sets = requests.select("request_id", "table_name", columns.alias("wanted"))
    n_steps = array_max(
        transform("wanted", lambda name: array_position("names", name))
    ).cast("int")
    route = array_join(F.slice("names", 1, col("n_steps")), ",")
    shortest_routes = (
        find_route_candidates(
            column_sets.drop("request_id").distinct(),
            get_usable_index_prefixes(index_metadata),
        )
        .where(size(array_except("wanted", "names")) == 0)
        .withColumn("n_steps", n_steps)
        .groupBy("table_name", "wanted")
        .agg(F.min(struct("n_steps", "key_name", route.alias("route"))).alias("best"))
    )
    n_extra = col("best.n_steps") - size("wanted")
    routed_df = lookup_join(
        column_sets, materialize(shortest_routes), ["table_name", "wanted"], "left"
    )
    return routed_df.select(
        "request_id",
        "best.key_name",
        "best.n_steps",
        "best.route",
        n_extra.alias("n_extra"),
    )


def find_route_candidates(
    column_sets: DataFrame, index_prefixes: DataFrame
) -> DataFrame:
    """Join each ``wanted`` column set to its table's index prefixes on the column found in the fewest prefixes."""
    join_keys = ["table_name", "name"]
    index_columns = materialize(index_prefixes).withColumn(
        "name", explode(array_distinct("names"))
    )
    exploded_df = column_sets.withColumn("name", explode("wanted"))
    counts = lookup_join(
        exploded_df, index_columns.groupBy(join_keys).count(), join_keys, "left"
    ).fillna({"count": 0})
    most_selective = counts.groupBy("table_name", "wanted").agg(
        F.min(struct("count", "name")).alias("rarest")
    )
    return lookup_join(
        materialize(most_selective.select("table_name", "wanted", "rarest.name")),
        index_columns,
        join_keys,
    )


def _get_requested_steps(requests: DataFrame, *extra_columns: str) -> DataFrame:
    return requests.withColumn(
        "held", _sorted_distinct_names(col("held_columns"))
    ).select("request_id", *_STEP_JOIN_KEYS, *extra_columns)


def _aggregate_allowed_steps(
    index_metadata: DataFrame, *aggregates: Column
) -> DataFrame:
    """Compute ``n_indexes`` and any extra aggregates per table, set of held columns and allowed next column."""
    n_indexes = count("*").cast("int").alias("n_indexes")
    return materialize(
        get_allowed_steps(index_metadata)
        .groupBy(_STEP_JOIN_KEYS)
        .agg(n_indexes, *aggregates)
    )


def _adds_new_column() -> Column:
    return col("new_column").isNotNull() & ~array_contains("held", col("new_column"))


def _skips_index_check() -> Column:
    return col("force_index").eqNullSafe(False)


def _sorted_distinct_names(names: Column) -> Column:
    """Return the sorted, distinct, non-null names, or an empty array for null input."""
    return sort_array(array_distinct(array_compact(coalesce(names, array()))))
