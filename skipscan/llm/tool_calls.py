"""Convert logged chat events, with tool calls and results in any order, into canonical JSON transcripts.

An event has ``conv_id``, ``turn``, ``role`` and ``text``. A call has the role ``tool_call``, plus ``call_id``,
``tool``, ``arguments`` (JSON text) and ``depends_on`` (ids of calls whose results it uses). A result has the role
``tool`` and the ``call_id`` of its call; it may have been logged many turns late.

Calls and results are matched by hash joins on conversation and call id, and ordered by a layered topological sort of
their turn's dependency graph. No task ever holds more than a bounded part of one conversation.
"""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import suppress
from functools import partial
from graphlib import CycleError, TopologicalSorter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    inline,
    lit,
    make_valid_utf8,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from skipscan.functions.columns import int_div
from skipscan.llm.json_values import (
    canonical_json,
    parse_strict_json,
    require_supported_schema,
    iter_schema_violations,
)
from skipscan.llm.workers import with_computed_columns
from skipscan.operators.joins import lookup_join
from skipscan.operators.ordering import with_rank
from skipscan.sources.scratch import materialize

CALL, RESULT = "tool_call", "tool"

_CONTENT = ["role", "text", "call_id", "tool", "arguments", "depends_on"]
_ID = ["conversation", "call_id"]
_TURN = ["conversation", "call_turn"]

# Turns with more dependencies than this are not collected into a single task. The ordering is the same either way.
_NEEDS_IN_MEMORY = 20_000
# Sentinel layer for calls in or downstream of a cycle. It is greater than any real layer.
_STUCK = 2**60


def format_conversations(
    events: DataFrame, tools: Mapping[str, Mapping], max_messages: int = 1_000
) -> DataFrame:
    """Build one transcript row per conversation.

    The output columns are ``conv_id``, ``part``, ``n_messages``, ``n_calls``, ``problems`` and ``transcript``.

    ``tools`` maps each tool to the JSON Schema of its arguments. A transcript is ``{"messages":[...]}``, ordered by
    turn. Within a turn, plain messages come first, then calls with no dependencies in that turn, their results, the
    calls that depend on those, and so on. Ties are broken by id and then by content. A conversation longer than
    ``max_messages`` is split across multiple rows, with ``part`` numbered from 0.

    Events are deduplicated, and nothing else is dropped. ``problems`` is a sorted list of the part's validation errors:

    - ``missing_id``, ``duplicate_call``, ``duplicate_result``, ``missing_result``, ``orphan_result``;
    - ``unknown_dependency``, ``forward_dependency`` (on a later turn), ``cyclic_dependency`` (in or downstream of a
      cycle; such calls sort last in their turn);
    - ``unknown_tool``, ``malformed_arguments`` (kept as a string), ``invalid_arguments PATH: KEYWORD``;
    - ``missing_role``.

    Null text is treated as empty, null turns sort last, and events with a null ``conv_id`` form one conversation. Texts
    are never truncated, other columns are ignored, and empty input produces an empty result.
    """
    if max_messages < 1:
        raise ValueError("max_messages must be at least 1")
    for schema in tools.values():
        require_supported_schema(schema)
    events = _normalize_events(events)
    is_linkable = coalesce(
        col("role").isin(CALL, RESULT) & col("call_id").isNotNull(), lit(False)
    )
    tool_events = materialize(events.where(is_linkable).distinct())
    linked_events = lookup_join(tool_events, materialize(_links(tool_events)), _ID)
    sortable_events = linked_events.unionByName(
        events.where(~is_linkable), allowMissingColumns=True
    ).withColumn("place", _message_sort_key())

    input_columns = map(col, [*_CONTENT, "called_tool", "link_problems"])
    events_with_parts = _with_parts(
        sortable_events, _find_long_conversations(events, max_messages), max_messages
    )
    messages = with_computed_columns(
        events_with_parts,
        "json string, problems array<string>",
        partial(_format_message, tools),
        *input_columns,
    )
    is_call = col("role").eqNullSafe(CALL).alias("is_call")
    sorted_messages = sort_array(
        collect_set(struct("place", "json", "problems", is_call))
    )
    return (
        messages.groupBy("conversation", "part")
        .agg(sorted_messages.alias("messages"))
        .select(
            "conversation.conv_id",
            "part",
            size("messages").cast("long").alias("n_messages"),
            size(array_remove("messages.is_call", False)).cast("long").alias("n_calls"),
            sort_array(array_distinct(flatten("messages.problems"))).alias("problems"),
            concat(
                lit('{"messages":['), array_join("messages.json", ","), lit("]}")
            ).alias("transcript"),
        )
    )


def _normalize_events(events: DataFrame) -> DataFrame:
    """Select and normalize the event columns. Wrapping ``conv_id`` in a ``conversation`` struct makes joins null-safe."""
    string_columns = (
        make_valid_utf8(col(name).cast("string")).alias(name)
        for name in _CONTENT
        if name != "depends_on"
    )
    dependencies = array_compact(
        coalesce(col("depends_on").cast("array<string>"), array())
    )
    dependencies = sort_array(
        array_distinct(
            transform(dependencies, lambda call_id: make_valid_utf8(call_id))
        )
    ).alias("depends_on")
    typed_events = events.select(
        struct("conv_id").alias("conversation"),
        col("turn").cast("long"),
        *string_columns,
        dependencies,
    )
    return typed_events.fillna({"turn": 2**63 - 1, "text": ""})


def _links(tool_events: DataFrame) -> DataFrame:
    """Return the turn, tool, ``layer`` within the turn and ``link_problems`` for each call id."""
    calls = tool_events.where(col("role") == CALL)
    call_stats = materialize(
        calls.groupBy(_ID).agg(
            count("*").alias("n_calls"),
            F.min("turn").alias("call_turn"),
            F.min("tool").alias("called_tool"),
        )
    )
    result_counts = (
        tool_events.where(col("role") == RESULT)
        .groupBy(_ID)
        .agg(count("*").alias("n_results"))
    )

    call_turns = call_stats.select(*_ID, "call_turn")
    dependencies = lookup_join(
        calls.select(*_ID, explode("depends_on").alias("needed")), call_turns, _ID
    )
    dependency_turns = call_turns.toDF("conversation", "needed", "needed_turn")
    dependencies = materialize(
        lookup_join(dependencies, dependency_turns, ["conversation", "needed"], "left")
    )
    dependency_flags = dependencies.groupBy(_ID).agg(
        bool_or(col("needed_turn").isNull()).alias("needs_unknown"),
        bool_or(col("needed_turn") > col("call_turn")).alias("needs_later"),
    )
    layers = _compute_dependency_layers(
        dependencies.where("needed_turn = call_turn").select(
            *_TURN, "call_id", "needed"
        )
    )

    links = call_stats
    for right_df, how in (
        (result_counts, "full"),
        (dependency_flags, "left"),
        (layers, "left"),
    ):
        links = links.join(right_df.hint("shuffle_hash"), _ID, how)
    problem_conditions = {
        "duplicate_call": col("n_calls") > 1,
        "duplicate_result": col("n_results") > 1,
        "missing_result": col("n_results").isNull(),
        "orphan_result": col("n_calls").isNull(),
        "unknown_dependency": col("needs_unknown"),
        "forward_dependency": col("needs_later"),
        "cyclic_dependency": col("layer") == _STUCK,
    }
    problems = array_compact(
        array(
            *(when(condition, name) for name, condition in problem_conditions.items())
        )
    )
    return links.select(
        *_ID, "call_turn", "called_tool", "layer", problems.alias("link_problems")
    )


def _compute_dependency_layers(needs: DataFrame) -> DataFrame:
    """Compute ``layer`` for each call with a same-turn dependency: its longest dependency chain's length, or ``_STUCK``.

    Each layer holds the calls whose dependencies are all resolved (Kahn, 1962). A single task computes all layers of a
    turn, so long chains need no extra Spark jobs, unless the turn is too large for one task.
    """
    oversized_turns = materialize(
        needs.groupBy(_TURN)
        .count()
        .where(col("count") > _NEEDS_IN_MEMORY)
        .drop("count")
    )
    edges = collect_list(array("call_id", "needed")).alias("edges")
    edges_by_turn = (
        lookup_join(needs, oversized_turns, _TURN, "left_anti")
        .groupBy(_TURN)
        .agg(edges)
    )
    layers_by_turn = with_computed_columns(
        edges_by_turn,
        "layers array<struct<call_id string, layer long>>",
        _compute_turn_layers,
        col("edges"),
    )
    layers = layers_by_turn.select("conversation", inline("layers"))
    if oversized_turns.isEmpty():
        return layers
    return layers.unionByName(
        _compute_layers_distributed(
            lookup_join(needs, oversized_turns, _TURN, "left_semi").drop("call_turn")
        )
    )


def _compute_turn_layers(edges: list[list[str]]) -> tuple[list[tuple[str, int]]]:
    sorter, layers = TopologicalSorter(), {}
    for call_id, dependency_id in edges:
        sorter.add(call_id, dependency_id)
        layers[call_id] = _STUCK
    # After raising CycleError, the sorter still returns every call that is not blocked by a cycle.
    with suppress(CycleError):
        sorter.prepare()
    for layer, ready in enumerate(iter(sorter.get_ready, ())):
        layers.update((call_id, layer) for call_id in ready if layer)
        sorter.done(*ready)
    return (list(layers.items()),)


def _compute_layers_distributed(needs: DataFrame) -> DataFrame:
    """Compute layers like :func:`_compute_dependency_layers` for turns of any size, in one distributed pass per layer."""
    layers = needs.select(*_ID, lit(1).cast("long").alias("layer"))
    prev_n_edges, n_edges, layer = 0, needs.count(), 1
    while n_edges not in (0, prev_n_edges):
        blocked_calls = needs.select(_ID).distinct().toDF("conversation", "needed")
        needs = materialize(
            lookup_join(needs, blocked_calls, ["conversation", "needed"], "left_semi")
        )
        prev_n_edges = n_edges
        n_edges = needs.count()
        layer = layer + 1
        layers = layers.union(
            needs.select(*_ID, lit(_STUCK if n_edges == prev_n_edges else layer))
        )
    return layers.groupBy(_ID).agg(F.max("layer").alias("layer"))


def _message_sort_key() -> Column:
    """Build the sort key for messages within a conversation. A result sorts under the turn of its call."""
    layer = zeroifnull("layer")
    stage = (
        when(col("role") == CALL, 2 * layer + 1)
        .when(col("role") == RESULT, 2 * layer + 2)
        .otherwise(0)
    )
    content_hash = xxhash64(
        *(expr for name in _CONTENT for expr in (col(name), col(name).isNull())), "turn"
    )
    turn = coalesce("call_turn", "turn")
    return struct(
        turn.alias("turn"),
        stage.alias("stage"),
        "call_id",
        content_hash.alias("content"),
    )


def _find_long_conversations(events: DataFrame, max_messages: int) -> DataFrame:
    return materialize(
        events.groupBy("conversation")
        .count()
        .where(col("count") > max_messages)
        .drop("count")
    )


def _with_parts(
    events: DataFrame, long_conversations: DataFrame, max_messages: int
) -> DataFrame:
    """Add the ``part`` column. Long conversations are ranked using range partitioning, which splits them across tasks."""
    if long_conversations.isEmpty():
        return events.withColumn("part", lit(0).cast("long"))
    events_to_split = lookup_join(
        events, long_conversations, ["conversation"], "left_semi"
    ).distinct()
    ranked, _ = with_rank(
        events_to_split.withColumn("order", struct("conversation", "place")),
        "order",
        "rank",
    )
    min_ranks = ranked.groupBy("conversation").agg(F.min("rank").alias("first"))
    part = int_div(col("rank") - col("first"), max_messages)
    split_events = (
        lookup_join(ranked, min_ranks, ["conversation"])
        .withColumn("part", part)
        .drop("order", "rank", "first")
    )
    return (
        lookup_join(events, long_conversations, ["conversation"], "left_anti")
        .withColumn("part", lit(0))
        .unionByName(split_events)
    )


def _format_message(
    tools: Mapping[str, Mapping],
    role: str | None,
    text: str,
    call_id: str | None,
    tool: str | None,
    arguments: str | None,
    depends_on: list[str],
    called_tool: str | None,
    link_problems: list[str] | None,
) -> tuple[str, list[str]]:
    """Serialize an event as canonical JSON and return it with its validation errors."""
    message = {"role": role, "content": text}
    problems = list(link_problems or ())
    if role is None:
        problems.append("missing_role")
    if role in (CALL, RESULT):
        message |= {"id": call_id, "name": tool if role == CALL else called_tool}
        problems += ["missing_id"] if call_id is None else []
    if role == CALL:
        problems += [] if tool in tools else ["unknown_tool"]
        try:
            arguments = parse_strict_json(arguments or "{}")
        except ValueError:
            problems.append("malformed_arguments")
        else:
            problems += [
                f"invalid_arguments {violation}"
                for violation in iter_schema_violations(
                    arguments, tools.get(tool, True)
                )
            ]
        message |= {"arguments": arguments, "depends_on": depends_on}
    return canonical_json(message), problems
