"""Point-in-time classification of web captures against a URL blocklist, using only built-in Spark expressions.

The blocklist is a log of timestamped entries. Each entry is valid until the next one for the same pattern, and an as-of
join finds the validity interval containing a capture's fetch time. Binning turns this into an equi-join: each interval
is assigned to the bins it overlaps in the finest of several time grids whose bins are wider than the interval. A
capture therefore joins to only a few intervals per grid, however often its pattern changed, with no sort by host.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_remove,
    call_function,
    ceil,
    coalesce,
    col,
    concat_ws,
    element_at,
    explode,
    flatten,
    inline,
    lead,
    least,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    replace,
    sequence,
    shiftright,
    size,
    split,
    struct,
    transform,
    trim,
    try_url_decode,
    unix_micros,
)
from pyspark.sql.types import TimestampType

from skipscan.functions.columns import (
    cols,
    make_unique_column_name,
    with_columns_evaluated_once,
)
from skipscan.functions.times import from_micros, to_micros
from skipscan.operators.joins import lookup_join
from skipscan.operators.prefilter import sparse_join
from skipscan.sources.scratch import materialize

# Entry actions, ordered from least to most strict.
ACTIONS = ("allow", "remove", "block")
VERDICT = ("blocked", "matched_pattern", "valid_from", "valid_to")

# Matches an optional scheme and userinfo, the host, an optional port, and the path.
_URL = r"^(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:]*)(?::[^/?#]*)?([^?#]*)"
# Sentinel for open-ended intervals, in microseconds; beyond Spark's supported timestamp range.
_FOREVER = 2**59
# Bin width grows by a factor of 2 ** _GRID_BITS from one grid to the next.
_GRID_BITS = 4


def classify_captures(
    captures: DataFrame, entries: DataFrame, max_age: timedelta | None = None
) -> DataFrame:
    """Add or replace the ``VERDICT`` columns for every capture (``url``, ``fetched_at``).

    See :func:`build_validity_intervals` for the format of ``entries``. A pattern also matches subdomains and subpaths.
    Among the active patterns, the longest host takes precedence, then the longest path. A capture with no match, a
    null or hostless URL, or a null timestamp is not blocked and has nulls in the other three columns. Timestamps
    without a time zone are treated as UTC. Duplicate captures are preserved, URLs may have any length, and empty
    input produces empty output.
    """
    intervals = materialize(_bin_intervals(build_validity_intervals(entries, max_age)))
    grids = materialize(intervals.select("pattern", "grid").distinct())
    labels, segments = _split_url(col("pattern"))
    max_labels, max_segments = grids.agg(
        F.max(size(labels)), F.max(size(segments))
    ).first()

    join_key = make_unique_column_name(captures, "_capture")
    keyed = captures.withColumn(
        join_key, struct("url", _column_to_micros(captures, "fetched_at").alias("at"))
    )
    fetched_at = col(f"{join_key}.at")
    url_parts = dict(zip(("labels", "segments"), _split_url(col(f"{join_key}.url"))))
    parsed = with_columns_evaluated_once(
        keyed.select(join_key).where(fetched_at.isNotNull()), url_parts
    ).where(size("labels") > 0)
    # Materialize the inputs of both joins: a join to a large list scans its input twice, first to detect hot keys.
    candidates = materialize(
        parsed.select(join_key, inline(_covering(max_labels or 1, max_segments or 0)))
    )
    pattern_matches = materialize(lookup_join(candidates, grids, ["pattern"]))
    bin_matches = lookup_join(
        pattern_matches.withColumn("cell", _time_bin(fetched_at)),
        intervals,
        ["pattern", "grid", "cell"],
    )
    active_matches = bin_matches.where(
        (col("valid_from") <= fetched_at) & (fetched_at < col("valid_to"))
    )
    longest_match = F.max(
        struct("n_labels", "n_segments", "pattern", "action", "valid_from", "valid_to")
    )
    verdicts = (
        active_matches.groupBy(join_key)
        .agg(longest_match.alias("entry"))
        .select(
            join_key,
            (col("entry.action") == "block").alias("blocked"),
            col("entry.pattern").alias("matched_pattern"),
            from_micros(col("entry.valid_from")).alias("valid_from"),
            from_micros(nullif("entry.valid_to", lit(_FOREVER))).alias("valid_to"),
        )
    )
    classified = sparse_join(
        keyed.drop(*VERDICT), materialize(verdicts), [join_key], "left"
    )
    return classified.select(*cols(captures.drop(*VERDICT).columns), *VERDICT).fillna(
        {"blocked": False}
    )


def build_validity_intervals(
    entries: DataFrame, max_age: timedelta | None = None
) -> DataFrame:
    """Convert entries (``pattern``, ``action``, ``listed_at``) to ``[valid_from, valid_to)`` microsecond intervals.

    A pattern is a host with an optional path. It is normalised like a URL: the scheme, userinfo, port and query are
    dropped, the host is lowercased and the path is percent-decoded. An entry is valid until the next one for its
    pattern, up to ``max_age``; ``remove`` only closes the previous interval. Timestamp ties resolve to the strictest
    action. Entries with a null field, no host or an unknown action are ignored.
    """
    strictness = array_position(array(*map(lit, ACTIONS)), lower(trim("action")))
    pattern = _build_url_pattern(*_split_url(col("pattern")))
    events = (
        entries.select(
            pattern.alias("pattern"),
            _column_to_micros(entries, "listed_at").alias("at"),
            strictness.alias("rank"),
        )
        .where(
            col("pattern").rlike("^[^/]") & col("at").isNotNull() & (col("rank") > 0)
        )
        .groupBy("pattern", "at")
        .agg(F.max("rank").cast("int").alias("rank"))
        .withColumn("period", shiftright("at", 32))
    )
    # Use two windows to limit skew: one over a pattern's events per period (about an hour), one over a row per period.
    period_window = Window.partitionBy("pattern", "period").orderBy("at")
    pattern_window = Window.partitionBy("pattern").orderBy("at")
    last_event = F.max(struct("at", "rank"))
    periods = events.groupBy("pattern", "period").agg(
        F.min("at").alias("at"), last_event.alias("last")
    )
    within_period = events.select(
        "pattern", "at", "rank", lead("at").over(period_window).alias("next")
    ).dropna()
    across_periods = periods.select(
        "pattern",
        "last.at",
        "last.rank",
        lead("at", default=_FOREVER).over(pattern_window).alias("next"),
    )
    expires_at = (
        lit(_FOREVER)
        if max_age is None
        else col("at") + max_age // timedelta(microseconds=1)
    )
    intervals = within_period.union(across_periods).select(
        "pattern",
        element_at(array(*map(lit, ACTIONS)), col("rank")).alias("action"),
        col("at").alias("valid_from"),
        least("next", expires_at).alias("valid_to"),
    )
    return intervals.where("action != 'remove' AND valid_from < valid_to")


def _bin_intervals(intervals: DataFrame) -> DataFrame:
    """Explode each interval into the one or two bins (``cell``) it overlaps in its ``grid``, of bin width 2 ** grid."""
    length_bits = length(F.bin(col("valid_to") - col("valid_from")))
    with_grid = intervals.withColumn(
        "grid", (ceil(length_bits / _GRID_BITS) * _GRID_BITS).cast("int")
    )
    return with_grid.withColumn(
        "cell",
        explode(sequence(_time_bin(col("valid_from")), _time_bin(col("valid_to") - 1))),
    )


def _time_bin(micros: Column) -> Column:
    return call_function("shiftright", micros, col("grid"))


def _column_to_micros(rows: DataFrame, name: str) -> Column:
    if isinstance(rows.select(name).schema[0].dataType, TimestampType):
        return unix_micros(name)
    return to_micros(col(name).try_cast("timestamp_ntz"))


def _split_url(url: Column) -> tuple[Column, Column]:
    """Split a URL into lowercase host labels and percent-decoded path segments, dropping empty ones."""
    host, path = (regexp_extract(trim(url), _URL, group) for group in (1, 2))
    decoded_path = coalesce(try_url_decode(replace(path, lit("+"), lit("%2B"))), path)
    return array_remove(split(lower(host), r"\."), ""), array_remove(
        split(decoded_path, "/"), ""
    )


def _build_url_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def _covering(max_labels: int, max_segments: int) -> Column:
    """Generate all patterns that match a row's ``labels`` and ``segments``, up to the blocklist's maximum depth."""

    def build_candidate(n_labels: Column, n_segments: Column) -> Column:
        pattern = _build_url_pattern(
            F.slice("labels", -n_labels, n_labels), F.slice("segments", 1, n_segments)
        )
        return struct(
            n_labels.alias("n_labels"),
            n_segments.alias("n_segments"),
            pattern.alias("pattern"),
        )

    host_depths = sequence(lit(1), least(size("labels"), lit(max_labels)))
    path_depths = sequence(lit(0), least(size("segments"), lit(max_segments)))
    return flatten(
        transform(
            host_depths,
            lambda n_labels: transform(
                path_depths, lambda n_segments: build_candidate(n_labels, n_segments)
            ),
        )
    )
