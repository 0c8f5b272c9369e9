"""Detect and remove benchmark contamination in training text.

Every document streams through a suffix automaton of the normalised benchmark items, in time linear in its length and
without a shuffle. Matches are exact, not hashed.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, flatten, length, sha2, when

from skipscan.functions.columns import make_unique_column_name
from skipscan.llm.rows import pack_row, text_bytes
from skipscan.llm.suffix_automaton import Pattern, SuffixAutomaton
from skipscan.llm.workers import with_computed_columns
from skipscan.operators.prefilter import sparse_join
from skipscan.sources.scratch import materialize

FINDINGS_SCHEMA = "n_words long, n_hit long, item_ids array<string>, hit_spans array<array<long>>, remainder binary"

# A word is a run of ASCII letters, digits and non-ASCII bytes.
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD.match(bytes([byte])) else ord(" ") for byte in range(256)
).lower()
# Replaces a removed span. It counts as a word, so the text on either side cannot combine into a new match.
_OMISSION_MARKER = "\N{HORIZONTAL ELLIPSIS}".encode()


def normalize_words(text: bytes) -> list[bytes]:
    """Split text into words, lowercasing ASCII letters."""
    return text.translate(_NORMALIZATION_TABLE).split()


@dataclass(frozen=True)
class Benchmark:
    """Test ``items`` (``item_id``, ``text``) that must be excluded from training data.

    A matching passage is a hit if it has at least ``min_words`` words or covers at least ``min_coverage`` of its item.
    Items with null text or no words match nothing. Duplicate items are allowed. Items with a null id produce hits but
    are omitted from ``item_ids``.

    Each automaton is limited to roughly ``words_in_memory`` item words, at about 400 bytes each. Larger benchmarks are
    processed in blocks with identical results, at the cost of one document scan per block and one join.
    """

    items: DataFrame
    min_words: int = 10
    min_coverage: float = 1.0
    words_in_memory: int = 500_000

    def __post_init__(self) -> None:
        if (
            min(self.min_words, self.words_in_memory) < 1
            or not 0 < self.min_coverage <= 1
        ):
            raise ValueError(
                "word counts must be at least 1, and min_coverage above 0 and at most 1"
            )

    def find_in(self, docs: DataFrame) -> DataFrame:
        """Add the ``FINDINGS_SCHEMA`` columns to every row, replacing existing columns with the same names.

        ``hit_spans`` are the maximal ``[start, end)`` ranges of matched words, ``n_hit`` is their total length, and
        ``item_ids`` lists the matched items in lexicographic order. ``remainder`` is the text with each span replaced
        by an ellipsis, or null if there are no hits. Null or empty text has no words, and long text is scanned in full.
        Only ``text`` is read, so duplicate rows get identical results. Empty input produces empty output.
        """
        blocks = self._blocks()
        first_block = next(blocks)
        digest = sha2(text_bytes(), 256)
        hit_dfs = [
            materialize(
                _scan_documents(docs.select("text"), block)
                .where("n_hit > 0")
                .select(digest.alias("digest"), "item_ids", "hit_spans")
                .dropDuplicates(["digest"])
            )
            for block in blocks
        ]
        if not hit_dfs:
            return _scan_documents(docs, first_block)
        join_key, ids_column, spans_column = (
            make_unique_column_name(docs, name)
            for name in ("_digest", "_item_ids", "_hit_spans")
        )
        aggregations = (
            flatten(collect_list(name)) for name in ("item_ids", "hit_spans")
        )
        prior_hits_df = materialize(
            reduce(DataFrame.union, hit_dfs)
            .groupBy("digest")
            .agg(*aggregations)
            .toDF(join_key, ids_column, spans_column)
        )
        joined_df = sparse_join(
            docs.withColumn(join_key, digest), prior_hits_df, [join_key], "left"
        )
        return _scan_documents(
            joined_df, first_block, col(ids_column), col(spans_column)
        ).drop(join_key, ids_column, spans_column)

    def remove_from(
        self,
        docs: DataFrame,
        max_hit_share: float = 0.5,
        length_column: str | None = None,
    ) -> DataFrame:
        """Remove all hits from ``text``, and drop documents whose fraction of matched words exceeds ``max_hit_share``.

        If ``length_column`` exists, it is set to the new length of each modified text. Other columns are unchanged, as
        are rows without hits, including those with null or empty text.
        """
        findings_df = self.find_in(pack_row(docs, "text"))
        remainder = col("remainder").cast("string")
        cleaned_row = col("row").withField("text", remainder)
        if length_column in docs.columns:
            cleaned_row = cleaned_row.withField(
                length_column,
                length(remainder).cast(docs.schema[length_column].dataType),
            )
        filtered_df = findings_df.where(col("n_hit") <= max_hit_share * col("n_words"))
        return filtered_df.select(
            when(remainder.isNull(), col("row")).otherwise(cleaned_row).alias("row")
        ).select("row.*")

    def _blocks(self) -> Iterator[list[Pattern]]:
        """Yield at least one block of patterns. Oversized items are split with an overlap of ``window - 1`` words."""
        block, n_words = [], 0
        for item_id, text in self.items.select(
            col("item_id").cast("string"), text_bytes()
        ).toLocalIterator():
            words = normalize_words(bytes(text))
            window = max(
                1, min(self.min_words, math.ceil(self.min_coverage * len(words)))
            )
            for start in range(0, len(words) - window + 1, self.words_in_memory):
                segment = words[start : start + self.words_in_memory + window - 1]
                if block and n_words + len(segment) > self.words_in_memory:
                    yield block
                    block, n_words = [], 0
                block.append(Pattern(item_id, segment, window))
                n_words += len(segment)
        yield block


def _scan_documents(
    docs: DataFrame, patterns: Sequence[Pattern], *prior_hits: Column
) -> DataFrame:
    return with_computed_columns(
        docs,
        FINDINGS_SCHEMA,
        partial(_find_contamination, SuffixAutomaton(patterns)),
        text_bytes(),
        *prior_hits,
    )


def _find_contamination(
    automaton: SuffixAutomaton,
    text: bytes,
    ids: list | None = None,
    spans: list | None = None,
) -> tuple:
    """Return the ``FINDINGS_SCHEMA`` values for one text, merging in the ``ids`` and ``spans`` from other blocks."""
    words, id_sets, spans = (
        normalize_words(text),
        {frozenset(ids or ())},
        [tuple(span) for span in spans or ()],
    )
    for start, end, matched_ids in automaton.windows_in(words):
        spans.append((start, end))
        id_sets.add(matched_ids)
    spans = _merge_spans(spans)
    item_ids = sorted(frozenset().union(*id_sets) - {None})
    n_hit = sum(end - start for start, end in spans)
    return (
        len(words),
        n_hit,
        item_ids,
        spans,
        _remove_spans(text, spans) if spans else None,
    )


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[list[int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _remove_spans(text: bytes, spans: Sequence[Sequence[int]]) -> bytes:
    offsets = [word.span() for word in _WORD.finditer(text)]
    starts = [0, *(offsets[end - 1][1] for _, end in spans)]
    stops = [offsets[start][0] for start, _ in spans]
    return _OMISSION_MARKER.join(
        text[start:stop] for start, stop in zip(starts, [*stops, len(text)])
    )
