"""Remove boilerplate lines that recur across documents with variable fields, such as "Posted by NAME at TIME".

Lines are parsed like log messages, using a fixed-depth tree (Drain; He, Zhu, Zheng and Lyu, 2017): the token count
selects a branch, the leading tokens select a leaf, and sufficiently similar lines in a leaf share a template.
Drain builds templates incrementally in a single process, so its result depends on line order. Here templates are
derived from token counts per leaf and position, which Spark can aggregate in any order and for any leaf size.

Long lines are unlikely to match exactly by chance, so one that appears in just two documents counts as a duplicate.

Only lines in leaves large enough to contain a recurring template are shuffled; long lines are shuffled as hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    col,
    collect_list,
    collect_set,
    count_distinct,
    floor,
    forall,
    get,
    greatest,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from skipscan.functions.columns import (
    cols,
    make_unique_column_name,
    with_columns_evaluated_once,
)
from skipscan.llm.rows import document_key
from skipscan.operators.joins import lookup_join
from skipscan.operators.prefilter import KeyBloomFilter
from skipscan.sources.scratch import materialize, scratch_folder

WILDCARD = "<*>"


@dataclass(frozen=True)
class LineTemplates:
    """Detects recurring line templates and duplicate long lines across documents.

    A template is recurring if it appears in at least ``min_documents`` documents. Rows with the same id and text
    count as one document.

    Tokens containing a digit are masked up front, unless the line has no other tokens. Of the tokens after the first
    ``leading_tokens``, the most frequent ``similarity`` fraction is constant, as is any token more than half as
    frequent in the leaf as the rarest of those. The rest are variable.

    A line with at least ``long_tokens`` tokens is a duplicate if a document with a lower id has a line with the same
    tokens. Null ids sort last, and ties are broken by a hash of the text.
    """

    min_documents: int = 5
    leading_tokens: int = 2
    similarity: float = 0.5
    long_tokens: int = 10

    def __post_init__(self) -> None:
        if (
            self.min_documents < 2
            or self.leading_tokens < 1
            or not 0 <= self.similarity <= 1
        ):
            raise ValueError(
                "min_documents must be at least 2, leading_tokens at least 1, and similarity from 0 to 1"
            )
        if self.long_tokens < 1:
            raise ValueError("long_tokens must be at least 1")

    def recurring(self, docs: DataFrame) -> DataFrame:
        """Return each recurring ``template`` and its ``n_documents``, with variable fields shown as ``WILDCARD``."""
        lines, shapes = self._candidates(docs)
        templates = materialize(self._templates(shapes))
        counts = self._counts(lookup_join(lines, templates, ["shape"]))
        template_tokens = zip_with(
            split("masked", " "),
            "is_constant",
            lambda token, is_constant: when(is_constant, token),
        )
        examples = templates.dropDuplicates(["template"]).join(counts, "template")
        examples = examples.join(shapes.select("shape", "masked"), "shape")
        return examples.select(
            array_join(template_tokens, " ", WILDCARD).alias("template"), "n_documents"
        )

    def drop_from(self, docs: DataFrame) -> DataFrame:
        """Remove templated and duplicate lines from ``text`` and add their count as ``n_dropped_lines``.

        Lines matching a recurring template are removed from all documents. Any other long line is kept only in the
        first document that contains it. Lines are split on ``\\n``. Blank lines are kept, retained lines are unchanged,
        and null text stays null. If every line is removed, the row is kept with empty text. Other columns pass through;
        an existing ``n_dropped_lines`` is replaced. Texts and lines are never truncated, duplicate rows get the same
        result, and empty input produces empty output.
        """
        lines, shapes = self._candidates(docs)
        templates = materialize(self._templates(shapes).drop("is_constant"))
        lines = materialize(lookup_join(lines, templates, ["shape"]).drop("shape"))
        dropped = lookup_join(
            lines,
            materialize(self._counts(lines).select("template")),
            ["template"],
            "left_semi",
        )
        dropped = dropped.select("doc", "line_no").union(self._repeats(docs))

        key_col = make_unique_column_name(docs, "_doc")
        dropped_col = make_unique_column_name(docs, "_dropped")
        dropped_by_doc = materialize(
            dropped.groupBy("doc")
            .agg(collect_set("line_no"))
            .toDF(key_col, dropped_col)
        )
        joined = lookup_join(
            docs.withColumn(key_col, document_key()), dropped_by_doc, [key_col], "left"
        )
        updates = {
            "text": when(col(dropped_col).isNull(), col("text")).otherwise(
                _remove_lines(col(dropped_col))
            ),
            "n_dropped_lines": zeroifnull(array_size(dropped_col)).cast("long"),
        }
        return (
            joined.select(*cols(docs.columns), dropped_col)
            .withColumns(updates)
            .drop(dropped_col)
        )

    def _repeats(self, docs: DataFrame) -> DataFrame:
        """Return the ``doc`` and ``line_no`` of each long line that also appears in an earlier document."""
        lines = _tokenize_lines(docs).where(size("tokens") >= self.long_tokens)
        lines = materialize(
            lines.select("doc", "line_no", xxhash64("tokens").alias("wording"))
        )
        doc_ranges = lines.groupBy("wording").agg(
            F.min("doc").alias("first"), F.max("doc").alias("last")
        )
        duplicates = materialize(
            doc_ranges.where(col("first") != col("last")).drop("last")
        )
        return (
            lookup_join(lines, duplicates, ["wording"])
            .where(col("doc") != col("first"))
            .select("doc", "line_no")
        )

    def _candidates(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the lines in large leaves with their ``shape`` (hash of the masked text), and the distinct shapes."""
        leaf = xxhash64(
            size("tokens"),
            _mask_variable_tokens(F.slice("tokens", 1, self.leading_tokens)),
        )
        lines = with_columns_evaluated_once(_tokenize_lines(docs), {"leaf": leaf})

        large_leaves = materialize(
            lines.groupBy("leaf")
            .count()
            .where(col("count") >= self.min_documents)
            .select("leaf")
        )
        # Bloom filter false positives are harmless: those leaves are too small to contain a recurring template.
        lines = KeyBloomFilter.build(
            large_leaves, scratch_folder(docs.sparkSession, "leaves").path
        ).narrow(lines)
        masked = when(forall("tokens", _has_digit), col("tokens")).otherwise(
            _mask_variable_tokens(col("tokens"))
        )
        lines = lines.select(
            "doc", "line_no", "leaf", array_join(masked, " ").alias("masked")
        )
        lines = materialize(lines.withColumn("shape", xxhash64("masked")))
        shapes = lines.groupBy("leaf", "shape", "masked").agg(
            count_distinct("doc").alias("n_documents")
        )
        return lines.select("doc", "line_no", "shape"), materialize(shapes)

    def _templates(self, shapes: DataFrame) -> DataFrame:
        """Map each ``shape`` to its ``template`` hash and a per-token ``is_constant`` mask."""
        tokens = shapes.select(
            "*", posexplode(split("masked", " ")).alias("place", "token")
        )
        fields = tokens.select(
            "shape",
            "place",
            xxhash64("leaf", "place", "token").alias("field"),
            "n_documents",
        )
        frequencies = materialize(
            fields.groupBy("field")
            .agg(F.sum("n_documents").alias("spread"))
            .where("spread > 1")
        )
        field_counts = lookup_join(
            fields.drop("n_documents"), frequencies, ["field"], "left"
        ).fillna({"spread": 1})
        sorted_fields = sort_array(collect_list(struct("place", "field", "spread")))
        lines = field_counts.groupBy("shape").agg(sorted_fields.alias("fields"))

        n_variable = floor(
            (1 - self.similarity)
            * greatest(size("fields") - self.leading_tokens, lit(0))
        )
        lines = with_columns_evaluated_once(
            lines, {"bar": get(sort_array("fields.spread"), n_variable.cast("int"))}
        )
        constants = transform(
            "fields",
            lambda entry: when(2 * entry["spread"] > col("bar"), entry["field"]),
        )
        is_constant = transform(constants, lambda field: field.isNotNull())
        return lines.select(
            "shape",
            xxhash64(constants).alias("template"),
            is_constant.alias("is_constant"),
        )

    def _counts(self, lines: DataFrame) -> DataFrame:
        counts = lines.groupBy("template").agg(
            count_distinct("doc").alias("n_documents")
        )
        return counts.where(col("n_documents") >= self.min_documents)


def _tokenize_lines(docs: DataFrame) -> DataFrame:
    """Return the ``doc``, ``line_no`` and ``tokens`` of each non-blank line."""
    lines = docs.select(document_key().alias("doc"), "text")
    lines = lines.select(
        "doc", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    tokens = regexp_extract_all("line", lit(r"\S+"), 0)
    return with_columns_evaluated_once(lines, {"tokens": tokens}).where(
        size("tokens") > 0
    )


def _has_digit(token: Column) -> Column:
    return token.rlike("[0-9]")


def _mask_variable_tokens(tokens: Column) -> Column:
    return transform(
        tokens, lambda token: when(_has_digit(token), WILDCARD).otherwise(token)
    )


def _remove_lines(line_numbers: Column) -> Column:
    """Remove the given lines from ``text``, in time linear in the text length."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return transform(array(split("text", "\n")), join_remaining_lines)[0]
