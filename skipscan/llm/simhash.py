"""Near-duplicate detection with SimHash (Charikar, 2002): texts sharing most shingles get similar 64-bit fingerprints.

Finding the groups reads the texts once and never shuffles them. Fingerprints are deduplicated before the similarity
search, so a text that makes up a third of the corpus costs no more to search than any other.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit
from xxhash import xxh64_intdigest

from skipscan.functions.columns import cols, make_unique_column_name
from skipscan.llm.components import find_connected_components
from skipscan.llm.hamming import find_similar_fingerprints
from skipscan.llm.rows import document_key, text_bytes
from skipscan.llm.workers import with_computed_columns
from skipscan.operators.joins import lookup_join
from skipscan.operators.prefilter import sparse_join
from skipscan.sources.scratch import materialize

HASH_SEED = 42

_SHINGLES_PER_BATCH = 65_535


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash as a signed long. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased. A text shorter than a shingle counts as one shingle, and one with no words returns 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


@dataclass(frozen=True)
class SimHash:
    """Matches documents whose fingerprints are within a Hamming distance of ``max_distance``.

    Each group is a connected component of the matches. Null and empty texts have fingerprint 0, which matches like any
    other. Long texts are never truncated. Empty input produces an empty result.
    """

    shingle_words: int = 3
    max_distance: int = 3

    def __post_init__(self) -> None:
        if self.shingle_words < 1:
            raise ValueError("a shingle has at least one word")

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` (in rows) for each input row.

        The component id is the smallest ``doc_id`` in the group, and is null only if all ids are null. Duplicate rows
        are preserved, and only ``doc_id`` and ``text`` are read.
        """
        return self._members(docs).select(
            "doc.doc_id",
            "fingerprint",
            col("leader.doc_id").alias("component_id"),
            "component_size",
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep exactly one row per group, with all its columns: the one with the smallest ``doc_id``, nulls last.

        Ties on id are broken by a hash of the text. If both are equal, an arbitrary one of the tied rows is kept.
        """
        key_column = make_unique_column_name(docs, "_doc")
        duplicate_keys = materialize(
            self._members(docs)
            .where("component_size > 1")
            .groupBy(
                col("doc").alias(key_column),
                (col("doc") == col("leader")).alias("leads"),
            )
            .count()
            .where("NOT leads OR count > 1")
        )
        keyed_docs = docs.withColumn(key_column, document_key())
        duplicate_leader_keys = duplicate_keys.where("leads").select(key_column)
        deduplicated = sparse_join(
            keyed_docs, duplicate_keys.select(key_column), [key_column], "left_anti"
        )
        if not duplicate_leader_keys.isEmpty():
            deduplicated = deduplicated.unionByName(
                sparse_join(
                    keyed_docs, duplicate_leader_keys, [key_column], "left_semi"
                ).dropDuplicates([key_column])
            )
        return deduplicated.select(cols(docs.columns))

    def _members(self, docs: DataFrame) -> DataFrame:
        """Return each row's key (``doc``) and ``fingerprint``, with its group's smallest key (``leader``) and size."""
        keyed_docs = docs.select(document_key().alias("doc"), "text")
        doc_fingerprints = materialize(
            with_computed_columns(
                keyed_docs, "fingerprint long", self._fingerprint_fields, text_bytes()
            ).drop("text")
        )
        distinct_fingerprints = materialize(
            doc_fingerprints.groupBy("fingerprint").agg(
                F.min("doc").alias("first"), count("*").alias("size")
            )
        )

        components = find_connected_components(
            find_similar_fingerprints(distinct_fingerprints, self.max_distance)
        ).withColumnRenamed("node", "fingerprint")
        with_roots = lookup_join(
            distinct_fingerprints, components, ["fingerprint"], "left"
        )
        with_roots = materialize(
            with_roots.withColumn("root", coalesce("root", "fingerprint"))
        )
        component_stats = with_roots.groupBy("root").agg(
            F.min("first").alias("leader"), F.sum("size").alias("component_size")
        )
        duplicate_groups = lookup_join(
            with_roots,
            materialize(component_stats.where("component_size > 1")),
            ["root"],
        )
        duplicate_groups = materialize(
            duplicate_groups.select("fingerprint", "leader", "component_size")
        )
        singleton_defaults = {
            "leader": coalesce("leader", "doc"),
            "component_size": coalesce("component_size", lit(1)),
        }
        return lookup_join(
            doc_fingerprints, duplicate_groups, ["fingerprint"], "left"
        ).withColumns(singleton_defaults)

    def _fingerprint_fields(self, text: bytes) -> tuple[int]:
        return (fingerprint(text, self.shingle_words),)
