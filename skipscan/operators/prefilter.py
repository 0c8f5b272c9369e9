"""A Bloom filter over a key list, stored as a table so that it can scale to any size and be persisted and reused.

It is a register-blocked filter (Putze, Sanders and Singler, 2007): all bits of a key lie in one 64-bit word. It is
built with a single ``bit_or`` aggregation. If it fits the memory budget, every task holds the words as one array and
probes it during the scan; otherwise probing is an equi-join on the word index.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    collect_list,
    flatten,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    pmod,
    posexplode,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from skipscan.functions.columns import (
    all_not_null,
    col,
    cols,
    int_div,
    make_unique_column_name,
)
from skipscan.operators.joins import (
    is_broadcastable,
    lookup_join,
    salted_join,
    compute_salt_counts,
)
from skipscan.sources.files import Location, require_absent
from skipscan.sources.scratch import scratch_folder

# Four keys per word at six bits each give a false positive rate of about 0.4%.
KEYS_PER_WORD = 4
BITS_PER_KEY = 6
# Default size limit for a filter that every task holds in memory.
MAX_TASK_BYTES = 64 * 2**20

_LAYOUT_FILE = "_layout.json"
_WORD_BYTES = 8
_WORDS_PER_BLOCK = 4_096


@dataclass(frozen=True)
class KeyBloomFilter:
    """A Bloom filter of ``n_words`` words, packed into numbered ``blocks``, with the schema of its keys."""

    blocks: DataFrame
    n_words: int
    key_schema: StructType

    @classmethod
    def build(cls, keys: DataFrame, path: str) -> KeyBloomFilter:
        """Build a filter from the keys that contain no nulls and write it to a new directory."""
        spark = keys.sparkSession
        output_dir = Location(spark, path)
        require_absent(output_dir)
        hashes_df = keys.where(all_not_null(keys.columns)).select(
            _key_hash(keys.schema).alias("hash")
        )
        n_keys = hashes_df.agg(hll_sketch_estimate(hll_sketch_agg("hash"))).first()[0]
        n_words = n_keys // KEYS_PER_WORD + 1
        (
            hashes_df.select(
                _word_index(F.col("hash"), n_words).alias("word"),
                _bit_mask(F.col("hash")).alias("bits"),
            )
            .union(spark.range(n_words).select("id", lit(0)))
            .groupBy("word")
            .agg(bit_or("bits").alias("bits"))
            .groupBy(int_div(F.col("word"), _WORDS_PER_BLOCK).alias("block"))
            .agg(
                sort_array(collect_list(struct("word", "bits")))["bits"].alias("words")
            )
            .write.parquet(output_dir.path)
        )
        (output_dir / _LAYOUT_FILE).write_text(
            json.dumps({"n_words": n_words, "key": keys.schema.jsonValue()})
        )
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> KeyBloomFilter:
        layout = json.loads((Location(spark, path) / _LAYOUT_FILE).read_text())
        blocks_df = spark.read.schema("block bigint, words array<bigint>").parquet(path)
        return cls(blocks_df, layout["n_words"], StructType.fromJson(layout["key"]))

    def narrow(
        self, rows: DataFrame, max_task_bytes: int = MAX_TASK_BYTES
    ) -> DataFrame:
        """Return all rows whose key is in the key list, plus a few false positives.

        No shuffle is needed if the filter, at two bytes per key, fits within ``max_task_bytes``.
        """
        if self.n_words * _WORD_BYTES <= max_task_bytes:
            return rows.where(_might_contain(self))
        rows = rows.where(all_not_null(self.key_schema.names))
        key_hash = _key_hash(self.key_schema)
        index_column = make_unique_column_name(rows, "_word")
        bits_column = make_unique_column_name(rows, "_bits")
        words_df = self.blocks.select("block", posexplode("words")).select(
            (F.col("block") * _WORDS_PER_BLOCK + F.col("pos")).alias(index_column),
            F.col("col").alias(bits_column),
        )
        joined_df = lookup_join(
            rows.withColumn(index_column, _word_index(key_hash, self.n_words)),
            words_df,
            [index_column],
        )
        return joined_df.where(_has_all_bits(F.col(bits_column), key_hash)).select(
            cols(rows.columns)
        )


def sparse_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str,
    max_task_bytes: int = MAX_TASK_BYTES,
) -> DataFrame:
    """Perform a :func:`lookup_join` optimized for wide rows that mostly have no match.

    If the lookup is too large to broadcast, tasks hold a Bloom filter of its keys instead, and only the rows that pass
    it are shuffled. If the filter would exceed roughly ``max_task_bytes``, all rows are shuffled. ``rows`` may be
    evaluated three times and must be deterministic.
    """
    if is_broadcastable(lookup_df):
        return rows.join(broadcast(lookup_df), list(on), how)
    if lookup_df.count() // KEYS_PER_WORD * _WORD_BYTES > max_task_bytes:
        return salted_join(rows, lookup_df, on, compute_salt_counts(rows, on), how)
    might_match = _might_contain(
        KeyBloomFilter.build(
            lookup_df.select(cols(on)), scratch_folder(rows.sparkSession, "filter").path
        )
    )
    candidates_df = rows.where(might_match)
    joined_df = salted_join(
        candidates_df, lookup_df, on, compute_salt_counts(candidates_df, on), how
    )
    return (
        joined_df.unionByName(rows.where(~might_match), allowMissingColumns=True)
        if how in ("left", "left_anti")
        else joined_df
    )


def _might_contain(bloom_filter: KeyBloomFilter) -> Column:
    """Return whether a row's key might be in the filter; never null. Every task receives the entire filter."""
    key_hash = _key_hash(bloom_filter.key_schema)
    words_df = bloom_filter.blocks.agg(
        flatten(sort_array(collect_list(struct("block", "words")))["words"])
    )
    word = get(
        words_df.scalar(), _word_index(key_hash, bloom_filter.n_words).cast("int")
    )
    return all_not_null(bloom_filter.key_schema.names) & _has_all_bits(word, key_hash)


def _key_hash(key_schema: StructType) -> Column:
    """Hash the key after casting to ``key_schema``, because equal numbers of different widths hash differently."""
    return xxhash64(*(col(field.name).try_cast(field.dataType) for field in key_schema))


def _word_index(key_hash: Column, n_words: int) -> Column:
    return pmod(xxhash64(key_hash), lit(n_words))


def _bit_mask(key_hash: Column) -> Column:
    """Build the key's bit mask, using each six-bit group of the hash to select one bit of the word."""
    positions = (
        shiftright(key_hash, 6 * group).bitwiseAND(63).cast("int")
        for group in range(BITS_PER_KEY)
    )
    masks = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    )
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)


def _has_all_bits(word: Column, key_hash: Column) -> Column:
    return _bit_mask(key_hash).bitwiseAND(bitwise_not(word)) == 0
