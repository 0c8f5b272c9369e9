"""Store a tokenized corpus as length-delimited, checksummed records, with an offset index for shuffled reads.

Record layout (little-endian): payload length (8 bytes), masked CRC-32 of the length (4), payload, and masked CRC-32 of
the payload (4). Payload layout: ``doc_id`` (8), its non-null flag (1), bytes per token id (1), and the token ids, which
take two bytes each unless any of them needs four.

    corpus/
      part-00000.records ...   the documents, in ascending ``doc_id`` order within and across files
      index/                   Parquet: each record's shard, byte offset, size, doc_id and token offset
      _SUCCESS                 written last; holds the token count of each shard

Tasks access the files through ``pyarrow.fs``, so the directory must be on a shared mount, HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import accumulate, chain, groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    get,
    lit,
    make_valid_utf8,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import LongType
from pyspark.sql.pandas.types import from_arrow_schema

from skipscan.errors import IncompleteDumpError
from skipscan.functions.literals import array_literal
from skipscan.llm.rows import text_or_empty
from skipscan.llm.tokenizing import TextEncoder
from skipscan.llm.workers import Batches, map_batches
from skipscan.operators.joins import get_shuffle_partitions
from skipscan.sources.files import (
    Location,
    finished_note,
    mark_finished,
    require_absent,
)

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_PAYLOAD_HEAD = struct.Struct("<q?B")
_HEADER_BYTES = _LENGTH.size + _CHECKSUM.size
# Added to the rotated checksum, as in LevelDB and TFRecord, so the CRC stays reliable on data with embedded checksums.
_MASK_DELTA = 0xA282EAD8

_INDEX_SCHEMA = pa.schema(
    dict.fromkeys(
        ["doc_id", "shard", "offset", "size", "n_tokens", "start_in_shard"], pa.int64()
    )
)
_DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "start": pa.int64(), "ids": pa.binary()}
)
_BYTES_PER_BATCH = 8 * 2**20


class CorruptRecord(ValueError):
    """Raised when a record is truncated or fails checksum validation."""


@dataclass(frozen=True)
class TokenRecords:
    """A directory of token records."""

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        tokenizer_file: str | os.PathLike,
        end_id: int,
        n_shards: int | None = None,
    ) -> TokenRecords:
        """Tokenize each full ``text``, append ``end_id``, and write one record per row. ``path`` must not exist yet.

        Null text is treated as empty, and invalid UTF-8 is replaced with U+FFFD. Null ids sort last, ties on id are
        broken by a hash of the text, and duplicate rows are preserved. Other columns are ignored. Empty input produces
        a complete dataset with no records. ``n_shards`` defaults to the number of shuffle partitions.
        """
        spark = docs.sparkSession
        directory = Location(docs.sparkSession, path)
        require_absent(directory)
        write_shard = partial(
            _write_shard,
            directory.uri,
            Path(tokenizer_file).read_text(encoding="utf-8"),
            end_id,
        )
        # The last sort key allows duplicates of a row to be split across shards.
        sort_keys = [asc_nulls_last("doc_id"), "text_hash", "origin"]
        sorted_docs = (
            docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
            .withColumns(
                {"text_hash": xxhash64("text"), "origin": spark_partition_id()}
            )
            .repartitionByRange(n_shards or get_shuffle_partitions(spark), *sort_keys)
            .sortWithinPartitions(*sort_keys)
            .select("doc_id", make_valid_utf8("text").alias("text"))
        )
        map_batches(
            sorted_docs, from_arrow_schema(_INDEX_SCHEMA), write_shard
        ).write.parquet((directory / "index").path)
        tokens_per_shard = dict(
            _read_index(directory).groupBy("shard").sum("n_tokens").collect()
        )
        mark_finished(
            directory,
            {
                "n_tokens": [
                    tokens_per_shard.get(shard, 0)
                    for shard in range(max(tokens_per_shard, default=0) + 1)
                ]
            },
        )
        return cls(spark, path)

    def index(self) -> DataFrame:
        """Return each record's ``doc_id``, ``shard``, ``offset``, ``size``, ``n_tokens`` and ``start``.

        ``start`` is the record's token offset in the whole corpus.
        """
        directory = Location(self.spark, self.path)
        metadata = finished_note(directory)
        if metadata is None:
            raise IncompleteDumpError(f"{directory} has not been written to the end")
        shard_starts = array_literal(
            list(accumulate(metadata["n_tokens"], initial=0)), LongType()
        )
        token_offset = get(shard_starts, col("shard").cast("int")) + col(
            "start_in_shard"
        )
        return (
            _read_index(directory)
            .withColumn("start", token_offset)
            .drop("start_in_shard")
        )

    def read(self, shuffle_seed: int | None = None) -> DataFrame:
        """Read each record's ``doc_id``, ``start`` and ``ids`` (packed as little-endian unsigned 32-bit integers).

        Rows are returned in file order or, given a seed, in a reproducible random order. Only index rows are
        shuffled; tasks then fetch the records by offset. A corrupt record raises :class:`CorruptRecord`.
        """
        sort_key = (
            col("start")
            if shuffle_seed is None
            else xxhash64("start", lit(shuffle_seed))
        )
        sorted_index = (
            self.index()
            .repartitionByRange(get_shuffle_partitions(self.spark), sort_key)
            .sortWithinPartitions(sort_key)
        )
        read_records = partial(_read_records, Location(self.spark, self.path).uri)
        return map_batches(
            sorted_index.select("shard", "offset", "size", "start"),
            from_arrow_schema(_DOCUMENTS_SCHEMA),
            read_records,
        )


def masked_checksum(data: bytes | memoryview) -> bytes:
    checksum = zlib.crc32(data)
    return _CHECKSUM.pack(
        ((checksum >> 15 | checksum << 17) + _MASK_DELTA) & 0xFFFFFFFF
    )


def encode_record(doc_id: int | None, token_ids: np.ndarray) -> bytes:
    byte_width = 2 if token_ids.max(initial=0) < 2**16 else 4
    payload = (
        _PAYLOAD_HEAD.pack(doc_id or 0, doc_id is not None, byte_width)
        + token_ids.astype(f"<u{byte_width}").tobytes()
    )
    length = _LENGTH.pack(len(payload))
    return b"".join(
        [length, masked_checksum(length), payload, masked_checksum(payload)]
    )


def decode_record(record: bytes | memoryview) -> tuple[int | None, np.ndarray]:
    """Validate and decode a record produced by :func:`encode_record`. Also usable by data loaders outside Spark."""
    payload = record[_HEADER_BYTES : -_CHECKSUM.size]
    length = _LENGTH.pack(len(payload))
    if record[:_HEADER_BYTES] != length + masked_checksum(length):
        raise CorruptRecord("a record's length is damaged, or the record is cut short")
    if record[-_CHECKSUM.size :] != masked_checksum(payload):
        raise CorruptRecord("a record's payload fails its checksum")
    doc_id, has_id, byte_width = _PAYLOAD_HEAD.unpack_from(payload)
    return doc_id if has_id else None, np.frombuffer(
        payload, f"<u{byte_width}", offset=_PAYLOAD_HEAD.size
    )


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: str) -> TextEncoder:
    """Return the Python worker's encoder, which is reused across tasks along with its cache of encoded segments."""
    return TextEncoder(definition)


def _read_index(directory: Location) -> DataFrame:
    return directory.spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        (directory / "index").path
    )


def _shard_name(shard: int) -> str:
    return f"part-{shard:05d}.records"


def _write_shard(uri: str, tokenizer: str, end_id: int, batches: Batches) -> Batches:
    """Write a partition to a hidden temporary file unique to this task attempt, and rename it once complete.

    Retries are idempotent: every attempt writes the same bytes, so any attempt's file or index rows can be used.
    """
    first_batch = next(batches, None)
    if first_batch is None:
        return
    fs, directory = FileSystem.from_uri(uri)
    shard = TaskContext.get().partitionId()
    temp_path = f"{directory}/_writing-{uuid.uuid4().hex}"
    byte_offset = token_offset = 0
    with fs.open_output_stream(temp_path, buffer_size=2**20) as file:
        for batch in chain([first_batch], batches):
            index_rows = []
            for doc_id, token_ids in zip(
                batch["doc_id"].to_pylist(),
                _get_cached_encoder(tokenizer).encode(batch["text"]),
                strict=True,
            ):
                size = file.write(
                    encode_record(doc_id, np.append(token_ids, np.uint32(end_id)))
                )
                index_rows.append(
                    (doc_id, shard, byte_offset, size, len(token_ids) + 1, token_offset)
                )
                byte_offset, token_offset = (
                    byte_offset + size,
                    token_offset + len(token_ids) + 1,
                )
            yield _to_record_batch(index_rows, _INDEX_SCHEMA)
    fs.move(temp_path, f"{directory}/{_shard_name(shard)}")


def _read_records(uri: str, batches: Batches) -> Batches:
    fs, directory = FileSystem.from_uri(uri)
    for batch in batches:
        shards, byte_offsets, sizes, token_offsets = (
            column.to_numpy() for column in batch.columns
        )
        cumulative_sizes = np.cumsum(sizes)
        chunk_ids = (cumulative_sizes - sizes) // _BYTES_PER_BATCH
        # Contiguous records share the same delta between file offset and output offset, and are fetched in one read.
        locations = zip(
            chunk_ids.tolist(),
            shards.tolist(),
            (byte_offsets + sizes - cumulative_sizes).tolist(),
            range(len(batch)),
        )
        for _, chunk in groupby(locations, itemgetter(0)):
            rows = []
            for (shard, _), contiguous_locations in groupby(chunk, itemgetter(1, 2)):
                row_indices = [row_index for *_, row_index in contiguous_locations]
                with fs.open_input_file(f"{directory}/{_shard_name(shard)}") as file:
                    buffer = memoryview(
                        file.read_at(
                            sizes[row_indices].sum(), byte_offsets[row_indices[0]]
                        )
                    )
                for row_index in row_indices:
                    doc_id, token_ids = decode_record(buffer[: sizes[row_index]])
                    rows.append(
                        (
                            doc_id,
                            token_offsets[row_index],
                            token_ids.astype("<u4").tobytes(),
                        )
                    )
                    buffer = buffer[sizes[row_index] :]
            yield _to_record_batch(rows, _DOCUMENTS_SCHEMA)


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))
