"""Tests for token IDs against whole-text tokenization, and for record file round trips."""

import struct
import zlib
from itertools import accumulate, islice
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from skipscan.errors import OutputExistsError, IncompleteDumpError
from skipscan.llm import queries, token_records, tokenizing
from skipscan.llm.token_records import (
    CorruptRecord,
    TokenRecords,
    decode_record,
    encode_record,
)
from skipscan.llm.tokenizing import TextEncoder
from tests.llm.corpus import EDGE_CASE_TEXTS, make_prose
from tests.support import to_multiset, run_sql

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0  　'sSa1.é€\U0001f525",
    " ",
    "'re",
    "'ll",
    "the",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(
    max_size=12
)


@pytest.fixture(scope="module")
def tokenizer_file(tokenizer_dir):
    return tokenizer_dir / queries.TOKENIZER_FILE


@pytest.fixture(scope="module")
def stored_ids(tokenizer_file):
    """Return a function that serializes a text's token IDs, plus the EOS ID, as little-endian uint32."""
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
    ).tobytes()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunked_encoding_matches_whole_text_encoding(tokenizer_dir, name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_TEXT_BYTES_AT_ONCE", 40)
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 200)
    tokenizer_json = (tokenizer_dir / name).read_text(encoding="utf-8")
    encoder = TextEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(max_examples=400, deadline=None)
    @given(st.lists(TEXTS, max_size=6))
    def assert_encodings_match(texts):
        actual = [ids.tolist() for ids in encoder.encode(pa.array(texts, pa.string()))]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_encodings_match()


@pytest.mark.parametrize(
    ("doc_id", "ids"), [(-(2**63), [0, 65_535]), (None, [65_536, 2]), (0, [])]
)
def test_record_round_trips_and_corruption_is_detected(doc_id, ids):
    record = encode_record(doc_id, np.array(ids, np.uint32))
    assert (decode_record(record)[0], decode_record(record)[1].tolist()) == (
        doc_id,
        ids,
    )
    for offset in range(len(record)):
        for corrupted in (
            record[:offset],
            record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :],
        ):
            with pytest.raises(CorruptRecord):
                decode_record(corrupted)


def test_token_digests_match_reference_on_sample_corpus(spark, data_root, stored_ids):
    data_dir = str(data_root / "sf0.001")
    doc_ids, texts = zip(
        *run_sql(data_dir, "SELECT doc_id, text FROM documents ORDER BY doc_id")
    )
    token_buffers = list(map(stored_ids, texts))
    token_counts = [len(buffer) // 4 for buffer in token_buffers]
    expected = zip(
        doc_ids,
        accumulate(token_counts, initial=0),
        token_counts,
        map(zlib.crc32, token_buffers),
    )
    assert to_multiset(queries.token_digests(spark, data_dir)) == to_multiset(expected)


def test_edge_case_rows_round_trip_in_file_and_shuffled_order(
    documents, tokenizer_file, stored_ids, tmp_path
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (-5, make_prose(1, 100_000)),
        (None, "last"),
        (3, "tie"),
        *[(20, "again")] * 30,
    ]
    output_dir = tmp_path / "a b é%20"
    records = TokenRecords.write(
        documents(rows), str(output_dir), tokenizer_file, end_id=2
    )
    ordered_rows = records.read().collect()
    shuffled_rows = records.read(shuffle_seed=1).collect()
    assert to_multiset((row.doc_id, row.ids) for row in ordered_rows) == to_multiset(
        (doc_id, stored_ids(text)) for doc_id, text in rows
    )
    assert [row.doc_id for row in ordered_rows] == [
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
        None,
    ]
    assert [row.start for row in ordered_rows] == list(
        accumulate((len(row.ids) // 4 for row in ordered_rows[:-1]), initial=0)
    )
    assert (
        shuffled_rows
        != ordered_rows
        == sorted(shuffled_rows, key=lambda row: row.start)
    )

    content = b"".join(
        file.read_bytes() for file in sorted(output_dir.glob("*.records"))
    )
    scanned_doc_ids = []
    while content:
        record_size = struct.unpack_from("<Q", content)[0] + 16
        scanned_doc_ids.append(decode_record(content[:record_size])[0])
        content = content[record_size:]
    assert scanned_doc_ids == [row.doc_id for row in ordered_rows]


def test_rejects_corrupt_existing_and_incomplete_output(
    spark, documents, tokenizer_file, tmp_path
):
    records = TokenRecords.write(
        documents(["some text"]),
        str(tmp_path / "out"),
        tokenizer_file,
        end_id=2,
        n_shards=1,
    )
    (shard,) = (tmp_path / "out").glob("*.records")
    shard.write_bytes(shard.read_bytes()[:-1])
    with pytest.raises(PythonException, match="CorruptRecord"):
        records.read().collect()
    with pytest.raises(OutputExistsError):
        TokenRecords.write(documents([]), records.path, tokenizer_file, end_id=2)
    with pytest.raises(IncompleteDumpError):
        TokenRecords(spark, str(tmp_path)).read()


def test_failed_task_leaves_no_shard_and_retries_are_idempotent(
    tokenizer_file, tmp_path, monkeypatch
):
    def run_attempt(n_batches):
        batch = pa.record_batch({"doc_id": [1], "text": ["some text"]})
        task = token_records._write_shard(
            tmp_path.as_uri(), tokenizer_file.read_text(), 2, iter([batch, batch])
        )
        return list(islice(task, n_batches)), [
            file.read_bytes() for file in tmp_path.glob("*.records")
        ]

    monkeypatch.setattr(
        token_records.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 3)
    )
    (_, shards_after_failure), first_retry, second_retry = (
        run_attempt(1),
        run_attempt(None),
        run_attempt(None),
    )
    assert shards_after_failure == []
    assert first_retry == second_retry and len(first_retry[1]) == 1
