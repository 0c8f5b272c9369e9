"""Encode batches of texts as token ids, using a tokenizer file from the ``tokenizers`` library.

A byte-level BPE tokenizer pre-tokenizes text into words and never merges across them. Texts are therefore split into
segments at guaranteed word boundaries, and each distinct segment is encoded once. This gives the same ids as encoding
the full text, several times faster. Other tokenizer types fall back to encoding full texts.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# Intermediate arrays use about twenty times these sizes in memory. The limits do not affect the token ids.
_TEXT_BYTES_AT_ONCE = 4 * 2**20
_REMEMBERED_BYTES = 4 * 2**20
_PIECES_PER_CALL = 512


class TextEncoder:
    """Encodes text like ``Tokenizer.encode(text, add_special_tokens=False)``, but never truncates or pads."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        self._added_texts = [token.content for token in added_tokens.values()]
        self._can_cut = _is_gpt2_style_bpe(
            json.loads(definition)
        ) and vocabulary.keys() >= set(ByteLevel.alphabet())
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._token_bytes[list(added_tokens)] = [
            len(text.encode()) for text in self._added_texts
        ]
        self._known = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text. ``texts`` must not contain nulls."""
        texts = texts.cast(pa.large_string())
        chunk_ids = (np.cumsum(pc.binary_length(texts)) - 1) // _TEXT_BYTES_AT_ONCE
        for start, end in pairwise(
            [*np.unique(chunk_ids, return_index=True)[1], len(texts)]
        ):
            yield from (self._by_pieces if self._can_cut else self._as_wholes)(
                texts[start:end]
            )

    def _as_wholes(self, texts: pa.Array) -> Iterator[np.ndarray]:
        for text in texts.to_pylist():
            yield np.array(
                self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
            )

    def _by_pieces(self, texts: pa.LargeStringArray) -> list[np.ndarray]:
        _, offsets_buffer, data_buffer = texts.buffers()
        text_offsets = np.frombuffer(offsets_buffer, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        data_buffer = data_buffer[text_offsets[0] : text_offsets[-1]]
        text_offsets = text_offsets - text_offsets[0]
        is_split_point = _find_safe_split_points(np.frombuffer(data_buffer, np.uint8))
        # Added tokens are matched before pre-tokenization, so a text that contains one is not split.
        for added_token in self._added_texts:
            for row in np.flatnonzero(pc.match_substring(texts, added_token)):
                is_split_point[text_offsets[row] : text_offsets[row + 1]] = False
        is_split_point[text_offsets] = True
        split_points = np.flatnonzero(is_split_point)
        token_ids = self._ids_of(
            pa.LargeStringArray.from_buffers(
                len(split_points) - 1, pa.py_buffer(split_points), data_buffer
            )
        )
        return np.split(
            token_ids.flatten().to_numpy(),
            token_ids.offsets.to_numpy()[
                np.searchsorted(split_points, text_offsets[1:-1])
            ],
        )

    def _ids_of(self, segments: pa.Array) -> pa.ListArray:
        """Return the token ids of each segment, encoding only cache misses.

        The cache retains the earliest segments seen, which tend to include the frequent ones.
        """
        segments = segments.dictionary_encode()
        cache_indices = (
            pc.index_in(segments.dictionary, self._known)
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        cache_misses = segments.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(
            len(cache_misses)
        )
        cached_segments = pa.concat_arrays([self._known, cache_misses])
        cached_ids = pa.concat_arrays([self._known_ids, self._encoded(cache_misses)])
        cache_size = np.searchsorted(
            np.cumsum(pc.binary_length(cached_segments)), _REMEMBERED_BYTES
        )
        self._known, self._known_ids = (
            cached_segments[:cache_size],
            cached_ids[:cache_size],
        )
        return cached_ids.take(cache_indices).take(segments.indices)

    def _encoded(self, segments: pa.Array) -> pa.ListArray:
        """Encode segments in batches. Each byte is in exactly one token, so token lengths give segment boundaries."""
        words = segments.to_numpy(zero_copy_only=False).tolist()
        batches = (
            [words[start : start + _PIECES_PER_CALL]]
            for start in range(0, len(words), _PIECES_PER_CALL)
        )
        encode = partial(
            self._tokenizer.encode_batch_fast,
            is_pretokenized=True,
            add_special_tokens=False,
        )
        token_ids = np.fromiter(
            chain.from_iterable(encoding.ids for (encoding,) in map(encode, batches)),
            np.uint32,
        )
        end_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[token_ids]),
            np.cumsum(pc.binary_length(segments)),
            side="right",
        )
        return pa.ListArray.from_arrays(
            np.append(0, end_offsets).astype(np.int32), token_ids
        )


def _is_gpt2_style_bpe(config: dict) -> bool:
    """Check for plain byte-level BPE: no text normalization, the standard pre-tokenizer regex, and no dropout."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        not config.get("normalizer")
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            token["lstrip"] or token["rstrip"]
            for token in config.get("added_tokens", [])
        )
    )


def _find_safe_split_points(text: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte offsets, 0 through ``len(text)``, where the standard pre-tokenizer always splits.

    A split is guaranteed before a space followed by non-whitespace, and between an ASCII letter and a following
    ASCII non-letter.
    """
    byte_values = np.arange(256)
    is_letter = np.array([bytes([value]).isalpha() for value in byte_values])[text]
    # Non-ASCII whitespace starts with one of these four lead bytes.
    is_non_whitespace = (
        (byte_values > ord(" ")) & ~np.isin(byte_values, [0xC2, 0xE1, 0xE2, 0xE3])
    )[text]
    is_split_point = np.zeros(len(text) + 1, bool)
    is_split_point[1:-1] = is_letter[:-1] & ~is_letter[1:] & (text[1:] < 0x80)
    is_split_point[:-2] |= (text[:-1] == ord(" ")) & is_non_whitespace[1:]
    return is_split_point
