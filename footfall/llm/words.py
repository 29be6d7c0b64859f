"""Vectorized tokenization and hashing of text batches, without a Python object per word."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from footfall.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    sizes_to_offsets,
    concat_ranges,
    mix64,
)

# Lookup tables marking the byte values that are part of a word.
_NOT_WHITE_SPACE = bytes(not bytes([value]).isspace() for value in range(256))
_ALPHANUMERIC = bytes(value > 127 or bytes([value]).isalnum() for value in range(256))

_LETTER_OR_SPACE = bytes(
    v if v > 127 or bytes([v]).isalpha() else ord(" ") for v in range(256)
)
_NON_ASCII_SEPARATOR = r"[^\p{L}\p{M}\p{N}\x00-\x7F]"
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * count) - 1 for count in range(9)], dtype=np.uint64
)


@dataclass(frozen=True)
class TokenizedTexts:
    """Words as byte ranges of ``data``. Text ``i`` has the words ``bounds[i]:bounds[i + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    text_starts: np.ndarray

    def hashes(self) -> RaggedArray:
        """Return a 64-bit hash of every word, grouped by text."""
        blocks = self._eights
        sizes = self.ends - self.starts
        head_blocks = blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        hashes = mix64(head_blocks + sizes.view(np.uint64) * GOLDEN_GAMMA)

        long_indices = np.flatnonzero(sizes > 8)
        tail_counts = (sizes[long_indices] - 1) // 8
        offsets = 8 * concat_ranges(1, tail_counts)
        word_indices = np.repeat(long_indices, tail_counts)
        tail_blocks = blocks[self.starts[word_indices] + offsets]
        tail_blocks &= _LOW_BYTE_MASKS[np.minimum(sizes[word_indices] - offsets, 8)]
        np.add.at(
            hashes,
            word_indices,
            mix64(tail_blocks - offsets.view(np.uint64) * GOLDEN_GAMMA),
        )
        return RaggedArray(hashes, self.bounds)

    def packed(self, indices: np.ndarray, num_blocks: int) -> np.ndarray:
        """Pack the words at ``indices`` into zero-padded rows of ``num_blocks`` uint64 values."""
        ends = self.ends[indices, None]
        offsets = np.minimum(
            self.starts[indices, None] + 8 * np.arange(num_blocks), ends
        )
        return self._eights[offsets] & _LOW_BYTE_MASKS[np.minimum(ends - offsets, 8)]

    def strings(self, indices: np.ndarray) -> pa.Array:
        """Return the words at ``indices`` as an Arrow string array."""
        sizes = self.ends[indices] - self.starts[indices]
        content = np.frombuffer(self.data, np.uint8)[
            concat_ranges(self.starts[indices], sizes)
        ]
        offsets = pa.py_buffer(sizes_to_offsets(sizes).astype(np.int32))
        return pa.StringArray.from_buffers(len(sizes), offsets, pa.py_buffer(content))

    def character_spans(self, text_index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of one text's words, in code points."""
        start, end = self.text_starts[text_index : text_index + 2]
        char_offsets = sizes_to_offsets(
            np.frombuffer(self.data, np.uint8)[start:end] & 0xC0 != 0x80
        )
        word_slice = slice(*self.bounds[text_index : text_index + 2])
        return (
            char_offsets[self.starts[word_slice] - start],
            char_offsets[self.ends[word_slice] - start],
        )

    @property
    def _eights(self) -> np.ndarray:
        """A sliding view of ``data`` with one little-endian uint64 at each byte offset."""
        return np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))


def to_code_points(texts: pa.Array) -> RaggedArray:
    """Return each text's code points, padded with a space at both ends. Nulls are treated as empty."""
    padded = pc.binary_join_element_wise("", texts.fill_null(""), "", " ")
    joined = RaggedArray.from_bytes(padded).values.tobytes().decode()
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    return RaggedArray(code_points, sizes_to_offsets(pc.utf8_length(padded).to_numpy()))


def tokenize_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split on ASCII whitespace without normalizing. Null texts produce no words."""
    return split_words(texts, _NOT_WHITE_SPACE)


def tokenize_alphanumeric(texts: pa.Array) -> TokenizedTexts:
    """Split into lowercase runs of letters and digits in any script. Null texts produce no words."""
    return split_words(normalize_for_tokenization(texts), _ALPHANUMERIC)


def extract_letter_sequences(texts: pa.Array) -> RaggedArray:
    """Return the bytes of each text's lowercased letters, with one space around every run."""
    padded = RaggedArray.from_bytes(
        pc.binary_join_element_wise(
            "", normalize_for_tokenization(texts).fill_null(""), "", " "
        )
    )
    data = np.frombuffer(padded.values.tobytes().translate(_LETTER_OR_SPACE), np.uint8)
    keep_mask = data != ord(" ")
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[padded.bounds[:-1]] = True
    keep_indices = np.flatnonzero(keep_mask)
    return RaggedArray(data[keep_indices], np.searchsorted(keep_indices, padded.bounds))


def normalize_for_tokenization(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace non-ASCII, non-word characters with spaces."""
    return pc.replace_substring_regex(pc.utf8_lower(texts), _NON_ASCII_SEPARATOR, " ")


def split_words(texts: pa.Array, word_byte_table: bytes) -> TokenizedTexts:
    """Split texts into runs of bytes that map to 1 in ``word_byte_table``."""
    delimited = RaggedArray.from_bytes(
        pc.binary_replace_slice(texts.fill_null(""), 0, 0, " ")
    )
    data = delimited.values.tobytes() + b" " * 8
    is_word_byte = np.frombuffer(data.translate(word_byte_table), dtype=bool)
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts = boundaries[0::2] + 1
    ends = boundaries[1::2] + 1
    return TokenizedTexts(
        data,
        starts,
        ends,
        np.searchsorted(starts, delimited.bounds),
        delimited.bounds + 1,
    )


def shingles(words: RaggedArray, size: int) -> RaggedArray:
    """Hash each window of ``size`` words. Shorter texts produce one shingle and empty texts none."""
    counts = np.where(words.sizes > 0, np.maximum(words.sizes - size + 1, 1), 0)
    padded = np.insert(words.values, np.repeat(words.bounds[1:], size - 1), 0)
    rolling_hashes = np.zeros(max(len(padded) - size + 1, 0), dtype=np.uint64)
    for offset in range(size):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded[offset : offset + len(rolling_hashes)]
    text_starts = words.bounds[:-1] + (size - 1) * np.arange(len(words))
    return RaggedArray(
        mix64(rolling_hashes[concat_ranges(text_starts, counts)]),
        sizes_to_offsets(counts),
    )


class WordCache:
    """A task-local, direct-mapped cache for an expensive per-word function.

    ``compute`` returns one row of ``dtype`` values per input word. The cache has a fixed size: a
    new word evicts the entry in its slot, and the cache is cleared when the value pool is full.
    """

    def __init__(
        self, compute: Callable[[pa.Array], RaggedArray], dtype: type, bits: int = 19
    ) -> None:
        self._compute, self._bits = compute, bits
        self._slots = np.zeros(
            2**bits, dtype=[("hash", "u8"), ("start", "i4"), ("size", "i4")]
        )
        self._pool = np.empty_like(self._slots).view(dtype)
        self._used = 0

    def __call__(self, words: TokenizedTexts) -> RaggedArray:
        """Return the concatenated per-word results for each text, computing any cache misses."""
        hashes = words.hashes().values | 1
        slots = (hashes >> (64 - self._bits)).view(np.int64)
        entries = self._slots.take(slots)
        if len(miss_indices := np.flatnonzero(entries["hash"] != hashes)):
            codes, new_hashes = pd.factorize(hashes[miss_indices])
            unique_indices = np.empty(len(new_hashes), dtype=np.int64)
            unique_indices[codes] = miss_indices
            new_entries = self._learn(new_hashes, words.strings(unique_indices))
            self._slots.put(slots[unique_indices], new_entries)
            entries.put(miss_indices, new_entries.take(codes))
        values = self._pool[concat_ranges(entries["start"], entries["size"])]
        if self._used * self._pool.itemsize > 0.95 * self._slots.nbytes:
            self._slots["hash"], self._used = 0, 0
        return RaggedArray(values, sizes_to_offsets(entries["size"])[words.bounds])

    def _learn(self, hashes: np.ndarray, words: pa.Array) -> np.ndarray:
        """Compute rows for uncached words, append them to the pool and return their cache entries."""
        rows = self._compute(words)
        entries = np.empty(len(hashes), self._slots.dtype)
        entries["hash"], entries["size"] = hashes, rows.sizes
        entries["start"] = self._used + rows.bounds[:-1]
        if (end := self._used + len(rows.values)) > len(self._pool):
            self._pool = np.resize(self._pool, end)
        self._pool[self._used : end], self._used = rows.values, end
        return entries
