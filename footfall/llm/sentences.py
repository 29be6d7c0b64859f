"""Segmentation of texts into sentences of lowercase words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from footfall.llm.arrays import sizes_to_offsets, concat_ranges
from footfall.llm.words import TokenizedTexts, tokenize_alphanumeric

_MAX_SENTENCE_WORDS = 64


def split_sentences(texts: pa.Array) -> pa.ListArray:
    """Split each text into sentences of alphanumeric tokens, with one space after each token.

    A sentence ends at a line break, or at ``.``, ``!`` or ``?`` followed by whitespace. Sentences
    longer than ``_MAX_SENTENCE_WORDS`` are split further.
    """
    words = tokenize_alphanumeric(texts)
    bounds = _split_long_sentences(
        np.union1d(_find_sentence_starts(words), words.bounds)
    )
    buffer = np.frombuffer(words.data, np.uint8).copy()
    buffer[words.ends] = ord(" ")
    sizes = words.ends - words.starts + 1
    offsets = sizes_to_offsets(sizes)[bounds].astype("i4")
    content = buffer[concat_ranges(words.starts, sizes)]
    sentences = pa.StringArray.from_buffers(
        len(bounds) - 1, *map(pa.py_buffer, (offsets, content))
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(bounds, words.bounds).astype("i4"), sentences
    )


def _find_sentence_starts(words: TokenizedTexts) -> np.ndarray:
    data = np.frombuffer(words.data, np.uint8)
    terminators = np.flatnonzero(
        (data == ord(".")) | (data == ord("!")) | (data == ord("?"))
    )
    breaks = np.append(
        terminators[data[terminators + 1] <= ord(" ")],
        np.flatnonzero(data == ord("\n")),
    )
    return np.searchsorted(words.starts, breaks)


def _split_long_sentences(bounds: np.ndarray) -> np.ndarray:
    """Insert boundaries so that no sentence exceeds ``_MAX_SENTENCE_WORDS`` words."""
    num_chunks = -(-np.diff(bounds) // _MAX_SENTENCE_WORDS)
    return np.append(
        np.repeat(bounds[:-1], num_chunks)
        + _MAX_SENTENCE_WORDS * concat_ranges(0, num_chunks),
        bounds[-1],
    )
