"""Encoding of texts as token ids using a pretrained tokenizer file."""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from footfall.llm.arrays import RaggedArray, sizes_to_offsets
from footfall.llm.batches import iter_chunk_bounds
from footfall.llm.words import WordCache, to_code_points, tokenize_whitespace

_WORDS_PER_CALL = 512

_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(128), *range(192, 256)])))


@dataclass(frozen=True)
class Encoder:
    """A serialized tokenizer in the ``tokenizers`` format and its end-of-document token id.

    Set ``by_word`` if the tokenizer drops whitespace and encodes each run of letters independently.
    A task then encodes each distinct word only once, which gives the same ids many times faster.
    """

    definition: str
    end_id: int
    by_word: bool = False

    @classmethod
    def from_file(cls, path: str | Path, end_id: int, by_word: bool = False) -> Encoder:
        """Load a tokenizer file. It is serialized with tasks, so executors need no local copy."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id, by_word)

    def start(self) -> Callable[[pa.Array], RaggedArray]:
        """Return a per-task function that encodes each text as token ids and appends ``end_id``."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenize = (
            _WordEncoder(tokenizer)
            if self.by_word
            else partial(_encode_texts, tokenizer)
        )

        def encode_chunk(texts: pa.Array) -> RaggedArray:
            ids = tokenize(texts)
            terminated_ids = np.insert(
                ids.values.astype(np.uint32), ids.bounds[1:], self.end_id
            )
            return RaggedArray(terminated_ids, sizes_to_offsets(ids.sizes + 1))

        def encode(texts: pa.Array) -> RaggedArray:
            bounds = iter_chunk_bounds(texts)
            return RaggedArray.concatenate(
                [encode_chunk(texts[start:end]) for start, end in bounds]
            )

        return encode


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> RaggedArray:
    rows = [
        np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids, dtype=np.uint32
        )
        for text in texts.to_pylist()
    ]
    return RaggedArray(
        np.concatenate(rows), sizes_to_offsets(np.array([len(row) for row in rows]))
    )


class _WordEncoder:
    """Encodes each distinct word once and caches its token ids.

    A tokenizer spends most of its time tracking offsets through its normalizer and pre-tokenizer.
    To bypass both, runs of Latin letters are normalized with an equivalent lookup table and passed
    directly to the model.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        id_dtype = np.uint16 if tokenizer.get_vocab_size() <= 2**16 else np.uint32
        self._words = WordCache(self._encode_words, id_dtype)
        self._runs = WordCache(self._encode_runs, id_dtype)
        normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        char_map = {
            ord(letter): tokenizer.pre_tokenizer.pre_tokenize_str(normalize(letter))[0][
                0
            ]
            for letter in _LATIN_LETTERS
        }
        self._spelling = pa.array([char_map.get(code, " ") for code in range(256)])

    def __call__(self, texts: pa.Array) -> RaggedArray:
        return self._words(tokenize_whitespace(texts))

    def _encode_words(self, words: pa.Array) -> RaggedArray:
        runs, remainders = _split_off_plain_runs(words)
        letters = to_code_points(runs).to_arrow()
        normalized = pa.ListArray.from_arrays(
            letters.offsets, self._spelling.take(letters.values)
        )
        run_ids = self._runs(tokenize_whitespace(pc.binary_join(normalized, "")))
        distinct = remainders.dictionary_encode()
        remainder_ids = self._encode_rests(distinct.dictionary).take(
            distinct.indices.to_numpy()
        )
        return _concat_rowwise(run_ids, remainder_ids)

    def _encode_runs(self, runs: pa.Array) -> RaggedArray:
        parts = []
        for batch in batched(runs.to_numpy(zero_copy_only=False), _WORDS_PER_CALL):
            rows = list(map(self._tokenizer.model.tokenize, batch))
            ids = np.array([token.id for row in rows for token in row], dtype=np.uint32)
            parts.append(
                RaggedArray(
                    ids, sizes_to_offsets(np.fromiter(map(len, rows), np.int64))
                )
            )
        return RaggedArray.concatenate(parts)

    def _encode_rests(self, remainders: pa.Array) -> RaggedArray:
        parts = []
        for batch in batched(remainders.to_pylist(), _WORDS_PER_CALL):
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            sizes = np.bincount(
                np.array(encoded.word_ids, dtype=np.int64), minlength=len(batch)
            )
            parts.append(
                RaggedArray(
                    np.array(encoded.ids, dtype=np.uint32), sizes_to_offsets(sizes)
                )
            )
        return RaggedArray.concatenate(parts)


def _split_off_plain_runs(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Split each word into a run of Latin letters and a remainder of trailing punctuation.

    Words that don't match this pattern get an empty run and are returned whole as the remainder.
    """
    is_latin_word = pc.match_substring_regex(
        words, f"^[{_LATIN_LETTERS}]+[[:punct:]]*$"
    )
    runs = pc.if_else(is_latin_word, pc.ascii_rtrim(words, string.punctuation), "")
    return runs, pc.if_else(is_latin_word, pc.utf8_ltrim(words, _LATIN_LETTERS), words)


def _concat_rowwise(left: RaggedArray, right: RaggedArray) -> RaggedArray:
    """Append each row of ``right`` to the same row of ``left``."""
    values = np.insert(
        left.values, np.repeat(left.bounds[1:], right.sizes), right.values
    )
    return RaggedArray(values, left.bounds + right.bounds)
