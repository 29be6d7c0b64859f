"""A gap-weighted subsequence kernel between sentences (after Lodhi et al., 2002).

Two sentences are similar if they share character subsequences, allowing gaps of a few letters and
any number of spaces. For example, "fo ol" and "foxol" both match "fool" with a slightly lower
weight. The kernel is the dot product of the sentences' match weights over a vocabulary of strings.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from footfall.llm.words import to_code_points

_CHARACTER_BITS = 21
_SENTENCE_END = "\n"

OCCURRENCES_TYPE = pa.list_(pa.struct({"string": pa.int32(), "weight": pa.float32()}))


@dataclass(frozen=True)
class SubsequenceKernel:
    """Gap limit and decay factors for weighting a string's occurrences in a sentence.

    An occurrence spans from the start of a word to the end of the same or a later word, and skips
    up to ``letters`` letters. Its weight is multiplied by ``letter_decay`` per skipped letter and
    by ``space_decay`` per space. Only the maximum weight counts, so repeating a word has no effect.
    """

    letters: int = 2
    letter_decay: float = 0.85
    space_decay: float = 0.95

    def subsequences(self, word: str) -> set[str]:
        """Return a word's non-empty subsequences that skip at most ``letters`` characters."""
        sizes = range(max(len(word) - self.letters, 1), len(word) + 1)
        return {"".join(chars) for size in sizes for chars in combinations(word, size)}


class Occurrences(NamedTuple):
    """A sparse sentence-by-string matrix of match weights in coordinate (COO) format."""

    sentences: np.ndarray
    strings: np.ndarray
    weights: np.ndarray


class _SentenceCharacters:
    """Sentence code points with spaces removed, plus word and sentence boundaries."""

    def __init__(self, sentences: pa.Array) -> None:
        chars = to_code_points(
            pc.binary_join_element_wise(sentences, _SENTENCE_END, " ")
        ).values
        non_space_indices = np.flatnonzero(chars != ord(" "))
        self.codes = chars[non_space_indices]
        self.is_edge = chars[non_space_indices - 1] == ord(" ")
        self.is_end = self.codes == ord(_SENTENCE_END)
        self.edges, self.ends = np.flatnonzero(self.is_edge), np.flatnonzero(
            self.is_end
        )


class SubsequenceSearch:
    """Matches strings in a batch of sentences by vectorized trie traversal from each word start."""

    def __init__(self, strings: list[str], kernel: SubsequenceKernel) -> None:
        self.strings = strings
        self.size = len(strings)
        self._kernel = kernel
        edges, terminal_nodes = {-1: 0}, []
        for string in strings:
            node = 0
            for char in string:
                node = edges.setdefault(node << _CHARACTER_BITS | ord(char), len(edges))
            terminal_nodes.append(node)
        self._edges = pd.Index(list(edges))
        self._lengths = np.array([len(string) for string in strings], dtype=np.int64)
        self._string_at = np.full(len(edges), -1)
        self._string_at[terminal_nodes] = np.arange(len(strings))

    def __call__(self, sentences: pa.Array) -> Occurrences:
        """Return the highest-weight occurrence for each matching (sentence, string) pair."""
        matches = zip(
            *self._all_occurrences(_SentenceCharacters(sentences)), strict=True
        )
        rows, string_ids, weights = map(np.concatenate, matches)
        codes, unique_keys = pd.factorize(rows * self.size + string_ids)
        max_weights = np.zeros(len(unique_keys))
        np.maximum.at(max_weights, codes, weights)
        return Occurrences(*np.divmod(unique_keys, self.size), max_weights)

    def listed(self, sentences: pa.Array) -> pa.ListArray:
        """Return each sentence's occurrences as a list of (string, weight) structs."""
        rows, string_ids, weights = self(sentences)
        order = np.argsort(rows, kind="stable")
        offsets = np.searchsorted(rows[order], np.arange(len(sentences) + 1)).astype(
            np.int32
        )
        entries = pa.StructArray.from_arrays(
            [string_ids[order], weights[order]], ["string", "weight"]
        )
        return pa.ListArray.from_arrays(offsets, entries)

    def matrix(self, sentences: pa.Array) -> np.ndarray:
        """Return a dense weight matrix with one row per sentence and one column per string."""
        rows, string_ids, weights = self(sentences)
        matrix = np.zeros((len(sentences), self.size), dtype=np.float32)
        matrix[rows, string_ids] = weights
        return matrix

    def _all_occurrences(self, chars: _SentenceCharacters) -> Iterator[Occurrences]:
        """Yield occurrences grouped by the number of skipped letters, starting from zero."""
        starts = chars.edges[~chars.is_end[chars.edges]]
        positions, nodes = starts, np.zeros_like(starts)
        for skipped in range(self._kernel.letters + 1):
            positions, nodes = self._follow(chars.codes, positions, nodes)
            matched = np.flatnonzero(chars.is_edge[positions])
            matched = matched[self._string_at[nodes[matched]] >= 0]
            ends = positions[matched]
            string_ids = self._string_at[nodes[matched]]
            word_spans = np.searchsorted(
                chars.edges, [ends - self._lengths[string_ids] - skipped, ends]
            )
            weights = self._kernel.space_decay ** (word_spans[1] - word_spans[0] - 1)
            weights *= self._kernel.letter_decay**skipped
            yield Occurrences(np.searchsorted(chars.ends, ends), string_ids, weights)
            if skipped < self._kernel.letters:
                active = np.flatnonzero(~chars.is_end[positions])
                positions = positions[active] + 1
                nodes = nodes[active]

    def _follow(
        self, codes: np.ndarray, positions: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the given (position, trie node) states and all those reachable without a skip."""
        all_positions, all_nodes = [positions], [nodes]
        while len(positions):
            children = self._edges.get_indexer(
                nodes << _CHARACTER_BITS | codes[positions]
            )
            active = np.flatnonzero(children > 0)
            positions = positions[active] + 1
            nodes = children[active]
            all_positions.append(positions)
            all_nodes.append(nodes)
        return np.concatenate(all_positions), np.concatenate(all_nodes)


class Landmarks:
    """Nystrom kernel approximation using short landmark sentences (Williams and Seeger, 2001).

    ``vocabulary`` only needs to include the strings that occur in at least one landmark.
    """

    def __init__(
        self, landmarks: list[str], vocabulary: Iterable[str], kernel: SubsequenceKernel
    ) -> None:
        self.search = SubsequenceSearch(sorted(vocabulary), kernel)
        features = self.search.matrix(pa.array(landmarks, pa.string()))
        eigvals, eigvecs = np.linalg.eigh((features @ features.T).astype(np.float64))
        whitening = eigvecs[:, eigvals > 1e-4] / np.sqrt(eigvals[eigvals > 1e-4])
        # Maps a sentence's match weights to its kernel values, then to its Nystrom coordinates.
        self.basis = features.T @ whitening.astype(np.float32)
