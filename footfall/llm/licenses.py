"""License detection in documents using patience alignment.

Words that occur exactly once in both a text window and a template serve as anchors. Their longest
increasing subsequence is aligned, and the process repeats on the gaps between anchors. Coverage is
the fraction of template words that are aligned. The scan requires no shuffle.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from footfall.llm.arrays import RaggedArray
from footfall.llm.batches import apply_text_udf
from footfall.llm.license_texts import TEMPLATES, LicenseTemplate
from footfall.llm.words import TokenizedTexts, tokenize_alphanumeric

# A match may be this much longer than its template, to fit names, numbering and comment markers.
_STRETCH, _EXTRA_WORDS = 1.5, 3

_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "coverage": pa.float64(),
            "start": pa.int64(),
            "end": pa.int64(),
        }
    )
)

Pair = tuple[int, int]


def patience_alignment(
    text: Sequence[Hashable], template: Sequence[Hashable]
) -> list[Pair]:
    """Return pairs of aligned ``text`` and ``template`` positions, strictly increasing in both."""
    aligned = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        text_gap, template_gap = gaps.pop()
        if not text_gap or not template_gap:
            continue
        text_pos, template_pos = _unique_word_positions(
            text, text_gap
        ), _unique_word_positions(template, template_gap)
        shared = [
            (pos, template_pos[word])
            for word, pos in text_pos.items()
            if word in template_pos
        ]
        endpoints = [(text_gap[0], template_gap[0]), (text_gap[-1], template_gap[-1])]
        matching_endpoints = [(i, j) for i, j in endpoints if text[i] == template[j]]
        if anchors := longest_increasing_subsequence(shared) or matching_endpoints[:1]:
            aligned += anchors
            bounds = [
                (text_gap.start - 1, template_gap.start - 1),
                *anchors,
                (text_gap.stop, template_gap.stop),
            ]
            gaps += [
                (range(i + 1, k), range(j + 1, m))
                for (i, j), (k, m) in pairwise(bounds)
            ]
    return sorted(aligned)


def _unique_word_positions(
    words: Sequence[Hashable], positions: range
) -> dict[Hashable, int]:
    counts = Counter(words[positions.start : positions.stop])
    return {words[pos]: pos for pos in positions if counts[words[pos]] == 1}


def longest_increasing_subsequence(pairs: list[Pair]) -> list[Pair]:
    """Return a longest subsequence with increasing second elements, using patience sorting."""
    pile_tops, chains = [], [None]
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile + 1 : pile + 2] = [(pair, chains[pile])]
    longest, chain = [], chains[-1]
    while chain:
        pair, chain = chain
        longest.append(pair)
    return longest[::-1]


class _Match(NamedTuple):
    template: int
    aligned: int
    coverage: float
    first_word: int
    last_word: int

    @property
    def support(self) -> float:
        """The aligned word count, weighted by template coverage and span coverage."""
        return (
            self.aligned
            * self.coverage
            * self.aligned
            / (self.last_word + 1 - self.first_word)
        )


def _find_phrase_positions(text: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Return the start position of each contiguous occurrence of ``phrase`` in ``text``."""
    positions = np.flatnonzero(text[: max(len(text) - len(phrase) + 1, 0)] == phrase[0])
    for offset in range(1, len(phrase)):
        positions = positions[text[positions + offset] == phrase[offset]]
    return positions


class LicenseScanner:
    """Aligns each text with the templates that share enough words to reach ``min_coverage``."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], min_coverage: float
    ) -> None:
        tokenized = tokenize_alphanumeric(
            pa.array([t.text for t in templates], pa.string())
        )
        self._vocabulary = pd.Index(np.unique(tokenized.hashes().values))
        self._wordings = self._coded(tokenized)
        self._marks = []
        self._names = [template.license for template in templates]
        is_keyword = np.zeros(
            (len(templates), len(self._vocabulary) + 1), dtype=np.float32
        )
        for idx, template in enumerate(templates):
            encoded = self._coded(
                tokenize_alphanumeric(pa.array(template.marks.split(";")))
            )
            key_phrases, template_words = (
                np.split(encoded.values, encoded.bounds[1:-1]),
                self._wordings[idx],
            )
            if not all(
                len(p) and len(_find_phrase_positions(template_words, p))
                for p in key_phrases
            ):
                raise ValueError(
                    f"The marks of {template.license} must be phrases of its text."
                )
            self._marks.append(key_phrases)
            is_keyword[idx, encoded.values] = 1
        self._word_counts = np.array(
            [self._counts(self._wordings[n]) for n in range(len(is_keyword))]
        )
        # Reindex the few key phrase words from 1 for a fast prefilter.
        in_any_phrase = is_keyword.any(axis=0)
        self._mark_numbers = in_any_phrase.cumsum() * in_any_phrase
        self._is_mark = is_keyword[:, in_any_phrase]
        self._min_coverage = min_coverage

    def findings(self, texts: pa.Array) -> pa.ListArray:
        """Return the license matches in each text, sorted by descending support."""
        encoded = self._coded(words := tokenize_alphanumeric(texts))
        is_missing = np.ones(
            (len(encoded), self._is_mark.shape[1] + 1), dtype=np.float32
        )
        is_missing[encoded.owners, self._mark_numbers[encoded.values]] = 0
        has_keywords = is_missing[:, 1:] @ self._is_mark.T == 0
        results = [[] for _ in range(len(encoded))]
        for row in np.flatnonzero(has_keywords.any(axis=1)):
            overlap = np.minimum(self._counts(encoded[row]), self._word_counts).sum(
                axis=1
            )
            can_reach_coverage = overlap / self._wordings.sizes >= self._min_coverage
            candidates = np.flatnonzero(has_keywords[row] & can_reach_coverage)
            matches = [
                m for idx in candidates for m in self._matches(encoded[row], idx)
            ]
            starts, ends = words.character_spans(row)
            results[row] = [
                (
                    self._names[m.template],
                    m.coverage,
                    starts[m.first_word],
                    ends[m.last_word],
                )
                for m in _drop_overlapping_matches(matches, len(starts))
            ]
        return pa.array(results, _FINDINGS_TYPE)

    def _coded(self, words: TokenizedTexts) -> RaggedArray:
        """Encode words as 1-based vocabulary ids, using 0 for out-of-vocabulary words."""
        return RaggedArray(
            self._vocabulary.get_indexer(words.hashes().values) + 1, words.bounds
        )

    def _counts(self, word_ids: np.ndarray) -> np.ndarray:
        return np.bincount(word_ids, minlength=len(self._vocabulary) + 1).astype(
            np.int32
        )

    def _matches(self, text: np.ndarray, template_idx: int) -> Iterator[_Match]:
        """Align the template around each occurrence of its rarest key phrase in the text."""
        template_words = self._wordings[template_idx]
        key_phrases = self._marks[template_idx]
        rarest_phrase = min(
            key_phrases, key=lambda phrase: len(_find_phrase_positions(text, phrase))
        )
        template_positions = _find_phrase_positions(template_words, rarest_phrase)
        words_before = template_positions[-1]
        words_after = len(template_words) - template_positions[0]
        last_end = 0
        for pos in _find_phrase_positions(text, rarest_phrase).tolist():
            if pos < last_end:
                continue
            start = max(pos - int(_STRETCH * words_before) - _EXTRA_WORDS, last_end)
            window = text[start : pos + int(_STRETCH * words_after) + _EXTRA_WORDS]
            pairs = patience_alignment(window.tolist(), template_words.tolist())
            if (coverage := len(pairs) / len(template_words)) >= self._min_coverage:
                span = window[pairs[0][0] : pairs[-1][0] + 1]
                if all(
                    len(_find_phrase_positions(span, phrase)) for phrase in key_phrases
                ):
                    last_end = start + pairs[-1][0] + 1
                    yield _Match(
                        template_idx,
                        len(pairs),
                        coverage,
                        start + pairs[0][0],
                        last_end - 1,
                    )


def _drop_overlapping_matches(
    matches: list[_Match], num_words: int
) -> Iterator[_Match]:
    covered = np.zeros(num_words, dtype=bool)
    for match in sorted(matches, key=lambda m: (-m.support, m.first_word, m.template)):
        span = covered[match.first_word : match.last_word + 1]
        if 2 * span.sum() < len(span):
            span[:] = True
            yield match


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Return each row's ``findings``, plus the ``license`` and ``coverage`` of its top finding.

    A finding has a ``license``, its ``coverage``, and ``start`` and ``end`` offsets in code points.
    Findings are ranked by aligned word count, weighted by template and span coverage, then by
    position and template. A finding that mostly overlaps higher-ranked ones is dropped, e.g. when
    one license mentions another. Matching ignores case, punctuation and line breaks.

    All rows are returned, including duplicates and rows with a null ``doc_id``. Rows without
    findings, such as null or empty texts, get a null license and a coverage of 0. Long texts are
    not truncated. An empty input returns no rows, and other columns are ignored.
    """
    findings = apply_text_udf(
        LicenseScanner(templates, min_coverage).findings, _FINDINGS_TYPE, "text"
    )
    return documents.select("doc_id", findings.alias("findings")).selectExpr(
        "doc_id",
        "get(findings, 0).license AS license",
        "coalesce(get(findings, 0).coverage, 0) AS coverage",
        "findings",
    )
