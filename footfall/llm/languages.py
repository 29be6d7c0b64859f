"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as a normalised TF-IDF vector of the hashed byte n-grams of its letters.
Each language's texts are clustered with spherical k-means, so a language can have several scripts
or styles. The centroid with the highest cosine similarity determines the language, unless the text
is much farther from it than that language's training texts of the same length.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, from_json, lit, pmod, xxhash64

from footfall.llm.arrays import RaggedArray, mix64
from footfall.llm.batches import (
    map_batches,
    apply_text_udf,
    iter_chunk_bounds,
    pieces,
    text_digest,
)
from footfall.llm.words import extract_letter_sequences
from footfall.operators.ranking import top_n

UNDETERMINED = "und"

_SLOT_BITS = 14
_NGRAM_SIZES = (1, 2, 3, 4)
_MULTIPLIERS = mix64(np.array(_NGRAM_SIZES, dtype=np.uint64)).astype(np.uint32) | 1
_CHUNK_BYTES = 2**17
_CLUSTERING_STEPS = 10

# Reject texts beyond this multiple of the training texts' 90th-percentile distance.
_REJECTION_FACTOR = 2.0

_PREDICTION_TYPE = pa.struct(
    {"language": pa.string(), "nearest": pa.string(), "score": pa.float64()}
)
_PROFILE_SCHEMA = (
    "lang string, draw double, text_digest binary,"
    " size bigint, slots array<smallint>, counts array<float>"
)


def _count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's hashed n-gram counts and the number of bytes they were counted over."""
    letters = extract_letter_sequences(texts)
    padded = np.append(letters.values, np.zeros(3, np.uint8))
    four_grams = np.ndarray(len(letters.values), "<u4", padded, strides=(1,)).copy()
    slots = [
        (four_grams & np.uint32(256**size - 1)) * multiplier >> (32 - _SLOT_BITS)
        for size, multiplier in zip(_NGRAM_SIZES, _MULTIPLIERS, strict=True)
    ]
    counts = np.empty((len(texts), 2**_SLOT_BITS), dtype=np.float32)
    for row, (start, end) in enumerate(pairwise(letters.bounds.tolist())):
        text_slots = [
            ngrams[start : max(end - trim, start)] for trim, ngrams in enumerate(slots)
        ]
        counts[row] = np.bincount(np.concatenate(text_slots), minlength=2**_SLOT_BITS)
    return counts, letters.sizes


def _iter_tfidf_vectors(
    texts: pa.Array, idf: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield normalised TF-IDF vectors and text sizes, one chunk at a time."""
    for start, end in iter_chunk_bounds(texts, _CHUNK_BYTES):
        counts, sizes = _count_ngrams(texts[start:end])
        yield _apply_tfidf(counts, idf), sizes


def _apply_tfidf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Convert counts to normalised TF-IDF vectors in place, using square-root TF scaling."""
    np.sqrt(counts, out=counts)
    counts *= idf
    return _normalise_rows(counts)


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    rows *= 1 / np.sqrt(np.maximum(np.vecdot(rows, rows), 1e-12))[:, None]
    return rows


def _cosines_to_distances(cosines: np.ndarray) -> np.ndarray:
    """Convert cosines to squared tangents, to which sampling noise adds a multiple of 1 / size."""
    return 1 / np.clip(cosines, 1e-6, 1).astype(np.float64) ** 2 - 1


@dataclass(frozen=True)
class LanguageModel:
    """Centroids labelled by ``languages``, with distance threshold ``near + noise / size``."""

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    near: np.ndarray
    noise: np.ndarray

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the predicted ``language``, ``nearest`` language and cosine ``score``.

        The language is ``und`` if the nearest centroid is beyond its distance threshold. Both are
        ``und``, with a score of 0, if the text is null or has no letters, or if the model is empty.
        Ties go to the language that sorts first.
        """
        return apply_text_udf(self._guesses, _PREDICTION_TYPE, text)

    def _guesses(self, texts: pa.Array) -> pa.StructArray:
        if not self.languages:
            return pa.array(
                [(UNDETERMINED, UNDETERMINED, 0.0)] * len(texts), _PREDICTION_TYPE
            )
        chunks = [
            (rows @ self.centroids.T, sizes)
            for rows, sizes in _iter_tfidf_vectors(texts, self.idf)
        ]
        cosines, sizes = map(np.concatenate, zip(*chunks, strict=True))
        best = cosines.argmax(axis=1)
        scores = cosines.max(axis=1).clip(0, 1)
        accepted = (
            _cosines_to_distances(scores) <= self.near[best] + self.noise[best] / sizes
        )
        has_letter = pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
        nearest = pc.if_else(
            has_letter, pa.array(self.languages).take(best), UNDETERMINED
        )
        columns = [
            pc.if_else(accepted, nearest, UNDETERMINED),
            nearest,
            pc.if_else(has_letter, scores.astype(np.float64).round(5), 0.0),
        ]
        return pa.StructArray.from_arrays(columns, _PREDICTION_TYPE.names)


def fit_languages(
    labelled: DataFrame,
    centroids: int = 4,
    sample_texts: int = 1000,
    max_languages: int = 500,
) -> LanguageModel:
    """Fit a language identification model on the ``text`` and ``lang`` columns.

    Document frequencies are counted over all rows. The centroids are fitted, one task per language,
    on a sample: up to ``sample_texts`` distinct texts for each of the ``max_languages`` most
    frequent languages. Rows with a null label or no letters are ignored, as are other columns.

    Texts are not truncated, but each task receives only their n-gram counts: at most 96 KB per text.
    """
    valid_df = labelled.select("text", "lang").filter(
        r"lang IS NOT NULL AND text RLIKE '\\p{L}'"
    )
    text_counts = valid_df.groupBy("lang").agg(
        expr("approx_count_distinct(text) AS texts")
    )
    top_languages = dict(text_counts.orderBy(desc("texts"), "lang").take(max_languages))

    doc_freqs = np.zeros(2**_SLOT_BITS + 1)
    partial_counts = valid_df.select("text").mapInArrow(
        _count_document_frequencies, "slot bigint, texts bigint"
    )
    slots, counts = partial_counts.groupBy("slot").sum("texts").toArrow()
    doc_freqs[slots.to_numpy()] = counts.to_numpy()
    idf = np.log1p((doc_freqs[-1] + 1) / (doc_freqs[:-1] + 1)).astype(np.float32)

    # Prefilter to an oversized sample to keep all other texts out of the shuffle.
    fractions = {
        lang: min(1.5 * sample_texts / count, 1)
        for lang, count in top_languages.items()
    }
    fraction = from_json(lit(json.dumps(fractions)), "map<string, double>")[col("lang")]
    sample_key = pmod(xxhash64("text"), lit(2**40)) / 2**40
    sampled_df = (
        valid_df.filter(sample_key < fraction)
        .distinct()
        .select("*", sample_key.alias("draw"), text_digest())
    )
    profiles = map_batches(sampled_df, _build_profiles, _PROFILE_SCHEMA)
    fitted = (
        top_n(profiles, ["lang"], ["draw", "text_digest"], sample_texts, "place")
        .groupBy("lang")
        .applyInArrow(
            lambda sample: _fit_language(sample, idf, centroids),
            "lang string, centroid array<float>, near double, noise double",
        )
        .toArrow()
        .sort_by("lang")
    )
    return LanguageModel(
        idf,
        fitted["lang"].to_pylist(),
        RaggedArray.from_arrow(fitted["centroid"]).values.reshape(-1, 2**_SLOT_BITS),
        fitted["near"].to_numpy(),
        fitted["noise"].to_numpy(),
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count a partition's documents per hash slot. An extra final entry holds the total."""
    doc_freqs = np.zeros(2**_SLOT_BITS + 1, dtype=np.int64)
    for chunk in pieces(batches, _CHUNK_BYTES):
        doc_freqs[:-1] += (_count_ngrams(chunk["text"])[0] > 0).sum(
            axis=0, dtype=np.uint16
        )
        doc_freqs[-1] += len(chunk)
    yield pa.record_batch({"slot": np.arange(len(doc_freqs)), "texts": doc_freqs})


def _build_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each text with its size and sparse n-gram counts."""
    for chunk in pieces(batches, _CHUNK_BYTES):
        counts, sizes = _count_ngrams(chunk["text"])
        rows, slots = np.nonzero(counts)
        offsets = np.searchsorted(rows, np.arange(len(chunk) + 1))
        yield (
            chunk.drop_columns("text")
            .append_column("size", pa.array(sizes, pa.int64()))
            .append_column(
                "slots", RaggedArray(slots.astype(np.int16), offsets).to_arrow()
            )
            .append_column(
                "counts", RaggedArray(counts[rows, slots], offsets).to_arrow()
            )
        )


def _fit_language(sample: pa.Table, idf: np.ndarray, count: int) -> pa.Table:
    """Fit up to ``count`` centroids for one language and calibrate its rejection threshold."""
    sample = sample.sort_by("place")
    slots = RaggedArray.from_arrow(sample["slots"])
    sizes = sample["size"].to_numpy()
    counts = np.zeros((len(sample), 2**_SLOT_BITS), dtype=np.float32)
    rows = np.repeat(np.arange(len(sample)), slots.sizes)
    counts[rows, slots.values] = RaggedArray.from_arrow(sample["counts"]).values
    vectors = _apply_tfidf(counts, idf)

    sums = vectors[:count]
    for _ in range(_CLUSTERING_STEPS):
        nearest = (vectors @ _normalise_rows(sums.copy()).T).argmax(axis=1)
        membership = (np.unique(nearest)[:, None] == nearest).astype(np.float32)
        sums = membership @ vectors

    # Leave-one-out distances: exclude each text's own vector from its centroid.
    products = vectors @ sums.T
    squared_norms = np.vecdot(sums, sums) - membership.T * (2 * products - 1)
    distances = _cosines_to_distances(
        ((products - membership.T) / np.sqrt(np.maximum(squared_norms, 1))).max(axis=1)
    )
    baseline = max(np.quantile(distances, 0.1), 0.01)
    noise = max(np.median((distances - baseline) * sizes), 0)
    factor = _REJECTION_FACTOR * max(
        np.quantile(distances / (baseline + noise / sizes), 0.9), 1
    )
    centroids = RaggedArray(
        _normalise_rows(sums).ravel(), np.arange(len(sums) + 1) * sums.shape[1]
    )
    return pa.table(
        {
            "lang": pa.repeat(sample["lang"][0], len(sums)),
            "centroid": centroids.to_arrow(),
            "near": np.full(len(sums), factor * baseline),
            "noise": np.full(len(sums), factor * noise),
        }
    )
