"""Count occurrences of a pattern's context words in a corpus, with or without an identifier."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from footfall.llm.arrays import GOLDEN_GAMMA, RaggedArray
from footfall.llm.batches import map_batches, apply_text_udf, pieces
from footfall.llm.words import normalize_for_tokenization, split_words
from footfall.runtime import materialize

_LETTER_MASK = bytes(value > 127 or bytes([value]).isalpha() for value in range(256))
_SLOT_BITS = 22
_MAX_BUFFERED_CONTEXTS = 2**20
_SURROUNDING_CONTEXT = 3


def _hash_contexts(texts: pa.Array) -> tuple[np.ndarray, RaggedArray]:
    """Hash the unigram, bigram, trigram and skip-gram (words 1 and 3) starting at each word."""
    word_hashes = split_words(normalize_for_tokenization(texts), _LETTER_MASK).hashes()
    padded = np.insert(word_hashes.values, np.repeat(word_hashes.bounds[1:], 3), 0)
    first = padded[:-2]
    second = padded[1:-1]
    third = padded[2:]
    bigrams = first * GOLDEN_GAMMA + second
    return (
        np.stack(
            [
                first,
                bigrams,
                bigrams * GOLDEN_GAMMA + third,
                ~first * GOLDEN_GAMMA + third,
            ]
        ),
        word_hashes,
    )


def _hash_patterns(patterns: pa.Array) -> pa.Array:
    """Return the hash that ``_hash_contexts`` produces wherever each pattern's words occur."""
    word_counts = _hash_contexts(patterns)[1].sizes
    is_skip_gram = np.asarray(pc.match_substring(patterns, " <> ")) & (word_counts == 2)
    filled_patterns = pc.if_else(
        is_skip_gram, pc.replace_substring(patterns, "<>", "word"), patterns
    )
    hashes, word_hashes = _hash_contexts(filled_patterns)
    context_types = np.where(
        is_skip_gram, _SURROUNDING_CONTEXT, word_counts.clip(1, 3) - 1
    )
    return pa.array(
        hashes[
            context_types, word_hashes.bounds[:-1] + 3 * np.arange(len(word_hashes))
        ].view(np.int64)
    )


def _count(
    batches: Iterator[pa.RecordBatch], is_sought: np.ndarray
) -> Iterator[pa.RecordBatch]:
    def count_hashes(buffer: list[np.ndarray]) -> pa.RecordBatch:
        contexts, counts = np.unique(np.concatenate(buffer), return_counts=True)
        return pa.record_batch(
            {"context": contexts.view(np.int64), "occurrences": counts}
        )

    buffer = []
    for chunk in pieces(batches):
        hashes = _hash_contexts(chunk["text"])[0].ravel()
        buffer.append(hashes[is_sought[(hashes >> (64 - _SLOT_BITS)).view(np.int64)]])
        if sum(map(len, buffer)) > _MAX_BUFFERED_CONTEXTS:
            yield count_hashes(buffer)
            buffer = []
    if buffer:
        yield count_hashes(buffer)


def with_occurrences(patterns: DataFrame, documents: DataFrame) -> DataFrame:
    """Add an ``occurrences`` column with the corpus frequency of each ``pattern``'s word sequence.

    Only letters form words. Tasks prefilter candidate contexts with a fixed-size bitmap.
    """
    context_hash = apply_text_udf(_hash_patterns, pa.int64(), "pattern")
    hashed_patterns = materialize(patterns.withColumn("context", context_hash))
    slots = hashed_patterns.selectExpr(
        f"int(shiftrightunsigned(context, {64 - _SLOT_BITS}))"
    ).distinct()
    bitmap = np.zeros(2**_SLOT_BITS, dtype=bool)
    bitmap[slots.toArrow()[0].to_numpy()] = True
    texts = documents.select("text").filter(lit(bool(bitmap.any())))
    count_contexts = partial(_count, is_sought=bitmap)
    counts = (
        map_batches(texts, count_contexts, "context bigint, occurrences bigint")
        .groupBy("context")
        .agg(expr("sum(occurrences) AS occurrences"))
    )
    return (
        hashed_patterns.join(counts, "context", "left")
        .drop("context")
        .fillna(0, "occurrences")
    )
