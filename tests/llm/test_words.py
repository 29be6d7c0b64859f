"""Test the array helpers against plain Python reference implementations."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm.arrays import RaggedArray
from footfall.llm.batches import iter_chunk_bounds, group_batches_by_key
from footfall.llm.words import (
    WordCache,
    tokenize_alphanumeric,
    shingles,
    tokenize_whitespace,
)

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)
texts = st.lists(
    st.none() | st.text("aaaaaaaB7é漢\x00.— \n\x0b ", max_size=60), max_size=6
)


def _same_partition(hashes: np.ndarray, values: list) -> bool:
    pairs = set(zip(hashes.tolist(), values, strict=True))
    return len(pairs) == len(set(values)) == len(set(hashes.tolist()))


@hypothesis_settings
@given(texts, st.integers(1, 5))
def test_shingle_hashes_match_iff_tokens_match(texts, size):
    column = pa.array(["cut off", *texts], pa.string())[1:]
    tokenized = [re.findall(r"[^ \t-\r]+", text or "") for text in texts]
    expected = [
        [
            tuple(tokens[i : i + size])
            for i in range(max(len(tokens) - size + 1, bool(tokens)))
        ]
        for tokens in tokenized
    ]
    actual = shingles(tokenize_whitespace(column).hashes(), size)
    assert actual.sizes.tolist() == [len(row) for row in expected]
    assert _same_partition(
        actual.values, [shingle for row in expected for shingle in row]
    )


@hypothesis_settings
@given(texts)
def test_tokenize_alphanumeric_returns_tokens_and_spans(texts):
    tokens = tokenize_alphanumeric(pa.array(texts, pa.string()))
    for i, text in enumerate(texts):
        matches = list(re.finditer(r"\w+", text or ""))
        token_indices = np.arange(*tokens.bounds[i : i + 2])
        assert tokens.strings(token_indices).to_pylist() == [
            match[0].lower() for match in matches
        ]
        assert list(zip(*tokens.character_spans(i), strict=True)) == [
            m.span() for m in matches
        ]


@hypothesis_settings
@given(st.lists(st.lists(st.integers(0, 3))))
def test_tally_and_reduce_operate_per_row(rows):
    ragged = RaggedArray.from_arrow(pa.array(rows, pa.list_(pa.int64())))
    distinct, counts = ragged.tally()
    assert distinct.to_arrow().to_pylist() == [sorted(set(row)) for row in rows]
    assert counts.tolist() == [
        n for row in rows for _, n in sorted(Counter(row).items())
    ]
    assert ragged.reduce(np.add, ragged.values).tolist() == [sum(row) for row in rows]


@hypothesis_settings
@given(
    st.lists(st.lists(st.integers(0, 2**63 - 1) | st.sampled_from([127, 128, 2**56])))
)
def test_varints_round_trip(rows):
    encoded = RaggedArray.from_arrow(pa.array(rows, pa.list_(pa.int64()))).to_varints()
    assert RaggedArray.from_varints(encoded).to_arrow().to_pylist() == rows


@hypothesis_settings
@given(st.lists(texts, max_size=4))
def test_word_cache_stays_correct_under_eviction(batches):
    cache = WordCache(RaggedArray.from_bytes, np.uint8, bits=2)
    for batch in batches:
        actual = cache(tokenize_whitespace(pa.array(batch, pa.string())))
        expected = [b"".join((text or "").encode().split()) for text in batch]
        assert [actual[i].tobytes() for i in range(len(batch))] == expected


def test_chunks_cover_all_rows_and_key_groups_span_batches():
    bounds = list(
        iter_chunk_bounds(pa.array(["x" * 700, None, "", "x" * 5000, "x"]), 1000)
    )
    assert [row for start, end in bounds for row in range(start, end)] == list(range(5))
    assert len(bounds) > 1

    batch_keys = [[1, 1, 2], [], [2], [2, 3]]
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())}) for keys in batch_keys
    ]
    assert [
        group["key"].to_pylist() for group in group_batches_by_key(batches, "key")
    ] == [[1, 1], [2, 2, 2], [3]]
