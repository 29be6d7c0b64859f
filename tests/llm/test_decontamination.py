"""Test benchmark decontamination against a brute-force comparison of all windows and items."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from footfall.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_benchmark_items,
    find_hamming_pairs,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    table,
)
from tests.rows import collect_sorted_rows

ITEM_COLUMNS = {"item_id": pa.int64(), "text": pa.string()}


@pytest.mark.parametrize(
    ("radius", "blocks"), [(0, 4), (3, 4), (11, 4), (19, 5), (24, 8)]
)
def test_finds_all_fingerprints_within_hamming_radius(radius, blocks):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(2**64, size=60, dtype=np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.permutation(64)[: n % 30]) for n in range(600)
    ]
    queries = np.tile(fingerprints, 10) ^ np.array(flip_masks, dtype=np.uint64)
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert np.array_equal(
        find_hamming_pairs(queries, fingerprints, radius, blocks), expected
    )


@pytest.mark.parametrize("portion_bytes", [2**20, 600])
def test_finds_all_matches_meeting_similarity_threshold(spark, portion_bytes):
    rng = random.Random(1)
    items = [
        f"answer the question {generate_text(rng, rng.randint(3, 16), 'a b c')}"
        for _ in range(25)
    ]
    texts = [
        " ".join(
            [
                generate_text(rng, rng.randint(0, 9), "a b c"),
                replace_random_words(rng, item, rng.randint(0, 3)),
            ][:: rng.choice([1, -1])]
        )
        for item in items * 4
    ]
    texts += [item.split(maxsplit=2)[2] for item in items]
    shingles_by_item = [Counter(pairwise(item.split())) for item in items]
    doc_freq = Counter(shingle for shingles in shingles_by_item for shingle in shingles)

    def sum_idf_weights(shingles: Counter) -> int:
        idf = {
            s: math.log1p(25 / max(doc_freq[s], 1)) / math.log1p(25) for s in shingles
        }
        return sum(
            round(8 * idf[shingle]) * count for shingle, count in shingles.items()
        )

    def compute_max_similarity(text: str, shingles: Counter) -> float:
        bigrams = list(pairwise(text.split()))
        size = shingles.total()
        windows = [
            Counter(bigrams[start : start + size])
            for start in range(max(len(bigrams) - size, 0) + 1)
        ]
        return max(
            sum_idf_weights(window & shingles) / sum_idf_weights(window | shingles)
            for window in windows
        )

    corpus = documents(spark, enumerate(texts))
    benchmark = table(spark, ITEM_COLUMNS, enumerate(items))
    actual = collect_sorted_rows(
        find_benchmark_items(corpus, benchmark, MatchConfig(radius=64), portion_bytes)
    )
    expected = [
        (doc_id, item_id, pytest.approx(similarity))
        for doc_id, text in enumerate(texts)
        for item_id, shingles in enumerate(shingles_by_item)
        if (similarity := compute_max_similarity(text, shingles)) >= 0.6
    ]
    assert [row[:3] for row in actual] == expected


def test_finds_copies_at_any_offset_and_keeps_clean_documents(spark):
    rng = random.Random(2)
    items = [f"Große {generate_text(rng, 10 + 5 * n)}." for n in range(8)]
    contaminated_rows = [
        (1, f"{generate_text(rng, 30_000)} {items[1]}"),
        (2, items[2].upper().replace(" ", "!!\n")),
        (
            3,
            f"{generate_text(rng, 7)} {replace_random_words(rng, items[6], 2)} {items[0]} {items[0]}",
        ),
        (4, items[4]),
        (4, items[4]),
        (None, items[5]),
    ]
    clean_rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, generate_text(rng, 5000), items[7][:60], "eyes"],
            start=10,
        )
    )
    corpus = documents(spark, contaminated_rows + clean_rows)
    edge_case_items = [(4, items[4]), (8, None), (9, ""), (10, "Yes.")]
    benchmark = table(spark, ITEM_COLUMNS, [*enumerate(items), *edge_case_items])

    matches = collect_sorted_rows(
        find_benchmark_items(corpus, benchmark, portion_bytes=1000)
    )
    assert [row[:2] for row in matches] == [
        (None, 5),
        (1, 1),
        (2, 2),
        (3, 0),
        (3, 6),
        (4, 4),
        (4, 4),
    ]
    assert matches[1][2:] == (1.0, 0, 30_000, 16)
    assert matches[3][2:] == (1.0, 0, 48, 11)
    clean_df = drop_contaminated(corpus, benchmark, portion_bytes=2000)
    assert clean_df.columns == corpus.columns
    assert collect_sorted_rows(clean_df, "doc_id", "text") == clean_rows


@pytest.mark.parametrize("portion_bytes", [2**20, 40])
def test_finds_short_items_and_items_without_whitespace(spark, portion_bytes):
    items = ["Who wrote Don Quixote?", "中国最长的河流是哪一条？", "Yes.", "?!"]
    texts = [
        "Quiz: who wrote Don Quixote, and when?",
        "请问中国最长的河流是哪一条呢",
        "Oh yes, do.",
    ]
    texts += ["Who wrote this?", "中国的首都是北京。", "yesterday ?!"]
    benchmark = table(spark, ITEM_COLUMNS, enumerate(items))
    matches_df = find_benchmark_items(
        documents(spark, enumerate(texts)), benchmark, portion_bytes=portion_bytes
    )
    assert collect_sorted_rows(matches_df) == [
        (0, 0, 1.0, 0, 1, 4),
        (1, 1, 1.0, 0, 2, 11),
        (2, 2, 1.0, 0, 1, 1),
    ]


def test_default_radius_has_high_recall_on_near_duplicates(spark):
    rng = random.Random(3)
    items = [generate_text(rng, rng.randint(30, 60)) for _ in range(50)]
    near_duplicates = [
        replace_random_words(rng, item, rng.randint(1, 6)) for item in items * 12
    ]
    corpus = documents(
        spark,
        enumerate(
            f"{generate_text(rng, 9)} {text} {generate_text(rng, 9)}"
            for text in near_duplicates
        ),
    )
    benchmark = table(spark, ITEM_COLUMNS, enumerate(items))
    default_matches, exhaustive_matches = (
        set(
            collect_sorted_rows(
                find_benchmark_items(corpus, benchmark, config), "doc_id", "item_id"
            )
        )
        for config in (MatchConfig(), MatchConfig(radius=64))
    )
    assert default_matches <= exhaustive_matches
    assert len(default_matches) >= 0.97 * len(exhaustive_matches) > 450


def test_scans_corpus_once_for_multi_chunk_benchmark(spark):
    rng = random.Random(4)
    rows_read = spark.sparkContext.accumulator(0)
    items = [generate_text(rng, 20) for _ in range(12)]
    texts = [generate_text(rng, 200) for _ in range(300)] + items

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    corpus = documents(spark, enumerate(texts))
    benchmark = table(spark, ITEM_COLUMNS, enumerate(items))
    instrumented_df = corpus.mapInArrow(count_rows_read, corpus.schema)
    matches_df = find_benchmark_items(instrumented_df, benchmark, portion_bytes=700)
    assert collect_sorted_rows(matches_df, "doc_id", "item_id") == [
        (300 + n, n) for n in range(12)
    ]
    assert rows_read.value == len(texts)


def test_empty_inputs_return_no_matches(spark):
    rows = [(1, "one two three four five six")]
    assert find_benchmark_items(
        documents(spark, rows), table(spark, ITEM_COLUMNS, [])
    ).isEmpty()
    assert find_benchmark_items(
        documents(spark, []), table(spark, ITEM_COLUMNS, rows)
    ).isEmpty()
