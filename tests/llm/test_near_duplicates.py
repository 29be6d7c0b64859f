"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from footfall.llm.arrays import RaggedArray
from footfall.llm.near_duplicates import (
    EstimatedJaccard,
    ExactJaccard,
    MinHash,
    drop_near_duplicates,
    find_near_duplicates,
    shingle_sets,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
)
from tests.rows import collect_sorted_rows


def _shingles(text: str | None, size: int) -> set[tuple[bytes, ...]]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def _brute_force_clusters(
    rows: list[tuple[int, str | None]], shingle_size: int
) -> list[tuple]:
    shingles = {doc_id: _shingles(text, shingle_size) for doc_id, text in rows}
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    for (a, left), (b, right) in combinations(shingles.items(), 2):
        if left and 100 * len(left & right) >= 80 * len(left | right):
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return sorted(
        (n, len(shingles[n]), min(clusters[n]), min(clusters[n]) == n) for n, _ in rows
    )


def _make_numbered_words(start: int, count: int) -> str:
    return " ".join(f"w{number}" for number in range(start, start + count))


def test_clusters_match_brute_force(spark):
    rng = random.Random(1)
    original = generate_text(rng, 100)
    shared_prefix = generate_text(rng, 60)
    long_text = generate_text(rng, 12_000)
    texts = [
        replace_random_words(rng, original, rng.randint(1, 18)) for _ in range(120)
    ]
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randint(5, 40))}" for _ in range(60)
    ]
    texts += [_make_numbered_words(8 * step, 101) for step in range(25)]
    texts += [
        replace_random_words(rng, long_text, num_edits)
        for num_edits in (300, 300, 500, 700, 800)
    ]
    texts += (
        [generate_text(rng, 30)] * 100
        + EDGE_CASE_TEXTS * 2
        + ["X", "É", "é", "a  B\tc", "A b\nc"]
    )
    # Sharing four of five bigrams meets the 80% threshold exactly; three of four falls below it.
    texts += [
        _make_numbered_words(900, 5),
        _make_numbered_words(900, 6),
        _make_numbered_words(950, 4),
        _make_numbered_words(950, 5),
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))
    rows += rows[:3]

    clusters_df = find_near_duplicates(
        documents(spark, [*rows, (None, original)]), 2, block_members=16
    )
    assert collect_sorted_rows(clusters_df) == _brute_force_clusters(rows, 2)


def _make_templated_texts(
    rng: random.Random, count: int, suffix_lengths: range
) -> list[str]:
    return [
        f"{_make_numbered_words(0, 100)} {generate_text(rng, rng.choice(suffix_lengths))}"
        for _ in range(count)
    ]


def test_templated_page_clusters_match_brute_force(spark):
    rng = random.Random(3)
    texts = _make_templated_texts(rng, 250, range(10, 40))
    texts += [
        f"{text} {generate_text(rng, rng.randint(20, 45))}" for text in texts[:60]
    ]
    texts += [
        f"{texts[100]} {generate_text(rng, rng.randint(10, 40))}" for _ in range(30)
    ]
    rows = list(enumerate(texts))
    clusters_df = find_near_duplicates(documents(spark, rows), 2, block_members=16)
    assert collect_sorted_rows(clusters_df) == _brute_force_clusters(rows, 2)


def test_prunes_templated_pages_before_pairwise_comparison(spark):
    texts = pa.array(_make_templated_texts(random.Random(4), 2000, range(16, 20)))
    shingles = pa.table(
        {"id": range(2000), "payload": shingle_sets(texts, 2).to_arrow()}
    )
    members_df = spark.range(1, 2000).selectExpr(
        "0 AS group", "id", "0L AS pivot", "false AS settled"
    )
    edges_df, unresolved_df = ExactJaccard(80).narrow(
        members_df, spark.createDataFrame(shingles)
    )
    assert edges_df.count() == unresolved_df.count() == 0


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    rng = random.Random(2)
    text = generate_text(rng, 200)
    other_text = generate_text(rng, 200)
    rows = [
        (3, text),
        (3, text),
        (4, replace_random_words(rng, text, 1)),
        (5, other_text),
        (6, ""),
        (7, None),
    ]
    corpus_df = documents(spark, [*rows, (None, text)])
    deduplicated_df = drop_near_duplicates(corpus_df)
    assert deduplicated_df.columns == corpus_df.columns
    assert sorted(str(row.doc_id) for row in deduplicated_df.collect()) == [
        "3",
        "5",
        "6",
        "7",
        "None",
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


@pytest.mark.parametrize("bits", [1, 2, 8])
@pytest.mark.parametrize("shift", [0, 20, 90, 180])
def test_jaccard_estimates_correct_for_random_collisions(bits, shift):
    minhash = MinHash(bits=bits)

    def make_signatures(offset: int) -> RaggedArray:
        texts = pa.array(
            [_make_numbered_words(1000 * n + offset, 180) for n in range(100)]
        )
        return RaggedArray.from_arrow(
            minhash.sketch(shingle_sets(texts, 1)).field("signature")
        )

    estimates = EstimatedJaccard(minhash, 80).estimates(
        make_signatures(0), make_signatures(shift)
    )
    assert np.diag(estimates).mean() == pytest.approx(
        (180 - shift) / (180 + shift), abs=0.02
    )
    assert np.diag(estimates).std() < 0.08


def test_exact_jaccard_spans_multiple_chunks():
    shingles = shingle_sets(
        pa.array([_make_numbered_words(start, 9000) for start in (0, 1000, 1001)]), 1
    )
    assert ExactJaccard(80).matrix(shingles, shingles)[0].tolist() == [
        True,
        True,
        False,
    ]
