"""Test term counts and the source divergence audit against a pure-Python reference."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from footfall.llm.divergence import AuditConfig, TileConfig, audit_sources
from footfall.llm.term_counts import partial_term_counts, radix_argsort
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.rows import collect_sorted_rows

COLUMNS = {"lang": pa.string(), "source": pa.string()}
# Terms on both sides of each bucket-width boundary, differing only in their last byte or in length.
EDGE_TERMS = " ".join(
    "q" * size + suffix for size in (6, 7, 8, 15, 16, 31, 32, 64) for suffix in "aBé"
)


def _terms(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def _brute_force_divergence(rows: list[tuple], config: AuditConfig) -> list[tuple]:
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freq = defaultdict(Counter)
    for _, text, lang, source in rows:
        counts[lang or ""][source or ""].update(_terms(text))
        doc_freq[lang or ""].update(set(_terms(text)))

    def compute_distribution(term_freq: Counter, vocab: list[str]) -> dict[str, int]:
        total = sum(term_freq[term] + config.smoothing for term in vocab)
        return {
            term: 1 + config.scale * (term_freq[term] + config.smoothing) // total
            for term in vocab
        }

    result = []
    for lang, source_counts in counts.items():
        vocab = [
            term for term, n in doc_freq[lang].items() if n >= config.min_documents
        ]
        overall = compute_distribution(sum(source_counts.values(), Counter()), vocab)
        by_source = {
            source: compute_distribution(term_freq, vocab)
            for source, term_freq in source_counts.items()
        }
        for source, p in by_source.items():
            distances = {
                other: sum(abs(p[t] - q[t]) for t in vocab)
                for other, q in by_source.items()
            }
            del distances[source]
            overrepresented = {
                t: p[t] - overall[t]
                for t in vocab
                if source_counts[source][t] and p[t] > overall[t]
            }
            for part, values, limit in (
                ("pair", distances, None),
                ("term", overrepresented, config.top_terms),
            ):
                ranked = sorted(
                    values.items(), key=lambda entry: (-entry[1], entry[0].encode())
                )
                result += [
                    (lang, source, part, *entry, rank)
                    for rank, entry in enumerate(ranked[:limit], 1)
                ]
    return sorted(result)


def _make_rows() -> list[tuple]:
    rng = random.Random(1)
    syllables_by_source = {
        "big": "a b",
        "Z": "a c",
        "é": "b Ä",
        "🙂": "c A",
        "～": "a b c",
        "": "a",
        None: "b",
    }
    sources = rng.choices(list(syllables_by_source), [6, 1, 1, 1, 1, 1, 1], k=200)
    rows = [
        (
            generate_text(rng, rng.randint(1, 40), syllables_by_source[source]),
            rng.choice(["en", "de", None]),
            source,
        )
        for source in sources
    ]
    rows += [
        (text, "en", "odd")
        for text in [*EDGE_CASE_TEXTS, EDGE_TERMS, "a@b[c`d{e_f1g"] * 4
    ]
    rows += [
        ("123", "en", "silent"),
        ("rare", "xx", "one"),
        (None, "xx", "two"),
        ("", "yy", "s"),
    ]
    rows += [("aa ab", "de", source) for source in ("twin 1", "twin 2")]
    return [(index % 50 or None, *row) for index, row in enumerate(rows)]


def test_radix_argsort_is_stable_and_groups_equal_rows():
    rng = np.random.default_rng(1)
    rows = rng.integers(2**64, size=(40, 2), dtype=np.uint64)[
        rng.integers(40, size=900)
    ]
    assert radix_argsort(rows).tolist() == np.lexsort(rows.T).tolist()


@pytest.mark.parametrize("held_bytes", [1, 2**20])
def test_term_counts_are_independent_of_flush_threshold(spark, held_bytes):
    rows = [
        *_make_rows(),
        *[(0, generate_text(random.Random(2), 80_000, "a b c"), "en", "long")] * 4,
    ]
    term_freq, doc_freq = Counter(), Counter()
    for _, text, lang, _ in rows:
        term_freq.update((lang or "", term) for term in _terms(text))
        doc_freq.update((lang or "", term) for term in {"", *_terms(text)})
    counts_df = partial_term_counts(
        documents(spark, rows, **COLUMNS), ["lang"], held_bytes
    )
    assert collect_sorted_rows(counts_df.groupBy("lang", "term").sum()) == sorted(
        (*key, term_freq[key], count) for key, count in doc_freq.items()
    )


@pytest.mark.parametrize("tile", [TileConfig(), TileConfig(sources=3, terms=7)])
def test_audit_matches_brute_force(spark, tile):
    rows = _make_rows()
    config = AuditConfig(min_documents=4, top_terms=12)
    actual = collect_sorted_rows(
        audit_sources(documents(spark, rows, **COLUMNS), config, tile)
    )
    assert actual == _brute_force_divergence(rows, config)
    assert ("xx", "one", "pair", "two", 0, 1) in actual


def test_share_is_exact_when_intermediate_exceeds_int64(spark):
    count, total = 10**13 + 1, 3 * 10**13
    df = spark.sql(f"SELECT {count}L AS n, {total}L AS total, 7L AS vocabulary")
    expected = 1 + 10**9 * (count + 5) // (total + 35)
    assert collect_sorted_rows(df.selectExpr(AuditConfig().share("n", "total"))) == [
        (expected,)
    ]


def test_empty_input_returns_no_rows(spark):
    assert audit_sources(documents(spark, [], **COLUMNS)).collect() == []
