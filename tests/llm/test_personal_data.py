"""Tests for PII detection: base types against reference regexes, and pattern bootstrapping.

All addresses, numbers and keys in this file are synthetic test data.
"""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest

from footfall.llm.contexts import with_occurrences
from footfall.llm.mentions import find_base_spans, find_mentions
from footfall.llm.personal_data import (
    BootstrapConfig,
    find_personal_data,
    redact_personal_data,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, table
from tests.rows import collect_sorted_rows


def _passes_luhn(digits: str) -> bool:
    doubled = "".join(str(int(d) * (1 + i % 2)) for i, d in enumerate(reversed(digits)))
    return sum(map(int, doubled)) % 10 == 0


def find_reference_spans(text: str) -> list[tuple[str, int, int]]:
    """Return spans of the base PII types using standard regexes and validity checks."""
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, _: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda _, d: 12 <= len(d) <= 19 and _passes_luhn(d),
        ),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda _, digits: 9 <= len(digits) <= 15),
    }
    spans = [
        (kind, *match.span())
        for kind, (regex, is_valid) in rules.items()
        for match in re.finditer(regex, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_spans_match_reference_regexes():
    rng = random.Random(1)
    parts = [
        *"a@._+- ()é٣🙂0",
        "@b.c",
        "1.",
        "255.",
        "256.",
        "007",
        "4111 1111 ",
        "1111",
        "+49",
    ]
    seen_kinds = set()
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 25)))
        assert find_base_spans(text) == find_reference_spans(text)
        seen_kinds.update(span[0] for span in find_base_spans(text))
    assert seen_kinds == {"email", "ip", "card", "phone"}


def test_scans_long_repetitive_texts_in_linear_time():
    texts = [
        "a" * 300_000 + " @",
        "1" * 300_000,
        "a-" * 100_000 + " 1",
        "1." * 3 + "0" * 300_000,
    ]
    results = find_mentions(pa.array(texts)).to_pylist()
    assert [[m["kind"] for m in mentions] for mentions in results] == [
        [],
        ["identifier"],
        [],
        ["ip"],
    ]


def test_confidence_propagates_from_seeds_through_patterns_to_new_identifiers(spark):
    local_numbers = [f"(555) 010-{number}" for number in range(1000, 1006)]
    texts = [f"Call me at +1 555 010 {number}" for number in range(2000, 2040)]
    texts += [f"Call me at {number}" for number in local_numbers]
    texts += [
        f"Pager: {value}"
        for value in [*local_numbers, "+1 555 010 2000", "+1 555 010 2001"]
    ]
    texts += ["Pager: PG-77120", "Ask PG-77120", "Build +1 555 010 2000"]
    texts += [f"Build {number}" for number in range(900_000, 900_010)]
    texts += ["Part 10.0.0.1"] * 100 + ["Part AB-1234"]
    spans_by_doc = dict(
        collect_sorted_rows(
            find_personal_data(documents(spark, enumerate(texts))), "doc_id", "spans"
        )
    )

    discovered = {
        (texts[doc_id][span["start"] : span["end"]], span["pattern"].split()[-2])
        for doc_id, spans in spans_by_doc.items()
        for span in spans
        if span["kind"] == "identifier"
    }
    assert discovered == {
        ("PG-77120", ":"),
        *((number, "at") for number in local_numbers),
    }
    assert len(spans_by_doc[texts.index("Ask PG-77120")]) == 1


def test_redacts_invalid_values_only_with_high_confidence_pattern(spark):
    texts = [f"Host 10.0.0.{number}" for number in range(60)]
    texts += [f"via 10.0.1.{number}" for number in range(16)]
    to_redact = ["Host 10.0.0.256", "via PG-77120"]
    to_preserve = ["via 4111111111111112", "via 1.2.3.400"]
    redacted_df = redact_personal_data(
        documents(spark, enumerate(to_redact + to_preserve + texts))
    )
    results = [text for _, text in collect_sorted_rows(redacted_df, "doc_id", "text")]
    assert results[:4] == ["Host [IDENTIFIER]", "via [IDENTIFIER]", *to_preserve]


def test_confidence_propagation_matches_reference_loop(spark):
    rng = random.Random(2)
    graph = {f"p{n}": {n + rng.randrange(12) for _ in range(9)} for n in range(40)}
    known = dict.fromkeys(range(20), 1.0)
    for _ in range(3):
        discovered = {}
        for instances in graph.values():
            confidence = sum(known.get(n, 0) for n in instances) / (len(instances) + 1)
            if round(confidence, 9) >= 0.25 and len(instances & known.keys()) >= 3:
                discovered |= {
                    n: max(confidence, discovered.get(n, 0))
                    for n in instances - known.keys()
                }
        known |= discovered
    edges = [
        (pattern, n, False) for pattern, instances in graph.items() for n in instances
    ]
    columns = {"pattern": pa.string(), "instance": pa.int64(), "lookalike": pa.bool_()}
    seeds_df = spark.range(20).toDF("instance")
    propagated_df = BootstrapConfig(min_confidence=0.25).spread(
        table(spark, columns, edges), seeds_df
    )
    assert discovered and dict(
        collect_sorted_rows(propagated_df, "instance", "confidence")
    ) == pytest.approx(known)


def test_counts_pattern_word_occurrences_across_all_texts(spark):
    texts = [
        "Call me at home. Call me, at once!",
        "call",
        "me at",
        "see this too",
        None,
    ]
    expected_counts = {
        "call me at <>": 2,
        "me at <>": 3,
        "call : <>": 3,
        "see <> too": 1,
        "<> me too": 0,
    }
    patterns_df = table(spark, {"pattern": pa.string()}, zip(expected_counts))
    occurrences_df = with_occurrences(patterns_df, documents(spark, enumerate(texts)))
    assert (
        dict(collect_sorted_rows(occurrences_df, "pattern", "occurrences"))
        == expected_counts
    )


def test_discovers_identifiers_from_specific_contexts_but_not_common_words(spark):
    rng = random.Random(3)
    contexts = ["reach me on", "Mobile:", "her number is"]

    def wrap_in_prose(phrase: str) -> str:
        prefix, suffix = (
            " und ".join(generate_text(rng, 12).split()) for _ in range(2)
        )
        return f"{prefix} {phrase} {suffix}"

    seeds = [f"+49 30 555 {number}" for number in range(1000, 1150)]
    local_numbers = [f"(030) 555-{number}" for number in range(2000, 2020)]
    phrases = [f"{rng.choice(contexts)} {value}" for value in seeds + local_numbers]
    phrases += [f"{word} 10.0.1.{n}" for word in ("the", "und") for n in range(40)]
    phrases += [
        "the COVID-19 pandemic",
        "the ISO-9001 standard",
        "und COVID-19",
        "und RFC-4648",
    ]
    texts = [wrap_in_prose(phrase) for phrase in phrases]
    pii_df = find_personal_data(documents(spark, enumerate(texts)))
    spans_df = pii_df.selectExpr("doc_id", "inline(spans)").filter(
        "kind = 'identifier'"
    )
    assert [
        texts[n][a:b]
        for n, a, b in collect_sorted_rows(spans_df, "doc_id", "start", "end")
    ] == local_numbers


def test_redaction_modifies_only_detected_spans(spark):
    cases = [
        ("🙂 a@b.org, 10.0.0.1 or 4111 1111 1111 1111.", "🙂 [EMAIL], [IP] or [CARD]."),
        ("10.0.0.1@b.org has key K-123456", "[EMAIL] has key [IDENTIFIER]"),
        ("é" * 100_000 + " +49 30 1234567", "é" * 100_000 + " [PHONE]"),
        *((text, text) for text in [*EDGE_CASE_TEXTS, "Version 2.0 of 999.1.1.1"]),
    ]
    rows = [
        (None, *cases[0]),
        (0, *cases[0]),
        *((n, *case) for n, case in enumerate(cases)),
    ]
    corpus_df = documents(spark, rows, row=pa.string())
    seeds_df = table(spark, {"value": pa.string()}, [("K-123456",)])
    redacted_df = redact_personal_data(corpus_df, seeds=seeds_df)
    assert redacted_df.columns == corpus_df.columns
    assert collect_sorted_rows(redacted_df, "doc_id", "text") == [
        (n, expected) for n, _, expected in rows
    ]


def test_empty_input_returns_no_rows(spark):
    assert redact_personal_data(documents(spark, [])).isEmpty()
