"""Tests for patience alignment and license detection."""

from __future__ import annotations

import random
import re
from itertools import combinations, pairwise

import pyarrow as pa
import pytest

from footfall.llm.license_texts import TEMPLATES, LicenseTemplate, license_text
from footfall.llm.licenses import LicenseScanner, patience_alignment, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
)
from tests.rows import collect_sorted_rows

FULL_TEXTS = [template for template in TEMPLATES if len(template.text) > 5000]


def _scan_licenses(*texts: str) -> list[list[dict]]:
    return LicenseScanner(TEMPLATES, 0.8).findings(pa.array(texts)).to_pylist()


def test_alignment_is_strictly_increasing_and_pairs_equal_words():
    rng = random.Random(1)
    for _ in range(300):
        text, template = (
            rng.choices("abcdefgh", k=rng.randint(0, 20)) for _ in range(2)
        )
        pairs = patience_alignment(text, template)
        assert all(text[i] == template[j] for i, j in pairs)
        assert all(i < k and j < m for (i, j), (k, m) in pairwise(pairs))
        assert len(patience_alignment(text, text)) == len(text)


def test_alignment_of_unique_words_is_longest_common_subsequence():
    rng = random.Random(2)
    for _ in range(50):
        text = rng.sample(range(9), 9)
        lcs_length = max(
            n for n in range(10) for c in combinations(text, n) if list(c) == sorted(c)
        )
        assert len(patience_alignment(text, list(range(9)))) == lcs_length


def test_aligns_repeated_words_between_anchors():
    text = "x the cat so the dog the end".split()
    template = "the cat the dog the end".split()
    assert patience_alignment(text, template) == [
        (1, 0),
        (2, 1),
        (4, 2),
        (5, 3),
        (6, 4),
        (7, 5),
    ]


def test_distinguishes_each_template_from_similar_licenses():
    texts = [f"Größe — {template.text} ba ko" for template in TEMPLATES]
    for template, text, findings in zip(
        TEMPLATES, texts, _scan_licenses(*texts), strict=True
    ):
        assert [(f["license"], f["coverage"]) for f in findings] == [
            (template.license, 1.0)
        ]
        assert text[findings[0]["start"] : findings[0]["end"]] == template.text.rstrip(
            ".]"
        )


def test_handles_edited_repeated_and_mixed_license_texts():
    edited = (
        TEMPLATES[0]
        .text.replace("any person", "Acme Ltd and staff")
        .replace("\n", "\n * ")
    )
    mixed = "All rights reserved. " * 3 + "THIS IS LICENSED UNDER THE MIT LICENSE"
    shuffled = " ".join(random.Random(3).sample(edited.split(), len(edited.split())))
    near_misses = [
        "Licensed under the Foo License, Version 2.0, not Apache.",
        "All seats reserved.",
    ]
    findings = _scan_licenses(edited, mixed, shuffled, *near_misses)
    assert [f["license"] for f in findings[0]] == ["MIT"]
    assert 0.95 < findings[0][0]["coverage"] < 1
    assert [f["license"] for f in findings[1]] == [
        "MIT",
        *["LicenseRef-All-Rights-Reserved"] * 3,
    ]
    assert findings[2:] == [[], [], []]


@pytest.mark.parametrize(
    ("text", "names"),
    [
        (
            "Licensed under the GNU General Public License, version 3. See section 2.",
            ["GPL-3.0"],
        ),
        (
            "Licensed under the GNU Lesser General Public License, version 2.",
            ["LGPL-2.0"],
        ),
        (
            "Licensed under the GNU Lesser General Public License, version 2.1.",
            ["LGPL-2.1"],
        ),
        ("Licensed under the GNU Affero General Public License, version 2.", []),
        ("Licensed under CC BY-NC 3.0, since release 4.0.", []),
    ],
)
def test_license_name_and_version_must_be_adjacent(text, names):
    assert [finding["license"] for finding in _scan_licenses(text)[0]] == names


@pytest.mark.parametrize("template", FULL_TEXTS, ids=lambda template: template.license)
def test_full_text_matches_only_its_own_license(template):
    full_text = license_text(template.license)
    rng = random.Random(1)
    commented = f"{generate_text(rng, 50)}\n{template.text.replace('\n', '\n # ')} {generate_text(rng, 50)}"
    for findings in _scan_licenses(full_text, template.text, commented):
        assert {finding["license"] for finding in findings} == {template.license}
        assert findings[0]["coverage"] > 0.99


def test_detects_all_related_licenses_in_one_document():
    names = ["GPL-2.0", "LGPL-2.1", "GPL-3.0", "LGPL-3.0", "LGPL-2.0"]
    (findings,) = _scan_licenses(" ".join(map(license_text, names)))
    long_findings = [
        f
        for f in sorted(findings, key=lambda f: f["start"])
        if f["end"] - f["start"] > 5000
    ]
    assert [finding["license"] for finding in long_findings] == names


def test_scan_matches_brute_force_alignment():
    def tokenize(text: str) -> list[str]:
        return re.findall(r"[^\W_]+", text.lower())

    def find_best_match(tokens: list[str]) -> list[tuple]:
        matches = []
        for index, template in enumerate(TEMPLATES):
            pairs = patience_alignment(
                tokens, template_tokens := tokenize(template.text)
            )
            if (coverage := len(pairs) / len(template_tokens)) >= 0.8:
                span = tokens[pairs[0][0] : pairs[-1][0] + 1]
                required_phrases = [
                    " ".join(["", *tokenize(phrase), ""])
                    for phrase in template.marks.split(";")
                ]
                if all(phrase in f" {' '.join(span)} " for phrase in required_phrases):
                    score = coverage * len(pairs) ** 2 / len(span)
                    matches.append((-score, index, template.license, coverage))
        return [match[2:] for match in sorted(matches)[:1]]

    rng = random.Random(5)
    texts = [
        replace_random_words(rng, t.text, len(t.text.split()) // n)
        for t in TEMPLATES
        for n in (7, 30)
    ]
    actual = [
        [(f["license"], f["coverage"]) for f in findings[:1]]
        for findings in _scan_licenses(*texts)
    ]
    assert actual == [find_best_match(tokenize(text)) for text in texts]
    assert len(texts) / 2 < sum(map(len, actual)) < len(texts)


def test_rejects_template_missing_its_required_phrase():
    with pytest.raises(ValueError, match="marks"):
        LicenseScanner([LicenseTemplate("Own", "absent", "Do as you like.")], 0.8)


def test_returns_one_result_per_input_row(spark):
    long_text = (
        f"{generate_text(random.Random(4), 30_000)} Released under the MIT License."
    )
    rows = [
        (None, long_text),
        (1, long_text),
        (1, long_text),
        *enumerate(EDGE_CASE_TEXTS, start=2),
    ]
    assert collect_sorted_rows(
        scan_licenses(documents(spark, rows)), "doc_id", "license", "coverage"
    ) == [(n, "MIT", 1.0) if text is long_text else (n, None, 0.0) for n, text in rows]
    assert scan_licenses(documents(spark, [])).isEmpty()
