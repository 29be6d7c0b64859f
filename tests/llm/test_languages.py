"""Tests for language identification using synthetic languages."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from footfall.llm import languages
from footfall.llm.languages import fit_languages
from tests.llm.corpus import documents, generate_text

# The third language is written in two scripts.
LANGUAGES = [
    ("ba", "ba ko ri tu me sa lin dor"),
    ("sch", "sch ei ung ver keit ä ri"),
    ("two", "zy xu qe wo pa"),
    ("two", "жи ху ке во па"),
]


def _identify_languages(spark, model, texts: list[str | None]) -> list:
    predictions_df = documents(spark, enumerate(texts)).select(
        "doc_id", model.identify("text")
    )
    return [pred for _, pred in sorted(predictions_df.collect())]


def test_identifies_known_languages_and_rejects_unknown(spark):
    rng = random.Random(1)

    def make_examples(count: int) -> list[tuple]:
        return [
            (1, generate_text(rng, rng.randint(5, 200), s), lang)
            for lang, s in LANGUAGES * count
        ]

    edge_case_rows = [(None, None, "xx"), (2, "123", "xx"), (3, "no label", None)]
    labelled_df = documents(
        spark, make_examples(60) * 2 + edge_case_rows, lang=pa.string()
    )
    model = fit_languages(labelled_df, sample_texts=50)
    assert set(model.languages) == {"ba", "sch", "two"}
    assert model.languages.count("two") > 1

    held_out = [*make_examples(25), (1, generate_text(rng, 30_000).upper(), "ba")]
    predictions = _identify_languages(spark, model, [text for _, text, _ in held_out])
    assert [pred.nearest for pred in predictions] == [lang for _, _, lang in held_out]
    assert sum(pred.language == "und" for pred in predictions) <= 2
    assert all(0 < pred.score <= 1 for pred in predictions)

    unknown_texts = [
        generate_text(rng, 80, syllables)
        for syllables in ("θα λο γι", "ba ko fif gug hyh")
    ]
    predictions = _identify_languages(
        spark, model, [*unknown_texts, None, "", "12 ?! 🙂"]
    )
    assert {pred.language for pred in predictions} == {"und"}
    assert [pred.nearest == "und" for pred in predictions] == [
        False,
        False,
        True,
        True,
        True,
    ]
    assert [pred.score for pred in predictions[2:]] == [0, 0, 0]


def test_predictions_match_reference_tf_idf_centroids(spark):
    rng = random.Random(2)
    lang_syllables = {"one": "a b", "two": "a c", "three": "b é"}
    rows = [
        (1, generate_text(rng, 12, lang_syllables[lang]), lang)
        for lang in [*lang_syllables] * 10
    ]
    held_out = [
        f"{generate_text(rng, 8, syllables).title()}!"
        for syllables in [*lang_syllables.values()] * 5
    ]

    def count_ngrams(text: str) -> Counter:
        normalized = f" {' '.join(re.findall(r'[^\W\d_]+', text.lower()))} ".encode()
        ends = range(len(normalized) + 1)
        return Counter(
            normalized[end - n : end] for n in (1, 2, 3, 4) for end in ends[n:]
        )

    def l2_normalize(vectors: np.ndarray) -> np.ndarray:
        return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

    bags = [count_ngrams(text) for text in [*(text for _, text, _ in rows), *held_out]]
    counts = np.array(
        [[bag[ngram] for ngram in sorted(set().union(*bags))] for bag in bags]
    )
    vectors = l2_normalize(
        np.sqrt(counts) * np.log1p(31 / ((counts[:30] > 0).sum(axis=0) + 1))
    )
    similarities = (
        vectors[30:] @ l2_normalize(vectors[:30].reshape(10, 3, -1).sum(axis=0)).T
    )

    model = fit_languages(documents(spark, rows, lang=pa.string()), centroids=1)
    predictions = _identify_languages(spark, model, held_out)
    assert [pred.nearest for pred in predictions] == [
        [*lang_syllables][n] for n in similarities.argmax(axis=1)
    ]
    # The model hashes its n-grams, so allow for a few hash collisions.
    assert [pred.score for pred in predictions] == pytest.approx(
        similarities.max(axis=1), abs=0.005
    )


def test_uses_full_long_texts_without_sending_them_to_fit_task(spark, monkeypatch):
    original_fit = languages._fit_language

    def fit_with_size_limit(sample, *args):
        if sample.nbytes > 2**17 * len(sample):
            raise MemoryError(sample.nbytes)
        return original_fit(sample, *args)

    monkeypatch.setattr(languages, "_fit_language", fit_with_size_limit)
    # The two training texts differ only after the first megabyte.
    prefix = "ba ko ri " * 120_000
    suffixes = {"early": "zy xu qe ", "late": "жи ху ке "}
    rows = [(1, prefix + suffix * 5000, lang) for lang, suffix in suffixes.items()]
    model = fit_languages(documents(spark, rows, lang=pa.string()))
    assert [
        pred.nearest for pred in _identify_languages(spark, model, [*suffixes.values()])
    ] == [*suffixes]


def test_handles_ties_and_empty_training_data(spark):
    tied_df = documents(spark, [(1, "same", "b"), (2, "same", "a")], lang=pa.string())
    assert (
        _identify_languages(spark, fit_languages(tied_df), ["same"])[0].nearest == "a"
    )
    untrained_model = fit_languages(documents(spark, [], lang=pa.string()))
    assert _identify_languages(spark, untrained_model, ["word"]) == [
        ("und", "und", 0.0)
    ]
    assert _identify_languages(spark, untrained_model, []) == []
