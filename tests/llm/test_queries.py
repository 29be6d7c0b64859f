"""Tests for the built-in queries on sample data against reference SQL, Python or held-out labels."""

from __future__ import annotations

import hashlib
import re
import zlib

import duckdb
import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from footfall.llm import queries
from tests.llm.test_personal_data import find_reference_spans
from tests.rows import collect_sorted_rows


@pytest.fixture(scope="module")
def folder(sample_data) -> str:
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="module")
def beside_documents(spark, folder):
    documents_pdf = pd.read_parquet(f"{folder}/documents.parquet")
    labelled_pdf = documents_pdf.merge(
        pd.read_parquet(f"{folder}/labels.parquet"), how="left"
    )

    def run_and_join(query) -> pd.DataFrame:
        result_pdf = query(spark, folder).toArrow().to_pandas()
        assert set(result_pdf["doc_id"]) == set(documents_pdf["doc_id"])
        return result_pdf.merge(labelled_pdf)

    return run_and_join


def _pairwise_auc(positive_scores: pd.Series, negative_scores: pd.Series) -> float:
    return (positive_scores.to_numpy()[:, None] > negative_scores.to_numpy()).mean()


@pytest.mark.parametrize(
    "name",
    [
        "near_duplicate_classes",
        "nearest_embeddings",
        "archived_pages",
        "source_divergence",
    ],
)
def test_query_matches_reference_sql(spark, folder, name):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'"
            )
        expected = connection.sql(queries.expected_sql(name)).to_arrow_table()
    actual_df = getattr(queries, name)(spark, folder)
    expected_df = spark.createDataFrame(expected)
    assert actual_df.dtypes == expected_df.dtypes
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df) != []


def test_piece_checksums_match_token_ids(beside_documents):
    pieces_pdf = beside_documents(queries.packed_pieces)
    tokenizer = Tokenizer.from_str(queries.load_word_encoder().definition)
    for (_, text), doc_pieces_pdf in pieces_pdf.groupby(["doc_id", "text"]):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        assert doc_pieces_pdf["length"].sum() == len(ids)
        for piece in doc_pieces_pdf.itertuples():
            assert piece.ids_crc32 == zlib.crc32(
                ids[piece.start : piece.start + piece.length]
            )
    assert (
        pieces_pdf["length"].sum() > 0.995 * 2048 * pieces_pdf["sequence_id"].nunique()
    )


def test_low_quality_documents_have_higher_cross_entropy_scores(beside_documents):
    by_quality = dict(
        list(beside_documents(queries.cross_entropy_scores).groupby("quality"))
    )
    assert _pairwise_auc(by_quality[0]["score"], by_quality[1]["score"]) > 0.75


def test_predicts_toxicity_of_held_out_documents(beside_documents):
    scores_pdf = beside_documents(queries.toxicity_scores)
    assert list(scores_pdf["held_out"]) == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in scores_pdf["doc_id"]
    ]
    assert scores_pdf["score"].between(0, 1).all()
    held_out_pdf = scores_pdf[scores_pdf["held_out"]].dropna()
    by_label = dict(list(held_out_pdf.groupby("toxic")))
    assert _pairwise_auc(by_label[1]["score"], by_label[0]["score"]) > 0.95
    assert (held_out_pdf["predicted"] == held_out_pdf["toxic"]).mean() > 0.95


def test_predicts_quality_of_held_out_documents(beside_documents):
    scores_pdf = beside_documents(queries.quality_scores)
    assert list(scores_pdf["held_out"]) == [
        zlib.crc32(b"%d" % n) % 3 == 1 for n in scores_pdf["doc_id"]
    ]
    assert scores_pdf["score"].between(0, 1).all()
    held_out_pdf = scores_pdf[scores_pdf["held_out"]].dropna()
    by_label = dict(list(held_out_pdf.groupby("quality")))
    assert _pairwise_auc(by_label[1]["score"], by_label[0]["score"]) > 0.98
    assert (held_out_pdf["predicted"] == held_out_pdf["quality"]).mean() > 0.96


def test_predicts_language_of_held_out_documents(beside_documents):
    held_out_pdf = beside_documents(queries.document_languages).query("held_out")
    assert all(zlib.crc32(b"%d" % n) % 4 == 2 for n in held_out_pdf["doc_id"])
    assert (held_out_pdf["lang_pred"] == held_out_pdf["lang"]).mean() > 0.98
    assert held_out_pdf["rejected"].mean() < 0.1


def test_personal_data_includes_all_base_spans(beside_documents):
    for row in beside_documents(queries.personal_data_spans).itertuples():
        spans = find_reference_spans(row.text)
        serialized_spans, kinds = [":".join(map(str, span)) for span in spans], [
            span[0] for span in spans
        ]
        counts = [kinds.count(kind) for kind in ("email", "ip", "card", "phone")]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == counts
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))


def test_detects_license_notices_without_false_positives(beside_documents):
    findings_pdf = beside_documents(queries.license_findings)
    has_notice = findings_pdf["text"].str.contains(
        "licensed under|released under|all rights", case=False
    )
    assert has_notice.any() and findings_pdf["license"].notna().equals(has_notice)


def test_detects_all_verbatim_benchmark_items(spark, folder):
    def load_normalized_texts(table_name: str, id_col: str) -> dict[int, str]:
        pdf = pd.read_parquet(f"{folder}/{table_name}.parquet")
        words = [re.findall(r"\w+", text.casefold()) for text in pdf["text"]]
        return dict(zip(pdf[id_col], map(" ".join, words), strict=True))

    texts = load_normalized_texts("documents", "doc_id")
    items = load_normalized_texts("benchmark", "item_id")
    expected_pairs = sorted(
        (n, m) for n in texts for m in items if items[m] in texts[n]
    )
    leaks_df = queries.benchmark_leaks(spark, folder).where("similarity = 1")
    assert collect_sorted_rows(leaks_df, "doc_id", "item_id") == expected_pairs != []
