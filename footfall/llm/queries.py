"""Queries that run the operators with production settings on a folder of ``<table>.parquet``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, crc32, expr, length

from footfall.llm.cross_entropy import cross_entropy_difference
from footfall.llm.decontamination import find_benchmark_items
from footfall.llm.divergence import audit_sources
from footfall.llm.inner_products import quantize_embeddings, top_inner_products
from footfall.llm.languages import fit_languages
from footfall.llm.licenses import scan_licenses
from footfall.llm.mentions import BASE_KINDS, OTHER_KIND
from footfall.llm.near_duplicates import find_near_duplicates
from footfall.llm.packing import pack_by_retrieval
from footfall.llm.personal_data import find_personal_data
from footfall.llm.quality import fit_quality
from footfall.llm.tokens import Encoder
from footfall.llm.toxicity import fit_toxicity
from footfall.llm.warc_reader import read_warc, resolve_revisits
from footfall.llm.warc_writer import base32_sha1, write_warc
from footfall.operators.joins import fits_broadcast, join_lookup
from footfall.runtime import materialize, configure_session, create_scratch_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table."""
    return configure_session(spark).read.parquet(f"{folder}/{name}.parquet")


def _with_label(documents: DataFrame, folder: str, label_col: str) -> DataFrame:
    """Left-join a column from ``labels``, materializing the result if the join needs a shuffle."""
    labels = read_table(documents.sparkSession, folder, "labels").select(
        "doc_id", label_col
    )
    texts = documents.select("doc_id", "text")
    if fits_broadcast(labels):
        return texts.join(broadcast(labels), "doc_id", "left")
    return materialize(join_lookup(texts, labels, ["doc_id"], "left"))


def load_word_encoder(tokenizer_folder: str | None = None) -> Encoder:
    """Load the word-level BPE vocabulary from a folder, by default ``$TOKENIZER_DIR``."""
    path = Path(tokenizer_folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return Encoder.from_file(path, end_id=1, by_word=True)


def expected_sql(query: str) -> str:
    """Return the DuckDB SQL for a query's expected result (only for queries expressible in SQL)."""
    return Path(__file__).with_name(f"{query}.sql").read_text()


def _is_in_fold(fold: int, num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def _predict_held_out(
    documents: DataFrame, held_out: Column, score: Column
) -> DataFrame:
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", expr("int(score >= 0.5)"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents at 80% word-bigram similarity and mark one per cluster to keep."""
    return find_near_duplicates(
        read_table(spark, folder, "documents"), shingle_words=2, percent=80
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack related documents into 2,048-token sequences and return each chunk's position."""
    return pack_by_retrieval(
        read_table(spark, folder, "documents"), load_word_encoder()
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "relevance",
    )


def cross_entropy_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document by cross-entropy difference.

    Higher scores mean a document is closer to the overall corpus than to its high-quality subset.
    """
    documents = _with_label(read_table(spark, folder, "documents"), folder, "quality")
    return cross_entropy_difference(documents, is_target=col("quality") == 1)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 10 neighbors by inner product for every 100th embedding."""
    vectors = quantize_embeddings(read_table(spark, folder, "embeddings"), scale=1024)
    return top_inner_products(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, with a fifth of the labels held out for evaluation."""
    documents = read_table(spark, folder, "documents")
    held_out = _is_in_fold(0, 5)
    model = fit_toxicity(
        documents, read_table(spark, folder, "labels").filter(~held_out)
    )
    return _predict_held_out(documents, held_out, model.score("text"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip the pages through WARC files and return each page's record metadata."""
    warc_path = f"{create_scratch_folder(spark, 'archives')}/pages"
    write_warc(read_table(spark, folder, "pages"), warc_path, revisit_bytes=0)
    return resolve_revisits(
        read_warc(spark, warc_path),
        page_id=col("headers")["page-id"].cast("long"),
        payload_bytes=length("payload").cast("long"),
        payload_digest=base32_sha1("payload"),
    ).selectExpr(
        "own.page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        "IF(record_type = 'revisit', original.page_id, NULL) AS refers_to",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify each document's language, with a quarter of the labels held out for evaluation."""
    documents = read_table(spark, folder, "documents")
    held_out = _is_in_fold(2, 4)
    pred = fit_languages(documents.filter(~held_out)).identify("text")
    return documents.select(
        "doc_id", held_out.alias("held_out"), pred.alias("guess")
    ).selectExpr(
        "doc_id",
        "held_out",
        "guess.nearest AS lang_pred",
        "guess.score",
        "guess.language <> guess.nearest AS rejected",
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return the counts and spans of personal data (PII) in each document."""

    def format_spans_sql(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    base_spans = f"filter(spans, s -> s.kind <> '{OTHER_KIND}')"
    return find_personal_data(read_table(spark, folder, "documents")).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in BASE_KINDS
        ),
        f"sha2({format_spans_sql(base_spans)}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses detected in each document, with their location and match coverage."""
    return scan_licenses(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """List the benchmark items that documents contain, verbatim or lightly edited."""
    benchmark = read_table(spark, folder, "benchmark")
    return find_benchmark_items(read_table(spark, folder, "documents"), benchmark)


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """For each source, rank the most divergent sources and its 50 most overrepresented terms."""
    return audit_sources(read_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality, with a third of the labels held out for evaluation."""
    documents = read_table(spark, folder, "documents")
    held_out = _is_in_fold(1, 3)
    model = fit_quality(
        documents, read_table(spark, folder, "labels").filter(~held_out)
    )
    return _predict_held_out(documents, held_out, model.score("text"))
