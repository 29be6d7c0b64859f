"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Every stage except the last returns all of its input columns, regardless of their names and values.

Texts are evaluated in full, without truncation. A null or empty text passes every filter and is
packed as a single EOS token. Deduplication keeps the smallest ``doc_id`` in each group, and one
copy of identical rows that contain words. Rows with a null ``doc_id`` are never deduplicated, but
are otherwise processed normally. Empty tables produce an empty result, and nothing is classified
as toxic unless the labels include both classes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, zeroifnull

from footfall.llm.decontamination import drop_contaminated
from footfall.llm.near_duplicates import drop_near_duplicates
from footfall.llm.packing import pack_by_retrieval
from footfall.llm.personal_data import redact_personal_data
from footfall.llm.queries import read_table, load_word_encoder
from footfall.llm.toxicity import fit_toxicity
from footfall.runtime import materialize, own_scratch, configure_session, release_unused


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity classifier on all labelled documents and keep documents scoring below 0.5."""
    release_unused(configure_session(spark))
    model = fit_toxicity(
        *(read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    )
    return docs.filter(model.score("text") < 0.5)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at an 80% similarity threshold on five-word shingles."""
    release_unused(configure_session(spark))
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    release_unused(configure_session(spark))
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and adjust ``n_chars``, if present, by the change in length."""
    release_unused(configure_session(spark))
    if "n_chars" not in docs.columns:
        return redact_personal_data(docs)
    text_length = zeroifnull(length("text"))
    masked_df = redact_personal_data(
        docs.withColumn("n_chars", col("n_chars") - text_length)
    )
    return masked_df.withColumn("n_chars", col("n_chars") + text_length)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack related documents into 2,048-token sequences, returned as chunks with token ids."""
    release_unused(configure_session(spark))
    return pack_by_retrieval(docs, load_word_encoder())


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, keeping each output on shared storage until consumed."""
    docs = read_table(spark, sf_dir, "documents")
    cleanup_input = None
    for _, stage in STAGES:
        with own_scratch(spark) as cleanup_intermediates:
            result_df = stage(spark, docs, sf_dir)
        with own_scratch(spark) as cleanup_result:
            docs = materialize(result_df)
        cleanup_intermediates()
        if cleanup_input:
            cleanup_input()
        cleanup_input = cleanup_result
    return docs
