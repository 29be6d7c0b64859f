"""Tests that each pipeline stage affects only the records it targets."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from footfall.runtime import materialize
from tests.llm.corpus import documents, replace_random_words, generate_text
from tests.rows import collect_sorted_rows

COLUMNS = {"lang": pa.string(), "source": pa.string(), "n_chars": pa.int64()}


def _write_inputs(
    spark, input_dir, texts: dict, toxic_by_id: dict[int, int], items: list[str]
) -> str:
    rows = [
        (doc_id, text, None, None, len(text or "")) for doc_id, text in texts.items()
    ]
    documents(spark, rows + rows[:1], **COLUMNS).write.parquet(
        f"{input_dir}/documents.parquet"
    )
    labels = {
        "doc_id": pa.array(toxic_by_id, pa.int64()),
        "toxic": pa.array(toxic_by_id.values(), pa.int32()),
    }
    pq.write_table(pa.table(labels), input_dir / "labels.parquet")
    benchmark = {
        "item_id": pa.array(range(len(items)), pa.int64()),
        "text": pa.array(items, "str"),
    }
    pq.write_table(pa.table(benchmark), input_dir / "benchmark.parquet")
    return str(input_dir)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    rng = random.Random(1)
    benchmark_item = generate_text(rng, 25)
    texts = {n: generate_text(rng, 150) for n in range(100)} | {
        100: None,
        101: "",
        None: generate_text(rng, 9),
    }
    texts[600] = generate_text(rng, 30_000)
    # The insults and the email address are synthetic test data.
    toxic_texts = {
        n: f"{generate_text(rng, 70)} nitwit {generate_text(rng, 70)}"
        for n in range(200, 240)
    }
    duplicates = {300: texts[1], 301: replace_random_words(rng, texts[2], 1)}
    texts |= (
        toxic_texts
        | duplicates
        | {
            400: f"{generate_text(rng, 90)} {benchmark_item}",
            500: "Write to me@example.org.",
        }
    )
    labels = {n: int(n in toxic_texts) for n in range(230) if n in texts}
    input_dir = _write_inputs(spark, tmp_path, texts, labels, [benchmark_item])

    docs_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    schema, expected = docs_df.schema, dict(texts)
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), dropped_ids in zip(
        filters, [toxic_texts, duplicates, [400], []], strict=True
    ):
        docs_df = materialize(stage(spark, docs_df, input_dir))
        expected = {n: text for n, text in expected.items() if n not in dropped_ids}
        expected |= {500: "Write to [EMAIL]."} if name == "pii" else {}
        assert docs_df.schema == schema
        assert dict(collect_sorted_rows(docs_df, "doc_id", "text")) == expected, name
    assert collect_sorted_rows(docs_df.filter("doc_id = 500"), "n_chars") == [(17,)]

    pieces_df = pack(spark, docs_df, input_dir)
    assert collect_sorted_rows(
        pieces_df.filter("start = 0"), "doc_id"
    ) == collect_sorted_rows(docs_df, "doc_id")


def test_filters_preserve_columns_with_arbitrary_names(spark, tmp_path):
    input_dir = _write_inputs(spark, tmp_path, {}, {}, [])
    docs_df = documents(spark, [(1, "tea"), (1, "tea"), (2, "tea")]).selectExpr(
        "7 AS `a``b.c`", "text", "doc_id", "8 AS row"
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, input_dir))
    assert docs_df.toArrow().to_pylist() == [
        {"a`b.c": 7, "text": "tea", "doc_id": 1, "row": 8}
    ]


def test_empty_input_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, _write_inputs(spark, tmp_path, {}, {}, [])
    ).isEmpty()
