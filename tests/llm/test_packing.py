"""Tests for sequence packing: lossless token round trips and retrieval against a reference BM25."""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from footfall.llm.packing import (
    ShardIndex,
    TermStatistics,
    assemble_sequences,
    pack_by_retrieval,
    retrieval_order,
)
from footfall.llm.queries import load_word_encoder
from footfall.llm.tokens import Encoder
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.rows import collect_sorted_rows

TRICKY_TEXTS = ["It's ΟΔΟΣ 's x ́a 12.5%", "a<|endoftext|>b\x1cc   d\u0085e"]


def _ids(encoder: Encoder, texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(encoder.definition)
    encodings = [
        tokenizer.encode(text or "", add_special_tokens=False) for text in texts
    ]
    return [[*encoding.ids, encoder.end_id] for encoding in encodings]


def test_packs_every_token_exactly_once_without_gaps(spark):
    rng = random.Random(1)
    texts = [generate_text(rng, rng.choice([3, 40, 900])) for _ in range(150)]
    texts += (
        [texts[0]] * 80 + [generate_text(rng, 90_000)] + EDGE_CASE_TEXTS + TRICKY_TEXTS
    )
    encoder = load_word_encoder()
    corpus_df = documents(spark, enumerate(texts))
    pieces = pack_by_retrieval(
        corpus_df, encoder, window=256, shard_bytes=60_000
    ).collect()

    tokens_by_doc = defaultdict(list)
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(tokens_by_doc[piece.doc_id])
        assert len(piece.ids) == 4 * piece.length > 0
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert tokens_by_doc == dict(enumerate(_ids(encoder, texts)))
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        assert piece.doc_tokens == len(tokens_by_doc[piece.doc_id])
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) == 256
    assert sequence_lengths.total() > 0.98 * 256 * len(sequence_lengths)


def test_per_word_encoding_matches_full_text_encoding():
    rng = random.Random(5)
    encoder = load_word_encoder()
    characters = [*map(chr, range(400)), *"aeEJst   .,!'$<" * 30, "\u030c", "\u2028"]
    texts = ["".join(rng.choices(characters, k=200)) for _ in range(300)]
    encode = encoder.start()
    for batch in (texts[:200], texts[100:]):
        assert encode(pa.array(batch)).to_arrow().to_pylist() == _ids(encoder, batch)


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    encoder = Encoder.from_file(
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 50256
    )
    texts = [None, "", "two  words\n", *TRICKY_TEXTS]
    assert encoder.start()(pa.array(texts)).to_arrow().to_pylist() == _ids(
        encoder, texts
    )


def test_sequences_group_documents_by_topic(spark):
    rng = random.Random(2)
    topics = [generate_text(rng, 12).split() for _ in range(20)]
    rows = [
        (n, " ".join(rng.choices(topics[n % 20], k=10)) + " of the") for n in range(600)
    ]
    packed_df = pack_by_retrieval(
        documents(spark, rows), load_word_encoder(), window=160
    )
    sequences = assemble_sequences(packed_df).collect()
    assert all(len(row.ids) == 4 * row.length for row in sequences)
    assert np.mean([len(row.doc_ids) for row in sequences]) > 4
    assert np.mean([len({n % 20 for n in row.doc_ids}) for row in sequences]) < 1.3


def test_scores_and_order_match_reference_greedy_bm25_on_all_terms(spark):
    rng, window = random.Random(3), 200
    texts = [generate_text(rng, rng.randint(1, 120), "a b c") for _ in range(120)]
    bags = [Counter(text.split()) for text in texts]
    doc_freq = Counter(term for bag in bags for term in bag)
    lengths = [bag.total() for bag in bags]
    avg_length = np.mean(lengths)

    def score_term(term: str, bag: Counter) -> float:
        idf = math.log(1 + (len(bags) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5))
        return (
            idf
            * bag[term]
            * 2.2
            / (bag[term] + 1.2 * (0.25 + 0.75 * bag.total() / avg_length))
        )

    scores = [
        [sum(score_term(term, bag) for term in query) for bag in bags[:90]]
        for query in bags[:90]
    ]
    order, query_idx, used_tokens = [0], 0, lengths[0]
    while len(order) < 90:
        order.append(
            max(
                (n for n in range(90) if n not in order),
                key=scores[query_idx].__getitem__,
            )
        )
        used_tokens += lengths[order[-1]]
        query_idx = order[-1] if used_tokens >= window else query_idx
        used_tokens = used_tokens % window

    index = ShardIndex(
        pa.array(texts[:90]), TermStatistics.of(documents(spark, enumerate(texts)))
    )
    assert max(map(len, bags)) > 64
    assert np.array([*map(index.scores, range(90))]) == pytest.approx(
        np.array(scores), rel=1e-5
    )
    assert retrieval_order(index, lengths[:90], window)[0].tolist() == order


def test_packs_duplicates_consecutively_in_id_order(spark):
    duplicates_df = documents(spark, [(doc_id, "green tea") for doc_id in (5, 2, 9, 7)])
    assert collect_sorted_rows(
        assemble_sequences(pack_by_retrieval(duplicates_df, load_word_encoder())),
        "doc_ids",
    ) == [([2, 5, 7, 9],)]


def test_splits_large_duplicate_group_across_shards(spark):
    text = generate_text(random.Random(4), 50)
    duplicates_df = documents(spark, [(doc_id, text) for doc_id in range(2000)])
    packed_df = pack_by_retrieval(
        duplicates_df, load_word_encoder(), shard_bytes=20_000
    )
    assert packed_df.selectExpr("shiftright(sequence_id, 32)").distinct().count() > 4


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    rows = [(1, "tea"), (1, "tea"), (None, "tea"), (None, None)]
    pieces = pack_by_retrieval(documents(spark, rows), load_word_encoder()).collect()
    assert Counter((p.doc_id, p.length) for p in pieces) == {
        (1, 2): 2,
        (None, 2): 1,
        (None, 1): 1,
    }
    assert pack_by_retrieval(documents(spark, []), load_word_encoder()).count() == 0
