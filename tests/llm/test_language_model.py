import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm import plain
from tests.llm.samples import EDGE_CASE_TEXTS, collect_by_id, make_text_table
from tests.support import assert_same_table, run_sql
from threadmood.llm import blocks, queries, queries_sql
from threadmood.llm.buffers import factorize_keys
from threadmood.llm.language_model import fit_weights, in_deleted_split, score_documents


def generate_counting_text(rng):
    """Generate mostly consecutive numbered tokens, so that context predicts the next token."""
    number, words = rng.randrange(12), []
    for _ in range(rng.randrange(25)):
        number = (number + 1) % 12 if rng.random() < 0.7 else rng.randrange(20)
        words.append(f"W{number}")
    return " ".join(words)


@pytest.mark.parametrize("order, hops", [(1, 1), (2, 2), (3, 1)])
def test_scores_match_reference_implementation(docs_of, monkeypatch, order, hops):
    monkeypatch.setattr(
        blocks, "plan_shards", lambda *_: blocks.ShardLayout(10, 4, hops)
    )
    rng = random.Random(order)
    texts = {doc_id: generate_counting_text(rng) for doc_id in range(150)}
    docs = docs_of(texts)
    deleted = collect_by_id(
        docs.filter(in_deleted_split(0.3) & (F.col("doc_id") >= 20)), "text"
    )
    retained = [
        text for doc_id, text in texts.items() if doc_id >= 20 and doc_id not in deleted
    ]
    expected = plain.deleted_interpolation(
        texts, retained, list(deleted.values()), order
    )
    scored = score_documents(
        docs, F.col("doc_id") < 20, order, deleted_share=0.3, block_bytes=400
    )
    assert collect_by_id(scored, "score") == pytest.approx(expected, rel=5e-3)


@pytest.mark.parametrize("count, spread", [(0, 1), (1, 1), (512, 40), (1000, 2**64)])
def test_factorize_keys_distinguishes_low_order_bits(count, spread):
    keys = (
        np.random.default_rng(0).integers(spread, size=count, dtype=np.uint64).repeat(2)
    )
    for actual, expected in zip(
        factorize_keys(keys), np.unique(keys, return_inverse=True)
    ):
        assert actual.tolist() == expected.tolist()


def test_em_recovers_mixture_weight():
    higher_order = np.array([0.9, 0.1, 0.0])
    lower_order = np.array([0.2, 0.3, 0.5])
    weights = fit_weights(
        np.full(3, 4),
        higher_order / lower_order,
        1e6 * (0.3 * higher_order + 0.7 * lower_order),
    )
    assert weights[[0, 1, 4, 9]] == pytest.approx([0, 0.5, 0.3, 0.3], abs=1e-4)


def test_word_order_affects_score_and_held_out_text_is_excluded_from_training(docs_of):
    texts = {doc_id: "the cat sat down" for doc_id in range(3, 60)}
    texts |= {0: "The cat sat down", 1: "down sat cat the", 2: "new new new new"}
    rows = collect_by_id(score_documents(docs_of(texts), F.col("doc_id") < 3))
    assert rows[0]["base_score"] == pytest.approx(5 * math.log10(57.1 / 285.6))
    assert rows[1]["base_score"] == pytest.approx(rows[0]["base_score"])
    assert 0 > rows[0]["score"] > -0.1 and rows[1]["score"] < -10
    assert [rows[doc_id]["n_known"] for doc_id in range(3)] == [5, 5, 1]


def test_edge_case_rows(odd_docs):
    rows = collect_by_id(score_documents(odd_docs))
    token_counts = {
        doc_id: len(plain.words(text)) + 1 for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    assert {doc_id: row["n_known"] for doc_id, row in rows.items()} == token_counts
    assert {row["train_tokens"] for row in rows.values()} == {
        sum(token_counts.values())
    }
    assert all(-math.inf < row["score"] < 0 for row in rows.values())
    assert rows[1]["score"] == rows[3]["score"] and rows[4]["score"] == rows[5]["score"]


def test_empty_input_and_empty_training_set(docs_of, no_docs):
    assert score_documents(no_docs).count() == 0
    untrained = score_documents(docs_of({1: "a b"}), F.lit(True))
    assert collect_by_id(
        untrained, "n_known", "train_tokens", "base_score", "score"
    ) == {1: (0, 0, 0, 0)}


def test_scores_query_matches_reference_sql_and_beats_unigram_baseline(
    spark, sample_dir, sample_texts, tmp_path
):
    held_out = [zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in sample_texts]
    pq.write_table(
        make_text_table(sample_texts.items()), tmp_path / "documents.parquet"
    )
    folds = pa.table({"doc_id": list(sample_texts), "held_out": held_out})
    pq.write_table(folds, tmp_path / "folds.parquet")
    scores = queries.language_model_scores(spark, sample_dir).toArrow()
    assert_same_table(
        scores.drop_columns("score"), run_sql(queries_sql.UNIGRAM_SCORES, tmp_path)
    )
    held_out_scores = scores.filter(scores["held_out"]).to_pydict()
    assert sum(held_out_scores["score"]) > sum(held_out_scores["base_score"])
