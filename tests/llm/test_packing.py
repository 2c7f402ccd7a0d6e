import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm import plain
from tests.llm.samples import EDGE_CASE_TEXTS, with_conflicting_columns
from threadmood.llm import pack_plan, queries, tokenizing
from threadmood.llm.buffers import BATCH_BYTES
from threadmood.llm.packing import assemble_sequences, pack_pieces
from threadmood.llm.tokenizing import CachingEncoder, tokenize_pieces


def read_tokenizer_file(name="byte_bpe_50k.json"):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def expected_pieces(texts, capacity):
    tokenizer = Tokenizer.from_str(read_tokenizer_file())
    pieces = []
    for doc_id, text in texts.items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        ends = range(len(ids), 0, -capacity)[::-1]
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            pieces.append((doc_id, piece, start, end - start, ids[start:end].tobytes()))
    return sorted(pieces)


def validate_and_get_sequences(rows, capacity):
    """Group rows by sequence ID, asserting each sequence is contiguous and within capacity."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        *offsets, total = accumulate((row.length for row in pieces), initial=0)
        assert [row.offset for row in pieces] == offsets and total <= capacity
    return sequences


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_caching_encoder_matches_tokenizer(monkeypatch, name):
    monkeypatch.setattr(tokenizing, "_MEMO_BYTES", 30_000)
    parts = [*"    \n\n\t\r\x0b\x1c\x00\x85  aaZé😀1.,'", "'s", "the", "<|endoftext|>"]
    rng = random.Random(0)
    encoder = CachingEncoder(read_tokenizer_file(name))
    tokenizer = Tokenizer.from_str(read_tokenizer_file(name))
    for batch_size in (1, 1, 1, 400, 400, 400, 400):
        texts = [
            "".join(rng.choices(parts, k=rng.randrange(batch_size // 25 + 2)))
            for _ in range(batch_size)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        actual = [part.tolist() for part in np.split(ids, offsets[1:-1])]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


def test_pattern_packing_beats_suboptimal_best_fit():
    histogram = np.bincount([4] * 600 + [3] * 1200, minlength=11)
    assert pack_plan.plan_packs(histogram) == [(Counter({3: 2, 4: 1}), 600)]
    assert (
        sum(repeats for _, repeats in pack_plan.best_fit_decreasing(histogram)) == 700
    )


def test_repeat_counts_are_nonnegative_least_squares_optimum():
    histogram = np.append(0, np.random.default_rng(0).integers(0, 200, 48))
    patterns = pack_plan.enumerate_full_patterns(histogram)
    repeats = pack_plan.fit_repeat_counts(patterns, histogram)
    pattern_matrix = np.array(
        [np.bincount(pattern, minlength=49) for pattern in patterns]
    )[:, 1:]
    neg_gradient = pattern_matrix @ (histogram[1:] - repeats @ pattern_matrix)
    assert (
        repeats.min() >= 0
        and neg_gradient.max() < 0.05
        and abs(neg_gradient[repeats > 0]).max() < 0.05
    )


@pytest.mark.parametrize("median", [3, 40, 150, 400])
def test_plan_packs_each_piece_once_with_near_best_fit_sequence_count(median):
    samples = np.random.default_rng(median).lognormal(np.log(median), 0.8, 2000)
    lengths = samples.astype(int).clip(1, 512)
    histogram = np.bincount(lengths, minlength=513)
    packed_counts = Counter()
    plan = pack_plan.plan_packs(histogram)
    best_fit_count = plain.count_best_fit_sequences(lengths.tolist(), 512)
    for pattern, repeats in plan:
        assert sum(pattern.elements()) <= 512
        packed_counts.update(
            {length: count * repeats for length, count in pattern.items()}
        )
    assert packed_counts == Counter(lengths.tolist())
    assert (
        sum(repeats for _, repeats in pack_plan.best_fit_decreasing(histogram))
        == best_fit_count
    )
    assert sum(repeats for _, repeats in plan) <= 1.005 * best_fit_count


@pytest.mark.parametrize("capacity", [64, 5000])
def test_splits_packs_and_assembles_edge_case_docs(odd_docs, capacity):
    packed_df = pack_pieces(tokenize_pieces(odd_docs, capacity=capacity), capacity)
    rows = packed_df.collect()
    assert sorted(row[:5] for row in rows) == expected_pieces(EDGE_CASE_TEXTS, capacity)
    expected = {
        seq_id: b"".join(r.ids for r in pieces)
        for seq_id, pieces in validate_and_get_sequences(rows, capacity).items()
    }
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == expected


def test_packing_preserves_columns_of_tied_and_duplicate_pieces(spark):
    pieces_df = spark.range(900).selectExpr(
        "id % 450 AS doc_id", "0 AS piece", "3L AS length", "-1 AS offset"
    )
    rows = pack_pieces(with_conflicting_columns(pieces_df), 10).collect()
    assert len(validate_and_get_sequences(rows, 10)) == 300 and {
        row["rank"] for row in rows
    } == {"clash"}
    for length in (None, 0, 11):
        with pytest.raises(ValueError):
            pack_pieces(pieces_df.withColumn("length", F.lit(length).cast("long")), 10)


def test_handles_empty_input(no_docs):
    assert pack_pieces(tokenize_pieces(no_docs)).count() == 0


def test_report_matches_reference_with_minimal_padding(spark, sample_dir, sample_texts):
    rows = queries.packed_pieces(spark, sample_dir).collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in expected_pieces(sample_texts, 2048)
    ]
    assert sorted(row[:5] for row in rows) == expected
    assert (
        len(validate_and_get_sequences(rows, 2048))
        <= 1.01 * sum(row.length for row in rows) / 2048
    )


def test_worker_tokenizes_large_batch_in_bounded_chunks(no_docs, monkeypatch):
    monkeypatch.setattr(type(no_docs), "mapInArrow", lambda df, func, schema: func)
    texts = ["word " * 200] * 3000
    batch = pa.record_batch({"doc_id": list(range(len(texts))), "text": texts})
    sizes = [len(pieces) for pieces in tokenize_pieces(no_docs)([batch])]
    assert sum(sizes) == len(texts)
    assert (max(sizes) - 1) * len(texts[0]) <= BATCH_BYTES
