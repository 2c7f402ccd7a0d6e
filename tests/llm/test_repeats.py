import hashlib
import os
import random

import numpy as np
import pytest

from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_text,
    spans_to_tuples,
)
from threadmood.llm import blocks, queries
from threadmood.llm.repeats import remove_repeats
from threadmood.llm.suffix_sort import HASH_BASES, sort_suffixes


def removed(docs, **options):
    rows = collect_by_id(remove_repeats(docs, **options))
    return {
        doc_id: (spans_to_tuples(row["removed"]), row["kept"])
        for doc_id, row in rows.items()
    }


def all_suffixes(text):
    starts = np.arange(len(text))
    return np.frombuffer(text, np.uint8), starts, len(text) - starts


@pytest.mark.parametrize("size", [0, 1, 2, 17, 64, 1000])
def test_suffix_array_matches_naive_sort(size):
    text = bytes(random.Random(size).choices(b"\x00ab", [1, 8, 1], k=size))
    order = sorted(range(size), key=lambda start: text[start:])
    lcp = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip(order, order[1:])
    ]
    actual = sort_suffixes(*all_suffixes(text))
    assert (actual.order.tolist(), actual.common[1:].tolist()) == (order, lcp)


def test_hash_collision_is_detected_and_retried_with_next_base():
    text = bytes(random.Random(0).choices(b"ab", k=200))
    # With base 1 the hash is the sum of the bytes, so all anagrams collide.
    with pytest.raises(ArithmeticError):
        sort_suffixes(*all_suffixes(text), bases=[1])
    actual = sort_suffixes(*all_suffixes(text), bases=[1, *HASH_BASES])
    assert actual.order.tolist() == sorted(range(200), key=lambda start: text[start:])


def test_removed_spans_respect_min_length_and_document_boundaries(docs_of):
    passage = "".join(f"{number:02d}" for number in range(25))
    halves = {1: "x" + passage[:25], 2: passage[25:] + "y"}
    texts = halves | {3: passage * 2, 4: f"<{passage}>", 5: passage[:49]}
    unchanged = {doc_id: ([], text.encode()) for doc_id, text in texts.items()}
    assert removed(docs_of(texts)) == unchanged | {4: ([(1, 51)], b"<>")}


@pytest.mark.parametrize(
    "window, hot_count, hops", [(50, 10_000, 1), (50, 3, 2), (9, 20, 3), (1, 5, 1)]
)
def test_matches_reference_on_random_texts(
    docs_of, monkeypatch, window, hot_count, hops
):
    monkeypatch.setattr(
        blocks, "plan_shards", lambda *_: blocks.ShardLayout(20, 3, hops)
    )
    rng = random.Random(window + hot_count)
    source = generate_text(0, 300) + "a" * 200 + "ab" * 100 + "\x00" * 70

    def sample_fragment():
        start = rng.randrange(len(source))
        return source[start : start + rng.randrange(120)] + rng.choice(["", "é", "xyz"])

    ids = rng.sample(range(-100, 100), 70)
    texts = {
        doc_id: "".join(sample_fragment() for _ in range(rng.randrange(5)))
        for doc_id in ids
    }
    actual = removed(
        docs_of(texts), min_bytes=window, hot_count=hot_count, block_bytes=700
    )
    assert actual == plain.remove_repeated_spans(texts, window)


def test_hot_key_does_not_skew_shards(docs_of, monkeypatch):
    request_counts = []
    original_answer = blocks.answer

    def spy_answer(requests_df, lookup, shards):
        rows = requests_df.collect()
        request_counts.append(
            {
                row.shard: len(blocks.unpack(lookup.question, row.payload))
                for row in rows
            }
        )
        return original_answer(requests_df, lookup, shards)

    monkeypatch.setattr(blocks, "plan_shards", lambda *_: blocks.ShardLayout(16, 16, 1))
    monkeypatch.setattr(blocks, "answer", spy_answer)
    line = "This line is in each one of the documents, always."
    docs = docs_of(
        {
            doc_id: f"{doc_id * 7919:09d}{line}{doc_id * 104729:09d}"[::-1]
            for doc_id in range(400)
        }
    )
    remove_repeats(docs.coalesce(1), hot_count=50)
    assert max(request_counts[1].values()) < 2 * sum(request_counts[1].values()) / 16


@pytest.mark.parametrize(
    "block_count, hops", [(0, 1), (100, 1), (10**4, 2), (25 * 10**6, 3)]
)
def test_shard_layout_keeps_min_keys_per_row_as_corpus_grows(spark, block_count, hops):
    shards = blocks.plan_shards(spark.range(block_count), block_count * 80_000, 50_000)
    assert shards.hops == hops and shards.fan_out**hops >= shards.count
    assert 50_000 / shards.fan_out >= blocks.MIN_KEYS_PER_ROW


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    assert removed(odd_docs) == plain.remove_repeated_spans(EDGE_CASE_TEXTS)
    assert removed(no_docs) == {}


def test_report_matches_reference(spark, sample_dir, sample_texts):
    expected = {
        doc_id: (
            sum(end - start for start, end in spans),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (spans, kept_bytes) in plain.remove_repeated_spans(
            sample_texts
        ).items()
    }
    report_df = queries.repeated_passages(spark, sample_dir)
    assert collect_by_id(report_df, "n_removed", "n_spans", "kept_sha256") == expected
