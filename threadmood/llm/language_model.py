"""Score documents with a word n-gram model smoothed by deleted interpolation.

Each order's maximum-likelihood estimate is interpolated with the next lower order, down to a
uniform distribution (Jelinek and Mercer, 1980). The interpolation weight depends on the context
count. Weights are fitted by expectation-maximization (EM) on the deleted split, a subset of the
training documents whose counts are excluded during fitting. Scoring uses all training counts.

Counts are never pruned or collected to the driver: they stay partitioned across shards (see
``blocks``). Words and n-grams are identified by 64-bit hashes.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmood.llm import blocks
from threadmood.llm.blocks import (
    Lookup,
    PackedArrays,
    Responses,
    ShardLayout,
    add_up,
    route_requests,
    make_records,
    unpack,
)
from threadmood.llm.buffers import factorize_keys, sizes_to_offsets, mix_hash64
from threadmood.llm.corpus import get_document_texts
from threadmood.llm.steps import broadcast_if_small, materialize
from threadmood.scaling.scratch import scratch_scope
from threadmood.scaling.workers import register_pickle_by_value

register_pickle_by_value(__name__)

SCORES_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)
# Additive smoothing constant for the unigram baseline.
BASE_PSEUDO_COUNT = 0.1
# Bucket 0 is for unseen contexts; then there are two for each doubling of a 64-bit count.
NUM_BUCKETS = 128

_DOCUMENT_DTYPE = np.dtype([("doc_id", "i8"), ("n_tokens", "i8"), ("trains", "?")])
_COUNTS_DTYPE = np.dtype([("count", "i8"), ("deleted", "i8")])
_REQUEST_DTYPE = np.dtype([("key", "u8"), *_COUNTS_DTYPE.descr])
# Words never contain whitespace, so these hashes are safe as document start and end markers.
_START, _END = (
    np.uint64(xxhash.xxh3_64_intdigest(whitespace)) for whitespace in (b" ", b"\n")
)
_STEPS_PER_DOUBLING = 32
_EM_TOLERANCE = 1e-7


class CorpusTotals(NamedTuple):
    """Size statistics of the corpus that a set of n-gram counts was computed from."""

    documents: int
    tokens: int
    distinct_tokens: int


def score_documents(
    docs: DataFrame,
    held_out: Column | None = None,
    order: int = 3,
    deleted_share: float = 0.1,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Train on the documents whose ``doc_id`` is not ``held_out``, then score all documents.

    Tokens are the whitespace-separated words, ASCII-lowercased, plus one end token. ``score`` is
    the log10 probability of the text, with all out-of-vocabulary words mapped to one unknown
    token; ``base_score`` is the same under an add-0.1 unigram model. ``n_known`` of the
    ``n_tokens`` occur among the ``train_tokens``. A ``deleted_share`` fraction of the training
    documents, sampled by id hash, is used to fit the interpolation weights.

    Null or empty text yields only the end token. Rows with a null ``doc_id`` are dropped,
    duplicate ids keep the lexicographically greatest text, and other columns are ignored. Without
    training documents every token is unknown, so both scores are 0.
    """
    is_held_out = (
        F.lit(False) if held_out is None else F.coalesce(held_out, F.lit(False))
    )
    texts = get_document_texts(docs).withColumn("trains", ~is_held_out)
    is_deleted = F.col("trains") & in_deleted_split(deleted_share)

    def encode_split(deleted: bool) -> DataFrame:
        stats_schema = "size long, documents long, tokens long"
        split_blocks = blocks.encode_blocks(
            texts.filter(is_deleted == deleted),
            _encode_block,
            stats_schema,
            block_bytes,
        )
        return split_blocks.withColumn("deleted", F.lit(deleted))

    blocks_df = blocks.materialize_blocks(encode_split(False).union(encode_split(True)))
    retained_cols = (
        F.when(~F.col("deleted"), F.col(name)) for name in ("documents", "tokens")
    )
    stats = blocks_df.agg(
        *map(F.sum, ("size", "documents", "tokens", *retained_cols))
    ).first()
    size, *totals = (total or 0 for total in stats)

    shards = blocks.plan_shards(blocks_df, size)
    replies, distinct_counts = zip(
        *(_count(blocks_df, length, shards) for length in range(1, order + 1))
    )
    weights = _learn_weights(
        blocks_df, replies, CorpusTotals(*totals[2:], distinct_counts[0])
    )
    score_fn = partial(
        _score_block, CorpusTotals(*totals[:2], distinct_counts[0]), weights
    )
    return blocks.map_blocks_with_responses(blocks_df, replies, score_fn, SCORES_SCHEMA)


def in_deleted_split(fraction: float) -> Column:
    """Return whether a training document is in the split used to fit the interpolation weights."""
    return F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < fraction * (1 << 20)


def fit_weights(
    buckets: np.ndarray, ratios: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit each bucket's interpolation weight for the higher of two orders using EM.

    Each input entry describes ``counts`` tokens in a bucket that are ``ratios`` times as likely
    under the higher order. A pseudo-count of 0.5 is added to both orders, so no weight reaches 1.
    Empty buckets are forward-filled from the bucket below, and unseen contexts get weight 0.
    """
    token_counts = np.bincount(buckets, counts, NUM_BUCKETS)
    weights = np.full(NUM_BUCKETS, 0.5)
    max_delta = 1.0
    while max_delta > _EM_TOLERANCE:
        weighted_ratios = weights[buckets] * ratios
        expected_counts = np.bincount(
            buckets,
            counts * weighted_ratios / (weighted_ratios + 1 - weights[buckets]),
            NUM_BUCKETS,
        )
        new_weights = (expected_counts + 0.5) / (token_counts + 1)
        weights, max_delta = new_weights, np.abs(new_weights - weights).max()
    weights[0] = 0.5
    weights = weights[
        np.maximum.accumulate(np.where(token_counts > 0, np.arange(NUM_BUCKETS), 0))
    ]
    weights[0] = 0
    return weights


def _count(
    blocks_df: DataFrame, length: int, shards: ShardLayout
) -> tuple[DataFrame, int]:
    """Count the n-grams of the given length.

    Returns the count responses for each block and the number of distinct training n-grams.
    """
    retained_requests, deleted_requests = (
        blocks.build_requests(
            blocks_df.filter(F.col("deleted") == is_deleted),
            partial(_request_ngram_counts, length, shards, is_deleted),
        )
        for is_deleted in (False, True)
    )
    lookup = Lookup(_REQUEST_DTYPE, _COUNTS_DTYPE, add_up, _build_count_responses)
    return blocks.answer(retained_requests.union(deleted_requests), lookup, shards)


def _learn_weights(
    blocks_df: DataFrame, replies: list[DataFrame], retained: CorpusTotals
) -> np.ndarray:
    """Fit the interpolation weights for each order and bucket, starting from the lowest order.

    A token affects the fit only through its bucket and the ratio of the two probabilities. Spark
    aggregates the deleted split into a fine histogram of those, whose size does not depend on the
    corpus.
    """
    deleted_blocks = blocks_df.filter("deleted")
    orders = range(len(replies))
    weights = []
    with scratch_scope(blocks_df.sparkSession):
        block_ids = broadcast_if_small(
            materialize(deleted_blocks.select("block"), "deleted-blocks")
        )
        replies = [df.join(block_ids, "block", "left_semi") for df in replies]
        schema = ", ".join(f"bucket_{i} long, estimate_{i} float" for i in orders)
        token_stats = blocks.map_blocks_with_responses(
            deleted_blocks, replies, partial(_deleted_token_stats, retained), schema
        )
        token_stats = materialize(token_stats, "deleted-tokens")
        lower_order_prob = F.lit(1 / (retained.distinct_tokens + 1))
        for i in orders:
            bucket, estimate = F.col(f"bucket_{i}").cast("int"), F.col(f"estimate_{i}")
            log2_ratio = (
                F.rint(F.log2(estimate / lower_order_prob) * _STEPS_PER_DOUBLING)
                / _STEPS_PER_DOUBLING
            )
            ratio = F.when(estimate > 0, F.pow(2.0, log2_ratio)).otherwise(0.0)
            histogram = (
                token_stats.groupBy(bucket.alias("bucket"), ratio.alias("ratio"))
                .count()
                .toArrow()
            )
            histogram = histogram.sort_by(
                [("bucket", "ascending"), ("ratio", "ascending")]
            )
            weights.append(
                fit_weights(*(column.to_numpy() for column in histogram.columns))
            )
            weight = F.get(F.lit(weights[-1]), bucket)
            lower_order_prob = weight * estimate + (1 - weight) * lower_order_prob
    return np.array(weights)


def _encode_block(portion: pa.RecordBatch) -> tuple[dict, list[np.ndarray]]:
    """Encode a batch as block statistics plus document records, vocabulary hashes and token ids."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(portion["text"]))
    is_word = pc.binary_length(word_lists.flatten()).to_numpy() > 0
    offsets = sizes_to_offsets(is_word)[word_lists.offsets.to_numpy()]
    words = word_lists.flatten().filter(is_word).dictionary_encode()
    vocabulary = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.append(
        np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64), _END
    )
    token_ids = np.insert(words.indices.to_numpy(), offsets[1:], len(vocabulary))
    doc_lengths = np.diff(offsets) + 1
    is_train = portion["trains"].to_numpy(zero_copy_only=False)
    documents = np.rec.fromarrays(
        [portion["doc_id"].to_numpy(), doc_lengths, is_train], dtype=_DOCUMENT_DTYPE
    )
    stats = {
        "size": len(token_ids),
        "documents": int(is_train.sum()),
        "tokens": int(doc_lengths[is_train].sum()),
    }
    return stats, [documents, hashes, token_ids]


def _ngram_keys(arrays: PackedArrays) -> Iterator[np.ndarray]:
    """Yield, for n = 1, 2, ..., the hash of the n-gram ending at each token of a block."""
    doc_starts = sizes_to_offsets(unpack(_DOCUMENT_DTYPE, arrays[0])["n_tokens"])[:-1]
    keys = token_hashes = unpack(np.uint64, arrays[1])[unpack(np.int32, arrays[2])]
    while True:
        yield keys
        contexts = np.roll(keys, 1)
        contexts[doc_starts] = _START
        keys = mix_hash64(contexts) ^ token_hashes


def _request_ngram_counts(
    length: int, shards: ShardLayout, is_deleted: bool, block: int, arrays: PackedArrays
) -> pa.Table:
    documents = unpack(_DOCUMENT_DTYPE, arrays[0])
    (keys,) = islice(_ngram_keys(arrays), length - 1, length)
    counts = documents["trains"].repeat(documents["n_tokens"])
    requests, _ = add_up(
        make_records(_REQUEST_DTYPE, keys, counts, counts & is_deleted)
    )
    return route_requests(block, requests, requests["key"], shards)


def _build_count_responses(totals: np.ndarray) -> tuple[np.ndarray, int]:
    counts = totals["count"]
    return make_records(_COUNTS_DTYPE, counts, totals["deleted"]), np.count_nonzero(
        counts
    )


def _token_counts(
    arrays: PackedArrays, replies: Responses, with_deleted: bool
) -> Iterator[np.ndarray]:
    """Yield, for each order, the training count of the n-gram ending at each token."""
    for payloads, keys in zip(replies, _ngram_keys(arrays)):
        totals = unpack(_COUNTS_DTYPE, *payloads)
        counts = (
            totals["count"] if with_deleted else totals["count"] - totals["deleted"]
        )
        yield counts.take(factorize_keys(keys)[1])


def _mle_estimates(
    arrays: PackedArrays, counts_by_order: Iterator[np.ndarray], totals: CorpusTotals
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, for each order, every token's context bucket and maximum-likelihood estimate."""
    doc_starts = sizes_to_offsets(unpack(_DOCUMENT_DTYPE, arrays[0])["n_tokens"])[:-1]
    lower_order_counts = next(counts_by_order)
    yield np.full(
        len(lower_order_counts), min(totals.tokens, 1)
    ), lower_order_counts / max(totals.tokens, 1)
    for counts in counts_by_order:
        # The context is the (n-1)-gram ending at the previous token, or the document start.
        context_counts = np.roll(lower_order_counts, 1)
        context_counts[doc_starts] = totals.documents
        clipped_counts = np.maximum(context_counts, 1)
        yield (2 * np.log2(clipped_counts)).astype(np.int64) + (
            context_counts > 0
        ), counts / clipped_counts
        lower_order_counts = counts


def _deleted_token_stats(
    retained: CorpusTotals, _: int, arrays: PackedArrays, replies: Responses
) -> pa.Table:
    columns = {}
    counts = _token_counts(arrays, replies, with_deleted=False)
    for i, (buckets, estimates) in enumerate(_mle_estimates(arrays, counts, retained)):
        columns |= {
            f"bucket_{i}": buckets,
            f"estimate_{i}": estimates.astype(np.float32),
        }
    return pa.table(columns)


def _score_block(
    totals: CorpusTotals,
    weights: np.ndarray,
    _: int,
    arrays: PackedArrays,
    replies: Responses,
) -> pa.Table:
    documents = unpack(_DOCUMENT_DTYPE, arrays[0])
    sum_by_document = partial(
        np.add.reduceat, indices=sizes_to_offsets(documents["n_tokens"])[:-1]
    )
    probabilities = 1 / (totals.distinct_tokens + 1)
    counts = _token_counts(arrays, replies, with_deleted=True)
    unigram_counts = next(counts)
    estimates_by_order = _mle_estimates(arrays, chain([unigram_counts], counts), totals)
    for bucket_weights, (buckets, estimates) in zip(weights, estimates_by_order):
        probabilities = probabilities + bucket_weights[buckets] * (
            estimates - probabilities
        )
    smoothed_total = totals.tokens + BASE_PSEUDO_COUNT * (totals.distinct_tokens + 1)
    return pa.table(
        {
            "doc_id": documents["doc_id"].copy(),
            "held_out": ~documents["trains"],
            "n_tokens": documents["n_tokens"].copy(),
            "n_known": sum_by_document(unigram_counts > 0, dtype=np.int64),
            "train_tokens": np.full(len(documents), totals.tokens, np.int64),
            "base_score": sum_by_document(
                np.log10((unigram_counts + BASE_PSEUDO_COUNT) / smoothed_total)
            ),
            "score": sum_by_document(np.log10(probabilities)),
        }
    )
