"""Deduplicate exact substrings across documents using a sharded sparse suffix array.

Every window of the minimum length has an anchor (minimizer): the position of its smallest k-gram
hash. Equal windows have their anchors at the same offset, so only suffixes that start at anchors,
about one in thirteen, need sorting. The job makes three passes over the corpus, which is stored
in ``blocks``:

1. Count the anchors' k-grams. A k-gram that occurs once cannot be part of a duplicate window.
2. Send the remaining anchors and their context bytes to shards. Each shard builds a suffix array
   of the right contexts and one of the reversed left contexts (``suffix_sort``). Two windows are
   equal if their common prefixes are long enough in both, comparing bytes rather than hashes.
3. Remove the windows that also occur in a document with a smaller id.

Contexts are deduplicated within each block before the shuffle. To limit the remaining skew, hot
anchors are split into individual windows and distributed across shards.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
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
from threadmood.llm.buffers import (
    to_bytes_and_offsets,
    to_binary_array,
    factorize_keys,
    sizes_to_offsets,
    positions_within_segments,
    mix_hash64,
)
from threadmood.llm.corpus import get_document_texts
from threadmood.llm.suffix_sort import (
    HASH_BASES,
    compute_powers,
    compute_prefix_hashes,
    sort_suffixes,
)
from threadmood.scaling.workers import register_pickle_by_value

register_pickle_by_value(__name__)

RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"

# An anchor represents all windows within the byte range [place - before, place + onward).
_ANCHOR_DTYPE = np.dtype(
    [("key", "u8"), ("place", "i4"), ("before", "i2"), ("onward", "i2")]
)
_KEY_COUNT_DTYPE = np.dtype([("key", "u8"), ("count", "i8")])
_MAX_WINDOW = 1000
_CHUNK_SIZE = 1 << 16
_POSITION_MASK = np.uint64(2 * _CHUNK_SIZE - 1)
_SHARD_BYTES = 4 << 20


class _Layout(NamedTuple):
    window: int
    hot_count: int

    @property
    def reach(self) -> int:
        """Maximum offset of an anchor from the start of its window."""
        return (self.window - 1) // 2

    @property
    def surroundings(self) -> np.dtype:
        """Context dtype: the bytes around an anchor at index ``reach``, zeroed outside its windows."""
        text_field = ("text", "u1", (self.reach + self.window,))
        return np.dtype([("before", "i2"), ("onward", "i2"), text_field])

    @property
    def question(self) -> np.dtype:
        return np.dtype([("doc_id", "i8"), ("around", self.surroundings)])

    @property
    def reply(self) -> np.dtype:
        """Response dtype: flag ``i`` marks the window at ``anchor - i`` as a duplicate."""
        return np.dtype([("is_repeat", "?", (self.reach + 1,))])

    def has_window(self, anchors: np.ndarray, shift: int) -> np.ndarray:
        return (anchors["before"] >= shift) & (anchors["onward"] >= self.window - shift)


def remove_repeats(
    docs_df: DataFrame,
    min_bytes: int = 50,
    hot_count: int = 10_000,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` bytes that also occur in a smaller ``doc_id``.

    Returns ``doc_id``, ``n_bytes``, the maximal ``removed`` byte ranges and the ``kept`` bytes.
    Texts are processed as UTF-8 bytes, so a range may split a character. Matches are evaluated on
    the original input and never span documents; repeats within one document are ignored.
    ``hot_count``, the frequency at which an anchor's windows are distributed across shards, and
    ``block_bytes`` affect only performance.

    Null text is treated as empty, rows with a null ``doc_id`` are dropped, duplicate ids keep the
    maximum text, and other columns are ignored. Among identical texts, the smallest id keeps its
    bytes.
    """
    if not 1 <= min_bytes <= _MAX_WINDOW:
        raise ValueError(f"min_bytes must lie between 1 and {_MAX_WINDOW}")
    layout = _Layout(min_bytes, hot_count)
    encoded_df = blocks.encode_blocks(
        get_document_texts(docs_df), _encode_block, "size long", block_bytes
    )
    blocks_df = blocks.materialize_blocks(encoded_df)

    estimated_anchors = (
        2 * (blocks_df.agg(F.sum("size")).first()[0] or 0) // (layout.reach + 2)
    )
    shards = blocks.plan_shards(blocks_df, estimated_anchors)
    requests_df = blocks.build_requests(
        blocks_df, partial(_build_count_requests, layout, shards)
    )
    lookup = Lookup(
        _KEY_COUNT_DTYPE, np.dtype(np.int64), add_up, _build_count_responses
    )
    counts_df, num_candidates = blocks.answer(requests_df, lookup, shards)

    shards = blocks.plan_shards(
        blocks_df, num_candidates, _SHARD_BYTES // layout.question.itemsize
    )
    request_fn = partial(_build_duplicate_requests, layout, shards)
    response_fn = partial(_find_duplicate_windows, layout)
    requests_df = blocks.map_blocks_with_responses(
        blocks_df, [counts_df], request_fn, blocks.REQUEST_SCHEMA
    )
    lookup = Lookup(
        layout.question,
        layout.reply,
        _deduplicate_requests,
        response_fn,
        _flag_later_duplicates,
    )
    duplicates_df, _ = blocks.answer(requests_df, lookup, shards)
    return blocks.map_blocks_with_responses(
        blocks_df,
        [counts_df, duplicates_df],
        partial(_remove_duplicate_spans, layout),
        RESULT_SCHEMA,
    )


class _Block(NamedTuple):
    doc_ids: np.ndarray
    offsets: np.ndarray
    text: np.ndarray

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, side="right") - 1


def _encode_block(portion: pa.RecordBatch) -> tuple[dict, list[np.ndarray]]:
    text, offsets = to_bytes_and_offsets(portion["text"])
    return {"size": len(text)}, [portion["doc_id"].to_numpy(), offsets, text]


def _decode_block(arrays: PackedArrays) -> _Block:
    return _Block(*map(unpack, (np.int64, np.int64, np.uint8), arrays))


def _find_anchor_positions(layout: _Layout, block: _Block) -> np.ndarray:
    """Return the anchors of all windows contained in a single document, ordered by position."""
    window = layout.window
    kgram_size = layout.window - layout.reach
    doc_sizes = np.diff(block.offsets)
    window_counts = np.maximum(doc_sizes - window + 1, 0)
    is_valid_start = np.tile([True, False], len(doc_sizes)).repeat(
        np.ravel([window_counts, doc_sizes - window_counts], "F")
    )
    powers = compute_powers(HASH_BASES[0], _CHUNK_SIZE + window)
    reversed_powers = powers[::-1].copy()
    positions = np.arange(len(powers), dtype=np.uint64)
    anchor_chunks = [np.empty(0, _ANCHOR_DTYPE)]
    for chunk_start in range(0, len(block.text) - window + 1, _CHUNK_SIZE):
        prefix_hashes = compute_prefix_hashes(
            block.text[chunk_start : chunk_start + _CHUNK_SIZE + window - 1], powers
        )
        hashes = (
            prefix_hashes[kgram_size:] - prefix_hashes[:-kgram_size]
        ) * reversed_powers[: len(prefix_hashes) - kgram_size]
        minima = _sliding_minimum(
            hashes & ~_POSITION_MASK | positions[: len(hashes)], layout.reach + 1
        )
        minimizers = np.where(
            is_valid_start[chunk_start : chunk_start + len(minima)],
            (minima & _POSITION_MASK).astype("i4"),
            -1,
        )
        run_bounds = np.flatnonzero(
            np.diff(minimizers, prepend=np.int32(-2), append=np.int32(-2)) != 0
        )
        is_anchor = minimizers[run_bounds[:-1]] >= 0
        first_window = run_bounds[:-1][is_anchor]
        last_window = run_bounds[1:][is_anchor] - 1
        anchor_pos = minimizers[first_window]
        fields = [
            mix_hash64(hashes[anchor_pos]),
            chunk_start + anchor_pos,
            anchor_pos - first_window,
            last_window + window - anchor_pos,
        ]
        anchor_chunks.append(make_records(_ANCHOR_DTYPE, *fields))
    return np.concatenate(anchor_chunks)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _build_count_requests(
    layout: _Layout, shards: ShardLayout, number: int, arrays: PackedArrays
) -> pa.Table:
    keys, counts = np.unique(
        _find_anchor_positions(layout, _decode_block(arrays))["key"], return_counts=True
    )
    return route_requests(
        number, make_records(_KEY_COUNT_DTYPE, keys, counts), keys, shards
    )


def _build_count_responses(totals: np.ndarray) -> tuple[np.ndarray, int]:
    counts = totals["count"]
    return counts, int(counts[counts > 1].sum())


class _CandidateAnchors(NamedTuple):
    """A block's anchors that occur more than once in the corpus, with their lookup requests."""

    anchors: np.ndarray
    doc_ids: np.ndarray
    question_of: np.ndarray
    questions: np.ndarray
    keys: np.ndarray


def _find_candidate_anchors(
    layout: _Layout, block: _Block, counts: PackedArrays
) -> _CandidateAnchors:
    anchors = _find_anchor_positions(layout, block)
    global_counts = unpack(np.int64, *counts)[factorize_keys(anchors["key"])[1]]
    is_hot = global_counts >= layout.hot_count
    cold_anchors = anchors[(global_counts > 1) & ~is_hot]
    anchors = np.concatenate(
        [cold_anchors, _select_one_anchor_per_window(layout, anchors[is_hot])]
    )
    doc_ids = block.doc_ids[block.document_at(anchors["place"])]

    contexts, context_indices = _deduplicate_contexts(layout, block.text, anchors)
    min_doc_ids = _min_per_group(context_indices, doc_ids, len(contexts))
    keys = np.empty(len(contexts), np.uint64)
    keys[context_indices] = anchors["key"]
    hot_indices = np.unique(context_indices[len(cold_anchors) :])
    for column in contexts["text"][hot_indices].T:
        keys[hot_indices] = mix_hash64(keys[hot_indices] + column)

    order = np.argsort(keys, kind="stable")
    requests = np.empty(len(order), layout.question)
    requests["doc_id"], requests["around"] = min_doc_ids[order], contexts[order]
    return _CandidateAnchors(
        anchors, doc_ids, np.argsort(order)[context_indices], requests, keys[order]
    )


def _select_one_anchor_per_window(layout: _Layout, anchors: np.ndarray) -> np.ndarray:
    window_counts = anchors["before"] + anchors["onward"] - layout.window + 1
    exploded = anchors.repeat(window_counts)
    exploded["before"] -= positions_within_segments(window_counts)
    exploded["onward"] = layout.window - exploded["before"]
    return exploded


def _deduplicate_contexts(
    layout: _Layout, text: np.ndarray, anchors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct contexts and each anchor's index into them."""
    dtype = layout.surroundings
    relative_offsets = np.arange(-layout.reach, layout.window, dtype="i2")
    if not len(anchors):
        return np.empty(0, dtype), np.empty(0, np.int64)
    views = sliding_window_view(
        np.pad(text, (layout.reach, layout.window)), len(relative_offsets)
    )
    encoded_chunks = []
    for chunk in np.array_split(anchors, len(anchors) // _CHUNK_SIZE + 1):
        contexts = np.empty(len(chunk), dtype)
        contexts["before"], contexts["onward"] = chunk["before"], chunk["onward"]
        in_context = (relative_offsets >= -chunk["before"][:, None]) & (
            relative_offsets < chunk["onward"][:, None]
        )
        contexts["text"] = views[chunk["place"]] * in_context
        encoded_chunks.append(_to_binary_array(contexts).dictionary_encode())
    encoded = pa.chunked_array(encoded_chunks).unify_dictionaries().combine_chunks()
    return (
        to_bytes_and_offsets(encoded.dictionary)[0].view(dtype),
        encoded.indices.to_numpy(),
    )


def _to_binary_array(records: np.ndarray) -> pa.BinaryArray:
    data = np.ascontiguousarray(records).view(np.uint8)
    return to_binary_array(data, np.arange(len(records) + 1) * records.itemsize)


def _min_per_group(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    minima = np.full(num_groups, np.iinfo(np.int64).max)
    np.minimum.at(minima, group_ids, values)
    return minima


def _deduplicate_requests(questions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate requests by context, keeping the smallest ``doc_id`` for each."""
    encoded = _to_binary_array(questions["around"]).dictionary_encode()
    contexts = to_bytes_and_offsets(encoded.dictionary)[0].view(
        questions.dtype["around"]
    )
    context_indices = encoded.indices.to_numpy()
    min_doc_ids = _min_per_group(context_indices, questions["doc_id"], len(contexts))
    return make_records(questions.dtype, min_doc_ids, contexts), context_indices


def _flag_later_duplicates(
    asked: np.ndarray, earliest: np.ndarray, replies: np.ndarray
) -> np.ndarray:
    is_later = asked["doc_id"] > earliest["doc_id"]
    return make_records(replies.dtype, replies["is_repeat"] | is_later[:, None])


def _find_duplicate_windows(
    layout: _Layout, questions: np.ndarray
) -> tuple[np.ndarray, int]:
    """Sort a shard's suffixes in both directions and flag windows found in an earlier document."""
    contexts = questions["around"]
    reach = layout.reach
    row_indices = np.arange(len(questions))
    right_bytes = contexts["text"][:, reach:]
    reversed_left_bytes = np.flip(contexts["text"][:, :reach], axis=1)
    right_suffixes = sort_suffixes(
        right_bytes.ravel(), row_indices * layout.window, contexts["onward"]
    )
    left_suffixes = sort_suffixes(
        reversed_left_bytes.ravel(), row_indices * reach, contexts["before"]
    )
    responses = np.zeros(len(questions), layout.reply)
    for shift in range(reach + 1):
        valid_rows = np.flatnonzero(layout.has_window(contexts, shift))
        window_keys = right_suffixes.classes(layout.window - shift) * (
            len(row_indices) + 1
        ) + left_suffixes.classes(shift)
        unique_keys, group_ids = np.unique(window_keys[valid_rows], return_inverse=True)
        doc_ids = questions["doc_id"][valid_rows]
        min_doc_ids = _min_per_group(group_ids, doc_ids, len(unique_keys))
        responses["is_repeat"][valid_rows, shift] = doc_ids > min_doc_ids[group_ids]
    return responses, np.count_nonzero(responses["is_repeat"])


def _build_duplicate_requests(
    layout: _Layout,
    shards: ShardLayout,
    number: int,
    arrays: PackedArrays,
    replies: Responses,
) -> pa.Table:
    candidates = _find_candidate_anchors(layout, _decode_block(arrays), replies[0])
    return route_requests(number, candidates.questions, candidates.keys, shards)


def _remove_duplicate_spans(
    layout: _Layout, _: int, arrays: PackedArrays, replies: Responses
) -> pa.Table:
    block = _decode_block(arrays)
    anchors, doc_ids, request_indices, requests, _ = _find_candidate_anchors(
        layout, block, replies[0]
    )
    is_later_copy = doc_ids > requests["doc_id"][request_indices]
    is_repeat = unpack(layout.reply, *replies[1])["is_repeat"]
    is_duplicate_start = np.zeros(len(block.text), bool)
    for shift in range(layout.reach + 1):
        should_remove = layout.has_window(anchors, shift) & (
            is_later_copy | is_repeat[request_indices, shift]
        )
        is_duplicate_start[anchors["place"][should_remove] - shift] = True
    return _remove_windows(block, np.flatnonzero(is_duplicate_start), layout.window)


def _remove_windows(block: _Block, positions: np.ndarray, window: int) -> pa.Table:
    """Remove the windows starting at the sorted ``positions`` and return ``RESULT_SCHEMA`` rows."""
    doc_indices = block.document_at(positions)
    is_span_start = (np.diff(positions, prepend=0) > window) | (
        np.diff(doc_indices, prepend=-1) != 0
    )
    starts = positions[is_span_start]
    ends = positions[np.roll(is_span_start, -1)] + window
    doc_indices = doc_indices[is_span_start]
    span_offsets = np.searchsorted(doc_indices, np.arange(len(block.offsets)))
    doc_starts = block.offsets[doc_indices]
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    run_lengths = np.diff(
        np.ravel([starts, ends], "F"), prepend=0, append=len(block.text)
    )
    is_kept = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    kept_offsets = block.offsets - sizes_to_offsets(ends - starts)[span_offsets]
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_bytes": np.diff(block.offsets),
            "removed": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
            "kept": to_binary_array(block.text[is_kept], kept_offsets),
        }
    )
