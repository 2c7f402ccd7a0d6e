"""Suffix sorting by merge sort, using prefix hashes for comparisons.

Precomputed polynomial prefix hashes allow any two substrings to be compared in constant time.
A binary search over the length then finds the longest common prefix (LCP) of two suffixes, so
each comparison takes logarithmic time. The final order is verified byte by byte, and the sort is
retried with another base if a hash collision produced an incorrect result.
"""

from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np

from threadmood.llm.buffers import mix_hash64
from threadmood.scaling.workers import register_pickle_by_value

register_pickle_by_value(__name__)

HASH_BASES = tuple((mix_hash64(np.arange(1, 9, dtype=np.uint64)) | 1).tolist())
# Merges are split into lanes of this many output elements, vectorized across all lanes.
_LANE_WIDTH = 16


class SuffixArray(NamedTuple):
    """Sorted suffix indices (``order``) and each one's LCP with its predecessor (``common``)."""

    order: np.ndarray
    common: np.ndarray

    def classes(self, depth: int) -> np.ndarray:
        """Return a class id per suffix; ids are equal iff the suffixes share ``depth`` bytes."""
        class_ids = np.empty(len(self.order), np.int64)
        class_ids[self.order] = np.cumsum(self.common < depth)
        return class_ids


def compute_powers(base: int, count: int) -> np.ndarray:
    """Return ``base**1`` through ``base**count``, modulo ``2**64``."""
    return np.cumprod(np.full(count, base, np.uint64))


def compute_prefix_hashes(text: np.ndarray, powers: np.ndarray) -> np.ndarray:
    """Return the polynomial hash of each prefix of ``text``, starting with the empty prefix."""
    hashes = np.zeros(len(text) + 1, np.uint64)
    np.multiply(text, powers[: len(text)], out=hashes[1:])
    return np.cumsum(hashes, out=hashes)


def sort_suffixes(
    text: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    bases: Iterable[int] = HASH_BASES,
) -> SuffixArray:
    """Stably sort the suffixes of ``text`` that begin at ``starts``, truncated to ``lengths``."""
    for base in bases:
        comparator = _SuffixComparator(text, starts, lengths, base)
        order = _merge_sort(len(starts), comparator.in_order_by_hash)
        lcp = comparator.common_by_bytes(order[:-1], order[1:])
        is_permutation = np.bincount(order, minlength=len(order)).all()
        if is_permutation and comparator.in_order(order[:-1], order[1:], lcp).all():
            return SuffixArray(order, np.concatenate([[0], lcp])[: len(order)])
    raise ArithmeticError("Hashes collided under every base")


class _SuffixComparator:
    """Vectorized pairwise suffix comparison; ``left`` and ``right`` are suffix index arrays."""

    def __init__(
        self, text: np.ndarray, starts: np.ndarray, lengths: np.ndarray, base: int
    ):
        self._text = np.append(text, np.uint8(0))
        self._starts = starts.astype(np.int64)
        self._lengths = lengths.astype(np.int64)
        self._longest = int(lengths.max(initial=0))
        powers = compute_powers(base, len(self._text))
        self._prefixes = compute_prefix_hashes(text, powers)
        self._scales = powers[starts]

    def in_order_by_hash(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        left_pos = self._starts[left]
        right_pos = self._starts[right]
        # A substring hash is scaled by its offset, so multiply each side by the other's factor.
        left_scale = self._scales[right]
        right_scale = self._scales[left]
        start_diff = (
            self._prefixes[left_pos] * left_scale
            - self._prefixes[right_pos] * right_scale
        )
        max_lcp = np.minimum(self._lengths[left], self._lengths[right])
        lcp = np.zeros_like(max_lcp)
        for bit in reversed(range(self._longest.bit_length())):
            probe = np.minimum(lcp + (1 << bit), max_lcp)
            left_hash = self._prefixes[left_pos + probe]
            right_hash = self._prefixes[right_pos + probe]
            hashes_match = (
                left_hash * left_scale - right_hash * right_scale == start_diff
            )
            lcp = np.where(hashes_match, probe, lcp)
        return self.in_order(left, right, lcp)

    def in_order(
        self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray
    ) -> np.ndarray:
        is_less = (
            self._text[self._starts[left] + lcp] < self._text[self._starts[right] + lcp]
        )
        return (lcp == self._lengths[left]) | ((lcp < self._lengths[right]) & is_less)

    def common_by_bytes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        left_pos = self._starts[left]
        right_pos = self._starts[right]
        max_lcp = np.minimum(self._lengths[left], self._lengths[right])
        lcp = np.zeros_like(max_lcp)
        for _ in range(self._longest):
            lcp += (lcp < max_lcp) & (
                self._text[left_pos + lcp] == self._text[right_pos + lcp]
            )
        return lcp


def _merge_sort(
    count: int, in_order: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sort the indices 0 to ``count - 1`` with a bottom-up merge sort."""
    order, run_length = np.arange(count), 1
    while run_length < count:
        lane_width = min(2 * run_length, _LANE_WIDTH)
        lane_starts = np.arange(0, count, lane_width)
        begin = lane_starts - lane_starts % (2 * run_length)
        middle = np.minimum(begin + run_length, count)
        end = np.minimum(begin + 2 * run_length, count)

        # A lane's start indices in the two runs sum to `index_sum`; binary search for the left one.
        index_sum = lane_starts + middle
        left = np.maximum(begin, index_sum - end)
        high = np.minimum(lane_starts, middle)
        while len(active := np.flatnonzero(left < high)):
            probe = (left[active] + high[active]) // 2
            is_earlier = in_order(order[probe], order[index_sum[active] - probe - 1])
            left[active[is_earlier]] = probe[is_earlier] + 1
            high[active[~is_earlier]] = probe[~is_earlier]

        right = index_sum - left
        merged = np.empty((len(lane_starts), lane_width), np.int64)
        for step in range(lane_width):
            left_head = order.take(left, mode="clip")
            right_head = order.take(right, mode="clip")
            take_left = (right >= end) | (
                (left < middle) & in_order(left_head, right_head)
            )
            merged[:, step] = np.where(take_left, left_head, right_head)
            left, right = left + take_left, right + ~take_left
        order = merged.ravel()[:count]
        run_length = 2 * run_length
    return order
