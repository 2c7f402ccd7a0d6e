"""Plan sequence packing from a histogram of chunk lengths (based on Krell et al., 2021).

A plan specifies how often to use each pattern of lengths. It is computed from the histogram alone,
so its cost and size depend on the sequence capacity and not on the number of documents.
"""

from bisect import bisect_left, insort
from collections import Counter

import numpy as np

# A pattern maps each length to its number of chunks; a plan lists (pattern, repeat count) pairs.
PackingPlan = list[tuple[Counter, int]]

_MAX_PRICING_ROUNDS = 40
_STEPS_PER_PRICING = 60


def plan_packs(histogram: np.ndarray) -> PackingPlan:
    """Return a plan that packs exactly ``histogram[n]`` chunks of each length ``n >= 1``.

    The last histogram index is the sequence capacity. Repeat counts for the patterns that fill it
    exactly are fitted to the histogram and rounded; the remainder is packed with best-fit
    decreasing.
    """
    patterns = enumerate_full_patterns(histogram)
    repeats = fit_repeat_counts(patterns, histogram)
    # Each long chunk needs its own sequence anyway. When there are many, it is better to fill
    # their remaining space with short chunks than to pack the short chunks separately.
    long_pattern_repeats = repeats * (2 * patterns[:, -1] >= len(histogram))
    plans = (
        _round_to_plan(patterns, candidate, histogram)
        for candidate in (repeats, long_pattern_repeats)
    )
    return min(plans, key=lambda plan: sum(count for _, count in plan))


def _round_to_plan(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> PackingPlan:
    plan, remaining = [], histogram.copy()
    for index in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats > 0.5)]:
        pattern = Counter(length for length in patterns[index].tolist() if length)
        max_repeats = min(
            int(remaining[length]) // num_chunks
            for length, num_chunks in pattern.items()
        )
        if count := min(round(repeats[index]), max_repeats):
            plan.append((pattern, count))
            remaining[list(pattern)] -= count * np.array(list(pattern.values()))
    return plan + best_fit_decreasing(remaining)


def enumerate_full_patterns(histogram: np.ndarray) -> np.ndarray:
    """List all ways to fill the capacity with up to three observed lengths; 0 marks an empty slot."""
    capacity = len(histogram) - 1
    is_observed = np.concatenate([[True], histogram[1:] > 0])
    lengths = np.flatnonzero(is_observed)
    shortest, middle = np.meshgrid(
        lengths[3 * lengths <= capacity], lengths[2 * lengths <= capacity]
    )
    longest = capacity - shortest - middle
    return np.stack([shortest, middle, longest], -1)[
        (shortest <= middle) & (middle <= longest) & is_observed[longest]
    ]


def fit_repeat_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit the patterns' repeat counts to the histogram by non-negative least squares (NNLS).

    Uses an active-set method. Each pricing round adds the pattern with the steepest descent for
    every length, refits the active patterns and drops those that reach zero. The solution is
    sparse, so rounding the repeat counts introduces little error.
    """
    repeats = np.zeros(len(patterns))
    shortest, middle, longest = np.ascontiguousarray(patterns.T)
    for _ in range(_MAX_PRICING_ROUNDS):
        active = np.flatnonzero(repeats)
        residual = _compute_residual(patterns[active], repeats[active], histogram)
        descent = residual[shortest] + residual[middle] + residual[longest]
        max_descent = np.full(len(histogram), 1e-3)
        np.maximum.at(max_descent, longest, descent)
        candidates = np.flatnonzero(descent >= max_descent[longest])
        if not len(candidates):
            break
        active = np.union1d(
            active, candidates[np.unique(longest[candidates], return_index=True)[1]]
        )
        repeats[active] = _projected_gradient_descent(
            patterns[active], repeats[active], histogram
        )
    return repeats


def best_fit_decreasing(histogram: np.ndarray) -> PackingPlan:
    """Run best-fit decreasing bin packing, processing sequences with the same pattern together."""
    capacity = len(histogram) - 1
    groups = (
        []
    )  # (free tokens, pattern, sequence count), sorted by free tokens ascending
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            index = bisect_left(groups, length, key=lambda group: group[0])
            free_tokens, pattern, num_sequences = (
                groups.pop(index) if index < len(groups) else (capacity, {}, remaining)
            )
            chunks_per_sequence = min(free_tokens // length, remaining)
            num_filled = min(num_sequences, remaining // chunks_per_sequence)
            remaining -= num_filled * chunks_per_sequence
            updated_groups = [
                (
                    free_tokens - chunks_per_sequence * length,
                    Counter(pattern) + Counter({length: chunks_per_sequence}),
                    num_filled,
                )
            ]
            if pattern and num_filled < num_sequences:
                updated_groups.append(
                    (free_tokens, pattern, num_sequences - num_filled)
                )
            for group in updated_groups:
                insort(groups, group, key=lambda group: group[0])
    return [(pattern, num_sequences) for _, pattern, num_sequences in groups]


def _compute_residual(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    residual = histogram - np.bincount(
        patterns.ravel(), repeats.repeat(3), len(histogram)
    )
    residual[0] = 0
    return residual


def _projected_gradient_descent(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Refine the repeat counts by projected gradient descent with Nesterov momentum.

    Each pattern's step size is inversely proportional to how often its lengths occur across all
    the given patterns.
    """
    length_counts = np.bincount(patterns.ravel(), minlength=len(histogram))
    length_counts[0] = 0
    step_sizes = 1 / length_counts[patterns].sum(axis=1)
    lookahead = repeats
    for step in range(_STEPS_PER_PRICING):
        descent = _compute_residual(patterns, lookahead, histogram)[patterns].sum(
            axis=1
        )
        new_repeats = np.maximum(lookahead + step_sizes * descent, 0)
        lookahead = new_repeats + step / (step + 3) * (new_repeats - repeats)
        repeats = new_repeats
    return repeats
