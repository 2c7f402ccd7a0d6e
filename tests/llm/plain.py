"""Slow and obvious versions of the operators, to test the real ones against."""

import math
import re
import string
from collections import Counter
from itertools import combinations, groupby

import xxhash

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, (text or "").translate(_LOWER))


def runs(places):
    """A set of integers as maximal (start, end) ranges."""
    groups = groupby(enumerate(sorted(places)), lambda pair: pair[1] - pair[0])
    members = ([place for _, place in group] for _, group in groups)
    return [(run[0], run[-1] + 1) for run in members]


def contamination(texts, items, window=10):
    """For each document: its number of words, its runs of hit words and the items found."""
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    windows = {}
    for item_id, text in items:
        item = words(text, pattern)
        for start in range(max(len(item) - window + 1, 1) if item else 0):
            windows.setdefault(tuple(item[start : start + window]), set()).add(item_id)
    lengths, results = set(map(len, windows)), {}
    for doc_id, text in texts.items():
        document = words(text, pattern)
        hit = set()
        found = set()
        for length in lengths:
            for start in range(len(document) - length + 1):
                if owners := windows.get(tuple(document[start : start + length])):
                    hit.update(range(start, start + length))
                    found |= owners
        results[doc_id] = len(document), runs(hit), sorted(found - {None})
    return results


def simhash(text, shingle=3):
    tokens = words(text)
    starts = range(max(len(tokens) - shingle + 1, 1) if tokens else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(tokens[at : at + shingle]).encode(), 42)
        for at in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_near_duplicate_pairs(prints, max_distance):
    pairs = combinations(sorted(prints), 2)
    return [
        (a, b) for a, b in pairs if (prints[a] ^ prints[b]).bit_count() <= max_distance
    ]


def components(nodes, links):
    roots = {node: node for node in nodes}
    for one, other in links:
        low, high = sorted((roots[one], roots[other]))
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots


def secrets(text, rules, whole_matches=False):
    """(kind, start, end) of every secret, by start and then by rule."""
    found = [
        (
            match.start(0 if whole_matches else rule.group),
            at,
            rule.kind,
            match.end(rule.group),
        )
        for at, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def remove_repeated_spans(texts, window=50):
    """For each document: the removed byte ranges and the kept bytes."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [data[at : at + window] for at in range(len(data) - window + 1)]
        gone = {
            at + i
            for at, part in enumerate(windows)
            if part in seen
            for i in range(window)
        }
        results[doc_id] = runs(gone), bytes(
            b for at, b in enumerate(data) if at not in gone
        )
        seen.update(windows)
    return results


class NgramCounts:
    """Counts of the n-grams and contexts of some texts."""

    def __init__(self, texts, order):
        self.order = order
        grams = (
            gram[at:]
            for text in texts
            for gram in self.grams(text)
            for at in range(order)
        )
        self.counts = Counter(grams)
        self.contexts = Counter()
        for gram, count in self.counts.items():
            self.contexts[gram[:-1]] += count
        self.distinct_tokens = sum(len(gram) == 1 for gram in self.counts)

    def grams(self, text):
        tokens = [" start"] * (self.order - 1) + words(text) + [" end"]
        return [
            tuple(tokens[at : at + self.order])
            for at in range(len(tokens) - self.order + 1)
        ]

    def bucket_and_estimate(self, gram):
        seen = self.contexts[gram[:-1]]
        if not seen:
            return 0, 0.0
        return (1 if len(gram) == 1 else int(2 * math.log2(seen)) + 1), self.counts[
            gram
        ] / seen

    def probability(self, gram, weights, uniform):
        if not gram:
            return uniform
        bucket, estimate = self.bucket_and_estimate(gram)
        learned = weights[len(gram) - 1]
        nearest = max((other for other in learned if other <= bucket), default=None)
        weight = learned.get(nearest, 0.5) if bucket else 0.0
        return weight * estimate + (1 - weight) * self.probability(
            gram[1:], weights, uniform
        )


def deleted_interpolation(texts, retained, deleted, order):
    """Each text's log10 probability, with weights fitted token by token on the deleted texts."""
    everything = NgramCounts(retained + deleted, order)
    part = NgramCounts(retained, order)
    uniform = 1 / (everything.distinct_tokens + 1)
    weights = []
    for length in range(1, order + 1):
        events = {}
        for gram in (gram[-length:] for text in deleted for gram in part.grams(text)):
            bucket, estimate = part.bucket_and_estimate(gram)
            lower = part.probability(gram[1:], weights, uniform)
            events.setdefault(bucket, Counter())[estimate, lower] += 1
        weights.append(
            {
                bucket: _fit_interpolation_weight(pairs)
                for bucket, pairs in events.items()
                if bucket
            }
        )
    return {
        doc_id: sum(
            math.log10(everything.probability(g, weights, uniform))
            for g in part.grams(text)
        )
        for doc_id, text in texts.items()
    }


def _fit_interpolation_weight(pairs):
    weight = 0.5
    for _ in range(500):
        shares = (
            n * weight * p / (weight * p + (1 - weight) * q)
            for (p, q), n in pairs.items()
        )
        weight = (sum(shares) + 0.5) / (pairs.total() + 1)
    return weight


def count_best_fit_sequences(lengths, capacity):
    """How many sequences best-fit decreasing needs."""
    free = []
    for length in sorted(lengths, reverse=True):
        fitting = [room for room in free if room >= length]
        if fitting:
            free.remove(min(fitting))
        free.append(min(fitting, default=capacity) - length)
    return len(free)
