"""Group near-duplicate documents by SimHash, using a grid join on per-segment bit counts.

Counting the set bits in each segment maps a fingerprint to a point on an integer grid. Flipping a
bit moves the point one step, so the Manhattan distance between two points never exceeds the
Hamming distance between their fingerprints. Each point is expanded to the cells within half the
maximum distance, and an equi-join on the cell finds candidate pairs. Candidates are then verified
by their exact Hamming distance.
"""

import random
from functools import reduce
from itertools import combinations_with_replacement, product
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmood.llm.components import connected_components
from threadmood.llm.corpus import get_document_texts, extract_lowercase_words
from threadmood.llm.steps import materialize
from threadmood.scaling.skew import shuffled_lookup_join

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def find_near_duplicate_groups(
    docs_df: DataFrame, shingle: int = 3, max_distance: int = 2, segments: int = 32
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in the component.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``.
    Fingerprints are deduplicated before the search. ``segments`` must divide 64 and affects only
    performance: more segments give fewer false positives but more cells to probe, which matters
    at distances of 3 or more.

    Null or blank texts have fingerprint 0 and are matched like any other. Rows with a null
    ``doc_id`` are dropped, duplicate ids keep the maximum text, and other columns are ignored.
    """
    fingerprints_df = materialize(fingerprints(docs_df, shingle), "fingerprints")
    nodes_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("node")),
        "classes",
    )
    roots_df = connected_components(
        find_similar_pairs(nodes_df, max_distance, segments)
    )
    groups_df = nodes_df.join(roots_df.hint("merge"), "node", "left")
    groups_df = groups_df.select(
        "fingerprint", F.coalesce("root", "node").alias("component_id")
    )
    members_df = shuffled_lookup_join(
        fingerprints_df, groups_df, "fingerprint", "inner", spread_by="doc_id"
    )
    return members_df.select("doc_id", "fingerprint", "component_id")


def fingerprints(docs_df: DataFrame, shingle: int = 3) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint``, the bitwise majority of its shingles' XXH64 hashes.

    Text is split into words on whitespace, with only A to Z lowercased. A text with fewer than
    ``shingle`` words forms a single shingle. Tied bits are 0.
    """
    words_df = get_document_texts(docs_df).select(
        "doc_id", extract_lowercase_words(F.col("text"), WORD_PATTERN).alias("words")
    )
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - shingle, F.lit(0)))
    shingle_text = F.concat_ws(
        " ", *(F.get("words", F.col("start") + offset) for offset in range(shingle))
    )
    hashes_df = words_df.withColumn("start", F.explode(starts)).select(
        "doc_id",
        F.when(F.size("words") > 0, F.xxhash64(shingle_text))
        .otherwise(0)
        .alias("hash"),
    )
    # Each 64-bit sum packs two counters, for bit positions 32 apart.
    lane_exprs = (
        f"sum(shiftright(hash, {bit}) & {1 << 32 | 1}) AS lane_{bit}"
        for bit in range(32)
    )
    bit_counts_df = hashes_df.groupBy("doc_id").agg(
        F.count("*").alias("shingles"), *map(F.expr, lane_exprs)
    )
    majority_exprs = (
        f"if(2 * (shiftright(lane_{bit}, {shift}) & {(1 << 32) - 1}) > shingles, "
        f"shiftleft(1L, {shift + bit}), 0L)"
        for shift, bit in product((0, 32), range(32))
    )
    return bit_counts_df.select(
        "doc_id", F.expr(" | ".join(majority_exprs)).alias("fingerprint")
    )


def find_similar_pairs(
    nodes_df: DataFrame, max_distance: int = 2, segments: int = 32
) -> DataFrame:
    """Return the unique ``node`` pairs whose fingerprints differ in 1 to ``max_distance`` bits."""
    if 64 % segments:
        raise ValueError("segments must divide 64")
    grid = _BitCountGrid(segments)
    walks = grid.walks((max_distance + 1) // 2)
    left_df = grid.cells(nodes_df, walks).alias("one")
    right_df = grid.cells(
        nodes_df, [walk for walk in walks if walk.steps <= max_distance // 2]
    )

    def get_walk_field(side: str, field: str) -> Column:
        return F.get(
            F.lit([getattr(walk, field) for walk in walks]), F.col(f"{side}.walk")
        )

    left = F.col("one.fingerprint")
    right = F.col("other.fingerprint")
    # A pair can match in many cells. To avoid duplicates, keep only the midpoint of the shortest
    # path that traverses the segments in order.
    is_midpoint = (
        get_walk_field("one", "steps") - get_walk_field("other", "steps")
    ).between(0, 1)
    is_in_order = get_walk_field("one", "last_segment") <= get_walk_field(
        "other", "first_segment"
    )
    is_shortest_path = grid.distance(left, right) == get_walk_field(
        "one", "steps"
    ) + get_walk_field("other", "steps")
    # Force a sort-merge join. Spark's size estimate ignores that each fingerprint explodes into
    # dozens of cells, so it would otherwise broadcast hundreds of megabytes.
    candidates_df = left_df.join(right_df.alias("other").hint("merge"), "cell").filter(
        (left < right) & is_midpoint & is_in_order & is_shortest_path
    )
    verified_df = candidates_df.filter(
        F.bit_count(left.bitwiseXOR(right)) <= max_distance
    )
    return verified_df.select(
        F.col("one.node").alias("one"), F.col("other.node").alias("other")
    )


class _GridTraversal(NamedTuple):
    steps: int
    shift: int
    first_segment: int
    first_step: int
    last_segment: int


class _BitCountGrid:
    """Grid of bit counts. A cell ID is the sum of its coordinates weighted by random strides."""

    def __init__(self, segments: int):
        self._segments = segments
        self._width = 64 // segments
        rng = random.Random(0)
        self._strides = [rng.getrandbits(56) for _ in range(segments)]

    def walks(self, max_steps: int) -> list[_GridTraversal]:
        """Return the walks to all cells within Manhattan distance ``max_steps``, shortest first."""
        walks = [_GridTraversal(0, 0, self._segments, 0, -1)]
        moves = list(product(range(self._segments), (-1, 1)))
        for num_steps in range(1, max_steps + 1):
            for path in combinations_with_replacement(moves, num_steps):
                if not any((segment, -step) in path for segment, step in path):
                    shift = sum(step * self._strides[segment] for segment, step in path)
                    walks.append(
                        _GridTraversal(num_steps, shift, *path[0], path[-1][0])
                    )
        return walks

    def cells(self, nodes_df: DataFrame, walks: list[_GridTraversal]) -> DataFrame:
        """Explode each node into one row per walk whose first step is in bounds.

        ``walk`` is the index of the walk and ``cell`` is its destination.
        """
        fingerprint = F.col("fingerprint")
        terms = (
            self._count(fingerprint, i) * stride
            for i, stride in enumerate(self._strides)
        )
        origins_df = nodes_df.select(
            "node", "fingerprint", reduce(add, terms).alias("home")
        )
        shifts = F.lit([walk.shift for walk in walks])
        exploded_df = origins_df.select(
            "*", F.posexplode(shifts).alias("walk", "shift")
        )
        first_segment = F.get(F.lit([walk.first_segment for walk in walks]), "walk")
        first_step = F.get(F.lit([walk.first_step for walk in walks]), "walk")
        is_in_bounds = (self._count(fingerprint, first_segment) + first_step).between(
            0, self._width
        )
        cell = (F.col("home") + F.col("shift")).alias("cell")
        return exploded_df.filter(is_in_bounds).select(
            "node", "fingerprint", "walk", cell
        )

    def distance(self, left: Column, right: Column) -> Column:
        """Return the Manhattan distance between the grid points of two fingerprints."""
        deltas = (
            self._count(left, i) - self._count(right, i) for i in range(self._segments)
        )
        return reduce(add, map(F.abs, deltas))

    def _count(self, fingerprint: Column, segment: Column | int) -> Column:
        left_aligned = F.call_function(
            "shiftleft", fingerprint, F.lit(segment * self._width)
        )
        return F.bit_count(F.shiftrightunsigned(left_aligned, 64 - self._width)).cast(
            "long"
        )
