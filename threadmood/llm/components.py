"""Connected components using the alternating large-star/small-star method (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmood.llm.steps import materialize, materialize_with_cleanup
from threadmood.scaling.skew import lookup_join, shuffled_lookup_join

# Spark decides to broadcast based on file size, but a small file can hold millions of edges.
MAX_BROADCAST_EDGES = 50_000


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest node in its component.

    Roots have no row of their own. Self-loops and edges with a null endpoint are ignored.
    Each iteration is materialized; the iteration count is logarithmic in the longest path length.
    """
    src, dst = pairs.columns
    oriented_cols = F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")

    def run_until_converged() -> DataFrame:
        edges = materialize(
            pairs.filter(F.col(src) != F.col(dst)).select(*oriented_cols), "links"
        )
        while not _has_converged(edges):
            can_broadcast = edges.count() <= MAX_BROADCAST_EDGES
            edges = materialize(
                _small_star(_large_star(edges, can_broadcast), can_broadcast), "links"
            )
        return edges

    return materialize_with_cleanup(
        pairs.sparkSession, run_until_converged, "components"
    )


def _min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame, can_broadcast: bool) -> DataFrame:
    """Connect each node's larger neighbors to its minimum neighbor, salting high-degree nodes."""
    min_neighbors = _min_neighbors(edges).withColumnRenamed("node", "root")
    join_fn = lookup_join if can_broadcast else shuffled_lookup_join
    joined = join_fn(edges, min_neighbors, "root", "left", spread_by="node")
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame, can_broadcast: bool) -> DataFrame:
    """Connect each node and its smaller neighbors to its minimum neighbor."""
    relinked_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    min_neighbors = _min_neighbors(edges)
    joined = edges.join(
        min_neighbors if can_broadcast else min_neighbors.hint("merge"), "node"
    )
    return joined.select(
        relinked_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1, so all components are stars."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), F.count("*").alias("edges")
    )
    return degrees.filter((F.col("points") == 1) & (F.col("edges") > 1)).count() == 0
