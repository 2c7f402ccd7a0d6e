"""Gaussian kernel density estimation (KDE) that avoids the O(values * points) cost.

This is the fast Gauss transform (Greengard and Strain, 1991) in its Taylor form. In units of
the bandwidth, let a value lie ``d`` and a curve point ``z`` from the centre of a narrow cell::

    exp(-(z - d)^2 / 2) = exp(-z^2 / 2) * sum over k of z^k / k! * d^k * exp(-d^2 / 2)

The factors in ``d`` do not depend on the point. A plain aggregation sums them per cell, and
only the cells, a few thousand for even the largest group, are evaluated at every point.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmood.scaling.scratch import materialize_if_large
from threadmood.scaling.skew import lookup_join

# Number of Taylor series terms. Where the density is not negligible, the relative error is
# below 1e-11 with 14 terms and below 0.5% with 4.
EXACT_TERMS = 14
APPROXIMATE_TERMS = 4

MIN_DEVIATION = 1e-9
MIN_DENSITY = 1e-12

_CELLS_PER_BANDWIDTH = 8
# Beyond this many bandwidths a kernel is below 1e-36.
_KERNEL_RADIUS = 13


def compute_kde_curves(
    df: DataFrame,
    value_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    steps: int = 50,
    terms: int = EXACT_TERMS,
) -> DataFrame:
    """Estimate each value column's ``density`` at ``x = point / steps``, for points 0 to ``steps``.

    The ``bandwidth`` follows Scott's rule: the sample standard deviation times ``count ** -0.2``.
    Fewer than two values, or constant values, produce no curve. ``df`` is read more than once;
    with ``group_cols`` it should include an id column so large groups can be spread across tasks.
    """
    curve_keys = [*group_cols, "sentiment"]
    stats_aggs = [F.max(name).alias(name) for name in ("count", "bandwidth")]
    cell_width = F.col("bandwidth") / _CELLS_PER_BANDWIDTH
    binned = (
        _with_bandwidths(df, value_cols, group_cols)
        .withColumn("centre", F.rint(F.col("value") / cell_width) * cell_width)
        .withColumn("offset", (F.col("value") - F.col("centre")) / F.col("bandwidth"))
    )
    cells = binned.groupBy(*curve_keys, "centre").agg(
        *stats_aggs, *_moments(F.col("offset"), terms)
    )
    # Repartition by curve before exploding, so the cells * points rows are never shuffled.
    cell_points = (
        cells.repartition(*curve_keys)
        .withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(steps))))
        .withColumn(
            "distance", (F.col("point") / steps - F.col("centre")) / F.col("bandwidth")
        )
    )
    kernel_sums = cell_points.groupBy(*curve_keys, "point").agg(
        *stats_aggs, F.sum(_kernel_sum(F.col("distance"), terms)).alias("kernels")
    )
    density = F.col("kernels") / (
        F.col("count") * F.col("bandwidth") * math.sqrt(2 * math.pi)
    )
    return kernel_sums.select(
        *group_cols,
        "sentiment",
        "point",
        (F.col("point") / steps).alias("x"),
        "count",
        "bandwidth",
        F.when(density >= MIN_DENSITY, density).otherwise(0.0).alias("density"),
    )


def _with_bandwidths(
    df: DataFrame, value_cols: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Unpivot non-null values and add their curve's count and bandwidth; drop those without one."""

    def build_stats_struct(name: str) -> Column:
        count, stddev = F.count(name), F.stddev_samp(name)
        bandwidth = F.when(stddev >= MIN_DEVIATION, stddev * F.pow(count, -0.2))
        return F.struct(count.alias("count"), bandwidth.alias("bandwidth")).alias(name)

    stats = df.groupBy(*group_cols).agg(
        F.struct(*map(build_stats_struct, value_cols)).alias("shape")
    )
    if group_cols:
        # Cells depend on the bandwidth, whose last digit could change if a lost task is recomputed.
        stats = materialize_if_large(stats, "bandwidths")
        hashed = df.withColumn("row_hash", F.hash(*df.columns))
        with_stats = lookup_join(
            hashed, stats, group_cols, "inner", spread_by="row_hash"
        )
    else:
        with_stats = df.withColumn("shape", stats.scalar())
    value_structs = [
        F.struct(
            F.lit(name).alias("sentiment"),
            F.col(name).alias("value"),
            F.col(f"shape.{name}.count"),
            F.col(f"shape.{name}.bandwidth"),
        )
        for name in value_cols
    ]
    unpivoted = with_stats.select(*group_cols, F.inline(F.array(*value_structs)))
    return unpivoted.dropna(subset=["value", "bandwidth"])


def _moments(offset: Column, terms: int) -> list[Column]:
    moments, term = [], F.exp(-offset * offset / 2)
    for power in range(terms):
        moments.append(F.sum(term).alias(f"moment_{power}"))
        term = term * offset
    return moments


def _kernel_sum(distance: Column, terms: int) -> Column:
    """Evaluate the sum of a cell's kernels at one point using Horner's method."""
    series = F.col(f"moment_{terms - 1}")
    for power in range(terms - 1, 0, -1):
        series = F.col(f"moment_{power - 1}") + series * distance * (1 / power)
    within_radius = F.abs(distance) <= _KERNEL_RADIUS
    return F.when(within_radius, F.exp(-distance * distance / 2) * series).otherwise(
        0.0
    )
