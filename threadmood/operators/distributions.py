"""Distributions of sentiment probabilities: histograms, densities and quantiles.

Each operator takes comment or post rows with one column per sentiment and reports that column's
name in ``sentiment``. ``group_cols`` lists the columns to group by, if any.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadmood.operators.tallies import percent

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def unpivot_scores(df: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Unpivot the value columns into ``sentiment`` and ``probability``, keeping nulls."""
    id_cols = [name for name in df.columns if name not in value_cols]
    return df.unpivot(id_cols, list(value_cols), "sentiment", "probability")


def histogram(
    df: DataFrame,
    value_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    bins: int = 25,
) -> DataFrame:
    """Return the ``count`` and ``pct`` of values in each non-empty equal-width bin over [0, 1]."""
    total = F.sum("count").over(Window.partitionBy(*group_cols, "sentiment"))
    return _count_per_bin(df, value_cols, group_cols, bins).select(
        *group_cols,
        "sentiment",
        "bin",
        ((F.col("bin") - 1) / bins).alias("bin_start"),
        "count",
        percent("count", total).alias("pct"),
    )


def compute_binned_density(
    df: DataFrame,
    value_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    bins: int = 50,
) -> DataFrame:
    """Return every bin, empty or not, with a ``density`` that integrates to 1 per sentiment."""
    grouped = _count_per_bin(df, value_cols, group_cols, bins).groupBy(
        *group_cols, "sentiment"
    )
    all_bins = grouped.agg(
        F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias("counts"),
        F.sum("count").alias("total"),
    ).withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    count = F.coalesce(F.try_element_at("counts", "bin"), F.lit(0))
    return all_bins.select(
        *group_cols,
        "sentiment",
        "bin",
        ((F.col("bin") - 1) / bins).alias("bin_start"),
        count.alias("count"),
        (count * bins / F.col("total")).alias("density"),
    )


def _count_per_bin(
    df: DataFrame, value_cols: Sequence[str], group_cols: Sequence[str], bins: int
) -> DataFrame:
    """Count values per 1-based bin. The last bin includes 1; values outside [0, 1] are dropped."""
    value = F.col("probability")
    bin_number = F.least(F.floor(value * bins).cast("int") + 1, F.lit(bins))
    in_range = unpivot_scores(df.select(*group_cols, *value_cols), value_cols).filter(
        value.between(0, 1)
    )
    return in_range.groupBy(*group_cols, "sentiment", bin_number.alias("bin")).count()


def compute_approx_quantiles(
    df: DataFrame,
    value_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    percentiles: Sequence[int] = (10, 50, 90),
) -> DataFrame:
    """Return the exact ``count`` of non-null values and approximate ``p<percentile>`` columns.

    The sketches are mergeable and bounded in size, so a group's values are never collected.
    """
    fractions = [percentile / 100 for percentile in percentiles]
    sketches = [
        F.struct(
            F.count(name).alias("count"),
            F.percentile_approx(name, fractions, QUANTILE_ACCURACY).alias("found"),
        ).alias(name)
        for name in value_cols
    ]
    per_sentiment = df.groupBy(*group_cols).agg(*sketches)
    per_sentiment = per_sentiment.unpivot(
        list(group_cols), list(value_cols), "sentiment", "sketch"
    )
    quantile_cols = [
        F.get("sketch.found", index).alias(f"p{percentile}")
        for index, percentile in enumerate(percentiles)
    ]
    quantiles = per_sentiment.select(
        *group_cols, "sentiment", "sketch.count", *quantile_cols
    )
    return quantiles.filter(F.col("count") > 0)
