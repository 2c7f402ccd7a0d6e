"""Partial aggregates (sums and counts) of comment sentiment, used to derive all means and shares.

The aggregates are additive, so unless posts are small enough to broadcast, reports pre-aggregate
comments per post before joining to get the community. This avoids join skew: a post with a third
of all comments contributes only one row per bucket. Spark prunes the sums a report does not use.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmood.scaling.sizes import fits_broadcast
from threadmood.schemas import DOUBLE, LONG, SENTIMENTS

# Column order of the three mean scores in trend reports.
REPORT_LABEL_ORDER = ("positive", "neutral", "negative")

TALLY_TYPES = {
    "comments_count": LONG,
    "positive_count": LONG,
    "negative_count": LONG,
    **{f"{label}_sum": DOUBLE for label in SENTIMENTS},
    **{f"{label}_values": LONG for label in SENTIMENTS},
}


def filter_labelled(comments: DataFrame) -> DataFrame:
    """Return comments with a non-null ``pred_label``."""
    return comments.filter(F.col("pred_label").isNotNull())


def tally(comments: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate labelled comments into sentiment sums and counts, grouped by ``keys``."""
    label = F.col("pred_label")
    grouped = filter_labelled(comments).groupBy(*keys)
    return grouped.agg(
        F.count("*").alias("comments_count"),
        F.count_if(label == "positive").alias("positive_count"),
        F.count_if(label == "negative").alias("negative_count"),
        *(F.sum(f"{name}_score").alias(f"{name}_sum") for name in SENTIMENTS),
        *(F.count(f"{name}_score").alias(f"{name}_values") for name in SENTIMENTS),
    )


def merge(
    aggregates: DataFrame, *keys: Column | str, extra: Sequence[Column] = ()
) -> DataFrame:
    """Roll up partial aggregates by ``keys``, along with any ``extra`` aggregate expressions."""
    return aggregates.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in TALLY_TYPES), *extra
    )


def with_community(per_post: DataFrame, posts: DataFrame) -> DataFrame:
    """Add ``subreddit_name`` to per-post aggregates, dropping rows with no matching post."""
    return per_post.join(posts.select("post_id", "subreddit_name"), "post_id")


def by_community(posts: DataFrame, comments: DataFrame, **keys: Column) -> DataFrame:
    """Aggregate labelled comments by community and any additional named grouping keys."""
    keyed = comments.withColumns(keys)
    post_lookup = posts.select("post_id", "subreddit_name")
    if fits_broadcast(post_lookup):
        return tally(
            keyed.join(F.broadcast(post_lookup), "post_id"), "subreddit_name", *keys
        )
    return merge(
        tally(keyed, "post_id", *keys).join(post_lookup, "post_id"),
        "subreddit_name",
        *keys,
    )


def mean(label: str) -> Column:
    """Return the mean of a label's non-null scores from its sum and count, or null if none."""
    return F.try_divide(f"{label}_sum", f"{label}_values")


def mean_score_columns(labels: Sequence[str] = REPORT_LABEL_ORDER) -> list[Column]:
    """Build one ``avg_<label>`` column per label."""
    return [mean(label).alias(f"avg_{label}") for label in labels]


def label_share_columns(when_empty: float | None = None) -> list[Column]:
    """Build ``pct_positive`` and ``pct_negative``, the percentage of comments with each label."""
    return [
        F.coalesce(
            percent(f"{label}_count", "comments_count"), F.lit(when_empty)
        ).alias(f"pct_{label}")
        for label in ("positive", "negative")
    ]


def percent(part: str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(F.col(part) * 100.0, total)


def or_zero(name: str) -> Column:
    """Replace nulls in a count column with 0, typically after an outer join."""
    return F.coalesce(name, F.lit(0)).alias(name)
