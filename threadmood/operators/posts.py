"""Sentiment per post, and each community's most discussed posts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadmood.operators import tallies
from threadmood.scaling.skew import top_n_per_group
from threadmood.schemas import MEAN_COLUMNS, SENTIMENTS


def compute_post_features(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Compute each post's labelled comment count, mean scores and label shares.

    Means and shares are null for posts without labelled comments.
    """
    return posts.join(tallies.tally(comments, "post_id"), "post_id", "left").select(
        "post_id",
        "subreddit_name",
        F.coalesce("comments_count", F.lit(0)).alias("num_comments"),
        *tallies.mean_score_columns(SENTIMENTS),
        *tallies.label_share_columns(),
    )


def filter_fully_scored(features: DataFrame) -> DataFrame:
    """Keep posts whose three mean scores are all non-null."""
    return features.dropna(subset=list(MEAN_COLUMNS))


def unpivot_means(features: DataFrame) -> DataFrame:
    """Unpivot ``compute_post_features`` to one row per post and ``sentiment``, keeping nulls."""
    id_cols = ["post_id", "subreddit_name"]
    return features.unpivot(id_cols, list(MEAN_COLUMNS), "sentiment", "probability")


def top_posts(posts: DataFrame, comments: DataFrame, limit: int = 10) -> DataFrame:
    """Return each community's top fully scored posts by labelled comment count, then by id."""
    return _get_most_commented_posts(posts, comments, limit).select(
        "subreddit_name",
        F.col("place").alias("post_rank"),
        "post_id",
        "title",
        F.col("comments_count").alias("num_comments"),
        *tallies.label_share_columns(),
    )


def compute_diverging_counts(
    posts: DataFrame, comments: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top posts' label counts for a diverging bar chart, negating the negative count."""
    id_cols = [
        "subreddit_name",
        "post_id",
        F.col("comments_count").alias("num_comments"),
    ]
    value_cols = [
        F.col("positive_count").alias("num_positive"),
        (-F.col("negative_count")).alias("num_negative"),
    ]
    return _get_most_commented_posts(posts, comments, limit).unpivot(
        id_cols, value_cols, "sentiment", "count"
    )


def stacked_counts(posts: DataFrame, comments: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top posts' label counts for a stacked bar chart, numbered by ascending total."""
    total_count = F.col("positive_count") + F.col("negative_count")
    display_order = F.row_number().over(
        Window.partitionBy("subreddit_name").orderBy(total_count, "post_id")
    )
    value_cols = [
        F.col(f"{label}_count").alias(f"num_{label}")
        for label in ("positive", "negative")
    ]
    return (
        _get_most_commented_posts(posts, comments, limit)
        .withColumn("display_order", display_order)
        .unpivot(
            ["subreddit_name", "post_id", "display_order"],
            value_cols,
            "sentiment",
            "count",
        )
    )


def _get_most_commented_posts(
    posts: DataFrame, comments: DataFrame, limit: int
) -> DataFrame:
    per_post = filter_fully_scored(
        tallies.tally(comments, "post_id").select("*", *tallies.mean_score_columns())
    )
    candidates = per_post.join(
        posts.select("post_id", "subreddit_name", "title"), "post_id"
    )
    order_cols = [F.desc("comments_count"), "post_id"]
    return top_n_per_group(candidates, ["subreddit_name"], order_cols, limit)
