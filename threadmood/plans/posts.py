"""Queries for post-level sentiment."""

from pyspark.sql import DataFrame, SparkSession

from threadmood.operators import density, distributions, posts
from threadmood.plans.inputs import read_posts_and_comments
from threadmood.scaling.scratch import materialize
from threadmood.schemas import MEAN_COLUMNS

_COMMUNITY_KEYS = ["subreddit_name"]


def post_features(
    spark: SparkSession, data_dir: str, community: str | None = None
) -> DataFrame:
    """Compute each post's labelled comment count, mean scores and label percentages."""
    return posts.compute_post_features(
        *read_posts_and_comments(spark, data_dir, community)
    )


def post_scores_long(
    spark: SparkSession, data_dir: str, community: str | None = None
) -> DataFrame:
    """Unpivot each post's mean scores to one row per sentiment, for distribution charts."""
    return posts.unpivot_means(post_features(spark, data_dir, community))


def post_score_histogram(
    spark: SparkSession, data_dir: str, community: str | None = None
) -> DataFrame:
    """Compute a 25-bin percentage histogram of posts' mean scores per community and sentiment."""
    features_df = post_features(spark, data_dir, community)
    return _rename_to_posts_count(
        distributions.histogram(features_df, MEAN_COLUMNS, _COMMUNITY_KEYS)
    )


def post_score_density(
    spark: SparkSession, data_dir: str, community: str | None = None
) -> DataFrame:
    """Compute the 50-bin density of fully scored posts' means, to plot with ``post_score_kde``."""
    features_df = posts.filter_fully_scored(post_features(spark, data_dir, community))
    return _rename_to_posts_count(
        distributions.compute_binned_density(features_df, MEAN_COLUMNS, _COMMUNITY_KEYS)
    )


def post_score_kde(
    spark: SparkSession, data_dir: str, community: str | None = None
) -> DataFrame:
    """Compute kernel density estimates of fully scored posts' mean scores per community."""
    features_df = posts.filter_fully_scored(post_features(spark, data_dir, community))
    means_df = materialize(
        features_df.select("post_id", "subreddit_name", *MEAN_COLUMNS), "post-means"
    )
    return _rename_to_posts_count(
        density.compute_kde_curves(means_df, MEAN_COLUMNS, _COMMUNITY_KEYS)
    ).drop("bandwidth")


def top_posts(
    spark: SparkSession, data_dir: str, community: str | None = None
) -> DataFrame:
    """The ten most discussed posts of each community, with their label shares."""
    return posts.top_posts(*read_posts_and_comments(spark, data_dir, community))


def diverging_counts(
    spark: SparkSession, data_dir: str, community: str | None = None
) -> DataFrame:
    """Positive against negative comments on each community's ten most discussed posts."""
    return posts.compute_diverging_counts(
        *read_posts_and_comments(spark, data_dir, community)
    )


def stacked_counts(
    spark: SparkSession, data_dir: str, community: str | None = None
) -> DataFrame:
    """Positive and negative comments on each community's five most discussed posts."""
    return posts.stacked_counts(*read_posts_and_comments(spark, data_dir, community))


def _rename_to_posts_count(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("count", "posts_count")
