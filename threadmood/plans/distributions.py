"""Queries for comment sentiment score distributions."""

from pyspark.sql import DataFrame, SparkSession

from threadmood.operators import communities, density, distributions
from threadmood.operators.tallies import filter_labelled
from threadmood.plans.inputs import read_posts_and_comments, read_comments
from threadmood.scaling.scratch import materialize
from threadmood.schemas import SCORE_COLUMNS

_COMMUNITY_KEYS = ["subreddit_name"]


def scores_long(
    spark: SparkSession, data_dir: str, community: str | None = None
) -> DataFrame:
    """Unpivot labelled comments' scores to one row per sentiment, for distribution charts."""
    tables = read_posts_and_comments(spark, data_dir, community)
    return distributions.unpivot_scores(
        communities.comment_sentiment(*tables), SCORE_COLUMNS
    )


def score_histogram(
    spark: SparkSession, data_dir: str, community: str | None = None
) -> DataFrame:
    """Compute a 25-bin percentage histogram of comment scores per community and sentiment."""
    scores_df = _read_community_scores(spark, data_dir, community)
    return _rename_to_comments_count(
        distributions.histogram(scores_df, SCORE_COLUMNS, _COMMUNITY_KEYS)
    )


def score_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin score density per sentiment over all labelled comments."""
    scores_df = filter_labelled(read_comments(spark, data_dir))
    return _rename_to_comments_count(
        distributions.compute_binned_density(scores_df, SCORE_COLUMNS)
    )


def score_kde(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate (KDE) per sentiment over all labelled comments."""
    scores_df = filter_labelled(read_comments(spark, data_dir))
    return density.compute_kde_curves(scores_df, SCORE_COLUMNS, steps=100).drop("count")


def approx_score_quantiles(
    spark: SparkSession, data_dir: str, community: str | None = None
) -> DataFrame:
    """Estimate the 10th, 50th and 90th score percentiles per community and sentiment."""
    scores_df = _read_community_scores(spark, data_dir, community)
    return _rename_to_comments_count(
        distributions.compute_approx_quantiles(
            scores_df, SCORE_COLUMNS, _COMMUNITY_KEYS
        )
    )


def approx_community_kde(
    spark: SparkSession, data_dir: str, community: str | None = None
) -> DataFrame:
    """Approximate the KDE of each community's scores to within 0.5% of the exact curves."""
    scores_df = materialize(
        _read_community_scores(spark, data_dir, community), "community-scores"
    )
    terms = density.APPROXIMATE_TERMS
    return _rename_to_comments_count(
        density.compute_kde_curves(
            scores_df, SCORE_COLUMNS, _COMMUNITY_KEYS, terms=terms
        )
    )


def _read_community_scores(
    spark: SparkSession, data_dir: str, community: str | None
) -> DataFrame:
    tables = read_posts_and_comments(spark, data_dir, community)
    comments_df = communities.get_labelled_comments(*tables)
    return comments_df.select("comment_id", "subreddit_name", *SCORE_COLUMNS)


def _rename_to_comments_count(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("count", "comments_count")
