"""Queries for community-level metrics."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from threadmood.jobs import publishing
from threadmood.operators import clustering, communities
from threadmood.plans.inputs import (
    SNAPSHOT_TIME,
    read_communities_and_posts,
    read_posts_and_comments,
    read_communities,
    read_posts,
)
from threadmood.scaling.scratch import create_scratch_folder, create_scratch_path
from threadmood.sources import json_lines
from threadmood.sources.store import Store


def community_summary(
    spark: SparkSession, data_dir: str, community: str | None = None
) -> DataFrame:
    """Return post and labelled comment counts and positive/negative percentages per community."""
    communities_df = _filter_by_community(
        community, read_communities(spark, data_dir), "name"
    )
    return communities.community_summary(
        communities_df, *read_posts_and_comments(spark, data_dir, community)
    )


def community_status(
    spark: SparkSession, data_dir: str, community: str | None = None
) -> DataFrame:
    """Return each community's priority, data notice, post count and whether it is crawled next."""
    status_df = communities.community_status(
        *read_communities_and_posts(spark, data_dir)
    )
    return _filter_by_community(community, status_df, "name")


def comment_sentiment(
    spark: SparkSession, data_dir: str, community: str | None = None
) -> DataFrame:
    """Return each community's labelled comments with their sentiment scores."""
    return communities.comment_sentiment(
        *read_posts_and_comments(spark, data_dir, community)
    )


def post_counts(
    spark: SparkSession, data_dir: str, community: str | None = None
) -> DataFrame:
    """Count stored posts per community and in total."""
    return _filter_by_community(
        community, communities.post_counts(read_posts(spark, data_dir))
    )


def fetch_type_counts(
    spark: SparkSession,
    data_dir: str,
    json_dir: str | None = None,
    community: str | None = None,
) -> DataFrame:
    """Count posts per community and fetch type, and write one JSON record per community."""
    counts_df = communities.count_posts_by_fetch_type(
        _filter_by_community(community, read_posts(spark, data_dir))
    )
    json_dir = json_dir or create_scratch_path(spark, "fetch-types")
    json_lines.write_records(communities.build_fetch_type_maps(counts_df), json_dir)
    return counts_df


def seen_post_ids(
    spark: SparkSession, data_dir: str, names: Sequence[str] | None = None
) -> DataFrame:
    """Return stored post IDs for the communities crawled next, so the crawler can skip them."""
    return communities.get_seen_post_ids(
        *read_communities_and_posts(spark, data_dir), names
    )


def sentiment_by_listing(
    spark: SparkSession, data_dir: str, community: str | None = None
) -> DataFrame:
    """Aggregate sentiment by listing to measure the bias that balanced sampling offsets."""
    return communities.sentiment_by_listing(
        *read_posts_and_comments(spark, data_dir, community)
    )


def approx_active_authors(
    spark: SparkSession, data_dir: str, community: str | None = None
) -> DataFrame:
    """Estimate distinct authors of labelled comments per community, by month and overall."""
    return communities.estimate_active_authors(
        *read_posts_and_comments(spark, data_dir, community)
    )


def cluster_communities(
    spark: SparkSession, data_dir: str, groups: int = 4
) -> DataFrame:
    """Cluster communities by their mean sentiment scores."""
    profiles_df = clustering.build_community_profiles(
        *read_posts_and_comments(spark, data_dir)
    )
    return clustering.cluster_profiles(profiles_df, groups)


def publish_community_reports(
    spark: SparkSession, data_dir: str, now: datetime | None = SNAPSHOT_TIME
) -> DataFrame:
    """Publish a JSON report per community, then read back and flatten its metrics."""
    output_dir = create_scratch_folder(spark, "publication")
    return publishing.flatten_metrics(
        publishing.publish(Store(spark, data_dir), output_dir, now)
    )


def _filter_by_community(
    community: str | None, df: DataFrame, column: str = "subreddit_name"
) -> DataFrame:
    return df if community is None else df.filter(df[column] == community)
