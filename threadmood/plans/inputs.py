"""Table readers and defaults shared by the queries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from threadmood.operators.communities import filter_by_community
from threadmood.sources.store import Store

# Default ``now`` for queries over a static snapshot. Pass None to use the current time instead.
SNAPSHOT_TIME = datetime(2024, 1, 31, tzinfo=UTC)


def read_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the communities table from ``data_dir``."""
    return Store(spark, data_dir).communities.read()


def read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the posts table from ``data_dir``."""
    return Store(spark, data_dir).posts.read()


def read_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the comments table from ``data_dir``."""
    return Store(spark, data_dir).comments.read()


def read_communities_and_posts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the communities and posts tables, which determine what the collector fetches."""
    return read_communities(spark, data_dir), read_posts(spark, data_dir)


def read_posts_and_comments(
    spark: SparkSession, data_dir: str, community: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read posts and comments for sentiment reports, optionally filtered to one community."""
    return filter_by_community(
        community, read_posts(spark, data_dir), read_comments(spark, data_dir)
    )
