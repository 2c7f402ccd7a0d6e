"""Text analytics: term frequencies, topic tracking and posting activity."""

from pyspark.sql import DataFrame, SparkSession

from threadmood.functions.text import uppercase_word_count
from threadmood.operators import normalize, terms, topics
from threadmood.plans.inputs import (
    read_posts_and_comments,
    read_comments,
    read_communities,
)
from threadmood.sources.parquet import read_table


def caps_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the all-caps words in the raw text of each comment."""
    caps_count = uppercase_word_count("body").alias("caps_words")
    return read_comments(spark, data_dir).select("comment_id", caps_count)


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terms that account for at least 0.2% of the comment tokens for each label."""
    return terms.find_frequent_terms(read_comments(spark, data_dir))


def keyword_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts whose titles match a watched topic, with their comment count and sentiment."""
    return topics.keyword_posts(
        _read_keywords(spark, data_dir), *read_posts_and_comments(spark, data_dir)
    )


def topic_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly sentiment of the comments that mention each watched topic."""
    return topics.compute_topic_trend(
        _read_keywords(spark, data_dir), *read_posts_and_comments(spark, data_dir)
    )


def topic_event_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each watched topic's sentiment in the week before and the week after its event."""
    return topics.compute_event_impact(
        _read_keywords(spark, data_dir), read_comments(spark, data_dir)
    )


def discover_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find communities in the listings that discuss each watched topic, as candidates to track."""
    keywords = _read_keywords(spark, data_dir)
    entries = read_table(spark, data_dir, "listing_entries")
    return topics.discover_communities(
        keywords, entries, read_communities(spark, data_dir)
    )


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate comment activity by community, weekday and hour from the normalized raw exports."""
    posts = normalize.normalize(
        read_table(spark, data_dir, "raw_posts"), normalize.POSTS
    )
    comments = normalize.normalize(
        read_table(spark, data_dir, "raw_comments"), normalize.COMMENTS
    )
    return normalize.weekday_hour_profile(posts, comments)


def _read_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "watch_keywords")
