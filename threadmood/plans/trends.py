"""Sentiment trends over time."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from threadmood.jobs import daily_trends
from threadmood.operators import trends
from threadmood.plans.inputs import SNAPSHOT_TIME, read_posts_and_comments
from threadmood.sources.parquet import read_table
from threadmood.sources.store import Store

ReferenceTime = datetime | None


def trend_report(
    spark: SparkSession,
    data_dir: str,
    now: ReferenceTime = SNAPSHOT_TIME,
    community: str | None = None,
) -> DataFrame:
    """Return hourly, daily, weekly and monthly mean sentiment per community, with moving averages."""
    trends_df = trends.compute_sentiment_trends(
        *read_posts_and_comments(spark, data_dir), now, community
    )
    # The moving-average window leaves each series in one partition, so no global sort is needed.
    return trends.with_moving_averages(trends_df).sortWithinPartitions(
        *trends.SERIES_KEYS, "bucket"
    )


def hourly_sentiment(
    spark: SparkSession,
    data_dir: str,
    now: ReferenceTime = SNAPSHOT_TIME,
    community: str | None = None,
) -> DataFrame:
    """Return mean sentiment per community and hour over the last 4 days."""
    return trends.compute_trend_for_grain(
        *read_posts_and_comments(spark, data_dir), "hour", now, community
    )


def daily_sentiment(
    spark: SparkSession,
    data_dir: str,
    now: ReferenceTime = SNAPSHOT_TIME,
    community: str | None = None,
) -> DataFrame:
    """Return mean sentiment per community and day over the last 30 days."""
    return trends.compute_trend_for_grain(
        *read_posts_and_comments(spark, data_dir), "day", now, community
    )


def weekly_sentiment(
    spark: SparkSession,
    data_dir: str,
    now: ReferenceTime = SNAPSHOT_TIME,
    community: str | None = None,
) -> DataFrame:
    """Return mean sentiment per community and week (keyed by its Monday) over the last 90 days."""
    return trends.compute_trend_for_grain(
        *read_posts_and_comments(spark, data_dir), "week", now, community
    )


def monthly_sentiment(
    spark: SparkSession,
    data_dir: str,
    now: ReferenceTime = SNAPSHOT_TIME,
    community: str | None = None,
) -> DataFrame:
    """Return mean sentiment per community and month over the last 365 days."""
    return trends.compute_trend_for_grain(
        *read_posts_and_comments(spark, data_dir), "month", now, community
    )


def hourly_moving_averages(
    spark: SparkSession,
    data_dir: str,
    now: ReferenceTime = SNAPSHOT_TIME,
    community: str | None = None,
) -> DataFrame:
    """Return moving averages of hourly sentiment for window sizes of 6, 12 and 24 buckets."""
    lookback_days = {"hour": trends.LOOK_BACK_DAYS["hour"]}
    trends_df = trends.compute_sentiment_trends(
        *read_posts_and_comments(spark, data_dir), now, community, lookback_days
    )
    return (
        trends.compute_moving_averages_by_window(trends_df)
        .drop("grain")
        .withColumnRenamed("bucket", "hour")
    )


def trend_long(
    spark: SparkSession,
    data_dir: str,
    now: ReferenceTime = SNAPSHOT_TIME,
    community: str | None = None,
) -> DataFrame:
    """Unpivot the mean scores at every grain to one row per sentiment, for stacked bar charts."""
    trends_df = trends.compute_sentiment_trends(
        *read_posts_and_comments(spark, data_dir), now, community
    )
    return trends.unpivot_trends(trends_df)


def mood_shift_days(
    spark: SparkSession, data_dir: str, community: str | None = None
) -> DataFrame:
    """Flag days when a community's mean negative score deviates from its prior 30-day baseline."""
    return trends.detect_sentiment_shifts(
        *read_posts_and_comments(spark, data_dir, community)
    )


def community_mood_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank communities by net sentiment each month, including their previous month's rank."""
    return trends.rank_communities_by_sentiment(
        *read_posts_and_comments(spark, data_dir)
    )


def incremental_trend_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored daily trends with new model outputs and return the days that changed."""
    logits_df = read_table(spark, data_dir, "model_logits")
    return daily_trends.refresh(Store.working_copy(spark, data_dir), logits_df)
