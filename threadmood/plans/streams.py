"""Run each streaming job over a table's available files and return the resulting state."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from threadmood.jobs.collection import admitted_posts
from threadmood.models.base import TextModel
from threadmood.models.word_weights import sentiment_model
from threadmood.plans.inputs import SNAPSHOT_TIME
from threadmood.sources.parquet import read_table, stream_table
from threadmood.sources.store import Store
from threadmood.streaming import collection, requests, scoring, summary, trends


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest posts and their comments from streamed listing snapshots; return the new posts."""
    store = Store.working_copy(spark, data_dir)
    entries = stream_table(spark, data_dir, "listing_entries")
    collection.start_ingest(
        store, entries, lambda: read_table(spark, data_dir, "thread_nodes")
    ).awaitTermination()
    return admitted_posts(store)


def stream_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid root comments for stored posts as they arrive; return the new comments."""
    store = Store.working_copy(spark, data_dir)
    collection.start_top_up(
        store, stream_table(spark, data_dir, "thread_nodes")
    ).awaitTermination()
    return collection.topped_up_comments(store)


def stream_to_trends(
    spark: SparkSession,
    data_dir: str,
    now: datetime | None = SNAPSHOT_TIME,
    model: TextModel | None = None,
) -> DataFrame:
    """Ingest, score and store streamed comments; return the trends with moving averages."""
    model = model or sentiment_model(read_table(spark, data_dir, "model_weights"))
    nodes = stream_table(spark, data_dir, "thread_nodes")
    return collection.stream_to_trends(
        Store.working_copy(spark, data_dir), nodes, model, now
    )


def stream_scoring(
    spark: SparkSession, data_dir: str, model: TextModel | None = None
) -> DataFrame:
    """Score unlabelled comments as they arrive; return the scores table."""
    store = Store.working_copy(spark, data_dir)
    model = model or sentiment_model(read_table(spark, data_dir, "model_weights"))
    comments = stream_table(spark, data_dir, "forum_comments")
    scoring.start_scoring(store, comments, model).awaitTermination()
    return scoring.scores_table(store).read()


def stream_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update trends at all four grains as comments arrive; return the all-time trends."""
    store = Store.working_copy(spark, data_dir)
    trends.start_trends(
        store, stream_table(spark, data_dir, "forum_comments")
    ).awaitTermination()
    return trends.current_trends(store)


def stream_summary_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each community's summary metrics as model outputs arrive; return the summary."""
    store = Store.working_copy(spark, data_dir)
    summary.start_summary(
        store, stream_table(spark, data_dir, "model_logits")
    ).awaitTermination()
    return summary.current_summary(store)


def stream_community_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply streamed add and delete requests to the community list; return the updated list."""
    store = Store.working_copy(spark, data_dir)
    request_stream = stream_table(spark, data_dir, "community_requests")
    requests.start_requests(store, request_stream).awaitTermination()
    return requests.current_communities(store)
