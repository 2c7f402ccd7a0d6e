"""Ingest posts and comments from streams of listings and comment trees."""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadmood.jobs.collection import (
    DEFAULT_POLICY,
    CollectionPolicy,
    fetch_runs,
    score_run,
)
from threadmood.jobs.inserts import with_null_sentiment
from threadmood.jobs.scoring import score_backlog
from threadmood.models.base import TextModel
from threadmood.operators import tallies, threads, trends
from threadmood.operators.scoring import filter_unlabelled
from threadmood.scaling.scratch import materialize_if_large
from threadmood.schemas import UNSCORED_COMMENTS
from threadmood.sources.store import Store
from threadmood.streaming.batches import for_each_batch

_TOP_UP, _SCORED = "top-up", "scored-on-arrival."


def start_ingest(
    store: Store,
    entries: DataFrame,
    read_nodes: Callable[[], DataFrame],
    model: TextModel | None = None,
    policy: CollectionPolicy = DEFAULT_POLICY,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest each run in a stream of listing entries; runs must arrive complete and in order.

    ``read_nodes`` is called for every batch, so a comment tree is picked up whether it landed
    before or after its post. With a ``model``, each run is also scored, making this the continuous
    version of the collection loop. See ``jobs.collection.admitted_posts`` for the result.
    """

    def ingest_batch(batch_df: DataFrame, _label: str) -> None:
        for run_no in fetch_runs(
            store, materialize_if_large(batch_df, "entries"), read_nodes(), policy
        ):
            if model is not None:
                score_run(store, model, run_no)

    return for_each_batch(
        store, "ingest", entries.drop("selftext"), ingest_batch, every
    )


def start_top_up(
    store: Store,
    nodes: DataFrame,
    model: TextModel | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Append new valid root comments for stored posts, deduplicated by id and with no per-post cap.

    With a ``model``, all unlabelled comments are scored at startup and after every batch. Scores
    are written to the comments table, so all subsequent reports include them.
    """

    def score_unlabelled() -> None:
        if model is not None and not filter_unlabelled(store.comments.read()).isEmpty():
            score_backlog(store, model, f"{_SCORED}{store.comments.version()}")

    def append_new_comments(batch_df: DataFrame, label: str) -> None:
        candidates = materialize_if_large(
            threads.deduplicate_comments(batch_df), "offers"
        )
        new_df = threads.filter_new_comments_for_stored_posts(
            candidates, store.posts.read(), store.comments.versions()
        )
        store.comments.append(with_null_sentiment(new_df), label)
        score_unlabelled()

    score_unlabelled()
    valid_roots = threads.filter_valid_comments(threads.root_comments(nodes))
    return for_each_batch(store, _TOP_UP, valid_roots, append_new_comments, every)


def topped_up_comments(store: Store) -> DataFrame:
    """Return the comments appended by ``start_top_up`` so far."""
    return store.comments.written(_TOP_UP).select(*UNSCORED_COMMENTS.names)


def stream_to_trends(
    store: Store, nodes: DataFrame, model: TextModel, now: datetime | None = None
) -> DataFrame:
    """Ingest and score all available comments, then return the store's smoothed trends.

    ``admitted_count`` and ``scored_count`` count the comments the stream ingested and scored in
    each bucket.
    """
    start_top_up(store, nodes, model).awaitTermination()
    now, posts, join_keys = (
        now or datetime.now(UTC),
        store.posts.read(),
        [*trends.SERIES_KEYS, "bucket"],
    )

    def count_written_comments(prefix: str, count_col: str) -> DataFrame:
        # The aggregation skips unlabelled comments, so set a placeholder for those ingested unscored.
        comments = store.comments.written(prefix).withColumn("pred_label", F.lit(""))
        buckets = trends.aggregate_by_bucket(posts, comments, now)
        return buckets.select(*join_keys, F.col("comments_count").alias(count_col))

    prefix_by_column = {"admitted_count": _TOP_UP, "scored_count": _SCORED}
    report = trends.aggregate_by_bucket(posts, store.comments.read(), now)
    for count_col, prefix in prefix_by_column.items():
        report = report.join(
            count_written_comments(prefix, count_col), join_keys, "left"
        )
    count_cols = "comments_count", *map(tallies.or_zero, prefix_by_column)
    return trends.with_moving_averages(
        report.select(*join_keys, *count_cols, *tallies.mean_score_columns())
    )
