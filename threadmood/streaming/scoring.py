"""Score comments as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from threadmood.models.base import TextModel
from threadmood.operators import scoring
from threadmood.scaling.pruning import prefilter_by_keys
from threadmood.scaling.skew import deduplicate_by_key
from threadmood.schemas import COMMENT_SCORES, SENTIMENT_COLUMNS
from threadmood.sources.store import Store
from threadmood.sources.table import Table
from threadmood.streaming.batches import for_each_batch


def scores_table(store: Store) -> Table:
    """Return the sentiment scores table, with one row per comment that arrived unlabelled."""
    return store.side_table("comment_scores", COMMENT_SCORES, "comment_id")


def start_scoring(
    store: Store,
    comments: DataFrame,
    model: TextModel,
    every: str | None = None,
    write_back: bool = False,
) -> StreamingQuery:
    """Append a score for each unlabelled comment, skipping inference for redelivered comments.

    With ``write_back``, unlabelled stored comments are also updated, so reports include the scores.
    """
    table = scores_table(store)

    def score_batch(batch_df: DataFrame, label: str) -> None:
        scored_ids = prefilter_by_keys(
            table.read().select("comment_id"), batch_df, "comment_id"
        )
        unscored_df = deduplicate_by_key(batch_df, "comment_id").join(
            scored_ids, "comment_id", "left_anti"
        )
        scores = table.append(scoring.with_sentiment(unscored_df, model), label).drop(
            "post_id"
        )
        if write_back:
            stored_df = prefilter_by_keys(
                scoring.filter_unlabelled(store.comments.read()), scores, "comment_id"
            )
            store.comments.upsert(
                stored_df.drop(*SENTIMENT_COLUMNS).join(scores, "comment_id"), label
            )

    unlabelled_stream = scoring.filter_unlabelled(comments).select(
        "comment_id", "post_id", "body"
    )
    return for_each_batch(store, "scoring", unlabelled_stream, score_batch, every)
