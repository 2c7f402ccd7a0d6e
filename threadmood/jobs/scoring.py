"""Update stored comments with sentiment from a model or from a scoring service's feed."""

from functools import partial

from pyspark.sql import DataFrame

from threadmood.models.base import TextModel
from threadmood.operators import scoring
from threadmood.scaling.pruning import prefilter_by_keys
from threadmood.schemas import SENTIMENT_COLUMNS
from threadmood.sources.store import Store


def score_backlog(
    store: Store,
    model: TextModel,
    label: str | None = None,
    max_comments: int | None = None,
) -> DataFrame:
    """Score the unlabelled comments, merge them into the store by id, and return them.

    Scores the whole backlog by default, or only the first ``max_comments`` in id order.
    """
    score = partial(scoring.with_sentiment, model=model)
    if max_comments is None:
        return store.comments.fill(score, label)
    batch = (
        scoring.filter_unlabelled(store.comments.read())
        .orderBy("comment_id")
        .limit(max_comments)
    )
    return store.comments.upsert(score(batch), label)


def merge_model_outputs(
    store: Store, outputs: DataFrame, label: str | None = None
) -> DataFrame:
    """Update each stored comment's sentiment from its latest valid output; return the updated rows.

    Outputs for unknown comments are ignored; no rows are inserted and no other columns change.
    """
    stored = prefilter_by_keys(store.comments.read(), outputs, "comment_id")
    predictions = scoring.get_latest_predictions(outputs)
    updated = stored.drop(*SENTIMENT_COLUMNS).join(predictions, "comment_id")
    return store.comments.upsert(updated, label)
