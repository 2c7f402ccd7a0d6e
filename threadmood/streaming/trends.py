"""Update sentiment trends incrementally from streaming comments, with no limit on lateness."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from threadmood import schemas
from threadmood.functions.calendar import GRAINS, bucket_start
from threadmood.operators import tallies, trends
from threadmood.scaling.pruning import prefilter_by_keys
from threadmood.sources.store import Store
from threadmood.sources.table import Table
from threadmood.streaming.batches import for_each_batch

SCHEMA = schemas.columns(
    subreddit_name=schemas.TEXT, hour=schemas.TIMESTAMP, **tallies.TALLY_TYPES
)
MERGE_EVERY = 100


def trend_table(store: Store) -> Table:
    """Return the table of partial aggregates per community, hour and micro-batch."""
    return store.side_table("trend_tallies", SCHEMA)


def start_trends(
    store: Store, comments: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that appends each micro-batch's hourly aggregates.

    Late data, however old, just adds another row for its hour. The history is read only once every
    MERGE_EVERY batches, to compact each hour's rows; the cost of other batches does not grow with it.
    """
    table = trend_table(store)

    def append_aggregates(batch_df: DataFrame, commit_label: str) -> None:
        hour = bucket_start("created_datetime", "hour")
        post_communities_df = store.posts.read().select("post_id", "subreddit_name")
        post_communities_df = prefilter_by_keys(
            post_communities_df, batch_df, "post_id"
        )
        table.append(
            tallies.by_community(post_communities_df, batch_df, hour=hour), commit_label
        )
        if (table.version() + 1) % MERGE_EVERY == 0:
            table.replace(tallies.merge(table.read(), "subreddit_name", "hour"))

    required_columns = ["post_id", "created_datetime", *schemas.SENTIMENT_COLUMNS]
    labelled_df = tallies.filter_labelled(comments).select(*required_columns)
    return for_each_batch(store, "trends", labelled_df, append_aggregates, every)


def current_trends(store: Store, grains: Sequence[str] = GRAINS) -> DataFrame:
    """Return counts and means per community, grain and time bucket for all data processed so far."""
    return trends.roll_up(trend_table(store).read(), grains)
