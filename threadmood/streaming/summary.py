"""Maintain per-community label summaries as new and corrected predictions arrive out of order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadmood.operators import tallies
from threadmood.operators.scoring import get_latest_predictions
from threadmood.scaling.pruning import prefilter_by_keys
from threadmood.schemas import LONG, TEXT, columns
from threadmood.sources.store import Store
from threadmood.sources.table import Table
from threadmood.streaming.batches import for_each_batch

COUNT_COLUMNS = (
    "comments_count",
    "relabelled_count",
    "positive_count",
    "negative_count",
)
SUMMARY_SCHEMA = columns(subreddit_name=TEXT, **dict.fromkeys(COUNT_COLUMNS, LONG))
LABELS_SCHEMA = columns(
    comment_id=TEXT,
    post_id=TEXT,
    prediction_id=LONG,
    stored_label=TEXT,
    previous_label=TEXT,
    current_label=TEXT,
)


def labels_table(store: Store) -> Table:
    """Return the table holding the latest predicted label for each comment with a prediction."""
    return store.side_table("current_labels", LABELS_SCHEMA, "comment_id")


def summary_table(store: Store) -> Table:
    """Return the table of current label counts per community."""
    return store.side_table("label_summary", SUMMARY_SCHEMA, "subreddit_name")


def start_summary(
    store: Store, outputs: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Initialize counts from the stored labels, then apply each micro-batch's changes as deltas.

    Label changes are persisted first and read back to update the counts, so a failure between
    the two writes neither loses nor double-counts a change.
    """
    labels = labels_table(store)
    summary = summary_table(store)
    if not summary.has("start"):
        stored_label = F.col("pred_label")
        communities_df = store.communities.read().select(
            F.col("name").alias("subreddit_name")
        )
        counts_df = _aggregate_by_post(
            store,
            store.comments.read(),
            _build_count_indicators(stored_label, stored_label),
        )
        summary.replace(_merge_counts(communities_df, counts_df), "start")

    def update_summary(batch_df: DataFrame, commit_label: str) -> None:
        changes_df = labels.upsert(
            _get_label_changes(batch_df, store.comments.read(), labels.read()),
            commit_label,
        )
        stored_label = F.col("stored_label")
        new_indicators = _build_count_indicators(F.col("current_label"), stored_label)
        old_indicators = _build_count_indicators(F.col("previous_label"), stored_label)
        deltas_df = _aggregate_by_post(
            store,
            changes_df,
            [new - old for new, old in zip(new_indicators, old_indicators)],
        )
        summary.replace(_merge_counts(summary.read(), deltas_df), commit_label)

    return for_each_batch(store, "summary", outputs, update_summary, every)


def current_summary(store: Store) -> DataFrame:
    """Return the labelled and relabelled comment counts and the label shares per community."""
    share_columns = tallies.label_share_columns(when_empty=0.0)
    counts_df = summary_table(store).read()
    return counts_df.select(
        "subreddit_name", "comments_count", "relabelled_count", *share_columns
    )


def _get_label_changes(
    outputs: DataFrame, comments_df: DataFrame, labels_df: DataFrame
) -> DataFrame:
    """Return the label rows to upsert for stored comments that have a newer prediction."""
    latest_df = get_latest_predictions(outputs).withColumnRenamed(
        "pred_label", "current_label"
    )
    stored_df = comments_df.select(
        "comment_id", "post_id", F.col("pred_label").alias("stored_label")
    )
    existing_labels_df = labels_df.select(
        "comment_id", F.struct("prediction_id", "current_label").alias("known")
    )
    return (
        latest_df.join(
            prefilter_by_keys(stored_df, outputs, "comment_id"), "comment_id"
        )
        .join(
            prefilter_by_keys(existing_labels_df, outputs, "comment_id"),
            "comment_id",
            "left",
        )
        .filter(
            F.isnull("known") | (F.col("prediction_id") > F.col("known.prediction_id"))
        )
        .withColumn("previous_label", F.coalesce("known.current_label", "stored_label"))
    )


def _build_count_indicators(label: Column, stored_label: Column) -> list[Column]:
    """Return a 0/1 indicator for each of COUNT_COLUMNS, given a comment's label."""
    conditions = [
        label.isNotNull(),
        label != stored_label,
        label == "positive",
        label == "negative",
    ]
    return [F.when(condition, 1).otherwise(0) for condition in conditions]


def _aggregate_by_post(
    store: Store, comments_df: DataFrame, count_exprs: list[Column]
) -> DataFrame:
    sum_exprs = (
        F.sum(expr).alias(name) for name, expr in zip(COUNT_COLUMNS, count_exprs)
    )
    return tallies.with_community(
        comments_df.groupBy("post_id").agg(*sum_exprs), store.posts.read()
    )


def _merge_counts(counts_df: DataFrame, deltas_df: DataFrame) -> DataFrame:
    grouped = counts_df.unionByName(deltas_df, allowMissingColumns=True).groupBy(
        "subreddit_name"
    )
    return grouped.agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in COUNT_COLUMNS)
    )
