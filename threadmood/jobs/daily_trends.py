"""Incrementally maintain an all-time table of daily sentiment.

The table holds additive aggregates: when a comment changes, its old values are subtracted and its
new values added. The job keeps a snapshot of the comments it has aggregated, so it needs only the
current comments, not their history. Each write is labelled with the comments version it reflects.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadmood import schemas
from threadmood.functions.calendar import utc_date
from threadmood.jobs.scoring import merge_model_outputs
from threadmood.operators import tallies
from threadmood.operators.trends import MEAN_COLUMNS
from threadmood.scaling.pruning import prefilter_by_keys
from threadmood.scaling.scratch import materialize
from threadmood.sources.store import Store
from threadmood.sources.table import Table

KEY_COLUMNS = ["subreddit_name", "day"]
SCHEMA = schemas.columns(
    subreddit_name=schemas.TEXT, day=schemas.DATE, **tallies.TALLY_TYPES
)

_CHECKPOINT_PREFIX = "through."
_SNAPSHOT_COLUMNS = (
    "comment_id",
    "post_id",
    "created_datetime",
    *schemas.SENTIMENT_COLUMNS,
)
_ROW_VERSIONS = ("new", "old")


def get_trend_table(store: Store) -> Table:
    """Return the table of labelled-comment aggregates per community and UTC day."""
    return store.side_table(
        "daily_tallies", SCHEMA, *KEY_COLUMNS, cluster_by="subreddit_name"
    )


def read_stored_trend(store: Store) -> DataFrame:
    """Read the stored trend with the same columns as ``compute_daily_trend``."""
    return (
        get_trend_table(store)
        .read()
        .select(*KEY_COLUMNS, "comments_count", *tallies.mean_score_columns())
    )


def compute_daily_trend(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Compute the count and mean scores of labelled comments per community and UTC day."""
    return _aggregate_daily(posts, comments).select(
        *KEY_COLUMNS, "comments_count", *tallies.mean_score_columns()
    )


def count_daily_comments(
    posts: DataFrame, comments: DataFrame, count_column: str
) -> DataFrame:
    """Count comments, labelled or not, per community and day into ``count_column``."""
    per_post = comments.groupBy(
        "post_id", utc_date("created_datetime").alias("day")
    ).count()
    return (
        tallies.with_community(per_post, posts)
        .groupBy(*KEY_COLUMNS)
        .agg(F.sum("count").alias(count_column))
    )


def update_incrementally(store: Store) -> None:
    """Update the trend table with the changes that any job has made to the comments.

    Only changed comments are aggregated, and only the affected days are written. The table is fully
    rebuilt on the first run, after an interrupted run, and after comment deletions such as a purge.
    """
    table = get_trend_table(store)
    snapshot = _get_snapshot_table(store)
    label = f"{_CHECKPOINT_PREFIX}{store.comments.version()}"
    posts = store.posts.read()
    last_checkpoint = table.latest_label(_CHECKPOINT_PREFIX)
    is_in_sync = (
        last_checkpoint is not None
        and last_checkpoint == snapshot.latest_label(_CHECKPOINT_PREFIX)
    )
    if is_in_sync and last_checkpoint == label:
        return
    source = F.col("written_by").alias("source")
    comments = store.comments.read(with_label=True).select(*_SNAPSHOT_COLUMNS, source)
    changes = _find_changed_comments(comments, snapshot.read()) if is_in_sync else None
    if changes is None:
        table.replace(_aggregate_daily(posts, snapshot.replace(comments, label)), label)
        return

    modified = changes.filter(
        ~F.equal_null(
            *(F.col(version).dropFields("source") for version in _ROW_VERSIONS)
        )
    )
    additions, retractions = (
        _aggregate_daily(posts, modified.select(f"{version}.*"))
        for version in _ROW_VERSIONS
    )
    retractions = retractions.withColumns(
        {name: -F.col(name) for name in tallies.TALLY_TYPES}
    )
    deltas = materialize(additions.union(retractions), "daily-moves")
    stored = prefilter_by_keys(table.read(), deltas, *KEY_COLUMNS).join(
        deltas, KEY_COLUMNS, "left_semi"
    )
    table.upsert(tallies.merge(stored.unionByName(deltas), *KEY_COLUMNS), label)
    snapshot.upsert(changes.select("new.*"), label)


def refresh(store: Store, outputs: DataFrame) -> DataFrame:
    """Merge model outputs into the comments, update the table, and report on the affected days."""
    update_incrementally(store)
    counts_before = read_stored_trend(store).select(
        *KEY_COLUMNS, F.col("comments_count").alias("comments_before")
    )
    updated = merge_model_outputs(store, outputs)
    update_incrementally(store)
    return (
        count_daily_comments(store.posts.read(), updated, "updated_count")
        .join(read_stored_trend(store), KEY_COLUMNS)
        .join(counts_before, KEY_COLUMNS, "left")
        .select(
            "subreddit_name",
            F.col("day").cast("string"),
            "updated_count",
            tallies.or_zero("comments_before"),
            F.col("comments_count").alias("comments_after"),
            *MEAN_COLUMNS,
        )
    )


def _get_snapshot_table(store: Store) -> Table:
    """Return the table of comments as last aggregated; ``source`` is each row's write label."""
    fields = StructType([store.comments.schema[name] for name in _SNAPSHOT_COLUMNS])
    schema = schemas.columns(fields, source=schemas.TEXT)
    return store.side_table("tallied_comments", schema, "comment_id")


def _find_changed_comments(
    comments: DataFrame, snapshot: DataFrame
) -> DataFrame | None:
    """Return ``new`` and ``old`` rows for unprocessed writes, or None if a rebuild is needed."""
    processed_sources = F.broadcast(snapshot.select("source").distinct())
    if comments.join(processed_sources, "source", "left_semi").isEmpty():
        return None
    new = comments.join(processed_sources, "source", "left_anti").select(
        comments.columns
    )
    new = materialize(new, "changed-comments")
    old = prefilter_by_keys(snapshot, new, "comment_id")
    changes = new.select("comment_id", F.struct("*").alias("new")).join(
        old.select("comment_id", F.struct("*").alias("old")), "comment_id", "left"
    )
    changes = materialize(changes, "comment-versions")
    # If these changes are the full diff, every row appears twice and the XOR checksum is zero.
    superseded = changes.filter(F.isnotnull("old")).select("old.*")
    rows = comments.union(snapshot).union(changes.select("new.*")).union(superseded)
    return (
        None if rows.agg(F.bit_xor(F.xxhash64(*rows.columns))).first()[0] else changes
    )


def _aggregate_daily(posts: DataFrame, comments: DataFrame) -> DataFrame:
    return tallies.by_community(posts, comments, day=utc_date("created_datetime"))
