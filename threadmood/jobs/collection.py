"""Collection job: for each run, ingest posts from listings, then fetch and score their comments.

Every write is labelled with its run number, which makes the steps idempotent. Completed steps are
skipped, so a retried, replayed or resumed run does not ingest a second quota of posts.
"""

import logging
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadmood.jobs.inserts import with_null_sentiment
from threadmood.jobs.scoring import score_backlog
from threadmood.models.base import TextModel
from threadmood.operators import listings, tallies, threads
from threadmood.operators.communities import filter_top_priority
from threadmood.scaling.pruning import prefilter_by_keys
from threadmood.scaling.scratch import materialize_if_large
from threadmood.sources.store import Store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CollectionPolicy:
    """Per-run ingestion limits and retry settings for failed fetches.

    ``smallest_first`` selects the lowest priority tier instead of the highest, so that new
    communities can catch up.
    """

    depth: int = listings.DEFAULT_DEPTH
    quota: int = listings.DEFAULT_QUOTA
    comments_per_post: int = threads.MAX_COMMENTS_PER_POST
    fetch_types: tuple[str, ...] = listings.BALANCED_LISTINGS
    smallest_first: bool = False
    retries: int = 10
    retry_seconds: float = 60


DEFAULT_POLICY = CollectionPolicy()

# Write label prefixes; the run number is appended to form the full label.
FETCHED, SCORED = "fetched.", "scored."


def admit_posts(
    store: Store,
    entries: DataFrame,
    policy: CollectionPolicy = DEFAULT_POLICY,
    run_no: int | None = None,
    label: str | None = None,
) -> DataFrame:
    """Append and return a balanced sample of posts from the latest snapshots or run ``run_no``."""
    communities_df = filter_top_priority(
        store.communities.read(), policy.smallest_first
    )
    sample_df = listings.select_balanced_sample(
        entries,
        communities_df,
        store.posts.read(),
        policy.depth,
        policy.quota,
        policy.fetch_types,
        run_no,
    )
    return store.posts.append(sample_df, label)


def get_posts_without_comments(
    store: Store, posts_df: DataFrame | None = None
) -> DataFrame:
    """Return the ids of posts in ``posts_df`` (default: all stored posts) that have no comments."""
    commented_df = store.comments.versions().select("post_id")
    if posts_df is None:
        posts_df = store.posts.read()
    else:
        commented_df = prefilter_by_keys(commented_df, posts_df, "post_id")
    return materialize_if_large(
        threads.find_posts_without_comments(posts_df.select("post_id"), commented_df),
        "waiting",
    )


def add_comments(
    store: Store, candidates_df: DataFrame, label: str | None = None
) -> DataFrame:
    """Append and return the candidate comments with new ids. Their posts must already be stored."""
    new_df = threads.filter_new_comments(
        materialize_if_large(candidates_df, "offers"), store.comments.versions()
    )
    return store.comments.append(with_null_sentiment(new_df), label).select(
        *candidates_df.columns
    )


def backfill_comments(
    store: Store,
    nodes: DataFrame,
    policy: CollectionPolicy = DEFAULT_POLICY,
    label: str | None = None,
    posts_df: DataFrame | None = None,
) -> DataFrame:
    """Append and return the valid root comments for posts from ``get_posts_without_comments``."""
    roots_df = threads.get_root_comments(
        nodes, get_posts_without_comments(store, posts_df)
    )
    return add_comments(
        store,
        threads.select_eligible_comments(roots_df, policy.comments_per_post),
        label,
    )


def fetch_cycle(
    store: Store,
    entries: DataFrame,
    nodes: DataFrame,
    policy: CollectionPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Ingest posts from the latest snapshots, then backfill comments for posts that have none."""
    latest_run_no = entries.agg(F.max("run_no")).first()[0]
    label = None if latest_run_no is None else f"{FETCHED}{latest_run_no}"
    new_posts_df = admit_posts(store, entries, policy, label=label)
    return build_fetch_report(
        store, new_posts_df, backfill_comments(store, nodes, policy, label)
    )


def build_fetch_report(
    store: Store, new_posts_df: DataFrame, new_comments_df: DataFrame
) -> DataFrame:
    """Return one row per post, new or existing, that had no comments before the backfill."""
    added_stats_df = new_comments_df.groupBy("post_id").agg(
        F.count("*").alias("comments_added"),
        F.max("created_utc").alias("newest_comment_utc"),
    )
    comment_counts_df = store.comments.versions().groupBy("post_id").count()
    return (
        store.posts.read()
        .join(comment_counts_df, "post_id", "left")
        .join(added_stats_df, "post_id", "left")
        .filter(F.isnull("count") | F.isnotnull("comments_added"))
        .join(
            new_posts_df.select("post_id", F.lit(True).alias("is_new")),
            "post_id",
            "left",
        )
        .select(
            "post_id",
            "subreddit_name",
            "fetch_type",
            F.isnotnull("is_new").alias("is_new"),
            tallies.or_zero("comments_added"),
            "newest_comment_utc",
        )
    )


def fetch_runs(
    store: Store,
    entries: DataFrame,
    nodes: DataFrame,
    policy: CollectionPolicy = DEFAULT_POLICY,
) -> Iterator[int]:
    """Fetch the runs in ``entries`` in ascending order, yielding each run number once stored."""
    # Each run depends on the previous ones. Collect only the run numbers to the driver.
    run_numbers = sorted(
        row.run_no for row in entries.select("run_no").distinct().collect()
    )
    is_first = True
    for run_no in run_numbers:
        if not store.comments.has(f"{FETCHED}{run_no}"):
            fetch = partial(_fetch_run, store, entries, nodes, policy, run_no, is_first)
            _with_retries(fetch, policy)
            is_first = False
        yield run_no


def _fetch_run(
    store: Store,
    entries: DataFrame,
    nodes: DataFrame,
    policy: CollectionPolicy,
    run_no: int,
    is_first: bool,
) -> DataFrame:
    label = f"{FETCHED}{run_no}"
    new_posts_df = admit_posts(store, entries, policy, run_no, label)
    # The first run backfills all existing posts from `nodes`, so later runs only check new posts.
    return backfill_comments(
        store, nodes, policy, label, None if is_first else new_posts_df
    )


def _with_retries(
    fetch: Callable[[], DataFrame], policy: CollectionPolicy
) -> DataFrame:
    """Retry on cluster or storage errors; fail fast on invalid queries and missing files."""
    for _ in range(policy.retries):
        try:
            return fetch()
        except (AnalysisException, FileNotFoundError):
            raise
        except (Py4JJavaError, PySparkException, OSError):
            log.exception(
                "The fetch failed; trying again in %s seconds", policy.retry_seconds
            )
            time.sleep(policy.retry_seconds)
    return fetch()


def score_run(store: Store, model: TextModel, run_no: int) -> None:
    """Score the comment backlog after a run, unless that run has already been scored."""
    if not store.comments.has(f"{SCORED}{run_no}"):
        score_backlog(store, model, f"{SCORED}{run_no}")
        log.info("Run %s is fetched and scored", run_no)


def collection_loop(
    store: Store,
    entries: DataFrame,
    nodes: DataFrame,
    model: TextModel,
    policy: CollectionPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Fetch and score each run, resuming at the first incomplete step, and report on all runs."""
    run_numbers = []
    for run_no in fetch_runs(store, entries, nodes, policy):
        score_run(store, model, run_no)
        run_numbers.append(run_no)
    return build_cycle_report(store, run_numbers)


def build_cycle_report(store: Store, run_numbers: Sequence[int]) -> DataFrame:
    """Return the counts added and scored, and the resulting totals, per run and community.

    Totals are the current totals minus the deltas of later runs, which takes one pass over the
    store for any number of runs. Changes by other jobs therefore appear to predate the first run.
    """
    label = F.col("pred_label")
    sentiment_conditions = {
        "positive": label == "positive",
        "negative": label == "negative",
    }
    count_dfs = [
        _count_by_post_and_run(store.posts.written(FETCHED), posts=True),
        _count_by_post_and_run(store.comments.written(FETCHED), comments_added=True),
        _count_by_post_and_run(
            store.comments.written(SCORED), comments_scored=True, **sentiment_conditions
        ),
        _count_by_post_and_run(store.posts.read(), posts=True),
        _count_by_post_and_run(store.comments.read(), **sentiment_conditions),
    ]
    per_post_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), count_dfs
    )
    count_cols = [
        name for name in per_post_df.columns if name not in ("post_id", "run_no")
    ]
    run_no_col = F.explode(F.lit([*run_numbers, None]).cast("array<int>")).alias(
        "run_no"
    )
    spine_df = store.communities.read().select(
        F.col("name").alias("subreddit_name"), run_no_col
    )
    per_run_df = (
        tallies.with_community(per_post_df, store.posts.read())
        .unionByName(spine_df, allowMissingColumns=True)
        .groupBy("subreddit_name", "run_no")
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_cols))
    )

    # The row with a null run_no holds the current totals and sorts first in the window.
    is_current_total = F.col("run_no").isNull()
    latest_first_window = Window.partitionBy("subreddit_name").orderBy(
        F.desc_nulls_first("run_no")
    )
    later_runs_window = latest_first_window.rowsBetween(Window.unboundedPreceding, -1)
    totals = {
        name: F.sum(F.when(is_current_total, F.col(name)).otherwise(-F.col(name))).over(
            later_runs_window
        )
        for name in ("posts", *sentiment_conditions)
    }
    return per_run_df.select(
        "run_no",
        "subreddit_name",
        F.col("posts").alias("posts_added"),
        "comments_added",
        "comments_scored",
        totals["posts"].alias("total_posts"),
        totals["positive"].alias("positive_comments"),
        totals["negative"].alias("negative_comments"),
    ).filter(F.col("run_no").isin(list(run_numbers)))


def _count_by_post_and_run(df: DataFrame, **conditions: Column | bool) -> DataFrame:
    """Count rows matching each condition, grouped by post and the run that wrote them, if any."""
    run_no = (
        _run_no_from_label() if "written_by" in df.columns else F.lit(None).cast("int")
    )
    count_exprs = (
        F.count_if(F.lit(condition)).alias(name)
        for name, condition in conditions.items()
    )
    return df.groupBy("post_id", run_no.alias("run_no")).agg(*count_exprs)


def admitted_posts(store: Store) -> DataFrame:
    """Return every post ingested by a run, with its ``run_no`` and current comment count."""
    posts_df = store.posts.written(FETCHED)
    comments_df = prefilter_by_keys(
        store.comments.read().select("post_id"), posts_df, "post_id"
    )
    comment_counts_df = comments_df.groupBy("post_id").agg(
        F.count("*").alias("comments_added")
    )
    return posts_df.join(comment_counts_df, "post_id", "left").select(
        *store.posts.schema.names,
        _run_no_from_label().alias("run_no"),
        tallies.or_zero("comments_added"),
    )


def _run_no_from_label() -> Column:
    return F.substring_index("written_by", ".", -1).cast("int")
