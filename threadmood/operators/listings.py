"""Select posts from listing snapshots, the forum's ranked pages of a community's posts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadmood import schemas
from threadmood.functions import forum
from threadmood.operators.tallies import or_zero
from threadmood.scaling.pruning import prefilter_by_keys, exclude_existing_keys
from threadmood.scaling.scratch import materialize_if_large
from threadmood.scaling.skew import (
    top_n_per_group,
    repartition_by_group,
    lookup_join,
    deduplicate_by_key,
    split_by_group_size,
)

# The listings to balance when sampling, in tie-break order; the maximum listing rank to read;
# and the maximum number of new posts per community per run.
BALANCED_LISTINGS = ("rising", "hot", "controversial", "top")
DEFAULT_DEPTH = 10
DEFAULT_QUOTA = 2

# The depth increment after a run that missed its quota, and the upper bound on depth.
DEPTH_STEP = 5
MAX_DEPTH = 100

_SNAPSHOT_KEYS = ("run_no", "subreddit_name", "fetch_type")
# A visit is one run's snapshots of a community. They share posts, so they compress well together.
_VISIT_KEYS = ("run_no", "subreddit_name")


def entries_to_posts(entries: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert listing entries to the posts schema, lower-casing text and prepending ``extra_cols``."""
    return entries.select(
        *extra_cols,
        F.lower("id").alias("post_id"),
        F.lower("title").alias("title"),
        F.coalesce(F.lower("author"), F.lit(forum.DELETED_AUTHOR)).alias("author"),
        "score",
        *forum.epoch_to_time_columns(),
        F.lower("listing").alias("fetch_type"),
        F.lower("subreddit").alias("subreddit_name"),
    )


def get_first_seen_posts(entries: DataFrame) -> DataFrame:
    """Deduplicate listed posts, keeping the earliest fetched version of each."""
    fetch_order = ["run_no", "fetched_at", "listing", "listing_rank", "subreddit"]
    versions = entries.select(
        F.lower("id").alias("id"),
        *fetch_order,
        "title",
        "author",
        "score",
        "created_utc",
    )
    return entries_to_posts(deduplicate_by_key(versions, "id", prefer=fetch_order))


def listing_order(
    communities: DataFrame,
    posts: DataFrame,
    listings: Sequence[str] = BALANCED_LISTINGS,
) -> DataFrame:
    """Assign each community's listings a ``visit_order``, fewest stored posts first."""
    counts = F.array(
        *(F.count_if(F.col("fetch_type") == listing) for listing in listings)
    )
    stored_counts = posts.groupBy("subreddit_name").agg(counts.alias("counts"))
    listing_structs = [
        F.struct(
            F.coalesce(F.get("counts", index), F.lit(0)).alias("posts_count"),
            F.lit(index).alias("tie_break"),
            F.lit(listing).alias("fetch_type"),
        )
        for index, listing in enumerate(listings)
    ]
    return (
        communities.select(F.col("name").alias("subreddit_name"))
        .join(stored_counts, "subreddit_name", "left")
        .select(
            "subreddit_name",
            F.posexplode(F.sort_array(F.array(*listing_structs))).alias("at", "visit"),
        )
        .select(
            "subreddit_name",
            "visit.fetch_type",
            "visit.posts_count",
            (F.col("visit.posts_count") == 0).alias("is_missing"),
            (F.col("at") + 1).alias("visit_order"),
        )
    )


def get_top_unseen_posts(
    entries: DataFrame,
    posts: DataFrame,
    listing: str | None = None,
    depth: int = DEFAULT_DEPTH,
    quota: int = DEFAULT_QUOTA,
) -> DataFrame:
    """Return the top ``quota`` unseen posts per snapshot, optionally for one ``listing`` only."""
    top_entries = _limit_to_depth(entries, depth)
    if listing is not None:
        top_entries = top_entries.filter(F.col("fetch_type") == listing.lower())
    small_groups, large_groups = split_by_group_size(top_entries, *_VISIT_KEYS)
    return _take_unseen_per_snapshot(small_groups, posts, quota, gather=True).union(
        _take_unseen_per_snapshot(large_groups, posts, quota)
    )


def select_balanced_sample(
    entries: DataFrame,
    communities: DataFrame,
    posts: DataFrame,
    depth: int = DEFAULT_DEPTH,
    quota: int = DEFAULT_QUOTA,
    listings: Sequence[str] = BALANCED_LISTINGS,
    run_no: int | None = None,
) -> DataFrame:
    """Select up to ``quota`` unseen posts per community, least represented listings first.

    Each listing is read from its latest snapshot, or from that of ``run_no``. A post selected for
    several communities is assigned to the first one by name.
    """
    listing_entries = entries.filter(F.col("listing").isin(list(listings)))
    top_entries = _limit_to_depth(listing_entries, depth)
    names = communities.select(F.col("name").alias("subreddit_name"))
    # Each listing contributes at most `quota` candidates, leaving only a few rows per community.
    if run_no is None:
        latest_snapshots = materialize_if_large(
            _get_latest_snapshots(listing_entries).join(
                names, "subreddit_name", "semi"
            ),
            "newest",
        )
        top_entries = prefilter_by_keys(top_entries, latest_snapshots, *_SNAPSHOT_KEYS)
        candidates = _take_unseen_per_snapshot(top_entries, posts, quota).join(
            latest_snapshots, list(_SNAPSHOT_KEYS)
        )
    else:
        top_entries = prefilter_by_keys(
            top_entries.filter(F.col("run_no") == run_no), names, "subreddit_name"
        )
        candidates = _take_unseen_per_snapshot(top_entries, posts, quota)

    community_posts = prefilter_by_keys(
        posts.select("subreddit_name", "fetch_type"), names, "subreddit_name"
    )
    order_cols = ["visit_order", "listing_rank", "post_id"]
    entry_no = F.row_number().over(
        Window.partitionBy("subreddit_name", "post_id").orderBy(*order_cols)
    )
    first_entries = (
        candidates.join(
            listing_order(communities, community_posts, listings),
            ["subreddit_name", "fetch_type"],
        )
        .repartition("subreddit_name")  # Both windows reuse this shuffle
        .withColumn("entry_no", entry_no)
        .filter(F.col("entry_no") == 1)
    )
    selected = top_n_per_group(first_entries, ["subreddit_name"], order_cols, quota)
    return deduplicate_by_key(
        selected.select(*schemas.POSTS.names), "post_id", prefer=["subreddit_name"]
    )


def recommend_crawl_depth(
    entries: DataFrame,
    communities: DataFrame,
    posts: DataFrame,
    depth: int = DEFAULT_DEPTH,
    quota: int = DEFAULT_QUOTA,
) -> DataFrame:
    """Recommend each community's listing depth for the next crawl.

    ``posts_found`` is how much of the quota the latest snapshots fill at ``depth``, and
    ``needed_depth`` is the minimum depth that fills it, or null if no fetched depth does.
    ``next_depth`` increases after a missed quota and otherwise decreases towards the default.
    """
    listing_entries = entries.filter(F.col("listing").isin(*BALANCED_LISTINGS))
    grouped = entries_to_posts(listing_entries, "run_no", "listing_rank").groupBy(
        *_SNAPSHOT_KEYS, "post_id"
    )
    ranks = grouped.agg(F.min("listing_rank").alias("rank"))
    latest_ranks = lookup_join(
        ranks,
        _get_latest_snapshots(listing_entries),
        _SNAPSHOT_KEYS,
        "inner",
        spread_by="post_id",
    )
    best_ranks = latest_ranks.groupBy("subreddit_name", "post_id").agg(
        F.min("rank").alias("rank")
    )
    unseen = best_ranks.join(posts.select("post_id"), "post_id", "left_anti")
    top_unseen = top_n_per_group(unseen, ["subreddit_name"], ["rank", "post_id"], quota)
    quota_stats = top_unseen.groupBy("subreddit_name").agg(
        F.count_if(F.col("rank") <= depth).alias("posts_found"),
        F.max(F.when(F.col("place") == quota, F.col("rank"))).alias("needed_depth"),
    )
    increased_depth = min(depth + DEPTH_STEP, MAX_DEPTH)
    decreased_depth = max(depth - 1, DEFAULT_DEPTH)
    names = communities.select(F.col("name").alias("subreddit_name"))
    return names.join(quota_stats, "subreddit_name", "left").select(
        "subreddit_name",
        or_zero("posts_found"),
        "needed_depth",
        F.when(F.col("posts_found") == quota, decreased_depth)
        .otherwise(increased_depth)
        .alias("next_depth"),
    )


def _get_latest_snapshots(entries: DataFrame) -> DataFrame:
    by_listing = entries_to_posts(entries, "run_no").groupBy(
        "subreddit_name", "fetch_type"
    )
    return by_listing.agg(F.max("run_no").alias("run_no"))


def _limit_to_depth(entries: DataFrame, depth: int) -> DataFrame:
    return entries_to_posts(
        entries.filter(F.col("listing_rank") <= depth), "run_no", "listing_rank"
    )


def _deduplicate_entries(top_entries: DataFrame) -> DataFrame:
    return deduplicate_by_key(
        top_entries, *_SNAPSHOT_KEYS, "post_id", prefer=["listing_rank"]
    )


def _take_unseen_per_snapshot(
    top_entries: DataFrame, posts: DataFrame, quota: int, gather: bool = False
) -> DataFrame:
    """Return each snapshot's top unseen posts. Stored posts and duplicate entries use no quota.

    With ``gather``, deduplication and ranking share one shuffle. This puts all unseen entries of
    a visit in one partition, so use it only for visits known to be small.
    """
    stored_ids = prefilter_by_keys(posts.select("post_id"), top_entries, "post_id")
    if gather:
        unseen = _deduplicate_entries(
            repartition_by_group(
                exclude_existing_keys(top_entries, stored_ids, "post_id"), *_VISIT_KEYS
            )
        )
    else:
        unseen = _deduplicate_entries(top_entries).join(
            stored_ids, "post_id", "left_anti"
        )
    selected = top_n_per_group(
        unseen, _SNAPSHOT_KEYS, ["listing_rank", "post_id"], quota
    )
    return selected.select(*top_entries.columns)


def compute_age_and_preview(entries: DataFrame, preview_length: int = 100) -> DataFrame:
    """Return each listed post's age at fetch time and a preview of its text."""
    age = F.unix_micros("fetched_at") / 1_000_000 - F.col("created_utc")
    return entries.select(
        "run_no",
        "subreddit",
        "listing",
        "listing_rank",
        "id",
        age.alias("age_seconds"),
        F.substring("selftext", 1, preview_length).alias("preview"),
    ).distinct()
