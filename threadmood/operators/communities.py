"""Per-community metrics: post counts, collection priorities and sentiment summaries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadmood.functions.calendar import utc_date
from threadmood.operators import tallies
from threadmood.scaling.skew import lookup_join

# Priority tiers by post count: 0 below SMALL_COMMUNITY_THRESHOLD, 1 below LARGE_SHARE_THRESHOLD
# times the largest count, otherwise 2. Users see a notice for communities in tiers 0 and 1.
SMALL_COMMUNITY_THRESHOLD = 10
LARGE_SHARE_THRESHOLD = 0.5
PRIORITY_NOTICES = {0: "collecting", 1: "limited"}

# 2 ** 13 sketch buckets give a standard error of about 1%.
_AUTHOR_SKETCH_BITS = 13


def filter_by_community(
    community: str | None, posts: DataFrame, comments: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Filter posts and comments to one community for any report; None applies no filter."""
    if community is None:
        return posts, comments
    community_posts = posts.filter(F.col("subreddit_name") == community)
    post_ids = community_posts.select("post_id")
    return community_posts, lookup_join(
        comments, post_ids, "post_id", "left_semi", spread_by="comment_id"
    )


def get_labelled_comments(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Return the labelled comments of stored posts, with each post's ``subreddit_name``."""
    post_communities = posts.select("post_id", "subreddit_name")
    labelled = tallies.filter_labelled(comments)
    return lookup_join(
        labelled, post_communities, "post_id", "inner", spread_by="comment_id"
    )


def comment_sentiment(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Return labelled comments and their scores; ``created_date`` is in epoch seconds."""
    return get_labelled_comments(posts, comments).select(
        "subreddit_name",
        "post_id",
        "comment_id",
        "pred_label",
        *(f"{label}_score" for label in tallies.REPORT_LABEL_ORDER),
        F.col("created_utc").alias("created_date"),
    )


def post_counts(posts: DataFrame) -> DataFrame:
    """Return ``posts_count`` for each community with posts, plus the overall ``total_posts``."""
    counts = posts.groupBy("subreddit_name").agg(F.count("*").alias("posts_count"))
    return counts.withColumn("total_posts", posts.agg(F.count("*")).scalar())


def with_post_counts(communities: DataFrame, posts: DataFrame) -> DataFrame:
    """Add ``posts_count`` to a table with one row per ``name``; 0 where there are no posts."""
    counts = posts.groupBy(F.col("subreddit_name").alias("name")).agg(
        F.count("*").alias("posts_count")
    )
    joined = communities.join(counts, "name", "left")
    return joined.withColumn("posts_count", tallies.or_zero("posts_count"))


def count_posts_by_fetch_type(posts: DataFrame) -> DataFrame:
    """Count posts per community and source listing (``fetch_type``)."""
    return posts.groupBy("subreddit_name", "fetch_type").agg(
        F.count("*").alias("posts_count")
    )


def build_fetch_type_maps(counts: DataFrame) -> DataFrame:
    """Collect ``count_posts_by_fetch_type`` output into one small map per community."""
    entries = F.sort_array(F.collect_list(F.struct("fetch_type", "posts_count")))
    return counts.groupBy("subreddit_name").agg(
        F.map_from_entries(entries).alias("posts_count")
    )


def count_posts_and_comments(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Count ``posts`` and ``comments``, labelled or not, per community ``name``."""
    per_post = posts.join(comments.groupBy("post_id").count(), "post_id", "left")
    return per_post.groupBy(F.col("subreddit_name").alias("name")).agg(
        F.count("*").alias("posts"),
        F.coalesce(F.sum("count"), F.lit(0)).alias("comments"),
    )


def filter_top_priority(communities: DataFrame, lowest: bool = False) -> DataFrame:
    """Return the communities to crawl: all those tied for the highest priority value.

    With ``lowest``, return the lowest tier instead, whose communities have the least data.
    """
    target_priority = F.min("priority") if lowest else F.max("priority")
    return communities.filter(
        F.col("priority") == communities.agg(target_priority).scalar()
    )


def community_status(communities: DataFrame, posts: DataFrame) -> DataFrame:
    """Return each community's priority, data notice, top-priority flag and post count."""
    priority = F.col("priority")
    notice = F.coalesce(
        *(F.when(priority == tier, text) for tier, text in PRIORITY_NOTICES.items())
    )
    return with_post_counts(communities, posts).select(
        "name",
        "priority",
        notice.alias("notice"),
        (priority == communities.agg(F.max("priority")).scalar()).alias(
            "is_top_priority"
        ),
        "posts_count",
    )


def assign_priority_tiers(
    communities: DataFrame,
    posts: DataFrame,
    small_community_threshold: int = SMALL_COMMUNITY_THRESHOLD,
    large_share_threshold: float = LARGE_SHARE_THRESHOLD,
) -> DataFrame:
    """Assign priority tiers by post count; a community without posts keeps its ``old_priority``."""
    max_count = posts.groupBy("subreddit_name").count().agg(F.max("count")).scalar()
    count = F.col("posts_count")
    tier = (
        F.when(count == 0, F.col("priority"))
        .when(count < small_community_threshold, 0)
        .when(count < max_count * large_share_threshold, 1)
        .otherwise(2)
    )
    return with_post_counts(communities, posts).select(
        "name",
        "posts_count",
        F.col("priority").alias("old_priority"),
        tier.alias("priority"),
    )


def get_seen_post_ids(
    communities: DataFrame, posts: DataFrame, names: Sequence[str] | None = None
) -> DataFrame:
    """Return the stored post ids of the named communities, by default the top-priority ones."""
    post_ids = posts.select("subreddit_name", "post_id")
    if names is not None:
        return post_ids.filter(F.col("subreddit_name").isin(list(names)))
    top_priority = filter_top_priority(communities).select(
        F.col("name").alias("subreddit_name")
    )
    return lookup_join(
        post_ids, top_priority, "subreddit_name", "left_semi", spread_by="post_id"
    )


def community_summary(
    communities: DataFrame, posts: DataFrame, comments: DataFrame
) -> DataFrame:
    """Return the post count, labelled comment count and label shares of every community."""
    totals = _aggregate_with_post_count(posts, comments, "subreddit_name")
    names = communities.select(F.col("name").alias("subreddit_name"))
    return names.join(totals, "subreddit_name", "left").select(
        "subreddit_name",
        tallies.or_zero("posts_count"),
        tallies.or_zero("comments_count"),
        *tallies.label_share_columns(when_empty=0.0),
    )


def sentiment_by_listing(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Compute mean scores per community and listing.

    ``negative_ratio`` is the listing's mean negative score divided by the community's.
    """
    community_window = Window.partitionBy("subreddit_name")
    community_negative_mean = F.try_divide(
        F.sum("negative_sum").over(community_window),
        F.sum("negative_values").over(community_window),
    )
    return _aggregate_with_post_count(
        posts, comments, "subreddit_name", "fetch_type"
    ).select(
        "subreddit_name",
        "fetch_type",
        "posts_count",
        tallies.or_zero("comments_count"),
        *tallies.mean_score_columns(),
        F.try_divide(tallies.mean("negative"), community_negative_mean).alias(
            "negative_ratio"
        ),
    )


def _aggregate_with_post_count(
    posts: DataFrame, comments: DataFrame, *keys: str
) -> DataFrame:
    per_post = posts.join(tallies.tally(comments, "post_id"), "post_id", "left")
    return tallies.merge(per_post, *keys, extra=[F.count("*").alias("posts_count")])


def estimate_active_authors(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Estimate each community's distinct authors per month and for the period ``all``.

    Monthly HyperLogLog sketches are merged into the all-time one, so comments are read once.
    """
    month = F.trunc(utc_date("created_datetime"), "month")
    # HLL sketches ignore empty strings, so hash the names to count every author.
    sketch = F.hll_sketch_agg(F.xxhash64("author"), _AUTHOR_SKETCH_BITS)
    monthly = (
        get_labelled_comments(posts, comments)
        .groupBy("subreddit_name", month.alias("month"))
        .agg(F.count("*").alias("comments_count"), sketch.alias("sketch"))
    )
    periods = F.array(F.col("month").cast("string"), F.lit("all"))
    return (
        monthly.withColumn("period", F.explode(periods))
        .groupBy("subreddit_name", "period")
        .agg(
            F.sum("comments_count").alias("comments_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("authors"),
        )
    )
