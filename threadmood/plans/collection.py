"""Queries for ingesting posts and comments from fetched listings and comment trees."""

from pyspark.sql import DataFrame, SparkSession

from threadmood.jobs import collection, inserts
from threadmood.jobs.collection import DEFAULT_POLICY, CollectionPolicy
from threadmood.models.word_weights import sentiment_model
from threadmood.operators import listings, threads, trees
from threadmood.operators.communities import filter_top_priority
from threadmood.plans.inputs import (
    read_communities_and_posts,
    read_posts_and_comments,
    read_posts,
)
from threadmood.sources.parquet import read_table
from threadmood.sources.store import Store


def listing_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each community's listings missing from the store and their crawl order."""
    return listings.listing_order(*read_communities_and_posts(spark, data_dir))


def listing_heads(
    spark: SparkSession,
    data_dir: str,
    listing: str | None = None,
    policy: CollectionPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the top unseen posts of each listing snapshot, without balancing across listings."""
    entries = _read_listing_entries(spark, data_dir)
    posts = read_posts(spark, data_dir)
    return listings.get_top_unseen_posts(
        entries, posts, listing, policy.depth, policy.quota
    )


def listing_depth_advice(
    spark: SparkSession, data_dir: str, policy: CollectionPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Recommend the next crawl depth for listings with too few unseen posts to meet the quota."""
    communities, posts = read_communities_and_posts(spark, data_dir)
    entries = _read_listing_entries(spark, data_dir)
    top_communities = filter_top_priority(communities, policy.smallest_first)
    return listings.recommend_crawl_depth(
        entries, top_communities, posts, policy.depth, policy.quota
    )


def post_age_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed post's age at fetch time and a preview of its text."""
    return listings.compute_age_and_preview(_read_listing_entries(spark, data_dir))


def posts_without_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored posts that have no comments yet."""
    pending = threads.find_posts_without_comments(
        *read_posts_and_comments(spark, data_dir)
    )
    return pending.select("post_id", "subreddit_name")


def thread_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each fetched tree's comments, accepted roots, and rejected roots by reason."""
    return threads.thread_counts(_read_thread_nodes(spark, data_dir))


def thread_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the root comment and depth of every fetched comment."""
    return trees.resolve_roots_and_depths(_read_thread_nodes(spark, data_dir))


def branch_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each root comment's sentiment with its replies, which root-only collection omits."""
    model = sentiment_model(read_table(spark, data_dir, "model_weights"))
    return trees.compute_branch_sentiment(_read_thread_nodes(spark, data_dir), model)


def insert_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt to insert every listed post into the store and return the outcome for each."""
    candidates = listings.get_first_seen_posts(_read_listing_entries(spark, data_dir))
    return inserts.offer_posts(Store.working_copy(spark, data_dir), candidates)


def insert_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt to insert every fetched comment into the store and return the outcome for each."""
    candidates = threads.deduplicate_comments(_read_thread_nodes(spark, data_dir))
    return inserts.offer_comments(Store.working_copy(spark, data_dir), candidates)


def balanced_sample(
    spark: SparkSession, data_dir: str, policy: CollectionPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Ingest unseen posts from the least-represented listings of the top-priority communities."""
    store = Store.working_copy(spark, data_dir)
    return collection.admit_posts(store, _read_listing_entries(spark, data_dir), policy)


def backfill_comments(
    spark: SparkSession, data_dir: str, policy: CollectionPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Ingest valid root comments for stored posts that have no comments."""
    store = Store.working_copy(spark, data_dir)
    return collection.backfill_comments(
        store, _read_thread_nodes(spark, data_dir), policy
    )


def fetch_cycle(
    spark: SparkSession, data_dir: str, policy: CollectionPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Run one collection cycle: ingest posts, then backfill comments for posts that have none."""
    store = Store.working_copy(spark, data_dir)
    return collection.fetch_cycle(
        store,
        _read_listing_entries(spark, data_dir),
        _read_thread_nodes(spark, data_dir),
        policy,
    )


def collection_loop(
    spark: SparkSession, data_dir: str, policy: CollectionPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Fetch and score once per run, carrying the store's state over from the previous run."""
    store = Store.working_copy(spark, data_dir)
    entries = _read_listing_entries(spark, data_dir)
    nodes = _read_thread_nodes(spark, data_dir)
    model = sentiment_model(read_table(spark, data_dir, "model_weights"))
    return collection.collection_loop(store, entries, nodes, model, policy)


def _read_listing_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_entries")


def _read_thread_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "thread_nodes")
