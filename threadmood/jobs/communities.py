"""Maintain the list of communities and their collection priorities."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmood.jobs.inserts import inserted
from threadmood.operators import requests as request_rules
from threadmood.operators.communities import (
    count_posts_and_comments,
    assign_priority_tiers,
)
from threadmood.scaling.scratch import materialize
from threadmood.scaling.skew import lookup_join
from threadmood.sources.store import Store
from threadmood.sources.table import Table


def register(store: Store, requests: DataFrame) -> DataFrame:
    """Insert the names from valid add requests verbatim, and return each request's status."""
    validated = request_rules.validate_add_requests(requests, store.communities.read())
    validated = materialize(validated, "additions")
    store.communities.append(inserted(validated))
    return validated


def delete(store: Store, requests: DataFrame) -> DataFrame:
    """Delete the requested communities that have no posts, and return each request's status."""
    communities = store.communities.read()
    validated = request_rules.validate_delete_requests(
        requests, communities, store.posts.read()
    )
    validated = materialize(validated, "deletions")
    deleted = validated.filter(F.col("status") == "deleted")
    if not deleted.isEmpty():
        store.communities.replace(communities.join(deleted, "name", "left_anti"))
    return validated


def purge(store: Store, requests: DataFrame) -> DataFrame:
    """Delete the requested communities with their posts and comments; return per-community counts.

    Child rows are deleted first, so an interrupted run leaves no orphans and a rerun can finish
    the deletion. Tables with no matching rows are not rewritten.
    """
    communities, posts, comments = (table.read() for table in store.tables)
    requested = request_rules.filter_by_type(requests, "delete").groupBy("name").count()
    flagged = communities.join(requested, "name", "left").withColumn(
        "purged", F.isnotnull("count")
    )
    purge_names = flagged.filter("purged").select(F.col("name").alias("subreddit_name"))
    purge_names = materialize(purge_names, "purged-communities")
    purge_post_ids = lookup_join(
        posts, purge_names, "subreddit_name", "left_semi", spread_by="post_id"
    )
    purge_post_ids = materialize(purge_post_ids.select("post_id"), "purged-posts")

    remaining_comments = _delete_matching_rows(store.comments, comments, purge_post_ids)
    remaining_posts = _delete_matching_rows(store.posts, posts, purge_names)
    _delete_matching_rows(store.communities, communities, purge_names.toDF("name"))

    remaining = count_posts_and_comments(remaining_posts, remaining_comments).toDF(
        "name", "posts_left", "comments_left"
    )
    counts = flagged.join(
        count_posts_and_comments(posts, comments), "name", "left"
    ).join(remaining, "name", "left")
    return counts.fillna(0).select(
        "name",
        "purged",
        (F.col("posts") - F.col("posts_left")).alias("posts_removed"),
        (F.col("comments") - F.col("comments_left")).alias("comments_removed"),
        "posts_left",
        "comments_left",
    )


def _delete_matching_rows(
    table: Table, rows: DataFrame, delete_keys: DataFrame
) -> DataFrame:
    """Overwrite the table with the ``rows`` that do not match ``delete_keys``, and return them."""
    join_on_keys = partial(
        lookup_join, rows, delete_keys, delete_keys.columns, spread_by=table.key[0]
    )
    return (
        rows
        if join_on_keys("left_semi").isEmpty()
        else table.replace(join_on_keys("left_anti"))
    )


def refresh_priorities(store: Store) -> DataFrame:
    """Update each community's priority tier from its post count, and return old and new values."""
    tiers = materialize(
        assign_priority_tiers(store.communities.read(), store.posts.read()), "tiers"
    )
    store.communities.replace(tiers)
    return tiers
