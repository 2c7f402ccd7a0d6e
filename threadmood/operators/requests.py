"""Resolve requests to add or delete communities, as if applied in ``request_id`` order.

Requests are not replayed sequentially: only the first or last request of each type affects a
name, and those are found by aggregation regardless of how many requests the name has.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmood.operators.communities import with_post_counts
from threadmood.scaling.skew import lookup_join

NEW_COMMUNITY_PRIORITY = 0


def filter_by_type(requests: DataFrame, request_type: str) -> DataFrame:
    """Return the requests of one type, ``add`` or ``delete``."""
    return requests.filter(F.col("request_type") == request_type).select(
        "request_id", "name"
    )


def validate_add_requests(requests: DataFrame, communities: DataFrame) -> DataFrame:
    """Return each add request's ``status`` and the community's resulting ``priority``."""
    adds = filter_by_type(requests, "add")
    name_lookup = _get_first_request_ids(adds).join(communities, "name", "left")
    has_name = F.col("name").isNotNull()
    is_new = F.col("priority").isNull() & (
        F.col("request_id") == F.col("first_request")
    )
    status = (
        F.when(~has_name, "null_field").when(is_new, "inserted").otherwise("duplicate")
    )
    priority = F.when(has_name, F.coalesce("priority", F.lit(NEW_COMMUNITY_PRIORITY)))
    return lookup_join(
        adds, name_lookup, "name", "left", spread_by="request_id"
    ).select("request_id", "name", status.alias("status"), priority.alias("priority"))


def validate_delete_requests(
    requests: DataFrame, communities: DataFrame, posts: DataFrame
) -> DataFrame:
    """Return each delete request's ``status``: ``deleted``, ``not_found`` or ``has_posts`` (blocked)."""
    deletes = filter_by_type(requests, "delete")
    name_lookup = with_post_counts(
        _get_first_request_ids(deletes).join(communities, "name"), posts
    )
    is_blocked = F.col("posts_count") > 0
    is_deleted = ~is_blocked & (F.col("request_id") == F.col("first_request"))
    status = (
        F.when(is_blocked, "has_posts")
        .when(is_deleted, "deleted")
        .otherwise("not_found")
    )
    return lookup_join(
        deletes, name_lookup, "name", "left", spread_by="request_id"
    ).select(
        "request_id",
        "name",
        status.alias("status"),
        F.when(is_deleted, F.col("priority")).alias("priority"),
        F.coalesce("posts_count", F.lit(0)).alias("blocking_posts"),
    )


def compute_net_changes(requests: DataFrame, posts: DataFrame) -> DataFrame:
    """Compute the net effect of all requests, one row per name.

    ``deleted_by`` is the last delete request, unless posts block it; ``added_by`` is the first
    add request after that. Either is null if there is none.
    """
    valid_requests = requests.filter(F.col("name").isNotNull())
    request_id = F.col("request_id")
    request_type = F.col("request_type")
    last_deletes = (
        filter_by_type(valid_requests, "delete")
        .groupBy("name")
        .agg(F.max(request_id).alias("last"))
    )
    effective_deletes = with_post_counts(last_deletes, posts).filter(
        F.col("posts_count") == 0
    )
    effective_deletes = effective_deletes.select(
        "name", F.col("last").alias("deleted_by")
    )
    not_superseded = F.col("deleted_by").isNull() | (request_id > F.col("deleted_by"))
    return (
        lookup_join(
            valid_requests, effective_deletes, "name", "left", spread_by="request_id"
        )
        .groupBy("name", "deleted_by")
        .agg(
            F.min(F.when((request_type == "add") & not_superseded, request_id)).alias(
                "added_by"
            )
        )
    )


def _get_first_request_ids(requests: DataFrame) -> DataFrame:
    return requests.groupBy("name").agg(F.min("request_id").alias("first_request"))
