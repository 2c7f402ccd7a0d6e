"""Select comments from fetched comment trees. The collector keeps only valid root comments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmood.functions import forum
from threadmood.operators.tallies import or_zero
from threadmood.scaling.pruning import prefilter_by_keys
from threadmood.scaling.skew import top_n_per_group, lookup_join, deduplicate_by_key

# Maximum number of root comments the collector considers per post.
MAX_COMMENTS_PER_POST = 100

OUTCOMES = ("no_author", "by_moderator", "broken", "accepted")


def outcome() -> Column:
    """Return a comment node's rejection reason, or ``accepted`` if it is valid."""
    is_incomplete = (
        F.col("body").isNull() | F.col("score").isNull() | F.col("created_utc").isNull()
    )
    return (
        F.when(F.col("author").isNull(), "no_author")
        .when(forum.is_moderator(), "by_moderator")
        .when(is_incomplete, "broken")
        .otherwise("accepted")
    )


def root_comments(nodes: DataFrame) -> DataFrame:
    """Return the comment nodes that reply directly to their post."""
    return nodes.filter(forum.is_comment() & forum.is_root())


def filter_valid_comments(nodes: DataFrame) -> DataFrame:
    """Return comment nodes with all required fields and a known, non-moderator author."""
    return nodes.filter(forum.is_comment() & (outcome() == "accepted"))


def deduplicate_comments(nodes: DataFrame) -> DataFrame:
    """Deduplicate comment nodes by id and map them to the comments schema, without sentiment."""
    return _nodes_to_comments(
        deduplicate_by_key(nodes.filter(forum.is_comment()), "id")
    )


def select_eligible_comments(
    nodes: DataFrame, cap: int = MAX_COMMENTS_PER_POST
) -> DataFrame:
    """Return each post's valid root comments; rejected ones still count towards ``cap``."""
    return _nodes_to_comments(filter_valid_comments(_limit_root_comments(nodes, cap)))


def select_eligible_from_raw_trees(
    comments: DataFrame, cap: int = MAX_COMMENTS_PER_POST
) -> DataFrame:
    """Like ``select_eligible_comments``, but for raw trees, which may have null or duplicate ids.

    Duplicates keep the first occurrence within a tree, and the lowest ``post_id`` across posts.
    """
    deduplicated = deduplicate_by_key(
        comments.dropna(subset="id"), "post_id", "id", prefer=["position"]
    )
    roots = top_n_per_group(root_comments(deduplicated), ["post_id"], ["position"], cap)
    return deduplicate_by_key(
        _nodes_to_comments(filter_valid_comments(roots)),
        "comment_id",
        prefer=["post_id"],
    )


def _limit_root_comments(nodes: DataFrame, cap: int) -> DataFrame:
    roots = deduplicate_by_key(root_comments(nodes), "id")
    return top_n_per_group(roots, ["post_id"], ["position", "id"], cap)


def _nodes_to_comments(nodes: DataFrame) -> DataFrame:
    comment_id = F.col("id").alias("comment_id")
    return nodes.select(
        comment_id, "post_id", "author", "body", "score", *forum.epoch_to_time_columns()
    )


def find_posts_without_comments(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Return posts that have no stored comments yet."""
    return posts.join(comments.select("post_id").distinct(), "post_id", "left_anti")


def get_root_comments(nodes: DataFrame, post_ids: DataFrame) -> DataFrame:
    """Return root comments of the given posts only, so other trees skip deduplication and ranking."""
    return lookup_join(
        root_comments(nodes), post_ids, "post_id", "left_semi", spread_by="id"
    )


def filter_new_comments(candidates: DataFrame, comments: DataFrame) -> DataFrame:
    """Return the candidates whose ``comment_id`` is not already stored."""
    return candidates.join(
        _prefilter_stored_keys("comment_id", comments, candidates),
        "comment_id",
        "left_anti",
    )


def filter_new_comments_for_stored_posts(
    candidates: DataFrame, posts: DataFrame, comments: DataFrame
) -> DataFrame:
    """Return the new candidates that belong to a stored post, with no per-post limit."""
    post_ids = _prefilter_stored_keys("post_id", posts, candidates)
    matched = lookup_join(
        candidates, post_ids, "post_id", "inner", spread_by="comment_id"
    )
    return matched.join(
        _prefilter_stored_keys("comment_id", comments, candidates),
        "comment_id",
        "left_anti",
    )


def _prefilter_stored_keys(
    key: str, stored: DataFrame, candidates: DataFrame
) -> DataFrame:
    return prefilter_by_keys(stored.select(key), candidates, key)


def thread_counts(nodes: DataFrame, cap: int = MAX_COMMENTS_PER_POST) -> DataFrame:
    """Count each tree's comments, stubs and root comments, with the roots broken down by outcome."""
    node_outcomes = nodes.select(
        "post_id", "id", "parent_id", "kind", "position", outcome().alias("outcome")
    )
    is_root = forum.is_comment() & forum.is_root()
    node_counts = (
        nodes.select("post_id", "id", "kind", is_root.alias("is_root"))
        .distinct()
        .groupBy("post_id")
        .agg(
            F.count_if(forum.is_comment()).alias("all_comments"),
            F.count_if(~forum.is_comment()).alias("stubs"),
            F.count_if("is_root").alias("root_comments"),
        )
    )
    outcome_counts = (
        _limit_root_comments(node_outcomes, cap)
        .groupBy("post_id")
        .agg(*(F.count_if(F.col("outcome") == name).alias(name) for name in OUTCOMES))
    )
    return node_counts.join(outcome_counts, "post_id", "left").select(
        *node_counts.columns,
        F.greatest(F.col("root_comments") - cap, F.lit(0)).alias("over_cap"),
        *map(or_zero, OUTCOMES),
    )
