"""Column expressions for the forum's post and comment tree conventions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from threadmood.functions.calendar import epoch_to_timestamp

# A parent_id consists of a type prefix followed by the parent's id.
POST_PREFIX = "t3_"
COMMENT_PREFIX = "t1_"

# The substring that identifies moderator accounts, and the author value for deleted accounts.
MODERATOR_SUBSTRING = "moderator"
DELETED_AUTHOR = "none"


def is_comment(kind_col: str = "kind") -> Column:
    """Return whether a tree node is a comment rather than a "load more" stub."""
    return F.col(kind_col) == "comment"


def is_root(parent_id_col: str = "parent_id") -> Column:
    """Return whether a node is a direct reply to the post."""
    return F.col(parent_id_col).startswith(POST_PREFIX)


def parent_comment_id(parent_id_col: str = "parent_id") -> Column:
    """Return the id of a node's parent comment, or null if the parent is not a comment."""
    parent_id = F.col(parent_id_col)
    unprefixed_id = F.substr(parent_id, F.lit(len(COMMENT_PREFIX) + 1))
    return F.when(parent_id.startswith(COMMENT_PREFIX), unprefixed_id)


def is_moderator(author_col: str = "author") -> Column:
    """Return whether the author name indicates a moderator (case-insensitive); false for null."""
    return F.coalesce(F.lower(author_col).contains(MODERATOR_SUBSTRING), F.lit(False))


def epoch_to_time_columns(epoch_col: str = "created_utc") -> list[Column]:
    """Derive ``created_utc`` and ``created_datetime`` from an epoch truncated to whole seconds."""
    seconds = F.col(epoch_col).try_cast("long")
    return [
        seconds.alias("created_utc"),
        epoch_to_timestamp(seconds).alias("created_datetime"),
    ]
