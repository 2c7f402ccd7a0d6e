"""Validate and insert posts and comments. The first write wins; rejected rows are logged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmood import schemas
from threadmood.operators import integrity
from threadmood.scaling.scratch import materialize, materialize_if_large
from threadmood.sources.store import Store
from threadmood.sources.table import Table


def offer_posts(
    store: Store, incoming: DataFrame, label: str | None = None
) -> DataFrame:
    """Insert the valid posts and return every input row with its ``status``.

    The input must have one row per id. A retry with the same ``label`` logs no further rejects.
    """
    incoming = materialize_if_large(incoming.select(*schemas.POSTS.names), "offers")
    validated = integrity.validate_posts(
        incoming, store.posts.read(), store.communities.read()
    )
    validated = materialize(validated, "checked-posts")
    refused_posts(store).append(validated.filter(F.col("status") != "inserted"), label)
    store.posts.append(inserted(validated))
    return validated


def offer_comments(
    store: Store, incoming: DataFrame, label: str | None = None
) -> DataFrame:
    """Insert the valid comments with null sentiment; otherwise behaves like ``offer_posts``."""
    incoming = materialize_if_large(
        incoming.select(*schemas.UNSCORED_COMMENTS.names), "offers"
    )
    validated = integrity.validate_comments(
        incoming, store.comments.read(), store.posts.read()
    )
    validated = materialize(validated, "checked-comments")
    refused_comments(store).append(
        validated.filter(F.col("status") != "inserted"), label
    )
    store.comments.append(with_null_sentiment(inserted(validated)))
    return validated


def inserted(validated: DataFrame) -> DataFrame:
    """Return the rows whose ``status`` is ``inserted``."""
    return validated.filter(F.col("status") == "inserted")


def with_null_sentiment(comments: DataFrame) -> DataFrame:
    """Add the four sentiment columns as nulls."""
    return comments.withColumns(dict.fromkeys(schemas.SENTIMENT_COLUMNS, F.lit(None)))


def refused_posts(store: Store) -> Table:
    """Return the table of rejected posts, with the rejection reason in ``status``."""
    return store.side_table(
        "refused_posts", schemas.columns(schemas.POSTS, status=schemas.TEXT)
    )


def refused_comments(store: Store) -> Table:
    """Return the table of rejected comments, with the rejection reason in ``status``."""
    schema = schemas.columns(schemas.UNSCORED_COMMENTS, status=schemas.TEXT)
    return store.side_table("refused_comments", schema)
