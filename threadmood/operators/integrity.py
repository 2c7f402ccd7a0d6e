"""Integrity constraints of the store: required fields, unique ids and foreign keys."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmood import schemas
from threadmood.functions.logits import argmax_label
from threadmood.operators import normalize
from threadmood.scaling.pruning import prefilter_by_keys
from threadmood.scaling.skew import lookup_join

# Tolerance for the three stored scores summing to 1; models compute in single precision.
SUM_TOLERANCE = 1e-4


def validate_posts(
    incoming: DataFrame, posts: DataFrame, communities: DataFrame
) -> DataFrame:
    """Add an insert ``status`` to incoming posts, which must be unique by id."""
    parent_keys = communities.select(F.col("name").alias("subreddit_name"))
    return _assign_insert_status(
        incoming.select(*schemas.POSTS.names), posts.select("post_id"), parent_keys
    )


def validate_comments(
    incoming: DataFrame, comments: DataFrame, posts: DataFrame
) -> DataFrame:
    """Add an insert ``status`` to incoming comments, which must be unique by id."""
    projected = incoming.select(*schemas.UNSCORED_COMMENTS.names)
    return _assign_insert_status(
        projected, comments.select("comment_id"), posts.select("post_id")
    )


def _assign_insert_status(
    incoming: DataFrame, stored_keys: DataFrame, parent_keys: DataFrame
) -> DataFrame:
    """Add the first matching status: ``null_field``, ``duplicate``, ``unknown_parent``, ``inserted``."""
    (key,), (foreign_key,) = stored_keys.columns, parent_keys.columns
    parents = prefilter_by_keys(parent_keys, incoming, foreign_key).withColumn(
        "has_parent", F.lit(True)
    )
    stored = prefilter_by_keys(stored_keys, incoming, key).withColumn(
        "is_stored", F.lit(True)
    )
    with_parent_flag = lookup_join(
        incoming, parents, foreign_key, "left", spread_by=key
    )
    status = (
        F.when(_any_null(incoming.columns), "null_field")
        .when(F.col("is_stored"), "duplicate")
        .when(F.col("has_parent"), "inserted")
        .otherwise("unknown_parent")
    )
    return with_parent_flag.join(stored, key, "left").select(
        *incoming.columns, status.alias("status")
    )


def audit_integrity(
    communities: DataFrame, posts: DataFrame, comments: DataFrame
) -> DataFrame:
    """Count the ``violations`` of each ``rule`` among stored rows, per ``table_name``.

    Parquet enforces no constraints, so rows written outside the library's jobs can break any rule.
    """
    sentiment_cols = [F.col(name) for name in schemas.SENTIMENT_COLUMNS]
    scores = F.array(*schemas.SCORE_COLUMNS)
    is_scored = ~_any_null(schemas.SENTIMENT_COLUMNS)
    is_distribution = (F.array_min(scores) >= 0) & (
        F.abs(sum(sentiment_cols[:-1]) - 1) <= SUM_TOLERANCE
    )
    timestamp_rules = {
        "time_mismatch": F.unix_seconds("created_datetime") != F.col("created_utc")
    }
    comment_rules = timestamp_rules | {
        "partial_sentiment": ~is_scored
        & reduce(operator.or_, map(F.isnotnull, sentiment_cols)),
        "not_probabilities": is_scored & ~is_distribution,
        "label_mismatch": is_scored
        & (sentiment_cols[-1] != argmax_label(scores, schemas.SENTIMENTS)),
    }
    checks = {
        "communities": [
            _count_rule_violations(communities, schemas.COMMUNITIES.names, {})
        ],
        "forum_posts": [
            _count_rule_violations(posts, schemas.POSTS.names, timestamp_rules),
            _count_foreign_key_violations(
                posts.select("subreddit_name"), communities.select("name")
            ),
        ],
        "forum_comments": [
            _count_rule_violations(
                comments, schemas.UNSCORED_COMMENTS.names, comment_rules
            ),
            _count_foreign_key_violations(
                comments.select("post_id"), posts.select("post_id")
            ),
        ],
    }
    results = (
        counts.select(F.lit(table).alias("table_name"), "rule", "violations")
        for table in checks
        for counts in checks[table]
    )
    return reduce(DataFrame.union, results)


def _count_rule_violations(
    df: DataFrame, required_cols: list[str], rules: dict[str, Column]
) -> DataFrame:
    """Count the rows that violate each rule; the first required column is the primary key."""
    rules = {"null_field": _any_null(required_cols)} | rules
    violations = df.agg(
        *(F.count_if(is_violated).alias(rule) for rule, is_violated in rules.items())
    )
    duplicate_count = F.count(required_cols[0]) - F.count_distinct(required_cols[0])
    duplicates = df.agg(F.lit("duplicate"), duplicate_count)
    return violations.unpivot([], list(rules), "rule", "violations").union(duplicates)


def _count_foreign_key_violations(
    foreign_keys: DataFrame, parent_keys: DataFrame
) -> DataFrame:
    per_parent = foreign_keys.toDF("parent").dropna().groupBy("parent").count()
    unmatched = per_parent.join(parent_keys.toDF("parent"), "parent", "left_anti")
    total = F.coalesce(F.sum("count"), F.lit(0))
    return unmatched.agg(
        F.lit("unknown_parent").alias("rule"), total.alias("violations")
    )


def _any_null(columns: Iterable[str]) -> Column:
    return reduce(operator.or_, map(F.isnull, columns))


def find_orphan_rows(
    raw_posts: DataFrame,
    raw_comments: DataFrame,
    communities: DataFrame,
    posts: DataFrame,
) -> DataFrame:
    """Find parents that raw rows reference but that neither the store nor the export provides."""
    post_references = _get_parent_references(raw_posts, normalize.POSTS)
    community_names = communities.select(F.col("name").alias("parent"))
    loadable_posts = lookup_join(
        post_references, community_names, "parent", "inner", spread_by="id"
    )
    post_ids = (
        posts.select("post_id")
        .union(loadable_posts.select("id"))
        .toDF("parent")
        .distinct()
    )
    return _find_missing_parents(post_references, community_names, "post").union(
        _find_missing_parents(
            _get_parent_references(raw_comments, normalize.COMMENTS),
            post_ids,
            "comment",
        )
    )


def _get_parent_references(raw: DataFrame, spec: normalize.ExportSpec) -> DataFrame:
    """Return the distinct (``id``, ``parent``) pairs, each with its latest ``created_utc``."""
    key = F.col(spec.key)
    foreign_key = F.col(spec.parent)
    valid_records = normalize.clean_records(raw, spec).filter(
        (key != "") & (foreign_key != "")
    )
    grouped = valid_records.groupBy(key.alias("id"), foreign_key.alias("parent"))
    return grouped.agg(F.max("created_utc").alias("created_utc"))


def _find_missing_parents(
    references: DataFrame, parent_keys: DataFrame, entity: str
) -> DataFrame:
    per_parent = references.groupBy("parent").agg(
        F.count("*").alias("orphans"), F.max("created_utc").alias("newest_utc")
    )
    return per_parent.join(parent_keys, "parent", "left_anti").select(
        F.lit(entity).alias("entity"),
        F.col("parent").alias("missing_parent"),
        "orphans",
        "newest_utc",
    )
