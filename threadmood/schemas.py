"""Explicit schemas for all data the library reads or stores. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()

# Label order matches the order of a model's logits and is used to break ties.
SENTIMENTS = ("negative", "neutral", "positive")
EMOTIONS = (
    "anger",
    "curiosity",
    "fear",
    "joy",
    "love",
    "neutral",
    "sadness",
    "surprise",
)

SCORE_COLUMNS = tuple(f"{label}_score" for label in SENTIMENTS)
MEAN_COLUMNS = tuple(f"avg_{label}" for label in SENTIMENTS)
SENTIMENT_COLUMNS = (*SCORE_COLUMNS, "pred_label")


def columns(base: StructType | None = None, /, **types: DataType) -> StructType:
    """Build a schema from ``name=type`` pairs, which extend or override the fields of ``base``."""
    field_types = {field.name: field.dataType for field in base or ()} | types
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


# The three tables of the store.
COMMUNITIES = columns(name=TEXT, priority=INT)
POSTS = columns(
    post_id=TEXT,
    title=TEXT,
    author=TEXT,
    score=LONG,
    created_utc=LONG,
    created_datetime=TIMESTAMP,
    fetch_type=TEXT,
    subreddit_name=TEXT,
)
UNSCORED_COMMENTS = columns(
    comment_id=TEXT,
    post_id=TEXT,
    author=TEXT,
    body=TEXT,
    score=LONG,
    created_utc=LONG,
    created_datetime=TIMESTAMP,
)
_SENTIMENT_TYPES = {**dict.fromkeys(SCORE_COLUMNS, DOUBLE), "pred_label": TEXT}
COMMENTS = columns(UNSCORED_COMMENTS, **_SENTIMENT_TYPES)

# Forum crawler output, as landed JSON Lines records and as tables.
LISTING_RECORD = columns(
    subreddit=TEXT,
    listing=TEXT,
    listing_rank=INT,
    id=TEXT,
    title=TEXT,
    selftext=TEXT,
    author=TEXT,
    score=LONG,
    num_comments=LONG,
    created_utc=DOUBLE,
)
LISTING_ENTRIES = columns(LISTING_RECORD, run_no=INT, fetched_at=TIMESTAMP)
_THREAD_ELEMENT = columns(
    id=TEXT,
    parent_id=TEXT,
    kind=TEXT,
    author=TEXT,
    body=TEXT,
    score=LONG,
    created_utc=DOUBLE,
)
THREAD_RECORD = columns(post_id=TEXT, error=TEXT, comments=ArrayType(_THREAD_ELEMENT))
THREAD_NODES = columns(
    post_id=TEXT,
    id=TEXT,
    parent_id=TEXT,
    kind=TEXT,
    position=INT,
    author=TEXT,
    body=TEXT,
    score=LONG,
    created_utc=DOUBLE,
)

# CSV exports before and after cleaning, with columns in file order.
RAW_POSTS = columns(
    post_id=TEXT,
    subreddit=TEXT,
    title=TEXT,
    author=TEXT,
    score=INT,
    num_comments=INT,
    created_utc=LONG,
    selftext=TEXT,
    fetch_type=TEXT,
    author_comment_karma=INT,
    author_link_karma=INT,
)
RAW_COMMENTS = columns(
    comment_id=TEXT,
    post_id=TEXT,
    parent_id=TEXT,
    author=TEXT,
    body=TEXT,
    score=INT,
    created_utc=LONG,
    author_comment_karma=INT,
    author_link_karma=INT,
)
_PROCESSED_TYPES = {
    "score": LONG,
    "author_comment_karma": LONG,
    "author_link_karma": LONG,
    "created_ts": TIMESTAMP,
    "created_date": DATE,
    "created_time": TEXT,
}
PROCESSED_POSTS = columns(RAW_POSTS, num_comments=LONG, **_PROCESSED_TYPES)
PROCESSED_COMMENTS = columns(
    RAW_COMMENTS,
    **_PROCESSED_TYPES,
    body_len_chars=INT,
    body_len_words=INT,
    num_urls=INT,
    url_count=INT,
    created_dayofweek=INT,
)

# Feeds from other services and small, manually maintained reference tables.
MODEL_LOGITS = columns(prediction_id=LONG, comment_id=TEXT, logits=ArrayType(DOUBLE))
COMMENT_SCORES = columns(comment_id=TEXT, post_id=TEXT, **_SENTIMENT_TYPES)
COMMUNITY_REQUESTS = columns(
    request_id=LONG, request_type=TEXT, name=TEXT, requested_at=TIMESTAMP
)
MODEL_WEIGHTS = columns(token=TEXT, model=TEXT, label=TEXT, weight=DOUBLE)
WATCH_KEYWORDS = columns(keyword=TEXT, topic=TEXT, event_time=TIMESTAMP)

TABLES = {
    "communities": COMMUNITIES,
    "forum_posts": POSTS,
    "forum_comments": COMMENTS,
    "listing_entries": LISTING_ENTRIES,
    "thread_nodes": THREAD_NODES,
    "raw_posts": RAW_POSTS,
    "raw_comments": RAW_COMMENTS,
    "model_logits": MODEL_LOGITS,
    "community_requests": COMMUNITY_REQUESTS,
    "model_weights": MODEL_WEIGHTS,
    "watch_keywords": WATCH_KEYWORDS,
}
