"""Clean and deduplicate the records of raw exports, and profile the result."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from threadmood import schemas
from threadmood.functions import calendar, text


@dataclass(frozen=True)
class ExportSpec:
    """The folder, schemas and column roles of one exported record type."""

    entity: str
    folder: str
    raw_schema: StructType
    processed_schema: StructType
    key: str
    parent: str
    main_text: str


POSTS = ExportSpec(
    "post",
    "posts",
    schemas.RAW_POSTS,
    schemas.PROCESSED_POSTS,
    "post_id",
    "subreddit",
    "title",
)
COMMENTS = ExportSpec(
    "comment",
    "comments",
    schemas.RAW_COMMENTS,
    schemas.PROCESSED_COMMENTS,
    "comment_id",
    "post_id",
    "body",
)
EXPORTS = (POSTS, COMMENTS)

_FREE_TEXT_COLUMNS = ("title", "selftext", "body")
_VERSION_COLUMNS = ("created_utc", "score")


def normalize(raw: DataFrame, spec: ExportSpec) -> DataFrame:
    """Return one cleaned row per id with time and text features, dropping records without an id."""
    records_with_id = raw.filter(F.trim(spec.key) != "")
    return with_features(deduplicate_records(records_with_id, spec), spec)


def clean_records(raw: DataFrame, spec: ExportSpec) -> DataFrame:
    """Trim ids and names, clean free text and cast numbers to long. Empty inputs become null."""
    cleaned = raw.withColumns(
        {field.name: _clean_column(field) for field in spec.raw_schema}
    )
    return cleaned.withColumn(spec.key, text.empty_as_null(F.col(spec.key)))


def _clean_column(field: StructField) -> Column:
    if field.dataType != schemas.TEXT:
        return F.col(field.name).cast("long")
    value = text.empty_as_null(F.col(field.name))
    if field.name in _FREE_TEXT_COLUMNS:
        return text.clean_text(value)
    if field.name == "subreddit":
        return F.lower(F.trim(value))
    if field.name == "author" or field.name.endswith("_id"):
        return F.trim(value)
    return value


def deduplicate_records(
    raw: DataFrame, spec: ExportSpec, *extra_keys: str
) -> DataFrame:
    """Clean and deduplicate by id and ``extra_keys``, counting each key's input rows in ``records``.

    Keeps the latest record, breaking ties by highest score and then by the remaining columns, so
    the result is independent of input order. Records without an id are grouped under a null id.
    """
    tiebreak_cols = [
        n for n in spec.raw_schema.names if n not in (spec.key, *_VERSION_COLUMNS)
    ]
    latest_record = F.max(F.struct(*_VERSION_COLUMNS, *tiebreak_cols))
    grouped = clean_records(raw, spec).groupBy(spec.key, *extra_keys)
    deduplicated = grouped.agg(
        latest_record.alias("best"), F.count("*").alias("records")
    )
    return deduplicated.select(spec.key, *extra_keys, "best.*", "records")


def with_features(cleaned: DataFrame, spec: ExportSpec, *extra_cols: str) -> DataFrame:
    """Add derived features and select the processed schema, followed by any ``extra_cols``."""
    created_ts = calendar.epoch_to_timestamp(F.col("created_utc"))
    features = {
        "created_ts": created_ts,
        "created_date": calendar.utc_date(created_ts),
        "created_time": calendar.format_utc_time(created_ts),
    }
    if spec is COMMENTS:
        features |= {
            "body_len_chars": F.length("body"),
            "body_len_words": text.word_count("body"),
            # num_urls counts the segments after splitting on URLs, so it is 1 for text with no URLs.
            "num_urls": text.url_count("body") + 1,
            "url_count": text.url_count("body"),
            "created_dayofweek": F.dayofweek(calendar.utc_date(created_ts)),
        }
    return cleaned.withColumns(features).select(
        *spec.processed_schema.names, *extra_cols
    )


def weekday_hour_profile(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Aggregate comment activity per community, UTC weekday and hour, from processed rows."""
    time_keys = ["created_dayofweek", "created_hour"]
    aggregates = {
        "comments_count": F.count("*"),
        "with_url": F.count_if(F.col("url_count") > 0),
        "words": F.sum("body_len_words"),
        "with_words": F.count("body_len_words"),
        "votes": F.sum("score"),
        "with_votes": F.count("score"),
    }
    per_post = (
        comments.dropna(subset=["post_id", "created_ts"])
        .withColumn("created_hour", calendar.utc_hour("created_ts"))
        .groupBy("post_id", *time_keys)
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )
    post_communities = posts.filter(F.col("subreddit") != "").select(
        "post_id", "subreddit"
    )
    per_community = per_post.join(post_communities, "post_id").groupBy(
        "subreddit", *time_keys
    )
    return per_community.agg(*(F.sum(name).alias(name) for name in aggregates)).select(
        "subreddit",
        *time_keys,
        "comments_count",
        "with_url",
        F.try_divide("words", "with_words").alias("avg_words"),
        F.try_divide("votes", "with_votes").alias("avg_score"),
    )
