"""Publish one JSON document per community, for a dashboard or another tool to look up by name::

    <folder>/000001/shard=17/part-....json

Readers use the highest completed version, so a new version replaces the old one atomically and
partial output is never visible. A community's shard is the CRC-32 of its name modulo
``NUM_SHARDS``.
"""

import zlib
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from threadmood.operators import communities, distributions, trends
from threadmood.schemas import DOUBLE, INT, LONG, SCORE_COLUMNS, TEXT, columns
from threadmood.sources import files, json_lines
from threadmood.sources.store import Store

NUM_SHARDS = 32

_SUMMARY_FIELDS = {
    "priority": INT,
    "posts_count": LONG,
    "comments_count": LONG,
    "pct_positive": DOUBLE,
    "pct_negative": DOUBLE,
}
_MEAN_COLUMNS = (*trends.MEAN_COLUMNS, *(f"{mean}_ma" for mean in trends.MEAN_COLUMNS))
# Each array is sorted in ascending order by its leading struct fields.
_LIST_SCHEMAS = {
    "fetch_types": columns(fetch_type=TEXT, posts_count=LONG),
    "histogram": columns(sentiment=TEXT, bin=INT, pct=DOUBLE),
    "trends": columns(grain=TEXT, bucket=TEXT, **dict.fromkeys(_MEAN_COLUMNS, DOUBLE)),
}
DOCUMENT_SCHEMA = columns(
    name=TEXT,
    **_SUMMARY_FIELDS,
    **{name: ArrayType(_LIST_SCHEMAS[name]) for name in _LIST_SCHEMAS},
)


def publish(store: Store, folder: str, now: datetime | None = None) -> DataFrame:
    """Write a new version with a document for every registered community, and read it back."""
    shard = F.crc32(F.col("name").cast("binary")) % NUM_SHARDS
    documents = (
        _build_documents(store, now)
        .withColumn("shard", shard)
        .hint("rebalance", "shard")
    )
    version = max(map(int, _list_versions(store.spark, folder)), default=0) + 1
    writer = documents.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
    )
    writer.partitionBy("shard").json(
        files.join(folder, f"{version:06d}"), ignoreNullFields=False
    )
    return read_documents(store.spark, folder)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read all documents in the current published version."""
    return _read_current_version(spark, folder).drop("shard")


def look_up(spark: SparkSession, folder: str, name: str, *fields: str) -> dict:
    """Return a community's document, or only its ``fields``; raise ``LookupError`` if not found."""
    shard_documents = _read_current_version(spark, folder).filter(
        F.col("shard") == zlib.crc32(name.encode()) % NUM_SHARDS
    )
    document = (
        shard_documents.filter(F.col("name") == name)
        .select(*fields or DOCUMENT_SCHEMA.names)
        .first()
    )
    if document is None:
        raise LookupError(f"Community {name!r} not found")
    return document.asDict(recursive=True)


def flatten_metrics(documents: DataFrame) -> DataFrame:
    """Flatten documents to one row per metric: ``section``, ``item``, ``measure`` and ``value``."""

    def build_metric(*values: Column | str) -> Column:
        fields = "section: string, item: string, measure: string, value: double"
        return F.struct(*map(F.lit, values)).cast(f"struct<{fields}>")

    def build_trend_metrics(row: Column) -> Column:
        return F.array(
            *(
                build_metric(row.grain, row.bucket, name, row[name])
                for name in _MEAN_COLUMNS
            )
        )

    def build_fetch_type_metric(row: Column) -> Column:
        return build_metric(
            "fetch_type", row.fetch_type, "posts_count", row.posts_count
        )

    metrics = F.concat(
        F.array(
            *(
                build_metric("summary", "all", name, F.col(name))
                for name in _SUMMARY_FIELDS
            )
        ),
        F.transform("fetch_types", build_fetch_type_metric),
        F.transform(
            "histogram",
            lambda row: build_metric("histogram", row.bin, row.sentiment, row.pct),
        ),
        F.flatten(F.transform("trends", build_trend_metrics)),
    )
    return documents.select(F.col("name").alias("subreddit_name"), F.inline(metrics))


def _build_documents(store: Store, now: datetime | None) -> DataFrame:
    communities_df, posts, comments = (table.read() for table in store.tables)
    scores = communities.get_labelled_comments(posts, comments)
    array_fields = {
        "fetch_types": communities.count_posts_by_fetch_type(posts),
        "histogram": distributions.histogram(scores, SCORE_COLUMNS, ["subreddit_name"]),
        "trends": trends.with_moving_averages(
            trends.compute_sentiment_trends(posts, comments, now)
        ),
    }
    summary = communities.community_summary(communities_df, posts, comments)
    documents = communities_df.join(
        summary.withColumnRenamed("subreddit_name", "name"), "name"
    )
    # Arrays have one element per listing, bin or time bucket, so they don't grow with comment count.
    for field, rows in array_fields.items():
        sorted_array = F.sort_array(
            F.collect_list(F.struct(*_LIST_SCHEMAS[field].names))
        )
        per_community = rows.groupBy(F.col("subreddit_name").alias("name")).agg(
            sorted_array.alias(field)
        )
        documents = documents.join(per_community, "name", "left")
    return documents.withColumns(
        {field: F.coalesce(field, F.array()) for field in array_fields}
    )


def _list_versions(spark: SparkSession, folder: str) -> list[str]:
    return sorted(filter(str.isdecimal, files.names_in(spark, folder)), key=int)


def _read_current_version(spark: SparkSession, folder: str) -> DataFrame:
    for version in reversed(_list_versions(spark, folder)):
        if files.exists(spark, files.join(folder, version, "_SUCCESS")):
            schema = columns(DOCUMENT_SCHEMA, shard=INT)
            return json_lines.read_records(spark, files.join(folder, version), schema)
    raise FileNotFoundError(f"Nothing has been published in {folder}")
