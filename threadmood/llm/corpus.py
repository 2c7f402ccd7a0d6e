"""Corpus table schemas, and the null and duplicate handling shared by all operators."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmood.llm.steps import broadcast_if_small, materialize
from threadmood.sources import files

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
    "conversations": "conv_id long, turn long, role string, text string",
}
DOCUMENT_COLUMNS = tuple(
    field.split()[0] for field in TABLE_SCHEMAS["documents"].split(",")
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which has at least the columns in ``TABLE_SCHEMAS``."""
    return spark.read.parquet(files.join(data_dir, f"{name}.parquet"))


def deduplicate_by_key(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Select ``key`` and ``columns``, dropping null keys and keeping the greatest row per key.

    The duplicate check shuffles only the keys; full rows are shuffled only if duplicates exist.
    """
    keyed_df = df.select(F.col(key).cast("long"), *columns).filter(F.isnotnull(key))
    row_count, distinct_count = keyed_df.agg(
        F.count("*"), F.count_distinct(key)
    ).first()
    if row_count == distinct_count:
        return keyed_df
    return (
        keyed_df.groupBy(key)
        .agg(F.max(F.struct(*columns)).alias("row"))
        .select(key, "row.*")
    )


def get_document_texts(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``extra_columns``, with one row per document.

    Null text becomes an empty string. Rows with a null ``doc_id`` are dropped because results
    cannot reference them. For duplicate IDs, the row with the greatest text is kept. All other
    columns are dropped to avoid name collisions with an operator's own columns.
    """
    deduplicated = deduplicate_by_key(docs, "doc_id", "text", *extra_columns)
    return deduplicated.withColumn("text", null_as_empty("text"))


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with the excluded IDs, broadcasting small sets to avoid shuffling text."""
    excluded_ids = materialize(excluded_docs.select("doc_id"), "unwanted")
    return docs.join(broadcast_if_small(excluded_ids), "doc_id", "left_anti")


def null_as_empty(name: str) -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def extract_lowercase_words(text: Column, pattern: str) -> Column:
    """Lowercase ASCII letters only, then extract all matches of ``pattern``."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    lowercased = F.when(is_ascii, F.lower(text)).otherwise(translated)
    return F.regexp_extract_all(lowercased, F.lit(pattern), 0)


def assign_fold(num_folds: int) -> Column:
    """Return a document's zero-based fold: the CRC-32 of its decimal ID modulo ``num_folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
