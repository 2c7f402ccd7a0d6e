"""JSON Lines I/O for crawled listing snapshots, comment trees and exports."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from threadmood import schemas
from threadmood.functions import forum
from threadmood.sources import files

_STRICT_READ_OPTIONS = {
    "columnNameOfCorruptRecord": "fault",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
_ISO_UTC_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


class ParseResult(NamedTuple):
    """The rows parsed from a landing folder, and the rejected lines with their ``reason``."""

    rows: DataFrame
    rejects: DataFrame


def read_listings(spark: SparkSession, folder: str) -> ParseResult:
    """Read one row per non-blank ``*.jsonl`` line; record fields are null where ``is_corrupt``.

    ``landed_at`` is the file's modification time.
    """
    lines = _parse_lines(spark, folder, schemas.LISTING_RECORD)
    is_corrupt = F.col("record").isNull()
    rejects = lines.filter(is_corrupt).select(
        "file_name", F.lit("corrupt").alias("reason"), "line"
    )
    rows = lines.select(
        "file_name", "landed_at", is_corrupt.alias("is_corrupt"), "record.*"
    )
    return ParseResult(rows, rejects)


def read_threads(spark: SparkSession, folder: str) -> ParseResult:
    """Read one row per line with its comment ``tree``, which is null for failed or invalid fetches.

    ``landed_at`` is the file's modification time, and ``place`` orders the lines within a file.
    """
    reason = (
        F.when(F.col("record").isNull(), "corrupt")
        .when(F.col("record.post_id").isNull(), "no_post_id")
        .when(F.col("record.comments").isNull(), "fetch_failed")
    )
    lines = _parse_lines(spark, folder, schemas.THREAD_RECORD).withColumn(
        "reason", reason
    )
    # Avoid a filter here: predicate pushdown would cause every line to be parsed again.
    tree = F.when(F.col("reason").isNull(), F.col("record.comments")).alias("tree")
    fetches = lines.select("file_name", "landed_at", "place", "record.post_id", tree)
    return ParseResult(
        fetches, lines.dropna(subset="reason").select("file_name", "reason", "line")
    )


def explode_comments(fetches: DataFrame) -> DataFrame:
    """Explode each ``tree`` into one row per comment; the 1-based ``position`` also counts stubs."""
    nodes = fetches.select(
        "file_name", "post_id", F.posexplode("tree").alias("at", "node")
    )
    nodes = nodes.select(
        "file_name", "post_id", (F.col("at") + 1).alias("position"), "node.*"
    )
    return nodes.filter(forum.is_comment())


def _parse_lines(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Return each non-blank ``line`` with its file metadata and parsed ``record``.

    ``record`` is null unless the line is exactly one JSON object that matches ``schema``.
    """
    files.check_no_hidden_files(spark, folder, ".jsonl")
    lines = spark.read.text(str(folder), lineSep="\n", pathGlobFilter="*.jsonl").select(
        files.source_file_name(),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias(
            "place"
        ),
        F.col("value").alias("line"),
    )
    # Spark ignores trailing content after the first object. To detect it, wrap the line in an array
    # followed by a sentinel holding its hash, which is at index 1 only after one complete value.
    line_hash = F.xxhash64("line").cast("string")
    wrapped_json = F.concat(
        F.lit('{"records": ['), "line", F.lit(', {"seal": "'), line_hash, F.lit('"}]}')
    )
    records_type = ArrayType(schemas.columns(schema, seal=schemas.TEXT))
    parsed = F.from_json(
        wrapped_json,
        schemas.columns(records=records_type, fault=schemas.TEXT),
        _STRICT_READ_OPTIONS,
    )
    is_valid = F.isnull("parsed.fault") & (
        F.get("parsed.records", 1)["seal"] == line_hash
    )
    record = F.when(is_valid, F.get("parsed.records", 0).dropFields("seal"))
    non_blank_lines = lines.filter(F.col("line").rlike(r"\S"))
    return non_blank_lines.withColumn("parsed", parsed).select(
        *lines.columns, record.alias("record")
    )


def write_records(rows: DataFrame, folder: str, mode: str = "error") -> None:
    """Write JSON Lines with the given save ``mode``, formatting timestamps as ISO 8601 in UTC."""
    rows.write.mode(mode).options(**_ISO_UTC_OPTIONS).json(str(folder))


def read_records(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_records``, failing on any malformed record."""
    return (
        spark.read.schema(schema)
        .options(mode="FAILFAST", **_ISO_UTC_OPTIONS)
        .json(str(folder))
    )
