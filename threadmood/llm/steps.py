"""Materialize intermediate results so that long jobs survive executor loss and free disk space."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmood.scaling.scratch import create_scratch_path, scratch_scope
from threadmood.scaling.sizes import estimate_size_bytes

MAX_BROADCAST_BYTES = 64 << 20
_BYTES_PER_ROW = 16
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Rows can be several megabytes, and by default Parquet buffers 100 rows before checking their size.
_PARQUET_WRITE_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to shared scratch storage, delete its shuffle files and return a scan of it."""
    return materialize_with_cleanup(df.sparkSession, lambda: df, purpose)


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """Materialize the result of ``build``, then delete any scratch tables it created."""
    path = create_scratch_path(spark, purpose)
    with scratch_scope(spark):
        df = build()
        with _shuffle_cleanup_enabled(spark):
            df.write.options(**_PARQUET_WRITE_OPTIONS).parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def is_broadcastable(materialized_df: DataFrame) -> bool:
    """Return whether a materialized table's uncompressed size is within the broadcast limit."""
    if estimate_size_bytes(materialized_df) > MAX_BROADCAST_BYTES:
        return False
    row_bytes = F.octet_length(F.to_json(F.struct("*"))) + _BYTES_PER_ROW
    return (
        materialized_df.agg(F.sum(row_bytes)).first()[0] or 0
    ) <= MAX_BROADCAST_BYTES


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Return the DataFrame, with a broadcast hint if it passes ``is_broadcastable``."""
    return (
        F.broadcast(materialized_df)
        if is_broadcastable(materialized_df)
        else materialized_df
    )


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable eager shuffle file cleanup, which otherwise waits for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
