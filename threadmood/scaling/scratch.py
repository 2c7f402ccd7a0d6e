"""Scratch space on shared storage, so that intermediate data survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from threadmood.scaling.sizes import fits_broadcast
from threadmood.sources import files

_scoped_folders: ContextVar[list[str]] = ContextVar("made_in_scope")


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Make a new folder under ``spark.checkpoint.dir``.

    It lasts until the enclosing ``scratch_scope`` ends, or else the application.
    """
    folder = files.join(_shared_root(spark), f"threadmood-{purpose}-{uuid.uuid4().hex}")
    files.make_temporary_folder(spark, folder)
    _scoped_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Clean up the block's scratch folders on exit, so long-running jobs do not accumulate them."""
    created_folders = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            files.release_temporary_folder(spark, folder)


def create_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return an unused output path inside a new scratch folder."""
    return files.join(create_scratch_folder(spark, purpose), "rows")


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and return a scan of it.

    This truncates lineage like a checkpoint, but also enables column pruning and accurate size
    statistics downstream.
    """
    spark = df.sparkSession
    path = create_scratch_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_if_large(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` for reuse, unless it is too small to justify the write."""
    return df if fits_broadcast(df) else materialize(df, purpose)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="threadmood-"))
    return sc.getCheckpointDir()
