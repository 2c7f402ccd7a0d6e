"""Size checks for choosing between broadcast and shuffle joins."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_COLLECTED_BYTES = 64 << 20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate from file sizes and selected columns; no job is run."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def has_small_partitions(df: DataFrame) -> bool:
    """Return whether the estimated shuffle partition size is at most half the advisory size."""
    spark = df.sparkSession
    sql_conf = spark._jsparkSession.sessionState().conf()
    advisory_size_entry = (
        spark._jvm.org.apache.spark.sql.internal.SQLConf.ADVISORY_PARTITION_SIZE_IN_BYTES()
    )
    return (
        2 * estimate_size_bytes(df)
        <= sql_conf.getConf(advisory_size_entry) * sql_conf.numShufflePartitions()
    )


def collect_if_small(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect ``df`` as an Arrow table if it is within ``max_rows`` and ``MAX_COLLECTED_BYTES``.

    Otherwise return None, in which case the caller must fall back to a join.
    """
    limited_df = df.limit(max_rows + 1)
    if not fits_broadcast(df):
        size_bytes = limited_df.agg(
            F.sum(F.octet_length(F.to_json(F.struct("*"))))
        ).first()[0]
        if (size_bytes or 0) > MAX_COLLECTED_BYTES:
            return None
    table = limited_df.toArrow()
    return (
        table
        if table.num_rows <= max_rows and table.nbytes <= MAX_COLLECTED_BYTES
        else None
    )
