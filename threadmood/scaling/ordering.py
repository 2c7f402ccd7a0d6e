"""Distributed row numbering and ranking for data too large to sort in a single task."""

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadmood.scaling.scratch import materialize
from threadmood.scaling.skew import lookup_join

# monotonically_increasing_id stores the row number within a partition in its lower 33 bits.
_ROWS_PER_PARTITION = 1 << 33
_BUCKETS_PER_UNIT = 1000


def with_row_index(df: DataFrame, key: str) -> DataFrame:
    """Add a zero-based ``row_index`` in ascending order of the unique ``key``.

    Range partitions are sorted and numbered in parallel, then offset by the cumulative row count
    of the preceding partitions.
    """
    sorted_df = df.repartitionByRange(key).sortWithinPartitions(key)
    # Range boundaries are sampled, so both passes below must read the same materialized result.
    indexed_df = materialize(
        sorted_df.select(
            "*",
            F.spark_partition_id().alias("range_no"),
            (F.monotonically_increasing_id() % _ROWS_PER_PARTITION).alias("row_index"),
        ),
        "sorted",
    )
    partition_sizes = dict(
        indexed_df.groupBy("range_no").count().collect()
    )  # one row per partition
    ordered_sizes = (
        partition_sizes.get(partition_id, 0)
        for partition_id in range(max(partition_sizes, default=0))
    )
    offsets = F.lit(list(accumulate(ordered_sizes, initial=0)))
    row_index = F.get(offsets, "range_no") + F.col("row_index")
    return indexed_df.withColumn("row_index", row_index).drop("range_no")


def with_share_rank(
    df: DataFrame, group_col: str, share_col: str, *, spread_by: str
) -> DataFrame:
    """Add ``rank`` within each group by descending ``share_col``, whose values must be in [-1, 1].

    The rank is 1 plus the number of rows in the group with a greater value. Distinct values are
    ranked within narrow buckets (at most about 2,000 per group), then offset by the row count of
    the higher buckets. ``df`` is read more than once.
    """

    def count_preceding_rows(partition_cols: list[str], order_col: str):
        window = Window.partitionBy(*partition_cols).orderBy(F.desc(order_col))
        return F.sum("ties").over(window) - F.col("ties")

    share_counts = (
        df.groupBy(group_col, share_col)
        .agg(F.count("*").alias("ties"))
        .withColumn("band", F.floor(F.col(share_col) * _BUCKETS_PER_UNIT))
    )
    bucket_offsets = (
        share_counts.groupBy(group_col, "band")
        .agg(F.sum("ties").alias("ties"))
        .select(
            group_col,
            "band",
            count_preceding_rows([group_col], "band").alias("in_higher_bands"),
        )
    )
    rank = (
        1
        + F.col("in_higher_bands")
        + count_preceding_rows([group_col, "band"], share_col)
    )
    ranks_df = share_counts.join(bucket_offsets, [group_col, "band"]).select(
        group_col, share_col, rank.alias("rank")
    )
    return lookup_join(
        df, ranks_df, [group_col, share_col], "inner", spread_by=spread_by
    )
