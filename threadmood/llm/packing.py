"""Bin-pack document pieces into as few fixed-length training sequences as possible."""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadmood.llm.pack_plan import PackingPlan, plan_packs
from threadmood.llm.steps import materialize

# Above this capacity, lengths are grouped into multi-token buckets for planning.
MAX_SIZES = 2048
_TIE_BREAK_COLUMNS = ("doc_id", "piece", "row_id")
_SLOT_COLUMNS = ("size", "first_rank", "end_rank", "per_sequence", "first_sequence")


def pack_pieces(pieces_df: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each ``tokenize_pieces`` row a ``sequence_id`` and a contiguous ``offset`` within it.

    Spark builds a length histogram, ``plan_packs`` fits packing patterns to it, and each piece is
    assigned a slot by its rank among pieces of the same size. Ties are broken by a hash, then by
    ``doc_id`` and ``piece``, so the result is deterministic for a given shuffle partition count.

    Other columns pass through, but existing ``sequence_id`` and ``offset`` columns are overwritten.
    Duplicate rows are packed separately. Raises ``ValueError`` if a ``length`` is null or outside
    1 to ``capacity``.
    """
    spark = pieces_df.sparkSession
    row_columns = F.struct("*").alias("row"), F.monotonically_increasing_id().alias(
        "row_id"
    )
    rows_df = materialize(
        pieces_df.drop("sequence_id", "offset").select(*row_columns), "pieces"
    )
    bucket_width = -(-capacity // MAX_SIZES)
    size_bucket = F.least(
        F.ceil(F.col("length") / bucket_width), F.lit(capacity // bucket_width)
    )
    num_salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Compute assignments on a narrow projection so the tokens are shuffled only once, at the end.
    sizes_df = rows_df.select("row_id", "row.doc_id", "row.piece", "row.length").select(
        "*",
        F.when(F.col("length").between(1, capacity), size_bucket).alias("size"),
        F.pmod(F.xxhash64("doc_id", "piece"), F.lit(num_salts)).alias("salt"),
    )
    histogram = np.zeros(capacity // bucket_width + 1, np.int64)
    for size, count in sizes_df.groupBy("size").count().collect():
        if size is None:
            raise ValueError(f"{count} pieces do not have 1 to {capacity} tokens")
        histogram[size] = count

    rank = F.col("rank")
    slots_df = F.broadcast(_build_slot_table(spark, plan_packs(histogram)))
    assigned_df = _with_rank(sizes_df).join(slots_df, "size")
    assigned_df = assigned_df.filter(
        (rank >= F.col("first_rank")) & (rank < F.col("end_rank"))
    ).withColumn(
        "sequence_id", F.expr("first_sequence + (rank - first_rank) div per_sequence")
    )
    end_offset = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy(*_TIE_BREAK_COLUMNS)
    )
    offsets_df = assigned_df.select(
        "row_id", "sequence_id", (end_offset - F.col("length")).alias("offset")
    )
    return rows_df.join(offsets_df, "row_id").select("row.*", "sequence_id", "offset")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with concatenated ``ids``, ``doc_ids`` and ``lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences_df = packed_df.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences_df.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def _with_rank(sizes_df: DataFrame) -> DataFrame:
    """Add a zero-based rank per size by ranking each salted partition and adding its offset."""
    size_window = Window.partitionBy("size").orderBy("salt")
    salt_counts_df = sizes_df.groupBy("size", "salt").count()
    salt_offsets_df = salt_counts_df.withColumn(
        "start", F.sum("count").over(size_window) - F.col("count")
    )
    salt_window = Window.partitionBy("size", "salt").orderBy(*_TIE_BREAK_COLUMNS)
    rank = F.col("start") + F.row_number().over(salt_window) - 1
    return sizes_df.join(salt_offsets_df, ["size", "salt"]).select(
        *sizes_df.columns, rank.alias("rank")
    )


def _build_slot_table(spark: SparkSession, plan: PackingPlan) -> DataFrame:
    """Build a lookup table from each size's rank ranges to sequences, with a few rows per size."""
    slots = []
    next_rank = Counter()
    first_sequence = 0
    for pattern, num_sequences in plan:
        for size, per_sequence in pattern.items():
            end_rank = next_rank[size] + num_sequences * per_sequence
            slots.append(
                (size, next_rank[size], end_rank, per_sequence, first_sequence)
            )
            next_rank[size] = end_rank
        first_sequence += num_sequences
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return spark.createDataFrame(pa.table(dict(zip(_SLOT_COLUMNS, columns))))
