"""Prune a large stored table to a batch's keys to avoid shuffling the whole table.

Spark cannot broadcast the batch for an anti or outer join, but a semi join on its key hashes can
prefilter the table. This yields only false positives, which the exact join then drops.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmood.scaling.sizes import (
    estimate_size_bytes,
    fits_broadcast,
    has_small_partitions,
)
from threadmood.scaling.skew import hash_join_keys

# Each broadcast row has about 60 bytes of overhead, so pack multiple hashes into a row.
_HASHES_PER_ROW = 64
# With that packing, the hashes of this many keys produce a broadcast of about 140 MB.
MAX_BROADCAST_KEYS = 20_000_000
# Pruning is only worthwhile if the stored table is this many times larger than the batch's keys.
_MIN_SIZE_RATIO = 8


def prefilter_by_keys(stored: DataFrame, batch: DataFrame, *key: str) -> DataFrame:
    """Prefilter ``stored`` to a superset of the rows whose ``key`` is in ``batch``.

    ``stored`` is returned unfiltered if it is small or the batch is large. ``batch`` is read up to
    three extra times, so it should be a scan rather than an expensive plan.
    """
    batch_keys = batch.select(*key)
    if fits_broadcast(stored) or estimate_size_bytes(
        stored
    ) <= _MIN_SIZE_RATIO * estimate_size_bytes(batch_keys):
        return stored
    key_hash = hash_join_keys(stored, batch_keys, key)
    count = batch_keys.count()
    if count > MAX_BROADCAST_KEYS:
        count = batch_keys.select(key_hash).distinct().count()
    if count > MAX_BROADCAST_KEYS:
        return stored
    hashes_df, hash_matches = _broadcast_hashes(batch_keys, key_hash, count)
    return stored.join(hashes_df, hash_matches, "left_semi")


def exclude_existing_keys(
    batch: DataFrame, stored_keys: DataFrame, key: str
) -> DataFrame:
    """Return the rows of ``batch`` whose ``key`` is not in ``stored_keys``.

    Spark coalesces small partitions by compressed size, which can leave one task sorting many wide
    rows, so a shuffled hash join is used in that case. Its hash table cannot spill, so if
    ``stored_keys`` is larger than the batch it is first filtered to the batch's keys. Large
    partitions still use a sort-merge join.
    """
    if has_small_partitions(batch) and not fits_broadcast(stored_keys):
        if estimate_size_bytes(stored_keys) > estimate_size_bytes(batch):
            stored_keys = stored_keys.join(
                batch.select(key).distinct(), key, "left_semi"
            )
        stored_keys = stored_keys.hint("shuffle_hash")
    return batch.join(stored_keys, key, "left_anti")


def exclude_superseded_rows(
    stored: DataFrame, batch: DataFrame, *key: str, version: str
) -> DataFrame:
    """Drop the rows of ``stored`` whose ``key`` is in ``batch`` with a greater ``version``.

    Rows that cannot match based on their key hash or version bypass the exact join. ``batch`` may
    be read several times, so it should be a scan.
    """
    key_conditions = [F.col(f"stored.{name}") == F.col(f"batch.{name}") for name in key]
    is_older = F.col(f"stored.{version}") < F.col(f"batch.{version}")

    def drop_superseded(df: DataFrame) -> DataFrame:
        return df.alias("stored").join(
            batch.alias("batch"), [*key_conditions, is_older], "left_anti"
        )

    if fits_broadcast(batch):
        return drop_superseded(stored)
    count, max_version = batch.agg(F.count("*"), F.max(version)).first()
    if count > MAX_BROADCAST_KEYS:
        return drop_superseded(stored)
    hashes_df, hash_matches = _broadcast_hashes(
        batch, hash_join_keys(stored, batch, key), count
    )
    unmatched_df, candidates_df = (
        stored.join(
            hashes_df, hash_matches & (F.col(version) < F.lit(max_version)), how
        )
        for how in ("left_anti", "left_semi")
    )
    return unmatched_df.union(drop_superseded(candidates_df))


def _broadcast_hashes(
    batch: DataFrame, key_hash: Column, count: int
) -> tuple[DataFrame, Column]:
    """Return a broadcast table of up to ``count`` bucketed key hashes and its join condition."""
    num_buckets = 1 << (count // _HASHES_PER_ROW).bit_length()
    bucket = F.pmod(key_hash, F.lit(num_buckets))
    high_bits = F.shiftright(key_hash, 32).cast("int")
    hashes_df = batch.groupBy(bucket.alias("wanted_bucket")).agg(
        F.collect_set(high_bits).alias("wanted_hashes")
    )
    hash_matches = (bucket == F.col("wanted_bucket")) & F.array_contains(
        "wanted_hashes", high_bits
    )
    return F.broadcast(hashes_df), hash_matches
