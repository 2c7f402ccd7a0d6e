"""Skew-resistant joins, top-N and deduplication for data dominated by a few hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadmood.scaling.sizes import fits_broadcast

# A key with this fraction of the rows is hot, so there are at most 1 / HOT_KEY_FRACTION hot keys.
# Milder skew is left to Spark's adaptive skew join.
HOT_KEY_FRACTION = 0.005
MAX_SALTS = 1024

# Groups with up to this many rows are cheap to process in a single task.
SMALL_GROUP_ROWS = 10_000
# Maximum number of large-group keys to list in an ``isin`` filter.
MAX_LARGE_GROUPS = 1000


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str,
    *,
    spread_by: str,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` table with few rows per key, salting hot keys to avoid skew.

    If either side is within Spark's broadcast threshold, this is a plain join. Otherwise one pass
    over the join key finds the hot keys; their rows are salted by the ``spread_by`` column, and
    only their lookup rows are replicated. ``how`` is inner, left, left_semi or left_anti.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup) or fits_broadcast(rows):
        return rows.join(lookup, keys, how)
    return _salted_join(rows, lookup, keys, how, spread_by)


def shuffled_lookup_join(
    rows: DataFrame, lookup: DataFrame, on: str, how: str, *, spread_by: str
) -> DataFrame:
    """Perform a ``lookup_join`` without broadcasting either side.

    Spark estimates from file size, but a narrow table takes ten times that when broadcast.
    """
    return _salted_join(rows, lookup.hint("merge"), [on], how, spread_by)


def _salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str, spread_by: str
) -> DataFrame:
    key_hash = hash_join_keys(rows, lookup, keys)
    hot_keys = (
        rows.select(key_hash.alias("key"))
        .freqItems(["key"], HOT_KEY_FRACTION)
        .first()[0]
    )
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = F.when(
        key_hash.isin(hot_keys), min(4 * num_partitions, MAX_SALTS)
    ).otherwise(1)
    salted_df = rows.withColumn("_salt", F.pmod(F.hash(spread_by), num_salts))
    replicated_df = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def hash_join_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Return a join key hash that is consistent across both sides.

    Raises TypeError if the key types differ, since equal values could then hash differently.
    """
    left_types = left.select(*keys).dtypes
    right_types = right.select(*keys).dtypes
    if left_types != right_types:
        raise TypeError(f"Keys differ in type: {left_types} and {right_types}")
    return F.xxhash64(*keys)


def split_by_group_size(rows: DataFrame, *group: str) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into groups small enough for one task and the rest, keeping groups intact.

    Group sizes are counted in one pass over the ``group`` columns. If there are more than
    ``MAX_LARGE_GROUPS`` large groups, all groups are treated as large. Spark prunes an empty side
    from the plan.
    """
    key_hash = F.xxhash64(*group)
    group_sizes = rows.groupBy(key_hash.alias("key")).count()
    large_groups = group_sizes.filter(F.col("count") > SMALL_GROUP_ROWS).take(
        MAX_LARGE_GROUPS + 1
    )
    exceeds_limit = len(large_groups) > MAX_LARGE_GROUPS
    is_large = (
        F.lit(True)
        if exceeds_limit
        else key_hash.isin([row.key for row in large_groups])
    )
    return rows.filter(~is_large), rows.filter(is_large)


def repartition_by_group(rows: DataFrame, *group: str) -> DataFrame:
    """Repartition by ``group`` so that later per-group operations need no further shuffle.

    Spark coalesces partitions by compressed size, which overloads tasks when a group's rows
    compress well. Only small tables may be coalesced; others keep all shuffle partitions.
    """
    if fits_broadcast(rows):
        return rows.repartition(*group)
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(num_partitions, *group)


def top_n_per_group(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the top ``count`` of each group's distinct rows, numbered from 1 in ``place``.

    For a small count, Spark limits each group within every input partition before the shuffle
    (``WindowGroupLimit``), so no task receives an entire hot group. For a larger count, the same
    partial limit is applied here over salted subgroups.
    """

    def limit_per_group(df: DataFrame, *keys: Column | str) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return df.withColumn("place", row_number).filter(F.col("place") <= count)

    conf = rows.sparkSession.conf
    if count > int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        rows = limit_per_group(
            rows, *group, F.pmod(F.hash(*rows.columns), F.lit(MAX_SALTS))
        ).drop("place")
    return limit_per_group(rows, *group)


def deduplicate_by_key(
    rows: DataFrame, *key: str, prefer: Sequence[str] = ()
) -> DataFrame:
    """Keep the minimum row per key, ordered by the ``prefer`` columns and then by all others.

    Partial aggregation removes duplicates before the shuffle, and the result is deterministic
    regardless of input order.
    """
    order_cols = [
        *prefer,
        *(name for name in rows.columns if name not in (*key, *prefer)),
    ]
    deduplicated_df = rows.groupBy(*key).agg(F.min(F.struct(*order_cols)).alias("row"))
    return deduplicated_df.select(
        *(name if name in key else f"row.{name}" for name in rows.columns)
    )
