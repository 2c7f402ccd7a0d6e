"""Test that skew handling and shuffle avoidance take effect without changing results."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import comment, values
from threadmood.jobs.scoring import score_backlog
from threadmood.plans.catalog import all_queries
from threadmood.scaling import ordering, pruning, skew
from threadmood.scaling.sizes import collect_if_small

ROWS = 30_000


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and a tenth of the rest a null key."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 10 > 0, F.col("id") % 5000)
    return spark.range(ROWS).withColumn("key", key.cast("long"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, as_if_large, how):
    lookup_df = spark.range(0, 5000, 2).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    salted_df = skew.lookup_join(skewed, lookup_df, "key", how, spread_by="id")
    assert values(salted_df) == values(skewed.join(lookup_df, "key", how))


def test_salted_join_has_no_skewed_partition(spark, skewed, as_if_large, settings):
    with settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"}
    ):
        lookup_df = spark.range(5000).select(
            F.col("id").alias("key"), F.lit(1).alias("value")
        )
        joined_df = skew.lookup_join(skewed, lookup_df, "key", "left", spread_by="id")
        partition_sizes = values(
            joined_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    assert max(partition_sizes) < 3 * ROWS / 32


@pytest.mark.parametrize("count", [3, 1500])
def test_top_n_per_group_matches_row_number_window(skewed, count):
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("id")))
    expected_df = skewed.withColumn("place", row_number).filter(F.col("place") <= count)
    assert values(
        skew.top_n_per_group(skewed, ["key"], [F.desc("id")], count)
    ) == values(expected_df)


def test_split_by_group_size_keeps_groups_intact(skewed, monkeypatch):
    monkeypatch.setattr(skew, "SMALL_GROUP_ROWS", 100)
    small_groups_df, large_groups_df = skew.split_by_group_size(skewed, "key")
    assert values(small_groups_df) == values(skewed.filter("key > 0"))
    assert values(large_groups_df) == values(skewed.filter("key = 0 OR key IS NULL"))


def test_all_groups_are_treated_as_large_above_max_large_groups(skewed, monkeypatch):
    monkeypatch.setattr(skew, "SMALL_GROUP_ROWS", 100)
    monkeypatch.setattr(skew, "MAX_LARGE_GROUPS", 1)
    assert [df.count() for df in skew.split_by_group_size(skewed, "key")] == [0, ROWS]


def test_repartition_by_group_coalesces_only_small_tables(skewed, settings):
    with settings({"spark.sql.shuffle.partitions": "32"}):
        assert skew.repartition_by_group(skewed, "key").rdd.getNumPartitions() < 32
        with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            assert skew.repartition_by_group(skewed, "key").rdd.getNumPartitions() == 32


@pytest.mark.parametrize(
    ("keys", "count", "joins"),
    [
        (100, 1000, ["BroadcastHashJoin"]),
        (500, 1000, ["ShuffledHashJoin"]),
        (ROWS, 1000, ["ShuffledHashJoin", "SortMergeJoin"]),
        (500, ROWS, ["SortMergeJoin"]),
    ],
)
def test_exclude_existing_keys_selects_join_strategy_by_input_size(
    spark, settings, keys, count, joins
):
    size_limits = {
        "spark.sql.autoBroadcastJoinThreshold": "1000",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    }
    existing_df = spark.range(keys).selectExpr("nullif(id, 0) AS key")
    batch_df = spark.range(2 * count).selectExpr("nullif(id DIV 2, 0) AS key")
    with settings(size_limits):
        new_df = pruning.exclude_existing_keys(batch_df, existing_df, "key")
        assert [
            token
            for token in get_physical_plan(new_df).split()
            if token.endswith("Join")
        ] == joins
        assert Counter(values(new_df, "key")) == dict.fromkeys(
            [None, *range(keys, count)], 2
        )


def test_row_index_is_contiguous_across_range_partitions(spark, settings):
    names_df = spark.range(5000).select(F.col("id").cast("string").alias("name"))
    with settings({"spark.sql.adaptive.enabled": "false"}):
        indexed_df = ordering.with_row_index(names_df, "name")
    assert len(indexed_df.inputFiles()) > 1
    assert values(indexed_df, "row_index", "name") == list(
        enumerate(sorted(map(str, range(5000))))
    )


def test_share_rank_matches_window_rank(skewed, as_if_large):
    df = skewed.select(
        "id", (F.col("id") % 2).alias("group"), F.sin("key").alias("share")
    )
    df = df.dropna()
    rank = F.rank().over(Window.partitionBy("group").orderBy(F.desc("share")))
    ranked_df = ordering.with_share_rank(df, "group", "share", spread_by="id")
    assert values(ranked_df, "id", "rank") == values(df.select("id", rank))


@pytest.mark.parametrize("max_keys", [249, 250])
def test_prefilter_applies_only_within_broadcast_key_limit(
    spark, skewed, as_if_large, monkeypatch, max_keys
):
    monkeypatch.setattr(pruning, "MAX_BROADCAST_KEYS", max_keys)
    keys_df = spark.range(0, 5000, 20).toDF("key")
    expected_df = (
        skewed.join(keys_df, "key", "left_semi") if max_keys == 250 else skewed
    )
    assert values(pruning.prefilter_by_keys(skewed, keys_df, "key"), "id") == values(
        expected_df, "id"
    )


def test_mismatched_join_key_types_raise(spark, skewed, as_if_large):
    int_keys_df = spark.range(3).select(F.col("id").cast("int").alias("key"))
    with pytest.raises(TypeError):
        skew.lookup_join(skewed, int_keys_df, "key", "inner", spread_by="id")
    with pytest.raises(TypeError):
        pruning.prefilter_by_keys(skewed, int_keys_df, "key")


def test_only_small_tables_are_collected(spark):
    assert collect_if_small(spark.range(5), 5).num_rows == 5
    assert collect_if_small(spark.range(6), 5) is None


def test_scored_comments_are_read_without_shuffle(store_with, model, as_if_large):
    store = store_with(forum_comments=[comment("a", label=None)])
    score_backlog(store, model)
    assert "Exchange" not in get_physical_plan(store.comments.read())


@pytest.mark.parametrize("name", ["top_posts", "stacked_counts", "thread_counts"])
def test_window_group_limit_is_applied_before_shuffle(
    spark, sample_dir, as_if_large, name
):
    plan_lines = get_physical_plan(all_queries()[name](spark, sample_dir)).splitlines()
    assert any("WindowGroupLimit" in line and "Partial" in line for line in plan_lines)


def test_trend_report_scans_once_with_pushdown_and_column_pruning(
    spark, sample_dir, settings
):
    with settings({"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(all_queries()["trend_report"](spark, sample_dir))
    (scan,) = (line for line in plan.splitlines() if "forum_comments" in line)
    assert "GreaterThanOrEqual(created_datetime" in scan
    assert "body" not in scan


@pytest.mark.parametrize(
    "name",
    [
        "approx_active_authors",
        "caps_words",
        "community_status",
        "keyword_posts",
        "listing_order",
        "post_counts",
        "score_density",
        "score_kde",
        "topic_event_impact",
        "weekday_hour_profile",
    ],
)
def test_reports_avoid_python_udfs_cross_joins_and_broadcasts(
    spark, sample_dir, as_if_large, name
):
    plan = get_physical_plan(all_queries()[name](spark, sample_dir))
    assert not any(
        operator in plan
        for operator in ("Python", "Cartesian", "NestedLoop", "Broadcast")
    )


@pytest.mark.parametrize("max_keys", [3, 4])
def test_only_older_versions_of_same_key_are_superseded(
    spark, skewed, as_if_large, monkeypatch, max_keys
):
    monkeypatch.setattr(pruning, "MAX_BROADCAST_KEYS", max_keys)
    batch_df = spark.createDataFrame(
        [(0, 6), (0, 9), (1, 5002), (None, ROWS)], "key long, id long"
    )
    retained_df = pruning.exclude_superseded_rows(skewed, batch_df, "key", version="id")
    assert ("Broadcast" in get_physical_plan(retained_df)) == (max_keys == 4)
    assert values(retained_df, "id") == sorted(set(range(ROWS)) - {0, 1, 3, 6})


def test_prefilter_drops_unmatched_rows_with_five_million_keys(spark):
    keys_df = spark.range(5_000_000).toDF("key")
    existing_df = spark.range(4_999_000, 45_000_000).toDF("key")
    filtered_df = pruning.prefilter_by_keys(existing_df, keys_df, "key")
    assert tuple(filtered_df.agg(F.count("*"), F.max("key")).first()) == (
        1000,
        4_999_999,
    )


def test_unmatched_rows_bypass_join_with_five_million_updates(spark, as_if_large):
    batch_df = spark.range(5_000_000).selectExpr("id AS key", "1 AS version")
    existing_df = spark.range(4_999_996, 5_000_002).selectExpr(
        "id AS key", "id % 2 AS version"
    )
    retained_df = pruning.exclude_superseded_rows(
        existing_df, batch_df, "key", version="version"
    )
    assert "Broadcast" in get_physical_plan(retained_df)
    assert values(retained_df, "key") == [4_999_997, 4_999_999, 5_000_000, 5_000_001]


def test_duplicate_keys_do_not_count_toward_broadcast_limit(
    spark, skewed, as_if_large, monkeypatch
):
    monkeypatch.setattr(pruning, "MAX_BROADCAST_KEYS", 3)
    keys_df = spark.range(300).selectExpr("id % 3 + 1 AS key")
    expected_df = skewed.filter("key IN (1, 2, 3)")
    assert values(pruning.prefilter_by_keys(skewed, keys_df, "key"), "id") == values(
        expected_df, "id"
    )
