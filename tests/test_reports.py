"""Test reports against hand-computed results and with non-default query parameters."""

from datetime import datetime, timedelta

import pytest

from tests.support import (
    DAY,
    NOW,
    NOW_EPOCH,
    assert_same_table,
    comment,
    community,
    post,
    values,
)
from threadmood.operators import communities, trends
from threadmood.plans import communities as community_plans
from threadmood.plans import distributions as distribution_plans
from threadmood.plans import trends as trend_plans


def test_time_filter_has_exact_cutoff_and_no_upper_bound(spark, data_dir):
    now = NOW + timedelta(minutes=30)
    cutoff = NOW_EPOCH + 1800 - 4 * DAY
    comments = [
        comment("early", scores=(1.0, 0.0, 0.0), epoch=cutoff - 1),
        comment("on_time", scores=(0.0, 0.0, 1.0), epoch=cutoff),
        comment("future", epoch=NOW_EPOCH + DAY),
    ]
    hourly_df = trend_plans.hourly_sentiment(
        spark, data_dir(forum_comments=comments), now
    )
    expected = [("2024-01-27 00:00:00", 1.0), ("2024-02-01 00:00:00", 0.25)]
    assert values(hourly_df, "hour", "avg_positive") == expected


def test_naive_datetime_is_treated_as_utc():
    assert trends.get_cutoff_time(datetime(2024, 2, 1), days=1) == NOW


def test_moving_averages_skip_gaps(frame):
    comments = [
        comment(
            f"c{day}", scores=(0.0, 0.0, score), epoch=NOW_EPOCH - 10 * DAY + day * DAY
        )
        for day, score in ((1, 0.25), (2, 0.75), (9, 0.5))
    ]
    input_dfs = frame("forum_posts", [post("p1")]), frame("forum_comments", comments)
    daily_df = trends.compute_sentiment_trends(
        *input_dfs, NOW, look_back_days={"day": 30}
    )
    smoothed = values(
        trends.with_moving_averages(daily_df, {"day": 2}), "bucket", "avg_positive_ma"
    )
    assert [average for _, average in smoothed] == [0.25, 0.5, 0.625]


@pytest.mark.parametrize(
    ("plan", "key_length"),
    [(trend_plans.trend_report, 2), (trend_plans.weekly_sentiment, 1)],
)
def test_each_series_is_sorted_by_bucket_ascending(spark, sample_dir, plan, key_length):
    last_bucket_by_series = {}
    for row in plan(spark, sample_dir).collect():
        series_key = row[:key_length]
        bucket = row[key_length]
        assert bucket > last_bucket_by_series.get(series_key, "")
        last_bucket_by_series[series_key] = bucket


@pytest.mark.parametrize(
    "plan", [trend_plans.trend_report, distribution_plans.score_histogram]
)
def test_community_report_matches_filtered_full_report(
    spark, awkward_dir, as_if_large, plan
):
    expected = plan(spark, awkward_dir).filter("subreddit_name = 'cats'").toArrow()
    assert expected.num_rows > 0
    assert_same_table(plan(spark, awkward_dir, community="cats").toArrow(), expected)


def test_seen_post_ids_filters_by_community(spark, data_dir):
    input_dir = data_dir(forum_posts=[post("p1"), post("p2", "Cats")])
    assert values(community_plans.seen_post_ids(spark, input_dir, ["Cats"])) == [
        ("Cats", "p2")
    ]


def test_top_priority_tier_starts_at_half_of_max_post_count(frame):
    post_counts = {"a": 0, "b": 9, "c": 10, "d": 49, "e": 50, "f": 100}
    posts = [
        post(f"{name}{i}", name)
        for name, count in post_counts.items()
        for i in range(count)
    ]
    communities_df = frame("communities", [community(name, 7) for name in post_counts])
    tiers_df = communities.assign_priority_tiers(
        communities_df, frame("forum_posts", posts)
    )
    assert values(tiers_df, "name", "priority") == list(
        zip(post_counts, (7, 0, 1, 1, 2, 2))
    )


def test_lookup_queries_filter_by_community(spark, data_dir):
    posts = [post("p1"), post("p2", "dogs"), post("p3", "dogs", "top")]
    input_dir = data_dir(
        communities=[community("cats", 2), community("dogs", 1)], forum_posts=posts
    )

    def run_for_dogs(query):
        return values(query(spark, input_dir, community="dogs"))

    assert run_for_dogs(community_plans.community_status) == [
        ("dogs", 1, "limited", False, 2)
    ]
    assert run_for_dogs(community_plans.post_counts) == [("dogs", 2, 3)]
    assert run_for_dogs(community_plans.fetch_type_counts) == [
        ("dogs", "hot", 1),
        ("dogs", "top", 1),
    ]
