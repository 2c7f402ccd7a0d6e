"""Test reports against hand-computed results, covering ties, bin edges and thresholds."""

import pytest

from tests.support import (
    DAY,
    NOW_EPOCH,
    comment,
    make_listing_entry,
    node,
    post,
    values,
    weight,
)
from threadmood.operators import threads
from threadmood.plans import (
    collection,
    communities,
    distributions,
    posts,
    scoring,
    text,
    trends,
)

SENTIMENT_BY_SYMBOL = {
    "+": ("positive", (0.0, 0.25, 0.75)),
    "-": ("negative", (0.75, 0.25, 0.0)),
    "0": ("neutral", (0.25, 0.5, 0.25)),
    "?": (None, None),
}


def make_scored_comments(epoch=NOW_EPOCH, **symbols_by_post):
    return [
        comment(
            f"{post_id}.{epoch}.{i}", post_id, *SENTIMENT_BY_SYMBOL[symbol], epoch=epoch
        )
        for post_id, symbols in symbols_by_post.items()
        for i, symbol in enumerate(symbols)
    ]


@pytest.fixture
def discussed(data_dir):
    post_rows = [
        post("a"),
        post("b", fetch_type="top"),
        post("c"),
        post("d", fetch_type="new"),
    ]
    return data_dir(
        forum_posts=post_rows,
        forum_comments=make_scored_comments(a="+-", b="--?", c="+000", d="?"),
    )


def test_post_features_count_labelled_comments_only(spark, discussed):
    assert values(posts.post_features(spark, discussed).drop("subreddit_name")) == [
        ("a", 2, 0.375, 0.25, 0.375, 50.0, 50.0),
        ("b", 2, 0.75, 0.25, 0.0, 0.0, 100.0),
        ("c", 4, 0.1875, 0.4375, 0.375, 25.0, 0.0),
        ("d", 0, None, None, None, None, None),
    ]


def test_top_posts_and_chart_counts_break_ties_by_id(spark, discussed):
    top_df = posts.top_posts(spark, discussed)
    assert values(top_df, "post_rank", "post_id") == [(1, "c"), (2, "a"), (3, "b")]
    diverging = values(posts.diverging_counts(spark, discussed), "post_id", "count")
    assert diverging == [("a", -1), ("a", 1), ("b", -2), ("b", 0), ("c", 0), ("c", 1)]
    stacked = values(
        posts.stacked_counts(spark, discussed), "display_order", "post_id", "count"
    )
    assert stacked == [
        (1, "c", 0),
        (1, "c", 1),
        (2, "a", 1),
        (2, "a", 1),
        (3, "b", 0),
        (3, "b", 2),
    ]


def test_listing_negative_ratio_is_relative_to_community(spark, discussed):
    by_listing_df = communities.sentiment_by_listing(spark, discussed)
    assert values(
        by_listing_df, "fetch_type", "posts_count", "comments_count", "negative_ratio"
    ) == [
        ("hot", 2, 6, 0.25 / 0.375),
        ("new", 1, 0, None),
        ("top", 1, 2, 2.0),
    ]


def test_bins_include_lower_edge_and_last_bin_includes_upper_edge(spark, data_dir):
    scores = [0.0, 0.039, 0.04, 0.97, 1.0, None]
    input_dir = data_dir(
        forum_comments=[comment(str(s), scores=(None, None, s)) for s in scores]
    )
    histogram_df = distributions.score_histogram(spark, input_dir)
    expected = [(1, 0, 40), (2, 0.04, 20), (25, 0.96, 40)]
    assert values(histogram_df, "bin", "bin_start", "pct") == expected
    density = dict(
        values(distributions.score_density(spark, input_dir), "bin", "density")
    )
    assert density == dict.fromkeys(range(1, 51), 0) | dict.fromkeys(
        [1, 2, 3, 49, 50], 10
    )


def test_mood_shift_requires_seven_baseline_days_in_previous_thirty(spark, data_dir):
    symbols = dict.fromkeys(range(8), "0") | {8: "+", 9: "-", 33: "0", 35: "-"}
    rows = [
        row
        for day in symbols
        for row in make_scored_comments(NOW_EPOCH + day * DAY, p1=symbols[day])
    ]
    shifts_df = trends.mood_shift_days(spark, data_dir(forum_comments=rows))
    days = values(shifts_df, "day", "baseline_days", "shift")
    expected = [
        (6, None),
        (7, "steady"),
        (8, "down"),
        (9, "up"),
        (7, "steady"),
        (6, None),
    ]
    assert [day[1:] for day in days[6:]] == expected


def test_tied_communities_share_rank_and_empty_previous_month_yields_null(
    spark, data_dir
):
    rows = make_scored_comments(a="+", b="++", c="+--0")
    rows += make_scored_comments(
        NOW_EPOCH - 40 * DAY, a="-", c="0"
    ) + make_scored_comments(NOW_EPOCH - 70 * DAY, b="+")
    input_dir = data_dir(
        forum_posts=[post(name, name) for name in "abc"], forum_comments=rows
    )
    january_df = trends.community_mood_ranking(spark, input_dir).filter(
        "month = '2024-01-01'"
    )
    expected = [("a", 1, 1.0, 1, 2), ("b", 2, 1.0, 1, None), ("c", 4, -0.25, 3, 1)]
    assert values(january_df.drop("month")) == expected


def test_emotion_trend_breaks_ties_by_label_order(spark, data_dir):
    weights = [
        weight("yay", "joy", 1.0, "emotion"),
        weight("oh", "surprise", 1.0, "emotion"),
    ]
    bodies = ["yay", "oh", "oh oh", ""]
    input_dir = data_dir(
        model_weights=weights, forum_comments=[comment(b, body=b) for b in bodies]
    )
    actual = values(
        scoring.emotion_trend(spark, input_dir), "emotion", "comments_count", "pct"
    )
    assert actual == [("joy", 1, 25.0), ("neutral", 2, 50.0), ("surprise", 1, 25.0)]


def test_confusion_matrix_is_normalized_by_stored_label(spark, data_dir, model):
    labels = {
        "good": "positive",
        "bad": "positive",
        "good bad": "neutral",
        "text": None,
    }
    input_dir = data_dir(
        forum_comments=[comment(b, label=labels[b], body=b) for b in labels]
    )
    confusion_df = scoring.compare_sentiment_models(spark, input_dir, model)
    assert values(confusion_df.drop("avg_positive_gap")) == [
        ("neutral", "negative", 1, 100.0),
        ("positive", "negative", 1, 50.0),
        ("positive", "positive", 1, 50.0),
    ]


def make_raw_comment(comment_id, post_id, body="", epoch=NOW_EPOCH, score=1):
    row = {"comment_id": comment_id, "post_id": post_id, "body": body}
    return row | {"score": score, "created_utc": epoch}


def test_weekday_hour_profile_numbers_sunday_as_1_and_uses_utc(spark, data_dir):
    sunday_night = NOW_EPOCH - 2 * DAY - 1
    input_dir = data_dir(
        raw_posts=[{"post_id": " p ", "subreddit": " Cats"}],
        raw_comments=[
            make_raw_comment("a", "p", "see http://a.example now", sunday_night),
            make_raw_comment("b", "p", "no", sunday_night - 3599, score=4),
            make_raw_comment("c", "p", "on monday", sunday_night + 1),
        ],
    )
    expected = [("cats", 1, 23, 2, 1, 2.0, 2.5), ("cats", 2, 0, 1, 0, 2.0, 1.0)]
    assert values(text.weekday_hour_profile(spark, input_dir)) == expected


def test_thread_counts_assign_one_outcome_per_root(frame):
    overrides = [
        {"author": None, "body": None},
        {"author": "AutoModerator"},
        {"score": None},
        {},
        {},
    ]
    roots = [node(f"r{i}", position=i, **fields) for i, fields in enumerate(overrides)]
    nodes_df = frame(
        "thread_nodes",
        [*roots, roots[3], node("x", parent="r0"), node("m", kind="more")],
    )
    assert values(threads.thread_counts(nodes_df, cap=4)) == [
        ("p1", 6, 1, 5, 1, 1, 1, 1, 1)
    ]


def test_listing_heads_skip_stored_posts_and_stop_at_rank_10(spark, data_dir):
    hot = [
        make_listing_entry(post_id, rank=rank)
        for rank, post_id in enumerate(["P1", "b", "b", "a", "c"], 1)
    ]
    input_dir = data_dir(
        listing_entries=[
            *hot,
            make_listing_entry("d", "new", 10),
            make_listing_entry("e", "new", 11),
        ]
    )
    actual = values(
        collection.listing_heads(spark, input_dir),
        "fetch_type",
        "listing_rank",
        "post_id",
    )
    assert actual == [("hot", 2, "b"), ("hot", 4, "a"), ("new", 10, "d")]
