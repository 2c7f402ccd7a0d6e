import random

import pytest

from tests.support import (
    DAY,
    NOW,
    NOW_EPOCH,
    at,
    comment,
    community,
    make_listing_entry,
    post,
    values,
)
from threadmood.operators import topics
from threadmood.plans import text as plans


def keyword(word, topic="pets", event_time=None):
    return {"keyword": word, "topic": topic, "event_time": event_time}


@pytest.mark.parametrize(
    "count, automaton_bytes", [(0, 1), (40, 1), (501, 1200), (50_000, 1 << 20)]
)
def test_topic_mentions_match_naive_substring_search(
    frame, as_if_large, monkeypatch, count, automaton_bytes
):
    monkeypatch.setattr(topics, "AUTOMATON_BYTES", automaton_bytes)
    rng = random.Random(count)

    def random_text(min_len, max_len):
        return "".join(rng.choices("abcDÉé😀 .*", k=rng.randint(min_len, max_len)))

    words = ["b", "", *(random_text(2, 9) for _ in range(count))][:count]
    topic_keywords = {
        (f"t{i % 7}", word.lower()) for i, word in enumerate(words) if word
    }
    bodies = {f"c{i}": random_text(0, 40) for i in range(40)}
    matches = [
        (cid, t)
        for cid, body in bodies.items()
        for t, w in topic_keywords
        if w in body.lower()
    ]
    keywords_df = frame(
        "watch_keywords", (keyword(w, f"t{i % 7}") for i, w in enumerate(words))
    )
    comments_df = frame(
        "forum_comments", (comment(cid, body=body) for cid, body in bodies.items())
    )
    result_df = topics.find_topic_mentions(
        comments_df, keywords_df.drop("event_time"), "comment_id", "body"
    )
    expected = sorted({(*match, matches.count(match)) for match in matches})
    assert values(result_df, "comment_id", "topic", "keywords_matched") == expected


def test_keyword_posts_counts_distinct_keywords_per_title(spark, data_dir):
    input_dir = data_dir(
        watch_keywords=[keyword("CAT"), keyword("cat"), keyword("a.d"), keyword("dog")],
        forum_posts=[post("p1", title="cats, cats, dogs"), post("p2", title="and")],
        forum_comments=[
            comment("a", scores=(0.5, 0.25, 0.25)),
            comment("b", label=None),
        ],
    )
    assert values(plans.keyword_posts(spark, input_dir)) == [
        ("pets", "p1", "cats", 2, 1, 0.25, 0.5)
    ]


def test_topic_weeks_start_on_monday(spark, data_dir):
    monday_epoch = NOW_EPOCH - 2 * DAY
    input_dir = data_dir(
        watch_keywords=[keyword("te"), keyword("xt")],
        forum_posts=[post("p1"), post("p2", "dogs")],
        forum_comments=[
            comment("a", epoch=monday_epoch - 1),
            comment("b", epoch=monday_epoch),
            comment("c", "p2", scores=(0.0, 0.25, 0.75)),
        ],
    )
    assert values(plans.topic_sentiment_trend(spark, input_dir)) == [
        ("pets", "2024-01-22", 1, 1, 0.25, 0.5, 0.25),
        ("pets", "2024-01-29", 2, 2, 0.5, 0.375, 0.125),
    ]


def test_event_windows_include_start_and_exclude_end(spark, data_dir):
    positive_by_offset = {
        -7 * DAY - 1: 1.0,
        -7 * DAY: 0.0,
        -1: 0.5,
        0: 0.5,
        7 * DAY - 1: 1.0,
        7 * DAY: 0.0,
    }
    input_dir = data_dir(
        watch_keywords=[
            keyword("text", event_time=at(NOW_EPOCH + DAY)),
            keyword("other", event_time=NOW),
            keyword("absent", "quiet", NOW),
            keyword("text", "undated"),
        ],
        forum_comments=[
            comment(
                str(offset),
                scores=(1 - positive, 0.0, positive),
                epoch=NOW_EPOCH + offset,
            )
            for offset, positive in positive_by_offset.items()
        ],
    )
    assert values(plans.topic_event_impact(spark, input_dir)) == [
        ("pets", NOW, 2, 2, 0.25, 0.75, 0.75, 0.25),
        ("quiet", NOW, 0, 0, None, None, None, None),
    ]


def test_communities_with_equal_match_counts_share_rank(spark, data_dir):
    subreddit_by_post = {
        "A": "Cats",
        "a": "cats",
        "b": "Cats",
        "c": "Dogs",
        "d": "Dogs",
        "e": "Owls",
    }
    entries = [
        make_listing_entry(pid, subreddit=sub, selftext="A VET")
        for pid, sub in subreddit_by_post.items()
    ]
    input_dir = data_dir(
        watch_keywords=[keyword("vet")],
        communities=[community("cats"), community("Dogs")],
        listing_entries=[
            *entries,
            make_listing_entry("f", subreddit="Owls", title="ve", selftext="t"),
        ],
    )
    assert values(plans.discover_communities(spark, input_dir)) == [
        ("pets", "cats", 2, 2, 100.0, 1, True),
        ("pets", "dogs", 2, 2, 100.0, 1, False),
        ("pets", "owls", 2, 1, 50.0, 3, False),
    ]
