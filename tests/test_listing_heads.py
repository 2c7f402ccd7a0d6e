"""Tests that ``get_top_unseen_posts`` gives the same results with and without skew handling."""

import pytest

from tests.support import make_listing_entry, post, values
from threadmood.operators import listings
from threadmood.plans import collection
from threadmood.scaling import skew


@pytest.fixture(params=[skew.SMALL_GROUP_ROWS, 3, 0], ids=["small", "mixed", "large"])
def heads(request, frame, as_if_large, monkeypatch):
    monkeypatch.setattr(skew, "SMALL_GROUP_ROWS", request.param)
    posts_df = frame(
        "forum_posts", [post("stored", "dogs"), post("stored", "dogs"), post(None)]
    )
    return lambda entries, **options: listings.get_top_unseen_posts(
        frame("listing_entries", entries), posts_df, **options
    )


@pytest.fixture
def plan(spark, data_dir, as_if_large):
    def explain(entries):
        result_df = collection.listing_heads(spark, data_dir(listing_entries=entries))
        return result_df._jdf.queryExecution().executedPlan().toString()

    return explain


def test_deduplication_and_ranking_share_one_shuffle(plan):
    physical_plan = plan([make_listing_entry("a"), make_listing_entry("b", rank=2)])
    assert physical_plan.count("Exchange") == 3  # Two of these shuffle the join inputs
    assert "Broadcast" not in physical_plan


def test_skewed_snapshot_is_reduced_map_side_before_shuffles(plan):
    physical_plan = plan(
        [make_listing_entry("a")] * (skew.SMALL_GROUP_ROWS + 1)
        + [make_listing_entry("b", subreddit="Dogs")]
    )
    lines = physical_plan.splitlines()
    shuffle_inputs = [
        next_line for line, next_line in zip(lines, lines[1:]) if "Exchange" in line
    ]
    assert any("partial_min" in operator for operator in shuffle_inputs)
    assert any("WindowGroupLimit" in operator for operator in shuffle_inputs)


def test_duplicates_do_not_count_toward_quota_and_ties_break_by_id_then_content(heads):
    entries = [
        make_listing_entry("STORED"),
        make_listing_entry("A", rank=2, title="Second"),
        make_listing_entry("a", rank=2, subreddit="CATS", title="First"),
        make_listing_entry("a", rank=3, title="Again"),
        make_listing_entry("c", rank=4),
        make_listing_entry("b", "HOT", 4),
    ]
    result_df = heads([*entries, *entries, make_listing_entry("a", run_no=2, rank=-1)])
    assert values(result_df, "run_no", "listing_rank", "post_id", "title") == [
        (1, 2, "a", "first"),
        (1, 4, "b", "a title"),
        (2, -1, "a", "a title"),
    ]


def test_null_ids_count_as_one_unseen_post_and_null_ranks_are_excluded(heads):
    null_id_entries = [
        make_listing_entry(None, rank=rank, title=None, author=None) for rank in (1, 2)
    ]
    result_df = heads(
        [
            *null_id_entries,
            make_listing_entry("a", rank=None),
            make_listing_entry("b", rank=3),
            make_listing_entry("c", rank=4),
        ]
    )
    assert values(result_df, "listing_rank", "post_id", "title", "author") == [
        (1, None, None, "none"),
        (3, "b", "a title", "ann"),
    ]


@pytest.mark.parametrize("key", ["run_no", "subreddit", "listing"])
def test_entries_with_null_key_form_separate_snapshot(heads, key):
    null_key_entries = [
        make_listing_entry(post_id, rank=rank, **{key: None})
        for rank, post_id in enumerate("aabc", 1)
    ]
    result_df = heads([*null_key_entries, make_listing_entry("a", rank=5)])
    assert values(result_df, "listing_rank", "post_id") == [
        (1, "a"),
        (3, "b"),
        (5, "a"),
    ]


def test_listing_depth_and_quota_apply_to_each_snapshot(heads):
    ranked_ids = list(enumerate("abcd", 1))
    entries = [
        make_listing_entry(post_id, listing, rank)
        for listing in ("hot", "new")
        for rank, post_id in ranked_ids
    ]
    assert values(heads(entries, quota=1), "fetch_type", "post_id") == [
        ("hot", "a"),
        ("new", "a"),
    ]
    assert values(heads(entries, listing="NEW", depth=3, quota=2000), "post_id") == [
        "a",
        "b",
        "c",
    ]


def test_returns_empty_when_no_posts_are_unseen(heads):
    assert values(heads([])) == values(heads([make_listing_entry("stored")])) == []
