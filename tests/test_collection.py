import random
from collections import Counter, defaultdict

import pytest

from tests.support import (
    Stopped,
    comment,
    community,
    make_listing_entry,
    node,
    post,
    values,
)
from threadmood.jobs import collection, inserts
from threadmood.jobs.collection import CollectionPolicy
from threadmood.operators import listings, threads
from threadmood.operators.communities import filter_top_priority

NO_RETRY_POLICY = CollectionPolicy(retries=0)


@pytest.fixture
def sample(frame):
    def run(entries, posts=(), communities=(community("cats"),), **options):
        tables = filter_top_priority(frame("communities", communities)), frame(
            "forum_posts", posts
        )
        sample_df = listings.select_balanced_sample(
            frame("listing_entries", entries), *tables, **options
        )
        return values(sample_df, "post_id", "fetch_type", "subreddit_name")

    return run


def test_post_in_two_listings_counts_once_toward_quota(sample):
    entries = [
        make_listing_entry("A", "rising"),
        *(
            make_listing_entry(post_id, "hot", rank)
            for rank, post_id in enumerate("abc", 1)
        ),
    ]
    assert sample(entries * 2) == [("a", "rising", "cats"), ("b", "hot", "cats")]


def test_sample_prefers_least_represented_listing_and_skips_stored_posts(sample):
    stored_posts = [post("s1", fetch_type="rising"), post("s2", fetch_type="hot")]
    entries = [
        make_listing_entry("a", "rising"),
        make_listing_entry("s1", "top"),
        make_listing_entry("b", "top", 2),
        make_listing_entry("c", "new"),
    ]
    assert sample(entries, stored_posts, quota=1) == [("b", "top", "cats")]
    assert sample(entries, stored_posts, depth=1) == [("a", "rising", "cats")]


def test_latest_snapshot_supersedes_older_even_beyond_depth_limit(sample):
    entries = [
        make_listing_entry("old"),
        make_listing_entry("deep", rank=11, run_no=2),
        make_listing_entry("kept", "top"),
    ]
    assert sample(entries) == [("kept", "top", "cats")]


def test_shared_post_is_assigned_to_first_top_priority_community_by_name(sample):
    communities = [community("ants", 1), community("bees", 2), community("cats", 2)]
    entries = [
        make_listing_entry("a", subreddit=name) for name in ("Ants", "Bees", "Cats")
    ]
    assert sample(entries, communities=communities) == [("a", "hot", "bees")]


def test_policy_can_prioritize_small_communities_and_use_new_listing(store_with, frame):
    store = store_with(communities=[community("ants", 0), community("cats", 2)])
    entries_df = frame(
        "listing_entries",
        [
            make_listing_entry("a", "new", subreddit="ants"),
            make_listing_entry("c", "new"),
        ],
    )
    policy = CollectionPolicy(fetch_types=("new",), smallest_first=True)
    assert values(collection.admit_posts(store, entries_df, policy), "post_id") == ["a"]


def test_recommend_crawl_depth(frame):
    entries = [
        make_listing_entry("p1"),
        make_listing_entry("a", rank=2),
        make_listing_entry("a", "top", 9),
        make_listing_entry("b", rank=13),
    ]
    communities_df = frame("communities", [community("cats"), community("dogs")])
    tables = (
        frame("listing_entries", entries),
        communities_df,
        frame("forum_posts", [post("p1")]),
    )
    assert values(listings.recommend_crawl_depth(*tables)) == [
        ("cats", 1, 13, 15),
        ("dogs", 0, None, 15),
    ]
    assert values(listings.recommend_crawl_depth(*tables, depth=15))[0] == (
        "cats",
        2,
        13,
        14,
    )


def test_comment_limit_counts_rejected_comments_but_not_stubs_replies_or_duplicates(
    frame,
):
    roots = [node(f"c{i:03}", position=i + 5) for i in range(101)]
    roots[0]["author"] = "AutoModerator"
    nodes = [
        node("stub", kind="more"),
        node("reply", parent="c001"),
        *roots,
        *roots[:9],
    ]
    eligible_df = threads.select_eligible_comments(frame("thread_nodes", nodes))
    assert values(eligible_df, "comment_id") == [f"c{i:03}" for i in range(1, 100)]


def test_backfill_inserts_unscored_comments_once_and_skips_posts_with_comments(
    store_with, frame
):
    store = store_with(
        forum_posts=[post("p1"), post("p2")], forum_comments=[comment("old", "p2")]
    )
    nodes = [
        node("a"),
        node("b", body=None),
        node("old"),
        node("c", "p2"),
        node("d", "unknown"),
    ]
    for expected in (["a"], []):
        inserted_df = collection.backfill_comments(store, frame("thread_nodes", nodes))
        assert values(inserted_df, "comment_id") == expected
    stored_rows = values(store.comments.read(), "comment_id", "pred_label")
    assert stored_rows == [("a", None), ("old", "neutral")]


def test_inserts_preserve_existing_rows_and_log_rejections(store_with, frame):
    store = store_with()
    entries = [
        make_listing_entry("p1", title="changed"),
        make_listing_entry("p2"),
        make_listing_entry("p3", subreddit="unknown"),
    ]
    candidates_df = listings.get_first_seen_posts(frame("listing_entries", entries))
    inserts.offer_posts(store, candidates_df)
    rejected_posts = values(inserts.refused_posts(store).read(), "post_id", "status")
    assert rejected_posts == [("p1", "duplicate"), ("p3", "unknown_parent")]
    assert "inserted" not in values(inserts.offer_posts(store, candidates_df), "status")
    assert values(store.posts.read(), "post_id", "title") == [
        ("p1", "a title"),
        ("p2", "a title"),
    ]

    nodes = [node("a"), node("a", body="another version"), node("b", score=None)]
    for _ in range(2):
        inserts.offer_comments(
            store, threads.deduplicate_comments(frame("thread_nodes", nodes)), "once"
        )
    assert values(store.comments.read(), "comment_id", "pred_label") == [("a", None)]
    rejected_comments = values(
        inserts.refused_comments(store).read(), "comment_id", "status"
    )
    assert rejected_comments == [("b", "null_field")]


def test_backfill_filters_threads_to_pending_posts_before_ranking(
    store_with, frame, monkeypatch
):
    monkeypatch.setattr(
        collection, "add_comments", lambda store, candidates_df, label: candidates_df
    )
    candidates_df = collection.backfill_comments(
        store_with(), frame("thread_nodes", [node("a")])
    )
    optimized_plan = candidates_df._jdf.queryExecution().optimizedPlan().toString()
    assert (
        optimized_plan.index("Window")
        < optimized_plan.index("Aggregate")
        < optimized_plan.index("LeftSemi")
    )


def reference_admissions(entries, community_names, posts, depth, quota):
    """Yield the expected (post ID, community, listing, run) rows by iterating over snapshots."""
    stored_posts = [
        (row["post_id"], row["subreddit_name"], row["fetch_type"]) for row in posts
    ]
    snapshots = defaultdict(list)
    for entry in sorted(
        entries, key=lambda entry: (entry["listing_rank"], entry["id"].lower())
    ):
        if entry["listing_rank"] <= depth:
            snapshot_key = entry["run_no"], entry["subreddit"].lower(), entry["listing"]
            snapshots[snapshot_key].append(entry["id"].lower())
    for run_no in sorted({entry["run_no"] for entry in entries}):
        stored_ids, post_counts, admitted = (
            {row[0] for row in stored_posts},
            Counter(row[1:] for row in stored_posts),
            {},
        )
        for name in sorted(community_names):
            candidates = {}
            for listing in sorted(
                listings.BALANCED_LISTINGS,
                key=lambda fetch_type: post_counts[name, fetch_type],
            ):
                for post_id in snapshots[run_no, name, listing]:
                    candidates.setdefault(post_id, (post_id, name, listing))
            for post_id in [
                candidate_id
                for candidate_id in candidates
                if candidate_id not in stored_ids
            ][:quota]:
                admitted.setdefault(post_id, candidates[post_id])
        stored_posts += admitted.values()
        yield from ((*row, run_no) for row in admitted.values())


@pytest.mark.parametrize(("depth", "quota"), [(10, 2), (4, 5)])
def test_fetch_runs_matches_reference_implementation(
    store_with, frame, as_if_large, depth, quota
):
    rng = random.Random(depth)
    names = [f"name{n}" for n in range(12)]
    entries = [
        make_listing_entry(
            f"P{10 * community_idx + rng.randrange(14)}",
            listing,
            rng.randint(1, 12),
            name,
            run_no,
        )
        for run_no in (1, 2, 3)
        for community_idx, name in enumerate(names)
        for listing in rng.choices([*listings.BALANCED_LISTINGS, "new"], k=25)
    ]
    fetch_types = rng.choices(listings.BALANCED_LISTINGS, k=40)
    posts = [
        post(f"p{3 * n}", names[3 * n // 10], fetch_type)
        for n, fetch_type in enumerate(fetch_types)
    ]
    store = store_with(communities=map(community, names), forum_posts=posts)
    feeds = frame("listing_entries", entries), frame("thread_nodes", [])
    assert list(
        collection.fetch_runs(store, *feeds, CollectionPolicy(depth, quota, retries=0))
    ) == [1, 2, 3]
    admitted_df = collection.admitted_posts(store)
    expected = sorted(reference_admissions(entries, names, posts, depth, quota))
    assert (
        values(admitted_df, "post_id", "subreddit_name", "fetch_type", "run_no")
        == expected
    )


@pytest.fixture
def feeds(frame):
    """Return feeds for two runs listing the same five posts, each with one positive comment."""
    entries = [
        make_listing_entry(f"n{i}", rank=i, run_no=run_no)
        for run_no in (1, 2)
        for i in range(1, 6)
    ]
    nodes = [node(f"c{i}", f"n{i}", body="good") for i in range(1, 6)]
    return frame("listing_entries", entries), frame("thread_nodes", nodes)


def test_interrupted_fetch_cycle_resumes_without_exceeding_quota(
    store_with, feeds, stop_before_write
):
    store = store_with()
    stop_before_write("forum_comments")
    with pytest.raises(Stopped):
        collection.fetch_cycle(store, *feeds)
    assert values(store.posts.read(), "post_id") == ["n1", "n2", "p1"]
    report_df = collection.fetch_cycle(store, *feeds)
    expected = [("n1", True, 1), ("n2", True, 1), ("p1", False, 0)]
    assert values(report_df, "post_id", "is_new", "comments_added") == expected


EXPECTED_CYCLE_REPORT = [(1, "cats", 2, 2, 3, 3, 2, 1), (2, "cats", 2, 2, 2, 5, 4, 1)]


@pytest.mark.parametrize(
    ("table", "nth"), [("forum_comments", 1), ("forum_comments", 2), ("forum_posts", 2)]
)
def test_collection_loop_resumes_after_interruption(
    store_with, feeds, model, stop_before_write, table, nth
):
    store = store_with(forum_comments=[comment("old", label=None, body="bad")])
    stop_before_write(table, nth)
    with pytest.raises(Stopped):
        collection.collection_loop(store, *feeds, model, NO_RETRY_POLICY)
    assert (
        values(collection.collection_loop(store, *feeds, model, NO_RETRY_POLICY))
        == EXPECTED_CYCLE_REPORT
    )


def test_collection_loop_retries_failed_fetch_and_is_idempotent(
    store_with, feeds, model, stop_before_write
):
    store = store_with(forum_comments=[comment("old", label=None, body="bad")])
    stop_before_write("forum_comments")
    for _ in range(2):
        report_df = collection.collection_loop(
            store, *feeds, model, CollectionPolicy(retry_seconds=0)
        )
        assert values(report_df) == EXPECTED_CYCLE_REPORT


def test_fetch_runs_raises_after_ten_retries(store_with, feeds, monkeypatch):
    attempts = []

    def always_fail(*_):
        attempts.append(1)
        raise Stopped

    monkeypatch.setattr(collection, "admit_posts", always_fail)
    with pytest.raises(Stopped):
        list(
            collection.fetch_runs(
                store_with(), *feeds, CollectionPolicy(retry_seconds=0)
            )
        )
    assert len(attempts) == 11
