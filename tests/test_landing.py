"""Tests for landing zone ingestion, using synthetic valid and corrupt records."""

import json
import os

import pytest

from tests.support import Stopped, make_listing_entry, node, post, values
from threadmood.jobs.collection import CollectionPolicy
from threadmood.jobs.landing import fetch_from_landing_zone


@pytest.fixture
def land(tmp_path):
    def write(relative_path, mtime, *records):
        file_path = tmp_path / "landed" / relative_path
        file_path.parent.mkdir(parents=True, exist_ok=True)
        file_path.write_text(
            "\n".join(json.dumps(record, default=str) for record in records)
        )
        os.utime(file_path, (mtime, mtime))
        return str(tmp_path / "landed")

    return write


def tree(post_id, *nodes):
    return {"post_id": post_id, "comments": list(nodes)}


def test_fetch_uses_only_latest_listing_and_comment_tree(store_with, land, as_if_large):
    store = store_with(forum_posts=[post(f"p{i}") for i in range(1, 5)])
    land("listings/b.jsonl", 1, make_listing_entry("old"))
    land("listings/a.jsonl", 2, make_listing_entry("new"))
    land("listings/c.jsonl", 3, make_listing_entry("incomplete", title=None))
    land(
        "threads/b.jsonl",
        1,
        tree("p1", node("stale")),
        tree("p2", node("x"), node("y")),
    )
    nodes_with_duplicates = node(None), node("r", parent="x"), *map(node, "rxxzw")
    newer_fetches = (
        tree("p3", node("stale")),
        tree("p3", *nodes_with_duplicates),
        tree("p1"),
        {"post_id": "p2"},
    )
    report_df = fetch_from_landing_zone(
        store,
        land("threads/a.jsonl", 2, *newer_fetches),
        CollectionPolicy(comments_per_post=2),
    )
    assert values(
        report_df, "post_id", "comments_added", "listing_file", "tree_file"
    ) == [
        ("new", 0, "a.jsonl", None),
        ("p1", 0, None, "a.jsonl"),
        ("p2", 2, None, "b.jsonl"),
        ("p3", 1, None, "a.jsonl"),
        ("p4", 0, None, None),
    ]
    assert values(store.comments.read(), "comment_id") == ["x", "y", "z"]


def test_retry_does_not_exceed_quota_or_duplicate_quarantined_records(
    spark, store_with, land, stop_before_write
):
    store = store_with()
    land(
        "listings/a.jsonl",
        1,
        "damaged",
        *(make_listing_entry(f"n{i}", rank=i) for i in range(1, 6)),
    )
    landing_dir = land(
        "threads/a.jsonl", 1, tree("n1", node("a")), {"post_id": "n2", "error": "gone"}
    )
    stop_before_write("forum_comments")
    with pytest.raises(Stopped):
        fetch_from_landing_zone(store, landing_dir)
    report = values(
        fetch_from_landing_zone(store, landing_dir),
        "post_id",
        "is_new",
        "comments_added",
    )
    assert report == [("n1", True, 1), ("n2", True, 0), ("p1", False, 0)]
    expected = ["corrupt", "fetch_failed"]
    assert values(spark.read.json(f"{landing_dir}/quarantine/*"), "reason") == expected
