import random

import pytest

from tests.support import node, values
from threadmood.operators import trees


def reference_roots_and_depths(nodes):
    """Yield the expected root and depth of each comment by traversing its parent links."""
    comments = {
        (row["post_id"], row["id"]): row for row in nodes if row["kind"] == "comment"
    }
    for (post_id, comment_id), current in comments.items():
        depth = 0
        while (
            current
            and current["parent_id"].startswith("t1_")
            and depth <= len(comments)
        ):
            current = comments.get((post_id, current["parent_id"][3:]))
            depth = depth + 1
        has_root = current and current["parent_id"].startswith("t3_")
        yield (
            comment_id,
            post_id,
            *((current["id"], depth) if has_root else (None, None)),
        )


@pytest.mark.parametrize("stretch_rows", [1, trees.ROWS_PER_CHUNK])
def test_roots_and_depths_match_reference_traversal(frame, settings, stretch_rows):
    positions = random.Random(1).choices(range(99), k=70)
    chain = [
        node(f"d{n}", parent=n and f"d{n - 1}", position=pos)
        for n, pos in enumerate(positions)
    ]
    star = [node(f"s{n}", parent="d3") for n in range(40)]
    cycle = [node(f"o{n}", parent=f"o{(n + 1) % 5}") for n in range(9)]
    orphans = [
        node("self", parent="self"),
        node("lost", parent="absent"),
        node("under_lost", parent="lost"),
        node("stub", kind="more"),
        node("under_stub", parent="stub"),
        node("other_post", "p2", parent="d0"),
        node("odd_parent", parent_id="t5_d0"),
    ]
    nodes = chain + star + cycle + orphans + chain[:9]
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        result_df = trees.resolve_roots_and_depths(
            frame("thread_nodes", nodes), stretch_rows
        )
    assert values(result_df) == sorted(reference_roots_and_depths(nodes))


def test_reply_with_null_body_keeps_branch_connected(frame, model):
    nodes = [
        node("root", body="good"),
        node("gone", parent="root", body=None),
        node("reply", parent="gone", body="bad"),
        node("alone", body=None),
    ]
    branches_df = trees.compute_branch_sentiment(frame("thread_nodes", nodes), model)
    assert values(branches_df.drop("post_id", "avg_reply_negative")) == [
        ("alone", None, 0, 0, 0, 0),
        ("root", "positive", 2, 2, 0, 1),
    ]
