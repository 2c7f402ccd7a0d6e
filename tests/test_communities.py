import pytest

from tests.support import Stopped, comment, community, post, make_request, values
from threadmood.jobs import communities


@pytest.fixture
def store(store_with):
    return store_with(
        communities=[community("cats", 2), community("dogs", 1), community("quiet", 1)],
        forum_posts=[post("p1"), post("p2", "dogs")],
        forum_comments=[comment("a"), comment("b", label=None), comment("c", "p2")],
    )


@pytest.fixture
def requests(frame):
    def build(request_type, *names):
        rows = [
            make_request(request_id, request_type, name)
            for request_id, name in enumerate(names)
        ]
        return frame("community_requests", rows)

    return build


def test_register_stores_names_verbatim_and_rejects_duplicates(store, requests):
    requests_df = requests("add", "cats", "Cats", "Cats", "", None)
    outcomes = values(communities.register(store, requests_df), "request_id", "status")
    expected_statuses = ["duplicate", "inserted", "duplicate", "inserted", "null_field"]
    assert outcomes == list(enumerate(expected_statuses))
    assert "inserted" not in values(communities.register(store, requests_df), "status")
    expected_rows = [("", 0), ("Cats", 0), ("cats", 2), ("dogs", 1), ("quiet", 1)]
    assert values(store.communities.read()) == expected_rows


def test_only_communities_without_posts_are_deleted(store, requests):
    outcomes_df = communities.delete(
        store, requests("delete", "cats", "quiet", "quiet", "Dogs")
    )
    assert values(outcomes_df.drop("name")) == [
        (0, "has_posts", None, 1),
        (1, "deleted", 1, 0),
        (2, "not_found", None, 0),
        (3, "not_found", None, 0),
    ]
    assert [table.read().count() for table in store.tables] == [2, 2, 3]


@pytest.mark.parametrize("table", ["forum_posts", "communities"])
def test_interrupted_purge_leaves_no_orphans_and_resumes(
    store, requests, stop_before_write, table
):
    stop_before_write(table)
    with pytest.raises(Stopped):
        communities.purge(store, requests("delete", "cats"))
    communities_df, posts_df, comments_df = (
        store_table.read() for store_table in store.tables
    )
    assert set(values(comments_df, "post_id")) <= set(values(posts_df, "post_id"))
    assert set(values(posts_df, "subreddit_name")) <= set(
        values(communities_df, "name")
    )
    communities.purge(store, requests("delete", "cats"))
    remaining_keys = [
        values(store_table.read(), *store_table.key) for store_table in store.tables
    ]
    assert remaining_keys == [["dogs", "quiet"], ["p2"], ["c"]]


def test_purge_rewrites_only_tables_with_deleted_rows(store, requests):
    communities.purge(store, requests("delete", "unknown", None))
    assert [table.version() for table in store.tables] == [0, 0, 0]
    communities.purge(store, requests("delete", "quiet"))
    assert [table.version() for table in store.tables] == [1, 0, 0]


def test_refreshed_priorities_are_stored(store):
    for _ in range(2):
        communities.refresh_priorities(store)
        assert values(store.communities.read()) == [
            ("cats", 0),
            ("dogs", 0),
            ("quiet", 1),
        ]
