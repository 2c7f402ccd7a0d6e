import pytest

from tests.support import (
    DAY,
    NOW_EPOCH,
    assert_same_table,
    comment,
    output,
    make_request,
    values,
)
from threadmood.jobs import communities, daily_trends
from threadmood.jobs.scoring import merge_model_outputs, score_backlog
from threadmood.operators import tallies
from threadmood.sources import files
from threadmood.sources.parquet import read_table
from threadmood.sources.store import Store
from threadmood.sources.table import Table


def assert_matches_full_rebuild(store):
    rebuilt_df = daily_trends.compute_daily_trend(
        store.posts.read(), store.comments.read()
    )
    assert_same_table(
        daily_trends.read_stored_trend(store).toArrow(), rebuilt_df.toArrow()
    )


def test_trend_matches_full_rebuild_after_refresh_scoring_compaction_and_purge(
    spark, awkward_dir, model, frame
):
    store = Store.working_copy(spark, awkward_dir)
    outputs_df = read_table(spark, awkward_dir, "model_logits")
    daily_trends.refresh(store, outputs_df)
    assert_matches_full_rebuild(store)
    initial_rows = values(daily_trends.get_trend_table(store).read(with_label=True))
    daily_trends.refresh(store, outputs_df)
    assert (
        values(daily_trends.get_trend_table(store).read(with_label=True))
        == initial_rows
    )

    assert score_backlog(store, model).count() > 0
    store.comments.compact()
    daily_trends.update_incrementally(store)
    assert_matches_full_rebuild(store)
    communities.purge(
        store,
        frame("community_requests", [make_request(1, "delete", initial_rows[0][0])]),
    )
    daily_trends.update_incrementally(store)
    assert_matches_full_rebuild(store)


def test_update_aggregates_only_changed_comments_and_writes_only_affected_days(
    store_with, frame, monkeypatch, as_if_large
):
    comments = [comment(f"c{i}", epoch=NOW_EPOCH - i % 2 * DAY) for i in range(10)]
    store = store_with(forum_comments=comments)
    aggregated_ids = []
    original_by_community = tallies.by_community

    def spy_by_community(posts_df, comments_df, **keys):
        aggregated_ids.extend(values(comments_df, "comment_id"))
        return original_by_community(posts_df, comments_df, **keys)

    daily_trends.update_incrementally(store)
    for logits in ([900.0, 0.0, 0.0], [0.0, 0.0, 900.0]):
        merge_model_outputs(store, frame("model_logits", [output(1, "c0", logits)]))
    monkeypatch.setattr(tallies, "by_community", spy_by_community)
    daily_trends.update_incrementally(store)
    assert aggregated_ids == ["c0", "c0"]
    assert values(
        daily_trends.read_stored_trend(store), "avg_positive"
    ) == pytest.approx([0.25, 0.4])
    trend_df = daily_trends.get_trend_table(store).read(with_label=True)
    assert len(set(values(trend_df, "written_by"))) == 2


def test_update_does_not_require_directories_replaced_by_compaction(
    store_with, frame, monkeypatch
):
    store = store_with(forum_comments=[comment("c0"), comment("c1")])
    original_names_in = files.names_in
    daily_trends.update_incrementally(store)
    merge_model_outputs(
        store, frame("model_logits", [output(1, "c0", [0.0, 0.0, 900.0])]), "archived"
    )
    store.comments.compact()
    monkeypatch.setattr(
        files,
        "names_in",
        lambda *args: [
            name for name in original_names_in(*args) if "archived" not in name
        ],
    )
    daily_trends.update_incrementally(store)
    assert_matches_full_rebuild(store)


def test_interrupted_refresh_does_not_double_count(store_with, frame, monkeypatch):
    store = store_with(forum_comments=[comment("c0"), comment("c1")])
    original_upsert = Table.upsert

    def failing_upsert(table, *args):
        if table.name == "tallied_comments":
            raise InterruptedError
        return original_upsert(table, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "upsert", failing_upsert)
        daily_trends.refresh(
            store, frame("model_logits", [output(1, "c0", [0.0, 0.0, 900.0])])
        )
    daily_trends.refresh(
        store, frame("model_logits", [output(2, "c0", [900.0, 0.0, 0.0])])
    )
    assert_matches_full_rebuild(store)


def test_update_detects_changes_when_write_label_is_reused_after_clear(store_with):
    store = store_with(
        forum_comments=[comment("c0"), comment("c1", epoch=NOW_EPOCH - DAY)]
    )
    comments_df = store.comments.read()
    for comment_id in ("c0", "c1"):
        store.comments.clear()
        store.comments.append(
            comments_df.filter(comments_df.comment_id == comment_id), "loaded"
        )
        daily_trends.update_incrementally(store)
    assert_matches_full_rebuild(store)


def test_refresh_above_broadcast_threshold_does_not_rewrite_much_larger_tables(
    spark, store_with, frame, as_if_large
):
    store = store_with(forum_comments=[comment(f"c{i}") for i in range(20_000)])
    outputs = [output(i, f"c{i}", [0.0, 0.0, 900.0]) for i in range(200)]
    report_df = daily_trends.refresh(store, frame("model_logits", outputs))
    assert values(report_df, "updated_count", "comments_after") == [(200, 20_000)]
    assert_matches_full_rebuild(store)
    for table in ("forum_comments", "tallied_comments"):
        assert "-upsert-" in max(files.names_in(spark, files.join(store.root, table)))
