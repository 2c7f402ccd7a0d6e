"""Test that streams match batch results across micro-batches, restarts, replays and late data."""

import os
from contextlib import suppress
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    DAY,
    NOW,
    NOW_EPOCH,
    Stopped,
    add_parquet_file,
    assert_same_table,
    comment,
    community,
    make_listing_entry,
    node,
    post,
    make_request,
    run_sql,
    values,
)
from threadmood.jobs.collection import CollectionPolicy, admitted_posts
from threadmood.models.word_weights import sentiment_model
from threadmood.plans import streams_sql
from threadmood.plans.communities import community_summary
from threadmood.sources import files
from threadmood.sources.parquet import read_table, stream_table
from threadmood.sources.store import Store
from threadmood.sources.table import Table
from threadmood.streaming import (
    collection,
    raw_files,
    requests,
    scoring,
    summary,
    trends,
)


@pytest.fixture
def run_with_stops(monkeypatch):
    """Run a stream to completion, crashing after each new write before Spark commits the batch."""
    original_write = Table._write

    def write_and_crash(table, kind, rows, label):
        is_new = not table.has(label)
        result = original_write(table, kind, rows, label)
        if is_new:
            raise Stopped(table.name)
        return result

    def run(start_query):
        with monkeypatch.context() as patch:
            patch.setattr(Table, "_write", write_and_crash)
            for restart_count in range(20):
                try:
                    start_query().awaitTermination()
                    return restart_count
                except (Stopped, StreamingQueryException) as exc:
                    assert "Stopped" in repr(exc) + str(exc)
        raise AssertionError("The stream did not finish")

    return run


STREAMS = {
    "top-up": (
        "thread_nodes",
        collection.start_top_up,
        collection.topped_up_comments,
        streams_sql.TOPPED_UP_COMMENTS,
    ),
    "trends": (
        "forum_comments",
        trends.start_trends,
        trends.current_trends,
        streams_sql.ALL_TIME_TRENDS,
    ),
    "summary": (
        "model_logits",
        summary.start_summary,
        summary.current_summary,
        streams_sql.UPDATED_SUMMARY,
    ),
    "requests": (
        "community_requests",
        requests.start_requests,
        requests.current_communities,
        streams_sql.COMMUNITIES_AFTER_REQUESTS,
    ),
}


@pytest.mark.parametrize("name", STREAMS)
def test_out_of_order_stream_recovers_from_crash_after_each_write(
    spark, awkward_dir, run_with_stops, name
):
    table_name, start_query, read_result, sql = STREAMS[name]
    store = Store.working_copy(spark, awkward_dir)
    stream_df = stream_table(spark, awkward_dir, table_name, files_per_batch=1)
    assert run_with_stops(lambda: start_query(store, stream_df)) >= 2
    assert_same_table(read_result(store).toArrow(), run_sql(sql, awkward_dir))


def test_scoring_recovers_from_crash_after_each_write(
    spark, awkward_dir, run_with_stops
):
    store = Store.working_copy(spark, awkward_dir)
    model = sentiment_model(read_table(spark, awkward_dir, "model_weights"))
    stream_df = stream_table(spark, awkward_dir, "forum_comments", files_per_batch=1)
    assert run_with_stops(lambda: scoring.start_scoring(store, stream_df, model)) == 2
    expected = run_sql(streams_sql.BACKLOG_SCORES, awkward_dir)
    assert_same_table(scoring.scores_table(store).read().toArrow(), expected)


def test_stream_to_trends_recovers_from_crash_after_each_write(
    spark, awkward_dir, run_with_stops
):
    store = Store.working_copy(spark, awkward_dir)
    model = sentiment_model(read_table(spark, awkward_dir, "model_weights"))
    stream_df = stream_table(spark, awkward_dir, "thread_nodes", files_per_batch=1)
    assert run_with_stops(lambda: collection.start_top_up(store, stream_df, model)) >= 5
    version = store.comments.version()
    report = collection.stream_to_trends(store, stream_df, model, NOW).toArrow()
    assert_same_table(report, run_sql(streams_sql.TRENDS_AFTER_TOP_UP, awkward_dir))
    assert store.comments.version() == version


def test_streamed_scores_can_be_written_back(spark, store_with, model):
    store = store_with(
        forum_comments=[comment("a"), comment("b", label=None, body="good")]
    )
    stream_df = stream_table(spark, store.root, "forum_comments")
    scoring.start_scoring(store, stream_df, model, write_back=True).awaitTermination()
    assert values(community_summary(spark, store.root)) == [("cats", 1, 2, 50.0, 0.0)]


def test_duplicate_comments_are_scored_once(spark, store_with, tmp_path, model):
    store = store_with()
    for ids in ("aab", "bc"):
        add_parquet_file(
            tmp_path,
            "forum_comments",
            [comment(comment_id, label=None) for comment_id in ids],
        )
        stream_df = stream_table(spark, tmp_path, "forum_comments")
        scoring.start_scoring(store, stream_df, model).awaitTermination()
    assert values(scoring.scores_table(store).read(), "comment_id") == ["a", "b", "c"]


def test_trends_are_readable_between_runs_and_include_late_files(
    spark, store_with, tmp_path
):
    store = store_with()
    year_ago = NOW_EPOCH - 365 * DAY

    def ingest_and_get_monthly_counts(row, mtime):
        add_parquet_file(tmp_path, "forum_comments", [row])
        os.utime(
            max(Path(tmp_path, "forum_comments.parquet").iterdir()), (mtime, mtime)
        )
        stream_df = stream_table(spark, tmp_path, "forum_comments")
        trends.start_trends(store, stream_df).awaitTermination()
        return values(
            trends.current_trends(store, ["month"]), "bucket", "comments_count"
        )

    assert ingest_and_get_monthly_counts(comment("a"), NOW_EPOCH) == [("2024-01-01", 1)]
    late_comment = comment("b", epoch=year_ago)
    assert ingest_and_get_monthly_counts(late_comment, year_ago) == [
        ("2023-01-01", 1),
        ("2024-01-01", 1),
    ]


def test_hourly_partial_aggregates_are_merged_periodically(
    spark, store_with, tmp_path, monkeypatch
):
    monkeypatch.setattr(trends, "MERGE_EVERY", 4)
    store = store_with()
    for comment_id in "abcd":
        add_parquet_file(tmp_path, "forum_comments", [comment(comment_id)])
    stream_df = stream_table(spark, tmp_path, "forum_comments", files_per_batch=1)
    trends.start_trends(store, stream_df).awaitTermination()
    assert values(trends.trend_table(store).read(), "comments_count") == [1, 3]


def test_stream_reprocesses_input_after_each_reset(spark, store_with, frame, tmp_path):
    store = store_with()
    add_parquet_file(tmp_path, "forum_comments", [comment("a")])
    for _ in range(3):
        stream_df = stream_table(spark, tmp_path, "forum_comments")
        trends.start_trends(store, stream_df).awaitTermination()
        assert values(trends.current_trends(store), "comments_count") == [1] * 4
        store.reset()
        store.posts.append(frame("forum_posts", [post("p1")]))


def test_ingest_applies_quota_per_run_and_reads_early_and_late_thread_nodes(
    spark, store_with, model, run_with_stops
):
    store = store_with(thread_nodes=[node("early", "n3")])

    def ingest_runs(*runs):
        entries = [
            make_listing_entry(f"n{rank}", rank=rank, run_no=run)
            for run in runs
            for rank in range(1, 9)
        ]
        add_parquet_file(store.root, "listing_entries", entries)
        run_with_stops(
            lambda: collection.start_ingest(
                store,
                stream_table(spark, store.root, "listing_entries"),
                lambda: read_table(spark, store.root, "thread_nodes"),
                model,
                CollectionPolicy(retries=0),
            )
        )

    ingest_runs(1)
    add_parquet_file(store.root, "thread_nodes", [node("late", "n1")])
    ingest_runs(1, 2)
    expected = [("n1", 1, 1), ("n2", 1, 0), ("n3", 2, 1), ("n4", 2, 0)]
    assert (
        values(admitted_posts(store), "post_id", "run_no", "comments_added") == expected
    )
    assert values(store.comments.read(), "pred_label") == ["neutral", "neutral"]


def test_late_request_changes_outcome_of_subsequent_requests(spark, store_with):
    store = store_with(communities=[community("cats", 2), community("dogs", 2)])

    def apply_requests(*request_rows):
        add_parquet_file(store.root, "community_requests", request_rows)
        stream_df = stream_table(spark, store.root, "community_requests")
        requests.start_requests(store, stream_df).awaitTermination()
        return values(requests.current_communities(store))

    cats_row = ("cats", 2, None)
    add_requests = make_request(3, "add", "dogs"), make_request(5, "add", "dogs")
    assert apply_requests(make_request(1, "delete", "cats"), *add_requests) == [
        cats_row,
        ("dogs", 2, None),
    ]
    assert store.communities.version() == 0
    assert apply_requests(make_request(2, "delete", "dogs")) == [
        cats_row,
        ("dogs", 0, 3),
    ]
    assert apply_requests(make_request(4, "delete", "dogs")) == [
        cats_row,
        ("dogs", 0, 5),
    ]


def test_deduplication_prefers_oldest_file_regardless_of_processing_order(
    spark, tmp_path
):
    store = Store(spark, tmp_path / "store")
    landing_dir = tmp_path / "raw/comments"
    landing_dir.mkdir(parents=True)

    def ingest_file(file_name, mtime, *bodies):
        (landing_dir / file_name).write_text(
            "\n".join(["header", *(f"c1,p1,,,{body}" for body in bodies)])
        )
        os.utime(landing_dir / file_name, (mtime, mtime))
        for query in raw_files.start_raw_file_streams(
            store, str(tmp_path), retire=True
        ):
            query.awaitTermination()
        return values(
            raw_files.read_first_seen_records(store),
            "file_name",
            "clean_text",
            "records_seen",
        )

    (landing_dir / "not ready.csv.tmp").write_text("header\nc1")
    assert ingest_file("a.csv", NOW_EPOCH, "One", "Two") == [("a.csv", "two", 2)]
    assert ingest_file("b.csv", NOW_EPOCH + 1, "Three") == [("a.csv", "two", 3)]
    assert ingest_file("c.csv", NOW_EPOCH - 30 * DAY, "Four") == [("c.csv", "four", 4)]
    assert sorted(path.stem for path in (tmp_path / "retired").rglob("*.csv")) == [
        "a",
        "b",
        "c",
    ]
    assert [path.name for path in landing_dir.iterdir()] == ["not ready.csv.tmp"]


def test_files_are_ingested_exactly_once_despite_crashes_before_write_and_during_archiving(
    spark, tmp_path, stop_before_write, monkeypatch
):
    store = Store(spark, tmp_path / "store")
    landing_dir = tmp_path / "raw/comments"
    landing_dir.mkdir(parents=True)
    for file_name in ("a.csv", "b.csv"):
        (landing_dir / file_name).write_text("header\nc1")
    original_move = files.move

    def move_only_file_a(session, source, target):
        if not source.endswith("a.csv"):
            raise Stopped
        original_move(session, source, target)

    def run_and_list_remaining_files():
        for query in raw_files.start_raw_file_streams(
            store, str(tmp_path), retire=True
        ):
            with suppress(StreamingQueryException):
                query.awaitTermination()
        return sorted(path.name for path in landing_dir.iterdir())

    stop_before_write("processed_comments")
    assert run_and_list_remaining_files() == ["a.csv", "b.csv"]
    with monkeypatch.context() as patch:
        patch.setattr(files, "move", move_only_file_a)
        assert run_and_list_remaining_files() == ["b.csv"]
    assert run_and_list_remaining_files() == []
    assert values(raw_files.read_first_seen_records(store), "id", "records_seen") == [
        ("c1", 2)
    ]
