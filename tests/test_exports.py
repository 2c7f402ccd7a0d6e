"""Tests for processing and loading raw exports, using synthetic dirty data."""

import pytest

from tests.support import NOW, NOW_EPOCH, Stopped, values
from threadmood.jobs import exports, inserts
from threadmood.operators.normalize import COMMENTS, POSTS

RAW_POSTS = f"""header
" p2 ", CATS ,old title,ann,9,0,{NOW_EPOCH - 1},,hot
p2,cats,"é New
""Title\"\"",ann,1,0,{NOW_EPOCH},,hot
p3,unknown,title,ann,1,0,{NOW_EPOCH},,hot
" ",cats,no id,ann,1,0,{NOW_EPOCH},,hot
"""
RAW_COMMENTS = f"""header
c1,p2,t3_p2,Bob,GOOD http://a.example,1,{NOW_EPOCH}
c2,p3,t3_p3,Bob,text,1,{NOW_EPOCH}
c3,p2,t3_p2,Bob,😀,1,{NOW_EPOCH}
"""


@pytest.fixture
def folder(tmp_path):
    for name, content in (("posts", RAW_POSTS), ("comments", RAW_COMMENTS)):
        (tmp_path / "exports/raw" / name).mkdir(parents=True)
        (tmp_path / "exports/raw" / name / "day 1.csv").write_text(
            content, encoding="utf-8"
        )
    return tmp_path / "exports"


def file_names(directory):
    return sorted(
        f"{path.parent.name}/{path.name}" for path in directory.rglob("*.csv")
    )


def test_processing_reconciles_record_counts_and_is_idempotent(spark, folder):
    for _ in range(2):
        summary = values(exports.process_raw_data(spark, folder))
        assert summary == [("comment", 3, 0, 0, 3, 25), ("post", 4, 1, 1, 2, 17)]
    posts_df = exports.read_processed(spark, folder, POSTS)
    assert values(posts_df, "post_id", "title", "created_ts") == [
        ("p2", " new 'title'", NOW),
        ("p3", "title", NOW),
    ]


def test_body_emptied_by_cleaning_remains_empty_string(spark, folder):
    comments_df = exports.process_export(spark, folder, COMMENTS)
    assert values(
        comments_df, "comment_id", "body", "body_len_words", "num_urls", "url_count"
    ) == [
        ("c1", "good http://a.example", 2, 2, 1),
        ("c2", "text", 1, 1, 0),
        ("c3", "", 1, 1, 0),
    ]


def test_processing_without_raw_files_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        exports.process_raw_data(spark, tmp_path)


def test_raw_files_are_archived_only_after_both_loads_succeed(
    spark, folder, store_with, stop_before_write
):
    store = store_with()
    exports.process_raw_data(spark, folder)
    (folder / "raw/posts/day 2.csv").write_text("header\n")
    stop_before_write("forum_comments")
    with pytest.raises(Stopped):
        exports.load_processed(store, folder)
    assert len(file_names(folder / "raw")) == 3

    assert values(exports.load_processed(store, folder), "id", "status") == [
        ("c1", "inserted"),
        ("c2", "unknown_parent"),
        ("c3", "null_field"),
        ("p2", "duplicate"),
        ("p3", "unknown_parent"),
    ]
    assert values(store.posts.read(), "post_id") == ["p1", "p2"]
    assert values(inserts.refused_posts(store).read(), "post_id") == ["p3"]
    assert values(store.comments.read(), "comment_id", "pred_label") == [("c1", None)]
    assert file_names(folder / "raw") == ["posts/day 2.csv"]
    assert file_names(folder / "retired") == ["comments/day 1.csv", "posts/day 1.csv"]

    (folder / "raw/posts/day 1.csv").write_text("header\n")
    exports.load_processed(store, folder)
    assert file_names(folder / "raw") == ["posts/day 1.csv", "posts/day 2.csv"]


def test_raw_to_trends_resumes_after_interruption(
    folder, store_with, model, stop_before_write
):
    store = store_with()
    stop_before_write("forum_comments")
    with pytest.raises(Stopped):
        exports.raw_to_trends(store, folder, model, NOW)
    trend_df = exports.raw_to_trends(store, folder, model, NOW)
    assert values(trend_df, "day", "comments_count", "loaded_count") == [
        ("2024-01-31", 1, 1)
    ]
    assert values(store.comments.read(), "comment_id", "pred_label") == [
        ("c1", "positive")
    ]
    assert values(inserts.refused_comments(store).read(), "comment_id") == ["c2", "c3"]
