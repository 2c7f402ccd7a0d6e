from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.support import comment, community, output, values
from threadmood import schemas
from threadmood.jobs.scoring import merge_model_outputs
from threadmood.plans.trends import trend_report
from threadmood.sources import files
from threadmood.sources import table as table_module
from threadmood.sources.store import Store
from threadmood.sources.table import WriteConflict


@pytest.fixture
def rows(frame):
    return lambda **priorities: frame(
        "communities", map(community, priorities, priorities.values())
    )


def test_writes_apply_in_order_on_top_of_base_rows(store_with, rows):
    table = store_with().communities
    table.append(rows(dogs=1))
    table.upsert(rows(cats=1, owls=1))
    snapshot_df = table.read()
    table.upsert(rows(cats=2, dogs=2))
    assert values(table.read()) == [("cats", 2), ("dogs", 2), ("owls", 1)]
    assert values(snapshot_df) == [("cats", 1), ("dogs", 1), ("owls", 1)]
    table.replace(rows(bees=0))
    assert values(table.read()) == [("bees", 0)]


def test_labelled_writes_are_idempotent(store_with, rows):
    table = store_with().communities
    table.append(rows(dogs=1), "batch.1")
    table.compact()
    assert values(table.append(rows(owls=1), "batch.1")) == [("dogs", 1)]
    assert values(table.read(), "name") == ["cats", "dogs"]
    assert values(table.written("batch.")) == [("dogs", 1, "batch.1")]


def test_failed_write_is_not_committed(spark, store_with, rows):
    table = store_with().communities
    priority = F.when(F.col("id") == 7, F.raise_error(F.lit("lost"))).otherwise(0)
    failing_df = (
        spark.range(8)
        .select(F.col("id").cast("string"), priority)
        .toDF("name", "priority")
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df, "attempt")
    assert not table.has("attempt")
    assert values(table.read(), "name") == ["cats"]
    table.append(rows(dogs=0), "attempt")
    assert values(table.read(), "name") == ["cats", "dogs"]


def test_files_without_success_marker_are_ignored(store_with, rows):
    table = store_with().communities
    writer = rows(dogs=0).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.parquet(f"{table.folder}/000001-replace-stopped")
    assert values(table.read(), "name") == ["cats"]


def test_fill_replaces_only_currently_pending_rows(store_with, frame):
    table = store_with(forum_comments=[comment("a"), comment("b", label=None)]).comments
    table.fill(
        lambda pending_df: pending_df.withColumn("pred_label", F.lit("positive"))
    )
    table.append(frame("forum_comments", [comment("c", label=None)]))
    expected = [("a", "neutral"), ("b", "positive"), ("c", None)]
    assert values(table.read(), "comment_id", "pred_label") == expected


@pytest.mark.parametrize("moment", ["after the read", "during the write"])
@pytest.mark.parametrize("job", ["fill", "replace", "compact"])
def test_concurrent_write_raises_conflict_without_data_loss(
    spark, store_with, frame, monkeypatch, job, moment
):
    store = store_with(forum_comments=[comment("a", label=None)])
    table = store.comments
    concurrent_table = Store(spark, store.root).comments
    method_name = "_current_rows" if moment == "after the read" else "_commit"
    original_method = getattr(table, method_name)

    def inject_concurrent_write(*args):
        concurrent_table.append(
            frame("forum_comments", [comment("b", label=None)]), "once"
        )
        return original_method(*args)

    run_job = {
        "fill": lambda: table.fill(
            lambda df: df.withColumn("pred_label", F.lit("positive"))
        ),
        "replace": lambda: table.replace(table.read()),
        "compact": table.compact,
    }[job]
    monkeypatch.setattr(table, method_name, inject_concurrent_write)
    with pytest.raises(WriteConflict):
        run_job()
    assert values(concurrent_table.read(), "comment_id", "pred_label") == [
        ("a", None),
        ("b", None),
    ]
    run_job()
    assert values(concurrent_table.read(), "comment_id") == ["a", "b"]


def test_report_does_not_shuffle_by_comment_id_after_large_upsert(
    spark, store_with, frame, settings
):
    store = store_with(forum_comments=[comment(f"c{i}") for i in range(2000)])
    outputs = [output(i, f"c{i}", [0.0, 0.0, 900.0]) for i in range(1000)]
    with settings({"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        merge_model_outputs(store, frame("model_logits", outputs))
        report_df = trend_report(spark, store.root)
        assert (
            "comment_id"
            not in report_df._jdf.queryExecution().executedPlan().toString()
        )
        assert set(values(report_df, "avg_positive")) == {0.625}


def test_file_system_calls_per_write_do_not_grow_with_history(
    store_with, rows, monkeypatch
):
    table = store_with().communities
    calls = []
    original_locate = files._locate
    monkeypatch.setattr(
        files, "_locate", lambda *args: calls.append(args) or original_locate(*args)
    )

    def count_calls_per_write():
        table.append(rows(dogs=0))
        calls.clear()
        table.append(rows(owls=0))
        return len(calls)

    baseline_calls = count_calls_per_write()
    for version in range(3, 2003):
        Path(table.folder, f"{version:06d}-append-{version}").mkdir()
        Path(table.folder, f"{version:06d}-append-{version}", "_SUCCESS").touch()
    assert count_calls_per_write() == baseline_calls


def get_data_folders(table):
    return {Path(path).parent for path in table.read().inputFiles()}


def test_table_is_compacted_at_write_threshold(store_with, rows, monkeypatch):
    monkeypatch.setattr(table_module, "COMPACT_AFTER_WRITES", 3)
    table = store_with().communities
    for priority in range(3):
        table.upsert(rows(dogs=priority))
    assert values(table.read()) == [("cats", 0), ("dogs", 2)]
    assert len(get_data_folders(table)) == 1


def test_small_changes_do_not_rewrite_large_table(store_with, rows, monkeypatch):
    monkeypatch.setattr(table_module, "COMPACT_AFTER_WRITES", 1)
    table = store_with(
        communities=[community(f"name{i}") for i in range(20_000)]
    ).communities
    table.append(rows(dogs=0))
    assert len(get_data_folders(table)) == 2


def test_compacted_files_have_non_overlapping_time_ranges(spark, awkward_dir, settings):
    table = Store.working_copy(spark, awkward_dir).comments
    with settings({"spark.sql.adaptive.enabled": "false"}):
        table.compact()
    grouped_by_file = table.read().groupBy(F.col("_metadata.file_name").alias("file"))
    time_ranges = values(
        grouped_by_file.agg(F.min("created_utc"), F.max("created_utc")).drop("file")
    )
    assert len(time_ranges) > 1
    assert all(earlier[1] <= later[0] for earlier, later in pairwise(time_ranges))


def test_append_rejects_missing_column_or_invalid_label(store_with, rows):
    table = store_with().communities
    with pytest.raises(AnalysisException):
        table.append(rows(dogs=0).drop("priority"))
    with pytest.raises(ValueError, match="label"):
        table.append(rows(dogs=0), "../elsewhere")


def test_working_copy_does_not_modify_base_dir(spark, data_dir, rows):
    base_dir = data_dir()
    original_paths = sorted(Path(base_dir).rglob("*"))
    working_copy = Store.working_copy(spark, base_dir)
    working_copy.communities.upsert(rows(cats=2, dogs=1))
    assert values(working_copy.communities.read()) == [("cats", 2), ("dogs", 1)]
    assert sorted(Path(base_dir).rglob("*")) == original_paths


def test_create_missing_tables_preserves_existing_tables(spark, tmp_path, rows):
    store = Store(spark, tmp_path)
    store.communities.append(rows(cats=1))
    with pytest.raises(FileNotFoundError):
        store.posts.read()
    store.create_missing_tables()
    assert [table.read().count() for table in store.tables] == [1, 0, 0]
    assert store.comments.read().schema == schemas.COMMENTS


def test_reset_clears_tables_and_write_labels(store_with, rows):
    store = store_with()
    side_table = store.side_table("notes", schemas.COMMUNITIES)
    side_table.append(rows(dogs=0))
    store.communities.append(rows(dogs=0), "run.1")
    store.reset()
    assert [table.read().count() for table in (*store.tables, side_table)] == [
        0,
        0,
        0,
        0,
    ]
    assert values(store.communities.append(rows(owls=0), "run.1"), "name") == ["owls"]


def test_upsert_above_broadcast_threshold_does_not_rewrite_much_larger_table(
    store_with, frame, as_if_large
):
    store = store_with(forum_comments=[comment(f"c{i}") for i in range(20_000)])
    base_files = set(store.comments.read().inputFiles())
    for count, logits in ((200, [0.0, 0.0, 900.0]), (50, [900.0, 0.0, 0.0])):
        outputs = [output(i, f"c{i}", logits) for i in range(count)]
        merge_model_outputs(store, frame("model_logits", outputs))
    assert base_files < set(store.comments.read().inputFiles())
    label_counts = values(store.comments.read().groupBy("pred_label").count())
    assert label_counts == [("negative", 50), ("neutral", 19_800), ("positive", 150)]
