"""Ingest CSV exports into the store. The jobs share one data folder::

raw/posts, raw/comments                 unmodified export files
processed/posts, processed/comments     cleaned records, deduplicated by id
processed/.../_sources                  manifest of the raw source files
retired/<batch>/posts, .../comments     raw files archived after loading
"""

import json
import posixpath
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmood.jobs import daily_trends, inserts
from threadmood.jobs.scoring import score_backlog
from threadmood.models.base import TextModel
from threadmood.operators import normalize, trends
from threadmood.operators.normalize import ExportSpec
from threadmood.operators.tallies import or_zero
from threadmood.scaling.scratch import materialize
from threadmood.sources import csv_files, files
from threadmood.sources.store import Store

# Maps column names in the processed files to their names in the store.
STORE_COLUMN_MAPPING = {"subreddit": "subreddit_name", "created_ts": "created_datetime"}

_MAX_PARALLEL_MOVES = 16


def raw_folder(data_dir: str, export: ExportSpec) -> str:
    """Return the input folder for raw post or comment files."""
    return files.join(data_dir, "raw", export.folder)


def processed_folder(data_dir: str, export: ExportSpec) -> str:
    """Return the output folder for cleaned posts or comments."""
    return files.join(data_dir, "processed", export.folder)


def read_processed(spark: SparkSession, data_dir: str, export: ExportSpec) -> DataFrame:
    """Read the processed posts or comments."""
    return csv_files.read_folder(
        spark, processed_folder(data_dir, export), export.processed_schema
    )


def process_export(spark: SparkSession, data_dir: str, export: ExportSpec) -> DataFrame:
    """Clean one export's raw files, overwrite its processed folder, and return the cleaned rows."""
    return _build_processed_rows(_process(spark, data_dir, export), export)


def process_raw_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process posts, then comments, and return reconciliation counts, one row per ``entity``."""
    reports = []
    for export in normalize.EXPORTS:
        deduplicated = _process(spark, data_dir, export)
        reports.append(
            _reconcile_counts(
                export, deduplicated, read_processed(spark, data_dir, export)
            )
        )
    return reduce(DataFrame.union, reports)


def load_processed(store: Store, data_dir: str, archive: bool = True) -> DataFrame:
    """Load processed posts, then comments; return ``entity``, ``id``, ``parent`` and ``status``.

    If ``archive`` is set, the raw source files are moved to ``retired`` once both loads succeed.
    """
    posts, comments = _load(store, data_dir, archive)
    return (
        posts.select(F.lit("post"), "post_id", "subreddit_name", "status")
        .union(comments.select(F.lit("comment"), "comment_id", "post_id", "status"))
        .toDF("entity", "id", "parent", "status")
    )


def raw_to_trends(
    store: Store,
    data_dir: str,
    model: TextModel,
    now: datetime | None = None,
    archive: bool = True,
) -> DataFrame:
    """Process, load and score the exports, and return the smoothed daily trend of the store."""
    for export in normalize.EXPORTS:
        _process(store.spark, data_dir, export, is_read_again=False)
    _, validated_comments = _load(store, data_dir, archive)
    score_backlog(store, model)

    posts = store.posts.read()
    is_recent = F.col("created_datetime") >= trends.get_cutoff_time(
        now, trends.LOOK_BACK_DAYS["day"]
    )
    daily = daily_trends.compute_daily_trend(
        posts, store.comments.read().filter(is_recent)
    )
    new_comments = inserts.inserted(validated_comments).filter(is_recent)
    loaded_counts = daily_trends.count_daily_comments(
        posts, new_comments, "loaded_count"
    )
    window_size = trends.SMOOTHING_WINDOWS["day"]
    moving_averages = {
        f"{mean}_ma": trends.moving_average(
            mean, window_size, ["subreddit_name"], "day"
        )
        for mean in trends.MEAN_COLUMNS
    }
    return (
        daily.join(loaded_counts, daily_trends.KEY_COLUMNS, "left")
        .select(
            *daily_trends.KEY_COLUMNS,
            "comments_count",
            or_zero("loaded_count"),
            *trends.MEAN_COLUMNS,
        )
        .withColumns(moving_averages | {"day": F.col("day").cast("string")})
    )


def archive_raw_files(
    spark: SparkSession,
    data_dir: str,
    export: ExportSpec,
    batch: str,
    file_names: Iterable[str],
) -> None:
    """Move raw files to ``retired/<batch>``. A rerun leaves newer same-named files in place."""

    def archive_file(name: str) -> None:
        source = files.join(raw_folder(data_dir, export), name)
        target = files.join(data_dir, "retired", batch, export.folder, name)
        if files.exists(spark, source) and not files.exists(spark, target):
            files.move(spark, source, target)

    with ThreadPoolExecutor(_MAX_PARALLEL_MOVES) as pool:
        list(pool.map(archive_file, file_names))


def _process(
    spark: SparkSession, data_dir: str, export: ExportSpec, is_read_again: bool = True
) -> DataFrame:
    """Write the processed folder and its source manifest; return the deduplicated records."""
    raw = csv_files.read_raw(spark, raw_folder(data_dir, export), export.raw_schema)
    batch = files.fingerprint(spark, raw_folder(data_dir, export), ".csv")
    deduplicated = normalize.deduplicate_records(raw, export)
    if is_read_again:
        deduplicated = materialize(deduplicated, f"clean-{export.folder}")
    processed = _build_processed_rows(deduplicated, export)
    csv_files.write_folder(processed, processed_folder(data_dir, export), "overwrite")

    file_names = [unquote(posixpath.basename(path)) for path in raw.inputFiles()]
    manifest = json.dumps({"batch": batch, "file_names": file_names})
    files.write_bytes(spark, _source_manifest_path(data_dir, export), manifest.encode())
    return deduplicated


def _build_processed_rows(deduplicated: DataFrame, export: ExportSpec) -> DataFrame:
    return normalize.with_features(deduplicated.dropna(subset=export.key), export)


def _source_manifest_path(data_dir: str, export: ExportSpec) -> str:
    return files.join(processed_folder(data_dir, export), "_sources")


def _reconcile_counts(
    export: ExportSpec, deduplicated: DataFrame, processed: DataFrame
) -> DataFrame:
    has_id = F.col(export.key).isNotNull()
    record_count = F.col("records")
    input_metrics = deduplicated.select(
        record_count.alias("rows_read"),
        F.when(~has_id, record_count).alias("rows_without_id"),
        F.when(has_id, record_count - 1).alias("rows_repeated"),
    )
    output_metrics = processed.select(
        F.lit(1).alias("rows_written"), F.length(export.main_text).alias("text_chars")
    )
    metrics = input_metrics.unionByName(output_metrics, allowMissingColumns=True)
    totals = metrics.agg(*(F.sum(name).alias(name) for name in metrics.columns))
    return totals.select(
        F.lit(export.entity).alias("entity"), *map(or_zero, metrics.columns)
    )


def _load(store: Store, data_dir: str, archive: bool) -> tuple[DataFrame, DataFrame]:
    posts, comments = (
        read_processed(store.spark, data_dir, export).withColumnsRenamed(
            STORE_COLUMN_MAPPING
        )
        for export in normalize.EXPORTS
    )
    manifests = [
        _sources(store.spark, data_dir, export) for export in normalize.EXPORTS
    ]
    validated = (
        inserts.offer_posts(store, posts, f"loaded.{manifests[0]['batch']}"),
        inserts.offer_comments(store, comments, f"loaded.{manifests[1]['batch']}"),
    )
    if archive:
        for export, manifest in zip(normalize.EXPORTS, manifests):
            archive_raw_files(
                store.spark, data_dir, export, manifest["batch"], manifest["file_names"]
            )
    return validated


def _sources(spark: SparkSession, data_dir: str, export: ExportSpec) -> dict:
    """Return a processed folder's ``batch`` and raw ``file_names`` (empty without a manifest)."""
    if files.exists(spark, _source_manifest_path(data_dir, export)):
        return json.loads(
            files.read_bytes(spark, _source_manifest_path(data_dir, export))
        )
    batch = files.fingerprint(spark, processed_folder(data_dir, export), ".csv")
    return {"batch": batch, "file_names": []}
