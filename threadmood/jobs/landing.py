"""Ingest a crawler's JSON Lines files from the landing zone and quarantine invalid records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmood import schemas
from threadmood.jobs import collection
from threadmood.jobs.collection import DEFAULT_POLICY, CollectionPolicy
from threadmood.operators import threads
from threadmood.scaling.ordering import with_row_index
from threadmood.scaling.scratch import materialize
from threadmood.scaling.skew import lookup_join
from threadmood.sources import files, json_lines
from threadmood.sources.json_lines import ParseResult
from threadmood.sources.store import Store

_OPTIONAL_FIELDS = ("selftext", "author", "num_comments")
_QUARANTINE_SCHEMA = schemas.columns(file_name=schemas.TEXT, line=schemas.TEXT)
_RECENCY_COLUMNS = ("landed_at", "file_name", "place")


def ingest_listings(spark: SparkSession, folder: str, quarantine: str) -> DataFrame:
    """Read a folder of listing snapshots; corrupt lines also go to ``<quarantine>/listings``."""
    parsed = json_lines.read_listings(spark, folder)
    return _quarantine_rejects(parsed, quarantine, "listings").drop("landed_at")


def ingest_threads(spark: SparkSession, folder: str, quarantine: str) -> DataFrame:
    """Read and flatten a folder of comment trees; skipped fetches go to ``<quarantine>/threads``."""
    fetches = _quarantine_rejects(
        json_lines.read_threads(spark, folder), quarantine, "threads"
    )
    return json_lines.explode_comments(fetches).drop("kind")


def fetch_from_landing_zone(
    store: Store,
    folder: str,
    policy: CollectionPolicy = DEFAULT_POLICY,
    landing_log: DataFrame | None = None,
) -> DataFrame:
    """Run one fetch cycle on the records in ``<folder>/listings`` and ``<folder>/threads``.

    Uses only the latest file for each listing and the latest fetch of each post's comment tree.
    Files are ordered by ``landed_at`` (see ``with_logged_times``), then by name. Rerunning on the
    same listing files never admits a second quota of posts, so an interrupted cycle can be retried.

    Returns ``collection.build_fetch_report`` with the ``listing_file`` and ``tree_file`` used.
    """
    spark = store.spark
    quarantine = files.join(folder, "quarantine")
    listings_dir = files.join(folder, "listings")
    threads_dir = files.join(folder, "threads")
    posts_label = f"landed.{files.fingerprint(spark, listings_dir, '.jsonl')}"
    comments_label = f"{posts_label}.{files.fingerprint(spark, threads_dir, '.jsonl')}"
    listings = _quarantine_rejects(
        json_lines.read_listings(spark, listings_dir), quarantine, "listings"
    )
    fetches = _quarantine_rejects(
        json_lines.read_threads(spark, threads_dir), quarantine, "threads"
    )

    entries = _assign_run_numbers(listings, landing_log)
    admitted_posts = collection.admit_posts(store, entries, policy, label=posts_label)

    fetches = materialize(
        fetches.withColumn("is_sound", F.isnotnull("tree")), "fetches"
    )
    valid_fetches = with_logged_times(
        fetches.filter("is_sound").drop("tree"), landing_log, "post_id"
    )
    latest = valid_fetches.groupBy("post_id").agg(
        F.max(F.struct(*_RECENCY_COLUMNS)).alias("newest")
    )
    latest = materialize(
        latest.select("post_id", "newest.file_name", "newest.place"), "newest"
    )
    pending = latest.join(
        collection.get_posts_without_comments(store), "post_id", "left_semi"
    )
    comments = json_lines.explode_comments(
        fetches.join(pending, pending.columns, "left_semi")
    )
    eligible_comments = threads.select_eligible_from_raw_trees(
        comments, policy.comments_per_post
    )
    added_comments = collection.add_comments(store, eligible_comments, comments_label)

    listing_keys = {
        "subreddit_name": F.lower("subreddit"),
        "fetch_type": F.col("listing"),
    }
    listing_files = entries.withColumns(listing_keys).groupBy(*listing_keys)
    listing_files = listing_files.agg(
        F.max_by("file_name", "run_no").alias("listing_file")
    )
    report = collection.build_fetch_report(store, admitted_posts, added_comments)
    post_sources = admitted_posts.join(listing_files, list(listing_keys))
    return report.join(
        post_sources.select("post_id", "listing_file"), "post_id", "left"
    ).join(
        latest.select("post_id", F.col("file_name").alias("tree_file")),
        "post_id",
        "left",
    )


def with_logged_times(
    rows: DataFrame, landing_log: DataFrame | None, key: str
) -> DataFrame:
    """Override ``landed_at`` for files in the landing log, since copying resets file timestamps."""
    if landing_log is None:
        return rows
    logged_times = landing_log.select(
        "file_name", F.col("landed_at").alias("logged_at")
    )
    joined = lookup_join(rows, logged_times, "file_name", "left", spread_by=key)
    return joined.withColumn("landed_at", F.coalesce("logged_at", "landed_at")).drop(
        "logged_at"
    )


def _assign_run_numbers(
    listings: DataFrame, landing_log: DataFrame | None
) -> DataFrame:
    """Drop incomplete listing records and add a per-file ``run_no``, higher for newer files."""
    required = [
        name for name in schemas.LISTING_RECORD.names if name not in _OPTIONAL_FIELDS
    ]
    entries = materialize(listings.drop("selftext"), "entries").dropna(subset=required)
    arrivals = entries.select("file_name", "landed_at").distinct()
    arrivals = with_logged_times(arrivals, landing_log, "file_name")
    arrivals = arrivals.select(F.struct("landed_at", "file_name").alias("arrival"))
    runs = with_row_index(arrivals, "arrival")
    runs = runs.select("arrival.file_name", F.col("row_index").alias("run_no"))
    return materialize(
        lookup_join(entries, runs, "file_name", "left", spread_by="id"), "runs"
    )


def _quarantine_rejects(parsed: ParseResult, quarantine: str, kind: str) -> DataFrame:
    """Append any rejects not already in the quarantine folder, and return the parsed rows."""
    spark = parsed.rows.sparkSession
    folder = files.join(quarantine, kind)
    rejects = parsed.rejects
    if files.exists(spark, folder):
        existing = json_lines.read_records(spark, folder, _QUARANTINE_SCHEMA).distinct()
        rejects = rejects.join(existing, _QUARANTINE_SCHEMA.names, "left_anti").select(
            *rejects.columns
        )
    json_lines.write_records(rejects, folder, "append")
    return parsed.rows
