"""Ingest raw CSV files as they land, keeping the earliest cleaned version of each record."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadmood.jobs.exports import raw_folder, archive_raw_files
from threadmood.jobs.landing import with_logged_times
from threadmood.operators import normalize
from threadmood.operators.normalize import ExportSpec
from threadmood.scaling.pruning import prefilter_by_keys
from threadmood.scaling.scratch import materialize_if_large
from threadmood.schemas import LONG, TEXT, TIMESTAMP, columns
from threadmood.sources import csv_files, files
from threadmood.sources.store import Store
from threadmood.sources.table import Table
from threadmood.streaming.batches import for_each_batch

_ARRIVAL_ORDER_COLUMNS = ("landed_at", "file_name")


def processed_table(store: Store, export: ExportSpec) -> Table:
    """Return the table of cleaned posts or comments, with source file and ``records`` count."""
    schema = columns(
        export.processed_schema, landed_at=TIMESTAMP, file_name=TEXT, records=LONG
    )
    return store.side_table(f"processed_{export.folder}", schema, export.key)


def start_raw_file_streams(
    store: Store,
    data_dir: str,
    landing_log: DataFrame | None = None,
    retire: bool = False,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Watch ``raw/posts`` and ``raw/comments``; the file that landed first gives an id its row.

    A file's landing time is its modification time, unless ``landing_log`` has a ``landed_at`` for
    its ``file_name``. With ``retire``, a file is moved to ``retired`` once its records are stored.
    """

    def start_stream(export: ExportSpec) -> StreamingQuery:
        table = processed_table(store, export)
        folder = raw_folder(data_dir, export)

        def upsert_batch(batch_df: DataFrame, label: str) -> None:
            files.check_no_hidden_files(store.spark, folder, ".csv")
            deduplicated_df = materialize_if_large(
                normalize.deduplicate_records(
                    batch_df, export, *_ARRIVAL_ORDER_COLUMNS
                ),
                "arrived",
            )
            incoming_df = deduplicated_df.dropna(subset=export.key)
            stored_df = prefilter_by_keys(table.read(), incoming_df, export.key)
            incoming_df = with_logged_times(incoming_df, landing_log, export.key)
            table.upsert(_get_earliest_versions(incoming_df, stored_df, export), label)
            if retire:
                processed_files = (
                    deduplicated_df.select("file_name").distinct().toLocalIterator()
                )
                archive_raw_files(
                    store.spark,
                    data_dir,
                    export,
                    label,
                    (row[0] for row in processed_files),
                )

        files.make_folder(store.spark, folder)
        raw_stream = csv_files.stream_raw(store.spark, folder, export.raw_schema)
        return for_each_batch(
            store, f"raw-{export.folder}", raw_stream, upsert_batch, every
        )

    return [start_stream(export) for export in normalize.EXPORTS]


def read_first_seen_records(store: Store) -> DataFrame:
    """Union both processed tables under a common schema, distinguished by ``entity``."""

    def read_with_common_schema(export: ExportSpec) -> DataFrame:
        df = processed_table(store, export).read()
        return df.select(
            F.lit(export.entity).alias("entity"),
            F.col(export.key).alias("id"),
            "file_name",
            F.col(export.parent).alias("parent"),
            F.col(export.main_text).alias("clean_text"),
            "score",
            "created_utc",
            F.col("records").alias("records_seen"),
        )

    return reduce(DataFrame.union, map(read_with_common_schema, normalize.EXPORTS))


def _get_earliest_versions(
    incoming_df: DataFrame, stored_df: DataFrame, export: ExportSpec
) -> DataFrame:
    """Return each incoming id's earliest version, stored or new, and its total record count."""
    version = F.struct(
        *_ARRIVAL_ORDER_COLUMNS,
        *(name for name in export.raw_schema.names if name != export.key),
    )
    new_versions = incoming_df.groupBy(export.key).agg(
        F.min(version).alias("new"), F.sum("records").alias("new_records")
    )
    stored_versions = stored_df.select(export.key, version.alias("old"), "records")
    merged_df = new_versions.join(stored_versions, export.key, "left").select(
        export.key,
        F.least("new", "old").alias("first"),
        (F.col("new_records") + F.coalesce("records", F.lit(0))).alias("records"),
    )
    flattened_df = merged_df.select(export.key, "first.*", "records")
    return normalize.with_features(
        flattened_df, export, *_ARRIVAL_ORDER_COLUMNS, "records"
    )
