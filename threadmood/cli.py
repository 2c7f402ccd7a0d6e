"""Collect forum discussions, score their sentiment and generate reports."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from threadmood import schemas
from threadmood.jobs import (
    collection,
    communities,
    exports,
    landing,
    publishing,
    scoring,
    transfer,
)
from threadmood.models.base import TextModel
from threadmood.models.pretrained import onnx_model, transformers_model
from threadmood.models.word_weights import sentiment_model
from threadmood.plans.catalog import all_queries
from threadmood.session import get_session
from threadmood.sources import csv_files, files, json_lines
from threadmood.sources.database import Database
from threadmood.sources.parquet import read_table, stream_table
from threadmood.sources.store import Store
from threadmood.streaming.collection import (
    start_ingest,
    start_top_up,
    topped_up_comments,
)
from threadmood.streaming.raw_files import (
    read_first_seen_records,
    start_raw_file_streams,
)
from threadmood.streaming.requests import current_communities, start_requests
from threadmood.streaming.scoring import scores_table, start_scoring
from threadmood.streaming.summary import current_summary, start_summary
from threadmood.streaming.trends import current_trends, start_trends

_WRITERS = {
    "parquet": lambda df, path: df.write.parquet(path),
    "json": json_lines.write_records,
    "csv": csv_files.write_folder,
}
# Stream name -> (source table, start function, result reader).
_STREAMS = {
    "ingest": ("listing_entries", start_ingest, collection.admitted_posts),
    "comments": ("thread_nodes", start_top_up, topped_up_comments),
    "scoring": (
        "forum_comments",
        start_scoring,
        lambda store: scores_table(store).read(),
    ),
    "trends": ("forum_comments", start_trends, current_trends),
    "summary": ("model_logits", start_summary, current_summary),
    "requests": ("community_requests", start_requests, current_communities),
}

# argparse settings for every command parameter after `spark`. Options are prefixed with "--".
_ARGUMENTS = {
    "store": {"help": "the store's folder"},
    "data": {"help": "the folder of tables or files"},
    "query": {
        "metavar": "query",
        "choices": sorted(all_queries()),
        "help": "see `queries`",
    },
    "stream": {"choices": _STREAMS},
    "names": {"nargs": "+", "help": "community names, exactly as stored"},
    "url": {"help": "a JDBC URL"},
    "name": {"help": "a community's name, exactly as stored"},
    "--model": {"help": "weights:FOLDER, onnx:FOLDER or transformers:NAME"},
    "--model-dir": {"help": "where the query finds or saves a model"},
    "--community": {"help": "report on this community only"},
    "--now": {
        "type": datetime.fromisoformat,
        "help": "end of trends (default: the wall clock)",
    },
    "--tables": {
        "nargs": 3,
        "help": "the database's names for communities, posts and comments",
    },
    "--every": {"help": "keep running at this interval, such as '5 minutes'"},
    "--files-per-batch": {
        "type": int,
        "help": "work through a backlog in batches of this size",
    },
    "--retire": {
        "action": "store_true",
        "help": "move consumed raw files to DATA/retired",
    },
    "--write-back": {
        "action": "store_true",
        "help": "scoring: also label the stored comments",
    },
    "--fields": {
        "nargs": "+",
        "default": (),
        "choices": publishing.DOCUMENT_SCHEMA.names,
    },
    "--depth": {"type": int, "default": collection.DEFAULT_POLICY.depth},
    "--quota": {"type": int, "default": collection.DEFAULT_POLICY.quota},
    "--comments-per-post": {
        "type": int,
        "default": collection.DEFAULT_POLICY.comments_per_post,
    },
}
_COMMANDS: dict[str, Callable[..., DataFrame | None]] = {}


def _register_command(name: str) -> Callable:
    return lambda handler: _COMMANDS.setdefault(name, handler)


@_register_command("init")
def _init(spark, store):
    """Create any missing tables in the store."""
    Store(spark, store).create_missing_tables()


@_register_command("reset")
def _reset(spark, store):
    """Delete all data from the store."""
    Store(spark, store).reset()


@_register_command("compact")
def _compact(spark, store):
    """Compact each of the three tables into a single directory."""
    for table in Store(spark, store).tables:
        table.compact()


@_register_command("add")
def _add(spark, store, names):
    """Register communities."""
    return communities.register(
        Store(spark, store), _build_requests(spark, "add", names)
    )


@_register_command("delete")
def _delete(spark, store, names):
    """Delete communities that have no posts."""
    return communities.delete(
        Store(spark, store), _build_requests(spark, "delete", names)
    )


@_register_command("purge")
def _purge(spark, store, names):
    """Delete communities along with all their posts and comments."""
    return communities.purge(
        Store(spark, store), _build_requests(spark, "delete", names)
    ).filter("purged")


@_register_command("priorities")
def _refresh_priorities(spark, store):
    """Recompute the collection priority tiers."""
    return communities.refresh_priorities(Store(spark, store))


@_register_command("process")
def _process(spark, data):
    """Clean the files in DATA/raw and write the results to DATA/processed."""
    return exports.process_raw_data(spark, data)


@_register_command("load")
def _load(spark, store, data, retire):
    """Load DATA/processed into the store."""
    outcomes_df = exports.load_processed(Store(spark, store), data, retire)
    return outcomes_df.groupBy("entity", "status").count()


@_register_command("fetch")
def _fetch(spark, store, data, depth, quota, comments_per_post):
    """Ingest posts and comments from the JSON Lines files in DATA/listings and DATA/threads."""
    policy = collection.CollectionPolicy(depth, quota, comments_per_post)
    return landing.fetch_from_landing_zone(Store(spark, store), data, policy)


@_register_command("score")
def _score(spark, store, model):
    """Score all unlabelled comments."""
    scored_df = scoring.score_backlog(Store(spark, store), _model(spark, model, store))
    return scored_df.groupBy("pred_label").count()


@_register_command("collect")
def _collect(spark, store, data, model, depth, quota, comments_per_post):
    """Fetch and score every incomplete run in the listing_entries and thread_nodes tables."""
    source_dfs = (
        read_table(spark, data, name) for name in ("listing_entries", "thread_nodes")
    )
    model_and_policy = _model(spark, model, data), collection.CollectionPolicy(
        depth, quota, comments_per_post
    )
    return collection.collection_loop(
        Store(spark, store), *source_dfs, *model_and_policy
    )


@_register_command("export")
def _export(spark, store, data):
    """Export the three tables to DATA as JSON Lines."""
    for table in Store(spark, store).tables:
        transfer.to_json(table, data)


@_register_command("publish")
def _publish(spark, store, data, now):
    """Publish one JSON document per community to DATA."""
    publishing.publish(Store(spark, store), data, now)


@_register_command("look-up")
def _lookup(spark, data, name, fields):
    """Print a community's published document from DATA."""
    try:
        print(json.dumps(publishing.look_up(spark, data, name, *fields)))
    except LookupError as exc:
        raise SystemExit(str(exc)) from None


@_register_command("to-database")
def _to_database(spark, store, url):
    """Sync a database to match the store."""
    return transfer.to_database(Store(spark, store), Database(spark, url))


@_register_command("from-database")
def _from_database(spark, store, url, tables):
    """Sync the store to match a database."""
    transfer.from_database(Store(spark, store), Database(spark, url), tables)


@_register_command("stream")
def _stream(spark, stream, store, data, model, every, files_per_batch, write_back):
    """Run a streaming job on a table's files as they arrive in DATA and show its current result."""
    source_table, start_query, read_result = _STREAMS[stream]
    options = {"every": every}
    if stream == "ingest":
        options["read_nodes"] = lambda: read_table(spark, data, "thread_nodes")
    if stream == "scoring":
        options["write_back"] = write_back
    if stream == "scoring" or (stream in ("ingest", "comments") and model):
        options["model"] = _model(spark, model, data)
    stream_df = stream_table(spark, data, source_table, files_per_batch)
    start_query(Store(spark, store), stream_df, **options).awaitTermination()
    return read_result(Store(spark, store))


@_register_command("watch")
def _watch(spark, store, data, every, retire):
    """Ingest CSV files as they arrive in DATA/raw and show the records cleaned so far."""
    for streaming_query in start_raw_file_streams(
        Store(spark, store), data, retire=retire, every=every
    ):
        streaming_query.awaitTermination()
    return read_first_seen_records(Store(spark, store))


@_register_command("query")
def _query(spark, query, data, community, now, model_dir):
    """Run a predefined query on a store or a directory of tables without modifying it."""
    plan = all_queries()[query]
    signature = inspect.signature(plan)
    if "now" in signature.parameters:
        now = now or datetime.now(UTC)
    options = {"community": community, "now": now, "model_dir": model_dir}
    options = {name: value for name, value in options.items() if value is not None}
    try:
        signature.bind(spark, data, **options)
    except TypeError as exc:
        raise SystemExit(f"{query}: {exc}") from None
    return plan(spark, data, **options)


def _build_requests(
    spark: SparkSession, request_type: str, names: Sequence[str]
) -> DataFrame:
    rows = [
        (index, request_type, name, datetime.now(UTC))
        for index, name in enumerate(names)
    ]
    return spark.createDataFrame(rows, schemas.COMMUNITY_REQUESTS)


def _model(spark: SparkSession, model_spec: str | None, default_dir: str) -> TextModel:
    model_type, _, name_or_path = (model_spec or f"weights:{default_dir}").partition(
        ":"
    )
    if model_type == "weights":
        return sentiment_model(read_table(spark, name_or_path, "model_weights"))
    if model_type == "onnx":
        return onnx_model(spark, name_or_path, schemas.SENTIMENTS)
    if model_type == "transformers":
        return transformers_model(name_or_path, schemas.SENTIMENTS)
    raise SystemExit(f"Unknown kind of model: {model_type}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="threadmood", description=__doc__)
    parser.add_argument(
        "--out", help="write the result to this new folder instead of showing it"
    )
    parser.add_argument("--format", choices=_WRITERS, default="parquet")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("queries", help="List the ready-made queries.")
    for name, handler in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for parameter in list(inspect.signature(handler).parameters)[1:]:
            flag = (
                parameter
                if parameter in _ARGUMENTS
                else "--" + parameter.replace("_", "-")
            )
            subparser.add_argument(flag, **_ARGUMENTS[flag])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command and show or write its result."""
    args = vars(_build_parser().parse_args(argv))
    command, output_path, output_format = (
        args.pop(name) for name in ("command", "out", "format")
    )
    if command == "queries":
        for name, plan in all_queries().items():
            print(f"{name:28}{plan.__doc__}")
        return
    spark = SparkSession.getActiveSession() or get_session()
    if output_path and files.exists(spark, output_path):
        raise SystemExit(f"{output_path} exists already")
    result_df = _COMMANDS[command](spark, **args)
    if result_df is not None and output_path:
        _WRITERS[output_format](result_df, output_path)
    elif result_df is not None:
        result_df.show(truncate=40)
