"""Sync the communities table with add and delete requests that may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadmood.operators.requests import NEW_COMMUNITY_PRIORITY, compute_net_changes
from threadmood.scaling.sizes import collect_if_small
from threadmood.scaling.skew import lookup_join
from threadmood.schemas import COMMUNITIES, COMMUNITY_REQUESTS, LONG, columns
from threadmood.sources.store import Store
from threadmood.sources.table import Table
from threadmood.streaming.batches import for_each_batch

_MAX_FILTER_NAMES = 200


def request_log(store: Store) -> Table:
    """Return the full request log, kept because a late request can change the effect of later ones."""
    return store.side_table("request_log", COMMUNITY_REQUESTS, cluster_by="name")


def outcomes_table(store: Store) -> Table:
    """Return the table of each requested name's priority (null if absent) and ``added_by`` request."""
    return store.side_table(
        "request_outcomes", columns(COMMUNITIES, added_by=LONG), "name"
    )


def start_requests(
    store: Store, requests: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Recompute the state of each community named in a batch from its full request history."""
    history = request_log(store)
    outcomes = outcomes_table(store)

    def apply_requests(batch_df: DataFrame, label: str) -> None:
        affected_names = history.append(batch_df, label).select("name").distinct()
        communities = store.communities.read()
        net_changes = compute_net_changes(
            _filter_requests_by_name(affected_names, history.read()), store.posts.read()
        )
        resolved_df = outcomes.upsert(
            _resolve_outcomes(net_changes, communities, outcomes.read()), label
        )
        _apply_community_changes(
            store.communities, communities, resolved_df.drop("added_by"), label
        )

    return for_each_batch(store, "requests", requests, apply_requests, every)


def current_communities(store: Store) -> DataFrame:
    """Return the stored communities with ``added_by``, which is null unless a request added the row."""
    added_by_df = outcomes_table(store).read().drop("priority")
    return store.communities.read().join(added_by_df, "name", "left")


def _filter_requests_by_name(names: DataFrame, history: DataFrame) -> DataFrame:
    """Return the requests for ``names``.

    A small set of names uses an IN filter instead of a join, which skips most files when the log
    is sorted by name.
    """
    collected_names = collect_if_small(names.dropna(), _MAX_FILTER_NAMES)
    if collected_names is None:
        return lookup_join(history, names, "name", "inner", spread_by="request_id")
    return history.filter(F.col("name").isin(collected_names["name"].to_pylist()))


def _apply_community_changes(
    table: Table, communities: DataFrame, resolved_df: DataFrame, label: str
) -> None:
    """Upsert only the changed rows, or overwrite the table if a community must be deleted."""
    upserts_df = resolved_df.dropna()
    deletes_df = resolved_df.filter(F.isnull("priority"))
    if not communities.join(deletes_df, "name", "left_semi").isEmpty():
        table.replace(
            communities.join(resolved_df, "name", "left_anti").union(upserts_df), label
        )
    elif not (changed_df := upserts_df.subtract(communities)).isEmpty():
        table.upsert(changed_df, label)


def _resolve_outcomes(
    net_changes: DataFrame, communities: DataFrame, previous_outcomes: DataFrame
) -> DataFrame:
    previous_adds = previous_outcomes.select(
        "name", F.col("added_by").alias("added_earlier_by")
    )
    is_never_deleted = F.isnotnull("priority") & F.isnull("deleted_by")
    is_preexisting = is_never_deleted & F.isnull("added_earlier_by")
    is_same_row = is_never_deleted | (F.col("added_by") == F.col("added_earlier_by"))
    priority = F.coalesce(
        F.when(is_same_row, F.col("priority")),
        F.when(F.isnotnull("added_by"), NEW_COMMUNITY_PRIORITY),
    )
    added_by = F.when(~is_preexisting, F.col("added_by"))
    return (
        net_changes.join(communities, "name", "left")
        .join(previous_adds, "name", "left")
        .select("name", priority.alias("priority"), added_by.alias("added_by"))
    )
