"""Resolve each comment's root and depth by pointer jumping, for trees of any size and depth.

Each comment has a link: an ``ancestor``, the number of ``steps`` to it, and an ``open`` flag that
is true while the link is unresolved. Replacing a link with its ancestor's link doubles the distance
covered, so a chain of length n resolves in log2(n) iterations. Most links are resolved in memory,
within a chunk of a partition; only links that cross chunk boundaries require joins.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmood.functions import forum
from threadmood.models.base import TextModel
from threadmood.operators.scoring import with_sentiment
from threadmood.scaling.pruning import prefilter_by_keys
from threadmood.scaling.scratch import materialize, materialize_if_large
from threadmood.scaling.sizes import fits_broadcast
from threadmood.scaling.skew import lookup_join, deduplicate_by_key
from threadmood.scaling.workers import register_pickle_by_value

register_pickle_by_value(__name__)

# Number of comments a task buffers in memory; may be exceeded by up to one Arrow batch.
ROWS_PER_CHUNK = 500_000


def resolve_roots_and_depths(
    nodes: DataFrame, rows_per_chunk: int = ROWS_PER_CHUNK
) -> DataFrame:
    """Return ``comment_id``, ``post_id``, ``root_id`` and ``depth`` for each comment node.

    Root and depth are null if an ancestor is missing or the parent chain contains a cycle.
    """
    comments = nodes.filter(forum.is_comment()).select(
        "post_id", "id", "parent_id", "position"
    )
    link_columns = [
        F.when(forum.is_root(), F.col("id"))
        .otherwise(forum.parent_comment_id())
        .alias("ancestor"),
        F.when(forum.is_root(), 0).otherwise(1).cast("long").alias("steps"),
        (~forum.is_root()).alias("open"),
    ]
    # Source order keeps replies near their parents; range partitioning splits large trees evenly.
    source_order = ["post_id", "position", "id"]
    initial_links = (
        comments.distinct()
        .repartitionByRange(*source_order)
        .sortWithinPartitions(*source_order)
        .select("post_id", "id", *link_columns)
    )
    locally_resolved = initial_links.mapInArrow(
        lambda batches: _resolve_within_chunks(batches, rows_per_chunk),
        initial_links.schema,
    )
    links = _resolve_across_chunks(materialize(locally_resolved, "tree-links"))
    has_root = ~F.col("open") & F.col("ancestor").isNotNull()
    return links.select(
        F.col("id").alias("comment_id"),
        "post_id",
        F.when(has_root, F.col("ancestor")).alias("root_id"),
        F.when(has_root, F.col("steps")).cast("int").alias("depth"),
    )


def _resolve_within_chunks(
    batches: Iterator[pa.RecordBatch], rows_per_chunk: int
) -> Iterator[pa.RecordBatch]:
    chunk, row_count = [], 0
    for batch in batches:
        chunk.append(batch)
        row_count += batch.num_rows
        if row_count >= rows_per_chunk:
            yield _pointer_jump_batch(pa.concat_batches(chunk))
            chunk, row_count = [], 0
    if chunk:
        yield _pointer_jump_batch(pa.concat_batches(chunk))


def _pointer_jump_batch(links: pa.RecordBatch) -> pa.RecordBatch:
    """Follow each link until it resolves or its ancestor is outside the batch."""
    row_idx = np.arange(links.num_rows)
    ancestor_idx = pc.index_in(links["ancestor"], value_set=links["id"])
    in_same_post = pc.equal(links["post_id"].take(ancestor_idx), links["post_id"])
    can_jump = (
        pc.and_(links["open"], in_same_post)
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
    target_idx = np.where(can_jump, ancestor_idx.fill_null(0), row_idx)
    steps_to_target = can_jump.astype(np.int64)
    for _ in range(links.num_rows.bit_length()):
        steps_to_target = steps_to_target + steps_to_target[target_idx]
        target_idx = target_idx[target_idx]
    targets = links.take(target_idx)
    steps = pc.add(targets["steps"], steps_to_target)
    columns = [
        links["post_id"],
        links["id"],
        targets["ancestor"],
        steps,
        targets["open"],
    ]
    return pa.record_batch(columns, schema=links.schema)


def _resolve_across_chunks(links: DataFrame) -> DataFrame:
    """Pointer-jump with joins until no more links resolve; any left open lead into a cycle."""
    is_open = F.col("open")
    resolved = links.filter(~is_open)
    active = materialize_if_large(links.filter(is_open), "tree-links")
    open_count = active.count()
    if not open_count:
        return links
    resolved_lookup = (
        resolved
        if fits_broadcast(resolved)
        else _filter_referenced_links(resolved, active)
    )
    prev_open_count = None
    while open_count and open_count != prev_open_count:
        updated = _pointer_jump_step(
            active.filter(is_open), active.unionByName(resolved_lookup)
        )
        active = materialize(updated.unionByName(active.filter(~is_open)), "tree-links")
        prev_open_count = open_count
        open_count = active.filter(is_open).count()
    return resolved.unionByName(active)


def _filter_referenced_links(resolved: DataFrame, active: DataFrame) -> DataFrame:
    """Return the resolved links referenced by open links; later iterations cannot reach others."""
    ancestor_keys = active.select("post_id", F.col("ancestor").alias("id")).distinct()
    candidates = prefilter_by_keys(resolved, ancestor_keys, "post_id", "id")
    return materialize(
        candidates.join(ancestor_keys, ["post_id", "id"]), "tree-anchors"
    )


def _pointer_jump_step(links: DataFrame, lookup: DataFrame) -> DataFrame:
    ancestor_links = lookup.select(
        "post_id",
        F.col("id").alias("via"),
        F.struct("ancestor", "steps", "open").alias("onward"),
    )
    source_links = links.withColumnRenamed("ancestor", "via")
    return lookup_join(
        source_links, ancestor_links, ["post_id", "via"], "left", spread_by="id"
    ).select(
        "post_id",
        "id",
        "onward.ancestor",
        (F.col("steps") + F.col("onward.steps")).alias("steps"),
        F.coalesce("onward.open", F.lit(False)).alias("open"),
    )


def compute_branch_sentiment(nodes: DataFrame, model: TextModel) -> DataFrame:
    """Return each root comment's label with the count, depth and sentiment of its descendants."""
    with_body = nodes.filter(forum.is_comment() & F.col("body").isNotNull())
    texts = deduplicate_by_key(
        with_body.select(F.col("id").alias("comment_id"), "body"), "comment_id"
    )
    scores = with_sentiment(texts, model).select(
        "comment_id", "negative_score", "pred_label"
    )
    scored_nodes = (
        resolve_roots_and_depths(nodes)
        .dropna(subset="root_id")
        .join(scores, "comment_id", "left")
    )
    is_reply = F.col("depth") > 0
    label = F.col("pred_label")
    return scored_nodes.groupBy("root_id", "post_id").agg(
        F.max(F.when(~is_reply, label)).alias("root_label"),
        F.count_if(is_reply).alias("replies"),
        F.max("depth").alias("max_depth"),
        F.count_if(is_reply & (label == "positive")).alias("positive_replies"),
        F.count_if(is_reply & (label == "negative")).alias("negative_replies"),
        F.avg(F.when(is_reply, F.col("negative_score"))).alias("avg_reply_negative"),
    )
