"""Distributed key lookups for corpora with too many keys to shuffle one row per key.

The corpus is stored in blocks of a few megabytes. Each block deduplicates its keys and packs
those in the same hash range into one request row. Spark groups the requests by range (shard), and
each shard responds in request order. Responses can therefore omit the keys, and Spark cogroups
them with their source block. This costs about 7 bytes per distinct key per block.

When there are so many shards that a row would hold only a few keys, requests are first grouped by
wider ranges into salted slices, as in a tree aggregation. Each slice merges duplicate keys and
forwards its requests as a new block. This keeps rows full and groups small at any scale, even with
hot keys. Slices store a copy of their requests, so only a few ranges are processed at a time.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmood.llm.buffers import factorize_keys, sizes_to_offsets, rebatch_by_bytes
from threadmood.llm.steps import materialize, materialize_with_cleanup
from threadmood.scaling.workers import register_pickle_by_value

register_pickle_by_value(__name__)

KEYS_PER_SHARD = 1_000_000
MIN_KEYS_PER_ROW = 64
NUM_WAVES = 4
REQUEST_SCHEMA = "block long, shard long, payload binary, routes binary"
_RESPONSE_SCHEMA = "block long, shard long, payload binary"
_ARRAYS_SCHEMA = "arrays array<binary>"
_SENDER_DTYPE = np.dtype([("block", "i8"), ("shard", "i8"), ("size", "i8")])

# A block's arrays and the responses to its earlier requests, each serialized with `pack`.
PackedArrays = Sequence[bytes]
Responses = Sequence[PackedArrays]


class Lookup(NamedTuple):
    """The request and response dtypes of a lookup, and the callbacks that resolve it."""

    question: np.dtype
    reply: np.dtype
    # Merges requests with the same key; also returns each request's index in the merged array.
    merge: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
    # Returns a response per merged request in a shard, and a count to sum across all shards.
    respond: Callable[[np.ndarray], tuple[np.ndarray, int]]
    # Derives each original request's response from the request, its merged form and that response.
    share: Callable[..., np.ndarray] = lambda questions, merged, responses: responses


class ShardLayout(NamedTuple):
    """A routing tree with ``count`` shards, ``hops`` levels and ``fan_out`` ranges per node."""

    count: int
    fan_out: int
    hops: int

    @property
    def span(self) -> int:
        """The number of shards covered by each range of the next hop."""
        return self.fan_out ** (self.hops - 1)


def pack(records: np.ndarray) -> bytes:
    """Byte-shuffle and compress fixed-size records, so unused high bytes compress away."""
    byte_matrix = (
        np.ascontiguousarray(records)
        .view(np.uint8)
        .reshape(len(records), records.itemsize)
    )
    return zstandard.compress(byte_matrix.T.ravel(), 1)


def unpack(dtype: np.dtype, *payloads: bytes) -> np.ndarray:
    """Decompress payloads produced by ``pack`` and concatenate their records in order."""
    width = np.dtype(dtype).itemsize
    buffers = [
        np.frombuffer(zstandard.decompress(payload), np.uint8) for payload in payloads
    ]
    columns = np.hstack(
        [np.empty((width, 0), np.uint8), *(b.reshape(width, -1) for b in buffers)]
    )
    return columns.T.ravel().view(dtype)


def make_records(dtype: np.dtype, *fields: np.ndarray) -> np.ndarray:
    """Build a structured array from one array per field."""
    records = np.empty(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields, strict=True):
        records[name] = values
    return records


def add_up(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group records by their first field, ``key``, in ascending order and sum the other fields."""
    keys, inverse = factorize_keys(records["key"])
    sums = np.zeros((len(records.dtype) - 1, len(keys)), np.int64)
    for total, name in zip(sums, records.dtype.names[1:]):
        if records[name].any():
            np.add.at(total, inverse, records[name])
    return make_records(records.dtype, keys, *sums), inverse


def encode_blocks(
    texts: DataFrame,
    encode: Callable[[pa.RecordBatch], tuple[dict, list]],
    totals_schema: str,
    size: int,
) -> DataFrame:
    """Apply ``encode`` to every ``size`` bytes of text, giving one row of totals and ``arrays``."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, size):
            totals, arrays = encode(batch)
            yield pa.RecordBatch.from_pylist(
                [totals | {"arrays": list(map(pack, arrays))}]
            )

    return texts.mapInArrow(encode_partition, f"{totals_schema}, {_ARRAYS_SCHEMA}")


def materialize_blocks(encoded: DataFrame) -> DataFrame:
    """Assign block IDs and materialize the blocks so they stay stable across task retries."""
    return materialize(
        encoded.withColumn("block", F.monotonically_increasing_id()), "blocks"
    )


def plan_shards(
    blocks: DataFrame, num_keys: int, keys_per_shard: int = KEYS_PER_SHARD
) -> ShardLayout:
    """Choose enough shards to stay within ``keys_per_shard`` and keep all cores busy."""
    min_shards = num_keys // keys_per_shard + 1
    num_shards = max(
        min_shards, 2 * blocks.sparkSession.sparkContext.defaultParallelism
    )
    max_fan_out = max(
        min(num_keys // max(blocks.count(), 1), keys_per_shard) // MIN_KEYS_PER_ROW, 16
    )
    hops = (
        1 if min_shards <= max_fan_out else math.ceil(math.log(num_shards, max_fan_out))
    )
    return ShardLayout(num_shards, math.ceil(num_shards ** (1 / hops)), hops)


def route_requests(
    block: int, records: np.ndarray, sorted_keys: np.ndarray, shards: ShardLayout
) -> pa.Table:
    """Range-partition a block's records by uniformly hashed key into ``REQUEST_SCHEMA`` rows."""
    routes = ((sorted_keys >> 32) * np.uint64(shards.count)) >> 32
    return _build_request_table(block, records, routes.astype(np.int64), shards.span)


def build_requests(
    blocks: DataFrame, request_fn: Callable[[int, PackedArrays], pa.Table]
) -> DataFrame:
    """Build ``REQUEST_SCHEMA`` rows for all blocks, for lookups that need no earlier response."""

    def build_partition_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, arrays in zip(batch["block"], batch["arrays"]):
                yield from request_fn(block.as_py(), arrays.as_py()).to_batches()

    return blocks.select("block", "arrays").mapInArrow(
        build_partition_requests, REQUEST_SCHEMA
    )


def answer(
    questions: DataFrame, lookup: Lookup, shards: ShardLayout
) -> tuple[DataFrame, int]:
    """Run the lookup and return the materialized responses and the sum of the per-shard counts."""
    if shards.hops == 1:
        return _lookup_directly(questions, lookup)
    wave_totals = []

    def run_waves() -> DataFrame:
        requests = materialize(questions, "questions")
        responses = []
        for wave in range(NUM_WAVES):
            wave_requests = requests.filter(F.col("shard") % NUM_WAVES == wave)
            wave_responses, total = _lookup_in_slices(wave_requests, lookup, shards)
            responses.append(wave_responses)
            wave_totals.append(total)
        return reduce(DataFrame.union, responses)

    return materialize_with_cleanup(questions.sparkSession, run_waves, "replies"), sum(
        wave_totals
    )


def map_blocks_with_responses(
    blocks: DataFrame,
    responses: Sequence[DataFrame],
    map_fn: Callable[[int, PackedArrays, Responses], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``map_fn`` to each block's ID, arrays and payloads from each response DataFrame."""

    def map_block(block_group: pa.Table, response_group: pa.Table) -> pa.Table:
        by_topic = [[] for _ in range(num_topics)]
        for response in response_group.sort_by("shard").to_pylist():
            by_topic[response["topic"]].append(response["payload"])
        return map_fn(
            block_group["block"][0].as_py(), block_group["arrays"][0].as_py(), by_topic
        )

    num_topics = len(responses)
    tagged = (
        df.withColumn("topic", F.lit(topic)) for topic, df in enumerate(responses)
    )
    grouped_responses = reduce(DataFrame.unionByName, tagged).groupBy("block")
    grouped_blocks = blocks.select("block", "arrays").groupBy("block")
    return grouped_blocks.cogroup(grouped_responses).applyInArrow(map_block, schema)


def _lookup_directly(questions: DataFrame, lookup: Lookup) -> tuple[DataFrame, int]:
    def resolve_shard(requests: pa.Table) -> pa.Table:
        senders, records = _unpack_requests(requests, lookup)
        merged, inverse = lookup.merge(records)
        responses, total = lookup.respond(merged)
        rows = _build_response_table(
            senders,
            lookup.share(records, merged.take(inverse), responses.take(inverse)),
        )
        return rows.append_column(
            "tally", pa.array([total] + [0] * (len(rows) - 1), pa.int64())
        )

    responses = questions.groupBy("shard").applyInArrow(
        resolve_shard, f"{_RESPONSE_SCHEMA}, tally long"
    )
    responses = materialize(responses, "replies")
    return responses.drop("tally"), responses.agg(F.sum("tally")).first()[0] or 0


def _lookup_in_slices(
    questions: DataFrame, lookup: Lookup, shards: ShardLayout
) -> tuple[DataFrame, int]:
    """Salt each range into as many slices as it has shards, then merge and forward per slice."""
    if shards.hops == 1:
        return _lookup_directly(questions, lookup)
    next_layout, total = shards._replace(hops=shards.hops - 1), 0

    def pack_slice(requests: pa.Table) -> pa.Table:
        arrays = *_unpack_requests(requests, lookup), unpack(
            np.int64, *requests["routes"].to_pylist()
        )
        return pa.table({"arrays": [list(map(pack, arrays))]})

    def merge_by_route(
        arrays: PackedArrays,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        merged, inverse = lookup.merge(unpack(lookup.question, arrays[1]))
        routes = np.empty(len(merged), np.int64)
        routes[inverse] = unpack(np.int64, arrays[2])
        order = np.argsort(routes, kind="stable")
        return merged[order], routes[order], np.argsort(order)[inverse]

    def forward_requests(block: int, arrays: PackedArrays) -> pa.Table:
        merged, routes, _ = merge_by_route(arrays)
        return _build_request_table(block, merged, routes, next_layout.span)

    def scatter_responses(
        _: int, arrays: PackedArrays, responses: Responses
    ) -> pa.Table:
        merged, _, inverse = merge_by_route(arrays)
        requests = unpack(lookup.question, arrays[1])
        merged_responses = unpack(lookup.reply, *responses[0])
        sender_responses = lookup.share(
            requests, merged.take(inverse), merged_responses.take(inverse)
        )
        return _build_response_table(unpack(_SENDER_DTYPE, arrays[0]), sender_responses)

    def compute_responses() -> DataFrame:
        nonlocal total
        salted = questions.withColumn(
            "salt", F.pmod(F.xxhash64("block"), F.lit(shards.span))
        )
        slices = materialize_blocks(
            salted.groupBy("shard", "salt").applyInArrow(pack_slice, _ARRAYS_SCHEMA)
        )
        responses, total = answer(
            build_requests(slices, forward_requests), lookup, next_layout
        )
        return map_blocks_with_responses(
            slices, [responses], scatter_responses, _RESPONSE_SCHEMA
        )

    return (
        materialize_with_cleanup(questions.sparkSession, compute_responses, "replies"),
        total,
    )


def _build_request_table(
    block: int, records: np.ndarray, routes: np.ndarray, span: int
) -> pa.Table:
    """Build one row per range of ``span`` shards; ``routes`` is each record's shard, sorted."""
    starts = np.flatnonzero(np.diff(routes // span, prepend=-1))

    def pack_by_range(values: np.ndarray) -> pa.Array:
        return pa.array(map(pack, np.split(values, starts)[1:]), pa.binary())

    return pa.table(
        {
            "block": np.full(len(starts), block, np.int64),
            "shard": routes[starts] // span,
            "payload": pack_by_range(records),
            "routes": (
                pack_by_range(routes)
                if span > 1
                else pa.nulls(len(starts), pa.binary())
            ),
        }
    )


def _unpack_requests(
    requests: pa.Table, lookup: Lookup
) -> tuple[np.ndarray, np.ndarray]:
    """Return a group's senders with their request counts, and the concatenated requests."""
    parts = [
        unpack(lookup.question, payload.as_py()) for payload in requests["payload"]
    ]
    sender_ids = requests["block"].to_numpy(), requests["shard"].to_numpy()
    return make_records(
        _SENDER_DTYPE, *sender_ids, np.array(list(map(len, parts)))
    ), np.concatenate(parts)


def _build_response_table(senders: np.ndarray, responses: np.ndarray) -> pa.Table:
    payloads = map(pack, np.split(responses, sizes_to_offsets(senders["size"])[1:-1]))
    sender_ids = {name: senders[name].copy() for name in ("block", "shard")}
    return pa.table(sender_ids | {"payload": pa.array(payloads, pa.binary())})
