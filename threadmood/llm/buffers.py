"""Arrow and NumPy buffer utilities, including rebatching to bound Python worker memory."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from threadmood.scaling.workers import register_pickle_by_value

register_pickle_by_value(__name__)

BATCH_BYTES = 1 << 20


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, ending each batch at the row where its ``text`` reaches ``target_bytes``."""
    pending, remaining_bytes = [], target_bytes
    for batch in batches:
        end_offsets = np.cumsum(pc.binary_length(batch["text"]).to_numpy() + 1)
        start, consumed_bytes = 0, 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(end_offsets, consumed_bytes + remaining_bytes)) + 1,
                len(batch),
            )
            pending.append(batch.slice(start, stop - start))
            remaining_bytes -= end_offsets[stop - 1] - consumed_bytes
            start = stop
            consumed_bytes = end_offsets[stop - 1]
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], target_bytes
    if pending:
        yield pa.concat_batches(pending)


def to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their ``len(texts) + 1`` boundary offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from ``data`` and byte ``offsets`` without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_within_segments(sizes: np.ndarray) -> np.ndarray:
    """Return each element's index within its segment: sizes 2 and 3 give 0, 1, 0, 1, 2."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def mix_hash64(keys: np.ndarray) -> np.ndarray:
    """Distribute 64-bit keys uniformly using the bijective SplitMix64 finalizer."""
    keys = (keys ^ (keys >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> 27)) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> 31)


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct 64-bit hashes and each input key's index among them.

    ``sort`` is much faster than ``argsort``, so each key's original index is packed into its low
    bits. The rare keys that differ only in those bits are reordered in a second pass.
    """
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    indexed_keys = keys & ~index_mask | np.arange(len(keys), dtype=np.uint64)
    indexed_keys.sort()
    order = (indexed_keys & index_mask).view(np.int64)
    sorted_keys = keys.take(order)
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        order = order[np.argsort(sorted_keys, kind="stable")]
        sorted_keys = keys.take(order)
    is_first = np.ones(len(keys), bool)
    is_first[1:] = sorted_keys[1:] != sorted_keys[:-1]
    inverse = np.empty(len(keys), np.int32)
    inverse[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return sorted_keys[is_first], inverse
