"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from threadmood.llm.buffers import (
    to_bytes_and_offsets,
    to_binary_array,
    sizes_to_offsets,
    positions_within_segments,
    rebatch_by_bytes,
)
from threadmood.llm.corpus import get_document_texts
from threadmood.scaling.workers import register_pickle_by_value

register_pickle_by_value(__name__)

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_TOKEN_ID_DTYPE = np.dtype("<u4")
_MEMO_BYTES = 64 << 20
_WORDS_PER_CALL = 1000


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = 2048,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split into pieces of up to ``capacity`` ids.

    Only documents that exceed ``capacity`` are split, and only their first piece may be partial.
    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset), ``length`` and ``ids``
    (little-endian 32-bit integers). ``tokenizer_file`` is a ``tokenizers`` library definition that
    is read on the driver; it defaults to ``$TOKENIZER_DIR/byte_bpe_50k.json``.

    Null or empty text yields only ``end_id``. Rows with a null ``doc_id`` are dropped, duplicate
    ids are deduplicated by keeping the maximum text, and other columns are ignored.
    """
    path = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        {"json": path.read_text(encoding="utf-8")}
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            # Workers reuse the broadcast value across tasks, so the encoder's word cache persists.
            if "encoder" not in tokenizer_bc.value:
                tokenizer_bc.value["encoder"] = CachingEncoder(
                    tokenizer_bc.value["json"]
                )
            ids, offsets = tokenizer_bc.value["encoder"].encode(batch["text"])
            terminated_ids = np.insert(ids, offsets[1:], end_id)
            yield _split_into_pieces(
                batch["doc_id"].to_numpy(),
                terminated_ids,
                np.diff(offsets) + 1,
                capacity,
            )
            pa.default_memory_pool().release_unused()

    return get_document_texts(docs).mapInArrow(tokenize, PIECES_SCHEMA)


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per word when doing so cannot change the output."""

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault(
            "TOKENIZERS_PARALLELISM", "false"
        )  # Spark runs one task per core
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._is_wordwise = _never_merges_across_spaces(json.loads(tokenizer_json))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the ``len(texts) + 1`` offsets delimiting them."""
        if not self._is_wordwise:
            ids_per_text = [self._ids([text.as_py()]) for text in texts]
            return np.fromiter(
                chain.from_iterable(ids_per_text), _TOKEN_ID_DTYPE
            ), sizes_to_offsets(list(map(len, ids_per_text)))
        data, text_offsets = to_bytes_and_offsets(texts)
        word_offsets = _find_word_offsets(data, text_offsets)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids = self._ids_of_words(words.dictionary).take(words.indices)
        first_word_indices = np.searchsorted(word_offsets, text_offsets)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[first_word_indices]

    def _ids_of_words(self, words: pa.Array) -> pa.LargeListArray:
        if self._words.nbytes + self._word_ids.nbytes > _MEMO_BYTES:
            self._forget()
        input_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices.drop_null()] = np.flatnonzero(
            input_indices.is_valid()
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        texts = new_words.cast(pa.string())
        batches = (
            texts.slice(start, _WORDS_PER_CALL)
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        )
        ids = np.fromiter(
            chain.from_iterable(self._ids(batch.to_pylist()) for batch in batches),
            _TOKEN_ID_DTYPE,
        )
        # Each character of a byte-level token is one byte, so token lengths give word boundaries.
        offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), to_bytes_and_offsets(new_words)[1]
        )
        self._words = pa.concat_arrays([self._words, new_words])
        new_ids = pa.LargeListArray.from_arrays(offsets, ids)
        self._word_ids = pa.concat_arrays([self._word_ids, new_ids])
        return self._word_ids.take(cache_indices)

    def _ids(self, segments: list[str]) -> list[int]:
        options = {"is_pretokenized": True, "add_special_tokens": False}
        return self._tokenizer.encode_batch_fast([segments], **options)[0].ids

    def _forget(self) -> None:
        self._words = pa.array([], pa.binary())
        self._word_ids = pa.array([], pa.large_list(pa.uint32()))


def _never_merges_across_spaces(config: dict) -> bool:
    """Return whether this is plain byte-level BPE, which splits at each word's leading space."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["model"].get("continuing_subword_prefix")
        and not config["model"].get("end_of_word_suffix")
        and all(
            all("!" <= char <= "~" and char not in ".," for char in token["content"])
            and not (token["lstrip"] or token["rstrip"])
            for token in config["added_tokens"]
        )
    )


def _find_word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the text boundaries plus offsets where the pre-tokenizer is guaranteed to split."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    is_visible = (data > ord(" ")) & (data <= ord("~"))
    is_newline = data == ord("\n")
    is_space = data == ord(" ")
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_period_or_comma = (data == ord(".")) | (data == ord(","))
    is_boundary[:-2] |= is_space[:-1] & is_letter[1:] & ~is_boundary[1:-1]
    is_boundary[1:-1] |= is_visible[:-1] & (is_space | is_newline)[1:]
    is_boundary[1:-1] |= is_letter[:-1] & is_period_or_comma[1:]
    is_boundary[2:-1] |= is_visible[:-2] & is_newline[1:-1] & is_letter[2:]
    return np.flatnonzero(is_boundary)


def _split_into_pieces(
    doc_ids: np.ndarray, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    piece_index = positions_within_segments(piece_counts)
    end = (
        np.repeat(doc_lengths - (piece_counts - 1) * capacity, piece_counts)
        + piece_index * capacity
    )
    length = np.minimum(end, capacity)
    return pa.record_batch(
        {
            "doc_id": np.repeat(doc_ids, piece_counts),
            "piece": piece_index.astype(np.int32),
            "start": end - length,
            "length": length,
            "ids": to_binary_array(
                ids.astype(_TOKEN_ID_DTYPE, copy=False),
                sizes_to_offsets(length) * _TOKEN_ID_DTYPE.itemsize,
            ),
        }
    )
