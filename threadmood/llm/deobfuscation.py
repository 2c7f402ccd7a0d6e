"""Deobfuscate leetspeak, inserted separators and repeated letters with a noisy-channel model.

Each suspicious span is expanded into a lattice in which a character is either read literally or,
at a cost, replaced by a letter it may represent. Viterbi decoding finds the most likely path under
a character language model of the corpus, net of those costs. Other spans are left as they are.
"""

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from statistics import mode

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from threadmood.llm.buffers import to_bytes_and_offsets, rebatch_by_bytes
from threadmood.llm.corpus import null_as_empty
from threadmood.scaling.workers import register_pickle_by_value

register_pickle_by_value(__name__)

# Maps each digit or symbol to the letters it may represent.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "+": "t",
}
# Characters that may be inserted between letters: spaces, punctuation and invisible characters.
SEPARATORS = (
    " .-_*"
    "\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}\N{ZERO WIDTH NON-JOINER}\N{ZERO WIDTH JOINER}"
    "\N{WORD JOINER}\N{ZERO WIDTH NO-BREAK SPACE}"
)
_SEPARATOR_RUN_PATTERN = re.compile(f"([{re.escape(SEPARATORS)}]+)")
# Channel cost, in nats, of each type of obfuscation that a candidate assumes.
LOOK_ALIKE_COST = 1.0
SPACER_COST = 2.0
DOUBLING_COST = 7.0
STRETCHING_COST = 1.0
# The model treats all digits and punctuation as word boundaries. These are the costs of keeping
# one inside a word and of keeping a gap between spaced-out letters.
SIGN_COST, GAP_COST = 5.0, 3.0
# A doubled letter is suspicious below this log probability.
_UNLIKELY_DOUBLE_THRESHOLD = -6.0
# A space is suspicious if removing it raises the log probability by more than this many nats.
_IRREGULAR_BLANK_COST = 10.0
# Spacing is regular if this many gaps are equal within a window of this many on either side.
_MIN_REGULAR_GAPS = 3

# The model's alphabet: the word boundary (0), a to z, and one symbol for all non-ASCII letters.
_NUM_SYMBOLS = 28
_NUM_CONTEXTS = _NUM_SYMBOLS**3
_OTHER, _SPACER, _LOOK_ALIKE, _LETTER = range(4)
_DECODE_CACHE_SIZE = 100_000


def train_character_model(docs: DataFrame) -> np.ndarray:
    """Train a character 4-gram model on the ``text`` column.

    Returns a fixed-size table with the log probability of each symbol given the previous three in
    its word. Orders are interpolated with Witten-Bell smoothing, so an empty corpus gives a
    uniform model.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_NUM_CONTEXTS * _NUM_SYMBOLS, np.int64)
        for batch in rebatch_by_bytes(batches):
            counts += np.bincount(
                _encode_four_grams(batch["text"]), minlength=len(counts)
            )
        ngrams = np.flatnonzero(counts)
        yield pa.record_batch({"gram": ngrams, "count": counts[ngrams]})

    partial_counts = docs.select(null_as_empty("text").alias("text")).mapInArrow(
        count_ngrams, "gram long, count long"
    )
    ngrams, totals = partial_counts.groupBy("gram").sum("count").toArrow().columns
    counts = np.zeros((_NUM_SYMBOLS,) * 4)
    counts.ravel()[ngrams.to_numpy()] = totals.to_numpy()
    probabilities = 1 / _NUM_SYMBOLS
    for num_dropped_axes in (3, 2, 1, 0):
        order_counts = counts.sum(axis=tuple(range(num_dropped_axes)))
        num_types = np.maximum(
            np.count_nonzero(order_counts, axis=-1, keepdims=True), 1
        )
        probabilities = (order_counts + num_types * probabilities) / (
            order_counts.sum(axis=-1, keepdims=True) + num_types
        )
    return np.log(probabilities).ravel().astype(np.float32)


def deobfuscate_texts(
    df: DataFrame, character_model: np.ndarray, filter_pattern: str = ""
) -> DataFrame:
    """Lowercase and deobfuscate ``text``, keeping all rows and columns; null text becomes empty.

    A span is decoded if it contains a letter and also a homoglyph, an unlikely repeated letter, a
    separator inside a word, an unlikely space between letters, or three spaced-out characters.
    Consecutive separators count as one, regardless of their number or type.
    Deobfuscated text that does not match the ``filter_pattern`` regex becomes an empty string.
    """
    broadcast_model = df.sparkSession.sparkContext.broadcast(character_model)
    texts = df.withColumn("text", null_as_empty("text"))
    text_index = texts.columns.index("text")

    def deobfuscate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(broadcast_model.value)
        for batch in rebatch_by_bytes(batches):
            decoded = pa.array(
                map(decoder.restore, batch[text_index].to_pylist()),
                batch[text_index].type,
            )
            filtered = pc.if_else(
                pc.match_substring_regex(decoded, filter_pattern), decoded, ""
            )
            yield batch.set_column(text_index, batch.field(text_index), filtered)

    return texts.mapInArrow(deobfuscate_batches, texts.schema)


class Decoder:
    """Viterbi decoder that deobfuscates text using a character language model."""

    def __init__(self, character_model: np.ndarray):
        self._model = character_model
        self._log_probabilities = memoryview(character_model)
        self._best_reading = lru_cache(_DECODE_CACHE_SIZE)(self.best_reading)
        self._kinds = np.array(
            [chr(code_point).isalpha() * _LETTER for code_point in range(1 << 16)], "u1"
        )
        self._kinds[list(map(ord, HOMOGLYPHS))] = _LOOK_ALIKE
        self._kinds[list(map(ord, SEPARATORS))] = _SPACER

    def restore(self, text: str) -> str:
        """Lowercase the text and decode its suspicious spans."""
        text, parts, prev_end = text.lower(), [], 0
        for start, end in self._suspicious(text):
            parts += text[prev_end:start], self._best_reading(text[start:end])
            prev_end = end
        return "".join([*parts, text[prev_end:]])

    def best_reading(self, span: str) -> str:
        """Decode a span with Viterbi search, keeping the best path for each model context."""
        paths = {0: (0.0, None)}
        for candidates in [*build_lattice(span), [(" ", 0.0)]]:
            next_paths = {}
            for context, (score, backpointer) in paths.items():
                for candidate, cost in candidates:
                    next_context, log_prob = self.advance(context, candidate)
                    if (
                        next_context not in next_paths
                        or score + log_prob - cost > next_paths[next_context][0]
                    ):
                        next_paths[next_context] = score + log_prob - cost, (
                            candidate,
                            backpointer,
                        )
            paths = next_paths
        parts, (_, backpointer) = [], paths[0][1]
        while backpointer:
            candidate, backpointer = backpointer
            parts.append(candidate)
        return "".join(reversed(parts))

    def advance(self, context: int, candidate: str) -> tuple[int, float]:
        """Return the model context after a candidate, and the candidate's log probability."""
        log_prob = 0.0
        for character in candidate:
            symbol = (
                min(ord(character) - ord("a") + 1, _NUM_SYMBOLS - 1)
                if character.isalpha()
                else 0
            )
            if ngram := context * _NUM_SYMBOLS + symbol:
                log_prob += self._log_probabilities[ngram]
            context = ngram % _NUM_CONTEXTS if symbol else 0
        return context, log_prob

    def _suspicious(self, text: str) -> list[list[int]]:
        code_points = np.frombuffer(f"\n\n{text}\n\n".encode("utf-32-le"), np.uint32)
        code_points, char_types, run_indices = _collapse_separators(
            code_points, self._kinds.take(code_points, mode="clip")
        )
        # An exclamation mark is a homoglyph only if a letter follows, possibly after a separator.
        is_letter = char_types == _LETTER
        is_separator = char_types == _SPACER
        continues_word = is_letter[2:-1] | (
            is_separator[2:-1] & (char_types[:-3] < _LOOK_ALIKE)
        )
        char_types[1:-2][(code_points[1:-2] == ord("!")) & ~continues_word] = _OTHER
        is_word_char = char_types >= _LOOK_ALIKE
        is_isolated = is_word_char[1:-1] & ~is_word_char[:-2] & ~is_word_char[2:]
        is_gap = is_separator[2:-2] & is_isolated[:-2] & is_isolated[2:]
        splits_word = (
            is_separator[2:-2]
            & (code_points[2:-2] != ord(" "))
            & is_word_char[1:-3]
            & is_word_char[3:-1]
        )

        symbols = np.minimum(code_points - (ord("a") - 1), _NUM_SYMBOLS - 1) * is_letter
        is_repeat = is_letter[1:] & (code_points[1:] == code_points[:-1])
        is_suspicious = char_types == _LOOK_ALIKE
        ngrams = _encode_with_context(symbols)
        log_probs = self._model.take(ngrams)
        is_suspicious[1:] |= is_repeat & (log_probs[1:] < _UNLIKELY_DOUBLE_THRESHOLD)
        space_indices = np.flatnonzero(
            (code_points[2:-2] == ord(" ")) & is_letter[1:-3] & is_letter[3:-1]
        )
        splits_word[space_indices] = (
            self._gains_without(space_indices + 2, symbols, ngrams, log_probs)
            > _IRREGULAR_BLANK_COST
        )
        is_suspicious[2:] |= is_repeat[1:] & is_repeat[:-1]
        is_suspicious[2:-2] |= splits_word
        is_suspicious[4:-2] |= is_gap[2:] & is_gap[:-2]
        if not is_suspicious.any():
            return []
        is_word_char[2:-2] |= is_gap | splits_word
        spans = np.flatnonzero(is_word_char[1:] != is_word_char[:-1]).reshape(-1, 2) + 1
        needs_decoding = np.logical_or.reduceat(
            [is_suspicious, is_letter], spans[:, 0], axis=1
        ).all(axis=0)
        spans = spans[needs_decoding]
        return (spans + run_indices.searchsorted(spans) - 2).tolist()

    def _gains_without(
        self,
        space_indices: np.ndarray,
        symbols: np.ndarray,
        ngrams: np.ndarray,
        log_probs: np.ndarray,
    ) -> np.ndarray:
        """Return the log probability gained by removing each space.

        Only the next three symbols are rescored, as the model's context is three symbols long.
        """
        contexts = ngrams[space_indices] // _NUM_SYMBOLS
        gains = -log_probs[space_indices]
        for offset in (1, 2, 3):
            next_symbols = symbols[space_indices + offset]
            joined_ngrams = contexts * _NUM_SYMBOLS + next_symbols
            gains += self._model.take(joined_ngrams) - log_probs[space_indices + offset]
            contexts = joined_ngrams % _NUM_CONTEXTS * (next_symbols > 0)
        return gains


def build_lattice(span: str) -> Iterator[list[tuple[str, float]]]:
    """Yield the (candidate, cost) pairs for each run of separators or of a single character.

    The literal text is always the first candidate.
    """
    parts = _SEPARATOR_RUN_PATTERN.split(span)
    segments, separator_runs = parts[::2], parts[1::2]
    gaps = [
        run if len(segments[i]) == len(segments[i + 1]) == 1 else ""
        for i, run in enumerate(separator_runs)
    ]
    yield from _character_candidates(segments[0])
    for i, run in enumerate(separator_runs):
        keep_cost, drop_cost = _separator_costs(gaps, i)
        yield [(run, keep_cost), ("", drop_cost)]
        yield from _character_candidates(segments[i + 1])


def _separator_costs(gaps: list[str], index: int) -> tuple[float, float]:
    """Return the costs of keeping and of dropping the separator run at ``index``.

    ``gaps`` holds the runs between isolated characters, and an empty string for other runs. A gap
    that deviates from regular spacing is probably a word boundary, especially if it is wider.
    """
    nearby_gaps = list(
        filter(
            None,
            gaps[max(index - _MIN_REGULAR_GAPS, 0) : index + _MIN_REGULAR_GAPS + 1],
        )
    )
    if not gaps[index] or len(nearby_gaps) < 2:
        return 0.0, SPACER_COST
    modal_gap = mode(nearby_gaps)
    if gaps[index] == modal_gap or nearby_gaps.count(modal_gap) < _MIN_REGULAR_GAPS:
        return GAP_COST, 0.0
    return 0.0, (
        _IRREGULAR_BLANK_COST if len(gaps[index]) > len(modal_gap) else SPACER_COST
    )


def _character_candidates(segment: str) -> Iterator[list[tuple[str, float]]]:
    for character, group in groupby(segment):
        run = "".join(group)
        literal_cost, substitution_cost = (
            (SIGN_COST, LOOK_ALIKE_COST) if character in HOMOGLYPHS else (0.0, 0.0)
        )
        deletion_cost = DOUBLING_COST if len(run) == 2 else STRETCHING_COST
        yield [(run, literal_cost)] + [
            (letter * repeats, substitution_cost + deletion_cost * (repeats < len(run)))
            for letter in HOMOGLYPHS.get(character, character)
            for repeats in range(1, min(len(run), 2) + 1)
            if letter * repeats != run
        ]


def _collapse_separators(
    code_points: np.ndarray, char_types: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Collapse each separator run to one character.

    A run that contains a space, such as one between sentences, becomes a space. Also returns, for
    each removed separator, the index of its run in the collapsed array.
    """
    is_separator = char_types == _SPACER
    keep_mask = np.ones(len(char_types), bool)
    removed_indices = np.flatnonzero(is_separator[1:] & is_separator[:-1]) + 1
    keep_mask[removed_indices] = False
    collapsed = code_points[keep_mask]
    run_indices = removed_indices - np.arange(1, len(removed_indices) + 1)
    collapsed[run_indices[code_points[removed_indices] == ord(" ")]] = ord(" ")
    return collapsed, char_types[keep_mask], run_indices


def _encode_four_grams(texts: pa.Array) -> np.ndarray:
    """Encode the 4-grams of all texts as integers; consecutive word boundaries count once."""
    lowercased = pc.ascii_lower(texts).cast(pa.string())
    data, _ = to_bytes_and_offsets(pc.binary_join_element_wise(lowercased, "", " "))
    byte_to_symbol = np.zeros(256, np.int32)
    byte_to_symbol[ord("a") : ord("z") + 1], byte_to_symbol[0xC0:] = (
        range(1, 27),
        _NUM_SYMBOLS - 1,
    )
    ngrams = _encode_with_context(byte_to_symbol[data[data & 0xC0 != 0x80]])
    return ngrams[ngrams > 0]


def _encode_with_context(symbols: np.ndarray) -> np.ndarray:
    """Encode each symbol and the previous three as one integer; word boundaries reset the context."""
    padded = np.concatenate([np.zeros(3, symbols.dtype), symbols])
    contexts = padded[:-3]
    for prev_symbols in (padded[1:-2], padded[2:-1]):
        contexts = (contexts * _NUM_SYMBOLS + prev_symbols) * (prev_symbols > 0)
    return contexts * _NUM_SYMBOLS + symbols
