"""A linear text model: a label's logit is its bias plus the weights of the text's tokens."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmood.functions.text import extract_alpha_tokens
from threadmood.models.base import MAX_TOKENS
from threadmood.scaling.sizes import collect_if_small
from threadmood.scaling.skew import lookup_join
from threadmood.scaling.workers import register_pickle_by_value
from threadmood.schemas import EMOTIONS, SENTIMENTS

register_pickle_by_value(__name__)

# Models with up to this many weights (tens of megabytes) are broadcast; larger ones use a join.
MAX_BROADCAST_WEIGHTS = 1_000_000

# Sentinel token for the rows that hold each label's bias; tokenization can never produce it.
BIAS_TOKEN = "<bias>"
# Used when a model has no bias rows, so that a text with no known tokens is classified as neutral.
DEFAULT_BIAS = {"neutral": 1.0}


class WordWeightModel:
    """A linear model built from the ``name`` rows of a (token, model, label, weight) table.

    Tokens are lower-cased runs of ASCII letters; ``max_tokens=None`` disables truncation.
    """

    def __init__(
        self,
        weights: DataFrame,
        name: str,
        labels: Sequence[str],
        max_tokens: int | None = MAX_TOKENS,
        max_broadcast: int = MAX_BROADCAST_WEIGHTS,
    ):
        self.labels = tuple(labels)
        self._max_tokens = max_tokens
        model_filter = (
            (F.col("model") == name)
            & F.col("label").isin(*self.labels)
            & (F.col("token") != "")
        )
        self._weights = weights.filter(model_filter).select("token", "label", "weight")
        local_weights = collect_if_small(self._weights, max_broadcast)
        sc = weights.sparkSession.sparkContext
        self._lookup = (
            None
            if local_weights is None
            else sc.broadcast(_build_weight_matrix(local_weights, self.labels))
        )

    def with_logits(self, comments: DataFrame) -> DataFrame:
        """Add a ``logits`` column, using broadcast weights (no shuffle) if possible, or a join."""
        if self._lookup is None:
            return self._with_joined_logits(comments)
        lookup = self._lookup
        max_tokens = self._max_tokens

        @F.arrow_udf("array<double>")
        def word_logits(texts: pa.Array) -> pa.Array:
            return _compute_logits(texts, *lookup.value, max_tokens)

        return comments.withColumn("logits", word_logits("body"))

    def _with_joined_logits(self, comments: DataFrame) -> DataFrame:
        bias_df = (
            self._weights.filter(F.col("token") == BIAS_TOKEN)
            .groupBy("label")
            .sum("weight")
        )
        bias = dict(bias_df.collect()) or DEFAULT_BIAS
        label_weights = [
            F.when(F.col("label") == label, F.col("weight")) for label in self.labels
        ]
        token_weights = self._weights.groupBy("token").agg(
            F.array(*map(F.sum, label_weights)).alias("weights")
        )
        token_col = F.explode(extract_alpha_tokens("body", self._max_tokens))
        tokens = comments.select("comment_id", token_col.alias("token"))
        tokens = tokens.withColumn("token", F.lower("token"))
        sums = F.array(*(F.sum(F.get("weights", i)) for i in range(len(self.labels))))
        comment_sums = (
            lookup_join(tokens, token_weights, "token", "inner", spread_by="comment_id")
            .groupBy("comment_id")
            .agg(sums.alias("logits"))
        )
        logits = [
            F.coalesce(F.get("logits", i), F.lit(0.0)) + bias.get(label, 0.0)
            for i, label in enumerate(self.labels)
        ]
        joined = comments.join(comment_sums, "comment_id", "left")
        return joined.select(*comments.columns, F.array(*logits).alias("logits"))


def sentiment_model(weights: DataFrame) -> WordWeightModel:
    """Build the ``sentiment`` model from a weights table."""
    return WordWeightModel(weights, "sentiment", SENTIMENTS)


def emotion_model(
    weights: DataFrame, labels: Sequence[str] = EMOTIONS
) -> WordWeightModel:
    """Build the ``emotion`` model from a weights table."""
    return WordWeightModel(weights, "emotion", labels)


def _build_weight_matrix(
    weights: pa.Table, labels: Sequence[str]
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, the (labels, tokens) weight matrix and the per-label bias."""
    vocabulary = pc.unique(weights["token"])
    label_indices = pc.index_in(weights["label"], value_set=pa.array(labels)).to_numpy()
    token_indices = pc.index_in(weights["token"], value_set=vocabulary).to_numpy()
    matrix = np.zeros((len(labels), len(vocabulary)))
    np.add.at(matrix, (label_indices, token_indices), weights["weight"].to_numpy())
    bias_index = pc.index(vocabulary, BIAS_TOKEN).as_py()
    default_bias = np.array([DEFAULT_BIAS.get(label, 0.0) for label in labels])
    return (
        vocabulary,
        matrix,
        matrix[:, bias_index] if bias_index >= 0 else default_bias,
    )


def _compute_logits(
    texts: pa.Array,
    vocabulary: pa.Array,
    matrix: np.ndarray,
    bias: np.ndarray,
    max_tokens: int | None,
) -> pa.Array:
    tokens = _tokenize(texts)
    if max_tokens is not None:
        tokens = pc.list_slice(tokens, 0, max_tokens)
    token_indices = pc.index_in(tokens.flatten(), value_set=vocabulary)
    text_indices = (
        pc.list_parent_indices(tokens).filter(token_indices.is_valid()).to_numpy()
    )
    vocab_indices = token_indices.drop_null().to_numpy()
    sums = [
        np.bincount(text_indices, weights[vocab_indices], minlength=len(texts))
        for weights in matrix
    ]
    logits = np.column_stack(sums) + bias
    offsets = np.arange(0, logits.size + 1, len(bias), dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, logits.ravel())


def _tokenize(texts: pa.Array) -> pa.Array:
    """Lower-case the batch's ASCII letters, replace all other bytes with spaces, and split."""
    translation_table = np.full(256, ord(" "), dtype=np.uint8)
    letters = np.arange(ord("a"), ord("z") + 1)
    translation_table[letters] = translation_table[letters - ord("a") + ord("A")] = (
        letters
    )
    texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    normalized_data = pa.py_buffer(
        translation_table[np.frombuffer(data, dtype=np.uint8)]
    )
    normalized_texts = pa.Array.from_buffers(
        texts.type, len(texts), [None, offsets, normalized_data], offset=texts.offset
    )
    return pc.ascii_split_whitespace(pc.ascii_trim_whitespace(normalized_texts))
