"""The text model interface, and an adapter that implements it for any Python function."""

from collections.abc import Callable, Sequence
from typing import Protocol

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from threadmood.scaling.workers import register_pickle_by_value

register_pickle_by_value(__name__)

# Default limits on the tokens read per text and on the texts per neural inference batch.
MAX_TOKENS = 512
INFERENCE_BATCH_SIZE = 32

# Texts are deduplicated and sorted by length (to reduce padding) across this many batches.
_BATCHES_PER_SORT = 128

PredictFn = Callable[[list[str]], Sequence[Sequence[float]]]


class TextModel(Protocol):
    """Interface for models that score comments with one logit per label."""

    labels: tuple[str, ...]

    def with_logits(self, comments: DataFrame) -> DataFrame:
        """Add a ``logits`` column, in label order, using each row's ``comment_id`` and ``body``."""


class PythonModel:
    """A model backed by a Python function that maps a list of texts to one row of logits each.

    ``load_fn`` returns that function. It runs on the executors, once per Python worker, and its
    result is cached there.
    """

    def __init__(
        self,
        labels: Sequence[str],
        load_fn: Callable[[], PredictFn],
        batch_size: int = INFERENCE_BATCH_SIZE,
    ):
        self.labels = tuple(labels)
        num_labels = len(self.labels)
        self._logits = predict_batch_udf(
            lambda: _make_length_sorted_predictor(load_fn(), batch_size, num_labels),
            return_type=ArrayType(DoubleType()),
            batch_size=batch_size * _BATCHES_PER_SORT,
        )

    def with_logits(self, comments: DataFrame) -> DataFrame:
        """Add a ``logits`` column; a null body is scored as an empty string."""
        spark = comments.sparkSession
        # Repartition because unscored comments are concentrated in the few newest files, and
        # inference costs far more than a shuffle.
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        num_partitions = max(shuffle_partitions, spark.sparkContext.defaultParallelism)
        repartitioned = comments.repartition(num_partitions, "comment_id")
        return repartitioned.withColumn(
            "logits", self._logits(F.coalesce("body", F.lit("")))
        )


def _make_length_sorted_predictor(
    predict: PredictFn, batch_size: int, num_labels: int
) -> Callable[[np.ndarray], np.ndarray]:
    def predict_all(texts: np.ndarray) -> np.ndarray:
        distinct_texts = sorted(dict.fromkeys(texts), key=len)
        logits_by_text = {}
        for start in range(0, len(distinct_texts), batch_size):
            batch = distinct_texts[start : start + batch_size]
            batch_logits = np.asarray(predict(batch), dtype=np.float64)
            if (
                batch_logits.shape != (len(batch), num_labels)
                or not np.isfinite(batch_logits).all()
            ):
                raise ValueError(
                    f"The model must return {num_labels} finite logits for each text"
                )
            logits_by_text.update(zip(batch, batch_logits))
        return np.array([logits_by_text[text] for text in texts])

    return predict_all
