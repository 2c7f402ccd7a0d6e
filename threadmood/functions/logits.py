"""Convert an array of logits to probabilities and a predicted label.

The arrays have a known length, so the expressions are unrolled: higher-order functions would
prevent whole-stage code generation.
"""

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_well_formed(logits: Column | str, length: int) -> Column:
    """Return whether the array contains exactly ``length`` values, all finite; never null."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    finite_checks = [F.abs(F.get(logits, index)) < math.inf for index in range(length)]
    return F.coalesce(
        reduce(operator.and_, finite_checks, F.size(logits) == length), F.lit(False)
    )


def softmax(logits: Column | str, length: int) -> list[Column]:
    """Return one softmax probability column per logit."""
    exponentials = _shifted_exponentials(logits, length)
    total = reduce(operator.add, exponentials)
    return [exp / total for exp in exponentials]


def max_probability(logits: Column | str, length: int) -> Column:
    """Return the softmax probability of the largest logit."""
    return 1 / reduce(operator.add, _shifted_exponentials(logits, length))


def argmax_label(logits: Column | str, labels: Sequence[str]) -> Column:
    """Return the label of the largest logit, breaking ties by label order."""
    position = F.array_position(logits, F.array_max(logits)).cast("int")
    return F.get(F.lit(list(labels)), position - 1)


def _shifted_exponentials(logits: Column | str, length: int) -> list[Column]:
    """Return ``exp(logit - max_logit)`` per logit. Subtracting the maximum prevents overflow."""
    max_logit = F.array_max(logits)
    return [F.exp(F.get(logits, index) - max_logit) for index in range(length)]
