"""Term frequency statistics for labelled comments."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmood.functions.text import extract_alpha_tokens
from threadmood.operators.tallies import filter_labelled
from threadmood.scaling.scratch import materialize
from threadmood.scaling.skew import top_n_per_group
from threadmood.schemas import SENTIMENTS


def find_frequent_terms(comments: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the tokens that make up at least ``min_share`` of each label's ``total_tokens``.

    Counts are exact: partial aggregation before the shuffle is cheaper than a sketch.
    """
    tokens = _explode_tokens(filter_labelled(comments)).groupBy("pred_label", "token")
    counts = materialize(tokens.agg(F.count("*").alias("occurrences")), "term-counts")
    totals = counts.groupBy("pred_label").agg(
        F.sum("occurrences").alias("total_tokens")
    )
    # At most 1 / min_share tokens per label can reach the threshold, so join only those to totals.
    order = [F.desc("occurrences"), "token"]
    top_tokens = top_n_per_group(
        counts, ["pred_label"], order, math.ceil(1 / min_share)
    )
    is_frequent = F.col("occurrences") / F.col("total_tokens") >= min_share
    return top_tokens.drop("place").join(totals, "pred_label").filter(is_frequent)


def compute_term_weights(
    comments: DataFrame, max_tokens: int | None = None
) -> DataFrame:
    """Compute ``occurrences`` and the naive Bayes ``weight`` per ``token`` and sentiment ``label``.

    The weight is the log probability of the token given the label, with add-one smoothing.
    """
    label = F.col("pred_label")
    tokens = _explode_tokens(
        comments.filter(label.isin(*SENTIMENTS)), max_tokens
    ).groupBy("token")
    label_counts = (F.count_if(label == name).alias(name) for name in SENTIMENTS)
    counts = materialize(tokens.agg(*label_counts), "term-counts")
    smoothed_totals = F.struct(
        *(F.sum(F.col(name) + 1).alias(name) for name in SENTIMENTS)
    )
    weights = [
        F.struct(
            F.lit(name).alias("label"),
            F.col(name).alias("occurrences"),
            F.log((F.col(name) + 1) / F.col(f"totals.{name}")).alias("weight"),
        )
        for name in SENTIMENTS
    ]
    with_totals = counts.withColumn("totals", counts.agg(smoothed_totals).scalar())
    return with_totals.select("token", F.inline(F.array(*weights)))


def _explode_tokens(comments: DataFrame, max_tokens: int | None = None) -> DataFrame:
    raw_tokens = comments.select(
        "pred_label", F.explode(extract_alpha_tokens("body", max_tokens)).alias("run")
    )
    return raw_tokens.select("pred_label", F.lower("run").alias("token"))
