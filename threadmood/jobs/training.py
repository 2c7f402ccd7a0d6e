"""Train lightweight word-weight models on the stored labels from a more expensive model.

Each model is saved to its own folder and never overwritten, as running jobs may be reading it.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmood import schemas
from threadmood.functions.calendar import as_utc
from threadmood.models.base import MAX_TOKENS
from threadmood.models.word_weights import BIAS_TOKEN, WordWeightModel
from threadmood.operators import terms
from threadmood.operators.scoring import with_sentiment
from threadmood.sources import files, json_lines
from threadmood.sources.parquet import read_table

# Weights are rounded to multiples of this step so that their sums are exact in any order.
_QUANTIZATION_STEP = 2.0**-20


def learn_term_weights(
    comments: DataFrame, model_dir: str, max_tokens: int | None = MAX_TOKENS
) -> DataFrame:
    """Compute, save and return the weight of each term for each sentiment label."""
    weights = terms.compute_term_weights(comments, max_tokens)
    _save_weights(weights, model_dir)
    return weights


def train_classifier(
    comments: DataFrame, model_dir: str, holdout_from: datetime
) -> DataFrame:
    """Train naive Bayes on labelled comments created before ``holdout_from``, and score the rest.

    Texts are not truncated. Writes the model, the returned ``predictions`` and ``agreement`` (how
    often the predictions match the stored labels of the held-out comments) to ``model_dir``.
    """
    spark = comments.sparkSession
    has_valid_label = F.coalesce(
        F.col("pred_label").isin(*schemas.SENTIMENTS), F.lit(False)
    )
    is_training = has_valid_label & (F.col("created_datetime") < as_utc(holdout_from))
    training = comments.filter(is_training)
    weights = (
        terms.compute_term_weights(training)
        .drop("occurrences")
        .unionByName(_compute_log_priors(training))
    )
    _save_weights(weights.withColumn("weight", _quantize(F.col("weight"))), model_dir)

    to_score = comments.filter(~is_training).withColumn(
        "stored_label", F.col("pred_label")
    )
    scored = with_sentiment(to_score, load_classifier(spark, model_dir))
    scored = scored.select("comment_id", "stored_label", *schemas.SENTIMENT_COLUMNS)
    scored.write.parquet(files.join(model_dir, "predictions"))
    predictions = spark.read.schema(scored.schema).parquet(
        files.join(model_dir, "predictions")
    )
    json_lines.write_records(agreement(predictions), files.join(model_dir, "agreement"))
    return predictions


def load_classifier(spark: SparkSession, model_dir: str) -> WordWeightModel:
    """Load a model saved by this module for use in any scoring job."""
    weights = read_table(spark, model_dir, "model_weights")
    return WordWeightModel(weights, "sentiment", schemas.SENTIMENTS, max_tokens=None)


def agreement(predictions: DataFrame) -> DataFrame:
    """Compute accuracy against the stored labels, along with the majority-class ``baseline``."""
    stored_label = F.col("stored_label")
    holdout_count = F.count("stored_label")
    majority_count = F.greatest(
        *(F.count_if(stored_label == label) for label in schemas.SENTIMENTS)
    )
    return predictions.agg(
        holdout_count.alias("held_out"),
        F.try_divide(
            F.count_if(stored_label == F.col("pred_label")), holdout_count
        ).alias("agreement"),
        F.try_divide(majority_count, holdout_count).alias("baseline"),
    )


def _compute_log_priors(training: DataFrame) -> DataFrame:
    """Return one bias row per label, holding its log prior with add-one smoothing."""
    total = F.count("*") + len(schemas.SENTIMENTS)
    log_priors = (
        F.log((F.count_if(F.col("pred_label") == label) + 1) / total).alias(label)
        for label in schemas.SENTIMENTS
    )
    per_label = training.agg(*log_priors).unpivot(
        [], list(schemas.SENTIMENTS), "label", "weight"
    )
    return per_label.withColumn("token", F.lit(BIAS_TOKEN))


def _quantize(weight: Column) -> Column:
    return F.rint(weight / _QUANTIZATION_STEP) * _QUANTIZATION_STEP


def _save_weights(weights: DataFrame, model_dir: str) -> None:
    table = weights.withColumn("model", F.lit("sentiment")).select(
        *schemas.MODEL_WEIGHTS.names
    )
    table.write.parquet(files.join(model_dir, "model_weights.parquet"))
