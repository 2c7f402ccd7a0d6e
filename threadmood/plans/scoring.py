"""Queries for comment scoring, model training and model comparison."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmood.jobs import scoring as scoring_jobs
from threadmood.jobs import training
from threadmood.models.base import TextModel
from threadmood.models.pretrained import onnx_model
from threadmood.models.word_weights import emotion_model, sentiment_model
from threadmood.operators import scoring
from threadmood.plans.inputs import (
    SNAPSHOT_TIME,
    read_posts_and_comments,
    read_comments,
)
from threadmood.scaling.scratch import create_scratch_folder
from threadmood.schemas import SENTIMENT_COLUMNS, SENTIMENTS
from threadmood.sources.parquet import read_table
from threadmood.sources.store import Store

HOLDOUT_START = SNAPSHOT_TIME - timedelta(days=7)


def score_backlog(
    spark: SparkSession, data_dir: str, model: TextModel | None = None
) -> DataFrame:
    """Score unlabelled comments in a working copy of the store and return all comments."""
    store = Store.working_copy(spark, data_dir)
    model = model or sentiment_model(_weights(spark, data_dir))
    scoring_jobs.score_backlog(store, model, "newly_scored")
    return _read_sentiment_with_write_flag(store, "newly_scored")


def apply_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge model outputs into a working copy of the store and return all comments."""
    store = Store.working_copy(spark, data_dir)
    scoring_jobs.merge_model_outputs(
        store, read_table(spark, data_dir, "model_logits"), "updated"
    )
    return _read_sentiment_with_write_flag(store, "updated")


def scoring_batches(
    spark: SparkSession, data_dir: str, batch_size: int = scoring.BATCH_SIZE
) -> DataFrame:
    """Split the unlabelled backlog into batches, one per scoring cycle."""
    return scoring.scoring_batches(read_comments(spark, data_dir), batch_size)


def logits_to_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert logits to probabilities and a predicted label, flagging malformed outputs."""
    return scoring.decode_outputs(read_table(spark, data_dir, "model_logits"))


def compare_sentiment_models(
    spark: SparkSession, data_dir: str, model: TextModel | None = None
) -> DataFrame:
    """Compare a candidate model's predictions with the stored labels before switching models."""
    model = model or sentiment_model(_weights(spark, data_dir))
    return scoring.compare_with_stored_labels(read_comments(spark, data_dir), model)


def score_emotions(
    spark: SparkSession, data_dir: str, model: TextModel | None = None
) -> DataFrame:
    """Compute emotion scores for every comment, with one column per model label."""
    model = model or emotion_model(_weights(spark, data_dir))
    return scoring.compute_emotion_scores(read_comments(spark, data_dir), model)


def emotion_trend(
    spark: SparkSession, data_dir: str, model: TextModel | None = None
) -> DataFrame:
    """Compute the monthly distribution of comments' top-scoring emotions per community."""
    model = model or emotion_model(_weights(spark, data_dir))
    return scoring.compute_emotion_trend(
        *read_posts_and_comments(spark, data_dir), model
    )


def pretrained_sentiment(
    spark: SparkSession, data_dir: str, model_dir: str
) -> DataFrame:
    """Score every comment with an ONNX classifier whose logits are negative, neutral, positive."""
    model = onnx_model(spark, model_dir, SENTIMENTS)
    scored_df = scoring.with_sentiment(read_comments(spark, data_dir), model)
    return scored_df.select("comment_id", *SENTIMENT_COLUMNS)


def pretrained_emotions(
    spark: SparkSession, data_dir: str, model_dir: str
) -> DataFrame:
    """Score every comment with an ONNX classifier, using the labels from its config."""
    return score_emotions(spark, data_dir, onnx_model(spark, model_dir))


def learn_term_weights(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Fit per-sentiment term weights on the stored labels and save them as a model."""
    model_dir = model_dir or create_scratch_folder(spark, "model")
    return training.learn_term_weights(read_comments(spark, data_dir), model_dir)


def train_sentiment_classifier(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    holdout_from: datetime = HOLDOUT_START,
) -> DataFrame:
    """Train a lightweight classifier on stored labels, then score the holdout set and backlog."""
    model_dir = model_dir or create_scratch_folder(spark, "model")
    return training.train_classifier(
        read_comments(spark, data_dir), model_dir, holdout_from
    )


def _weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_weights")


def _read_sentiment_with_write_flag(store: Store, label: str) -> DataFrame:
    """Read each comment's sentiment, plus a boolean ``label`` column marking that write's rows."""
    write_flag = (F.col("written_by") == label).alias(label)
    return store.comments.read(with_label=True).select(
        "comment_id", *SENTIMENT_COLUMNS, write_flag
    )
