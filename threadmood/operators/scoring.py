"""Apply text models to comments and convert logits into scores and labels."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadmood.functions import logits as logit_math
from threadmood.functions.calendar import utc_date
from threadmood.models.base import TextModel
from threadmood.operators import tallies
from threadmood.scaling.ordering import with_row_index
from threadmood.schemas import SCORE_COLUMNS, SENTIMENTS

# Number of comments per scoring batch.
BATCH_SIZE = 512


def sentiment_columns(logits: Column | str = "logits") -> dict[str, Column]:
    """Build the score and ``pred_label`` columns from negative, neutral and positive logits."""
    scores = dict(zip(SCORE_COLUMNS, logit_math.softmax(logits, len(SENTIMENTS))))
    return scores | {"pred_label": logit_math.argmax_label(logits, SENTIMENTS)}


def with_sentiment(comments: DataFrame, model: TextModel) -> DataFrame:
    """Score each comment's ``body`` with the model and set all four sentiment columns."""
    if tuple(model.labels) != SENTIMENTS:
        raise ValueError(
            f"A sentiment model has the labels {SENTIMENTS}, not {model.labels}"
        )
    return model.with_logits(comments).withColumns(sentiment_columns()).drop("logits")


def filter_unlabelled(comments: DataFrame) -> DataFrame:
    """Return comments with a null ``pred_label``, regardless of their scores."""
    return comments.filter(F.col("pred_label").isNull())


def scoring_batches(comments: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Assign unlabelled comments a 1-based ``batch_no`` in ``comment_id`` order."""
    pending = with_row_index(
        filter_unlabelled(comments).select("comment_id", "body"), "comment_id"
    )
    batch_no = F.floor(F.col("row_index") / batch_size) + 1
    return pending.select("comment_id", "body", batch_no.alias("batch_no"))


def decode_outputs(outputs: DataFrame) -> DataFrame:
    """Decode distinct scoring service outputs into scores and a label, null unless ``is_valid``."""
    is_valid = logit_math.is_well_formed("logits", len(SENTIMENTS))
    cleaned = outputs.withColumn("logits", F.when(is_valid, F.col("logits"))).distinct()
    return cleaned.select(
        "prediction_id",
        "comment_id",
        F.col("logits").isNotNull().alias("is_valid"),
        *(column.alias(name) for name, column in sentiment_columns().items()),
    )


def get_latest_predictions(outputs: DataFrame) -> DataFrame:
    """Return the ``prediction_id`` and sentiment columns of each comment's latest valid output."""
    # Aggregating three scalars instead of one array keeps this a hash aggregation.
    latest_logits = [
        F.max_by(F.get("logits", i), "prediction_id") for i in range(len(SENTIMENTS))
    ]
    return (
        outputs.filter(logit_math.is_well_formed("logits", len(SENTIMENTS)))
        .groupBy("comment_id")
        .agg(
            F.max("prediction_id").alias("prediction_id"),
            F.array(*latest_logits).alias("logits"),
        )
        .withColumns(sentiment_columns())
        .drop("logits")
    )


def compare_with_stored_labels(comments: DataFrame, model: TextModel) -> DataFrame:
    """Build a confusion matrix of stored labels against the given model's predictions."""
    stored = tallies.filter_labelled(comments).select(
        "comment_id",
        "body",
        F.col("pred_label").alias("stored_label"),
        F.col("positive_score").alias("stored_positive"),
    )
    score_diff = F.abs(F.col("stored_positive") - F.col("positive_score"))
    label_pairs = (
        with_sentiment(stored, model)
        .groupBy("stored_label", F.col("pred_label").alias("model_label"))
        .agg(
            F.count("*").alias("comments_count"),
            F.avg(score_diff).alias("avg_positive_gap"),
        )
    )
    stored_label_total = F.sum("comments_count").over(
        Window.partitionBy("stored_label")
    )
    return label_pairs.select(
        "stored_label",
        "model_label",
        "comments_count",
        tallies.percent("comments_count", stored_label_total).alias("pct_of_stored"),
        "avg_positive_gap",
    )


def compute_emotion_scores(comments: DataFrame, model: TextModel) -> DataFrame:
    """Return ``comment_id`` and one probability column per model label."""
    scores = logit_math.softmax("logits", len(model.labels))
    score_columns = (score.alias(label) for label, score in zip(model.labels, scores))
    return model.with_logits(comments).select("comment_id", *score_columns)


def compute_emotion_trend(
    posts: DataFrame, comments: DataFrame, model: TextModel
) -> DataFrame:
    """Compute comment count, share and mean score per community, month and top emotion."""
    top_emotions = model.with_logits(comments).select(
        "post_id",
        F.trunc(utc_date("created_datetime"), "month").alias("month"),
        logit_math.argmax_label("logits", model.labels).alias("emotion"),
        logit_math.max_probability("logits", len(model.labels)).alias("score"),
    )
    per_post = top_emotions.groupBy("post_id", "month", "emotion").agg(
        F.count("*").alias("comments_count"), F.sum("score").alias("score")
    )
    monthly = (
        tallies.with_community(per_post, posts)
        .groupBy("subreddit_name", "month", "emotion")
        .agg(
            F.sum("comments_count").alias("comments_count"),
            F.sum("score").alias("score"),
        )
    )
    month_total = F.sum("comments_count").over(
        Window.partitionBy("subreddit_name", "month")
    )
    return monthly.select(
        "subreddit_name",
        F.col("month").cast("string"),
        "emotion",
        "comments_count",
        (F.col("score") / F.col("comments_count")).alias("avg_score"),
        tallies.percent("comments_count", month_total).alias("pct"),
    )
