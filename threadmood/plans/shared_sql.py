"""DuckDB SQL fragments shared by the reference queries. They favour clarity over speed."""

from collections.abc import Sequence

LABELLED_COMMENTS = """(
    SELECT c.*, p.subreddit_name, c.created_datetime AT TIME ZONE 'UTC' AS created
    FROM forum_comments c JOIN forum_posts p USING (post_id)
    WHERE c.pred_label IS NOT NULL
)"""

MEAN_SCORE_COLUMNS = """avg(positive_score) AS avg_positive, avg(neutral_score) AS avg_neutral,
    avg(negative_score) AS avg_negative"""

BUCKET_EXPR = """if(grain = 'hour', strftime(created, '%Y-%m-%d %H:00:00'),
    strftime(date_trunc(grain, created), '%Y-%m-%d'))"""

# Softmax scores and argmax label from the `negative`, `neutral` and `positive` logit columns.
_MAX_LOGIT = "greatest(negative, neutral, positive)"
_SOFTMAX_DENOMINATOR = f"(exp(negative - {_MAX_LOGIT}) + exp(neutral - {_MAX_LOGIT}) + exp(positive - {_MAX_LOGIT}))"
SENTIMENT_SELECT_LIST = f"""exp(negative - {_MAX_LOGIT}) / {_SOFTMAX_DENOMINATOR} AS negative_score,
    exp(neutral - {_MAX_LOGIT}) / {_SOFTMAX_DENOMINATOR} AS neutral_score,
    exp(positive - {_MAX_LOGIT}) / {_SOFTMAX_DENOMINATOR} AS positive_score,
    CASE {_MAX_LOGIT} WHEN negative THEN 'negative' WHEN neutral THEN 'neutral'
        WHEN positive THEN 'positive' END AS pred_label"""


def word_logits_sql(comments: str, model: str, labels: Sequence[str]) -> str:
    """Build a subquery of ``comment_id`` and one logit per label, using a word-weight model."""
    logit_columns = ", ".join(
        f"coalesce(sum(weight) FILTER (label = '{label}'), 0) + {int(label == 'neutral')}"
        f" AS {label}"
        for label in labels
    )
    return f"""(
    SELECT comment_id, {logit_columns}
    FROM (SELECT comment_id FROM {comments})
    LEFT JOIN (
        SELECT comment_id, lower(unnest(regexp_extract_all(body, '[A-Za-z]+')[1:512])) AS token
        FROM {comments}
    ) USING (comment_id)
    LEFT JOIN (SELECT * FROM model_weights WHERE model = '{model}') USING (token)
    GROUP BY comment_id
)"""


def scored(comments: str) -> str:
    """Build a subquery of ``comment_id`` and the word-weight model's four sentiment columns."""
    logits_sql = word_logits_sql(
        comments, "sentiment", ("negative", "neutral", "positive")
    )
    return f"(SELECT comment_id, {SENTIMENT_SELECT_LIST} FROM {logits_sql})"
