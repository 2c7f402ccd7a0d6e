"""DuckDB reference SQL for ``plans.scoring``."""

from threadmood.plans.shared_sql import SENTIMENT_SELECT_LIST, scored, word_logits_sql
from threadmood.schemas import EMOTIONS

_STORED_SENTIMENT_COLUMNS = (
    "comment_id, negative_score, neutral_score, positive_score, pred_label"
)
BACKLOG = "(FROM forum_comments WHERE pred_label IS NULL)"

SCORE_BACKLOG = f"""
SELECT *, true AS newly_scored FROM {scored(BACKLOG)}
UNION ALL
SELECT {_STORED_SENTIMENT_COLUMNS}, false FROM forum_comments WHERE pred_label IS NOT NULL
"""

LOGITS_TO_SENTIMENT = f"""
WITH outputs AS (
    SELECT DISTINCT *, coalesce(
        len(logits) = 3 AND isfinite(logits[1]) AND isfinite(logits[2]) AND isfinite(logits[3]),
        false
    ) AS is_valid
    FROM model_logits
), named AS (
    SELECT *, if(is_valid, logits[1], NULL) AS negative, if(is_valid, logits[2], NULL) AS neutral,
        if(is_valid, logits[3], NULL) AS positive
    FROM outputs
)
SELECT prediction_id, comment_id, is_valid, {SENTIMENT_SELECT_LIST} FROM named
"""

APPLY_SENTIMENT = f"""
WITH newest AS (
    FROM ({LOGITS_TO_SENTIMENT}) WHERE is_valid
    QUALIFY prediction_id = max(prediction_id) OVER (PARTITION BY comment_id)
)
SELECT {_STORED_SENTIMENT_COLUMNS}, true AS updated FROM newest SEMI JOIN forum_comments USING (comment_id)
UNION ALL
SELECT {_STORED_SENTIMENT_COLUMNS}, false FROM forum_comments ANTI JOIN newest USING (comment_id)
"""

SCORING_BATCHES = f"""
SELECT comment_id, body, (row_number() OVER (ORDER BY comment_id) - 1) // 512 + 1 AS batch_no
FROM {BACKLOG}
"""

COMPARE_SENTIMENT_MODELS = f"""
SELECT stored.pred_label AS stored_label, fresh.pred_label AS model_label,
    count(*) AS comments_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY stored.pred_label) AS pct_of_stored,
    avg(abs(stored.positive_score - fresh.positive_score)) AS avg_positive_gap
FROM forum_comments stored JOIN {scored("forum_comments")} fresh USING (comment_id)
WHERE stored.pred_label IS NOT NULL
GROUP BY stored.pred_label, fresh.pred_label
"""

_EMOTIONS_LONG = f"""(
    SELECT comment_id, emotion, logit, odds / sum(odds) OVER (PARTITION BY comment_id) AS score
    FROM (
        SELECT *, exp(logit - max(logit) OVER (PARTITION BY comment_id)) AS odds
        FROM {word_logits_sql("forum_comments", "emotion", EMOTIONS)}
        UNPIVOT (logit FOR emotion IN ({", ".join(EMOTIONS)}))
    )
)"""

SCORE_EMOTIONS = f"""
SELECT comment_id,
    {", ".join(f"max(score) FILTER (emotion = '{emotion}') AS {emotion}" for emotion in EMOTIONS)}
FROM {_EMOTIONS_LONG} GROUP BY comment_id
"""

EMOTION_TREND = f"""
WITH leaders AS (
    SELECT subreddit_name, strftime(c.created_datetime AT TIME ZONE 'UTC', '%Y-%m-01') AS "month",
        emotion, e.score
    FROM {_EMOTIONS_LONG} e
    JOIN forum_comments c USING (comment_id) JOIN forum_posts USING (post_id)
    QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY logit DESC, emotion) = 1
)
SELECT subreddit_name, "month", emotion, count(*) AS comments_count, avg(score) AS avg_score,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY subreddit_name, "month") AS pct
FROM leaders GROUP BY subreddit_name, "month", emotion
"""

LEARN_TERM_WEIGHTS = """
WITH tokens AS (
    SELECT pred_label, lower(unnest(regexp_extract_all(body, '[A-Za-z]+')[1:512])) AS token
    FROM forum_comments WHERE pred_label IN ('negative', 'neutral', 'positive')
), counts AS (
    SELECT token, label, count(*) FILTER (pred_label = label) AS occurrences
    FROM (SELECT *, unnest(['negative', 'neutral', 'positive']) AS label FROM tokens)
    GROUP BY token, label
)
SELECT *, ln((occurrences + 1) / (sum(occurrences) OVER same_label + count(*) OVER same_label))
    AS weight
FROM counts WINDOW same_label AS (PARTITION BY label)
"""
