"""DuckDB SQL equivalents of ``plans.trends``."""

from threadmood.plans.scoring_sql import APPLY_SENTIMENT
from threadmood.plans.shared_sql import (
    BUCKET_EXPR,
    LABELLED_COMMENTS,
    MEAN_SCORE_COLUMNS,
)

JOIN_GRAINS = """JOIN (VALUES ('hour', 4, 12), ('day', 30, 7), ('week', 90, 4), ('month', 365, 3))
    AS grains(grain, days, span) ON created >= TIMESTAMP '2024-01-31' - to_days(days)"""

_TRENDS = f"""(
    SELECT subreddit_name, grain, {BUCKET_EXPR} AS bucket, span, {MEAN_SCORE_COLUMNS}
    FROM {LABELLED_COMMENTS} {JOIN_GRAINS}
    GROUP BY ALL
)"""

MOVING_AVERAGES = """avg(avg_positive) OVER recent AS avg_positive_ma,
    avg(avg_neutral) OVER recent AS avg_neutral_ma,
    avg(avg_negative) OVER recent AS avg_negative_ma"""


def _build_grain_query(grain: str) -> str:
    return f"""
SELECT subreddit_name, bucket AS "{grain}", avg_positive, avg_neutral, avg_negative
FROM {_TRENDS} WHERE grain = '{grain}'
"""


HOURLY_SENTIMENT = _build_grain_query("hour")
DAILY_SENTIMENT = _build_grain_query("day")
WEEKLY_SENTIMENT = _build_grain_query("week")
MONTHLY_SENTIMENT = _build_grain_query("month")

TREND_REPORT = f"""
SELECT * EXCLUDE (span), {MOVING_AVERAGES}
FROM {_TRENDS}
WINDOW recent AS (PARTITION BY subreddit_name, grain ORDER BY bucket ROWS span - 1 PRECEDING)
"""

HOURLY_MOVING_AVERAGES = f"""
SELECT subreddit_name, "hour", ma_window, {MOVING_AVERAGES}
FROM (SELECT *, unnest([6, 12, 24]) AS ma_window FROM ({HOURLY_SENTIMENT}))
WINDOW recent AS (
    PARTITION BY subreddit_name, ma_window ORDER BY "hour" ROWS ma_window - 1 PRECEDING
)
"""

TREND_LONG = f"""
SELECT subreddit_name, grain, bucket, sentiment, score
FROM {_TRENDS}
UNPIVOT INCLUDE NULLS (score FOR sentiment IN (avg_positive, avg_neutral, avg_negative))
"""

MOOD_SHIFT_DAYS = f"""
WITH daily AS (
    SELECT subreddit_name, created::DATE AS date, count(*) AS comments_count,
        avg(negative_score) AS avg_negative
    FROM {LABELLED_COMMENTS} WHERE negative_score IS NOT NULL GROUP BY ALL
), baselines AS (
    SELECT d.*, count(b.date)::INT AS baseline_days, avg(b.avg_negative) AS baseline_negative,
        2 * stddev_samp(b.avg_negative) + 1e-9 AS margin
    FROM daily d LEFT JOIN daily b
        ON b.subreddit_name = d.subreddit_name AND b.date BETWEEN d.date - 30 AND d.date - 1
    GROUP BY ALL
)
SELECT subreddit_name, date::VARCHAR AS "day", comments_count, avg_negative, baseline_days,
    baseline_negative,
    CASE WHEN baseline_days < 7 THEN NULL
        WHEN avg_negative - baseline_negative > margin THEN 'up'
        WHEN baseline_negative - avg_negative > margin THEN 'down' ELSE 'steady' END AS shift
FROM baselines
"""

COMMUNITY_MOOD_RANKING = f"""
WITH monthly AS (
    SELECT date_trunc('month', created)::DATE AS first_day, subreddit_name,
        count(*) AS comments_count,
        (count(*) FILTER (pred_label = 'positive') - count(*) FILTER (pred_label = 'negative'))
            / count(*) AS net_share
    FROM {LABELLED_COMMENTS} GROUP BY ALL
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY first_day ORDER BY net_share DESC)::INT AS mood_rank
    FROM monthly
)
SELECT r.first_day::VARCHAR AS "month", r.* EXCLUDE (first_day), p.mood_rank AS previous_rank
FROM ranked r LEFT JOIN ranked p
    ON p.subreddit_name = r.subreddit_name AND p.first_day = r.first_day - INTERVAL 1 MONTH
"""

INCREMENTAL_TREND_REFRESH = f"""
SELECT subreddit_name, strftime(created, '%Y-%m-%d') AS "day",
    count(*) FILTER (updated) AS updated_count, count(old_label) AS comments_before,
    count(*) AS comments_after, {MEAN_SCORE_COLUMNS}
FROM ({APPLY_SENTIMENT})
JOIN (
    SELECT comment_id, post_id, pred_label AS old_label,
        created_datetime AT TIME ZONE 'UTC' AS created
    FROM forum_comments
) USING (comment_id)
JOIN forum_posts USING (post_id)
WHERE pred_label IS NOT NULL
GROUP BY 1, 2 HAVING bool_or(updated)
"""
