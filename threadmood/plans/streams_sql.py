"""DuckDB SQL equivalents of ``plans.streams``, as batch queries over the full input."""

from threadmood.plans.collection_sql import (
    ELIGIBLE_COMMENTS,
    COMMENT_COLUMNS,
    COMMENTS,
    POSTS_AFTER_ALL_RUNS,
)
from threadmood.plans.scoring_sql import APPLY_SENTIMENT, BACKLOG
from threadmood.plans.shared_sql import (
    BUCKET_EXPR,
    LABELLED_COMMENTS,
    MEAN_SCORE_COLUMNS,
    scored,
)
from threadmood.plans.trends_sql import JOIN_GRAINS, MOVING_AVERAGES

ADMITTED_POSTS = f"""
SELECT p.*, count(comment_id) AS comments_added
FROM ({POSTS_AFTER_ALL_RUNS}) p LEFT JOIN {ELIGIBLE_COMMENTS} USING (post_id)
WHERE run_no IS NOT NULL
GROUP BY ALL
"""

TOPPED_UP_COMMENTS = f"""
SELECT {COMMENT_COLUMNS} FROM {COMMENTS}
SEMI JOIN forum_posts USING (post_id) ANTI JOIN forum_comments USING (comment_id)
WHERE is_root AND outcome = 'accepted'
"""

TRENDS_AFTER_TOP_UP = f"""
WITH waiting AS (
    SELECT comment_id, post_id, body, created_datetime, false AS is_admitted FROM {BACKLOG}
    UNION ALL SELECT comment_id, post_id, body, created_datetime, true FROM ({TOPPED_UP_COMMENTS})
), all_comments AS (
    SELECT *, true AS is_scored FROM waiting JOIN {scored("waiting")} USING (comment_id)
    UNION ALL BY NAME SELECT * FROM forum_comments WHERE pred_label IS NOT NULL
), buckets AS (
    SELECT subreddit_name, grain, {BUCKET_EXPR} AS bucket, span, count(*) AS comments_count,
        count(*) FILTER (is_admitted) AS admitted_count, count(is_scored) AS scored_count, {MEAN_SCORE_COLUMNS}
    FROM (SELECT *, created_datetime AT TIME ZONE 'UTC' AS created FROM all_comments)
    JOIN (SELECT post_id, subreddit_name FROM forum_posts) USING (post_id) {JOIN_GRAINS}
    GROUP BY ALL
)
SELECT * EXCLUDE (span), {MOVING_AVERAGES}
FROM buckets
WINDOW recent AS (PARTITION BY subreddit_name, grain ORDER BY bucket ROWS span - 1 PRECEDING)
"""

BACKLOG_SCORES = f"""
SELECT * FROM (SELECT comment_id, post_id FROM {BACKLOG}) JOIN {scored(BACKLOG)} USING (comment_id)
"""

ALL_TIME_TRENDS = f"""
SELECT subreddit_name, grain, {BUCKET_EXPR} AS bucket, count(*) AS comments_count, {MEAN_SCORE_COLUMNS}
FROM (SELECT *, unnest(['hour', 'day', 'week', 'month']) AS grain FROM {LABELLED_COMMENTS})
GROUP BY ALL
"""

UPDATED_SUMMARY = f"""
SELECT name AS subreddit_name, count(latest.pred_label) AS comments_count,
    count(*) FILTER (stored.pred_label <> latest.pred_label) AS relabelled_count,
    100 * count(*) FILTER (latest.pred_label = 'positive') / greatest(comments_count, 1)
        AS pct_positive,
    100 * count(*) FILTER (latest.pred_label = 'negative') / greatest(comments_count, 1)
        AS pct_negative
FROM communities
LEFT JOIN forum_posts p ON p.subreddit_name = name
LEFT JOIN forum_comments stored USING (post_id)
LEFT JOIN ({APPLY_SENTIMENT}) latest USING (comment_id)
GROUP BY name
"""

# Replays each community's requests in order. A null priority means it is not registered.
COMMUNITIES_AFTER_REQUESTS = """
WITH RECURSIVE requests AS (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY request_id) AS step,
        request_type = 'delete' AND name NOT IN (SELECT subreddit_name FROM forum_posts) AS removes
    FROM community_requests WHERE name IS NOT NULL
), states AS (
    SELECT name, priority, NULL::BIGINT AS added_by, 0::BIGINT AS step
    FROM communities FULL JOIN (SELECT DISTINCT name FROM requests) USING (name)
    UNION ALL
    SELECT s.name,
        CASE WHEN removes THEN NULL WHEN request_type = 'add' THEN coalesce(priority, 0)
            ELSE priority END,
        if(request_type = 'add' AND priority IS NULL, request_id, added_by), r.step
    FROM states s JOIN requests r ON r.name = s.name AND r.step = s.step + 1
)
SELECT name, priority, added_by FROM states
QUALIFY step = max(step) OVER (PARTITION BY name) AND priority IS NOT NULL
"""
