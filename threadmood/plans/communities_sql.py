"""DuckDB reference SQL for ``plans.communities``."""

from threadmood.plans.shared_sql import LABELLED_COMMENTS, MEAN_SCORE_COLUMNS

COMMUNITY_SUMMARY = """
SELECT name AS subreddit_name, count(DISTINCT p.post_id) AS posts_count,
    count(pred_label) AS comments_count,
    100 * count(*) FILTER (pred_label = 'positive') / greatest(comments_count, 1) AS pct_positive,
    100 * count(*) FILTER (pred_label = 'negative') / greatest(comments_count, 1) AS pct_negative
FROM communities
LEFT JOIN forum_posts p ON p.subreddit_name = name
LEFT JOIN forum_comments c ON c.post_id = p.post_id
GROUP BY name
"""

COMMUNITY_STATUS = """
SELECT name, priority, CASE priority WHEN 0 THEN 'collecting' WHEN 1 THEN 'limited' END AS notice,
    priority = (SELECT max(priority) FROM communities) AS is_top_priority,
    (SELECT count(*) FROM forum_posts WHERE subreddit_name = name) AS posts_count
FROM communities
"""

COMMENT_SENTIMENT = f"""
SELECT subreddit_name, post_id, comment_id, pred_label, positive_score, neutral_score,
    negative_score, created_utc AS created_date
FROM {LABELLED_COMMENTS}
"""

POST_COUNTS = """
SELECT subreddit_name, count(*) AS posts_count, (SELECT count(*) FROM forum_posts) AS total_posts
FROM forum_posts GROUP BY subreddit_name
"""

FETCH_TYPE_COUNTS = """
SELECT subreddit_name, fetch_type, count(*) AS posts_count FROM forum_posts GROUP BY ALL
"""

SEEN_POST_IDS = """
SELECT subreddit_name, post_id
FROM forum_posts JOIN communities ON name = subreddit_name
WHERE priority = (SELECT max(priority) FROM communities)
"""

SENTIMENT_BY_LISTING = f"""
SELECT subreddit_name, fetch_type, count(DISTINCT post_id) AS posts_count,
    count(comment_id) AS comments_count, {MEAN_SCORE_COLUMNS},
    avg(negative_score) / nullif(any_value(community_negative), 0) AS negative_ratio
FROM forum_posts
LEFT JOIN (SELECT * FROM forum_comments WHERE pred_label IS NOT NULL) USING (post_id)
LEFT JOIN (
    SELECT subreddit_name, avg(negative_score) AS community_negative FROM {LABELLED_COMMENTS} GROUP BY ALL
) USING (subreddit_name)
GROUP BY subreddit_name, fetch_type
"""

# Exact distinct counts, used as the baseline for approx_active_authors.
EXACT_ACTIVE_AUTHORS = f"""
SELECT subreddit_name, period, count(*) AS comments_count, count(DISTINCT author) AS authors
FROM (SELECT *, unnest([strftime(created, '%Y-%m-01'), 'all']) AS period FROM {LABELLED_COMMENTS})
GROUP BY ALL
"""
