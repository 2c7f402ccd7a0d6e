"""DuckDB reference SQL for ``plans.maintenance``."""

from threadmood.plans.communities_sql import COMMUNITY_STATUS

REGISTER_COMMUNITIES = """
SELECT request_id, name,
    CASE WHEN name IS NULL THEN 'null_field'
        WHEN c.priority IS NOT NULL OR row_number() OVER same_name > 1 THEN 'duplicate'
        ELSE 'inserted' END AS status,
    CASE WHEN name IS NOT NULL THEN coalesce(c.priority, 0) END AS priority
FROM community_requests LEFT JOIN communities c USING (name)
WHERE request_type = 'add'
WINDOW same_name AS (PARTITION BY name ORDER BY request_id)
"""

DELETE_COMMUNITIES = f"""
SELECT request_id, name,
    CASE WHEN posts_count > 0 THEN 'has_posts'
        WHEN posts_count = 0 AND row_number() OVER same_name = 1 THEN 'deleted'
        ELSE 'not_found' END AS status,
    CASE WHEN status = 'deleted' THEN c.priority END AS priority,
    coalesce(posts_count, 0) AS blocking_posts
FROM community_requests LEFT JOIN ({COMMUNITY_STATUS}) c USING (name)
WHERE request_type = 'delete'
WINDOW same_name AS (PARTITION BY name ORDER BY request_id)
"""

COMMUNITY_CHECKSUMS = """
SELECT name, priority,
    (SELECT count(*) FROM forum_posts WHERE subreddit_name = name) AS posts_count,
    count(comment_id) AS comments_count, count(pred_label) AS labelled_count,
    (SELECT coalesce(sum(length(title)), 0)::BIGINT FROM forum_posts WHERE subreddit_name = name)
        AS title_chars,
    coalesce(sum(length(body)), 0)::BIGINT AS body_chars,
    coalesce(sum(c.score), 0)::BIGINT AS vote_total,
    avg(positive_score) AS avg_positive, max(c.created_datetime) AS last_comment
FROM communities
LEFT JOIN forum_posts p ON p.subreddit_name = name
LEFT JOIN forum_comments c USING (post_id)
GROUP BY name, priority
"""

PURGE_COMMUNITIES = f"""
SELECT name, requested IS NOT NULL AS purged,
    if(purged, posts_count, 0) AS posts_removed, if(purged, comments_count, 0) AS comments_removed,
    if(purged, 0, posts_count) AS posts_left, if(purged, 0, comments_count) AS comments_left
FROM ({COMMUNITY_CHECKSUMS})
LEFT JOIN (
    SELECT DISTINCT name, true AS requested FROM community_requests WHERE request_type = 'delete'
) USING (name)
"""

REFRESH_PRIORITIES = f"""
SELECT name, posts_count, c.priority AS old_priority,
    CASE WHEN posts_count = 0 THEN c.priority WHEN posts_count < 10 THEN 0
        WHEN 2 * posts_count < max(posts_count) OVER () THEN 1 ELSE 2 END AS priority
FROM ({COMMUNITY_STATUS}) c
"""

ORPHAN_ROWS = """
WITH links AS (
    SELECT 'post' AS entity, trim(post_id, ' ') AS id, lower(trim(subreddit, ' ')) AS parent,
        created_utc
    FROM raw_posts
    UNION ALL
    SELECT 'comment', trim(comment_id, ' '), trim(post_id, ' '), created_utc FROM raw_comments
), counted AS (
    FROM links WHERE id <> '' AND parent <> ''
), provided AS (
    SELECT 'post' AS entity, name AS parent FROM communities
    UNION SELECT 'comment', post_id FROM forum_posts
    UNION SELECT 'comment', id FROM counted JOIN communities ON name = parent WHERE entity = 'post'
)
SELECT entity, parent AS missing_parent, count(DISTINCT id) AS orphans,
    max(created_utc) AS newest_utc
FROM counted ANTI JOIN provided USING (entity, parent)
GROUP BY ALL
"""

_IS_SCORED = "pred_label IS NOT NULL AND negative_score + neutral_score + positive_score IS NOT NULL"
_TIME_MISMATCH = "floor(epoch(created_datetime)) <> created_utc"
_VIOLATION_CLAUSES = {
    ("communities", "null_field"): "WHERE name || priority IS NULL",
    ("communities", "duplicate"): """
        QUALIFY count(name) OVER (PARTITION BY name ROWS 1 PRECEDING) > 1""",
    (
        "forum_posts",
        "null_field",
    ): """WHERE post_id || title || author || score || created_utc
        || created_datetime || fetch_type || subreddit_name IS NULL""",
    ("forum_posts", "duplicate"): """
        QUALIFY count(post_id) OVER (PARTITION BY post_id ROWS 1 PRECEDING) > 1""",
    ("forum_posts", "time_mismatch"): f"WHERE {_TIME_MISMATCH}",
    ("forum_posts", "unknown_parent"): """ANTI JOIN communities ON name = subreddit_name
        WHERE subreddit_name IS NOT NULL""",
    (
        "forum_comments",
        "null_field",
    ): """WHERE comment_id || post_id || author || body || score
        || created_utc || created_datetime IS NULL""",
    (
        "forum_comments",
        "duplicate",
    ): """
        QUALIFY count(comment_id) OVER (PARTITION BY comment_id ROWS 1 PRECEDING) > 1""",
    ("forum_comments", "time_mismatch"): f"WHERE {_TIME_MISMATCH}",
    ("forum_comments", "unknown_parent"): """ANTI JOIN forum_posts USING (post_id)
        WHERE post_id IS NOT NULL""",
    (
        "forum_comments",
        "partial_sentiment",
    ): f"""WHERE NOT ({_IS_SCORED}) AND (pred_label IS NOT NULL
        OR coalesce(negative_score, neutral_score, positive_score) IS NOT NULL)""",
    ("forum_comments", "not_probabilities"): f"""WHERE {_IS_SCORED}
        AND (least(negative_score, neutral_score, positive_score) < 0
            OR abs(negative_score + neutral_score + positive_score - 1) > 1e-4)""",
    ("forum_comments", "label_mismatch"): f"""WHERE {_IS_SCORED}
        AND pred_label <> CASE greatest(negative_score, neutral_score, positive_score)
            WHEN negative_score THEN 'negative' WHEN neutral_score THEN 'neutral'
            ELSE 'positive' END""",
}

STORE_AUDIT = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, '{rule}' AS rule, count(*) AS violations
FROM (SELECT * FROM {table} {violation_clause})
""" for (table, rule), violation_clause in _VIOLATION_CLAUSES.items())

RESET_TABLES = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, count(*) AS rows_before, 0::BIGINT AS rows_after,
    (SELECT string_agg(column_name, ',') FROM (DESCRIBE {table})) AS column_names
FROM {table}
""" for table in ("communities", "forum_posts", "forum_comments"))

ALL_POSTS = "SELECT * FROM forum_posts"
