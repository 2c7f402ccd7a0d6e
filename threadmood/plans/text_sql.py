"""DuckDB SQL equivalents of ``plans.text``."""

from threadmood.operators.normalize_sql import NORMALIZED_COMMENTS, NORMALIZED_POSTS
from threadmood.plans.posts_sql import POST_FEATURES
from threadmood.plans.shared_sql import LABELLED_COMMENTS, MEAN_SCORE_COLUMNS

CAPS_WORDS = r"""
SELECT comment_id, len(list_filter(
    regexp_split_to_array(body, '[\t-\r\x{85}\p{Z}]+'),
    lambda word: length(word) > 1 AND regexp_matches(word, '\p{Lu}')
        AND NOT regexp_matches(word, '[\p{Ll}\p{Lt}]')
))::INT AS caps_words
FROM forum_comments
"""

FREQUENT_TERMS = """
SELECT pred_label, token, count(*) AS occurrences,
    sum(count(*)) OVER (PARTITION BY pred_label)::BIGINT AS total_tokens
FROM (
    SELECT pred_label, lower(unnest(regexp_extract_all(body, '[A-Za-z]+'))) AS token
    FROM forum_comments WHERE pred_label IS NOT NULL
)
GROUP BY pred_label, token
QUALIFY occurrences * 500 >= total_tokens
"""

_KEYWORDS = """(
    SELECT DISTINCT topic, lower(keyword) AS keyword FROM watch_keywords WHERE keyword <> ''
)"""

KEYWORD_POSTS = f"""
SELECT topic, post_id, subreddit_name, count(*)::INT AS keywords_matched, num_comments,
    avg_positive, avg_negative
FROM (SELECT post_id, title FROM forum_posts)
JOIN {_KEYWORDS} ON contains(lower(title), keyword)
JOIN ({POST_FEATURES}) USING (post_id)
GROUP BY ALL
"""

TOPIC_SENTIMENT_TREND = f"""
SELECT topic, strftime(date_trunc('week', created), '%Y-%m-%d') AS "week",
    count(*) AS comments_count, count(DISTINCT subreddit_name) AS communities_count, {MEAN_SCORE_COLUMNS}
FROM (
    SELECT DISTINCT topic, c.* FROM {LABELLED_COMMENTS} c JOIN {_KEYWORDS} ON contains(lower(body), keyword)
)
GROUP BY ALL
"""

TOPIC_EVENT_IMPACT = f"""
WITH events AS (
    SELECT topic, min(event_time) AS event_time
    FROM watch_keywords WHERE event_time IS NOT NULL GROUP BY topic
), mentions AS (
    SELECT DISTINCT topic, c.*
    FROM forum_comments c JOIN {_KEYWORDS} ON contains(lower(body), keyword)
    WHERE pred_label IS NOT NULL
), dated AS (
    SELECT *, floor((epoch(created_datetime) - epoch(event_time)) / (7 * 86400)) AS week_no
    FROM events LEFT JOIN mentions USING (topic)
)
SELECT topic, event_time,
    count(*) FILTER (week_no = -1) AS comments_before,
    count(*) FILTER (week_no = 0) AS comments_after,
    avg(positive_score) FILTER (week_no = -1) AS positive_before,
    avg(positive_score) FILTER (week_no = 0) AS positive_after,
    avg(negative_score) FILTER (week_no = -1) AS negative_before,
    avg(negative_score) FILTER (week_no = 0) AS negative_after
FROM dated GROUP BY topic, event_time
"""

DISCOVER_COMMUNITIES = f"""
WITH listed AS (
    SELECT lower(subreddit) AS subreddit_name, count(DISTINCT lower(id)) AS posts_listed
    FROM listing_entries GROUP BY ALL
), matched AS (
    SELECT topic, lower(subreddit) AS subreddit_name, count(DISTINCT lower(id)) AS posts_matched
    FROM listing_entries
    JOIN {_KEYWORDS} ON contains(lower(title), keyword) OR contains(lower(selftext), keyword)
    GROUP BY ALL
)
SELECT topic, subreddit_name, posts_listed, posts_matched,
    100 * posts_matched / posts_listed AS pct_matched,
    rank() OVER (PARTITION BY topic ORDER BY posts_matched DESC)::INT AS topic_rank,
    subreddit_name IN (SELECT name FROM communities) AS is_registered
FROM matched JOIN listed USING (subreddit_name)
"""

WEEKDAY_HOUR_PROFILE = f"""
SELECT subreddit, created_dayofweek, hour(created_ts AT TIME ZONE 'UTC')::INT AS created_hour,
    count(*) AS comments_count, count(*) FILTER (url_count > 0) AS with_url,
    avg(body_len_words) AS avg_words, avg(score) AS avg_score
FROM ({NORMALIZED_COMMENTS})
JOIN (SELECT post_id, subreddit FROM ({NORMALIZED_POSTS}) WHERE subreddit <> '') USING (post_id)
WHERE created_ts IS NOT NULL
GROUP BY ALL
"""
