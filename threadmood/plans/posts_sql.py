"""DuckDB reference SQL for ``plans.posts``."""

from threadmood.plans.distributions_sql import (
    binned_density_sql,
    kde_curves_sql,
    histogram,
)

POST_FEATURES = """
SELECT post_id, subreddit_name, count(comment_id) AS num_comments,
    avg(negative_score) AS avg_negative, avg(neutral_score) AS avg_neutral,
    avg(positive_score) AS avg_positive,
    100 * count(*) FILTER (pred_label = 'positive') / nullif(num_comments, 0) AS pct_positive,
    100 * count(*) FILTER (pred_label = 'negative') / nullif(num_comments, 0) AS pct_negative
FROM forum_posts
LEFT JOIN (SELECT * FROM forum_comments WHERE pred_label IS NOT NULL) USING (post_id)
GROUP BY post_id, subreddit_name
"""

_UNPIVOT_MEANS_CLAUSE = (
    "(probability FOR sentiment IN (avg_negative, avg_neutral, avg_positive))"
)
_FULLY_SCORED = f"""(
    FROM ({POST_FEATURES}) WHERE avg_negative + avg_neutral + avg_positive IS NOT NULL
)"""
_FULLY_SCORED_LONG = f"SELECT * FROM {_FULLY_SCORED} UNPIVOT {_UNPIVOT_MEANS_CLAUSE}"

POST_SCORES_LONG = f"""
SELECT post_id, subreddit_name, sentiment, probability
FROM ({POST_FEATURES}) UNPIVOT INCLUDE NULLS {_UNPIVOT_MEANS_CLAUSE}
"""

POST_SCORE_HISTOGRAM = histogram(POST_SCORES_LONG, "posts_count")
POST_SCORE_DENSITY = binned_density_sql(
    _FULLY_SCORED_LONG, "subreddit_name, sentiment", "posts_count"
)

POST_SCORE_KDE = f"""
SELECT subreddit_name, sentiment, point, x, n AS posts_count, density
FROM ({kde_curves_sql(_FULLY_SCORED_LONG, "subreddit_name, sentiment", 50)})
"""

TOP_POSTS = f"""
SELECT subreddit_name,
    row_number() OVER (PARTITION BY subreddit_name ORDER BY num_comments DESC, post_id)::INT
        AS post_rank,
    post_id, title, num_comments, pct_positive, pct_negative
FROM {_FULLY_SCORED} JOIN (SELECT post_id, title FROM forum_posts) USING (post_id)
QUALIFY post_rank <= 10
"""

# Counts are derived from the percentages here and must match a direct count of the labels.
_TOP_POST_LABEL_COUNTS = f"""(
    SELECT *, round_even(pct_positive * num_comments / 100, 0)::BIGINT AS num_positive,
        round_even(pct_negative * num_comments / 100, 0)::BIGINT AS num_negative
    FROM ({TOP_POSTS})
)"""

DIVERGING_COUNTS = f"""
SELECT subreddit_name, post_id, num_comments, sentiment, "count"
FROM (SELECT * REPLACE (-num_negative AS num_negative) FROM {_TOP_POST_LABEL_COUNTS})
UNPIVOT ("count" FOR sentiment IN (num_positive, num_negative))
"""

STACKED_COUNTS = f"""
SELECT subreddit_name, post_id, display_order, sentiment, "count"
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY subreddit_name ORDER BY num_positive + num_negative, post_id
    )::INT AS display_order
    FROM {_TOP_POST_LABEL_COUNTS} WHERE post_rank <= 5
)
UNPIVOT ("count" FOR sentiment IN (num_positive, num_negative))
"""
