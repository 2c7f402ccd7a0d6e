"""DuckDB reference SQL for ``plans.communities.publish_community_reports``."""

from threadmood.plans.communities_sql import COMMUNITY_SUMMARY, FETCH_TYPE_COUNTS
from threadmood.plans.distributions_sql import SCORE_HISTOGRAM
from threadmood.plans.trends_sql import TREND_REPORT

PUBLISHED_FIGURES = f"""
WITH summary AS (
    SELECT subreddit_name, COLUMNS('priority|_count|pct_')::DOUBLE
    FROM ({COMMUNITY_SUMMARY}) JOIN communities ON name = subreddit_name
)
SELECT subreddit_name, 'summary' AS section, 'all' AS item, measure, "value"
FROM summary UNPIVOT ("value" FOR measure IN (COLUMNS('priority|_count|pct_')))
UNION ALL
SELECT subreddit_name, 'fetch_type', fetch_type, 'posts_count', posts_count
FROM ({FETCH_TYPE_COUNTS})
UNION ALL
SELECT subreddit_name, 'histogram', bin::VARCHAR, sentiment, pct FROM ({SCORE_HISTOGRAM})
UNION ALL
SELECT subreddit_name, grain, bucket, measure, "value"
FROM ({TREND_REPORT}) UNPIVOT INCLUDE NULLS ("value" FOR measure IN (COLUMNS('avg_')))
"""
