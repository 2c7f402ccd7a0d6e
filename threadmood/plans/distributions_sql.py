"""DuckDB reference SQL for ``plans.distributions``."""

from threadmood.plans.communities_sql import COMMENT_SENTIMENT

_UNPIVOT_SCORES_CLAUSE = (
    "(probability FOR sentiment IN (negative_score, neutral_score, positive_score))"
)

SCORES_LONG = f"SELECT * FROM ({COMMENT_SENTIMENT}) UNPIVOT INCLUDE NULLS {_UNPIVOT_SCORES_CLAUSE}"

_ALL_SCORES = f"SELECT * FROM (FROM forum_comments WHERE pred_label IS NOT NULL) UNPIVOT {_UNPIVOT_SCORES_CLAUSE}"


def histogram(source_sql: str, count_alias: str) -> str:
    """Build SQL for 25-bin ``probability`` counts and percentages per community and sentiment."""
    return f"""
SELECT subreddit_name, sentiment, bin, (bin - 1) / 25 AS bin_start, count(*) AS {count_alias},
    100 * count(*) / sum(count(*)) OVER (PARTITION BY subreddit_name, sentiment) AS pct
FROM (
    SELECT *, least(floor(25 * probability) + 1, 25)::INT AS bin
    FROM ({source_sql}) WHERE probability BETWEEN 0 AND 1
)
GROUP BY subreddit_name, sentiment, bin
"""


def binned_density_sql(source_sql: str, group_keys: str, count_alias: str) -> str:
    """Build SQL for the 50-bin density of ``probability`` per group, including empty bins."""
    return f"""
SELECT {group_keys}, bin, (bin - 1) / 50 AS bin_start,
    count(*) FILTER (bin = least(floor(50 * probability) + 1, 50)) AS {count_alias},
    50 * {count_alias} / count(*) AS density
FROM (SELECT *, unnest(range(1, 51))::INT AS bin FROM ({source_sql}) WHERE probability BETWEEN 0 AND 1)
GROUP BY {group_keys}, bin
"""


def kde_curves_sql(source_sql: str, group_keys: str, steps: int) -> str:
    """Build SQL for each group's exact Gaussian KDE at every grid point, with sample size ``n``."""
    return f"""
WITH shaped AS (
    SELECT {group_keys}, probability, count(*) OVER series AS n,
        stddev_samp(probability) OVER series AS deviation, deviation * pow(n, -0.2) AS h
    FROM ({source_sql}) WHERE probability IS NOT NULL
    WINDOW series AS (PARTITION BY {group_keys})
), summed AS (
    SELECT {group_keys}, point, point / {steps} AS x, n, any_value(h) AS bandwidth,
        avg(exp(-pow((point / {steps} - probability) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS height
    FROM (SELECT *, unnest(range({steps} + 1))::INT AS point FROM shaped WHERE deviation >= 1e-9)
    GROUP BY {group_keys}, point, n
)
SELECT * EXCLUDE (height), CASE WHEN height < 1e-12 THEN 0 ELSE height END AS density FROM summed
"""


SCORE_HISTOGRAM = histogram(SCORES_LONG, "comments_count")
SCORE_DENSITY = binned_density_sql(_ALL_SCORES, "sentiment", "comments_count")
SCORE_KDE = (
    f"SELECT * EXCLUDE (n) FROM ({kde_curves_sql(_ALL_SCORES, 'sentiment', 100)})"
)

# Exact KDE curves, used as the baseline for approx_community_kde.
EXACT_COMMUNITY_KDE = f"""
SELECT * RENAME (n AS comments_count)
FROM ({kde_curves_sql(SCORES_LONG, "subreddit_name, sentiment", 50)})
"""
