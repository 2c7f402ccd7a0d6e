"""DuckDB reference SQL for ``plans.collection``."""

from threadmood.plans.shared_sql import scored

_TIME_COLUMNS = """trunc(created_utc)::BIGINT AS created_utc,
    to_timestamp(trunc(created_utc)) AS created_datetime"""

POST_COLUMNS = """post_id, title, author, score, created_utc, created_datetime, fetch_type,
    subreddit_name"""
COMMENT_COLUMNS = (
    "comment_id, post_id, author, body, score, created_utc, created_datetime"
)

_ENTRIES = f"""(
    SELECT DISTINCT run_no, fetched_at, subreddit, listing, listing_rank, lower(id) AS post_id,
        lower(title) AS title, coalesce(lower(author), 'none') AS author, score, {_TIME_COLUMNS},
        lower(listing) AS fetch_type, lower(subreddit) AS subreddit_name
    FROM listing_entries
)"""

COMMENTS = f"""(
    SELECT DISTINCT id AS comment_id, post_id, parent_id, position, author, body, score, {_TIME_COLUMNS},
        starts_with(parent_id, 't3_') AS is_root,
        CASE WHEN author IS NULL THEN 'no_author'
            WHEN contains(lower(author), 'moderator') THEN 'by_moderator'
            WHEN body IS NULL OR score IS NULL OR created_utc IS NULL THEN 'broken'
            ELSE 'accepted' END AS outcome
    FROM thread_nodes WHERE kind = 'comment'
)"""

_ROOT_COMMENTS = f"""(
    SELECT * REPLACE (if(row_number() OVER in_tree > 100, 'over_cap', outcome) AS outcome)
    FROM {COMMENTS} WHERE is_root
    WINDOW in_tree AS (PARTITION BY post_id ORDER BY position, comment_id)
)"""

LISTING_ORDER = """
SELECT name AS subreddit_name, listing AS fetch_type, count(post_id) AS posts_count,
    count(post_id) = 0 AS is_missing,
    row_number() OVER (PARTITION BY name ORDER BY count(post_id), tie_break)::INT AS visit_order
FROM (
    SELECT name, unnest(['rising', 'hot', 'controversial', 'top']) AS listing,
        unnest(range(4)) AS tie_break
    FROM communities
)
LEFT JOIN forum_posts p ON p.subreddit_name = name AND p.fetch_type = listing
GROUP BY name, listing, tie_break
"""

LISTING_HEADS = f"""
SELECT run_no, listing_rank, {POST_COLUMNS}
FROM (
    FROM {_ENTRIES} ANTI JOIN forum_posts USING (post_id) WHERE listing_rank <= 10
    QUALIFY row_number() OVER (
        PARTITION BY run_no, subreddit_name, fetch_type, post_id ORDER BY listing_rank
    ) = 1
)
QUALIFY row_number() OVER (
    PARTITION BY run_no, subreddit_name, fetch_type ORDER BY listing_rank, post_id
) <= 2
"""

LISTING_DEPTH_ADVICE = f"""
WITH newest AS (
    FROM {_ENTRIES} WHERE listing IN ('rising', 'hot', 'controversial', 'top')
    QUALIFY run_no = max(run_no) OVER (PARTITION BY subreddit_name, listing)
), unseen AS (
    SELECT subreddit_name AS name, post_id, min(listing_rank) AS best_rank
    FROM newest ANTI JOIN forum_posts USING (post_id) GROUP BY ALL
)
SELECT name AS subreddit_name, least(count(*) FILTER (best_rank <= 10), 2) AS posts_found,
    list(best_rank ORDER BY best_rank)[2] AS needed_depth, if(posts_found < 2, 15, 10) AS next_depth
FROM communities LEFT JOIN unseen USING (name)
WHERE priority = (SELECT max(priority) FROM communities)
GROUP BY name
"""

POST_AGE_PREVIEW = """
SELECT DISTINCT run_no, subreddit, listing, listing_rank, id,
    epoch(fetched_at) - created_utc AS age_seconds, selftext[1:100] AS preview
FROM listing_entries
"""

POSTS_WITHOUT_COMMENTS = """
SELECT post_id, subreddit_name FROM forum_posts ANTI JOIN forum_comments USING (post_id)
"""

THREAD_COUNTS = f"""
SELECT post_id, count(*) FILTER (kind = 'comment') AS all_comments,
    count(*) FILTER (kind <> 'comment') AS stubs, count(outcome) AS root_comments,
    count(*) FILTER (outcome = 'over_cap') AS over_cap,
    count(*) FILTER (outcome = 'no_author') AS no_author,
    count(*) FILTER (outcome = 'by_moderator') AS by_moderator,
    count(*) FILTER (outcome = 'broken') AS broken,
    count(*) FILTER (outcome = 'accepted') AS accepted
FROM (SELECT DISTINCT post_id, id AS comment_id, kind FROM thread_nodes)
LEFT JOIN {_ROOT_COMMENTS} USING (post_id, comment_id)
GROUP BY post_id
"""

THREAD_TREE = f"""
WITH RECURSIVE nodes AS {COMMENTS}, reached AS (
    SELECT comment_id, post_id, comment_id AS root_id, 0 AS depth FROM nodes WHERE is_root
    UNION ALL
    SELECT n.comment_id, n.post_id, r.root_id, r.depth + 1
    FROM reached r JOIN nodes n ON n.post_id = r.post_id AND n.parent_id = 't1_' || r.comment_id
)
SELECT comment_id, post_id, root_id, depth FROM nodes LEFT JOIN reached USING (comment_id, post_id)
"""

BRANCH_SENTIMENT = f"""
SELECT root_id, post_id, max(pred_label) FILTER (depth = 0) AS root_label,
    count(*) - 1 AS replies, max(depth) AS max_depth,
    count(*) FILTER (depth > 0 AND pred_label = 'positive') AS positive_replies,
    count(*) FILTER (depth > 0 AND pred_label = 'negative') AS negative_replies,
    avg(negative_score) FILTER (depth > 0) AS avg_reply_negative
FROM ({THREAD_TREE})
LEFT JOIN {scored(f"(FROM {COMMENTS} WHERE body IS NOT NULL)")} USING (comment_id)
WHERE root_id IS NOT NULL
GROUP BY root_id, post_id
"""

INSERT_POSTS = f"""
SELECT {POST_COLUMNS},
    CASE WHEN post_id IN (SELECT post_id FROM forum_posts) THEN 'duplicate'
        WHEN subreddit_name IN (SELECT name FROM communities) THEN 'inserted'
        ELSE 'unknown_parent' END AS status
FROM {_ENTRIES}
QUALIFY row_number() OVER (
    PARTITION BY post_id ORDER BY run_no, fetched_at, listing, listing_rank, subreddit
) = 1
"""

INSERT_COMMENTS = f"""
SELECT {COMMENT_COLUMNS},
    CASE WHEN author IS NULL OR body IS NULL OR score IS NULL OR created_utc IS NULL
            THEN 'null_field'
        WHEN comment_id IN (SELECT comment_id FROM forum_comments) THEN 'duplicate'
        WHEN post_id IN (SELECT post_id FROM forum_posts) THEN 'inserted'
        ELSE 'unknown_parent' END AS status
FROM {COMMENTS}
"""

BALANCED_SAMPLE = f"""
WITH newest AS (
    FROM {_ENTRIES} WHERE listing = fetch_type
    QUALIFY run_no = max(run_no) OVER (PARTITION BY subreddit_name, listing)
), first_entries AS (
    SELECT * FROM newest
    JOIN ({LISTING_ORDER}) USING (subreddit_name, fetch_type)
    JOIN communities ON name = subreddit_name
    ANTI JOIN forum_posts USING (post_id)
    WHERE listing_rank <= 10 AND priority = (SELECT max(priority) FROM communities)
    QUALIFY row_number() OVER (PARTITION BY name, post_id ORDER BY visit_order, listing_rank) = 1
), taken AS (
    FROM first_entries
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY visit_order, listing_rank, post_id) <= 2
)
SELECT {POST_COLUMNS} FROM taken QUALIFY name = min(name) OVER (PARTITION BY post_id)
"""

# New, accepted root comments on posts with no stored comments. The post may not be stored yet.
ELIGIBLE_COMMENTS = f"""(
    SELECT {COMMENT_COLUMNS} FROM {_ROOT_COMMENTS}
    WHERE outcome = 'accepted'
        AND comment_id NOT IN (SELECT comment_id FROM forum_comments)
        AND post_id NOT IN (SELECT post_id FROM forum_comments)
)"""

BACKFILL_COMMENTS = (
    f"SELECT * FROM {ELIGIBLE_COMMENTS} SEMI JOIN forum_posts USING (post_id)"
)

FETCH_CYCLE = f"""
SELECT post_id, subreddit_name, fetch_type, is_new, count(comment_id) AS comments_added,
    max(created_utc) AS newest_comment_utc
FROM (
    SELECT post_id, subreddit_name, fetch_type, true AS is_new FROM ({BALANCED_SAMPLE})
    UNION ALL
    SELECT post_id, subreddit_name, fetch_type, false
    FROM forum_posts ANTI JOIN forum_comments USING (post_id)
)
LEFT JOIN {ELIGIBLE_COMMENTS} USING (post_id)
GROUP BY ALL
"""

# All posts after the last run, with the run_no that inserted them (null for pre-existing posts).
# Each recursive step carries the full table forward and appends one run's sample.
POSTS_AFTER_ALL_RUNS = f"""
WITH RECURSIVE entries AS (
    SELECT *, dense_rank() OVER (ORDER BY run_no) AS step FROM {_ENTRIES}
), store AS (
    SELECT 0::BIGINT AS step, NULL::INT AS run_no, {POST_COLUMNS} FROM forum_posts
    UNION ALL BY NAME SELECT 0::BIGINT AS step
), steps AS (
    SELECT * FROM store
    UNION ALL (
        WITH held AS (
            SELECT * REPLACE (step + 1 AS step) FROM steps
            WHERE step < (SELECT max(step) FROM entries)
        ), first_entries AS (
            SELECT e.*, coalesce(stored, 0) AS stored,
                list_position(['rising', 'hot', 'controversial', 'top'], listing) AS tie_break
            FROM entries e
            JOIN communities ON name = subreddit_name
            LEFT JOIN (
                SELECT subreddit_name, fetch_type, count(*) AS stored FROM held GROUP BY ALL
            ) USING (subreddit_name, fetch_type)
            ANTI JOIN held USING (post_id)
            WHERE e.step = (SELECT max(step) FROM held) AND listing_rank <= 10 AND tie_break > 0
                AND priority = (SELECT max(priority) FROM communities)
            QUALIFY row_number() OVER (
                PARTITION BY name, post_id ORDER BY coalesce(stored, 0), tie_break, listing_rank
            ) = 1
        ), taken AS (
            FROM first_entries QUALIFY row_number() OVER (
                PARTITION BY subreddit_name ORDER BY stored, tie_break, listing_rank, post_id
            ) <= 2
        )
        SELECT * FROM held
        UNION ALL
        SELECT step, run_no, {POST_COLUMNS} FROM taken
        QUALIFY subreddit_name = min(subreddit_name) OVER (PARTITION BY post_id)
    )
)
SELECT {POST_COLUMNS}, run_no FROM steps
WHERE step = (SELECT max(step) FROM steps) AND post_id IS NOT NULL
"""

COLLECTION_LOOP = f"""
WITH runs AS (
    SELECT DISTINCT run_no FROM listing_entries
), posts AS (
    SELECT post_id, subreddit_name, run_no AS admitted_in,
        coalesce(run_no, (SELECT min(run_no) FROM runs)) AS handled_in
    FROM ({POSTS_AFTER_ALL_RUNS})
), all_comments AS (
    SELECT comment_id, post_id, body, pred_label AS old_label, false AS is_new FROM forum_comments
    UNION ALL
    SELECT comment_id, post_id, body, NULL, true FROM {ELIGIBLE_COMMENTS}
), per_post AS (
    SELECT post_id, count(*) FILTER (is_new) AS added, count(*) - count(old_label) AS rescored,
        count(*) FILTER (coalesce(old_label, pred_label) = 'positive') AS positives,
        count(*) FILTER (coalesce(old_label, pred_label) = 'negative') AS negatives
    FROM all_comments
    LEFT JOIN {scored("(FROM all_comments WHERE old_label IS NULL)")} USING (comment_id)
    GROUP BY post_id
)
SELECT run_no, name AS subreddit_name, count(*) FILTER (admitted_in = run_no) AS posts_added,
    coalesce(sum(added) FILTER (handled_in = run_no), 0)::BIGINT AS comments_added,
    coalesce(sum(rescored) FILTER (handled_in = run_no), 0)::BIGINT AS comments_scored,
    count(post_id) AS total_posts,
    coalesce(sum(positives), 0)::BIGINT AS positive_comments,
    coalesce(sum(negatives), 0)::BIGINT AS negative_comments
FROM (SELECT name, unnest((SELECT list(run_no) FROM runs)) AS run_no FROM communities)
LEFT JOIN posts p ON p.subreddit_name = name AND handled_in <= run_no
LEFT JOIN per_post USING (post_id)
GROUP BY run_no, name
"""
