"""DuckDB SQL equivalents of ``normalize.normalize`` for ``raw_posts`` and ``raw_comments``."""


def _trim_sql(column: str) -> str:
    return f"trim(nullif({column}, ''), ' ')"


def _clean_text_sql(column: str) -> str:
    single_line = (
        rf"trim(regexp_replace(nullif({column}, ''), '[\t-\r ]+', ' ', 'g'), ' ')"
    )
    return rf"""lower(regexp_replace(replace({single_line}, '"', ''''), '[^\x00-\x7F]', '', 'g'))"""


_TIME_COLUMNS = """to_timestamp(created_utc) AS created_ts,
    (to_timestamp(created_utc) AT TIME ZONE 'UTC')::DATE AS created_date,
    strftime(to_timestamp(created_utc) AT TIME ZONE 'UTC', '%H:%M') AS created_time"""

_KARMA_COLUMNS = """author_comment_karma::BIGINT AS author_comment_karma,
    author_link_karma::BIGINT AS author_link_karma"""

NORMALIZED_POSTS = f"""
SELECT *, {_TIME_COLUMNS}
FROM (
    SELECT {_trim_sql("post_id")} AS post_id, lower({_trim_sql("subreddit")}) AS subreddit,
        {_clean_text_sql("title")} AS title, {_trim_sql("author")} AS author, score::BIGINT AS score,
        num_comments::BIGINT AS num_comments, created_utc, {_clean_text_sql("selftext")} AS selftext,
        nullif(fetch_type, '') AS fetch_type, {_KARMA_COLUMNS}
    FROM raw_posts
)
WHERE post_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY post_id
    ORDER BY created_utc DESC, score DESC, subreddit DESC, title DESC, author DESC,
        num_comments DESC, selftext DESC, fetch_type DESC, author_comment_karma DESC,
        author_link_karma DESC
) = 1
"""

NORMALIZED_COMMENTS = f"""
SELECT *, {_TIME_COLUMNS}, length(body)::INT AS body_len_chars,
    len(string_split(body, ' '))::INT AS body_len_words,
    len(regexp_split_to_array(body, 'https?://[^ ]+'))::INT AS num_urls,
    len(regexp_extract_all(body, 'https?://[^ ]+'))::INT AS url_count,
    (dayofweek(to_timestamp(created_utc) AT TIME ZONE 'UTC') + 1)::INT AS created_dayofweek
FROM (
    SELECT {_trim_sql("comment_id")} AS comment_id, {_trim_sql("post_id")} AS post_id,
        {_trim_sql("parent_id")} AS parent_id, {_trim_sql("author")} AS author,
        {_clean_text_sql("body")} AS body, score::BIGINT AS score, created_utc, {_KARMA_COLUMNS}
    FROM raw_comments
)
WHERE comment_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY comment_id
    ORDER BY created_utc DESC, score DESC, post_id DESC, parent_id DESC, author DESC, body DESC,
        author_comment_karma DESC, author_link_karma DESC
) = 1
"""
