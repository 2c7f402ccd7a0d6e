"""Check that every query expressible in SQL returns the same rows as its DuckDB reference SQL."""

import pytest

from tests.support import assert_same_table, run_sql
from threadmood import schemas
from threadmood.operators import normalize, normalize_sql
from threadmood.plans import (
    collection_sql,
    communities_sql,
    distributions_sql,
    maintenance_sql,
    posts_sql,
    publication_sql,
    scoring_sql,
    streams_sql,
    text_sql,
    trends_sql,
)
from threadmood.plans.catalog import all_queries
from threadmood.sources.parquet import read_table

QUERIES = all_queries()

# SQL constants are named after their query, except for those mapped explicitly below.
SQL = {
    name.lower(): sql
    for module in (
        collection_sql,
        communities_sql,
        distributions_sql,
        maintenance_sql,
        posts_sql,
        scoring_sql,
        text_sql,
        trends_sql,
    )
    for name, sql in vars(module).items()
    if name.lower() in QUERIES
} | {
    "approx_frequent_terms": text_sql.FREQUENT_TERMS,
    "publish_community_reports": publication_sql.PUBLISHED_FIGURES,
    "stream_comments": streams_sql.TOPPED_UP_COMMENTS,
    "stream_community_requests": streams_sql.COMMUNITIES_AFTER_REQUESTS,
    "stream_ingest": streams_sql.ADMITTED_POSTS,
    "stream_scoring": streams_sql.BACKLOG_SCORES,
    "stream_summary_updates": streams_sql.UPDATED_SUMMARY,
    "stream_to_trends": streams_sql.TRENDS_AFTER_TOP_UP,
    "stream_trends": streams_sql.ALL_TIME_TRENDS,
}


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    expected = run_sql(SQL[name], sample_dir)
    assert expected.num_rows > 0
    assert_same_table(QUERIES[name](spark, sample_dir).toArrow(), expected)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_sql_on_edge_cases_with_large_table_plans(
    spark, awkward_dir, as_if_large, name
):
    assert_same_table(
        QUERIES[name](spark, awkward_dir).toArrow(), run_sql(SQL[name], awkward_dir)
    )


@pytest.mark.parametrize(
    "name",
    [
        "collection_loop",
        "comment_sentiment",
        "discover_communities",
        "fetch_cycle",
        "keyword_posts",
        "learn_term_weights",
        "publish_community_reports",
        "score_kde",
        "scoring_batches",
        "stream_summary_updates",
        "thread_tree",
    ],
)
def test_matches_sql_on_empty_tables(spark, data_dir, as_if_large, name):
    input_dir = data_dir(**dict.fromkeys(schemas.TABLES, []))
    assert_same_table(
        QUERIES[name](spark, input_dir).toArrow(), run_sql(SQL[name], input_dir)
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize(
    ("export", "sql"),
    [
        pytest.param(normalize.POSTS, normalize_sql.NORMALIZED_POSTS, id="posts"),
        pytest.param(
            normalize.COMMENTS, normalize_sql.NORMALIZED_COMMENTS, id="comments"
        ),
    ],
)
def test_normalized_exports_match_sql(spark, request, tables, export, sql):
    input_dir = request.getfixturevalue(tables)
    normalized_df = normalize.normalize(
        read_table(spark, input_dir, f"raw_{export.folder}"), export
    )
    assert_same_table(normalized_df.toArrow(), run_sql(sql, input_dir))
