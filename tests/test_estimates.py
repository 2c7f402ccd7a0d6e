"""Tests that approximations and trained models stay within their documented error bounds."""

import json
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.support import NOW, NOW_EPOCH, comment, run_sql, values
from threadmood.jobs import training
from threadmood.operators import clustering, density, distributions
from threadmood.operators.scoring import with_sentiment
from threadmood.plans import communities, scoring
from threadmood.plans import distributions as distribution_plans
from threadmood.plans.communities_sql import EXACT_ACTIVE_AUTHORS
from threadmood.plans.distributions_sql import EXACT_COMMUNITY_KDE, SCORES_LONG
from threadmood.schemas import MEAN_COLUMNS, SCORE_COLUMNS, SENTIMENTS


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def pair_by_key(actual, expected, *key_cols):
    actual, expected = (
        {tuple(row[name] for name in key_cols): row for row in table.to_pylist()}
        for table in (actual.toArrow(), expected)
    )
    assert actual.keys() == expected.keys()
    return [(actual[key], expected[key]) for key in expected]


def assert_author_estimates_close(spark, input_dir):
    approx_df = communities.approx_active_authors(spark, input_dir)
    exact_table = run_sql(EXACT_ACTIVE_AUTHORS, input_dir)
    for estimate, exact in pair_by_key(
        approx_df, exact_table, "subreddit_name", "period"
    ):
        assert estimate["comments_count"] == exact["comments_count"]
        assert estimate["authors"] == pytest.approx(exact["authors"], rel=0.05)


def test_approx_active_authors_within_tolerance(spark, tables):
    assert_author_estimates_close(spark, tables)


def test_approx_active_authors_beyond_sketch_exact_range(spark, data_dir):
    comments = [
        comment(f"c{n}", author=f"user{n % 30_000}", epoch=NOW_EPOCH - 200 * n)
        for n in range(50_000)
    ]
    assert_author_estimates_close(spark, data_dir(forum_comments=comments))


def test_approx_score_quantiles_within_rank_error(spark, tables):
    scores = defaultdict(list)
    for row in run_sql(
        f"FROM ({SCORES_LONG}) WHERE probability NOT NULL", tables
    ).to_pylist():
        scores[row["subreddit_name"], row["sentiment"]].append(row["probability"])
    rows = distribution_plans.approx_score_quantiles(spark, tables).collect()
    assert {row[:2] for row in rows} == scores.keys()
    for name, sentiment, count, *estimates in rows:
        group_scores = np.array(scores[name, sentiment])
        assert count == len(group_scores)
        for quantile, value in zip((0.1, 0.5, 0.9), estimates):
            assert value in group_scores
            assert (group_scores < value).sum() <= (quantile + 0.002) * count + 1
            assert (group_scores <= value).sum() >= (quantile - 0.002) * count - 1


def test_quantile_sketches_merge_across_partitions(spark):
    df = spark.range(0, 200_000, numPartitions=16).selectExpr("id / 200000 AS p")
    (result,) = distributions.compute_approx_quantiles(df, ["p"]).collect()
    assert (result.p10, result.p50, result.p90) == pytest.approx(
        (0.1, 0.5, 0.9), abs=0.002
    )


def test_approx_community_kde_within_tolerance(spark, tables):
    approx_df = distribution_plans.approx_community_kde(spark, tables)
    exact_table = run_sql(EXACT_COMMUNITY_KDE, tables)
    for estimate, exact in pair_by_key(
        approx_df, exact_table, "subreddit_name", "sentiment", "point"
    ):
        assert estimate["comments_count"] == exact["comments_count"]
        assert math.isclose(estimate["bandwidth"], exact["bandwidth"], rel_tol=1e-9)
        assert math.isclose(
            estimate["density"], exact["density"], rel_tol=0.005, abs_tol=2e-12
        )


@pytest.mark.parametrize(
    ("terms", "tolerance"),
    [(density.EXACT_TERMS, 1e-11), (density.APPROXIMATE_TERMS, 0.005)],
)
def test_kde_matches_direct_kernel_sum_on_edge_case_distributions(
    spark, as_if_large, terms, tolerance
):
    rng = random.Random(1)
    valid_groups = {
        "needle": [0.5 + rng.uniform(1, 2) * 1e-8 for _ in range(50)],
        "two_points": [0.0, 1.0],
        "outlier": [0.3] * 500 + [0.9],
        "tails": [rng.gauss(0.5, 0.02) for _ in range(300)],
    }
    degenerate_groups = {"flat": [0.1] * 7, "single": [0.5, None]}
    rows = [
        (name, value)
        for name, samples in (valid_groups | degenerate_groups).items()
        for value in samples
    ]
    df = spark.createDataFrame(rows, "name string, p double")
    curves = density.compute_kde_curves(df, ["p"], ["name"], terms=terms).collect()
    assert Counter(row.name for row in curves) == dict.fromkeys(valid_groups, 51)
    for row in curves:
        samples = np.array(valid_groups[row.name])
        assert row.bandwidth == pytest.approx(
            samples.std(ddof=1) * len(samples) ** -0.2, rel=1e-6
        )
        kernels = np.exp(-(((row.x - samples) / row.bandwidth) ** 2) / 2)
        expected = kernels.mean() / (row.bandwidth * math.sqrt(2 * math.pi))
        assert row.density == pytest.approx(
            expected, rel=tolerance, abs=density.MIN_DENSITY
        )


def assert_clusters_converged(clustered_df, num_clusters):
    rows = clustered_df.collect()
    profiles = np.array([[row[name] for name in MEAN_COLUMNS] for row in rows])
    assignments = np.array([row.cluster for row in rows])
    assert set(assignments) == set(range(num_clusters))
    centroids = np.array(
        [
            profiles[assignments == cluster].mean(axis=0)
            for cluster in range(num_clusters)
        ]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), assignments]
    assert [row.distance for row in rows] == pytest.approx(assigned_distances)
    assert (
        assigned_distances <= distances.min(axis=1) + 2 * clustering.TOLERANCE
    ).all()
    return (assigned_distances**2).sum(), (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def test_clusters_explain_most_of_the_variance(spark, sample_dir):
    clustered_df = communities.cluster_communities(spark, sample_dir)
    within_ss, total_ss = assert_clusters_converged(clustered_df, 4)
    assert within_ss < 0.5 * total_ss


@pytest.mark.parametrize("distinct", [1, 3, 4])
def test_few_distinct_profiles_each_get_a_cluster(spark, distinct):
    offsets = [0.0] * 300 + [1e-1, 1e-6, 1e-12][: distinct - 1]
    rows = [(0.2, 0.5, 0.3 + offset) for offset in offsets]
    profiles_df = spark.createDataFrame(rows, list(MEAN_COLUMNS))
    assert_clusters_converged(clustering.cluster_profiles(profiles_df), distinct)


def test_classifier_beats_majority_class_baseline_on_holdout_week(
    spark, sample_dir, tmp_path
):
    rows = scoring.train_sentiment_classifier(
        spark, sample_dir, str(tmp_path)
    ).collect()
    non_training_query = "FROM forum_comments WHERE pred_label IS NULL OR created_datetime >= '2024-01-24'"
    assert len(rows) == run_sql(non_training_query, sample_dir).num_rows
    for row in rows:
        scores = [row[name] for name in SCORE_COLUMNS]
        assert sum(scores) == pytest.approx(1)
        assert row.pred_label == SENTIMENTS[np.argmax(scores)]
    held_out = [row for row in rows if row.stored_label]
    agreement = np.mean([row.pred_label == row.stored_label for row in held_out])
    baseline = max(Counter(row.stored_label for row in held_out).values()) / len(
        held_out
    )
    assert agreement > baseline + 0.2
    (report_path,) = (tmp_path / "agreement").glob("*.json")
    expected = {"held_out": len(held_out), "agreement": agreement, "baseline": baseline}
    assert json.loads(report_path.read_text()) == pytest.approx(expected)


def test_saved_classifier_is_fit_only_on_training_comments(spark, frame, tmp_path):
    train_epoch = NOW_EPOCH - 1
    comments = [
        comment(
            "a", label="positive", body="filler " * 600 + "fine", epoch=train_epoch
        ),
        comment("b", label="positive", body="fine", epoch=train_epoch),
        comment(
            "c", label="negative", body="filler " * 600 + "poor", epoch=train_epoch
        ),
        comment("d", label="neutral", body="filler " * 600, epoch=train_epoch),
        comment("held_out", label="negative", body="novel"),
        comment("unknown_label", label="spam", body="junk", epoch=train_epoch),
    ]
    predictions_df = training.train_classifier(
        frame("forum_comments", comments), str(tmp_path), NOW
    )
    assert values(predictions_df, "comment_id", "pred_label") == [
        ("held_out", "positive"),
        ("unknown_label", "positive"),
    ]
    tokens = run_sql("SELECT DISTINCT token FROM model_weights", tmp_path)[
        "token"
    ].to_pylist()
    assert sorted(tokens) == ["<bias>", "filler", "fine", "poor"]
    new_comments_df = frame("forum_comments", [comment("e", body="Poor, poor!")])
    scored_df = with_sentiment(
        new_comments_df, training.load_classifier(spark, str(tmp_path))
    )
    assert values(scored_df, "pred_label") == ["negative"]
