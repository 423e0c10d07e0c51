"""Tests for the model-fitting jobs, checked against NumPy on the full sample table."""

import numpy as np
import pytest

from kvflow.plans import models
from tests.support.tables import (
    assert_same_rows,
    collect_rows,
    read_table_rows,
    write_tables,
)


def load_valid_samples(data_dir):
    """Return IDs, features, responses and outcomes sorted by ID, with NaN for missing labels."""
    rows = sorted(
        (sample_id, features, response, outcome)
        for sample_id, features, _, response, outcome in read_table_rows(
            data_dir, "sample_vectors"
        )
        if len(features or []) == 8 and np.isfinite(np.array(features, float)).all()
    )
    ids, *columns = zip(*rows)
    return list(ids), *(np.array(column, float) for column in columns)


def with_intercept(features):
    return np.column_stack([np.ones(len(features)), features])


def write_sample_vectors(tmp_path, vectors):
    rows = [
        (sample_id, vector, None, 2.0, 1) for sample_id, vector in enumerate(vectors)
    ]
    return write_tables(tmp_path, sample_vectors=rows)


def test_linear_regression_matches_numpy_least_squares(spark, data_dir):
    _, features, response, _ = load_valid_samples(data_dir)
    is_labelled = np.isfinite(response)
    design = with_intercept(features)[is_labelled]
    response = response[is_labelled]
    expected_fit = design @ np.linalg.lstsq(design, response)[0]
    terms, coefficients, sample_counts, rmse = zip(
        *sorted(collect_rows(models.linear_regression_fit(spark, data_dir)))
    )
    assert terms == tuple(range(9))
    assert set(sample_counts) == {len(response)}
    np.testing.assert_allclose(design @ coefficients, expected_fit, atol=1e-9)
    np.testing.assert_allclose(rmse, np.sqrt(np.mean((response - expected_fit) ** 2)))


def test_principal_components(spark, data_dir):
    covariance = np.cov(load_valid_samples(data_dir)[1].T)
    rows = np.array(
        sorted(collect_rows(models.principal_components(spark, data_dir)))
    ).reshape(3, 8, 4)
    components = rows[:, :, 2]
    variances = rows[:, 0, 3]
    np.testing.assert_allclose(variances, np.linalg.svd(covariance)[1][:3])
    np.testing.assert_allclose(
        components @ covariance, variances[:, None] * components, atol=1e-9
    )
    np.testing.assert_allclose(components @ components.T, np.eye(3), atol=1e-12)
    assert (components.max(axis=1) == np.abs(components).max(axis=1)).all()


def test_logistic_scores_match_newtons_method(spark, data_dir):
    ids, features, _, outcome = load_valid_samples(data_dir)
    is_labelled = np.isin(outcome, (0, 1))
    design = with_intercept(features)[is_labelled]
    labels = outcome[is_labelled]
    penalty = np.diag([0] + [0.01] * 8)
    weights = np.zeros(9)
    for _ in range(50):
        probs = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (probs - labels) / len(labels) + penalty @ weights
        hessian = design.T * (probs * (1 - probs)) @ design / len(labels) + penalty
        weights -= np.linalg.solve(hessian, gradient)
    expected_scores = 1 / (1 + np.exp(-with_intercept(features) @ weights))
    expected = zip(ids, is_labelled.tolist(), expected_scores.tolist())
    assert_same_rows(models.logistic_regression_scores(spark, data_dir), expected, 1e-3)


def test_kmeans_converges_and_is_deterministic(spark, data_dir):
    ids, features, _, _ = load_valid_samples(data_dir)
    rows = sorted(collect_rows(models.kmeans_clusters(spark, data_dir)))
    actual_ids, cluster, distance = map(np.array, zip(*rows))
    assert actual_ids.tolist() == ids
    assert set(cluster) == set(range(6))
    centroids = np.array(
        [features[cluster == cluster_id].mean(axis=0) for cluster_id in range(6)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    np.testing.assert_allclose(
        distance, distances[np.arange(len(ids)), cluster], atol=1e-12
    )
    assert (distances.argmin(axis=1) == cluster).mean() >= 0.99
    assert_same_rows(models.kmeans_clusters(spark, data_dir), rows)


def test_kmeans_assigns_own_cluster_to_rare_vectors_when_few_are_distinct(
    spark, tmp_path
):
    vectors = [[0.1] * 8] * 20_000 + [[0.2] * 8, [7.0] * 8]
    rows = sorted(
        collect_rows(
            models.kmeans_clusters(spark, write_sample_vectors(tmp_path, vectors))
        )
    )
    assert sorted(cluster for _, cluster, _ in rows[-3:]) == [0, 1, 2]
    assert {distance for _, _, distance in rows} == {0}


@pytest.mark.parametrize(
    ("job", "rows_for_one_sample"),
    [
        (models.feature_covariance, 0),
        (models.principal_components, 0),
        (models.logistic_regression_scores, 0),
        (models.linear_regression_fit, 9),
        (models.kmeans_clusters, 1),
    ],
)
def test_too_few_samples(spark, tmp_path, job, rows_for_one_sample):
    assert job(spark, write_sample_vectors(tmp_path / "none", [None])).count() == 0
    assert (
        job(spark, write_sample_vectors(tmp_path / "one", [[1.0] * 8])).count()
        == rows_for_one_sample
    )
