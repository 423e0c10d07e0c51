"""Statistics and ML models over feature vectors of instrument readings."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kvflow.functions.numbers import is_finite
from kvflow.operators.clustering import k_means
from kvflow.operators.moments import (
    covariance_table,
    fit_least_squares,
    compute_principal_components,
)
from kvflow.session import create_local_df
from kvflow.sources.catalog import load_table

FEATURE_COUNT = 8


def _feature_columns() -> list[Column]:
    return [F.get("features", index).cast("double") for index in range(FEATURE_COUNT)]


def _load_valid_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the samples that have exactly ``FEATURE_COUNT`` features, all finite."""
    # Null, NaN and infinity propagate through the sum, and floats cast to double can't overflow it.
    is_valid = (F.size("features") == FEATURE_COUNT) & is_finite(
        sum(_feature_columns())
    )
    return load_table(spark, data_dir, "sample_vectors").where(is_valid)


def feature_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feature means and the covariance and correlation matrices."""
    return covariance_table(_load_valid_samples(spark, data_dir), _feature_columns())


def principal_components(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Return the loadings and explained variance of the top ``count`` principal components."""
    components = compute_principal_components(
        _load_valid_samples(spark, data_dir), _feature_columns(), count
    )
    rows = [
        (component, feature_index, loading, variance)
        for component, (variance, loadings) in enumerate(components, start=1)
        for feature_index, loading in enumerate(loadings)
    ]
    return create_local_df(
        spark, rows, "component int, feature_index int, loading double, variance double"
    )


def linear_regression_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares model of the response. Term 0 is the intercept; the rest are slopes."""
    training_df = _load_valid_samples(spark, data_dir).where(
        is_finite(F.col("response"))
    )
    fit = fit_least_squares(training_df, _feature_columns(), F.col("response"))
    terms = enumerate(fit.coefficients) if fit else []
    rows = [(term, coefficient, fit.samples, fit.rmse) for term, coefficient in terms]
    return create_local_df(
        spark, rows, "term int, coefficient double, samples long, rmse double"
    )


def logistic_regression_scores(
    spark: SparkSession, data_dir: str, penalty: float = 0.005
) -> DataFrame:
    """Train on the labelled samples and predict the probability of outcome 1 for every sample.

    The model minimizes the mean log loss plus ``penalty`` times the sum of its squared weights.
    Returns an empty DataFrame unless both classes are present.
    """
    is_labelled = F.coalesce(F.col("outcome").isin(0, 1), F.lit(False))
    samples = _load_valid_samples(spark, data_dir).withColumn("trained_on", is_labelled)
    training_df = samples.where("trained_on").select(
        array_to_vector(F.col("features")).alias("features"),
        F.col("outcome").alias("label"),
    )
    if training_df.select("label").distinct().count() < 2:
        return create_local_df(
            spark, [], "sample_id long, trained_on boolean, probability double"
        )

    # Spark ML scales the L2 penalty by 1/2. Small probabilities need the tight tolerance, because
    # their relative error equals the absolute error of the margin.
    model = LogisticRegression(
        regParam=2 * penalty, standardization=False, tol=1e-10, maxIter=500
    )
    model = model.fit(training_df)
    weights = model.coefficients.toArray().tolist()
    margin = sum(
        (x * weight for x, weight in zip(_feature_columns(), weights)),
        F.lit(model.intercept),
    )
    return samples.select(
        "sample_id", "trained_on", (1 / (1 + F.exp(-margin))).alias("probability")
    )


def kmeans_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 6, seed: int = 0
) -> DataFrame:
    """Return each sample's k-means cluster and its squared distance to the centroid."""
    assignments = k_means(
        _load_valid_samples(spark, data_dir),
        "sample_id",
        _feature_columns(),
        clusters,
        seed,
    )
    return assignments.toDF("sample_id", "cluster_id", "squared_distance")


FEATURE_COVARIANCE_SQL = """
WITH readings AS (
    SELECT sample_id, unnest(features)::DOUBLE AS x,
        (generate_subscripts(features, 1) - 1)::INTEGER AS place
    FROM sample_vectors WHERE len(features) = 8 AND len([x FOR x IN features IF isfinite(x)]) = 8
)
SELECT a.place AS feature_i, b.place AS feature_j, count(*) AS samples, avg(a.x) AS mean_i,
    covar_samp(a.x, b.x) AS covariance,
    covar_samp(a.x, b.x) / nullif(stddev_samp(a.x) * stddev_samp(b.x), 0) AS correlation
FROM readings a JOIN readings b USING (sample_id) GROUP BY ALL HAVING count(*) >= 2
"""
