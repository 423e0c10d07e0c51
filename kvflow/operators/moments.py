"""Reducing many numeric vectors to their means and covariances, and the models those determine.

The data is reduced by aggregation. Only the result, a matrix with one row per feature,
reaches NumPy.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class LinearFit(NamedTuple):
    """``coefficients`` holds the intercept, then one slope per feature."""

    coefficients: list[float]
    samples: int
    rmse: float


def compute_moments(rows: DataFrame, features: Sequence[Column]) -> DataFrame:
    """One row: the number of ``samples``, their ``means``, and the sample ``covariances``.

    Plain sums run several times faster than ``covar_samp``. They are taken around the means of a
    first pass, so that a large mean cancels nothing and a constant has exactly no variance.
    """
    places = range(len(features))
    numbers = rows.select(*(features[i].cast("double").alias(f"x{i}") for i in places))
    # Rounding may carry the mean of a constant past the constant itself.
    centres = (
        f"coalesce(least(greatest(avg(x{i}), min(x{i})), max(x{i})), 0)" for i in places
    )
    origin = [
        f"double('{centre!r}')" for centre in numbers.selectExpr(*centres).first()
    ]
    shifted = numbers.selectExpr(*(f"x{i} - {origin[i]} AS x{i}" for i in places))

    def covariance(i: int, j: int) -> str:
        products = f"sum(x{min(i, j)} * x{max(i, j)})"
        return (
            f"try_divide({products} - sum(x{i}) * sum(x{j}) / count(*), count(*) - 1)"
        )

    means = _array_sql(f"{origin[i]} + sum(x{i}) / count(*)" for i in places)
    matrix = _array_sql(_array_sql(covariance(i, j) for j in places) for i in places)
    return shifted.selectExpr(
        "count(*) AS samples", f"{means} AS means", f"{matrix} AS covariances"
    )


def _array_sql(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def covariance_table(rows: DataFrame, features: Sequence[Column]) -> DataFrame:
    """One row per ordered pair of features, or none with fewer than two samples.

    The correlation is null if either feature is constant.
    """
    spread = "sqrt(covariances[feature_i][feature_i]) * sqrt(covariances[feature_j][feature_j])"
    return (
        compute_moments(rows, features)
        .where("samples >= 2")
        .selectExpr("*", "posexplode(covariances) AS (feature_i, line)")
        .selectExpr("*", "posexplode(line) AS (feature_j, covariance)")
        .selectExpr(
            "feature_i",
            "feature_j",
            "samples",
            "means[feature_i] AS mean_i",
            "covariance",
            f"try_divide(covariance, {spread}) AS correlation",
        )
    )


def compute_principal_components(
    rows: DataFrame, features: Sequence[Column], count: int
) -> list[tuple[float, list[float]]]:
    """(variance, unit vector) of the ``count`` directions of greatest variance, greatest first.

    A vector's sign makes its largest loading positive. Fewer than two samples give no axes.
    """
    summary = compute_moments(rows, features).first()
    if summary.samples < 2:
        return []
    variances, vectors = np.linalg.eigh(summary.covariances)
    return [
        (
            float(variance),
            (axis * np.sign(axis[np.abs(axis).round(12).argmax()])).tolist(),
        )
        for variance, axis in zip(variances[::-1][:count], vectors.T[::-1])
    ]


def fit_least_squares(
    rows: DataFrame, features: Sequence[Column], response: Column
) -> LinearFit | None:
    """The linear model with the least squared error, or None without rows.

    Constant or dependent features are fine: they give one of the equally good fits.
    """
    summary = compute_moments(rows, [*features, response]).first()
    if not summary.samples:
        return None
    means = np.array(summary.means)
    covariances = np.nan_to_num(np.array(summary.covariances, dtype=float))
    # Solved on correlations, so that features of very different scales do not look dependent.
    scales = np.sqrt(np.diag(covariances)[:-1])
    scales[scales == 0] = 1
    correlations = covariances[:-1, :-1] / np.outer(scales, scales)
    slopes = np.linalg.lstsq(correlations, covariances[:-1, -1] / scales)[0] / scales
    intercept = float(means[-1] - slopes @ means[:-1])

    # A second pass: for a close fit, the error that the covariances imply is mostly cancellation.
    fitted = sum(
        (x * slope for x, slope in zip(features, slopes.tolist())), F.lit(intercept)
    )
    (rmse,) = rows.agg(F.sqrt(F.avg((response - fitted) ** 2))).first()
    return LinearFit([intercept, *slopes.tolist()], summary.samples, rmse)
