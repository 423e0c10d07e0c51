"""Sparse matrices in coordinate format: one ``row_id, col_id, cell_value`` row per entry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvflow.operators.joins import repeated_join, two_sided_salted_join
from kvflow.session import materialize, materialize_with_metrics, release


def multiply(left: DataFrame, right: DataFrame) -> DataFrame:
    """Multiply two sparse matrices, keeping computed entries even if their value is 0.

    The cost of an inner index is the size of its column in ``left`` times that of its row in
    ``right``. Skewed indexes are salted along the larger of the two, so neither a dense column nor
    a dense row ends up in a single task.
    """
    left = materialize(
        left.selectExpr("row_id", "col_id AS shared", "cell_value AS left_value")
    )
    right = materialize(
        right.selectExpr("row_id AS shared", "col_id", "cell_value AS right_value")
    )
    products = two_sided_salted_join(left, right, "shared", "row_id", "col_id")
    return products.groupBy("row_id", "col_id").agg(
        F.sum(F.col("left_value") * F.col("right_value")).alias("cell_value")
    )


def power_iteration(matrix: DataFrame, iterations: int = 10) -> DataFrame:
    """Approximate the dominant eigenvector, returning ``index_id``, ``weight`` and ``growth``.

    Starts from a vector of ones. Each iteration normalizes the weights by their maximum absolute
    value, unless that is 0. ``growth`` is the last such norm, which estimates the magnitude of the
    eigenvalue.
    """
    matrix = materialize(matrix)
    indexes = materialize(
        matrix.select(
            F.explode(F.array("row_id", "col_id")).alias("index_id")
        ).distinct()
    )
    vector = indexes.withColumn("weight", F.lit(1.0))
    norm = 1.0
    previous = vector
    with repeated_join(matrix, "col_id", spread_by="row_id") as join_with_matrix:
        for _ in range(iterations):
            terms = join_with_matrix(vector.toDF("col_id", "weight"))
            product, metrics = materialize_with_metrics(
                indexes.withColumn("weight", F.lit(0.0))
                .union(terms.selectExpr("row_id", "cell_value * weight"))
                .groupBy("index_id")
                .agg(F.sum("weight").alias("weight")),
                largest=F.max(F.abs("weight")),
            )
            norm = metrics["largest"] or 0.0
            vector = product.withColumn("weight", F.col("weight") / (norm or 1.0))
            release(previous)
            previous = product
    release(matrix)
    return vector.withColumn("growth", F.lit(norm))
