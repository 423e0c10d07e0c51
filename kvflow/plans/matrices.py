"""Jobs over sparse matrices stored as key/value pairs in coordinate (COO) format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvflow.functions.numbers import is_finite
from kvflow.operators.matrices import multiply, power_iteration
from kvflow.sources.catalog import load_table


def _load_matrix(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the finite entries of a matrix, summing those with duplicate coordinates."""
    return (
        load_table(spark, data_dir, "matrix_cells")
        .where((F.col("matrix_name") == name) & is_finite(F.col("cell_value")))
        .groupBy("row_id", "col_id")
        .agg(F.sum("cell_value").alias("cell_value"))
    )


def sparse_matrix_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply matrix "a" by matrix "b"."""
    return multiply(
        _load_matrix(spark, data_dir, "a"), _load_matrix(spark, data_dir, "b")
    )


def matrix_power_iteration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the dominant eigenvector of matrix "a" with ten power iterations."""
    return power_iteration(_load_matrix(spark, data_dir, "a"), iterations=10)


SPARSE_MATRIX_PRODUCT_SQL = """
SELECT a.row_id, b.col_id, sum(a.cell_value * b.cell_value) AS cell_value
FROM matrix_cells a JOIN matrix_cells b ON b.row_id = a.col_id
WHERE a.matrix_name = 'a' AND isfinite(a.cell_value)
    AND b.matrix_name = 'b' AND isfinite(b.cell_value)
GROUP BY ALL
"""

MATRIX_POWER_ITERATION_SQL = """
WITH RECURSIVE a AS (SELECT * FROM matrix_cells WHERE matrix_name = 'a' AND isfinite(cell_value)),
indexes AS (SELECT row_id AS index_id FROM a UNION SELECT col_id FROM a),
weights(step, index_id, weight, growth) AS (
    SELECT 0, index_id, 1::DOUBLE, 1::DOUBLE FROM indexes
    UNION ALL
    SELECT step + 1, index_id, coalesce(product / nullif(max(abs(product)) OVER (), 0), 0),
        max(abs(product)) OVER ()
    FROM weights LEFT JOIN (
        SELECT row_id AS index_id, sum(cell_value * weight) AS product
        FROM weights JOIN a ON col_id = index_id GROUP BY row_id
    ) USING (index_id)
    WHERE step < 10
)
SELECT index_id, weight, growth FROM weights WHERE step = 10
"""
