"""Deterministic, size-bounded text sampling for training classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kvflow.operators.joins import lookup_join
from kvflow.session import materialize

_LEVELS_PER_HALVING = 16


def bounded_sample(
    df: DataFrame,
    group_col: str,
    max_texts: int,
    max_bytes: int,
    sizes_df: DataFrame | None = None,
) -> DataFrame:
    """Sample up to ``max_texts`` distinct texts and ``max_bytes`` total per ``group_col`` value.

    ``df`` must have ``text_hash`` and ``n_bytes`` columns. The hash assigns each text a level, with
    higher levels exponentially rarer. A histogram of a few hundred rows, regardless of input size,
    then gives the lowest level that fits both limits. Texts larger than a quarter of ``max_bytes``
    are excluded. If given, ``sizes_df`` is a cheaper DataFrame of the same rows from which to
    compute the histogram.
    """

    def assign_levels(input_df: DataFrame) -> DataFrame:
        uniform = (F.shiftrightunsigned("text_hash", 11) + 1) / float(2**53)
        level = F.floor(-F.log2(uniform) * _LEVELS_PER_HALVING)
        return input_df.where(F.col("n_bytes") <= max_bytes // 4).withColumn(
            "level", level
        )

    texts = assign_levels(df if sizes_df is None else sizes_df)
    texts = texts.select(group_col, "level", "text_hash", "n_bytes").distinct()
    histogram = texts.groupBy(group_col, "level").agg(
        F.count("*").alias("texts"), F.sum("n_bytes").alias("bytes")
    )
    window = Window.partitionBy(group_col).orderBy(F.desc("level"))
    fits = (F.sum("texts").over(window) <= max_texts) & (
        F.sum("bytes").over(window) <= max_bytes
    )
    selected_levels = histogram.withColumn("fits", fits).where("fits")
    cutoffs = materialize(
        selected_levels.groupBy(group_col).agg(F.min("level").alias("lowest"))
    )
    sampled = lookup_join(assign_levels(df), cutoffs, group_col, "text_hash").where(
        "level >= lowest"
    )
    return sampled.select(df.columns).dropDuplicates([group_col, "text_hash"])
