"""Exact, reproducible bootstrap resampling for groups of any size.

Each group's values are sorted and split into blocks. The number of draws per block is determined
by recursively bisecting the group, with a binomial draw at each split. These draws are seeded by
their position in the group, so all blocks compute consistent counts without coordination.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvflow.functions.numbers import is_finite
from kvflow.functions.types import quoted
from kvflow.operators.ordering import group_in_chunks
from kvflow.session import map_batches, shuffle_partitions

_BLOCKS_PER_SUM = 4096


def bootstrap_means(
    df: DataFrame,
    group_col: str,
    value_col: str,
    resamples: int,
    seed: int,
    block_size: int = 16_384,
) -> DataFrame:
    """Compute the mean of each bootstrap resample of each group's values.

    Returns the group column, ``resample`` (1-based), ``size`` and ``mean``.

    Each resample draws as many values as the group has, uniformly with replacement. Null, NaN and
    infinite values are excluded, and a null key is treated as a regular group. The same values and
    ``seed`` produce bit-identical means, regardless of row order or partitioning.
    """
    if resamples < 1:
        raise ValueError("At least one resample must be asked for")
    values = df.select(quoted(group_col), F.col(quoted(value_col)).cast("double")).toDF(
        "group", "value"
    )
    blocks = group_in_chunks(
        values.where(is_finite(F.col("value"))), "group", "value", block_size
    )
    blocks = blocks.toDF("group", "block", "values", "size").withColumns(
        {
            "seed": F.shiftrightunsigned(
                F.xxhash64(F.lit(seed).cast("long"), "group"), 1
            ),
            "low": F.array_min("values"),
            "high": F.array_max("values"),
        }
    )

    def compute_partials(
        block: int, values: np.ndarray, size: int, seed: int
    ) -> list[float]:
        counts = _draw_block_counts(seed, size, block_size, block, resamples)
        rng = np.random.default_rng([seed, block, block + 1])
        scaled = values / size
        return [scaled[rng.integers(len(values), size=count)].sum() for count in counts]

    def resample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block, size, seed = (
                batch[name].tolist() for name in ("block", "size", "seed")
            )
            values = (row.values.to_numpy() for row in batch["values"])
            partials = pa.array(list(map(compute_partials, block, values, size, seed)))
            yield batch.set_column(2, "values", partials)

    num_partitions = shuffle_partitions(df.sparkSession)
    resampled = map_batches(
        blocks.repartition(num_partitions), resample_batches, blocks.schema.toNullable()
    )
    partials = resampled.select(
        "*", F.posexplode("values").alias("resample", "share")
    ).drop("values")
    clamped_mean = F.least(F.greatest("share", "low"), "high")
    means = _sum_block_partials(_sum_block_partials(partials, _BLOCKS_PER_SUM), 1 << 62)
    means = means.select("group", F.col("resample") + 1, "size", clamped_mean)
    return means.toDF(group_col, "resample", "size", "mean")


def _draw_block_counts(
    seed: int, group_size: int, block_size: int, block_index: int, resamples: int
) -> np.ndarray:
    counts = np.full(resamples, group_size)
    start = 0
    end = -(-group_size // block_size)
    while end - start > 1:
        mid = (start + end) // 2
        left_prob = (
            (mid - start)
            * block_size
            / (min(end * block_size, group_size) - start * block_size)
        )
        left_counts = np.random.default_rng([seed, start, end]).binomial(
            counts, left_prob
        )
        counts, start, end = (
            (left_counts, start, mid)
            if block_index < mid
            else (counts - left_counts, mid, end)
        )
    return counts


def _sum_block_partials(partials: DataFrame, blocks_per_sum: int) -> DataFrame:
    """Sum the partials of every ``blocks_per_sum`` consecutive blocks in a deterministic order."""
    total = F.aggregate(
        F.sort_array(F.collect_list("share")), F.lit(0.0), lambda acc, x: acc + x
    )
    bucket = F.expr(f"block div {blocks_per_sum}").alias("block")
    return partials.groupBy("group", "size", "resample", bucket).agg(
        total.alias("share"), F.min("low").alias("low"), F.max("high").alias("high")
    )
