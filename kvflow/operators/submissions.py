"""Validate a table of job submissions against the file system before any of them runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvflow.functions import paths
from kvflow.operators.joins import salted_join
from kvflow.session import shuffle_partitions
from kvflow.sources.filesystem import FILE
from kvflow.sources.listing import expand_globs, stat_paths


def validate_submissions(submissions: DataFrame, root: str | None = None) -> DataFrame:
    """Validate rows of ``id``, ``inputs`` (absolute paths with ``*`` wildcards) and ``output``.

    ``verdict`` is "invalid" if the ``inputs`` array is null or empty or ``output`` is null,
    "missing_input" if an input matches no non-hidden path, "output_exists", or "accepted". For
    accepted jobs, ``input_files`` and ``input_bytes`` hold the file count and total size. A file
    is counted once for every input that matches it.
    """
    is_complete = (
        F.coalesce(F.array_size("inputs") > 0, F.lit(False))
        & F.col("output").isNotNull()
    )
    inputs = submissions.where(is_complete).select(
        "id", F.explode("inputs").alias("input")
    )
    input_stats = (
        salted_join(inputs, _measure_inputs(inputs, root), "input", spread_by="id")
        .groupBy("id")
        .agg(F.count("*"), F.sum("files"), F.sum("bytes"))
        .toDF("id", "matched", "files", "bytes")
    )
    verdict = (
        F.when(~is_complete, "invalid")
        .when(~F.col("matched").eqNullSafe(F.array_size("inputs")), "missing_input")
        .when(F.col("exists"), "output_exists")
        .otherwise("accepted")
    )
    return (
        stat_paths(submissions, "output", root)
        .join(input_stats, "id", "left")
        .select(
            "id",
            verdict.alias("verdict"),
            F.when(verdict == "accepted", F.col("files")).alias("input_files"),
            F.when(verdict == "accepted", F.col("bytes")).alias("input_bytes"),
        )
    )


def _measure_inputs(inputs: DataFrame, root: str | None) -> DataFrame:
    """Return ``files`` and ``bytes`` for each ``input`` with matches, listing each only once."""
    # Use a fixed partition count: the rows are small, but each one triggers file system calls.
    distinct_inputs = (
        inputs.select("input")
        .distinct()
        .repartition(shuffle_partitions(inputs.sparkSession))
    )
    entries = expand_globs(
        distinct_inputs, paths.wildcard_to_glob(F.col("input")), root, max_depth=1
    )
    path = F.col("path")
    has_hidden_parent = (F.col("depth") == 1) & paths.has_hidden_name(
        paths.parent_path(path)
    )
    return (
        entries.where(~paths.has_hidden_name(path) & ~has_hidden_parent)
        .groupBy("input")
        .agg(
            F.count_if(F.col("kind") == FILE).alias("files"),
            F.sum("size").alias("bytes"),
        )
    )
