"""Jobs over parameter sweep results, which have nested keys and may use any compression codec."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvflow.formats.codecs import ALL_CODECS
from kvflow.functions.maps import sorted_entries
from kvflow.functions.paths import name_from_end
from kvflow.operators.jobs import run_job
from kvflow.operators.maintenance import compact_files
from kvflow.plans.datasets import restore_job_files
from kvflow.session import work_path
from kvflow.sources.sequence_scan import read_pairs

SWEEP_SCHEMA = (
    "key struct<model:string,grid:array<double>,settings:map<string,double>>, "
    "value struct<run_id:long,score:double,log:string>"
)

# Input bytes per output file, which also sets the input size of each task.
_RECOMPRESSED_FILE_BYTES = 32 << 20


def _restore_sweep_folders(spark: SparkSession, data_dir: str) -> str:
    return restore_job_files(spark, data_dir, "/data/sweeps", "sweep_files").glob(
        "/data/sweeps/*/"
    )


def recompress_sequence_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite each sweep with zlib block compression; hash values to show they are unchanged."""
    sweep_name = name_from_end(F.col("path"), 2).alias("sweep_name")
    output = compact_files(
        spark,
        _restore_sweep_folders(spark, data_dir),
        work_path(spark, "sweeps"),
        folder=sweep_name,
        file_bytes=_RECOMPRESSED_FILE_BYTES,
        codecs=ALL_CODECS,
    )
    records = read_pairs(
        spark, output, raw=True, file_columns=[sweep_name], recursive=True
    )
    return records.selectExpr(
        "sweep_name", "lower(hex(key)) AS key_hex", "sha2(value, 256) AS value_sha256"
    )


def reduce_function_by_nested_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run count and best run per parameter setting, regardless of key encoding."""

    def rank_key(score, run_id):
        return (0, 0, -run_id) if math.isnan(score) else (1, score, -run_id)

    def select_best_run(key, summaries):
        run_count, *best = next(summaries)
        for partial_count, *candidate in summaries:
            run_count += partial_count
            if rank_key(*candidate) > rank_key(*best):
                best = candidate
        yield key, (run_count, *best)

    # Adding 0.0 normalizes -0.0 to 0.0.
    normalized_key = F.struct(
        "key.model",
        F.transform("key.grid", lambda x: x + 0.0).alias("grid"),
        F.transform_values("key.settings", lambda _, x: x + 0.0).alias("settings"),
    )
    summary = F.expr(
        "named_struct('records', 1L, 'best_score', value.score + 0D, 'best_run', value.run_id)"
    )
    job = run_job(
        spark,
        "best run per setting",
        _restore_sweep_folders(spark, data_dir),
        work_path(spark, "best-runs"),
        mapper=(normalized_key, summary),
        combiner=select_best_run,
        reducer=select_best_run,
        input_schema=SWEEP_SCHEMA,
        codecs=ALL_CODECS,
    )
    settings = sorted_entries(F.col("settings"), "setting_name", "setting_value")
    return job.read().select("key.*", "value.*").withColumn("settings", settings)
