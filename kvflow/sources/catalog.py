"""The Parquet tables read by the built-in jobs, with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "count_pairs": "pair_key string, pair_value bigint, load_day date",
    "seq_files": "file_path string, modified_at timestamp_ntz, file_bytes binary",
    "sweep_files": "file_path string, modified_at timestamp_ntz, file_bytes binary",
    "typed_pairs": "record_id bigint, dataset_name string, key_bytes binary, value_bytes binary",
    "dfs_files": "file_path string, kind string, modified_at timestamp_ntz, file_bytes binary",
    "backup_files": "file_path string, kind string, modified_at timestamp_ntz, file_bytes binary",
    "dfs_calls": (
        "call_id bigint, user_name string, verb string, source_paths array<string>, "
        "name_forms array<string>, target_path string"
    ),
    "dfs_listing": (
        "file_path string, cluster_name string, kind string, byte_count bigint, "
        "modified_at timestamp_ntz"
    ),
    "web_hits": (
        "hit_id bigint, cookie string, hit_time timestamp_ntz, logged_at timestamp_ntz, "
        "site_id bigint, page_id bigint, platform string, http_status int, bytes_sent bigint, "
        "load_ms double, params array<struct<param_name:string,param_value:string>>"
    ),
    "edge_sites": (
        "site_id bigint, site_name string, zone_name string, utc_offset_minutes smallint, "
        "price_per_gb decimal(8,4)"
    ),
    "page_links": "from_page bigint, to_page bigint",
    "matrix_cells": "matrix_name string, row_id bigint, col_id bigint, cell_value double",
    "sample_vectors": (
        "sample_id bigint, features array<float>, gain decimal(6,2), response double, outcome int"
    ),
    "documents": "doc_id bigint, text string, source string",
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def repartition_to_cores(df: DataFrame) -> DataFrame:
    """Repartition a scan before expensive per-row work, but only if it may leave cores idle.

    Spark divides a small table into one split per core, even with too few row groups to fill them.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() > cores else df.repartition(cores)
