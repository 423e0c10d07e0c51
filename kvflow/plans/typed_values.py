"""Jobs over typed records: decoding, normalization, and maps as values and grouping keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kvflow.functions.maps import last_rule_per_name
from kvflow.functions.numbers import sum_or_zero
from kvflow.functions.types import normalize_types
from kvflow.operators.dynamic_values import (
    explode_nodes,
    normalize_values,
    summarize_types,
)
from kvflow.operators.ordering import running_total
from kvflow.operators.path_queries import find_by_path
from kvflow.plans.datasets import load_distinct_hits
from kvflow.sources.catalog import load_table, repartition_to_cores

PROFILED_PATHS = (
    "key",
    "key[0]",
    "key{1}",
    "value[0][1]",
    "value{drutrel}",
    "value[0]{drutrel}",
)


def normalize_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Widen each column of the instrument readings to a type the record format supports."""
    return normalize_types(load_table(spark, data_dir, "sample_vectors"))


def decode_typed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode schemaless keys and values into a flat, queryable table with one row per node."""
    records = load_table(spark, data_dir, "typed_pairs").drop("dataset_name")
    unpivoted = repartition_to_cores(records).selectExpr(
        "record_id",
        "stack(2, 'key', key_bytes, 'value', value_bytes) AS (side, stored)",
    )
    return explode_nodes(unpivoted, "stored")


def normalize_typed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each schemaless value's normalized form as hex, or why normalization failed."""
    values = load_table(spark, data_dir, "typed_pairs").select(
        "record_id", "value_bytes"
    )
    normalized = normalize_values(repartition_to_cores(values), "value_bytes")
    return normalized.selectExpr(
        "record_id", "status", "lower(hex(normal_form)) AS value_hex"
    )


def infer_pair_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the key, value and item types of each schemaless dataset from all its records."""
    records = repartition_to_cores(load_table(spark, data_dir, "typed_pairs"))
    return summarize_types(records, "dataset_name", "key_bytes", "value_bytes")


def query_typed_values_by_path(
    spark: SparkSession, data_dir: str, paths: Sequence[str] = PROFILED_PATHS
) -> DataFrame:
    """Count the values at ``paths`` in schemaless records, treating 1, 1.0 and "1" as distinct."""
    records = load_table(spark, data_dir, "typed_pairs").select(
        "key_bytes", "value_bytes"
    )
    matches = find_by_path(repartition_to_cores(records).toDF("key", "value"), paths)
    return matches.groupBy(*matches.columns).agg(F.count("*").alias("records"))


def group_by_raw_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each dataset by its raw key bytes, and rank the keys in byte order."""
    groups = (
        load_table(spark, data_dir, "typed_pairs")
        .groupBy("dataset_name", "key_bytes")
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("value_bytes").alias("distinct_values"),
        )
    )
    return running_total(groups, ["dataset_name"], ["key_bytes"]).selectExpr(
        "dataset_name",
        "lower(hex(key_bytes)) AS key_hex",
        "records",
        "distinct_values",
        "preceding + 1 AS key_rank",
    )


def _parameter_rules() -> Column:
    """Return a hit's parameters in order, replacing null names and values with "Null"."""

    def fill_nulls(param: Column) -> Column:
        fields = ("param_name", "param_value")
        return F.struct(
            *(F.coalesce(param[name], F.lit("Null")).alias(name) for name in fields)
        )

    return F.transform(F.array_compact(F.coalesce("params", F.array())), fill_nulls)


def _parameter_entries() -> Column:
    return last_rule_per_name(_parameter_rules(), "param_name", "param_value").alias(
        "entries"
    )


def rules_to_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each hit's parameters to map entries, counting those overridden by a later value."""
    hits = load_distinct_hits(spark, data_dir, "params")
    mapped = hits.select(
        "hit_id", _parameter_entries(), F.size(_parameter_rules()).alias("given")
    )
    return mapped.selectExpr("hit_id", "entries", "given - size(entries) AS overridden")


def group_by_map_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by status and parameter map, sorting entries to ignore parameter order."""
    return (
        load_distinct_hits(spark, data_dir, "http_status", "params", "bytes_sent")
        .select("http_status", _parameter_entries(), "bytes_sent")
        .groupBy("http_status", "entries")
        .agg(F.count("*").alias("hits"), sum_or_zero("bytes_sent").alias("byte_total"))
    )


NORMALIZE_COLUMN_TYPES_SQL = """
SELECT sample_id, features::DOUBLE[] AS features, gain::DOUBLE AS gain, response,
    outcome::BIGINT AS outcome
FROM sample_vectors
"""

GROUP_BY_RAW_KEY_SQL = """
SELECT dataset_name, lower(hex(key_bytes)) AS key_hex, count(*) AS records,
    count(DISTINCT value_bytes) AS distinct_values,
    row_number() OVER (PARTITION BY dataset_name ORDER BY hex(key_bytes)) AS key_rank
FROM typed_pairs GROUP BY dataset_name, key_bytes
"""

_PARAMETER_MAPS_SQL = """
WITH hits AS (SELECT DISTINCT ON (hit_id) * FROM web_hits),
rules AS (SELECT hit_id, unnest(params) AS rule, generate_subscripts(params, 1) AS place FROM hits),
winners AS (
    SELECT hit_id, coalesce(rule.param_name, 'Null') AS name,
        arg_max(coalesce(rule.param_value, 'Null'), place) AS value, count(*) - 1 AS lost
    FROM rules WHERE rule IS NOT NULL GROUP BY ALL
), filled AS (
    SELECT hit_id, list({'param_name': name, 'param_value': value} ORDER BY name) AS entries,
        sum(lost) AS lost
    FROM winners GROUP BY hit_id
), maps AS (
    SELECT hit_id, http_status, bytes_sent, coalesce(entries, []) AS entries,
        coalesce(lost, 0)::INTEGER AS overridden
    FROM hits LEFT JOIN filled USING (hit_id)
)
"""

RULES_TO_MAP_SQL = f"""{_PARAMETER_MAPS_SQL}
SELECT hit_id, entries, overridden FROM maps
"""

GROUP_BY_MAP_KEY_SQL = f"""{_PARAMETER_MAPS_SQL}
SELECT http_status, entries, count(*) AS hits, coalesce(sum(bytes_sent), 0)::BIGINT AS byte_total
FROM maps GROUP BY ALL
"""
