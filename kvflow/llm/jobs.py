"""Predefined jobs that apply one operator to a full table and report per-row results.

Each job takes ``(spark, data_dir)`` and reads ``<data_dir>/<table>.parquet``. Texts and token ids
are reported as SHA-256 digests so that two runs can be compared cheaply.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kvflow.llm import pii
from kvflow.llm.byte_bpe import Vocabulary, read_vocabulary, round_trip_texts
from kvflow.llm.decontamination import find_contamination
from kvflow.llm.language_id import (
    apply_similarity_thresholds,
    fit_languages,
    identify_languages,
    fit_similarity_thresholds,
)
from kvflow.llm.lexical_search import rank_documents
from kvflow.llm.quality import judge_quality
from kvflow.llm.secret_scan import BASE_KINDS, find_secrets
from kvflow.llm.sharding import MAX_SHARD_BYTES, read_shards, write_shards
from kvflow.llm.simhash import near_duplicate_groups
from kvflow.llm.suffix_dedup import remove_repeated_passages
from kvflow.llm.toxicity import fit_toxicity, score_toxicity
from kvflow.operators.joins import lookup_join
from kvflow.session import materialize_result, work_path
from kvflow.sources.catalog import repartition_to_cores

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_to_cores(read_table(spark, data_dir, "documents"))


def multilingual_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return read_vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def _is_held_out() -> Column:
    """Flag the 20% of ids that are held out from training. Null ids are never held out."""
    bucket = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    return bucket.eqNullSafe(0).alias("held_out")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a toxicity model on the training labels and score every document."""
    docs = read_documents(spark, data_dir)
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").where(~_is_held_out())
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    scores_df = score_toxicity(docs, model)
    return scores_df.select(
        "doc_id", _is_held_out(), "score", predicted, "terms", "evidence"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag predictions below the similarity threshold."""
    docs = read_documents(spark, data_dir)
    model = fit_languages(docs.where(~_is_held_out()), rejected_share=None)
    predictions_df = materialize_result(
        identify_languages, docs, model, ["doc_id", "lang"]
    )
    return apply_similarity_thresholds(
        predictions_df,
        fit_similarity_thresholds(model, predictions_df.where(~_is_held_out())),
    ).select(
        "doc_id",
        _is_held_out(),
        F.col("nearest_language").alias("lang_pred"),
        F.col("similarity").alias("score"),
        "rejected",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the words in each document that are covered by a benchmark 10-gram."""
    benchmark_df = read_table(spark, data_dir, "benchmark")
    return find_contamination(read_documents(spark, data_dir), benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document and summarize what remains."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_shards(
    spark: SparkSession, data_dir: str, max_bytes: int = MAX_SHARD_BYTES
) -> DataFrame:
    """Write the documents to size-bounded shards and read back each one's shard assignment."""
    path = work_path(spark, "shards")
    manifest_df = write_shards(
        read_table(spark, data_dir, "documents"), path, max_bytes
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    sharded_df = read_shards(spark, path).select("doc_id", "shard", n_bytes)
    totals_df = manifest_df.withColumnsRenamed(
        {"n_docs": "shard_docs", "n_bytes": "shard_bytes"}
    )
    joined_df = lookup_join(sharded_df, totals_df, "shard", spread_by="doc_id")
    return joined_df.select(*sharded_df.columns, *totals_df.drop("shard").columns)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's statistics, boilerplate and verdict, using its source as the host."""
    return materialize_result(judge_quality, read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups_df = materialize_result(
        near_duplicate_groups, read_documents(spark, data_dir)
    )
    return groups_df.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets in each document as counts and ``kind:start:end`` spans."""
    return _summarize_spans(
        find_secrets(read_table(spark, data_dir, "documents")), BASE_KINDS
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document as counts and ``kind:start:end`` spans."""
    return _summarize_spans(
        pii.find_personal_data(read_documents(spark, data_dir)), pii.BASE_KINDS
    )


def _summarize_spans(findings_df: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return findings_df.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents by BM25 for each benchmark item, to review for paraphrases."""
    return rank_documents(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return packed ``token_ids``, the token count, and digests of the ids and decoded text."""
    return round_trip_texts(docs, vocabulary).select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document with the multilingual vocabulary, and decode it again."""
    vocabulary = multilingual_vocabulary(tokenizer_dir)
    return encode_and_decode(read_documents(spark, data_dir), vocabulary).drop(
        "token_ids"
    )


BENCHMARK_NEIGHBOURS_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS doc, doc_id, NULL AS item_id, text FROM documents
    UNION ALL SELECT NULL, NULL, item_id, text FROM benchmark
), terms AS MATERIALIZED (
    SELECT doc, doc_id, item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), counts AS (
    SELECT doc, doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY doc) AS length,
        count(*) OVER (PARTITION BY term) AS df
    FROM terms WHERE doc IS NOT NULL GROUP BY doc, doc_id, term
), sized AS (
    SELECT *, (SELECT count(DISTINCT doc) FROM counts) AS n_docs, sum(tf) OVER () AS total
    FROM counts
), gains AS (
    SELECT doc, doc_id, term, 10 + 90 * length * n_docs // total AS norm,
        floor(1000 * ln((2 * n_docs + 2) / (2 * df + 1)))::BIGINT
            * (1000000000 * tf // (1000 * tf + 8 * norm)) AS gain
    FROM sized
), scores AS (
    SELECT item_id, doc_id, sum(gain)::BIGINT AS score
    FROM gains JOIN (SELECT DISTINCT item_id, term FROM terms WHERE doc IS NULL) USING (term)
    GROUP BY item_id, doc, doc_id
)
SELECT item_id,
    row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id NULLS LAST)::INT AS rank,
    doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""
