"""Five-stage pipeline from raw documents to training tokens: ``python corpus_pipeline.py IN OUT``.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but
the last preserve the input columns and keep ``n_chars`` equal to the text length. Every stage
processes the full text of each document and returns an empty table for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from kvflow.llm import jobs
from kvflow.llm.decontamination import drop_contaminated
from kvflow.llm.quality import QualityRules, ProtectedLines, apply_quality_rules
from kvflow.llm.secret_scan import (
    may_complete_a_secret,
    may_hold_a_secret,
    redact_secrets,
)
from kvflow.llm.simhash import drop_near_duplicates
from kvflow.session import build_session, materialize_result, release, write_new_table
from kvflow.sources import filesystem


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip boilerplate lines and drop null, short, repetitive or boilerplate-heavy documents.

    Two things are preserved for later stages: the first document in a near-duplicate group, whose
    lines all look like boilerplate, and common lines such as ``user=admin`` that are needed to
    detect an adjacent password. Duplicate rows count as one document and get the same result.
    """
    credential_lines = ProtectedLines(may_complete_a_secret, may_hold_a_secret)
    return apply_quality_rules(
        docs, QualityRules(keep_originals=True), credential_lines
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group.

    Duplicate rows collapse to one. Texts without words form a single group, and all rows with a
    null id are kept.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table.

    Rows are checked independently, so null texts, empty texts and uncontaminated duplicate rows
    are kept.
    """
    return drop_contaminated(docs, jobs.read_table(spark, sf_dir, "benchmark"))


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets, keeping every row, including duplicates and rows with null text."""
    return redact_secrets(docs)


def byte_bpe(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's packed token ids, with digests of the ids and the decoded text.

    Null and empty texts produce no tokens. Duplicate rows are encoded separately.
    """
    return jobs.encode_and_decode(docs, jobs.multilingual_vocabulary())


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("secret_scan", secret_scan),
    ("byte_bpe", byte_bpe),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet.

    Once a stage is materialized, its intermediate tables and the previous stage's output are
    released.
    """
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize_result(stage, spark, docs, sf_dir)
        release(previous_docs)
    return docs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the Parquet table of tokens")
    args = parser.parse_args(argv)
    spark = build_session()
    filesystem.require_absent(filesystem.qualify(spark, args.output))
    write_new_table(run(spark, args.data_dir), args.output)


if __name__ == "__main__":
    main()
