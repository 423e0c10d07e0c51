"""Test extendible-hash sharding against a recursive reference implementation."""

from collections import Counter
from pathlib import Path

import pytest
import xxhash

from kvflow.llm import jobs
from kvflow.llm.sharding import assign_shards, plan_shards, read_shards, write_shards
from kvflow.operators import joins
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    stored,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.tables import assert_same_rows, collect_rows


def reference_shard_assignment(sizes, max_bytes, prefix=""):
    """Map each doc ID to a shard by recursively splitting oversized buckets on the next hash bit."""
    if sum(sizes.values()) <= max_bytes or len(sizes) == 1:
        return dict.fromkeys(sizes, f"s{prefix}")
    buckets = {"0": {}, "1": {}}
    for doc_id, size in sizes.items():
        id_hash = xxhash.xxh64_intdigest(doc_id.to_bytes(8, "little"), 42)
        buckets[f"{id_hash:064b}"[len(prefix)]][doc_id] = size
    shards = [
        reference_shard_assignment(bucket, max_bytes, prefix + bit)
        for bit, bucket in buckets.items()
    ]
    return shards[0] | shards[1]


def expected_shards(texts, max_bytes):
    return reference_shard_assignment(
        {n: len((text or "").encode()) for n, text in enumerate(texts)}, max_bytes
    )


@pytest.mark.parametrize("broadcast_rows", [joins.MAX_LOOKUP_ROWS, 0])
def test_only_oversized_buckets_split(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(joins, "MAX_LOOKUP_ROWS", broadcast_rows)
    texts = [
        None,
        "",
        "é" * 1500,
        "x" * 2000,
        *(generate_text(n, n % 30) for n in range(300)),
    ]
    docs_df = make_documents_df(spark, texts)
    directory = plan_shards(docs_df, max_bytes=2000)
    assigned_df = assign_shards(docs_df, directory).select("doc_id", "shard")
    assert dict(assigned_df.collect()) == expected_shards(texts, 2000)
    assert len(directory.pages) > 1


def test_written_shards_respect_size_limit_and_preserve_rows(spark, tmp_path):
    texts = ["x" * 9000, *(generate_text(n, 20) for n in range(100))]
    docs_df = with_conflicting_columns(make_documents_df(spark, texts))
    docs_df = docs_df.union(docs_df.where("doc_id = 7"))
    path = f"{tmp_path}/corpus"
    manifest = write_shards(
        docs_df.withColumn("shard", docs_df["doc_id"]), path, 4000
    ).collect()

    shards_df = read_shards(spark, path)
    assert_same_rows(shards_df.drop("shard"), docs_df)
    shard_sizes = Counter()
    for shard, text in collect_rows(shards_df.select("shard", "text")):
        shard_sizes[shard] += len(text)
    assert shard_sizes == {row.shard: row.n_bytes for row in manifest}
    assert [(row.n_docs, row.oversized) for row in manifest if row.n_bytes > 4000] == [
        (1, True)
    ]
    assert len(list(Path(path).glob("shards/*/*.parquet"))) == len(manifest)
    with pytest.raises(FileExistsError):
        write_shards(docs_df, path)


def test_rows_with_null_ids_are_sharded_by_text(spark):
    docs_df = make_documents_df(
        spark, [generate_text(n, 20) for n in range(50)]
    ).selectExpr("bigint(NULL) doc_id", "text")
    manifest = plan_shards(docs_df, max_bytes=2000).manifest().collect()
    assert sum(row.n_docs for row in manifest) == 50 and not any(
        row.oversized for row in manifest
    )


def test_job_assigns_every_row_to_a_shard(spark, corpus_dir):
    docs = stored(corpus_dir, "documents", "doc_id", "text")
    expected = [(doc_id, len((text or "").encode()), False) for doc_id, text in docs]
    assigned_df = jobs.document_shards(spark, corpus_dir)
    assert_same_rows(assigned_df.select("doc_id", "n_bytes", "oversized"), expected)


def test_job_matches_reference_shard_assignment(spark, tmp_path):
    texts = [generate_text(n, n % 30) for n in range(100)]
    documents = [(*row, None, None, None) for row in enumerate(texts)]
    data_dir = write_corpus(tmp_path, documents=documents)
    shards = expected_shards(texts, 2000)
    shard_sizes = Counter()
    for n, text in enumerate(texts):
        shard_sizes[shards[n]] += len(text)
    assigned_df = jobs.document_shards(spark, data_dir, 2000).select(
        "doc_id", "shard", "shard_bytes"
    )
    assert len(shard_sizes) > 4
    assert_same_rows(
        assigned_df, [(n, shard, shard_sizes[shard]) for n, shard in shards.items()]
    )
