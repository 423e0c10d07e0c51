"""Tests for BM25 ranking against SQL and a brute-force reference that scores every pair."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from kvflow.llm import jobs
from kvflow.llm.lexical_search import Bm25, rank_documents
from kvflow.session import create_local_df
from tests.llm.corpus import make_documents_df, stored, with_conflicting_columns
from tests.support.tables import (
    assert_matches_sql,
    assert_same_rows,
    physical_plan,
    collect_rows,
)


def extract_terms(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_bm25_search(docs, items, top_k=10, k1=8, b=90):
    docs = [
        (doc_id, Counter(terms))
        for doc_id, text in docs
        if (terms := extract_terms(text))
    ]
    total_terms = sum(term_freq.total() for _, term_freq in docs)
    doc_freq = Counter(term for _, term_freq in docs for term in term_freq)
    queries = defaultdict(set)
    for item_id, text in items:
        queries[item_id].update(extract_terms(text))
    for item_id, terms in queries.items():
        scored_docs = []
        for doc_id, term_freq in docs:
            length_norm = 100 - b + b * term_freq.total() * len(docs) // total_terms
            score = sum(
                math.floor(
                    1000 * math.log((2 * len(docs) + 2) / (2 * doc_freq[term] + 1))
                )
                * (
                    10**9
                    * term_freq[term]
                    // (1000 * term_freq[term] + k1 * length_norm)
                )
                for term in terms & term_freq.keys()
            )
            scored_docs += [(-score, doc_id is None, doc_id or 0, doc_id)] * (score > 0)
        for rank, (neg_score, _, _, doc_id) in enumerate(
            sorted(scored_docs)[:top_k], 1
        ):
            yield item_id, rank, doc_id, -neg_score


def make_items_df(spark, texts):
    return make_documents_df(spark, texts).toDF("item_id", "text")


def test_job_matches_reference_and_sql(spark, corpus_dir):
    ranked_table = jobs.benchmark_neighbours(spark, corpus_dir).toArrow()
    docs = stored(corpus_dir, "documents", "doc_id", "text")
    assert_same_rows(
        ranked_table, reference_bm25_search(docs, stored(corpus_dir, "benchmark"))
    )
    assert_matches_sql(ranked_table, jobs.BENCHMARK_NEIGHBOURS_SQL, corpus_dir)


def test_score_matches_hand_computed_value(spark):
    # Only two documents have terms, four in total. The IDF of "fox" is floor(1000 ln 2); doc 0's length norm is 145.
    ranked_df = rank_documents(
        make_documents_df(spark, ["Fox, fox! owl", "owl", "?"]),
        make_items_df(spark, ["FOX"]),
    )
    assert collect_rows(ranked_df) == [
        (0, 1, 0, 693 * (2_000_000_000 // (2000 + 8 * 145)))
    ]


def test_matches_only_whole_terms_within_document_boundaries(spark):
    texts = ["foxes", "afox", "foxé", "fo", "x", "fox", "_fox_fox", "É"]
    ranked_df = rank_documents(
        make_documents_df(spark, texts).coalesce(1), make_items_df(spark, ["fox", "é"])
    )
    assert_same_rows(ranked_df.select("item_id", "doc_id"), [(0, 5), (0, 6)])


@pytest.mark.parametrize(
    ("partitions", "top", "k1", "b"), [(1, 3, 8, 90), (7, 50, 12, 0)]
)
def test_ties_break_by_doc_id_regardless_of_partitioning(spark, partitions, top, k1, b):
    rng = random.Random(2)
    doc_ids = rng.choices([None, *range(-900, 900)], k=3000)
    docs = [
        (doc_id, " ".join(rng.choices("abcdEé", k=rng.randint(0, 4))))
        for doc_id in doc_ids
    ]
    items = [(str(n % 90), " ".join(rng.choices("abcdeéz", k=2))) for n in range(100)]
    ranked_df = rank_documents(
        with_conflicting_columns(
            create_local_df(spark, docs, "doc_id long, text string")
        ).repartition(partitions),
        with_conflicting_columns(
            create_local_df(spark, items, "item_id string, text string")
        ),
        top,
        Bm25(k1, b),
    )
    assert_same_rows(ranked_df, reference_bm25_search(docs, items, top, k1, b))


@pytest.mark.parametrize("items", [[], [None, "", "?!"]])
def test_queries_without_terms_return_no_rows(spark, items):
    assert (
        rank_documents(
            make_documents_df(spark, ["fox"]), make_items_df(spark, items)
        ).count()
        == 0
    )


def test_shuffles_only_top_k_rows_per_task(spark):
    plan = physical_plan(
        rank_documents(make_documents_df(spark, ["fox"]), make_items_df(spark, ["fox"]))
    )
    assert plan.count("Exchange") == 1 and plan.index("Exchange") < plan.index(
        "MapInArrow"
    )


def test_rejects_queries_exceeding_size_limit(spark):
    with pytest.raises(ValueError, match="one automaton may hold 8"):
        rank_documents(
            make_documents_df(spark, ["fox"]),
            make_items_df(spark, ["fox and owl"]),
            max_query_bytes=8,
        )
